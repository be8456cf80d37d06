"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Benchmark items are cut into windows of consecutive words.  The search slides
over a document by whole blocks of characters: a shift table tells how far it
may jump when a block ends no window's head, and where it may not jump, the
block's bucket lists the few windows to compare directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gdreg.llm.columns import let, replace_columns, stored

#: Words in a window.
WINDOW_WORDS = 10
#: Characters of patterns searched for at once; more are searched block after block.
BLOCK_CHARS = 2_000_000
#: Windows are searched in groups by length, so that a short one does not shorten the jumps of all.
LENGTH_CLASSES = (8, 32)

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Maps capitals to small letters and every other ASCII character that is no letter or digit to a space.
_FOLD = bytes(
    ord(chr(b).lower()) if chr(b) in _CAPITALS else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def folded_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and non-ASCII characters, A to Z lower-cased."""
    return text.translate(_FOLD).split()


@dataclass(frozen=True)
class PatternTable:
    """Shift table and buckets for patterns of at least ``head`` bytes."""

    head: int
    block: int
    shifts: dict[bytes, int]
    buckets: dict[bytes, list[bytes]]

    @classmethod
    def build(cls, patterns: list[bytes]) -> PatternTable:
        head = min(map(len, patterns))
        # About two bits of information a character: blocks this long are rare by chance.
        block = max(1, min(head // 2, int(np.log2(2 * head * len(patterns)) / 2) + 1))
        shifts: dict[bytes, int] = {}
        buckets: dict[bytes, list[bytes]] = {}
        for pattern in patterns:
            for end in range(block, head + 1):
                part = pattern[end - block : end]
                shifts[part] = min(head - end, shifts.get(part, head))
            buckets.setdefault(pattern[head - block : head], []).append(pattern)
        return cls(head, block, shifts, buckets)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and pattern of every occurrence, in order of the start."""
        end, size, jump = self.head, self.block, self.head - self.block + 1
        shifts, length = self.shifts, len(text)
        while end <= length:
            part = text[end - size : end]
            shift = shifts.get(part, jump)
            if shift:
                end += shift
                continue
            start = end - self.head
            for pattern in self.buckets[part]:
                if text.startswith(pattern, start):
                    yield start, pattern
            end += 1


def pattern_tables(patterns: list[bytes]) -> list[PatternTable]:
    classes: dict[int, list[bytes]] = {}
    for pattern in patterns:
        classes.setdefault(sum(len(pattern) >= c for c in LENGTH_CLASSES), []).append(pattern)
    return [PatternTable.build(group) for group in classes.values()]


def hit_spans(text: bytes, tables: list[PatternTable]) -> tuple[list[tuple[int, int]], set[bytes]]:
    """Disjoint spans of words inside any occurrence, and the patterns found."""
    found = sorted((start, start + len(p) - 1) for table in tables for start, p in table.search(text))
    patterns = {text[start : end + 1] for start, end in found}
    spans: list[tuple[int, int]] = []
    at = words = 0
    merged: list[list[int]] = []
    for start, end in found:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    # Each word follows one space, so spaces count words.
    for start, end in merged:
        first = words + text.count(b" ", at, start)
        at, words = end, first + text.count(b" ", start, end)
        spans.append((first, words))
    return spans, patterns


def benchmark_windows(benchmark: DataFrame, size: int, item: str, text: str) -> DataFrame:
    """Distinct windows of all items: ``pattern`` (words between spaces) and ``items``.

    An item of fewer words is one window; one without words, or null, has none.
    """
    small = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), _CAPITALS, _CAPITALS.lower())
    words = F.regexp_extract_all(small, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))

    def windows(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - size + 1, F.lit(1)))
        cut = F.transform(starts, lambda i: F.concat(F.lit(" "), F.array_join(F.slice(found, i, F.lit(size)), " "), F.lit(" ")))
        return F.when(F.size(found) > 0, cut)

    rows = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.explode(let(words, windows)).alias("pattern"))
    return rows.groupBy("pattern").agg(F.collect_set("item").alias("items"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
    text: str = "text", item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Append ``n_words``, ``hit_words`` and ``items`` to every document.

    ``hit_words`` are the disjoint spans (``start``, ``end``, in words) that lie inside
    occurrences of ``size`` consecutive benchmark words; ``items`` the ids, as strings
    and sorted, of the benchmark items they come from.  Null and empty texts have no
    words; an item without an id still marks words.  Input columns with these names
    are replaced.

    The benchmark is searched in blocks of bounded size, each sent to all tasks, so
    it may have any size; the cost grows with the number of blocks.
    """
    windows = stored(benchmark_windows(benchmark, size, item, item_text), "benchmark-windows")
    chars = windows.agg(F.sum(F.length("pattern"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = [_searched(whole, windows.where(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == k)) for k in range(blocks)]
    found = found or [_searched(whole, windows)]
    result = replace_columns(docs, **{f"_found_{k}": f for k, f in enumerate(found)})
    parts = [F.col(f"_found_{k}") for k in range(len(found))]
    spans, items = parts[0]["spans"], parts[0]["items"]
    if len(parts) > 1:
        spans = _merged(F.concat(*[p["spans"] for p in parts]))
        items = F.sort_array(F.array_distinct(F.concat(*[p["items"] for p in parts])))
    result = replace_columns(result, n_words=parts[0]["n_words"], hit_words=spans, items=items)
    return result.drop(*[f"_found_{k}" for k in range(len(found))])


def _merged(spans: Column) -> Column:
    """Overlapping spans made disjoint."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        longer = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]), longer).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.sort_array(spans), F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def _searched(text: Column, windows: DataFrame) -> Column:
    """Search ``text`` for one block of windows, which every task gets a copy of."""
    items = {row["pattern"].encode(): row["items"] for row in windows.toLocalIterator()}
    # A broadcast value lives as long as its worker process, and with it the tables built there.
    shared = windows.sparkSession.sparkContext.broadcast({"items": items})
    result = pa.struct(
        [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]
    )

    @F.arrow_udf("n_words long, spans array<struct<start:long,end:long>>, items array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items_of = shared.value["items"]
        if "tables" not in shared.value:
            shared.value["tables"] = pattern_tables(list(items_of))
        tables = shared.value["tables"]
        for texts in batches:
            rows = []
            for value in texts.cast(pa.binary()):
                words = folded_words(value.as_py())
                spans, patterns = hit_spans(b" " + b" ".join(words) + b" ", tables)
                ids = sorted({i for p in patterns for i in items_of[p]})
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], ids))
            yield pa.array([dict(zip(("n_words", "spans", "items"), row)) for row in rows], result)

    return search(text)
