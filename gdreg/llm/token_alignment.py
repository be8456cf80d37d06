"""Alignment of two tokenizers over the same texts, and how their tokens correspond.

Both tokenizers cover the same bytes.  For each token start, an as-of merge finds the
token of the other side that covers it; taken both ways this gives every overlap.
Where overlapping tokens end together, a group ends: the smallest stretch that both
sides cover with whole tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gdreg.llm.byte_pairs import BYTE_LETTERS
from gdreg.llm.columns import stored
from gdreg.llm.text_batches import distinct, pieces

#: Characters of text whose ids a task remembers; beyond that it forgets all and starts anew.
CACHED_CHARS = 500_000
#: Bytes of text aligned at once; the tokens' arrays take some hundred times as much.
PIECE_BYTES = 1 << 18
#: Pairs of ids, the most frequent ones, that every task looks up in memory.
COMMON_PAIRS = 500_000


class ByteLevelTokens:
    """A byte-level byte-pair encoding, from a ``tokenizers`` file whose ids follow its merges.

    ``texts`` holds the bytes of each token.
    """

    #: Words, numbers and signs take at most one space before them; white space stays together.
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, file: str):
        from tiktoken import Encoding

        with open(file, encoding="utf-8") as lines:
            vocabulary = json.load(lines)["model"]["vocab"]
        letters = {letter: b for b, letter in BYTE_LETTERS.items()}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.texts = dict(zip(ranks.values(), ranks))
        self.encoding = Encoding("words", pat_str=self.WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids, 32 bits for each, of each text with a space before it; none for an empty text."""
        return [self.encoding.encode_to_numpy(" " + text, disallowed_special=()).tobytes() if text else b"" for text in texts]


class PieceTokens(dict):
    """A ``sentencepiece`` model that puts a space before each text.

    Remembers the ids, 32 bits for each, of stretches that the model never joins with their
    neighbours.  ``texts`` holds the bytes of each token.
    """

    def __init__(self, file: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.changed: set[str] = set()
        self.held = 0
        self.model = SentencePieceProcessor(model_file=file)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.texts = {
            i: bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        }
        parted = not any(re.search("[^▁]▁", name) for name in names)
        self.stretches = re.compile(r" *[^ ]+| +" if parted else r"(?s).+")

    def _learn(self, new: list[str]) -> None:
        found = self.model.encode([stretch[1:] for stretch in new], num_threads=1)
        ids = [ids if stretch != " " else [self.model.piece_to_id("▁")] for ids, stretch in zip(found, new)]
        flat = np.fromiter(chain.from_iterable(ids), np.int32)
        data, ends = flat.tobytes(), (4 * np.cumsum([0, *map(len, ids)])).tolist()
        self.update((stretch, data[a:b]) for stretch, a, b in zip(new, ends, ends[1:]))
        self.held += sum(map(len, new))
        if b"".join(map(self.texts.__getitem__, flat.tolist())) != "".join(new).encode():
            self.changed.update(x for x, listed in zip(new, ids) if b"".join([self.texts[i] for i in listed]) != x.encode())

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The ids of each text with a space before it; None when their bytes differ from it."""
        if self.held > CACHED_CHARS:
            self.clear()
            self.changed.clear()
            self.held = 0
        cut = [self.stretches.findall(" " + text) if text else [] for text in texts]
        self._learn(list(set(chain.from_iterable(cut)).difference(self)))
        return [b"".join(map(self.__getitem__, x)) if not self.changed or self.changed.isdisjoint(x) else None for x in cut]


def _per_row(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts)), counts)


def group_ends(doc_a: np.ndarray, size_a: np.ndarray, doc_b: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last token of each group, on both sides.

    Each side lists its tokens by document and place, with the number of bytes of each;
    the documents' bytes are the same on both sides.
    """
    ends = [np.cumsum(size_a), np.cumsum(size_b)]
    a = pd.DataFrame({"doc": doc_a, "start": ends[0] - size_a, "a": np.arange(len(size_a))})
    b = pd.DataFrame({"doc": doc_b, "start": ends[1] - size_b, "b": np.arange(len(size_b))})
    met = [pd.merge_asof(x, y, on="start", by="doc")[["a", "b"]].to_numpy() for x, y in ((a, b), (b, a))]
    overlaps = np.concatenate(met).astype(np.int64)
    together = overlaps[ends[0][overlaps[:, 0]] == ends[1][overlaps[:, 1]]]
    last_a = distinct(together[:, 0])
    return last_a, np.searchsorted(ends[1], ends[0][last_a])


def _linked_ids(owner: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each owner and how often each occurs, by owner."""
    keys, count = np.unique(owner << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, count


def id_pairs(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """``doc, a, b, n`` for each pair of ids that share groups of a document, by document.

    ``n`` counts pairs of their occurrences.  Groups number from 0; ``doc`` has one entry for each.
    """
    many = (np.bincount(group_a, minlength=len(doc)) > 1) | (np.bincount(group_b, minlength=len(doc)) > 1)
    owner_a, a, count_a = _linked_ids(group_a[many[group_a]], ids_a[many[group_a]])
    owner_b, b, count_b = _linked_ids(group_b[many[group_b]], ids_b[many[group_b]])
    # Each id of a group on the one side meets the group's ids on the other, which lie together.
    first, past = np.searchsorted(owner_b, owner_a), np.searchsorted(owner_b, owner_a, side="right")
    left = _per_row(past - first)
    right = first[left] + np.arange(len(left)) - np.repeat(np.cumsum(past - first) - (past - first), past - first)
    single = ~many
    docs = np.concatenate([doc[single], doc[owner_a[left]]])
    pairs = np.concatenate([ids_a[single[group_a]] << 32 | ids_b[single[group_b]], a[left] << 32 | b[right]])
    counts = np.concatenate([np.ones(int(single.sum()), np.int64), count_a[left] * count_b[right]])
    order = np.lexsort((pairs, docs))
    docs, pairs, counts = docs[order], pairs[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (pairs[1:] != pairs[:-1])])[: len(docs)])
    return docs[new], pairs[new] >> 32, pairs[new] & 0xFFFFFFFF, np.add.reduceat(counts, new) if len(new) else counts


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) with those of a piece tokenizer (b).

    Both encode each text with one space before it, without special tokens.  Returns one
    row per row of ``docs``: ``key``; ``n_a`` and ``n_b``, its tokens; ``n_groups``;
    ``n_links``, the pairs of token occurrences that share a group; ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``; and ``links``, how often (``n``) each pair of ids ``a, b`` is linked.

    Null and empty texts have no tokens, nor have texts whose bytes a tokenizer does not
    give back: their numbers are 0 and their lists empty.  Repeated rows are aligned each.
    """
    kind = docs.schema[key].dataType.simpleString()
    link = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteLevelTokens(byte_level_file), PieceTokens(piece_file)
        sizes = [np.array([len(side.texts.get(i, b"")) for i in range(max(side.texts) + 1)]) for side in sides]
        # An id is written with the sign that follows it: within its side, or at the side's end.
        names = [f"{i}{sign}" for signs, size in zip((",|", ",;"), sizes) for sign in signs for i in range(len(size))]
        for batch in batches:
            at = 0
            for some in pieces(batch.column("text"), PIECE_BYTES):
                texts = some.to_pylist()
                encoded = [pair if None not in pair else (b"", b"") for pair in zip(*[side.encode(texts) for side in sides])]
                counts = [np.array([len(pair[s]) // 4 for pair in encoded], np.int64) for s in (0, 1)]
                ids = [np.frombuffer(b"".join([pair[s] for pair in encoded]), np.int32).astype(np.int64) for s in (0, 1)]
                owners = [_per_row(count) for count in counts]
                lasts = group_ends(owners[0], sizes[0][ids[0]], owners[1], sizes[1][ids[1]])
                groups = [np.searchsorted(last, np.arange(len(i))) for last, i in zip(lasts, ids)]
                doc = owners[0][lasts[0]]
                per_doc = np.searchsorted(doc, np.arange(len(some) + 1))
                held = [np.bincount(group, minlength=len(doc)) for group in groups]
                n_links = np.concatenate([[0], np.cumsum(held[0] * held[1])])
                # The a tokens of a group are written before its b tokens.
                codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
                for s, shift in ((0, np.concatenate([[0], lasts[1] + 1])), (1, lasts[0] + 1)):
                    signed = ids[s].copy()
                    signed[lasts[s]] += len(sizes[s])
                    codes[np.arange(len(ids[s])) + shift[groups[s]]] = signed + s * 2 * len(sizes[0])
                edges = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
                listed = codes.tolist()
                texts = ["".join(map(names.__getitem__, listed[a:b]))[:-1] for a, b in zip(edges, edges[1:])]
                pair_doc, a, b, n = id_pairs(groups[0], ids[0], groups[1], ids[1], doc)
                pairs = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(n)], fields=list(link))
                ends = pa.array(np.searchsorted(pair_doc, np.arange(len(some) + 1)), pa.int32())
                columns = [
                    batch.column("key").slice(at, len(some)), pa.array(counts[0]), pa.array(counts[1]), pa.array(np.diff(per_doc)),
                    pa.array(np.diff(n_links[per_doc])), pa.array(texts, pa.string()), pa.ListArray.from_arrays(ends, pairs),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                at += len(some)

    schema = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, n: long>>"
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(aligned, schema).withColumnRenamed("key", key)


def count_links(aligned: DataFrame) -> DataFrame:
    """``a, b, n_docs, best``: in how many rows each pair of ids is linked.

    ``best`` is true where no other partner of ``a`` is linked with it in more rows.
    """
    links = aligned.select(F.explode("links").alias("link"))
    counts = stored(links.groupBy("link.a", "link.b").agg(F.count("*").alias("n_docs")), "link-counts")
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def rate_alignments(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Append ``n_best`` and ``count_sum``: how usual the links of each row are in all rows.

    ``aligned`` has ``links`` as from :func:`align_tokens`; it is stored once, so leave out
    columns that are not needed.  ``n_best`` counts a row's links whose pair is the most
    frequent one of its ``a`` id (ties included), ``count_sum`` sums over its links the number
    of rows that hold the same pair.  Rows without links get 0.  Input columns of these names
    give way.

    A pair that holds one in ``common_pairs`` of all links is looked up where the rows are;
    there are at most so many.  The other pairs, each too rare to crowd a task, are joined.
    """
    kept = [c for c in aligned.columns if c.lower() not in ("n_best", "count_sum")]
    row = F.struct(*[f"`{c}`" for c in kept]).alias("row")
    rows = stored(aligned.select(row, F.monotonically_increasing_id().alias("id")), "aligned-rows")
    counts = stored(count_links(rows.select("row.links")), "rated-pairs")
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    common = F.col("n_docs") * common_pairs >= total
    links = rows.select("id", F.explode("row.links").alias("link")).select("id", "link.*")
    looked_up = links.join(F.broadcast(counts.where(common)), ["a", "b"])
    rare = links.join(F.broadcast(counts.where(common).select("a", "b")), ["a", "b"], "left_anti").join(counts.where(~common), ["a", "b"])
    sums = [F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("n_docs")).alias("count_sum")]
    parts = looked_up.groupBy("id").agg(*sums).union(rare.groupBy("id").agg(*sums))
    totals = parts.groupBy("id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    rated = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    return rows.join(totals, "id", "left").select(*[F.col("row")[c].alias(c) for c in kept], *rated)
