"""Removal of passages that repeat across documents, found by winnowing line hashes.

A passage is a run of whole lines with at least ``min_words`` words.  Every
shortest run of that length is a window.  The least line hash in a window is its
fingerprint, so equal passages have equal fingerprints.  Only windows whose
fingerprint stands in several places are looked at further: they are joined by
their full content, equal windows that overlap extend each other in both
directions to the whole repeated run, and every run but the first is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gdreg.llm.columns import let, stored


def _lines(text: Column) -> Column:
    """Lines with a word: place in the text, hash and word count."""

    def line(value: Column, at: Column) -> Column:
        count = F.regexp_count(value, F.lit(r"[^\x20\x09-\x0D]+"))
        return F.struct(F.xxhash64(value).alias("hash"), at.alias("at"), count.alias("words"))

    return F.filter(F.transform(F.split(text, "\n"), line), lambda x: x["words"] > 0)


def _window(lines: Column, min_words: int, backwards: bool) -> Column:
    """The shortest run from the first of ``lines`` on that has ``min_words`` words."""
    start = F.struct(
        F.lit(0).alias("words"), F.lit(0).alias("n"), F.lit(None).cast("struct<hash:bigint,at:int>").alias("least")
    )

    def grow(run: Column, line: Column) -> Column:
        longer = F.struct(
            (run["words"] + line["words"]).alias("words"),
            (run["n"] + 1).alias("n"),
            F.least(run["least"], F.struct(line["hash"].alias("hash"), line["at"].alias("at"))).alias("least"),
        )
        return F.when(run["words"] >= min_words, run).otherwise(longer)

    def described(run: Column) -> Column:
        used = F.slice(lines, F.lit(1), run["n"])
        used = F.reverse(used) if backwards else used
        return F.struct(
            (run["words"] >= min_words).alias("full"),
            F.get(used, F.lit(0))["at"].alias("first"),
            F.get(used, run["n"] - 1)["at"].alias("last"),
            run["least"]["hash"].alias("fingerprint"),
            run["least"]["at"].alias("fingerprint_at"),
            F.xxhash64(F.transform(used, lambda x: x["hash"])).alias("content"),
        )

    return let(F.aggregate(lines, start, grow), described)


def _windows(lines: Column, min_words: int) -> Column:
    """The windows that start or end at each line.

    Every line has a word, so no window is longer than ``min_words`` lines.
    """

    def at_line(_: Column, i: Column) -> Column:
        low = F.greatest(i - (min_words - 1), F.lit(0))
        before = F.reverse(F.slice(lines, low + 1, i - low + 1))
        ahead = let(F.slice(lines, i + 1, F.lit(min_words)), lambda x: _window(x, min_words, False))
        behind = let(before, lambda x: _window(x, min_words, True))
        one_line = lambda w: w["full"] & (w["first"] == w["last"])
        return let(ahead, lambda w: F.when(one_line(w), F.array(w)).otherwise(F.array(w, behind)))

    return F.filter(F.flatten(F.transform(lines, at_line)), lambda w: w["full"])


def repeated_lines(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines of each text that lie in a passage which stands earlier as well.

    Returns ``key``, ``text_hash`` and ``lines`` (numbers from 0) for documents that
    have such lines.  Earlier means a smaller key, then text hash, then line, so the
    first copy of every passage stays.
    """
    content = F.col(f"`{text}`")
    windows = docs.select(
        F.col(f"`{key}`").alias("key"),
        F.xxhash64(content).alias("text_hash"),
        F.explode(let(_lines(content), lambda lines: _windows(lines, min_words))).alias("w"),
    ).select("key", "text_hash", "w.*")
    windows = stored(windows.drop("full"), "line-windows")

    spot = F.struct("key", "text_hash", "fingerprint_at")
    prints = windows.groupBy("fingerprint").agg(F.min(spot).alias("low"), F.max(spot).alias("high"))
    repeated = prints.where(F.col("low") != F.col("high")).select("fingerprint")
    shared = stored(windows.join(repeated, "fingerprint", "left_semi"), "shared-windows")

    place = F.struct("key", "text_hash", "first")
    first = shared.groupBy("content").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    first = first.where(F.col("low") != F.col("high")).select("content", "low")
    later = shared.join(first, "content").where(place != F.col("low"))
    lines = later.select("key", "text_hash", F.explode(F.sequence("first", "last")).alias("line"))
    return lines.groupBy("key", "text_hash").agg(F.collect_set("line").alias("lines"))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Delete repeated passages of ``min_words`` words or more from the texts, but for the first.

    Every row of ``docs`` comes back, with the remaining lines in ``text`` and the
    numbers of the deleted ones in ``removed_lines`` (sorted, from 0, often empty).
    A passage that repeats within one text is also kept once.  Null texts stay null,
    and texts without a repeated passage stay as they are.  Rows that repeat both key
    and text count as one document and are treated alike.  An input column
    ``removed_lines`` is replaced.
    """
    found = repeated_lines(docs, min_words, key, text).select(
        F.col("key").alias("_found_key"), F.col("text_hash").alias("_found_hash"), F.col("lines").alias("_found_lines")
    )
    content = F.col(f"`{text}`")
    same = F.col(f"`{key}`").eqNullSafe(F.col("_found_key")) & (F.xxhash64(content) == F.col("_found_hash"))
    joined = docs.join(found, same, "left")

    def without(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_found_lines"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    rest = F.when(F.col("_found_lines").isNull(), content).otherwise(let(F.split(content, "\n"), without))
    removed = F.coalesce(F.sort_array("_found_lines"), F.array().cast("array<int>"))
    cleaned = joined.withColumns({"_rest": rest, "_removed": removed})
    columns = [F.col("_rest").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c.lower() != "removed_lines"]
    return cleaned.select(*columns, F.col("_removed").alias("removed_lines"))
