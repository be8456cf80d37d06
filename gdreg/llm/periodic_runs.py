"""Periodic runs of words: stretches in which a phrase repeats over and over.

A dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words, so that
two stretches are equal exactly when their names are.  Within twice its own length a
factor's successive occurrences lie at equal distances, and that distance is proposed
as a period.  The same names then extend each proposal to both sides in steps of
falling powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gdreg.llm.text_batches import pieces

#: A run has at least so many words and repeats its period at least so often.
LEAST_WORDS, LEAST_REPEATS = 24, 3


def basic_factors(words: np.ndarray) -> list[np.ndarray]:
    """Names of the factors of 1, 2, 4, ... words that start at each place.

    Equal factors share a name of 0 or more.  A factor that occurs once is named by its
    place, below 0.  Longer factors than the last ones returned all occur once.
    """
    unique = -1 - np.arange(len(words), dtype=np.int64)
    names, at, keys, length = [], np.arange(len(words)), words, 1
    while len(at):
        _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
        again = count[name] > 1
        if not again.any():
            break
        level = unique.copy()
        level[at[again]] = name[again]
        names.append(level)
        at = at[again]
        at = at[at + length < len(words)]
        at = at[level[at + length] >= 0]
        keys = level[at] * len(words) + level[at + length]
        length *= 2
    return names


def proposals(names: list[np.ndarray], least_words: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods such that every run holds one of its period, and later repeats of it.

    A run of period q and at least 3q words holds a factor of at least q words and its
    successor at distance q; only factors so long that this is true of every run are used.
    """
    first = 0
    while least_repeats * 2 ** (first + 1) <= (least_repeats - 1) * least_words:
        first += 1
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k, level in enumerate(names[first:], first):
        at = np.flatnonzero(level >= 0)
        at = at[np.argsort(level[at], kind="stable")]
        distance = np.diff(at)
        close = (level[at[1:]] == level[at[:-1]]) & (distance <= 1 << k)
        ahead = np.zeros(len(level) + 1, np.int64)
        ahead[at[:-1][close]] = distance[close]
        # Neighbouring places with one distance are the members of its progressions.
        starts = np.flatnonzero((ahead[:-1] > 0) & (ahead[:-1] != np.roll(ahead, 1)[:-1]))
        places.append(starts)
        periods.append(ahead[starts])
    return np.concatenate(places), np.concatenate(periods)


def periodic_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs as rows ``start, length, period``, by start and period.

    ``words`` are non-negative numbers, equal for equal words.  A run is a stretch with
    smallest period q, at least ``least_words`` and ``least_repeats`` (3 or more) times q
    words long, that no neighbouring word continues.
    """
    names = basic_factors(words)
    at, period = proposals(names, least_words, least_repeats)
    start, end = at.copy(), at.copy()
    for k in range(len(names) - 1, -1, -1):
        level, size = names[k], 1 << k
        here = np.minimum(end, len(words) - 1 - period)
        end += size * ((end + period < len(words)) & (level[here] == level[here + period]))
        here = np.maximum(start - size, 0)
        start -= size * ((start >= size) & (level[here] == level[here + period]))
    length = end - start + period
    found = np.stack([start, length, period], axis=1)[length >= np.maximum(least_words, least_repeats * period)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A multiple of the smallest period describes the same stretch.
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


class _Numbered(dict):
    """Numbers words as they are looked up for the first time."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def find_periodic_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Append the periodic runs of each text, and the text with each run cut to one period.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every run (see
    :func:`periodic_runs`) by start and period.  ``collapsed`` holds the words, joined by one
    space, that no run holds after its first period.  Words end at ASCII white space.  Null,
    empty and blank texts have no runs and collapse to ''.  Input columns named ``runs`` or
    ``collapsed`` give way.
    """
    if least_repeats < 3:
        raise ValueError("a run must repeat its period at least 3 times")
    place = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, ends, collapsed = [np.empty((0, 3), np.int64)], [0], []
            for some in pieces(texts):
                words = [text.split() for text in some.cast(pa.large_binary()).to_pylist()]
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                numbers = _Numbered()
                codes = np.fromiter((numbers[word] for listed in words for word in listed), np.int64, int(sizes.sum()))
                # Words of different texts never count as equal, so all are searched at once.
                found = periodic_runs(codes + len(numbers) * np.repeat(np.arange(len(words)), sizes), least_words, least_repeats)
                firsts = np.cumsum(sizes) - sizes
                owners = np.searchsorted(firsts + sizes, found[:, 0], side="right")
                found[:, 0] -= firsts[owners]
                edges = np.searchsorted(owners, np.arange(len(words) + 1))
                for listed, a, b in zip(words, edges, edges[1:]):
                    if b > a:
                        inside = np.zeros(len(listed) + 1, np.int64)
                        np.add.at(inside, found[a:b, 0] + found[a:b, 2], 1)
                        np.add.at(inside, found[a:b, 0] + found[a:b, 1], -1)
                        listed = compress(listed, (np.cumsum(inside) == 0).tolist())
                    collapsed.append(b" ".join(listed))
                runs.append(found)
                ends += (ends[-1] + edges[1:]).tolist()
            listed = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(runs).T], fields=list(place))
            columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.StructArray.from_arrays(columns, ["runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return docs.select(*kept, F.inline(F.array(searched(F.col(f"`{text}`")))))
