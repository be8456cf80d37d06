"""Exact order statistics of columns of any size.

A sketch of the values still in question proposes three of them around the wanted
rank; counting the rows below and at each tells which one has the rank or between
which two it lies.  The next pass looks only there.  A sketch errs by one rank in ten
thousand, so the values in question shrink some thousand times per pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The sketch's ranks are off by at most one in so many.
ACCURACY = 10_000


@dataclass
class _Search:
    """The value with rank ``rank`` among the ``n`` values of a column between two bounds, both exclusive."""

    column: str
    rank: int
    n: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def inside(self) -> Column:
        value = F.col(f"`{self.column}`")
        found = value.isNotNull()
        if self.low is not None:
            found &= value > F.lit(self.low)
        if self.high is not None:
            found &= value < F.lit(self.high)
        return F.when(found, value)

    def proposals(self, accuracy: int) -> Column:
        shares = [(self.rank + shift * (1 + 2 * self.n / accuracy)) / self.n for shift in (-1, 0, 1)]
        return F.percentile_approx(self.inside(), [min(max(share, 0.0), 1.0) for share in shares], accuracy)

    def narrow(self, proposed: list[float], below: list[int], up_to: list[int]) -> None:
        passed = 0
        end = self.n
        for value, less, less_or_equal in zip(proposed, below, up_to):
            if self.rank <= less:
                self.high, end = value, less
                break
            if self.rank <= less_or_equal:
                self.value = value
                return
            self.low, passed = value, less_or_equal
        self.rank -= passed
        self.n = end - passed


def order_statistics(df: DataFrame, ranks: dict[str, list[int]], accuracy: int = ACCURACY) -> dict[str, list[float | None]]:
    """The ``k``-th smallest value of each named column for each ``k`` listed, counted from 1.

    Nulls do not count and NaN is the greatest value.  A rank below 1 or beyond the
    number of values gives None.  ``df`` is read twice per round, with a round or two for
    millions of rows and three for billions, so pass a stored table.
    """
    if not ranks:
        return {}
    counts = df.agg(*[F.count(f"`{c}`").alias(str(i)) for i, c in enumerate(ranks)]).first()
    searches = {c: [_Search(c, k, n) for k in ks] for n, (c, ks) in zip(counts, ranks.items())}
    while left := [s for of in searches.values() for s in of if s.value is None and 1 <= s.rank <= s.n]:
        proposed = [sorted(set(x)) for x in df.agg(*[s.proposals(accuracy).alias(str(i)) for i, s in enumerate(left)]).first()]
        tests = []
        for search, values in zip(left, proposed):
            inside = search.inside()
            tests += [F.count_if(inside < F.lit(v)) for v in values] + [F.count_if(inside <= F.lit(v)) for v in values]
        found = list(df.agg(*[test.alias(str(i)) for i, test in enumerate(tests)]).first())
        for search, values in zip(left, proposed):
            k = len(values)
            search.narrow(values, found[:k], found[k : 2 * k])
            del found[: 2 * k]
    return {c: [s.value for s in of] for c, of in searches.items()}
