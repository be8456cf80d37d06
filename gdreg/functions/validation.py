"""Validation of feature vectors and labels.

A training row is usable when its feature vector is non-null, has the
expected length and holds only finite values, and its label is finite.  For
short vectors the element checks are unrolled so they stay inside
whole-stage code generation; long vectors use ``forall``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNROLL_LIMIT = 16
INF = float("inf")


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when ``c`` is non-null and neither NaN nor infinite (never null)."""
    c = _as_column(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def vector_element(features, j: int) -> Column:
    """Element ``j`` (from 0) of an array column, null when out of range."""
    return F.get(_as_column(features), j).cast("double")


def all_elements_finite(features, d: int | None = None) -> Column:
    """Every element finite.  ``d`` unrolls the test for short vectors."""
    features = _as_column(features)
    if d is not None and d <= _UNROLL_LIMIT:
        cond = F.lit(True)
        for j in range(d):
            cond = cond & is_finite(F.get(features, j))
        return cond
    return F.forall(features, lambda x: is_finite(x))


def valid_vector(features, d) -> Column:
    """Non-null, length ``d`` (an int or a column) and all elements finite."""
    features = _as_column(features)
    if isinstance(d, int):
        return (
            features.isNotNull()
            & (F.size(features) == F.lit(d))
            & all_elements_finite(features, d)
        )
    return (
        features.isNotNull()
        & (F.size(features) == d)
        & F.coalesce(all_elements_finite(features), F.lit(False))
    )


def valid_label(label) -> Column:
    return is_finite(label)


def observation_status(features="features", label="label", d: int = 3) -> Column:
    """First failing check of a dense training row, or ``'ok'``."""
    features = _as_column(features)
    label = _as_column(label)
    return (
        F.when(features.isNull(), F.lit("null_features"))
        .when(F.size(features) != F.lit(d), F.lit("wrong_length"))
        .when(~all_elements_finite(features, d), F.lit("bad_element"))
        .when(~is_finite(label), F.lit("bad_label"))
        .otherwise(F.lit("ok"))
    )
