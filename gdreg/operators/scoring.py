"""Scoring feature vectors with linear models.

* :func:`dot` - a fixed model as an unrolled JVM expression (short vectors).
* :func:`registry_dot` - each row with the model it names, after a join with
  the model registry; widths may differ per model.
* :func:`sparse_dot` - sparse rows against a dense coefficient array,
  touching only the stored entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gdreg.functions.validation import is_finite


def dot(features: Column, coefficients, intercept: float = 0.0) -> Column:
    """``Σ coefficients[j]·features[j] + intercept``, summed left to right."""
    acc = None
    for j, c in enumerate(coefficients):
        term = F.lit(float(c)) * F.get(features, j)
        acc = term if acc is None else acc + term
    return acc + F.lit(float(intercept))


def registry_dot(features: Column, coefficients: Column, intercept: Column) -> Column:
    """Dot product of two equal-length array columns plus an intercept."""
    products = F.zip_with(coefficients, features, lambda c, x: c * x)
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v) + intercept


def request_status(features: Column, num_features: Column, known_model: Column) -> Column:
    """``unknown_model``, ``invalid_features`` or ``ok`` for a scoring request."""
    good = (
        features.isNotNull()
        & (F.size(features) == num_features)
        & F.coalesce(F.forall(features, lambda x: is_finite(x)), F.lit(False))
    )
    return (
        F.when(~known_model, F.lit("unknown_model"))
        .when(~good, F.lit("invalid_features"))
        .otherwise(F.lit("ok"))
    )


def sparse_valid(features: Column, dim: int) -> Column:
    """A sparse vector that is well formed for a ``dim``-wide model."""
    idx = features.getField("indices")
    val = features.getField("values")
    n = F.size(idx)
    increasing = F.forall(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: (i >= n) | (F.get(idx, i) > F.get(idx, i - 1)),
    )
    return (
        features.isNotNull()
        & (features.getField("size") == F.lit(dim))
        & idx.isNotNull()
        & val.isNotNull()
        & (F.size(idx) == F.size(val))
        & F.coalesce(F.forall(idx, lambda i: i.isNotNull() & (i >= 0) & (i < dim)), F.lit(False))
        & F.coalesce(increasing, F.lit(False))
        & F.coalesce(F.forall(val, lambda v: is_finite(v)), F.lit(False))
    )


def sparse_dot(features: Column, coefficients, intercept: float) -> Column:
    """``Σ values[k]·coefficients[indices[k]] + intercept`` over stored entries."""
    coef = F.array(*[F.lit(float(c)) for c in coefficients])
    entries = F.arrays_zip(features.getField("indices").alias("i"), features.getField("values").alias("v"))
    total = F.aggregate(
        entries,
        F.lit(0.0).cast("double"),
        lambda acc, e: acc + e.getField("v") * F.get(coef, e.getField("i")),
    )
    return total + F.lit(float(intercept))
