"""Reproducible synthetic regression data keyed by row ids.

Everything derives from the row key through ``h(tag, key)`` (see
``functions.hashing``), so a row's features, noise, batch and split are the
same whatever the partitioning, order or number of copies, and the whole job
is a projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gdreg.functions.hashing import DEFAULT_SEED, bucket, uniform

# The hidden model every synthetic dataset plants by default.
HIDDEN_WEIGHTS = (1.5, 0.3, -0.7)
HIDDEN_INTERCEPT = 0.0


def random_features(
    df: DataFrame, id_col: str, d: int = 3, seed: int = DEFAULT_SEED, out_col: str = "features"
) -> DataFrame:
    """Add ``features = [u('x0', id), ..., u('x{d-1}', id)]``, uniform on [0, 1)."""
    key = F.col(id_col)
    return df.withColumn(out_col, F.array(*[uniform(f"x{j}", key, seed) for j in range(d)]))


def linear_combination(xs: list[Column], weights, intercept: float = 0.0) -> Column:
    """``w0·x0 + w1·x1 + ... + intercept`` summed left to right."""
    acc = None
    for w, x in zip(weights, xs):
        term = F.lit(float(w)) * x
        acc = term if acc is None else acc + term
    return acc + F.lit(float(intercept))


def linear_labels(
    df: DataFrame,
    weights=HIDDEN_WEIGHTS,
    intercept: float = HIDDEN_INTERCEPT,
    noise: float = 0.0,
    id_col: str | None = None,
    seed: int = DEFAULT_SEED,
    features_col: str = "features",
    out_col: str = "label",
) -> DataFrame:
    """Plant a model: ``label = x·w + b + e`` with ``e = (u('noise') - 0.5)·2·noise``."""
    xs = [F.get(F.col(features_col), j) for j in range(len(weights))]
    label = linear_combination(xs, weights, intercept)
    if noise:
        if id_col is None:
            raise ValueError("noise needs id_col to stay reproducible")
        e = (uniform("noise", F.col(id_col), seed) - F.lit(0.5)) * F.lit(2.0) * F.lit(float(noise))
        label = label + e
    return df.withColumn(out_col, label)


def assign_batches(
    df: DataFrame, key_col: str, num_batches: int, seed: int = DEFAULT_SEED, out_col: str = "batch_id"
) -> DataFrame:
    """Add ``batch_id = h('batch', key) mod num_batches``; equal keys share a batch."""
    return df.withColumn(out_col, bucket("batch", F.col(key_col), num_batches, seed))


def holdout_split(
    df: DataFrame, id_col: str, test_every: int = 5, seed: int = DEFAULT_SEED, out_col: str = "split"
) -> DataFrame:
    """Add ``split = 'test'`` when ``h('split', id) mod test_every = 0``, else ``'train'``."""
    b = bucket("split", F.col(id_col), test_every, seed)
    return df.withColumn(out_col, F.when(b == 0, F.lit("test")).otherwise(F.lit("train")))


def assign_folds(
    df: DataFrame, id_col: str, num_folds: int, seed: int = DEFAULT_SEED, out_col: str = "fold"
) -> DataFrame:
    """Add ``fold = h('fold', id) mod num_folds``."""
    return df.withColumn(out_col, bucket("fold", F.col(id_col), num_folds, seed))
