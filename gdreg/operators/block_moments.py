"""Moments of wide feature vectors for each mini-batch, by matrix products over row blocks.

For a few features Spark's own aggregates are best (see ``moments``); for wide vectors they
would need an expression for each feature or pair.  Here a task turns blocks of rows into
matrices and emits sums, which are added up by batch and position.  Dense values are taken
relative to the medians of a few rows, so that the sums stay accurate for features whose
mean is large next to their spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gdreg.operators.moments import Moments, Spread

_SAMPLE_ROWS = 100
#: A variance below this share of the mean square is rounding error of a constant.
_ROUNDING = 1e-13


def _sums_by_batch(rows: DataFrame, sums_of, num_batches: int, length: int) -> np.ndarray:
    """``sums_of(batch, held)`` added up over all tasks, one row of ``length`` for each batch.

    ``held`` picks the rows of one mini-batch from an Arrow batch.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for b in np.unique(ids).tolist():
                sums = sums_of(batch, np.flatnonzero(ids == b))
                totals[b] = totals[b] + sums if b in totals else sums
        for b, sums in totals.items():
            held = np.flatnonzero(sums)
            columns = [pa.array(np.full(len(held), b), pa.int32()), pa.array(held, pa.int32()), pa.array(sums[held])]
            yield pa.RecordBatch.from_arrays(columns, ["batch_id", "pos", "value"])

    parts = rows.select("batch_id", "features", "label").mapInArrow(kernel, "batch_id int, pos int, value double")
    found = np.zeros((num_batches, length))
    for row in parts.groupBy("batch_id", "pos").agg(F.sum("value").alias("value")).collect():
        found[row["batch_id"], row["pos"]] = row["value"]
    return found


def _dense_block(batch: pa.RecordBatch, held: np.ndarray, center: np.ndarray) -> np.ndarray:
    x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(center) - 1)
    return np.column_stack([x[held], batch.column(2).to_numpy(zero_copy_only=False)[held]]) - center


def _center(rows: DataFrame, d: int) -> np.ndarray:
    sample = [[*row["features"], row["label"]] for row in rows.select("features", "label").take(_SAMPLE_ROWS)]
    return np.median(sample, axis=0) if sample else np.zeros(d + 1)


def _spread(n: np.ndarray, first: np.ndarray, second: np.ndarray, center: np.ndarray) -> Spread:
    held = np.maximum(n, 1)[:, None]
    mean, square = first / held, second / held
    var = square - mean * mean
    return Spread(n, np.where(n[:, None] > 0, mean + center, 0.0), np.where(var > _ROUNDING * square, var, 0.0))


def dense_spread(rows: DataFrame, d: int, num_batches: int) -> Spread:
    """Counts, means and variances of ``features`` (``d`` finite values) and ``label`` by ``batch_id``."""
    center = _center(rows, d)

    def sums_of(batch, held):
        block = _dense_block(batch, held, center)
        return np.concatenate([[len(held)], block.sum(axis=0), (block * block).sum(axis=0)])

    sums = _sums_by_batch(rows, sums_of, num_batches, 2 * d + 3)
    return _spread(sums[:, 0], sums[:, 1 : d + 2], sums[:, d + 2 :], center)


def sparse_spread(rows: DataFrame, d: int, num_batches: int) -> Spread:
    """The same for ``features`` of ``size, indices, values``, touching only the stored entries."""

    def sums_of(batch, held):
        part = batch.take(pa.array(held))
        index = part.column(1).field("indices").flatten().to_numpy(zero_copy_only=False)
        value = part.column(1).field("values").flatten().to_numpy(zero_copy_only=False)
        y = part.column(2).to_numpy(zero_copy_only=False)
        first, second = (np.bincount(index, value**power, minlength=d) for power in (1, 2))
        return np.concatenate([[len(y)], first, [y.sum()], second, [(y * y).sum()]])

    sums = _sums_by_batch(rows, sums_of, num_batches, 2 * d + 3)
    return _spread(sums[:, 0], sums[:, 1 : d + 2], sums[:, d + 2 :], np.zeros(d + 1))


def dense_moments(rows: DataFrame, d: int, num_batches: int) -> Moments:
    """Counts, means and covariances of ``features`` and ``label`` by ``batch_id``, shaped ``(1, num_batches)``."""
    center, p = _center(rows, d), d + 1
    upper = np.triu_indices(p)

    def sums_of(batch, held):
        block = _dense_block(batch, held, center)
        return np.concatenate([[len(held)], block.sum(axis=0), (block.T @ block)[upper]])

    sums = _sums_by_batch(rows, sums_of, num_batches, 1 + p + len(upper[0]))
    n = sums[:, 0]
    held = np.maximum(n, 1)[:, None]
    mean, cov = sums[:, 1 : p + 1] / held, np.zeros((num_batches, p, p))
    cov[:, upper[0], upper[1]] = sums[:, p + 1 :] / held
    cov[:, upper[1], upper[0]] = cov[:, upper[0], upper[1]]
    square = np.diagonal(cov, axis1=1, axis2=2)
    cov = cov - mean[:, :, None] * mean[:, None, :]
    constant = np.diagonal(cov, axis1=1, axis2=2) <= _ROUNDING * square
    cov[constant[:, :, None] | constant[:, None, :]] = 0.0
    return Moments(n[None], np.where(n[:, None] > 0, mean + center, 0.0)[None], cov[None])
