"""Errors of many stored linear models on the same rows.

Squared errors and gradients of a linear model are functions of the rows' moments, so
:func:`moment_metrics` needs one aggregate pass over the rows, whatever the number of
models, and then a projection of the models table.  Absolute errors are not: for them
each block of rows is multiplied with a matrix of many models' weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gdreg.operators.moments import Moments

#: Models whose weights are in memory at once; a larger registry takes several passes.
MODELS_AT_ONCE = 100_000
#: Errors that a task computes at once, rows times models.
ERRORS_AT_ONCE = 1 << 21


def _dot(left: list, right: list) -> Column:
    return reduce(lambda total, term: total + term, [F.lit(float(b)) * a for a, b in zip(left, right)], F.lit(0.0))


def moment_metrics(models: DataFrame, moments: Moments) -> DataFrame:
    """Append ``n``, ``mse``, ``r2`` and ``gradient`` (intercept last) on the rows behind ``moments``.

    ``models`` has ``coefficients``, one for each feature, and ``intercept``; the last variable
    of ``moments`` is the label.  ``r2`` is null when the labels do not vary.
    """
    d = moments.p - 1
    w = [F.get("coefficients", j) for j in range(d)]
    bias = _dot(w, moments.mean[:d]) + F.col("intercept") - float(moments.mean[d])
    # Covariance of the error with each feature, and with the label.
    shared = [_dot(w, moments.cov[i, :d]) - float(moments.cov[i, d]) for i in range(d + 1)]
    spread = reduce(lambda total, i: total + w[i] * shared[i], range(d), -shared[d])
    staged = models.select("*", bias.alias("_bias"), F.array(*shared[:d]).alias("_shared"), F.greatest(spread, F.lit(0.0)).alias("_spread"))
    mse = F.col("_spread") + F.col("_bias") * F.col("_bias")
    gradient = [F.get("_shared", i) + F.col("_bias") * float(moments.mean[i]) for i in range(d)]
    label_spread = float(moments.cov[d, d])
    return staged.select(
        *models.columns, F.lit(int(moments.n)).cast("long").alias("n"), mse.alias("mse"),
        (F.lit(1.0) - mse / label_spread if label_spread > 0 else F.lit(None).cast("double")).alias("r2"),
        F.array(*gradient, F.col("_bias")).alias("gradient"),
    )


def _in_blocks(rows: DataFrame, models: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """``kernel(batches, ids, weights, intercepts)`` over the rows, for each block of models."""
    stream, found = models.select("model_id", "coefficients", "intercept").toLocalIterator(), []
    while some := list(islice(stream, MODELS_AT_ONCE)):
        ids = np.array([m["model_id"] for m in some])
        weights, intercepts = np.array([m["coefficients"] for m in some]).T, np.array([m["intercept"] for m in some])
        found.append(rows.select("features", "label").mapInArrow(lambda batches, of=(ids, weights, intercepts): kernel(batches, *of), schema))
    if not found:
        return rows.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found)


def _errors(batches: Iterator[pa.RecordBatch], weights: np.ndarray, intercepts: np.ndarray) -> Iterator[np.ndarray]:
    """Absolute errors, rows by models, for bounded slices of the rows."""
    step = max(1, ERRORS_AT_ONCE // len(intercepts))
    for batch in batches:
        x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(weights))
        y = batch.column(1).to_numpy(zero_copy_only=False)
        for start in range(0, len(y), step):
            part = slice(start, start + step)
            yield np.abs(x[part] @ weights + intercepts - y[part, None])


def mean_absolute_errors(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``model_id, mae`` of each model over rows of finite ``features`` and ``label``."""

    def kernel(batches, ids, weights, intercepts):
        n, total = 0, np.zeros(len(ids))
        for errors in _errors(batches, weights, intercepts):
            n += len(errors)
            total += errors.sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.full(len(ids), n)), pa.array(total)], ["model_id", "n", "total"])

    sums = _in_blocks(rows, models, kernel, "model_id long, n long, total double")
    return sums.groupBy("model_id").agg((F.sum("total") / F.sum("n")).alias("mae"))


def absolute_errors(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``model_id, abs_error`` for each row and model, for order statistics of the errors."""

    def kernel(batches, ids, weights, intercepts):
        for errors in _errors(batches, weights, intercepts):
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(ids, len(errors))), pa.array(errors.ravel())], ["model_id", "abs_error"])

    return _in_blocks(rows, models, kernel, "model_id long, abs_error double")
