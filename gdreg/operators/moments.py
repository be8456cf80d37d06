"""First and second moments of numeric columns, in one distributed pass.

For columns ``v_0 .. v_{p-1}`` the pass returns the row count, the means and
the population covariance matrix.  The covariances come from Spark's
``covar_pop`` aggregate, which merges centred partial sums, so they stay
accurate when a column's mean is large next to its spread.  Grouped moments
(per batch, fold or unit) use the same aggregates after a ``groupBy``: each
group is combined on the map side before the shuffle, so a group holding a
large share of the rows costs no more than any other.

Every full-batch or mini-batch gradient of a least-squares problem is a
linear function of these moments, which is what the ``gram`` solver uses.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Counts, means and population covariances, with leading batch axes."""

    n: np.ndarray  # (...,)
    mean: np.ndarray  # (..., p)
    cov: np.ndarray  # (..., p, p)

    @property
    def p(self) -> int:
        return self.mean.shape[-1]


@dataclass
class Spread:
    """Counts, means and population variances of each batch, without covariances."""

    n: np.ndarray  # (k,)
    mean: np.ndarray  # (k, p)
    var: np.ndarray  # (k, p)

    @classmethod
    def of(cls, moments: Moments) -> "Spread":
        """The spread behind moments with batch axes ``(1, k)``."""
        return cls(moments.n[0], moments.mean[0], np.diagonal(moments.cov[0], axis1=-2, axis2=-1))

    def pooled(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Count, means and variances over all batches."""
        n = self.n.sum()
        share = self.n / max(n, 1)
        mean = share @ self.mean
        return n, mean, share @ (self.var + (self.mean - mean) ** 2)


def moment_aggregates(cols: list[Column], count: Column | None = None) -> list[Column]:
    """Aggregate expressions: ``n``, ``m{i}`` means and ``c{i}_{j}`` covariances.

    ``count`` overrides the row count, e.g. to count only rows that pass a
    check when the columns are gated with ``when``.
    """
    p = len(cols)
    aggs = [(F.count(F.lit(1)) if count is None else count).alias("n")]
    aggs += [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [
        F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}")
        for i in range(p)
        for j in range(i, p)
    ]
    return aggs


def moments_frame(df: DataFrame, cols: list, group_cols=()) -> DataFrame:
    """One row of moments per group (or one row overall)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    aggs = moment_aggregates(cols)
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def moments_from_rows(rows, p: int) -> Moments:
    """Stack collected moment rows into arrays with a leading row axis."""
    k = len(rows)
    n = np.zeros(k)
    mean = np.zeros((k, p))
    cov = np.zeros((k, p, p))
    for r, row in enumerate(rows):
        n[r] = row["n"]
        if not row["n"]:
            continue
        for i in range(p):
            mean[r, i] = row[f"m{i}"]
            for j in range(i, p):
                v = row[f"c{i}_{j}"]
                cov[r, i, j] = cov[r, j, i] = 0.0 if v is None else v
    return Moments(n, mean, cov)


def moments_from_pandas(pdf, p: int) -> Moments:
    """The same as ``moments_from_rows`` for a pandas frame of moment rows."""
    k = len(pdf)
    n = pdf["n"].to_numpy(dtype=float)
    mean = np.stack([pdf[f"m{i}"].to_numpy(dtype=float) for i in range(p)], axis=-1)
    cov = np.zeros((k, p, p))
    for i in range(p):
        for j in range(i, p):
            v = pdf[f"c{i}_{j}"].to_numpy(dtype=float)
            cov[:, i, j] = v
            cov[:, j, i] = v
    mean = np.nan_to_num(mean)
    cov = np.nan_to_num(cov)
    return Moments(n, mean, cov)


def collect_moments(df: DataFrame, cols: list) -> Moments:
    """Moments of ``cols`` over the whole frame, with no batch axis."""
    row = moments_frame(df, cols).first()
    m = moments_from_rows([row], len(cols))
    return Moments(m.n[0], m.mean[0], m.cov[0])


def merge_moments(m: Moments, axis: int = -1) -> Moments:
    """Combine moments along one batch axis (exact pooled formulas)."""
    n = m.n.sum(axis=axis)
    w = np.moveaxis(m.n, axis, -1)
    mean_b = np.moveaxis(m.mean, axis if axis >= 0 else axis - 1, -2)
    cov_b = np.moveaxis(m.cov, axis if axis >= 0 else axis - 2, -3)
    safe = np.where(n > 0, n, 1.0)
    mean = np.einsum("...k,...kp->...p", w, mean_b) / safe[..., None]
    dev = mean_b - mean[..., None, :]
    cov = (
        np.einsum("...k,...kpq->...pq", w, cov_b)
        + np.einsum("...k,...kp,...kq->...pq", w, dev, dev)
    ) / safe[..., None, None]
    return Moments(n, mean, cov)


def common_length(df: DataFrame, features_col: str) -> int:
    """The length of all feature vectors; raises when they differ or there are none."""
    size = F.when(F.col(features_col).isNotNull(), F.size(features_col))
    low, high = df.agg(F.min(size), F.max(size)).first()
    if low is None:
        raise ValueError("no rows with a feature vector")
    if low != high:
        raise ValueError(f"feature vectors have {low} to {high} elements; state the number of features to use")
    return int(low)


def feature_stats(df: DataFrame, features_col: str = "features", label_col: str | None = "label",
                  d: int | None = None) -> DataFrame:
    """Per-feature ``n, mean, stddev`` (sample), ``min``, ``max`` in one pass.

    One output row per feature position (``x0``, ``x1``, ...) and, when
    ``label_col`` is given, one for the label.  ``d`` defaults to the length
    that all feature vectors share.
    """
    if d is None:
        d = common_length(df, features_col)
    cols = [(f"x{j}", F.get(F.col(features_col), j).cast("double")) for j in range(d)]
    if label_col:
        cols.append(("label", F.col(label_col).cast("double")))
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, c in cols:
        aggs += [F.avg(c).alias(f"{name}_mean"), F.stddev_samp(c).alias(f"{name}_sd"),
                 F.min(c).alias(f"{name}_min"), F.max(c).alias(f"{name}_max")]
    structs = [F.struct(F.lit(name).alias("term"), F.col("n").alias("n"), F.col(f"{name}_mean").alias("mean"),
                        F.when(F.col("n") >= 2, F.col(f"{name}_sd")).alias("stddev"),
                        F.col(f"{name}_min").alias("min"), F.col(f"{name}_max").alias("max"))
               for name, _ in cols]
    return df.agg(*aggs).select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def gram_stats(df: DataFrame, d: int, features_col: str = "features", label_col: str = "label") -> DataFrame:
    """``mean(a_i·a_j)`` for ``a = (x_0..x_{d-1}, 1, label)`` and ``i ≤ j``, plus ``n``.

    These moments determine every full-batch least-squares gradient.
    """
    a = [F.get(F.col(features_col), j).cast("double") for j in range(d)]
    a += [F.lit(1.0), F.col(label_col).cast("double")]
    pairs = [(i, j) for i in range(len(a)) for j in range(i, len(a))]
    wide = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(a[i] * a[j]).alias(f"g{i}_{j}") for i, j in pairs])
    structs = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"g{i}_{j}").alias("mean_product"),
                        F.col("n").alias("n")) for i, j in pairs]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
