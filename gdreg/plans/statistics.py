"""Descriptive statistics of the training rows, all single aggregate passes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.functions.dates import utc_month
from gdreg.operators.descent import scaling
from gdreg.operators.moments import collect_moments
from gdreg.plans.common import TERMS, valid_observations
from gdreg.plans.quality import SPARSE_DIM, valid_sparse_rows
from gdreg.sources.tables import read_table

VARIABLES = ["x0", "x1", "x2", "label"]
QUARTILES = [0.25, 0.5, 0.75]
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _dense(spark, data_dir) -> DataFrame:
    rows = valid_observations(spark, data_dir)
    return rows.select(*[F.get("features", j).alias(f"x{j}") for j in range(3)], "label")


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of each feature and the label."""
    rows = _dense(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("n")]
    for v in VARIABLES:
        aggs += [
            F.avg(v).alias(f"{v}_mean"),
            F.stddev_samp(v).alias(f"{v}_sd"),
            F.min(v).alias(f"{v}_min"),
            F.max(v).alias(f"{v}_max"),
        ]
    wide = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(v).alias("term"),
            F.col("n").alias("n"),
            F.col(f"{v}_mean").alias("mean"),
            F.when(F.col("n") >= 2, F.col(f"{v}_sd")).alias("stddev"),
            F.col(f"{v}_min").alias("min"),
            F.col(f"{v}_max").alias("max"),
        )
        for v in VARIABLES
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def gram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of ``a_i·a_j`` for ``a = (x0, x1, x2, 1, label)``, ``i ≤ j``."""
    rows = _dense(spark, data_dir)
    a = [F.col("x0"), F.col("x1"), F.col("x2"), F.lit(1.0), F.col("label")]
    pairs = [(i, j) for i in range(5) for j in range(i, 5)]
    wide = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(a[i] * a[j]).alias(f"g{i}_{j}") for i, j in pairs],
    )
    structs = [
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 F.col(f"g{i}_{j}").alias("mean_product"), F.col("n").alias("n"))
        for i, j in pairs
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of (x0, x1, x2, label); null without variance."""
    rows = _dense(spark, data_dir)
    pairs = [(a, b) for i, a in enumerate(VARIABLES) for b in VARIABLES[i + 1:]]
    aggs = [F.var_pop(v).alias(f"var_{v}") for v in VARIABLES]
    aggs += [F.corr(a, b).alias(f"r_{a}_{b}") for a, b in pairs]
    wide = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"),
            F.when((F.col(f"var_{a}") > 0) & (F.col(f"var_{b}") > 0), F.col(f"r_{a}_{b}"))
            .alias("correlation"),
        )
        for a, b in pairs
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def _moments(spark, data_dir):
    rows = _dense(spark, data_dir)
    return collect_moments(rows, VARIABLES)


def hessian_condition_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eigenvalues of ``E[a aᵀ]`` for standardized ``a = (z0, z1, z2, 1)``."""
    m = _moments(spark, data_dir)
    n = int(m.n)
    if n == 0:
        raise ValueError("no valid rows")
    shift, scale = scaling(m.n, m.mean[:3], np.diagonal(m.cov)[:3], True, True)
    ez = (m.mean[:3] - shift) * scale
    czz = m.cov[:3, :3] * scale[:, None] * scale[None, :]
    h = np.zeros((4, 4))
    h[:3, :3] = czz + np.outer(ez, ez)
    h[:3, 3] = h[3, :3] = ez
    h[3, 3] = 1.0
    eig = np.linalg.eigvalsh(h)
    lo, hi = float(eig[0]), float(eig[-1])
    return spark.createDataFrame(
        [(hi, lo, hi / lo if lo > 0 else None, n)],
        "max_eigenvalue double, min_eigenvalue double, condition_number double, n bigint",
    )


def normal_equation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact least-squares coefficients from the centred moments (one pass)."""
    m = _moments(spark, data_dir)
    cxx = m.cov[:3, :3]
    cxy = m.cov[:3, 3]
    w = np.linalg.solve(cxx, cxy)
    b = m.mean[3] - m.mean[:3] @ w
    rows = list(zip(TERMS, [float(v) for v in w] + [float(b)]))
    return spark.createDataFrame(rows, "term string, estimate double")


def sparse_feature_stats(spark: SparkSession, data_dir: str, dim: int = SPARSE_DIM) -> DataFrame:
    """Presence count, mean and sample stddev of every sparse feature (absent = 0).

    The stored entries are exploded and aggregated per feature index with
    centred aggregates; the implicit zeros are then merged in exactly, so no
    row is ever made dense.  Popular features are combined on the map side.
    """
    rows = valid_sparse_rows(spark, data_dir, dim)
    n_rows = rows.count()
    entries = rows.select(
        F.explode(F.arrays_zip(F.col("features.indices").alias("i"),
                               F.col("features.values").alias("v"))).alias("e")
    ).select(F.col("e.i").alias("feature"), F.col("e.v").alias("v"))
    per = entries.groupBy("feature").agg(
        F.count(F.lit(1)).alias("p"), F.avg("v").alias("mp"), F.var_pop("v").alias("vp")
    )
    features = spark.range(dim).select(F.col("id").cast("int").alias("feature"))
    n = F.lit(float(n_rows))
    p = F.coalesce(F.col("p"), F.lit(0)).cast("double")
    mp = F.coalesce(F.col("mp"), F.lit(0.0))
    m2 = F.coalesce(F.col("vp"), F.lit(0.0)) * p + mp * mp * p * (n - p) / n
    return features.join(per, "feature", "left").select(
        "feature",
        F.coalesce(F.col("p"), F.lit(0)).cast("bigint").alias("n_present"),
        (mp * p / n).alias("mean") if n_rows else F.lit(None).cast("double").alias("mean"),
        (F.sqrt(m2 / (n - 1)) if n_rows >= 2 else F.lit(None).cast("double")).alias("stddev"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each feature and the label (rank error ≤ n/10⁴)."""
    rows = _dense(spark, data_dir)
    q = F.array(*[F.lit(p) for p in QUARTILES])
    wide = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(v, q, QUANTILE_ACCURACY).alias(v) for v in VARIABLES],
    )
    structs = [
        F.struct(F.lit(v).alias("column"), F.lit(p).alias("p"),
                 F.get(F.col(v), k).alias("value"), F.col("n").alias("n"))
        for v in VARIABLES
        for k, p in enumerate(QUARTILES)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct units (HyperLogLog++, 1% target error) and exact rows per month."""
    obs = read_table(spark, data_dir, "observations").select("unit_key", "observed_at")
    return (
        obs.where(F.col("observed_at").isNotNull())
        .groupBy(utc_month("observed_at").alias("month"))
        .agg(
            F.approx_count_distinct("unit_key", 0.01).alias("approx_units"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
