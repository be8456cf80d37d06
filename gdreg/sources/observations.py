"""Dense training rows from the ``observations`` table.

An observation may be delivered several times; the copy with the latest
``loaded_at`` is the current one.  A row trains a model only when its feature
vector has exactly ``d`` finite elements and its label is finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.functions.validation import valid_label, valid_vector, vector_element
from gdreg.sources.tables import latest_copy, read_table

NUM_FEATURES = 3


def current_observations(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """One row per ``obs_id``: its copy with the latest ``loaded_at``."""
    obs = read_table(spark, data_dir, "observations")
    if columns is not None:
        keep = ["obs_id", "loaded_at"] + [c for c in columns if c not in ("obs_id", "loaded_at")]
        obs = obs.select(*keep)
    return latest_copy(obs, "obs_id", "loaded_at")


def valid_training_row(d: int = NUM_FEATURES):
    return valid_vector("features", d) & valid_label("label")


def training_rows(obs: DataFrame, d: int = NUM_FEATURES) -> DataFrame:
    """Keep valid rows of a de-duplicated observation frame."""
    return obs.where(valid_training_row(d))


def with_feature_columns(df: DataFrame, d: int = NUM_FEATURES, prefix: str = "x") -> DataFrame:
    """Append one double column per feature position: ``x0``, ``x1``, ..."""
    return df.select(
        "*", *[vector_element("features", j).alias(f"{prefix}{j}") for j in range(d)]
    )


def dense_training_rows(
    spark: SparkSession, data_dir: str, extra_columns=(), d: int = NUM_FEATURES
) -> DataFrame:
    """Valid current observations as ``x0..x{d-1}``, ``label`` plus extras.

    Only the columns needed are read from Parquet; the copy choice runs on
    ``obs_id`` before validation, as validity is judged on the current copy.
    """
    cols = ["features", "label", *extra_columns]
    obs = current_observations(spark, data_dir, columns=cols)
    rows = training_rows(obs, d)
    return rows.select(
        *[c for c in ("obs_id", *extra_columns)],
        *[vector_element("features", j).alias(f"x{j}") for j in range(d)],
        F.col("label").cast("double").alias("label"),
    )
