"""The stored model registry (``models`` table).

The registry is small: one row per stored model.  Jobs that need a single
model bring its coefficients to the driver (their size is the model's own
feature count); jobs that score many rows against many models join the
registry, broadcasting it only after checking its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.sources.tables import read_table

# Registries larger than this many rows are joined by shuffle, not broadcast.
BROADCAST_MODEL_ROWS = 100_000
# Registries whose coefficient arrays hold more values than this are not broadcast.
BROADCAST_MODEL_VALUES = 20_000_000


@dataclass(frozen=True)
class StoredModel:
    model_id: int
    coefficients: tuple
    intercept: float
    fit_intercept: bool
    num_features: int


def _to_model(row) -> StoredModel:
    return StoredModel(
        model_id=int(row["model_id"]),
        coefficients=tuple(float(v) for v in row["coefficients"]),
        intercept=float(row["intercept"]),
        fit_intercept=bool(row["fit_intercept"]),
        num_features=int(row["num_features"]),
    )


def current_model(spark: SparkSession, data_dir: str, num_features: int = 3) -> StoredModel:
    """The serving model: active, ``num_features`` wide, highest ``model_id``."""
    rows = (
        read_table(spark, data_dir, "models")
        .where((F.col("status") == "active") & (F.col("num_features") == num_features))
        .orderBy(F.col("model_id").desc())
        .limit(1)
        .collect()
    )
    if not rows:
        raise ValueError(f"no active model with {num_features} features")
    return _to_model(rows[0])


def newest_model(spark: SparkSession, data_dir: str, num_features: int) -> StoredModel:
    """The model with ``num_features`` features and the highest ``model_id``."""
    rows = (
        read_table(spark, data_dir, "models")
        .where(F.col("num_features") == num_features)
        .orderBy(F.col("model_id").desc())
        .limit(1)
        .collect()
    )
    if not rows:
        raise ValueError(f"no model with {num_features} features")
    return _to_model(rows[0])


def model_by_id(spark: SparkSession, data_dir: str, model_id: int) -> StoredModel:
    rows = read_table(spark, data_dir, "models").where(F.col("model_id") == model_id).collect()
    if not rows:
        raise ValueError(f"no model {model_id}")
    return _to_model(rows[0])


def model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry as a join side, broadcast when its size is within bounds."""
    models = read_table(spark, data_dir, "models").select(
        "model_id", "num_features", "coefficients", "intercept"
    )
    size = models.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size("coefficients")).alias("values")
    ).first()
    if size["n"] <= BROADCAST_MODEL_ROWS and (size["values"] or 0) <= BROADCAST_MODEL_VALUES:
        return F.broadcast(models)
    return models
