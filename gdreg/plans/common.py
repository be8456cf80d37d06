"""Shared pieces of the jobs: current training rows, the serving model, output frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.ml.regression import GDRegression
from gdreg.operators.scoring import dot
from gdreg.session import work_dir
from gdreg.sources.models import current_model
from gdreg.sources.observations import current_observations, training_rows

D = 3
TERMS = [f"w{j}" for j in range(D)] + ["intercept"]


def valid_observations(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Valid current observations: ``obs_id, features, label`` plus ``extra``."""
    obs = current_observations(spark, data_dir, columns=["features", "label", *extra])
    return training_rows(obs, D).select("obs_id", "features", "label", *extra)


def fit(rows: DataFrame, **params):
    """Fit ``GDRegression`` on rows already validated to 3 finite features."""
    params.setdefault("numFeatures", D)
    params.setdefault("handleInvalid", "skip")
    return GDRegression(**params).fit(rows)


def estimate_rows(model, terms=TERMS):
    coef = list(model.coefficients.toArray())
    return list(zip(terms, [float(c) for c in coef] + [float(model.intercept)]))


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, name)


def with_current_prediction(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Append ``prediction`` from the serving three-feature model."""
    m = current_model(spark, data_dir, D)
    return rows.withColumn("prediction", dot(F.col("features"), m.coefficients, m.intercept))
