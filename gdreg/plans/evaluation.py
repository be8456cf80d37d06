"""Evaluation jobs: stored models against the training rows.

Jobs over all stored models take squared errors and gradients from the rows'
moments and absolute errors from products of row blocks with many models'
weights, so neither the plan nor the passes over the data grow with the registry.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.functions.hashing import bucket
from gdreg.functions.validation import valid_vector, vector_element
from gdreg.operators.gradient import block_sums, sparse_block_sums
from gdreg.operators.metrics import regression_metrics
from gdreg.operators.model_errors import absolute_errors, mean_absolute_errors, moment_metrics
from gdreg.operators.moments import Moments, collect_moments
from gdreg.plans.common import D, TERMS, valid_observations, with_current_prediction
from gdreg.plans.quality import SPARSE_DIM, valid_sparse_rows
from gdreg.session import stored
from gdreg.sources.models import newest_model
from gdreg.sources.observations import current_observations
from gdreg.sources.tables import read_table

QUANTILE_ACCURACY = 10000
RESIDUAL_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored three-feature models, any status."""
    models = read_table(spark, data_dir, "models").where(F.col("num_features") == D)
    return models.select("model_id", "coefficients", "intercept")


def _observation_moments(rows: DataFrame) -> Moments:
    moments = collect_moments(rows, [vector_element("features", j) for j in range(D)] + [F.col("label")])
    if not moments.n:
        raise ValueError("no valid observations to evaluate models on")
    return moments


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MSE, RMSE, MAE and R² of every stored three-feature model."""
    models = _stored_models(spark, data_dir)
    rows = stored(valid_observations(spark, data_dir).select("features", "label"), "evaluation-rows")
    found = moment_metrics(models, _observation_moments(rows)).join(mean_absolute_errors(rows, models), "model_id")
    return found.select("model_id", "n", "mse", F.sqrt("mse").alias("rmse"), "mae", "r2")


def _gradient_rows(agg: DataFrame, keys) -> DataFrame:
    structs = [
        F.struct(F.lit(t).alias("term"), (F.col(f"s{j}") / F.col("n")).alias("gradient"))
        for j, t in enumerate(TERMS)
    ]
    return agg.select(*keys, (F.col("sq") / (F.lit(2.0) * F.col("n"))).alias("loss"), "n",
                      F.explode(F.array(*structs)).alias("_g")).select(
        *keys, "_g.term", "_g.gradient", "loss", "n")


def _gradient_aggs():
    r = F.col("prediction") - F.col("label")
    xs = [vector_element("features", j) for j in range(D)] + [F.lit(1.0)]
    return [F.count(F.lit(1)).alias("n"), F.sum(r * r).alias("sq")] + [
        F.sum(r * x).alias(f"s{j}") for j, x in enumerate(xs)
    ]


def loss_gradient_at_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and gradient of every stored three-feature model, from one pass over the rows."""
    found = moment_metrics(_stored_models(spark, data_dir), _observation_moments(valid_observations(spark, data_dir)))
    terms = F.arrays_zip(F.array(*[F.lit(t) for t in TERMS]).alias("term"), F.col("gradient").alias("gradient"))
    return found.select("model_id", (F.col("mse") / 2).alias("loss"), "n", F.inline(terms)).select("model_id", "term", "gradient", "loss", "n")


def per_batch_loss_gradient(spark: SparkSession, data_dir: str, num_batches: int = 10) -> DataFrame:
    """Loss and gradient of the serving model on each mini-batch ``h('batch', obs_id) mod 10``."""
    rows = with_current_prediction(spark, data_dir, valid_observations(spark, data_dir))
    rows = rows.withColumn("batch_id", bucket("batch", F.col("obs_id"), num_batches))
    agg = rows.groupBy("batch_id").agg(*_gradient_aggs())
    return _gradient_rows(agg, ["batch_id"]).select("batch_id", "term", "gradient", "loss", "n")


def metrics_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, RMSE, MAE and bias of the serving model for every unit."""
    rows = with_current_prediction(spark, data_dir, valid_observations(spark, data_dir, extra=["unit_key"]))
    return regression_metrics(rows, "label", "prediction", ["unit_key"]).select(
        "unit_key", "n", "rmse", "mae", "bias")


def metrics_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily (UTC observation day) n, MSE, RMSE, MAE and R² of the serving model."""
    from gdreg.functions.dates import utc_day

    rows = valid_observations(spark, data_dir, extra=["observed_at"]).where(F.col("observed_at").isNotNull())
    rows = with_current_prediction(spark, data_dir, rows).withColumn("day", utc_day("observed_at"))
    return regression_metrics(rows, "label", "prediction", ["day"]).select(
        "day", "n", "mse", "rmse", "mae", "r2")


def residuals_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and residual (label − prediction) for every valid training row."""
    rows = with_current_prediction(spark, data_dir, valid_observations(spark, data_dir, extra=["unit_key"]))
    return rows.select("obs_id", "unit_key", "prediction",
                       (F.col("label") - F.col("prediction")).alias("residual"))


def predict_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving model's prediction for every current observation (null if unscorable)."""
    obs = current_observations(spark, data_dir, columns=["features"])
    scored = with_current_prediction(spark, data_dir, obs)
    return scored.select(
        "obs_id", F.when(valid_vector("features", D), F.col("prediction")).alias("prediction"))


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate residual quantiles of the serving model (rank error ≤ n/10⁴)."""
    rows = with_current_prediction(spark, data_dir, valid_observations(spark, data_dir))
    res = F.col("label") - F.col("prediction")
    wide = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(res, F.array(*[F.lit(p) for p in RESIDUAL_PROBS]), QUANTILE_ACCURACY).alias("q"),
    )
    structs = [F.struct(F.lit(p).alias("p"), F.get(F.col("q"), k).alias("value"), F.col("n").alias("n"))
               for k, p in enumerate(RESIDUAL_PROBS)]
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def approx_median_abs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median absolute error of every stored three-feature model."""
    errors = absolute_errors(valid_observations(spark, data_dir), _stored_models(spark, data_dir))
    return errors.groupBy("model_id").agg(
        F.percentile_approx("abs_error", 0.5, QUANTILE_ACCURACY).alias("median_abs_error"),
        F.count(F.lit(1)).alias("n"),
    )


def _term_gradient_frame(spark, out: dict, d: int) -> DataFrame:
    terms = [f"w{j}" for j in range(d)] + ["intercept"]
    grads = [float(v) for v in out["grad_w"]] + [float(out["grad_b"])]
    rows = [(t, g, float(out["loss"]), out["n"]) for t, g in zip(terms, grads)]
    return spark.createDataFrame(rows, "term string, gradient double, loss double, n bigint")


EMBEDDING_DIM = 64
EMBEDDING_WEIGHT = 0.01


def block_gradient_embeddings(spark: SparkSession, data_dir: str, block_size: int = 4096) -> DataFrame:
    """Loss and gradient of a fixed 64-feature model over embedding rows, by block products."""
    rows = read_table(spark, data_dir, "embeddings").select("embedding", "label")
    rows = rows.where(valid_vector(F.col("embedding").cast("array<double>"), EMBEDDING_DIM)
                      & F.col("label").isNotNull())
    w = np.full(EMBEDDING_DIM, EMBEDDING_WEIGHT)
    out = block_sums(rows, "embedding", "label", EMBEDDING_DIM, w, 0.0, block_size=block_size)
    return _term_gradient_frame(spark, out, EMBEDDING_DIM)


def block_gradient_sparse(spark: SparkSession, data_dir: str, block_size: int = 4096) -> DataFrame:
    """Loss and gradient of the newest 1000-feature model over valid sparse rows."""
    model = newest_model(spark, data_dir, SPARSE_DIM)
    rows = valid_sparse_rows(spark, data_dir, SPARSE_DIM).select("features", "label")
    out = sparse_block_sums(rows, "features", "label", SPARSE_DIM, np.array(model.coefficients),
                            model.intercept, block_size)
    return _term_gradient_frame(spark, out, SPARSE_DIM)
