"""Serving jobs: scoring requests, model registry, model export and pipelines."""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.functions.dates import utc_day
from gdreg.ml.regression import GDRegression, GDRegressionModel
from gdreg.operators.scoring import registry_dot, request_status, sparse_dot, sparse_valid
from gdreg.plans.common import output_dir
from gdreg.plans.quality import RAW_INPUTS, SPARSE_DIM
from gdreg.session import checkpoint_root
from gdreg.sources.models import model_lookup, newest_model
from gdreg.sources.tables import distinct_by_key, earliest_copy, read_table

LATE_AFTER_SECONDS = 600


def scored_requests(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Each request's first copy with ``status`` and ``prediction``.

    The registry is joined as a broadcast when its size is within bounds, so
    a model that receives most requests does not skew a shuffle.
    """
    if requests is None:
        requests = earliest_copy(
            read_table(spark, data_dir, "score_requests").select("req_id", "model_id", "features", "received_at"),
            "req_id", "received_at")
    return score_against_registry(requests, model_lookup(spark, data_dir))


def score_against_registry(requests: DataFrame, models: DataFrame) -> DataFrame:
    joined = requests.join(models.withColumnRenamed("model_id", "_mid"),
                           F.col("model_id") == F.col("_mid"), "left")
    status = request_status(F.col("features"), F.col("num_features"), F.col("_mid").isNotNull())
    pred = registry_dot(F.col("features"), F.col("coefficients"), F.col("intercept"))
    return joined.select(
        "req_id", "model_id",
        F.when(status == "ok", pred).alias("prediction"),
        status.alias("status"),
    )


def score_requests_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score each request with the model it names; write predictions and a quarantine."""
    out = output_dir(spark, "scored_requests", out_dir)
    scored = scored_requests(spark, data_dir)
    route = F.when(F.col("status") == "ok", F.lit("predictions")).otherwise(F.lit("quarantine"))
    scored.withColumn("route", route).write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("req_id", "model_id", "prediction", "status")


def prediction_summary_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, scored requests and prediction range for each requested model id."""
    scored = scored_requests(spark, data_dir)
    ok = F.col("status") == "ok"
    return scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(ok, 1)).alias("n_scored"),
        F.avg(F.when(ok, F.col("prediction"))).alias("mean_prediction"),
        F.min(F.when(ok, F.col("prediction"))).alias("min_prediction"),
        F.max(F.when(ok, F.col("prediction"))).alias("max_prediction"),
    )


def request_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivered rows, distinct requests, late requests and the longest delay."""
    req = read_table(spark, data_dir, "score_requests").select("req_id", "sent_at", "received_at")
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    per_req = req.groupBy("req_id").agg(
        F.min_by("sent_at", "received_at").alias("sent_at"),
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("copies"),
        F.max(delay).alias("max_delay"),
    )
    first_delay = (F.unix_micros("first_received") - F.unix_micros("sent_at")) / F.lit(1e6)
    return per_req.groupBy(utc_day("sent_at").alias("day")).agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(first_delay > LATE_AFTER_SECONDS, 1)).alias("n_late"),
        F.max("max_delay").alias("max_delay_s"),
    )


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's newest active version (ties: highest ``model_id``)."""
    models = read_table(spark, data_dir, "models").where(F.col("status") == "active")
    best = models.groupBy("model_name").agg(
        F.max_by(F.struct("model_id", "version", "num_features"), F.struct("version", "model_id")).alias("m"))
    return best.select("model_name", "m.model_id", "m.version", "m.num_features")


def score_sparse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sparse rows with the newest 1000-feature model, touching only stored entries."""
    model = newest_model(spark, data_dir, SPARSE_DIM)
    rows = distinct_by_key(read_table(spark, data_dir, "sparse_observations").select("obs_id", "features"),
                           "obs_id")
    pred = sparse_dot(F.col("features"), model.coefficients, model.intercept)
    return rows.select("obs_id", F.when(sparse_valid(F.col("features"), SPARSE_DIM), pred).alias("prediction"))


def export_import_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every stored model as a ``GDRegressionModel`` folder, load each back and list it.

    Folders are named ``model_id=<id>``.  The registry is bounded, so this
    runs one small save and load per model from the driver.
    """
    out = output_dir(spark, "exported_models", out_dir)
    registry = read_table(spark, data_dir, "models").select(
        "model_id", "coefficients", "intercept", "fit_intercept").collect()
    for r in registry:
        m = GDRegressionModel(fittedCoefficients=list(r["coefficients"]), fittedIntercept=r["intercept"])
        m._set(fitIntercept=bool(r["fit_intercept"]))
        m.save(f"{out}/model_id={r['model_id']}")
    loaded = []
    for r in registry:
        m = GDRegressionModel.load(f"{out}/model_id={r['model_id']}")
        coef = list(m.getOrDefault(m.fittedCoefficients))
        loaded.append((int(r["model_id"]), len(coef), coef, m.intercept, bool(m.getFitIntercept())))
    return spark.createDataFrame(
        loaded,
        "model_id bigint, num_features int, coefficients array<double>, intercept double, fit_intercept boolean",
    )


def _raw_rows(spark, data_dir) -> DataFrame:
    return distinct_by_key(read_table(spark, data_dir, "raw_measurements"), "rec_id")


def _pipeline_home(spark: SparkSession, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/assembled_raw_pipeline/{digest}"


def assembled_raw_pipeline() -> Pipeline:
    """Assembly of the raw columns followed by standardized descent (step 0.25, 100 updates)."""
    assembler = VectorAssembler(inputCols=RAW_INPUTS, outputCol="features", handleInvalid="keep")
    gd = GDRegression(featuresCol="features", labelCol="target", stepSize=0.25, maxIter=100, tol=0.0,
                      handleInvalid="keep")
    return Pipeline(stages=[assembler, gd])


def train_assembled_raw_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit assembly + descent as one pipeline and save it; rows with a bad input are skipped."""
    from datetime import datetime, timezone
    import uuid

    base = out_dir.rstrip("/") if out_dir else _pipeline_home(spark, data_dir)
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{base}/run-{stamp}-{uuid.uuid4().hex[:8]}"
    model = assembled_raw_pipeline().fit(_raw_rows(spark, data_dir))
    model.save(path)
    gd = model.stages[-1]
    terms = RAW_INPUTS + ["intercept"]
    values = [float(v) for v in gd.coefficients] + [float(gd.intercept)]
    return spark.createDataFrame(list(zip(terms, values)), "term string, estimate double")


def latest_saved_pipeline(spark: SparkSession, base: str) -> str | None:
    """The newest pipeline folder under ``base`` (folders are named by save time)."""
    try:
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
                 .load(f"{base}/run-*/metadata").select("path").collect())
    except Exception:
        return None
    runs = sorted({r["path"].split("/metadata")[0] for r in files})
    return runs[-1] if runs else None


def score_assembled_raw(spark: SparkSession, data_dir: str, pipeline_path: str | None = None) -> DataFrame:
    """Score raw records with the saved assembly-plus-model pipeline (no refit).

    Without ``pipeline_path`` the newest pipeline saved by
    ``train_assembled_raw_model`` for the same tables is used; when there is
    none yet, that training job runs first.
    """
    if pipeline_path is None:
        base = _pipeline_home(spark, data_dir)
        pipeline_path = latest_saved_pipeline(spark, base)
        if pipeline_path is None:
            train_assembled_raw_model(spark, data_dir)
            pipeline_path = latest_saved_pipeline(spark, base)
    model = PipelineModel.load(pipeline_path)
    scored = model.transform(_raw_rows(spark, data_dir).select("rec_id", *RAW_INPUTS))
    return scored.select("rec_id", "prediction")
