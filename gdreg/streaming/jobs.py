"""Streaming jobs: validation, running statistics, monitoring, scoring, online fitting.

Every job reads a folder of Parquet files as a stream (files are taken in
arrival order; ``max_files_per_trigger`` bounds a micro-batch), keeps its
progress and state under ``{out_dir}/checkpoint`` and writes its results
under ``out_dir``.  Restarting with the same ``out_dir`` resumes from the
last committed micro-batch: nothing is lost or counted twice.

* Each key counts once, from its first arrival.  Within a micro-batch the copy
  that arrived first is taken; the keys of earlier micro-batches are kept in a
  table, so a copy is dropped however late it comes.
* Aggregates (moments, daily metrics, gradient sums) are kept as one partial
  result for each micro-batch; the current result adds them up.
* Every micro-batch writes to its own ``batch_id=N`` folders, so running it
  again after a failure replaces what it wrote.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from gdreg.functions.dates import utc_day
from gdreg.functions.validation import observation_status, valid_label, valid_vector
from gdreg.operators.scoring import dot, registry_dot, request_status
from gdreg.sources.models import StoredModel
from gdreg.sources.tables import earliest_copy

D = 3
VARIABLES = ["x0", "x1", "x2", "label"]
TERMS = ["w0", "w1", "w2", "intercept"]


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream; the schema comes from the files present."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def _run(writer, out_dir: str, name: str) -> StreamingQuery:
    q = writer.option("checkpointLocation", f"{out_dir}/checkpoint/{name}").trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _valid_dense(stream: DataFrame) -> DataFrame:
    return stream.where(valid_vector("features", D) & valid_label("label")).select(
        "*", *[F.get("features", j).alias(f"x{j}") for j in range(D)])


# ---------------------------------------------------------------------------


def first_arrivals(batch: DataFrame, batch_id: int, key: str, arrived: str, path: str) -> DataFrame:
    """The earliest copy of each key in ``batch`` that no earlier batch has written to ``path``.

    Only batches before ``batch_id`` count, so repeating a batch gives the same rows.
    """
    first = earliest_copy(batch, key, arrived)
    try:
        done = batch.sparkSession.read.parquet(path).where(F.col("batch_id") < batch_id).select(key)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return first
    return first.join(done, key, "left_anti")


def validate_observations_stream(spark: SparkSession, source: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Route each new observation once to ``route=train`` or ``route=quarantine``."""
    stream = read_stream(spark, source, max_files_per_trigger)
    judged = stream.withColumn("status", observation_status("features", "label", D)).withColumn(
        "route", F.when(F.col("status") == "ok", F.lit("train")).otherwise(F.lit("quarantine")))
    tables = f"{out_dir}/tables"

    def write(batch: DataFrame, batch_id: int):
        first_arrivals(batch, batch_id, "obs_id", "loaded_at", tables).write.mode("overwrite").partitionBy("route").parquet(f"{tables}/batch_id={batch_id}")

    _run(judged.writeStream.foreachBatch(write), out_dir, "validate")
    return spark.read.parquet(tables).select("obs_id", "status")


def _run_on_new_observations(stream: DataFrame, out_dir: str, name: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Call ``handle(rows, batch_id)`` with the first arrivals of every micro-batch."""
    seen = f"{out_dir}/{name}_ids"

    def write(batch: DataFrame, batch_id: int):
        fresh = first_arrivals(batch, batch_id, "obs_id", "loaded_at", seen).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handle(fresh, batch_id)
            fresh.select("obs_id").write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
        finally:
            fresh.unpersist()

    _run(stream.writeStream.foreachBatch(write), out_dir, name)


def _partial_results(stream: DataFrame, out_dir: str, name: str, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``aggregate`` of the valid new observations of every micro-batch so far."""
    path = f"{out_dir}/{name}"

    def write(rows: DataFrame, batch_id: int):
        aggregate(_valid_dense(rows)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    _run_on_new_observations(stream, out_dir, name, write)
    return stream.sparkSession.read.parquet(path)


def feature_stats_stream(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running n, mean and sample stddev of each feature and the label."""
    def moments(rows: DataFrame) -> DataFrame:
        terms = F.array(*[F.struct(F.lit(v).alias("term"), F.col(v).cast("double").alias("value")) for v in VARIABLES])
        return rows.select(F.inline(terms)).groupBy("term").agg(
            F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"))

    parts = _partial_results(read_stream(spark, source, max_files_per_trigger), out_dir, "stats", moments)
    n, weighted, same_term = F.sum("n"), F.sum(F.col("n") * F.col("mean")), Window.partitionBy("term")
    # Squared deviations from the overall mean: within each part, and of the parts' means.
    parts = parts.withColumn("overall", F.try_divide(weighted.over(same_term), n.over(same_term)))
    squares = F.sum(F.col("n") * (F.col("variance") + F.pow(F.col("mean") - F.col("overall"), 2)))
    found = parts.groupBy("term").agg(n.alias("n"), F.try_divide(weighted, n).alias("mean"), F.when(n >= 2, F.sqrt(F.try_divide(squares, n - 1))).alias("stddev"))
    terms = spark.createDataFrame([(v,) for v in VARIABLES], "term string")
    return terms.join(found, "term", "left").select("term", F.coalesce("n", F.lit(0)).alias("n"), "mean", "stddev")


def metrics_per_day_stream(spark: SparkSession, source: str, out_dir: str, model: StoredModel,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily n, RMSE and MAE of ``model``; late rows update their day."""
    e = dot(F.col("features"), model.coefficients, model.intercept) - F.col("label")

    def errors(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("observed_at").isNotNull()).groupBy(utc_day("observed_at").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"), F.sum(F.abs(e)).alias("sae"))

    parts = _partial_results(read_stream(spark, source, max_files_per_trigger), out_dir, "daily", errors)
    n = F.sum("n")
    return parts.groupBy("day").agg(n.alias("n"), F.sqrt(F.sum("sse") / n).alias("rmse"), (F.sum("sae") / n).alias("mae"))


def gradient_at_model_stream(spark: SparkSession, source: str, out_dir: str, model: StoredModel,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running loss and gradient of ``model`` over the valid rows seen so far."""
    r = dot(F.col("features"), model.coefficients, model.intercept) - F.col("label")
    xs = [F.col(f"x{j}") for j in range(D)] + [F.lit(1.0)]

    def sums(rows: DataFrame) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias("n"), F.sum(r * r).alias("sq"), *[F.sum(r * x).alias(f"s{j}") for j, x in enumerate(xs)])

    parts = _partial_results(read_stream(spark, source, max_files_per_trigger), out_dir, "gradient", sums)
    total = parts.agg(*[F.sum(c).alias(c) for c in ("n", "sq", *[f"s{j}" for j in range(D + 1)])])
    structs = [F.struct(F.lit(t).alias("term"), F.try_divide(f"s{j}", "n").alias("gradient")) for j, t in enumerate(TERMS)]
    return total.select(F.try_divide(F.col("sq"), F.lit(2.0) * F.col("n")).alias("loss"), "n",
                        F.inline(F.array(*structs))).select("term", "gradient", "loss", "n")


def score_requests_stream(spark: SparkSession, source: str, out_dir: str, models: DataFrame,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each request once, on its first arrival; appended exactly once to ``scored``.

    ``models`` is a static lookup (``model_id, num_features, coefficients,
    intercept``), typically ``sources.models.model_lookup`` which broadcasts
    it after a size check.
    """
    stream = read_stream(spark, source, max_files_per_trigger)
    joined = stream.join(models.withColumnRenamed("model_id", "_mid"),
                         F.col("model_id") == F.col("_mid"), "left")
    status = request_status(F.col("features"), F.col("num_features"), F.col("_mid").isNotNull())
    pred = registry_dot(F.col("features"), F.col("coefficients"), F.col("intercept"))
    scored = joined.select("req_id", "received_at", "model_id", F.when(status == "ok", pred).alias("prediction"),
                           status.alias("status"))
    path = f"{out_dir}/scored"

    def write(batch: DataFrame, batch_id: int):
        fresh = first_arrivals(batch, batch_id, "req_id", "received_at", path).drop("received_at")
        fresh.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    _run(scored.writeStream.foreachBatch(write), out_dir, "score")
    return spark.read.parquet(path).select("req_id", "model_id", "prediction", "status")


def online_mini_batch_fit_stream(spark: SparkSession, source: str, out_dir: str, step: float = 0.5,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One normalised gradient step per micro-batch of new valid observations.

    Each micro-batch aggregates, in one pass, the gradient with every row's
    contribution divided by ``‖x‖² + 1`` (normalised least mean squares), and
    takes ``θ ← θ - step · g``.  The normalisation bounds the pull of rows
    with huge feature values and keeps any step in (0, 2) stable.  The model
    after every batch is written to ``models/batch_id=N``; a restarted query
    continues from the last one.
    """
    stream = read_stream(spark, source, max_files_per_trigger)
    path = f"{out_dir}/models"

    def previous(batch_id: int):
        try:
            snaps = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
            row = snaps.orderBy(F.col("batch_id").desc()).limit(1).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            row = []
        if not row:
            return np.zeros(D), 0.0
        return np.array(json.loads(row[0]["coefficients_json"])), float(row[0]["intercept"])

    def update(batch: DataFrame, batch_id: int):
        w, b = previous(batch_id)
        xs = [F.col(f"x{j}") for j in range(D)]
        r = sum((x * F.lit(float(w[j])) for j, x in enumerate(xs)), F.lit(b)) - F.col("label")
        norm = sum((x * x for x in xs), F.lit(1.0))
        rn = r / norm
        got = _valid_dense(batch).agg(F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("mse"), F.avg(rn).alias("gb"),
                        *[F.avg(rn * x).alias(f"g{j}") for j, x in enumerate(xs)]).first()
        n = int(got["n"])
        if n:
            w = w - step * np.array([got[f"g{j}"] for j in range(D)])
            b = b - step * got["gb"]
        out = spark.createDataFrame(
            [(n, float(got["mse"] / 2.0) if n else None, json.dumps([float(v) for v in w]), float(b))],
            "n bigint, loss_before double, coefficients_json string, intercept double")
        out.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    _run_on_new_observations(stream, out_dir, "online_fit", update)
    snaps = spark.read.parquet(path)
    coef = F.from_json("coefficients_json", "array<double>")
    return snaps.select("batch_id", "n", "loss_before", *[F.get(coef, j).alias(f"w{j}") for j in range(D)],
                        "intercept").orderBy("batch_id")
