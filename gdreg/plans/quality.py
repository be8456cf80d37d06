"""Data-quality jobs: validation, copies, splits, batches and unit profiles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.functions.hashing import bucket
from gdreg.functions.validation import is_finite, observation_status, valid_label, valid_vector
from gdreg.operators.datasets import assign_batches as add_batches
from gdreg.operators.datasets import holdout_split as add_split
from gdreg.operators.scoring import sparse_valid
from gdreg.plans.common import D, output_dir
from gdreg.session import checkpoint_root
from gdreg.sources.observations import current_observations
from gdreg.sources.tables import distinct_by_key, latest_copy, read_table

SPARSE_DIM = 1000
RAW_INPUTS = ["amount", "rate", "item_count", "duration_s"]


def _route(status):
    return F.when(status == "ok", F.lit("train")).otherwise(F.lit("quarantine"))


def validate_training_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge each observation's current copy; write ``route=train`` and ``route=quarantine``.

    One write, partitioned by route: the good rows form the training table,
    the rest keep their status for review.
    """
    out = output_dir(spark, "validated_observations", out_dir)
    obs = current_observations(spark, data_dir)
    judged = obs.withColumn("status", observation_status("features", "label", D))
    judged.withColumn("route", _route(F.col("status"))).write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("obs_id", "status")


def invalid_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per validation status, over every delivered row."""
    obs = read_table(spark, data_dir, "observations").select("obs_id", "features", "label")
    return (
        obs.withColumn("status", observation_status("features", "label", D))
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("obs_id").alias("n_ids"))
    )


def sparse_status(features="features", label="label", dim: int = SPARSE_DIM):
    f = F.col(features) if isinstance(features, str) else features
    y = F.col(label) if isinstance(label, str) else label
    idx = f.getField("indices")
    val = f.getField("values")
    n = F.size(idx)
    in_range = F.forall(idx, lambda i: i.isNotNull() & (i >= 0) & (i < dim))
    increasing = F.forall(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: (i >= n) | (F.get(idx, i) > F.get(idx, i - 1)),
    )
    return (
        F.when(f.isNull(), F.lit("null_vector"))
        .when(F.coalesce(f.getField("size") != dim, F.lit(True)), F.lit("bad_size"))
        .when(idx.isNull() | val.isNull(), F.lit("null_parts"))
        .when(F.size(idx) != F.size(val), F.lit("length_mismatch"))
        .when(~(in_range & increasing), F.lit("bad_index"))
        .when(~F.forall(val, lambda v: is_finite(v)), F.lit("bad_value"))
        .when(~valid_label(y), F.lit("bad_label"))
        .otherwise(F.lit("ok"))
    )


def validate_sparse_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge each wide sparse row; write the sparse training table and a quarantine."""
    out = output_dir(spark, "validated_sparse", out_dir)
    rows = distinct_by_key(read_table(spark, data_dir, "sparse_observations"), "obs_id")
    judged = rows.withColumn("status", sparse_status()).withColumn(
        "nnz", F.when(F.col("features.indices").isNotNull(), F.size("features.indices")).cast("int")
    )
    judged.withColumn("route", _route(F.col("status"))).write.partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("obs_id", "status", "nnz")


def valid_sparse_rows(spark: SparkSession, data_dir: str, dim: int = SPARSE_DIM) -> DataFrame:
    rows = distinct_by_key(read_table(spark, data_dir, "sparse_observations"), "obs_id")
    return rows.where(sparse_valid(F.col("features"), dim) & valid_label(F.col("label")))


def _raw_inputs_ok():
    ok = F.lit(True)
    for c in RAW_INPUTS:
        ok = ok & is_finite(F.col(c).cast("double"))
    return ok


def validate_raw_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """``missing_input``, ``missing_target`` or ``ok`` per distinct record."""
    raw = distinct_by_key(read_table(spark, data_dir, "raw_measurements"), "rec_id")
    status = (
        F.when(~_raw_inputs_ok(), F.lit("missing_input"))
        .when(~is_finite(F.col("target")), F.lit("missing_target"))
        .otherwise(F.lit("ok"))
    )
    return raw.select("rec_id", status.alias("status"))


def assemble_raw_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vector ``[amount, rate, item_count, duration_s]`` per record (null if any input is bad)."""
    raw = distinct_by_key(read_table(spark, data_dir, "raw_measurements"), "rec_id")
    vec = F.array(*[F.col(c).cast("double") for c in RAW_INPUTS])
    return raw.select(
        "rec_id",
        F.when(_raw_inputs_ok(), vec).alias("features"),
        F.col("target").cast("double").alias("label"),
    )


AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def training_rows_as_of(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The valid training set as it stood at a past load time."""
    cutoff = F.timestamp_seconds(F.lit(int(as_of.timestamp())))
    obs = (
        read_table(spark, data_dir, "observations")
        .select("obs_id", "features", "label", "loaded_at")
        .where(F.col("loaded_at") <= cutoff)
    )
    current = latest_copy(obs, "obs_id", "loaded_at")
    return current.where(valid_vector("features", D) & valid_label("label")).select(
        "obs_id", "features", "label"
    )


def unit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, valid rows, observation span and share of all rows, per unit."""
    obs = current_observations(spark, data_dir, columns=["unit_key", "features", "label", "observed_at"])
    valid = valid_vector("features", D) & valid_label("label")
    per_unit = obs.groupBy("unit_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    # Written once to the checkpoint folder so the total and the shares
    # come from the same rows without recomputing the de-duplication.
    checkpoint_root(spark)
    per_unit = per_unit.checkpoint()
    total = per_unit.agg(F.sum("n_rows")).first()[0] or 0
    return per_unit.withColumn(
        "share", F.col("n_rows").cast("double") / F.lit(float(total) if total else None)
    ).select("unit_key", "n_rows", "n_valid", "first_observed", "last_observed", "share")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``train`` / ``test`` per distinct ``obs_id``: test when ``h('split', id) mod 5 = 0``."""
    ids = read_table(spark, data_dir, "observations").select("obs_id").distinct()
    return add_split(ids, "obs_id").select("obs_id", "split")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten reproducible mini-batches by row id: ``h('batch', obs_id) mod 10``."""
    ids = read_table(spark, data_dir, "observations").select("obs_id").distinct()
    return add_batches(ids, "obs_id", 10).select("obs_id", "batch_id")


def batch_sizes(spark: SparkSession, data_dir: str, num_batches: int = 10) -> DataFrame:
    """Valid rows per batch when batching by row id and by unit, empty batches included."""
    obs = current_observations(spark, data_dir, columns=["unit_key", "features", "label"])
    rows = obs.where(valid_vector("features", D) & valid_label("label"))
    tagged = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("obs_id").alias("key_kind"),
                         bucket("batch", F.col("obs_id"), num_batches).alias("batch_id")),
                F.struct(F.lit("unit_key").alias("key_kind"),
                         bucket("batch", F.col("unit_key"), num_batches).alias("batch_id")),
            )
        ).alias("b")
    ).select("b.key_kind", "b.batch_id")
    counts = tagged.groupBy("key_kind", "batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    grid = spark.createDataFrame(
        [(k, b) for k in ("obs_id", "unit_key") for b in range(num_batches)],
        "key_kind string, batch_id int",
    )
    return (
        grid.join(F.broadcast(counts), ["key_kind", "batch_id"], "left")
        .select("key_kind", "batch_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    )
