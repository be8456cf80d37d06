"""A table of current observations that takes in daily loads as they arrive.

The table is a folder.  Each merge writes all current rows to a new sub-folder and then
notes in ``loads`` what every day's load brought and where the rows are, so readers see
either the state before a merge or the one after it, and a stopped merge leaves no trace
but unused files.  Nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, time, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from gdreg.functions.dates import utc_day
from gdreg.plans.common import output_dir
from gdreg.sources.tables import latest_copy, read_table

#: What a delivery says about an observation; a later load that changes it is a correction.
CONTENT = ["unit_key", "features", "label", "observed_at"]
OBSERVATION = "obs_id long, unit_key string, features array<double>, label double, observed_at timestamp, loaded_at timestamp"
REPORT = ["load_day", "n_new", "n_corrected", "n_repeated", "n_current"]


def merged_loads(spark: SparkSession, table: str) -> DataFrame | None:
    """The notes on all loads merged into ``table``; None when there is no table yet."""
    try:
        return spark.read.parquet(f"{table}/loads")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _last_merge(spark: SparkSession, table: str) -> tuple[int, str | None, date | None]:
    """Number and rows folder of the last merge, and the newest day merged."""
    notes = merged_loads(spark, table)
    last = notes and notes.agg(F.max(F.struct("merge", "rows", "load_day")).alias("last")).first()["last"]
    return (last["merge"], last["rows"], last["load_day"]) if last else (0, None, None)


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """One row per ``obs_id``: what the loads merged so far say last; none before the first."""
    _, rows, _ = _last_merge(spark, table)
    if rows is None:
        return spark.createDataFrame([], OBSERVATION)
    return spark.read.parquet(f"{table}/{rows}").select("obs_id", *CONTENT, "loaded_at")


def merge_loads(spark: SparkSession, deliveries: DataFrame, table: str) -> DataFrame:
    """Merge all loads of ``deliveries`` that ``table`` lacks, in day order; report on every load.

    A load is all rows whose ``loaded_at`` falls on one UTC day.  The copy of an
    observation with the latest ``loaded_at`` counts, and replaces the row in the table.
    Returns for each ``load_day`` how many observations were new, corrected (other content;
    null equals null, NaN equals NaN and -0 equals 0) or repeated, and the table's size
    after it.

    The newest load in the table is merged again, since rows may have been added to it: each
    row remembers what that load replaced, so the outcome is the same as if the load had
    come whole, and repeating it changes nothing.  Earlier days are not read again.  However
    many days are due, the table is shuffled and written once.
    """
    merge, rows, newest = _last_merge(spark, table)
    content = F.struct(*CONTENT, "loaded_at")
    if newest is not None:
        midnight = datetime.combine(newest, time(), timezone.utc)
        deliveries = deliveries.where(F.col("loaded_at") >= F.timestamp_seconds(F.lit(int(midnight.timestamp()))))
    loads = deliveries.withColumn("load_day", utc_day("loaded_at"))
    states = loads.repartition("obs_id").groupBy("obs_id", "load_day").agg(F.max_by(content, "loaded_at").alias("row"))
    if rows is not None:
        # The state before the newest load, which is about to be merged again.
        before = F.when(F.col("load_day") == F.lit(newest), F.col("replaced")).otherwise(content)
        table_rows = spark.read.parquet(f"{table}/{rows}").select("obs_id", F.lit(None).cast("date").alias("load_day"), before.alias("row"))
        states = table_rows.where("row IS NOT NULL").union(states)
    by_day = Window.partitionBy("obs_id").orderBy("load_day")
    same = F.lit(True)
    for name in CONTENT:
        same = same & F.col("row")[name].eqNullSafe(F.col("replaced")[name])
    change = F.when(F.col("load_day").isNull(), "kept").when(F.col("replaced").isNull(), "new").when(same, "repeated").otherwise("corrected")
    states = states.select("*", F.lag("row").over(by_day).alias("replaced"), F.lead("load_day").over(by_day).isNull().alias("current"))
    states = states.withColumn("change", change).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = [F.count(F.when(F.col("change") == kind, 1)).alias(f"n_{kind}") for kind in ("new", "corrected", "repeated", "kept")]
        report = states.groupBy("load_day").agg(*counts)
        # One row per day is left, so a single ordered pass is small at any scale.
        size = F.sum(F.col("n_new") + F.col("n_kept")).over(Window.orderBy("load_day")).alias("n_current")
        merge, folder = merge + 1, f"rows-{merge + 1:06d}-{uuid.uuid4().hex[:8]}"
        latest = states.where("current").select("obs_id", "row.*", "load_day", "replaced")
        latest.write.parquet(f"{table}/{folder}")
        notes = report.select("load_day", "n_new", "n_corrected", "n_repeated", size).where("load_day IS NOT NULL")
        notes.select(F.lit(merge).alias("merge"), F.lit(folder).alias("rows"), *REPORT).coalesce(1).write.mode("append").parquet(f"{table}/loads")
    finally:
        states.unpersist()
    return latest_copy(spark.read.parquet(f"{table}/loads"), "load_day", "merge").select(*REPORT)


def merge_daily_loads(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bring the table of current observations up to date and report what each load brought."""
    return merge_loads(spark, read_table(spark, data_dir, "observations"), output_dir(spark, "observation-loads", table))


def dedupe_observations(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One current row per ``obs_id``, all columns unchanged, from the table that takes in the loads."""
    table = output_dir(spark, "current-observations", table)
    merge_loads(spark, read_table(spark, data_dir, "observations"), table)
    return current_rows(spark, table)
