"""Session helpers: a sensible local session and a shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "gdreg-work"


def local_session(cores: int = 8, app_name: str = "gdreg", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` is read from the session.  When it is unset the
    session's warehouse folder is used instead (it is where managed tables
    live, so it is shared by every executor), and it is registered as the
    checkpoint folder so ``DataFrame.checkpoint()`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + _WORK_SUBDIR
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Later steps then start from finished files, also after the loss of an executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
