"""Table access and copy handling.

Deliveries repeat rows: exact copies, and re-deliveries that differ only in a
load or receive time.  ``latest_copy`` / ``earliest_copy`` keep one row per
key with a single hash aggregation, so each key's copies are combined on the
map side before the shuffle and no key ever needs more than one row of state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _pick_copy(df: DataFrame, key, order_col: str, pick) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        pick(F.struct(*[F.col(c) for c in rest]), F.col(order_col)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def latest_copy(df: DataFrame, key, order_col: str) -> DataFrame:
    """One row per ``key``: the copy with the greatest ``order_col``.

    Copies that tie on ``order_col`` must be identical, so which one is kept
    does not matter.
    """
    return _pick_copy(df, key, order_col, F.max_by)


def earliest_copy(df: DataFrame, key, order_col: str) -> DataFrame:
    """One row per ``key``: the copy with the least ``order_col``."""
    return _pick_copy(df, key, order_col, F.min_by)


def distinct_by_key(df: DataFrame, key) -> DataFrame:
    """One row per ``key`` when all copies of a key are identical."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
