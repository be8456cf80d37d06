"""Streaming jobs over a folder of arriving files, with the tables' models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gdreg.sources.models import current_model, model_lookup
from gdreg.streaming import jobs


def stream_validate_observations(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    return jobs.validate_observations_stream(spark, source, out_dir, max_files_per_trigger)


def stream_feature_stats(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return jobs.feature_stats_stream(spark, source, out_dir, max_files_per_trigger)


def stream_metrics_per_day(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    return jobs.metrics_per_day_stream(spark, source, out_dir, current_model(spark, data_dir, 3),
                                       max_files_per_trigger)


def stream_gradient_at_model(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    return jobs.gradient_at_model_stream(spark, source, out_dir, current_model(spark, data_dir, 3),
                                         max_files_per_trigger)


def stream_score_requests(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    return jobs.score_requests_stream(spark, source, out_dir, model_lookup(spark, data_dir),
                                      max_files_per_trigger)


def stream_online_mini_batch_fit(spark: SparkSession, data_dir: str, source: str, out_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    return jobs.online_mini_batch_fit_stream(spark, source, out_dir,
                                             max_files_per_trigger=max_files_per_trigger)
