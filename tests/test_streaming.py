"""Streaming jobs: restarts lose or repeat nothing and results equal the batch jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gdreg.plans import evaluation, quality, serving, statistics
from gdreg.sources.models import current_model, model_lookup
from gdreg.streaming import jobs


def _chunks(spark, data_dir, table, order_col, n):
    src = spark.read.parquet(f"{data_dir}/{table}.parquet")
    t = F.unix_micros(order_col)
    lo, hi = src.agg(F.min(t), F.max(t)).first()
    width = (hi - lo) // n + 1
    tagged = src.withColumn("_c", ((t - F.lit(lo)) / F.lit(width)).cast("int"))
    return [tagged.where(F.col("_c") == c).drop("_c") for c in range(n)]


def _arrive(parts, folder):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(folder)


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_validation_stream_restarts_without_repeats(spark, sf001, scratch_dir):
    parts = _chunks(spark, sf001, "observations", "loaded_at", 4)
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    _arrive(parts[:2], src)
    first = jobs.validate_observations_stream(spark, src, out, max_files_per_trigger=1)
    n_first = first.count()
    _arrive(parts[2:], src)
    final = jobs.validate_observations_stream(spark, src, out, max_files_per_trigger=1)
    assert final.count() == final.select("obs_id").distinct().count() >= n_first
    batch = quality.validate_training_rows(spark, sf001, out_dir=f"{scratch_dir}/batch")
    assert _sorted(final, ["obs_id", "status"]) == _sorted(batch, ["obs_id", "status"])
    trained = spark.read.parquet(f"{out}/tables").where(F.col("route") == "train")
    assert trained.count() == trained.select("obs_id").distinct().count()


def test_running_statistics_after_restart(spark, sf001, scratch_dir):
    parts = _chunks(spark, sf001, "observations", "loaded_at", 3)
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    _arrive(parts[:1], src)
    jobs.feature_stats_stream(spark, src, out, max_files_per_trigger=1)
    _arrive(parts[1:], src)
    got = {r["term"]: r for r in jobs.feature_stats_stream(spark, src, out, max_files_per_trigger=1).collect()}
    want = {r["term"]: r for r in statistics.feature_stats(spark, sf001).collect()}
    for term, w in want.items():
        assert got[term]["n"] == w["n"]
        assert got[term]["mean"] == pytest.approx(w["mean"], rel=1e-9)
        assert got[term]["stddev"] == pytest.approx(w["stddev"], rel=1e-9)


def test_daily_metrics_and_gradient_streams(spark, sf001, scratch_dir):
    parts = _chunks(spark, sf001, "observations", "loaded_at", 3)
    src = f"{scratch_dir}/src"
    _arrive(parts, src)
    model = current_model(spark, sf001, 3)
    daily = {r["day"]: r for r in jobs.metrics_per_day_stream(spark, src, f"{scratch_dir}/d", model, 1).collect()}
    want = {r["day"]: r for r in evaluation.metrics_per_day(spark, sf001).collect()}
    assert set(daily) == set(want)
    for day, w in want.items():
        assert daily[day]["n"] == w["n"] and daily[day]["rmse"] == pytest.approx(w["rmse"], rel=1e-9)
    grad = {r["term"]: r for r in jobs.gradient_at_model_stream(spark, src, f"{scratch_dir}/g", model, 1).collect()}
    assert grad["w0"]["n"] == statistics.feature_stats(spark, sf001).first()["n"]
    batch = evaluation.loss_gradient_at_models(spark, sf001).where(F.col("model_id") == model.model_id)
    for r in batch.collect():
        assert grad[r["term"]]["gradient"] == pytest.approx(r["gradient"], rel=1e-9)


def test_scoring_stream_equals_batch_scoring(spark, sf001, scratch_dir):
    parts = _chunks(spark, sf001, "score_requests", "received_at", 4)
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    _arrive(parts[:2], src)
    jobs.score_requests_stream(spark, src, out, model_lookup(spark, sf001), 1)
    _arrive(parts[2:], src)
    got = jobs.score_requests_stream(spark, src, out, model_lookup(spark, sf001), 1)
    assert got.count() == got.select("req_id").distinct().count()
    batch = serving.scored_requests(spark, sf001)
    cols = ["req_id", "model_id", "status"]
    assert _sorted(got, cols) == _sorted(batch, cols)


def test_online_fit_takes_one_step_per_batch(spark, sf001, scratch_dir):
    parts = _chunks(spark, sf001, "observations", "loaded_at", 4)
    src, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    _arrive(parts[:2], src)
    jobs.online_mini_batch_fit_stream(spark, src, out, max_files_per_trigger=1)
    _arrive(parts[2:], src)
    got = jobs.online_mini_batch_fit_stream(spark, src, out, max_files_per_trigger=1).collect()
    assert [r["batch_id"] for r in got] == [0, 1, 2, 3]
    assert all(np.isfinite(r["w0"]) for r in got)


def test_validation_judges_the_first_arrival(spark, scratch_dir):
    rows = [(i, [1.0, 2.0, 3.0], 1.0 if late == i % 2 else None, f"2026-01-0{1 + late} 00:00:00") for i in range(40) for late in (1, 0)]
    df = spark.createDataFrame(rows, "obs_id long, features array<double>, label double, day string")
    df = df.select("obs_id", "features", "label", F.to_timestamp("day").alias("loaded_at"))
    source = f"{scratch_dir}/in"
    df.coalesce(1).write.parquet(source)
    found = jobs.validate_observations_stream(spark, source, f"{scratch_dir}/out").collect()
    assert {r.obs_id: r.status == "ok" for r in found} == {i: i % 2 == 0 for i in range(40)}
    df.coalesce(1).write.mode("append").parquet(source)
    assert jobs.validate_observations_stream(spark, source, f"{scratch_dir}/out").count() == 40


def test_aggregates_count_first_arrivals(spark, data_root, scratch_dir):
    """Some observations change between loads; each counts as it first arrived, also after a restart."""
    odd = f"{data_root}/odd"
    parts = _chunks(spark, odd, "observations", "loaded_at", 2)
    src = f"{scratch_dir}/src"
    _arrive(parts[:1], src)
    jobs.feature_stats_stream(spark, src, f"{scratch_dir}/stats")
    _arrive(parts[1:], src)
    got = {r["term"]: r for r in jobs.feature_stats_stream(spark, src, f"{scratch_dir}/stats").collect()}
    model = current_model(spark, odd, 3)
    grad = {r["term"]: r for r in jobs.gradient_at_model_stream(spark, src, f"{scratch_dir}/gradient", model).collect()}
    daily = jobs.metrics_per_day_stream(spark, src, f"{scratch_dir}/daily", model).collect()
    rows = spark.read.parquet(f"{odd}/observations.parquet").toPandas()
    first = rows.sort_values("loaded_at", kind="stable").drop_duplicates("obs_id")
    valid = [f is not None and len(f) == 3 and np.isfinite(np.array(f, float)).all() and np.isfinite(float("nan") if y is None else y)
             for f, y in zip(first["features"], first["label"])]
    first = first[valid]
    x, y = np.stack(first["features"]).astype(float), first["label"].to_numpy(float)
    error = x @ np.array(model.coefficients) + model.intercept - y
    for j, term in enumerate(["x0", "x1", "x2", "label"]):
        values = np.column_stack([x, y])[:, j]
        assert got[term]["n"] == len(values)
        assert got[term]["mean"] == pytest.approx(values.mean(), rel=1e-9)
        assert got[term]["stddev"] == pytest.approx(values.std(ddof=1), rel=1e-9)
    for j in range(3):
        assert grad[f"w{j}"]["gradient"] == pytest.approx((error * x[:, j]).mean(), rel=1e-9)
    dated = first["observed_at"].notna().to_numpy()
    assert sum(r["n"] for r in daily) == dated.sum()
    assert sum(r["n"] * r["mae"] for r in daily) == pytest.approx(np.abs(error[dated]).sum(), rel=1e-9)
