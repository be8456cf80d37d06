"""Jobs that ask how far a fitted model can be trusted: glitches, grouped errors, backtests."""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gdreg.functions.dates import utc_month
from gdreg.operators.least_squares import grouped_errors, least_squares
from gdreg.operators.moments import Moments, merge_moments, moments_frame, moments_from_rows
from gdreg.operators.order_statistics import order_statistics
from gdreg.operators.scoring import dot
from gdreg.plans.common import D, TERMS, estimate_rows, fit, output_dir, valid_observations
from gdreg.session import stored
from gdreg.sources.observations import valid_training_row, with_feature_columns
from gdreg.sources.tables import read_table

FEATURES = [f"x{j}" for j in range(D)]
#: Features beyond this size are sensor glitches.
GLITCH = 1e6
#: A month's model needs so many training rows.
MIN_TRAINING_ROWS = 100


def _no_glitch() -> Column:
    return reduce(and_, [F.abs(F.get("features", j)) <= GLITCH for j in range(D)])


def train_without_glitches(spark: SparkSession, data_dir: str, out_dir: str | None = None, reach: float = 100.0) -> DataFrame:
    """Fit on the observations whose values all lie near the middle half of their column.

    A value is absurd when it is further from the quartiles than ``reach`` times their
    distance; the quartiles are exact.  A column whose quartiles are equal sets no row
    aside.  Rows set aside go to ``{out}/set_aside``, the model to ``{out}/model``; a given
    ``out_dir`` must not hold them yet.
    """
    out = output_dir(spark, "train_without_glitches", out_dir)
    rows = stored(with_feature_columns(valid_observations(spark, data_dir), D), "valid-observations")
    n = rows.count()
    columns = [*FEATURES, "label"]
    near = F.lit(True)
    for column, (q1, q3) in order_statistics(rows, {c: [-(-n // 4), -(-3 * n // 4)] for c in columns}).items():
        if q1 is not None and q1 < q3:
            near &= F.col(column).between(q1 - reach * (q3 - q1), q3 + reach * (q3 - q1))
    rows.where(~near).select("obs_id", "features", "label").write.parquet(f"{out}/set_aside")
    model = fit(rows.where(near), maxIter=100_000, tol=1e-13)
    model.write().save(f"{out}/model")
    used = model.summary.numRows
    return spark.createDataFrame(
        [(term, estimate, used, n - used) for term, estimate in estimate_rows(model)],
        "term string, estimate double, n_rows bigint, n_set_aside bigint",
    )


def coefficient_errors_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients with standard errors that allow for errors shared by a unit's rows."""
    rows = with_feature_columns(valid_observations(spark, data_dir, extra=["unit_key"]).where(_no_glitch()), D)
    rows = stored(rows.select(*FEATURES, "label", "unit_key"), "rows-by-unit")
    estimates, errors, n_units = grouped_errors(rows, FEATURES, "label", "unit_key")
    return spark.createDataFrame(
        [(term, float(e), float(s), n_units) for term, e, s in zip(TERMS, estimates, errors)],
        "term string, estimate double, std_error double, n_units bigint",
    )


def _observation_versions(observations: DataFrame) -> DataFrame:
    """Each observation as the months' starts saw it: one row per version, with the months it was current.

    A version is current from month ``since`` on and before month ``until`` (null: to this
    day, the ``newest``).  ``trained`` says whether the observation was a usable training row
    at the start of the month in which it was observed.
    """
    good = F.coalesce(valid_training_row(D) & _no_glitch(), F.lit(False))
    # An observation's copies meet once; the grouping and both windows keep that partitioning.
    copies = observations.select(
        "obs_id", "loaded_at", F.add_months(utc_month("loaded_at"), 1).alias("since"),
        utc_month("observed_at").alias("month"), good.alias("good"), *[F.get("features", j).alias(x) for j, x in enumerate(FEATURES)], "label",
    ).repartition("obs_id")
    values = F.struct("month", "good", *FEATURES, "label")
    versions = copies.groupBy("obs_id", "since").agg(F.max_by(values, "loaded_at").alias("row")).select("obs_id", "since", "row.*")
    versions = versions.withColumn("until", F.lead("since").over(Window.partitionBy("obs_id").orderBy("since")))
    used = F.collect_list(F.when(F.col("good"), F.struct("since", "until"))).over(Window.partitionBy("obs_id"))
    current = lambda v: (v["since"] <= F.col("month")) & (v["until"].isNull() | (v["until"] > F.col("month")))
    return versions.withColumn("used", used).select(
        "since", "until", "month", *FEATURES, "label", "good",
        F.col("until").isNull().alias("newest"), F.coalesce(F.exists("used", current), F.lit(False)).alias("trained"),
    ).where("good").drop("good")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's error of a model trained on what had loaded by its start, and of the first such model.

    Rows are summed up once, by the span of months in which they were current; a month's
    training set is the sum of the spans around it, so no month needs a scan of its own.
    """
    versions = stored(_observation_versions(read_table(spark, data_dir, "observations")), "observation-versions")
    tests = versions.where("newest and not trained and month is not null")
    spans = moments_frame(versions, [*FEATURES, "label"], ["since", "until"]).collect()
    parts = moments_from_rows(spans, D + 1)
    models = []
    for (month,) in sorted(tests.select("month").distinct().collect()):
        of = np.array([s["since"] <= month and (s["until"] is None or month < s["until"]) for s in spans], bool)
        if parts.n[of].sum() >= MIN_TRAINING_ROWS:
            m = merge_moments(Moments(parts.n[of], parts.mean[of], parts.cov[of]), axis=0)
            w, b = least_squares(m)
            models.append((month, int(m.n), [float(x) for x in w], b))
    schema = "month date, n_train bigint, n_test bigint, rmse double, stale_rmse double"
    if not models:
        return spark.createDataFrame([], schema)
    by_month = spark.createDataFrame(models, "month date, n_train bigint, w array<double>, b double")  # a row per month
    x = F.array(*FEATURES)
    fresh = reduce(lambda total, j: total + F.get("w", j) * F.col(FEATURES[j]), range(D), F.col("b"))
    rmse = lambda prediction: F.sqrt(F.avg((prediction - F.col("label")) ** 2))
    return tests.join(F.broadcast(by_month), "month").groupBy("month", "n_train").agg(
        F.count("*").alias("n_test"), rmse(fresh).alias("rmse"), rmse(dot(x, models[0][2], models[0][3])).alias("stale_rmse")
    )
