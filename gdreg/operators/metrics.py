"""Regression error measures as one aggregate pass (optionally grouped).

``r2 = 1 - Σe² / Σ(y - ȳ)²`` is computed as ``1 - mse / var_pop(y)`` with
``var_pop`` from Spark's centred aggregate, so it is accurate for labels with
a large mean; it is null when the labels do not vary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metric_aggregates(label_col: str, pred_col: str):
    e = F.col(pred_col) - F.col(label_col)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"),
        F.var_pop(F.col(label_col)).alias("_var_y"),
    ]


def finish_metrics(agg: DataFrame, keys=()) -> DataFrame:
    return agg.select(
        *keys,
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("_var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("_var_y")).alias("r2"),
        "bias",
    )


def regression_metrics(df: DataFrame, label_col: str = "label", pred_col: str = "prediction",
                       group_cols=()) -> DataFrame:
    """``n, mse, rmse, mae, r2, bias`` overall or per group."""
    aggs = metric_aggregates(label_col, pred_col)
    agg = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    return finish_metrics(agg, group_cols)


def recovery_report(spark, model, weights, intercept: float = 0.0) -> DataFrame:
    """Fitted against planted value for every term: ``term, true_value, estimate, abs_error``."""
    coef = [float(v) for v in model.coefficients]
    truth = [float(v) for v in weights] + [float(intercept)]
    terms = [f"w{j}" for j in range(len(coef))] + ["intercept"]
    est = coef + [float(model.intercept)]
    rows = [(t, v, e, abs(e - v)) for t, v, e in zip(terms, truth, est)]
    return spark.createDataFrame(rows, "term string, true_value double, estimate double, abs_error double")
