"""Model selection: step-size cross-validation and hold-out evaluation.

Cross-validation needs, for every fold, a fit on the other folds and the
error on the fold itself.  Both are functions of per-fold moments, so the
whole grid (3 step sizes × 3 folds) costs one grouped aggregate: training
moments are the pooled moments of the other folds, and a fold's mean squared
error is ``Var(e) + E[e]²`` with ``e = x·w + b - y`` from its own moments.
The stock ``CrossValidator`` gives the same numbers (see the tests) but
scans the data once per fit and once per evaluation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gdreg.operators.datasets import assign_folds
from gdreg.operators.datasets import holdout_split as add_split
from gdreg.operators.descent import MomentOracle, descend, scaling, to_original
from gdreg.operators.metrics import regression_metrics
from gdreg.operators.moments import Moments, moment_aggregates, moments_from_rows
from gdreg.operators.scoring import dot
from gdreg.plans.common import D, fit, valid_observations

STEP_SIZES = (0.1, 0.333, 1.0)
NUM_FOLDS = 3
CV_UPDATES = 20


def _fold_moments(spark, data_dir, num_folds):
    rows = assign_folds(valid_observations(spark, data_dir), "obs_id", num_folds)
    cols = [F.get("features", j) for j in range(D)] + [F.col("label")]
    got = rows.groupBy("fold").agg(*moment_aggregates(cols)).collect()
    p = D + 1
    per = moments_from_rows(got, p)
    n = np.zeros(num_folds)
    mean = np.zeros((num_folds, p))
    cov = np.zeros((num_folds, p, p))
    for i, r in enumerate(got):
        f = int(r["fold"])
        n[f], mean[f], cov[f] = per.n[i], per.mean[i], per.cov[i]
    return Moments(n, mean, cov)


def _pool(m: Moments, keep) -> Moments:
    w = m.n[keep]
    n = w.sum()
    mean = (w[:, None] * m.mean[keep]).sum(0) / n
    dev = m.mean[keep] - mean
    cov = ((w[:, None, None] * (m.cov[keep] + dev[:, :, None] * dev[:, None, :])).sum(0)) / n
    return Moments(np.array(n), mean, cov)


def _mse(m: Moments, coef, intercept):
    a = np.concatenate([coef, [-1.0]])
    mean_e = m.mean[:D] @ coef + intercept - m.mean[D]
    return float(a @ m.cov @ a + mean_e * mean_e)


def cv_grid(spark: SparkSession, data_dir: str, steps=STEP_SIZES, num_folds: int = NUM_FOLDS,
            updates: int = CV_UPDATES):
    """``(step, fold, rmse, n_train, n_test)`` for the whole grid, from one pass."""
    folds = _fold_moments(spark, data_dir, num_folds)
    problems = [(s, f) for s in steps for f in range(num_folds)]
    train = [_pool(folds, np.array([g for g in range(num_folds) if g != f])) for _, f in problems]
    u = len(problems)
    p = D + 1
    n = np.array([t.n for t in train], dtype=float)
    mean = np.stack([t.mean for t in train])
    cov = np.stack([t.cov for t in train])
    shift, scale = scaling(n, mean[:, :D], np.diagonal(cov, axis1=1, axis2=2)[:, :D], True, True)
    oracle = MomentOracle(Moments(n[:, None], mean[:, None], cov[:, None]), shift, scale)
    step = np.array([s for s, _ in problems])
    res = descend(oracle, n[:, None], step, updates, 0.0, True, np.zeros((u, D)), np.zeros(u))
    coef, b = to_original(res.w, res.b, shift, scale)
    out = []
    for i, (s, f) in enumerate(problems):
        test = Moments(folds.n[f], folds.mean[f], folds.cov[f])
        rmse = float(np.sqrt(max(_mse(test, coef[i], b[i]), 0.0))) if test.n else None
        out.append((float(s), int(f), rmse, int(n[i]), int(folds.n[f])))
    return out


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of every fold and step size in the step-size cross-validation."""
    return spark.createDataFrame(
        cv_grid(spark, data_dir),
        "step_size double, fold int, rmse double, n_train bigint, n_test bigint",
    )


def cross_validate_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out RMSE per step size over three folds; the lowest is chosen."""
    grid = cv_grid(spark, data_dir)
    by_step = {}
    for s, _, rmse, _, _ in grid:
        by_step.setdefault(s, []).append(rmse)
    avg = {s: float(np.mean(v)) for s, v in by_step.items()}
    best = min(sorted(avg), key=lambda s: (avg[s], s))
    rows = [(s, avg[s], s == best) for s in sorted(avg)]
    return spark.createDataFrame(rows, "step_size double, avg_rmse double, chosen boolean")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the train split until converged; RMSE and MAE on both splits."""
    rows = add_split(valid_observations(spark, data_dir), "obs_id")
    model = fit(rows.where(F.col("split") == "train"), maxIter=100000, tol=1e-12)
    scored = rows.withColumn(
        "prediction", dot(F.col("features"), list(model.coefficients), model.intercept))
    return regression_metrics(scored, "label", "prediction", ["split"]).select("split", "n", "rmse", "mae")
