"""Training jobs: fit, resume, warm start, per-unit fits and configuration grids."""

from __future__ import annotations

from datetime import datetime, timezone
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from gdreg.functions.hashing import bucket
from gdreg.functions.validation import is_finite, valid_vector
from gdreg.ml.regression import GDRegression
from gdreg.operators.datasets import (
    HIDDEN_INTERCEPT,
    HIDDEN_WEIGHTS,
    holdout_split,
    linear_labels,
    random_features,
)
from gdreg.operators.descent import (
    DivergenceError,
    MomentOracle,
    descend,
    scaling,
    to_original,
)
from gdreg.operators.gradient import PassOracle, sparse_block_sums
from gdreg.operators.metrics import regression_metrics
from gdreg.operators.moments import Moments, moment_aggregates
from gdreg.plans.common import D, TERMS, estimate_rows, fit, output_dir, valid_observations
from gdreg.plans.quality import SPARSE_DIM, valid_sparse_rows
from gdreg.session import stored
from gdreg.sources.models import current_model
from gdreg.sources.tables import read_table

EMBEDDING_DIM = 64
TERM_ESTIMATE = "term string, estimate double"


def recover_planted_model_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant (1.5, 0.3, -0.7) on lineitem's quantity, discount and tax and recover it.

    The raw columns are badly scaled (condition number ~10⁶), so descent runs
    on standardized features with the automatic safe step until the iterate
    stops moving; coefficients are reported in the original units.
    """
    cols = ["l_quantity", "l_discount", "l_tax"]
    li = read_table(spark, data_dir, "lineitem").select(*cols)
    ok = is_finite(F.col(cols[0])) & is_finite(F.col(cols[1])) & is_finite(F.col(cols[2]))
    rows = li.where(ok).select(F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))
    rows = linear_labels(rows, HIDDEN_WEIGHTS, HIDDEN_INTERCEPT)
    model = fit(rows, maxIter=100000, tol=1e-13)
    truth = list(HIDDEN_WEIGHTS) + [HIDDEN_INTERCEPT]
    out = [(t, float(v), float(e), abs(float(e) - float(v)))
           for (t, e), v in zip(estimate_rows(model), truth)]
    return spark.createDataFrame(out, "term string, true_value double, estimate double, abs_error double")


def _event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = read_table(spark, data_dir, "events").select(F.col("event_id").alias("id")).distinct()
    return linear_labels(random_features(ids, "id", 3), HIDDEN_WEIGHTS)


def gd_full_batch_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five unscaled full-batch updates at step 0.5 on hashed features of the event ids."""
    model = fit(_event_rows(spark, data_dir), standardization=False, stepSize=0.5, maxIter=5, tol=0.0)
    return spark.createDataFrame(estimate_rows(model), TERM_ESTIMATE)


def gd_mini_batch_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty unscaled mini-batch updates at step 0.5, batches ``h('batch', id) mod 10``."""
    model = fit(_event_rows(spark, data_dir), standardization=False, stepSize=0.5, maxIter=20,
                tol=0.0, numBatches=10, idCol="id")
    return spark.createDataFrame(estimate_rows(model), TERM_ESTIMATE)


def train_gd_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full-batch descent on all valid observations; save the model and its loss history.

    Descent state is kept under ``{out}/state`` so a stopped job resumes from
    the last saved update with the same result.
    """
    out = output_dir(spark, "train_gd_model", out_dir)
    rows = valid_observations(spark, data_dir)
    model = fit(rows, stepSize=1.0 / 3.0, tol=1e-6, maxIter=100, checkpointDir=f"{out}/state")
    model.write().overwrite().save(f"{out}/model")
    s = model.summary
    history = [(i + 1, float(v)) for i, v in enumerate(s.objectiveHistory)]
    spark.createDataFrame(history, "update int, loss_before double").coalesce(1).write.mode("ignore").parquet(
        f"{out}/loss_history")
    out_rows = [(t, e, s.numRows, s.totalIterations, s.converged) for t, e in estimate_rows(model)]
    return spark.createDataFrame(
        out_rows, "term string, estimate double, n_rows bigint, total_iterations int, converged boolean")


def train_gd_mini_batch_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mini-batch descent with batches by unit (a unit's rows stay together); save the model."""
    out = output_dir(spark, "train_gd_mini_batch_model", out_dir)
    rows = valid_observations(spark, data_dir, extra=["unit_key"])
    model = fit(rows, stepSize=0.2, maxIter=200, tol=0.0, numBatches=10, idCol="unit_key")
    model.write().overwrite().save(f"{out}/model")
    return spark.createDataFrame(estimate_rows(model), TERM_ESTIMATE)


def gd_fit_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model through the origin; features scaled by root mean square, not centred."""
    model = fit(valid_observations(spark, data_dir), fitIntercept=False, stepSize=1.0 / 3.0,
                maxIter=50, tol=0.0)
    return spark.createDataFrame(estimate_rows(model, TERMS[:D])[:D], TERM_ESTIMATE)


def gd_fit_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty updates on raw features at the automatic step; estimate and loss at the end."""
    model = fit(valid_observations(spark, data_dir), standardization=False, maxIter=21, tol=0.0)
    s = model.summary
    coef, b = s.iterates[19]
    final_loss = s.objectiveHistory[20]
    rows = [(t, float(v), float(final_loss)) for t, v in zip(TERMS, list(coef) + [b])]
    return spark.createDataFrame(rows, "term string, estimate double, final_loss double")


def gd_trajectory(spark: SparkSession, data_dir: str, updates: int = 10) -> DataFrame:
    """Every iterate (original units) and the loss before each of ten standardized updates."""
    model = fit(valid_observations(spark, data_dir), stepSize=1.0 / 3.0, maxIter=updates, tol=0.0)
    s = model.summary
    rows = [
        (t + 1, float(s.objectiveHistory[t]), *[float(c) for c in s.iterates[t][0]], float(s.iterates[t][1]))
        for t in range(s.totalIterations)
    ]
    return spark.createDataFrame(
        rows, "update int, loss_before double, w0 double, w1 double, w2 double, intercept double")


WINDOW_START = datetime(2026, 3, 1, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 4, 1, tzinfo=timezone.utc)


def train_on_time_window(spark: SparkSession, data_dir: str,
                         start: datetime = WINDOW_START, end: datetime = WINDOW_END) -> DataFrame:
    """Fit only on rows observed in ``[start, end)``, however late they loaded."""
    rows = valid_observations(spark, data_dir, extra=["observed_at"])
    lo = F.timestamp_seconds(F.lit(int(start.timestamp())))
    hi = F.timestamp_seconds(F.lit(int(end.timestamp())))
    rows = rows.where((F.col("observed_at") >= lo) & (F.col("observed_at") < hi))
    model = fit(rows, stepSize=1.0 / 3.0, maxIter=50, tol=0.0)
    n = model.summary.numRows
    return spark.createDataFrame([(t, e, n) for t, e in estimate_rows(model)],
                                 "term string, estimate double, n_rows bigint")


def warm_start_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty standardized updates starting from the serving model instead of zero."""
    start = current_model(spark, data_dir, D)
    model = fit(valid_observations(spark, data_dir), stepSize=1.0 / 3.0, maxIter=20, tol=0.0,
                initialCoefficients=list(start.coefficients), initialIntercept=start.intercept)
    return spark.createDataFrame(estimate_rows(model), TERM_ESTIMATE)


def divergence_check(spark: SparkSession, data_dir: str, big_step: float = 1e6) -> DataFrame:
    """Fit unscaled at a huge step and at the automatic step; report which diverge.

    A diverging fit raises ``DivergenceError`` naming the step size; the job
    records that as ``'diverged'``.  The valid rows are cached for both fits.
    """
    rows = valid_observations(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = []
        for step in (big_step, 0.0):
            est = GDRegression(numFeatures=D, handleInvalid="skip", standardization=False,
                               stepSize=step, maxIter=30, tol=0.0)
            try:
                m = est.fit(rows)
                out.append((float(m.summary.stepSize), "ok"))
            except DivergenceError:
                out.append((float(step), "diverged"))
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, "step_size double, outcome string")


def _unit_fit_kernel(step: float, updates: int):
    p = D + 1
    cov_cols = [(i, j) for i in range(p) for j in range(i, p)]

    def kernel(frames):
        for pdf in frames:
            if pdf.empty:
                continue
            u = len(pdf)
            n = pdf["n"].to_numpy(dtype=float)
            mean = np.stack([pdf[f"m{i}"].to_numpy(dtype=float) for i in range(p)], axis=-1)
            cov = np.zeros((u, p, p))
            for i, j in cov_cols:
                v = np.nan_to_num(pdf[f"c{i}_{j}"].to_numpy(dtype=float))
                cov[:, i, j] = cov[:, j, i] = v
            mom = Moments(n[:, None], mean[:, None, :], cov[:, None, :, :])
            shift, scale = scaling(n, mean[:, :D], np.diagonal(cov, axis1=1, axis2=2)[:, :D], True, True)
            oracle = MomentOracle(mom, shift, scale)
            res = descend(oracle, n[:, None], step, updates, 0.0, True, np.zeros((u, D)), np.zeros(u))
            coef, b = to_original(res.w, res.b, shift, scale)
            est = np.concatenate([coef, b[:, None]], axis=1)
            est[res.diverged] = np.nan
            yield pd.DataFrame({
                "unit_key": np.repeat(pdf["unit_key"].to_numpy(), p),
                "term": np.tile(np.array(TERMS, dtype=object), u),
                "estimate": est.reshape(-1),
                "n": np.repeat(pdf["n"].to_numpy(dtype=np.int64), p),
            })

    return kernel


def fit_per_unit(spark: SparkSession, data_dir: str, step: float = 1.0 / 3.0, updates: int = 30) -> DataFrame:
    """A separate standardized descent fit for every unit, all units in parallel.

    One grouped aggregate yields each unit's moments; rows of a large unit
    are combined on the map side, so a unit with a tenth of the data costs
    no more than a small one.  The per-unit descents then run vectorised in
    executor tasks, many units per NumPy call.
    """
    rows = valid_observations(spark, data_dir, extra=["unit_key"])
    cols = [F.get("features", j) for j in range(D)] + [F.col("label")]
    per_unit = rows.groupBy("unit_key").agg(*moment_aggregates(cols))
    return per_unit.mapInPandas(
        _unit_fit_kernel(step, updates), "unit_key string, term string, estimate double, n bigint"
    )


def sparse_gd_fit(spark: SparkSession, data_dir: str, updates: int = 30, block_size: int = 4096) -> DataFrame:
    """Full-batch descent for the 1000-feature sparse rows with sparse block products.

    Unscaled, with an intercept, at step ``1 / mean(Σ x_j² + 1)``; every update
    is one pass over the cached valid rows.
    """
    dim = SPARSE_DIM
    rows = valid_sparse_rows(spark, data_dir, dim).select("features", "label")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sq = F.aggregate(F.col("features.values"), F.lit(0.0).cast("double"), lambda a, v: a + v * v)
        stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(sq + F.lit(1.0)).alias("h")).first()
        if not stats["n"]:
            raise ValueError("no valid sparse rows")
        step = 1.0 / stats["h"]

        def sums(frame, w, b):
            return sparse_block_sums(frame, "features", "label", dim, w, b, block_size)

        res = descend(PassOracle([rows], sums), np.array([[stats["n"]]]), step, updates, 0.0, True,
                      np.zeros((1, dim)), np.zeros(1))
    finally:
        rows.unpersist()
    if res.diverged[0]:
        raise DivergenceError(f"sparse descent diverged at stepSize={step:g}")
    terms = [f"w{j}" for j in range(dim)] + ["intercept"]
    values = [float(v) for v in res.w[0]] + [float(res.b[0])]
    return spark.createDataFrame(list(zip(terms, values)), TERM_ESTIMATE)


def sparse_mini_batch_fit(spark: SparkSession, data_dir: str, rounds: int = 30, num_batches: int = 10) -> DataFrame:
    """Mini-batch descent on the 1000-feature sparse rows, beside full-batch descent.

    ``rounds`` times all batches ``h('batch', obs_id) mod 10`` are visited in order, so the data
    is read as often as by ``rounds`` full-batch updates.  Both take the same step, one over the
    largest batch mean of ``Σ x_j² + 1``, and report their loss on all rows at the end.
    """
    rows = stored(valid_sparse_rows(spark, data_dir).select("obs_id", "features", "label"), "sparse-rows")
    square = F.aggregate("features.values", F.lit(0.0), lambda total, v: total + v * v) + 1.0
    means = rows.groupBy(bucket("batch", "obs_id", num_batches).alias("batch_id")).agg(F.avg(square).alias("mean")).collect()
    if not means:
        raise ValueError("no valid sparse rows")
    settings = dict(standardization=False, stepSize=1.0 / max(r["mean"] for r in means), tol=0.0, numFeatures=SPARSE_DIM, solver="sparse", handleInvalid="skip")
    model = GDRegression(maxIter=rounds * len(means), numBatches=num_batches, idCol="obs_id", **settings).fit(rows)
    full_batch = GDRegression(maxIter=rounds, **settings).fit(rows)
    loss, full_loss = (
        sparse_block_sums(rows, "features", "label", SPARSE_DIM, m.coefficients.toArray(), m.intercept)["loss"] for m in (model, full_batch)
    )
    terms = [f"w{j}" for j in range(SPARSE_DIM)] + ["intercept"]
    return spark.createDataFrame([(t, e, float(loss), float(full_loss)) for t, e in estimate_rows(model, terms)],
                                 "term string, estimate double, loss double, full_batch_loss double")


def train_embedding_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the label from the 64-value embeddings; save the model, report errors of both splits.

    Mini-batch descent on the rows that are not held out, standardized, 300 updates.
    """
    rows = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("features"), F.col("label").cast("double").alias("label"))
    rows = rows.where(F.coalesce(valid_vector("features", EMBEDDING_DIM), F.lit(False)) & is_finite("label"))
    rows = holdout_split(rows, "vec_id")
    model = GDRegression(numFeatures=EMBEDDING_DIM, stepSize=1.0 / EMBEDDING_DIM, maxIter=300, tol=0.0, numBatches=10,
                         idCol="vec_id", handleInvalid="skip").fit(rows.where("split = 'train'"))
    model.save(f"{output_dir(spark, 'train_embedding_model', out_dir)}/model")
    return regression_metrics(model.transform(rows), group_cols=["split"]).select("split", "n", "rmse", "r2")


def fit_config_grid(spark: SparkSession, data_dir: str, parallelism: int = 8) -> DataFrame:
    """Fit one model per stored configuration and report its outcome.

    The current observations are de-duplicated once and cached; each
    configuration then validates them its own way (``handle_invalid``), so
    ``error`` configurations fail on the dirty rows and are reported as
    errors rather than stopping the grid.  ``parallelism`` fits run at a time,
    since a fit is a long row of short passes that leave most cores idle.
    """
    configs = read_table(spark, data_dir, "fit_configs").orderBy("config_id").collect()
    from gdreg.sources.observations import current_observations

    obs = current_observations(spark, data_dir, columns=["features", "label"])
    obs = obs.select("obs_id", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)

    def outcome(c) -> tuple:
        est = GDRegression(
            numFeatures=D, stepSize=c["step_size"] or 0.0, maxIter=c["max_iter"], tol=c["tol"],
            fitIntercept=c["fit_intercept"], standardization=c["standardization"],
            numBatches=c["num_batches"], idCol="obs_id", solver=c["solver"],
            blockSize=c["block_size"], handleInvalid=c["handle_invalid"], seed=c["seed"],
        )
        try:
            m = est.fit(obs)
        except (ValueError, DivergenceError) as e:
            kind = "diverged" if isinstance(e, DivergenceError) else "rejected"
            return (c["config_id"], c["config_name"], kind, str(e).splitlines()[0], *[None] * 10)
        s = m.summary
        return (c["config_id"], c["config_name"], "ok", None, s.solver, s.stepSize, s.totalIterations, s.converged,
                s.numRows, s.objectiveHistory[-1] if s.objectiveHistory else None,
                *[float(v) for v in m.coefficients], float(m.intercept))

    try:
        obs.count()  # fills the cache once, before the fits share it
        with ThreadPool(parallelism) as pool:
            out = pool.map(inheritable_thread_target(spark)(outcome), configs, chunksize=1)
    finally:
        obs.unpersist()
    return spark.createDataFrame(
        out,
        "config_id bigint, config_name string, outcome string, error string, solver string, "
        "step_size double, total_iterations int, converged boolean, n_rows bigint, "
        "last_loss double, w0 double, w1 double, w2 double, intercept double",
    )


def generate_regression_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                noise: float = 0.1) -> DataFrame:
    """Write ``id, features, label`` with the hidden model planted, keyed by ``obs_id``."""
    out = output_dir(spark, "regression_dataset", out_dir)
    ids = read_table(spark, data_dir, "observations").select(F.col("obs_id").alias("id")).distinct()
    rows = linear_labels(random_features(ids, "id", 3), HIDDEN_WEIGHTS, HIDDEN_INTERCEPT,
                         noise=noise, id_col="id")
    rows.select("id", "features", "label").write.parquet(out)
    return spark.read.parquet(out)
