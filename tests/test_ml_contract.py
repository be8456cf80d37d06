import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from gdreg import GDRegression, GDRegressionModel
from gdreg.operators.datasets import assign_folds, linear_labels, random_features
from gdreg.operators.metrics import regression_metrics


@pytest.fixture(scope="module")
def planted(spark):
    ids = spark.range(2000).withColumnRenamed("id", "id")
    return linear_labels(random_features(ids, "id", 3), noise=0.1, id_col="id")


def test_params_copy_and_param_map(planted):
    est = GDRegression(maxIter=3, stepSize=0.2)
    assert est.getMaxIter() == 3 and est.getStepSize() == 0.2
    other = est.copy({est.maxIter: 7})
    assert other.getMaxIter() == 7 and est.getMaxIter() == 3
    m = est.fit(planted, {est.maxIter: 2})
    assert m.summary.totalIterations == 2


def test_save_load_round_trip(planted, scratch_dir):
    est = GDRegression(maxIter=20, tol=0.0, stepSize=0.3)
    est.save(f"{scratch_dir}/est")
    assert GDRegression.load(f"{scratch_dir}/est").getStepSize() == 0.3
    m = est.fit(planted)
    m.save(f"{scratch_dir}/model")
    back = GDRegressionModel.load(f"{scratch_dir}/model")
    assert list(back.coefficients) == list(m.coefficients)
    assert back.intercept == m.intercept
    a = m.transform(planted).select("id", "prediction").orderBy("id").collect()
    b = back.transform(planted).select("id", "prediction").orderBy("id").collect()
    assert a == b


def test_predict_and_transform_agree(planted):
    m = GDRegression(maxIter=10, tol=0.0, stepSize=0.3).fit(planted)
    row = m.transform(planted).first()
    assert m.predict(row["features"]) == pytest.approx(row["prediction"], rel=1e-12)


def test_pipeline_with_assembler(spark, scratch_dir):
    raw = spark.createDataFrame(
        [(float(i % 7), float(i % 5) / 10, float(i % 3), 2.0 * (i % 7) - (i % 5) / 10 + 0.5 * (i % 3) + 1.0)
         for i in range(60)], "a double, b double, c double, y double")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["a", "b", "c"], outputCol="features"),
                            GDRegression(labelCol="y", maxIter=3000, tol=1e-12)])
    model = pipe.fit(raw)
    gd = model.stages[-1]
    assert np.allclose(gd.coefficients.toArray(), [2.0, -1.0, 0.5], atol=1e-6)
    assert gd.intercept == pytest.approx(1.0, abs=1e-6)
    model.save(f"{scratch_dir}/pipe")
    loaded = PipelineModel.load(f"{scratch_dir}/pipe")
    a = [r.prediction for r in model.transform(raw).collect()]
    b = [r.prediction for r in loaded.transform(raw).collect()]
    assert a == b


def test_metrics_agree_with_regression_evaluator(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (4.0, 5.0)], "label double, prediction double")
    got = regression_metrics(df).first()
    assert got["mse"] == pytest.approx(0.5625) and got["rmse"] == pytest.approx(0.75)
    assert got["mae"] == pytest.approx(0.625) and got["r2"] == pytest.approx(0.55)
    for metric in ("mse", "rmse", "mae", "r2"):
        assert got[metric] == pytest.approx(RegressionEvaluator(metricName=metric).evaluate(df))


def test_model_evaluate(planted):
    m = GDRegression(maxIter=200, tol=1e-10).fit(planted)
    got = m.evaluate(planted).first()
    ev = RegressionEvaluator(metricName="rmse").evaluate(m.transform(planted))
    assert got["rmse"] == pytest.approx(ev)


def test_cross_validator_matches_moment_grid(spark, planted):
    from gdreg.plans.tuning import STEP_SIZES

    rows = assign_folds(planted, "id", 3)
    est = GDRegression(maxIter=20, tol=0.0)
    grid = ParamGridBuilder().addGrid(est.stepSize, list(STEP_SIZES)).build()
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=RegressionEvaluator(metricName="rmse"),
                        foldCol="fold", numFolds=3)
    cv_model = cv.fit(rows)
    # The same grid computed from per-fold moments, as the tuning job does.
    from gdreg.operators.descent import MomentOracle, descend, scaling, to_original
    from gdreg.operators.moments import moment_aggregates, moments_from_rows
    from gdreg.plans.tuning import _mse, _pool
    got = rows.groupBy("fold").agg(*moment_aggregates(
        [F.get("features", j) for j in range(3)] + [F.col("label")])).orderBy("fold").collect()
    folds = moments_from_rows(got, 4)
    avg = []
    for step in STEP_SIZES:
        rmses = []
        for f in range(3):
            tr = _pool(folds, np.array([g for g in range(3) if g != f]))
            shift, scale = scaling(np.array([tr.n]), tr.mean[None, :3], np.diag(tr.cov)[None, :3], True, True)
            from gdreg.operators.moments import Moments
            o = MomentOracle(Moments(np.array([[tr.n]]), tr.mean[None, None], tr.cov[None, None]), shift, scale)
            res = descend(o, np.array([[tr.n]]), step, 20, 0.0, True, np.zeros((1, 3)), np.zeros(1))
            coef, b = to_original(res.w, res.b, shift, scale)
            test = Moments(folds.n[f], folds.mean[f], folds.cov[f])
            rmses.append(np.sqrt(_mse(test, coef[0], b[0])))
        avg.append(np.mean(rmses))
    assert np.allclose(cv_model.avgMetrics, avg, rtol=1e-9)


def test_warm_start_continues(planted):
    a = GDRegression(maxIter=10, tol=0.0, stepSize=0.3).fit(planted)
    b = GDRegression(maxIter=5, tol=0.0, stepSize=0.3).fit(planted)
    c = GDRegression(maxIter=5, tol=0.0, stepSize=0.3, initialCoefficients=list(b.coefficients),
                     initialIntercept=b.intercept).fit(planted)
    assert np.allclose(c.coefficients.toArray(), a.coefficients.toArray(), rtol=1e-9)


@pytest.mark.parametrize("solver", ["gram", "sql"])
def test_resume_from_checkpoint_gives_same_result(planted, scratch_dir, solver):
    full = GDRegression(maxIter=30, tol=0.0, stepSize=0.3, solver=solver).fit(planted)
    state = f"{scratch_dir}/state-{solver}"
    GDRegression(maxIter=12, tol=0.0, stepSize=0.3, solver=solver, checkpointDir=state,
                 checkpointInterval=4).fit(planted)
    resumed = GDRegression(maxIter=30, tol=0.0, stepSize=0.3, solver=solver, checkpointDir=state,
                           checkpointInterval=4).fit(planted)
    assert np.allclose(resumed.coefficients.toArray(), full.coefficients.toArray(), rtol=1e-10)
    assert resumed.summary.objectiveHistory == pytest.approx(full.summary.objectiveHistory, rel=1e-10)


def test_resume_keeps_finished_fits_and_refuses_other_data(planted, scratch_dir):
    settings = dict(maxIter=200, tol=1e-4, stepSize=0.3, checkpointDir=f"{scratch_dir}/finished")
    first, again = (GDRegression(**settings).fit(planted) for _ in range(2))
    assert first.summary.converged and again.summary.converged
    assert again.summary.totalIterations == first.summary.totalIterations
    assert np.array_equal(again.coefficients.toArray(), first.coefficients.toArray())
    with pytest.raises(ValueError, match="other data"):
        GDRegression(**settings).fit(planted.withColumn("label", F.col("label") * 2))
    with pytest.raises(ValueError, match="other settings"):
        GDRegression(**settings | {"fitIntercept": False}).fit(planted)


def test_resume_inside_a_batch_cycle(planted, scratch_dir):
    settings = dict(tol=1e-3, stepSize=0.3, numBatches=7, idCol="id")
    whole = GDRegression(maxIter=300, **settings).fit(planted)
    for updates in (13, 300):
        resumed = GDRegression(maxIter=updates, checkpointDir=f"{scratch_dir}/cycle", **settings).fit(planted)
    assert resumed.summary.totalIterations == whole.summary.totalIterations
    assert np.allclose(resumed.coefficients.toArray(), whole.coefficients.toArray(), rtol=1e-9)


def test_scoring_invalid_rows(spark):
    m = GDRegressionModel(fittedCoefficients=[1.0, 2.0], fittedIntercept=0.5)
    df = spark.createDataFrame([(0, [1.0, 1.0]), (1, None), (2, [1.0, float("inf")])], "id long, features array<double>")
    with pytest.raises(Exception):
        m.transform(df).collect()
    assert m.copy({m.handleInvalid: "skip"}).transform(df).count() == 1
    kept = m.copy({m.handleInvalid: "keep"}).transform(df).orderBy("id").collect()
    assert [r.prediction for r in kept] == [3.5, None, None]


@pytest.mark.parametrize("short_first", [True, False])
def test_differing_vector_lengths_are_refused(spark, short_first):
    rows = [([float(i), 1.0, i * 0.5], float(i)) for i in range(49)]
    rows.insert(0 if short_first else 49, ([1.0, 2.0], 1.0))
    df = spark.createDataFrame(rows, "features array<double>, label double").coalesce(1)
    with pytest.raises(ValueError, match="2 to 3 elements"):
        GDRegression(handleInvalid="skip").fit(df)
    assert GDRegression(handleInvalid="skip", numFeatures=3).fit(df).numFeatures == 3
