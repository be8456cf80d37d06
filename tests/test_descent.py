import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import SparseVector, Vectors

from gdreg import GDRegression
from gdreg.operators.descent import DivergenceError
from gdreg.operators.gradient import dense_block_kernel

# Four rows whose loss, gradient and first update are easy to check by hand.
HAND_ROWS = [(0, [1.0, 0.0, 0.0], 1.5), (1, [0.0, 1.0, 0.0], 0.3), (2, [0.0, 0.0, 1.0], -0.7), (3, [1.0, 1.0, 1.0], 1.1)]
SCHEMA = "id long, features array<double>, label double"


@pytest.fixture(scope="module")
def four_rows(spark):
    return spark.createDataFrame(HAND_ROWS, SCHEMA)


@pytest.mark.parametrize("solver", ["gram", "sql", "block"])
def test_first_update_by_hand(four_rows, solver):
    m = GDRegression(stepSize=0.5, maxIter=1, tol=0.0, standardization=False, solver=solver).fit(four_rows)
    assert np.allclose(m.coefficients.toArray(), [0.325, 0.175, 0.05], atol=1e-12)
    assert m.intercept == pytest.approx(0.275, abs=1e-12)
    assert m.summary.objectiveHistory == pytest.approx([0.505], abs=1e-12)
    m2 = GDRegression(stepSize=0.5, maxIter=2, tol=0.0, standardization=False, solver=solver).fit(four_rows)
    assert m2.summary.objectiveHistory[1] == pytest.approx(0.24484375, abs=1e-12)


@pytest.mark.parametrize("solver", ["gram", "sql", "block"])
def test_solvers_agree_on_mini_batches(four_rows, solver):
    ref = GDRegression(stepSize=0.5, maxIter=7, tol=0.0, numBatches=2, idCol="id", solver="sql").fit(four_rows)
    m = GDRegression(stepSize=0.5, maxIter=7, tol=0.0, numBatches=2, idCol="id", solver=solver,
                     blockSize=1).fit(four_rows)
    assert np.allclose(m.coefficients.toArray(), ref.coefficients.toArray(), atol=1e-12)
    assert m.summary.objectiveHistory == pytest.approx(ref.summary.objectiveHistory, abs=1e-12)


def test_converges_to_exact_solution(four_rows):
    m = GDRegression(stepSize=1.0, maxIter=2000, tol=1e-13).fit(four_rows)
    assert m.summary.converged
    assert np.allclose(m.coefficients.toArray(), [1.5, 0.3, -0.7], atol=1e-9)
    assert m.intercept == pytest.approx(0.0, abs=1e-9)


def test_matches_row_by_row_descent(spark):
    from reference import gd

    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3)) * [1.0, 30.0, 0.01] + [0.0, 50.0, -3.0]
    y = x @ [1.5, 0.3, -0.7] + rng.normal(size=200) * 0.1
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for intercept, mode in [(True, "standard"), (False, "rms")]:
        m = GDRegression(stepSize=0.3, maxIter=15, tol=0.0, fitIntercept=intercept).fit(df)
        its, losses = gd(x, y, 0.3, 15, intercept=intercept, scale_mode=mode)
        assert np.allclose(m.coefficients.toArray(), its[-1][0], rtol=1e-9, atol=1e-12)
        assert m.intercept == pytest.approx(its[-1][1], rel=1e-9, abs=1e-12)
        assert m.summary.objectiveHistory == pytest.approx(losses, rel=1e-9)


def test_gradient_matches_finite_differences(spark):
    from gdreg.operators.gradient import sql_sums

    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 3))
    y = rng.normal(size=50)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "x0 double, x1 double, x2 double, y double")
    w = np.array([0.2, -0.1, 0.4])
    b = 0.3
    out = sql_sums(df, ["x0", "x1", "x2"], "y", w, b)

    def loss(wv, bv):
        r = x @ wv + bv - y
        return r @ r / (2 * len(y))

    eps = 1e-6
    num = [(loss(w + eps * np.eye(3)[j], b) - loss(w - eps * np.eye(3)[j], b)) / (2 * eps) for j in range(3)]
    assert np.allclose(out["grad_w"], num, atol=1e-7)
    assert out["grad_b"] == pytest.approx((loss(w, b + eps) - loss(w, b - eps)) / (2 * eps), abs=1e-7)
    assert out["loss"] == pytest.approx(loss(w, b), rel=1e-12)


def test_result_does_not_depend_on_partitioning_or_block_size(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(size=(300, 3))
    rows = [(i, [float(v) for v in x[i]], float(x[i] @ [1.0, 2.0, 3.0])) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    base = GDRegression(maxIter=10, tol=0.0, stepSize=0.2, numBatches=3, idCol="id", solver="block",
                        blockSize=4096).fit(df)
    for parts, block in [(1, 7), (7, 1), (13, 64)]:
        m = GDRegression(maxIter=10, tol=0.0, stepSize=0.2, numBatches=3, idCol="id", solver="block",
                         blockSize=block).fit(df.repartition(parts))
        assert np.allclose(m.coefficients.toArray(), base.coefficients.toArray(), atol=1e-12)


def test_loss_never_rises_at_automatic_step(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(100, 3)) * [1, 100, 1e-3]
    rows = [(i, [float(v) for v in x[i]], float(x[i].sum())) for i in range(100)]
    m = GDRegression(maxIter=30, tol=0.0, standardization=False).fit(spark.createDataFrame(rows, SCHEMA))
    h = m.summary.objectiveHistory
    assert all(b <= a + 1e-12 for a, b in zip(h, h[1:]))


# -- edge cases ---------------------------------------------------------------

def test_no_rows_raises(spark):
    with pytest.raises(ValueError):
        GDRegression(numFeatures=3).fit(spark.createDataFrame([], SCHEMA))


def test_invalid_rows_raise_or_are_skipped(spark):
    rows = HAND_ROWS + [(4, [float("nan"), 0.0, 0.0], 1.0), (5, None, 1.0), (6, [1.0, 1.0, 1.0], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(ValueError, match="handleInvalid"):
        GDRegression(maxIter=1).fit(df)
    skip = GDRegression(maxIter=1, stepSize=0.5, tol=0.0, standardization=False, handleInvalid="skip").fit(df)
    assert np.allclose(skip.coefficients.toArray(), [0.325, 0.175, 0.05])


def test_wrong_length_is_an_error(spark):
    df = spark.createDataFrame(HAND_ROWS + [(9, [1.0, 2.0], 0.0)], SCHEMA)
    with pytest.raises(ValueError, match="length"):
        GDRegression(numFeatures=3).fit(df)


def test_missing_columns_and_params_raise(spark, four_rows):
    with pytest.raises(ValueError):
        GDRegression(labelCol="nope").fit(four_rows)
    with pytest.raises(ValueError, match="idCol"):
        GDRegression(numBatches=2).fit(four_rows)
    model = GDRegression(maxIter=1).fit(four_rows)
    with pytest.raises(ValueError, match="already exists"):
        model.transform(four_rows.withColumn("prediction", four_rows.label))


def test_constant_feature_gets_zero(spark):
    rows = [(i, [float(i), 5.0, float(i % 3)], 2.0 * i + (i % 3)) for i in range(20)]
    m = GDRegression(maxIter=500, tol=1e-12, stepSize=0.5).fit(spark.createDataFrame(rows, SCHEMA))
    assert m.coefficients[1] == 0.0
    assert np.allclose([m.coefficients[0], m.coefficients[2]], [2.0, 1.0], atol=1e-6)


def test_one_row_converges_to_label(spark):
    m = GDRegression(maxIter=500, tol=1e-12, stepSize=0.5).fit(spark.createDataFrame([(0, [1.0, 2.0, 3.0], 4.0)], SCHEMA))
    assert list(m.coefficients) == [0.0, 0.0, 0.0]
    assert m.intercept == pytest.approx(4.0, abs=1e-9)


def test_identical_features_share_weight(spark):
    rows = [(i, [float(i), float(i), float(i * i % 7)], 3.0 * i) for i in range(30)]
    m = GDRegression(maxIter=3000, tol=1e-12).fit(spark.createDataFrame(rows, SCHEMA))
    assert m.coefficients[0] == pytest.approx(m.coefficients[1], abs=1e-9)


def test_sparse_and_dense_vectors_agree(spark):
    dense = spark.createDataFrame([(i, Vectors.dense(f), y) for i, f, y in HAND_ROWS], ["id", "features", "label"])
    sparse = spark.createDataFrame(
        [(i, SparseVector(3, {j: v for j, v in enumerate(f) if v}), y) for i, f, y in HAND_ROWS],
        ["id", "features", "label"])
    a = GDRegression(maxIter=5, tol=0.0, stepSize=0.5).fit(dense)
    b = GDRegression(maxIter=5, tol=0.0, stepSize=0.5).fit(sparse)
    assert np.allclose(a.coefficients.toArray(), b.coefficients.toArray())


def test_more_batches_than_rows(spark, four_rows):
    m = GDRegression(maxIter=8, tol=0.0, stepSize=0.5, numBatches=20, idCol="id").fit(four_rows)
    assert m.summary.totalIterations == 8


def test_zero_iterations_is_zero_model(four_rows):
    m = GDRegression(maxIter=0).fit(four_rows)
    assert list(m.coefficients) == [0.0, 0.0, 0.0] and m.intercept == 0.0


def test_huge_step_raises_divergence(four_rows):
    with pytest.raises(DivergenceError, match="stepSize"):
        GDRegression(stepSize=1e6, maxIter=100, tol=0.0).fit(four_rows)


def test_blocks_of_one_row_cost_little_more_than_large_ones():
    rng = np.random.default_rng(1)
    rows = pa.RecordBatch.from_pydict({"x": pa.array(list(rng.normal(size=(10_001, 3)))), "y": rng.normal(size=10_001)})
    seconds, sums = [], []
    for size in (4096, 1, 7):
        start = time.process_time()
        [out] = dense_block_kernel("x", "y", 3, [1.0, 2.0, 3.0], 0.5, [0.1, 0.2, 0.3], [1.0, 2.0, 1.0], size)([rows] * 10)
        seconds.append(time.process_time() - start)
        sums.append(out.column(1).to_numpy())
    assert np.allclose(sums, sums[0], rtol=1e-9)
    assert seconds[1] < 20 * max(seconds[0], 0.005)
