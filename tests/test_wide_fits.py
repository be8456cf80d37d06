"""Wide and sparse fits, against plain NumPy descent."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from compare import duckdb_rows
from gdreg.ml.regression import GDRegression, GDRegressionModel
from gdreg.plans import training
from reference import gd

HASH = "CAST('0x' || substr(md5('42:{tag}:' || {key}), 1, 8) AS BIGINT) % {n}"


@pytest.fixture(scope="module")
def sparse_rows(spark):
    random = np.random.default_rng(8)
    x = random.normal(size=(240, 40)) * (random.random((240, 40)) < 0.15)
    x[:, 0], x[:, 5] = 2.0, 0.0
    y = x @ random.normal(size=40) + 3 + random.normal(size=240)
    rows = []
    for i, (row, label) in enumerate(zip(x, y)):
        at = np.flatnonzero(row)
        parts = (40, at.tolist(), row[at].tolist())
        rows.append((i, parts, Vectors.sparse(*parts) if i % 2 else Vectors.dense(row.tolist()), row.tolist(), float(label)))
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("features", T._parse_datatype_string("struct<size int, indices array<int>, values array<double>>")),
        T.StructField("vector", VectorUDT()), T.StructField("dense", T.ArrayType(T.DoubleType())), T.StructField("label", T.DoubleType()),
    ])
    frame = spark.createDataFrame(rows, schema).repartition(3).cache()
    batches = np.array([r["batch_id"] for r in frame.selectExpr("id", "int(pmod(conv(substring(md5(concat('42:batch:', id)), 1, 8), 16, 10), 4)) batch_id").orderBy("id").collect()])
    return frame, x, y, batches


@pytest.mark.parametrize("column, solver", [("features", "auto"), ("vector", "sparse"), ("vector", "gram"), ("dense", "gram"), ("dense", "block")])
@pytest.mark.parametrize("standardize", [True, False])
def test_every_way_gives_the_same_descent(sparse_rows, column, solver, standardize):
    frame, x, y, batches = sparse_rows
    step = 0.02 if standardize else 0.01
    model = GDRegression(featuresCol=column, solver=solver, standardization=standardize, stepSize=step, maxIter=10, tol=0.0, numBatches=4, idCol="id").fit(frame)
    iterates, losses = gd(x, y, step, 10, scale_mode="standard" if standardize else None, batches=batches)
    assert model.summary.solver == ("sparse" if column == "features" else solver)
    assert model.coefficients.toArray() == pytest.approx(iterates[-1][0], rel=1e-7, abs=1e-9)
    assert model.intercept == pytest.approx(iterates[-1][1], rel=1e-7)
    assert model.summary.objectiveHistory == pytest.approx(losses, rel=1e-7)
    scored = model.transform(frame).orderBy("id").select("prediction").toPandas()["prediction"]
    assert scored.to_numpy() == pytest.approx(x @ model.coefficients.toArray() + model.intercept, rel=1e-9)


def test_malformed_sparse_rows_are_refused_or_skipped(spark):
    schema = "features struct<size int, indices array<int>, values array<double>>, label double"
    good = [((3, [0, 2], [1.0, 2.0]), 1.0), ((3, [1], [4.0]), 2.0), ((3, [], []), 0.5)]
    bad = [((3, [2, 0], [1.0, 2.0]), 1.0), ((3, [0], None), 1.0), (None, 1.0), ((3, [5], [1.0]), 1.0), ((3, [0], [float("nan")]), 1.0)]
    rows = spark.createDataFrame(good + bad, schema)
    with pytest.raises(ValueError, match="5 rows"):
        GDRegression(maxIter=3).fit(rows)
    model = GDRegression(maxIter=3, handleInvalid="skip").fit(rows)
    assert model.summary.numRows == 3 and model.transform(rows).count() == 3


def test_sparse_mini_batches_beside_full_batches(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sql = f"""SELECT features.indices, features.values, label, {HASH.format(tag='batch', key='obs_id', n=10)}
        FROM (SELECT DISTINCT ON (obs_id) * FROM sparse_observations) WHERE features.size = 1000 AND len(features.indices) = len(features.values)
        AND isfinite(label) ORDER BY obs_id"""
    rows = [r for r in duckdb_rows(data_dir, sql)[1] if all(b > a for a, b in zip([-1, *r[0]], [*r[0], 1000])) and np.isfinite(r[1]).all()]
    x, y, batches = np.zeros((len(rows), 1000)), np.array([r[2] for r in rows]), np.array([r[3] for r in rows])
    for i, r in enumerate(rows):
        x[i, r[0]] = r[1]
    step = 1 / max((x[batches == b] ** 2).sum(axis=1).mean() + 1 for b in set(batches.tolist()))
    found = training.sparse_mini_batch_fit(spark, data_dir, rounds=2).collect()
    for name, used, updates in (("loss", batches, 2 * len(set(batches.tolist()))), ("full_batch_loss", None, 2)):
        w, b = gd(x, y, step, updates, scale_mode=None, batches=used)[0][-1]
        assert found[0][name] == pytest.approx(((x @ w + b - y) ** 2).mean() / 2, rel=1e-9)
        if name == "loss":
            assert [r.estimate for r in found] == pytest.approx([*w, b], rel=1e-7, abs=1e-10)


def test_embedding_model_equals_descent_on_the_train_split(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    sql = f"""SELECT embedding, label, {HASH.format(tag='split', key='vec_id', n=5)}, {HASH.format(tag='batch', key='vec_id', n=10)}
        FROM embeddings WHERE len(embedding) = 64 AND label IS NOT NULL"""
    rows = [r for r in duckdb_rows(data_dir, sql)[1] if None not in r[0] and np.isfinite(r[0]).all()]
    x, y, split, batches = (np.array([r[i] for r in rows], float) for i in range(4))
    train = split != 0
    w, b = gd(x[train], y[train], 1 / 64, 300, batches=batches[train])[0][-1]
    found = {r.split: r for r in training.train_embedding_model(spark, data_dir, scratch_dir).collect()}
    for name, held in (("train", train), ("test", ~train)):
        error = x[held] @ w + b - y[held]
        assert found[name].n == held.sum() and found[name].rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-7)
        assert found[name].r2 == pytest.approx(1 - (error**2).mean() / y[held].var(), rel=1e-6)
    assert GDRegressionModel.load(f"{scratch_dir}/model").coefficients.toArray() == pytest.approx(w, rel=1e-6, abs=1e-9)
