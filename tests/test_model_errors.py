"""Errors of many stored models, against plain NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gdreg.operators import model_errors
from gdreg.operators.moments import collect_moments


@pytest.mark.parametrize("at_once", [300, 100_000])
def test_thousand_models_equal_numpy(spark, monkeypatch, at_once):
    monkeypatch.setattr(model_errors, "MODELS_AT_ONCE", at_once)
    random = np.random.default_rng(4)
    x, w = random.normal(size=(500, 3)) * [1, 50, 1e4] + [0, 5, 1e5], random.normal(size=(1000, 3))
    b, y = random.normal(size=1000), random.normal(size=500) + 1e3
    rows = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "features array<double>, label double").repartition(3)
    models = spark.createDataFrame([(i, r.tolist(), float(v)) for i, (r, v) in enumerate(zip(w, b))], "model_id long, coefficients array<double>, intercept double")
    moments = collect_moments(rows, [F.get("features", j) for j in range(3)] + [F.col("label")])
    errors = x @ w.T + b - y[:, None]
    found = {r.model_id: r for r in model_errors.moment_metrics(models, moments).join(model_errors.mean_absolute_errors(rows, models), "model_id").collect()}
    assert len(found) == 1000
    for i, r in found.items():
        e = errors[:, i]
        assert r.n == 500 and r.mse == pytest.approx((e * e).mean(), rel=1e-9) and r.mae == pytest.approx(np.abs(e).mean(), rel=1e-9)
        assert r.r2 == pytest.approx(1 - (e * e).mean() / y.var(), rel=1e-9)
        assert r.gradient == pytest.approx([*(x * e[:, None]).mean(axis=0), e.mean()], rel=1e-7)
    assert model_errors.absolute_errors(rows, models.limit(7)).count() == 3500
    assert model_errors.mean_absolute_errors(rows, models.limit(0)).count() == 0
