"""Exact order statistics, grouped errors and backtests against plain Python versions."""

import math
import random
from datetime import datetime

import numpy as np
import pytest

from compare import assert_rows_match
from gdreg.ml.regression import GDRegressionModel
from gdreg.operators.order_statistics import order_statistics
from gdreg.plans.robust import coefficient_errors_by_unit, train_without_glitches, walk_forward_backtest
from gdreg.sources.tables import read_table


def loaded(spark, data_dir):
    rows = read_table(spark, data_dir, "observations").collect()
    return sorted(rows, key=lambda r: r.loaded_at)


def usable(row, limit=math.inf):
    values = [*(row.features or []), row.label]
    return len(values) == 4 and all(v is not None and math.isfinite(v) for v in values) and all(abs(v) <= limit for v in values[:3])


def solved(rows):
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    mean, spread = x.mean(0), x.std(0)
    w = np.linalg.lstsq((x - mean) / spread, y - y.mean(), rcond=None)[0] / spread
    return np.append(w, y.mean() - mean @ w)


def errors(rows, model):
    return np.array([r.features for r in rows]) @ model[:3] + model[3] - np.array([r.label for r in rows])


@pytest.mark.parametrize("accuracy", [5, 100, 10_000])
def test_order_statistics_equal_sorting(spark, accuracy):
    pick = random.Random(3)
    a = [pick.choice([pick.gauss(0, 1), 0.0, -0.0, 1e300 * pick.random(), 5.0]) for _ in range(3000)]
    b = [None if i % 3 else float(i % 7) for i in range(3000)]
    rows = spark.createDataFrame(list(zip(a, b)), "a double, `b.c` double").repartition(5)
    ranks = {"a": [1, 2, 750, 1500, 2999, 3000, 3001], "b.c": [0, 1, 500, 1000]}
    sort_a, sort_b = sorted(a), sorted(x for x in b if x is not None)
    found = order_statistics(rows, ranks, accuracy)
    assert found == {"a": [sort_a[k - 1] for k in ranks["a"][:-1]] + [None], "b.c": [None] + [sort_b[k - 1] for k in (1, 500, 1000)]}
    assert order_statistics(rows.limit(0), {"a": [1]}) == {"a": [None]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_without_glitches(spark, data_root, scratch_dir, scale):
    data_dir = f"{data_root}/{scale}"
    rows = [r for r in {r.obs_id: r for r in loaded(spark, data_dir)}.values() if usable(r)]
    near = set(range(len(rows)))
    for column in zip(*[(*r.features, r.label) for r in rows]):
        q1, q3 = (sorted(column)[math.ceil(k * len(rows) / 4) - 1] for k in (1, 3))
        if q1 != q3:
            near &= {i for i, v in enumerate(column) if q1 - 100 * (q3 - q1) <= v <= q3 + 100 * (q3 - q1)}
    found = train_without_glitches(spark, data_dir, f"{scratch_dir}/fit").collect()
    model = solved([rows[i] for i in near])
    counts = len(near), len(rows) - len(near)
    assert counts[1] > 0 and spark.read.parquet(f"{scratch_dir}/fit/set_aside").count() == counts[1]
    terms = ("w0", "w1", "w2", "intercept")
    assert_rows_match([tuple(r) for r in found], [(t, e, *counts) for t, e in zip(terms, model)], 1, rel=1e-6, abs_=1e-8)
    assert list(GDRegressionModel.load(f"{scratch_dir}/fit/model").coefficients) == [r.estimate for r in found][:3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_errors_by_unit(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = [r for r in {r.obs_id: r for r in loaded(spark, data_dir)}.values() if usable(r, 1e6)]
    model = solved(rows)
    a = np.array([[*r.features, 1.0] for r in rows])
    sums = {}
    for row, gradient in zip(rows, -errors(rows, model)[:, None] * a):
        sums[row.unit_key] = sums.get(row.unit_key, 0) + gradient
    inverse = np.linalg.inv(a.T @ a)
    variance = inverse @ sum(np.outer(s, s) for s in sums.values()) @ inverse
    expected = zip(("w0", "w1", "w2", "intercept"), model, np.sqrt(np.diag(variance)), [len(sums)] * 4)
    found = [tuple(r) for r in coefficient_errors_by_unit(spark, data_dir).collect()]
    assert_rows_match(found, list(expected), 1, rel=1e-6, abs_=1e-8)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_walk_forward(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = loaded(spark, data_dir)
    newest = {r.obs_id: r for r in rows}
    expected, first = [], None
    for month in range(1, 13):
        start = datetime(2026, month, 1)
        train = {i: r for i, r in {r.obs_id: r for r in rows if r.loaded_at < start}.items() if usable(r, 1e6)}
        seen = lambda r: r.observed_at and (r.observed_at.year, r.observed_at.month) == (2026, month)
        test = [r for i, r in newest.items() if seen(r) and usable(r, 1e6) and i not in train]
        if len(train) >= 100 and test:
            model = solved(list(train.values()))
            first = model if first is None else first
            rmse = [float(np.sqrt(np.mean(errors(test, m) ** 2))) for m in (model, first)]
            expected.append((start.date(), len(train), len(test), *rmse))
    found = [tuple(r) for r in walk_forward_backtest(spark, data_dir).collect()]
    assert expected
    assert_rows_match(found, expected, 1, rel=1e-6, abs_=1e-8)
