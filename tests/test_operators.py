import numpy as np
import pytest

from gdreg import GDRegression
from gdreg.operators.datasets import assign_batches, linear_labels, random_features
from gdreg.operators.gradient import block_gradient, loss_gradient
from gdreg.operators.metrics import recovery_report
from gdreg.operators.moments import feature_stats, gram_stats


@pytest.fixture(scope="module")
def planted(spark):
    return linear_labels(random_features(spark.range(500), "id", 3))


def test_loss_gradient_operators_agree(planted):
    a = {r.term: r for r in loss_gradient(planted, [0.1, 0.2, 0.3], 0.05).collect()}
    b = {r.term: r for r in block_gradient(planted.repartition(3), [0.1, 0.2, 0.3], 0.05, block_size=7).collect()}
    assert set(a) == {"w0", "w1", "w2", "intercept"}
    for t in a:
        assert a[t].gradient == pytest.approx(b[t].gradient, rel=1e-12)
        assert a[t].loss == pytest.approx(b[t].loss, rel=1e-12) and a[t].n == 500


def test_stats_and_gram(planted):
    rows = planted.collect()
    x = np.array([r.features for r in rows])
    stats = {r.term: r for r in feature_stats(planted).collect()}
    assert stats["x1"].mean == pytest.approx(x[:, 1].mean()) and stats["x1"].stddev == pytest.approx(x[:, 1].std(ddof=1))
    g = {(r.i, r.j): r.mean_product for r in gram_stats(planted, 3).collect()}
    assert len(g) == 15 and g[(0, 3)] == pytest.approx(x[:, 0].mean())


def test_batches_cover_each_row_once(planted):
    b = assign_batches(planted, "id", 10)
    assert b.count() == 500 and b.where("batch_id < 0 or batch_id > 9").count() == 0


def test_recovery_report(spark, planted):
    m = GDRegression(maxIter=5000, tol=1e-13, stepSize=1.0).fit(planted)
    rep = recovery_report(spark, m, [1.5, 0.3, -0.7]).collect()
    assert all(r.abs_error < 1e-8 for r in rep)
