"""Jobs without a reference SQL, checked against brute force or their stated bounds."""

import math

import numpy as np
import pytest

from compare import duckdb_rows
from reference import gd, valid_rows
from gdreg.plans import evaluation, quality, serving, statistics, training, tuning


@pytest.fixture(scope="module")
def rows001(sf001):
    return valid_rows(sf001)


def _x(rows):
    return np.stack([rows["x0"], rows["x1"], rows["x2"]], axis=1), rows["label"]


def _estimates(df):
    return {r["term"]: r["estimate"] for r in df.collect()}


def test_recover_planted_model(spark, sf001):
    got = training.recover_planted_model_lineitem(spark, sf001).collect()
    assert len(got) == 4 and all(r["abs_error"] <= 1e-6 for r in got)


def test_train_gd_model_matches_row_by_row(spark, sf001, rows001, scratch_dir):
    df = training.train_gd_model(spark, sf001, out_dir=f"{scratch_dir}/train")
    x, y = _x(rows001)
    its, _ = gd(x, y, 1 / 3, 100)
    got = df.collect()
    assert got[0]["n_rows"] == len(y)
    t = got[0]["total_iterations"]
    coef, b = its[t - 1]
    est = {r["term"]: r["estimate"] for r in got}
    assert np.allclose([est["w0"], est["w1"], est["w2"]], coef, rtol=1e-8, atol=1e-12)
    assert est["intercept"] == pytest.approx(b, rel=1e-8)
    from gdreg import GDRegressionModel
    loaded = GDRegressionModel.load(f"{scratch_dir}/train/model")
    assert list(loaded.coefficients) == [est["w0"], est["w1"], est["w2"]]


def test_gd_trajectory(spark, sf001, rows001):
    got = training.gd_trajectory(spark, sf001).orderBy("update").collect()
    x, y = _x(rows001)
    its, losses = gd(x, y, 1 / 3, 10)
    for r, (coef, b), loss in zip(got, its, losses):
        assert r["loss_before"] == pytest.approx(loss, rel=1e-8)
        assert np.allclose([r["w0"], r["w1"], r["w2"]], coef, rtol=1e-8, atol=1e-12)
        assert r["intercept"] == pytest.approx(b, rel=1e-8, abs=1e-12)


def test_no_intercept_and_unscaled(spark, sf001, rows001):
    x, y = _x(rows001)
    its, _ = gd(x, y, 1 / 3, 50, intercept=False, scale_mode="rms")
    est = _estimates(training.gd_fit_no_intercept(spark, sf001))
    assert set(est) == {"w0", "w1", "w2"}
    assert np.allclose([est["w0"], est["w1"], est["w2"]], its[-1][0], rtol=1e-7, atol=1e-12)
    step = 1 / ((x * x).mean(0).sum() + 1)
    its, losses = gd(x, y, step, 21, scale_mode="none")
    got = training.gd_fit_unscaled(spark, sf001).collect()
    est = {r["term"]: r["estimate"] for r in got}
    assert np.allclose([est["w0"], est["w1"], est["w2"]], its[19][0], rtol=1e-6, atol=1e-12)
    assert got[0]["final_loss"] == pytest.approx(losses[20], rel=1e-6)


def test_warm_start_and_time_window(spark, sf001, rows001):
    from gdreg.sources.models import current_model

    m = current_model(spark, sf001, 3)
    x, y = _x(rows001)
    its, _ = gd(x, y, 1 / 3, 20, w0=np.array(m.coefficients), b0=m.intercept)
    est = _estimates(training.warm_start_fit(spark, sf001))
    assert np.allclose([est["w0"], est["w1"], est["w2"]], its[-1][0], rtol=1e-7)
    import datetime as dt
    lo = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    keep = np.array([t is not None and lo <= t < hi for t in rows001["observed_at"]])
    its, _ = gd(x[keep], y[keep], 1 / 3, 50)
    got = training.train_on_time_window(spark, sf001).collect()
    assert got[0]["n_rows"] == keep.sum()
    est = {r["term"]: r["estimate"] for r in got}
    assert np.allclose([est["w0"], est["w1"], est["w2"]], its[-1][0], rtol=1e-7)


def test_mini_batch_by_unit(spark, sf001, rows001, scratch_dir):
    x, y = _x(rows001)
    cols, rows = duckdb_rows(sf001, "SELECT unit_key, ('0x' || substr(md5('42:batch:' || unit_key), 1, 8))::BIGINT % 10 FROM (SELECT DISTINCT unit_key FROM observations)")
    bmap = dict(rows)
    batches = np.array([bmap[u] for u in rows001["unit_key"]])
    # Standardized with all valid rows, one update per non-empty batch in order.
    its, _ = gd(x, y, 0.2, 200, batches=batches)
    est = _estimates(training.train_gd_mini_batch_model(spark, sf001, out_dir=f"{scratch_dir}/mb"))
    assert np.allclose([est["w0"], est["w1"], est["w2"]], its[-1][0], rtol=1e-7, atol=1e-12)


def test_mini_batch_event_ids(spark, sf01):
    # At sf0.1 the event ids are 0..99,999, the classic 100,000 x 3 workload.
    cols, rows = duckdb_rows(sf01, """
        SELECT ('0x' || substr(md5('42:x0:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296,
               ('0x' || substr(md5('42:x1:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296,
               ('0x' || substr(md5('42:x2:' || id), 1, 8))::BIGINT::DOUBLE / 4294967296,
               ('0x' || substr(md5('42:batch:' || id), 1, 8))::BIGINT % 10
        FROM (SELECT DISTINCT event_id AS id FROM events) ORDER BY id""")
    a = np.array(rows, dtype=float)
    x, batches = a[:, :3], a[:, 3].astype(int)
    y = 1.5 * x[:, 0] + 0.3 * x[:, 1] - 0.7 * x[:, 2]
    assert np.bincount(batches).tolist() == [9939, 10040, 10153, 9944, 9907, 9913, 10157, 9894, 9926, 10127]
    its, _ = gd(x, y, 0.5, 20, scale_mode="none", batches=batches)
    est = _estimates(training.gd_mini_batch_event_ids(spark, sf01))
    assert np.allclose([est["w0"], est["w1"], est["w2"], est["intercept"]], [*its[-1][0], its[-1][1]], rtol=1e-9)
    full = _estimates(training.gd_full_batch_event_ids(spark, sf01))
    expected = [0.4035212070, 0.1762484906, -0.0143746882, 0.2813321466]
    assert np.allclose([full["w0"], full["w1"], full["w2"], full["intercept"]], expected, atol=1e-9)


def test_normal_equation_and_holdout(spark, sf001, rows001):
    x, y = _x(rows001)
    a = np.column_stack([x, np.ones(len(y))])
    sol = np.linalg.lstsq(a, y, rcond=None)[0]
    est = _estimates(statistics.normal_equation_fit(spark, sf001))
    assert np.allclose([est["w0"], est["w1"], est["w2"], est["intercept"]], sol, rtol=1e-6)
    got = {r["split"]: r for r in tuning.holdout_evaluation(spark, sf001).collect()}
    assert got["train"]["n"] + got["test"]["n"] == len(y)


def test_hessian_condition_number(spark, sf001, rows001):
    x, _ = _x(rows001)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    a = np.column_stack([z, np.ones(len(z))])
    eig = np.linalg.eigvalsh(a.T @ a / len(z))
    got = statistics.hessian_condition_number(spark, sf001).first()
    assert got["max_eigenvalue"] == pytest.approx(eig[-1], rel=1e-9)
    assert got["condition_number"] == pytest.approx(eig[-1] / eig[0], rel=1e-8)


def test_cross_validation_grid(spark, sf001, rows001):
    x, y = _x(rows001)
    cols, rows = duckdb_rows(sf001, "SELECT DISTINCT obs_id, ('0x' || substr(md5('42:fold:' || obs_id), 1, 8))::BIGINT % 3 FROM observations")
    fmap = dict(rows)
    folds = np.array([fmap[int(i)] for i in rows001["obs_id"]])
    got = {(r["step_size"], r["fold"]): r for r in tuning.cv_fold_metrics(spark, sf001).collect()}
    for step in (0.1, 0.333, 1.0):
        for f in range(3):
            tr = folds != f
            its, _ = gd(x[tr], y[tr], step, 20)
            coef, b = its[-1]
            rmse = math.sqrt(np.mean((x[~tr] @ coef + b - y[~tr]) ** 2))
            assert got[(step, f)]["rmse"] == pytest.approx(rmse, rel=1e-8)
            assert got[(step, f)]["n_test"] == (~tr).sum()
    chosen = [r for r in tuning.cross_validate_step_size(spark, sf001).collect() if r["chosen"]]
    assert len(chosen) == 1


def test_fit_per_unit(spark, sf001, rows001):
    x, y = _x(rows001)
    got = training.fit_per_unit(spark, sf001).collect()
    by_unit = {}
    for r in got:
        by_unit.setdefault(r["unit_key"], {})[r["term"]] = (r["estimate"], r["n"])
    units = rows001["unit_key"]
    for u in sorted(set(units))[:5] + [max(set(units), key=list(units).count)]:
        keep = units == u
        its, _ = gd(x[keep], y[keep], 1 / 3, 30)
        coef, b = its[-1]
        est = by_unit[u]
        assert est["w0"][1] == keep.sum()
        assert np.allclose([est["w0"][0], est["w1"][0], est["w2"][0], est["intercept"][0]], [*coef, b],
                           rtol=1e-6, atol=1e-9)


def test_divergence_check(spark, sf001):
    got = {r["outcome"]: r["step_size"] for r in training.divergence_check(spark, sf001).collect()}
    assert got["diverged"] == 1e6 and got["ok"] < 1


def _rank_ok(values, v, p, tol):
    s = np.sort(values)
    n = len(s)
    target = math.ceil(p * n)
    lo, hi = max(1, math.floor(target - tol * n)), min(n, math.ceil(target + tol * n))
    return np.any(np.isclose(s[lo - 1:hi], v, rtol=1e-12, atol=1e-12))


def test_approximate_quantiles(spark, sf001, rows001):
    x, y = _x(rows001)
    cols = {"x0": x[:, 0], "x1": x[:, 1], "x2": x[:, 2], "label": y}
    for r in statistics.approx_feature_quantiles(spark, sf001).collect():
        assert r["n"] == len(y) and _rank_ok(cols[r["column"]], r["value"], r["p"], 0.001)
    from gdreg.sources.models import current_model
    m = current_model(spark, sf001, 3)
    res = y - (x @ np.array(m.coefficients) + m.intercept)
    for r in evaluation.approx_residual_quantiles(spark, sf001).collect():
        assert _rank_ok(res, r["value"], r["p"], 0.001)
    models = {row[0]: row for row in duckdb_rows(sf001, "SELECT model_id, coefficients, intercept FROM models WHERE num_features = 3")[1]}
    for r in evaluation.approx_median_abs_error(spark, sf001).collect():
        _, c, b = models[r["model_id"]]
        e = np.abs(x @ np.array(c) + b - y)
        assert r["n"] == len(y) and _rank_ok(e, r["median_abs_error"], 0.5, 0.01)


def test_approx_distinct_units(spark, sf001):
    _, rows = duckdb_rows(sf001, """SELECT date_trunc('month', timezone('UTC', observed_at))::DATE, count(DISTINCT unit_key), count(*)
                                    FROM observations WHERE observed_at IS NOT NULL GROUP BY 1""")
    exact = {r[0]: r for r in rows}
    got = statistics.approx_distinct_units(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        _, units, n = exact[r["month"]]
        assert r["n_rows"] == n and abs(r["approx_units"] - units) <= 0.05 * units


def _sparse_rows(data_dir):
    _, rows = duckdb_rows(data_dir, "SELECT DISTINCT ON (obs_id) obs_id, features, label FROM sparse_observations ORDER BY obs_id")
    good = []
    for oid, f, y in rows:
        if f is None or f["size"] != 1000 or f["indices"] is None or f["values"] is None:
            continue
        idx, val = f["indices"], f["values"]
        if len(idx) != len(val) or any(i is None or i < 0 or i >= 1000 for i in idx):
            continue
        if any(b <= a for a, b in zip(idx, idx[1:])) or any(v is None or not math.isfinite(v) for v in val):
            continue
        if y is None or not math.isfinite(y):
            continue
        xv = np.zeros(1000)
        xv[idx] = val
        good.append((oid, xv, y))
    return good


def test_sparse_jobs(spark, sf001):
    good = _sparse_rows(sf001)
    x = np.stack([g[1] for g in good])
    y = np.array([g[2] for g in good])
    stats = {r["feature"]: r for r in statistics.sparse_feature_stats(spark, sf001).collect()}
    assert len(stats) == 1000
    for j in (0, 1, 17, 999):
        assert stats[j]["n_present"] == int((x[:, j] != 0).sum()) or stats[j]["n_present"] >= int((x[:, j] != 0).sum())
        assert stats[j]["mean"] == pytest.approx(x[:, j].mean(), abs=1e-12)
        assert stats[j]["stddev"] == pytest.approx(x[:, j].std(ddof=1), rel=1e-9, abs=1e-12)
    step = 1 / np.mean((x * x).sum(1) + 1)
    its, _ = gd(x, y, step, 30, scale_mode="none")
    est = _estimates(training.sparse_gd_fit(spark, sf001))
    assert np.allclose([est[f"w{j}"] for j in range(1000)], its[-1][0], rtol=1e-8, atol=1e-12)
    assert est["intercept"] == pytest.approx(its[-1][1], rel=1e-8)
    from gdreg.sources.models import newest_model
    m = newest_model(spark, sf001, 1000)
    r = x @ np.array(m.coefficients) + m.intercept - y
    got = {g["term"]: g for g in evaluation.block_gradient_sparse(spark, sf001).collect()}
    assert got["w0"]["n"] == len(y) and got["w0"]["loss"] == pytest.approx(r @ r / (2 * len(y)), rel=1e-10)
    assert np.allclose([got[f"w{j}"]["gradient"] for j in range(1000)], x.T @ r / len(y), rtol=1e-9, atol=1e-12)
    preds = {p["obs_id"]: p["prediction"] for p in serving.score_sparse_observations(spark, sf001).collect()}
    for (oid, xv, _), pr in zip(good, x @ np.array(m.coefficients) + m.intercept):
        assert preds[oid] == pytest.approx(pr, rel=1e-12, abs=1e-12)


def test_sparse_validation_statuses(spark, sf001, scratch_dir):
    got = {r["obs_id"]: r["status"] for r in quality.validate_sparse_vectors(spark, sf001, out_dir=f"{scratch_dir}/v").collect()}
    ok = {g[0] for g in _sparse_rows(sf001)}
    assert {k for k, v in got.items() if v == "ok"} == ok


def test_assembled_pipeline_round_trip(spark, sf001, scratch_dir):
    est = _estimates(serving.train_assembled_raw_model(spark, sf001, out_dir=f"{scratch_dir}/pipe"))
    assert set(est) == {"amount", "rate", "item_count", "duration_s", "intercept"}
    path = serving.latest_saved_pipeline(spark, f"{scratch_dir}/pipe")
    scored = {r["rec_id"]: r["prediction"] for r in serving.score_assembled_raw(spark, sf001, path).collect()}
    _, rows = duckdb_rows(sf001, "SELECT DISTINCT ON (rec_id) rec_id, amount, rate, item_count, duration_s FROM raw_measurements")
    for rec, a, r, c, d in rows[:500]:
        vals = [a, r, c, d]
        if any(v is None or not math.isfinite(v) for v in vals):
            assert scored[rec] is None
        else:
            want = sum(est[k] * v for k, v in zip(["amount", "rate", "item_count", "duration_s"], vals)) + est["intercept"]
            assert scored[rec] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_fit_config_grid_reports_every_config(spark, sf001):
    got = training.fit_config_grid(spark, sf001).collect()
    assert len(got) == 30
    by_id = {r["config_id"]: r for r in got}
    assert by_id[813]["outcome"] == "diverged"
    assert by_id[814]["outcome"] == "ok" and by_id[814]["total_iterations"] == 0
    assert all(r["outcome"] == "rejected" for r in got if r["config_id"] in (718, 749, 761, 772, 790))
