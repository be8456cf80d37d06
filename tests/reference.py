"""Brute-force NumPy versions of what the jobs compute, for tests."""

from __future__ import annotations

import numpy as np

from compare import duckdb_rows

VALID_ROWS_SQL = """
SELECT obs_id, unit_key, observed_at, features[1] AS x0, features[2] AS x1, features[3] AS x2, label
FROM (SELECT * FROM observations QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC) = 1)
WHERE features IS NOT NULL AND len(features) = 3 AND isfinite(features[1]) AND isfinite(features[2])
  AND isfinite(features[3]) AND isfinite(label)
ORDER BY obs_id
"""


def valid_rows(data_dir: str):
    cols, rows = duckdb_rows(data_dir, VALID_ROWS_SQL)
    return {c: np.array([r[i] for r in rows], dtype=object if c in ("unit_key", "observed_at") else float)
            for i, c in enumerate(cols)}


def gd(x, y, step, updates, intercept=True, scale_mode="standard", w0=None, b0=0.0, batches=None):
    """Plain row-by-row gradient descent; returns original-unit iterates and losses."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n, d = x.shape
    if scale_mode == "standard":
        mu = x.mean(0)
        sd = x.std(0, ddof=1) if n > 1 else np.zeros(d)
        s = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1), 0.0)
        c = mu
    elif scale_mode == "rms":
        rms = np.sqrt((x * x).mean(0))
        s = np.where(rms > 0, 1.0 / np.where(rms > 0, rms, 1), 0.0)
        c = np.zeros(d)
    else:
        s = np.ones(d)
        c = np.zeros(d)
    z = (x - c) * s
    w = np.zeros(d) if w0 is None else np.asarray(w0, dtype=float) / s
    b = 0.0
    if intercept:
        b = b0 + float(np.sum(np.asarray(w0 if w0 is not None else np.zeros(d)) * c))
    order = [None] if batches is None else [k for k in range(int(batches.max()) + 1) if np.any(batches == k)]
    losses, iterates = [], []
    for t in range(updates):
        k = order[t % len(order)]
        idx = slice(None) if k is None else batches == k
        zz, yy = z[idx], y[idx]
        r = zz @ w + b - yy
        losses.append(float(r @ r / (2 * len(yy))))
        gw = zz.T @ r / len(yy)
        gb = r.mean()
        w = w - step * gw
        if intercept:
            b = b - step * gb
        coef = w * s
        iterates.append((coef, (b - coef @ c) if intercept else 0.0))
    return iterates, losses
