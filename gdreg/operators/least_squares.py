"""Exact least squares from moments, and how certain its coefficients are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gdreg.operators.moments import Moments, collect_moments


def least_squares(m: Moments) -> tuple[np.ndarray, float]:
    """Coefficients and intercept that minimize the squared error; the label is the last column of ``m``.

    Columns are scaled to unit spread first.  Where several models fit equally well, it is
    the one with the least scaled coefficients.
    """
    spread = np.sqrt(np.diagonal(m.cov)[:-1])
    scale = np.where(spread > 0, spread, 1.0)
    w = np.linalg.lstsq(m.cov[:-1, :-1] / np.outer(scale, scale), m.cov[:-1, -1] / scale, rcond=None)[0] / scale
    return w, float(m.mean[-1] - m.mean[:-1] @ w)


def grouped_errors(rows: DataFrame, features: list[str], label: str, group: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Least-squares coefficients, the intercept last, with standard errors, and the number of groups.

    The errors allow rows of one group to be wrong together: the gradient is summed per
    group, and the outer products of these sums take the place of the error variance.
    There is no small-sample correction.  Each group is summed before the shuffle, and only
    the sum of the outer products reaches the driver.  ``rows`` is read twice.
    """
    m = collect_moments(rows, [*features, label])
    if not m.n:
        raise ValueError("no rows to fit")
    w, b = least_squares(m)
    d = len(features)
    mean, spread = m.mean[:d], np.sqrt(np.diagonal(m.cov)[:d])
    if not spread.all():
        raise ValueError("a feature without variance has no standard error")
    scaled = [(F.col(f"`{c}`") - F.lit(float(mean[j]))) / F.lit(float(spread[j])) for j, c in enumerate(features)]
    error = F.col(f"`{label}`") - F.lit(float(m.mean[d]))
    for z, weight in zip(scaled, w * spread):
        error = error - F.lit(float(weight)) * z
    sums = rows.groupBy(F.col(f"`{group}`").alias("group")).agg(
        *[F.sum(error * a).alias(f"s{j}") for j, a in enumerate([*scaled, F.lit(1.0)])]
    )
    pairs = [(i, j) for i in range(d + 1) for j in range(i, d + 1)]
    total = sums.agg(F.count("*").alias("n"), *[F.sum(F.col(f"s{i}") * F.col(f"s{j}")).alias(f"p{i}_{j}") for i, j in pairs]).first()
    middle = np.zeros((d + 1, d + 1))
    for i, j in pairs:
        middle[i, j] = middle[j, i] = total[f"p{i}_{j}"]
    inverse = np.eye(d + 1)
    inverse[:d, :d] = np.linalg.inv(m.cov[:d, :d] / np.outer(spread, spread))
    # From scaled and centred features back to the given ones.
    back = np.eye(d + 1)
    back[:d, :d] = np.diag(1 / spread)
    back[d, :d] = -mean / spread
    half = back @ inverse / float(m.n)
    return np.append(w, b), np.sqrt(np.diagonal(half @ middle @ half.T)), int(total["n"])
