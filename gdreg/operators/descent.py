"""The gradient-descent loop for least squares.

Notation, over the ``m`` rows in play: ``r = z·w + b - y``; the loss is
``Σr² / 2m``; the gradient is ``Σ r·z_j / m`` for ``w_j`` and ``Σr / m`` for
``b``.  Descent starts at a given point (zero by default) and updates
``θ ← θ - step · g`` with a constant step.  Mini-batches are visited in order
0..K-1 and repeat; empty batches are skipped and not counted.  The stop test
``‖Δθ‖₂ ≤ tol · max(1, ‖θ‖₂)`` is applied after every full cycle of batches
(after every update for full batches); ``tol = 0`` disables it.

``z`` is the feature vector after an affine scaling ``z_j = (x_j - c_j)·s_j``
(see :func:`scaling`); a feature with ``s_j = 0`` keeps its weight fixed.
Results are converted back to the original units by :func:`to_original`.

The loop is written once over a leading axis of independent problems so the
same code fits one model on the driver or thousands of per-group models in
a vectorised executor task.  Loss and gradient come from an *oracle*: either
exact moment algebra (:class:`MomentOracle`, no data pass per update) or a
distributed pass over the rows (see ``gradient.py``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from gdreg.operators.moments import Moments, merge_moments


class DivergenceError(ArithmeticError):
    """Raised when descent produces an infinite or NaN loss or weight."""


# ---------------------------------------------------------------------------
# Scaling
# ---------------------------------------------------------------------------


def scaling(n, mean_x, var_x, standardize: bool, fit_intercept: bool):
    """Shift ``c`` and scale ``s`` such that ``z = (x - c)·s``.

    * standardized with an intercept: centre by the mean, divide by the
      sample standard deviation;
    * standardized without an intercept: divide by the root mean square,
      no centring;
    * otherwise the identity.

    A zero or undefined (fewer than two rows) spread gives ``s = 0``, which
    pins that feature's coefficient at 0.
    """
    n = np.asarray(n, dtype=float)
    mean_x = np.asarray(mean_x, dtype=float)
    var_x = np.maximum(np.asarray(var_x, dtype=float), 0.0)
    if not standardize:
        return np.zeros_like(mean_x), np.ones_like(mean_x)
    if fit_intercept:
        nn = n[..., None] if mean_x.ndim > n.ndim else n
        with np.errstate(divide="ignore", invalid="ignore"):
            sd = np.sqrt(var_x * nn / (nn - 1.0))
        # A constant's mean is exact only up to rounding, which must not pass for a spread.
        ok = (nn >= 2) & np.isfinite(sd) & (sd > 4 * np.finfo(float).eps * np.abs(mean_x))
        scale = np.where(ok, 1.0 / np.where(ok, sd, 1.0), 0.0)
        return mean_x.copy(), scale
    rms = np.sqrt(var_x + mean_x * mean_x)
    ok = np.isfinite(rms) & (rms > 0)
    scale = np.where(ok, 1.0 / np.where(ok, rms, 1.0), 0.0)
    return np.zeros_like(mean_x), scale


def to_original(w, b, shift, scale):
    """Coefficients and intercept in original units from scaled ones."""
    coef = w * scale
    intercept = b - np.sum(coef * shift, axis=-1)
    return coef, intercept


def from_original(coef, intercept, shift, scale):
    """Carry a model in original units into the scaled space exactly.

    A feature with ``s_j = 0`` cannot be represented and starts at 0.
    """
    coef = np.asarray(coef, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        w = np.where(scale != 0, coef / np.where(scale != 0, scale, 1.0), 0.0)
    b = np.asarray(intercept, dtype=float) + np.sum(np.where(scale != 0, coef, 0.0) * shift, axis=-1)
    return w, b


# ---------------------------------------------------------------------------
# Oracles
# ---------------------------------------------------------------------------


class MomentOracle:
    """Exact loss and gradient from per-batch moments of ``(x, y)``.

    ``moments`` has shape ``(U, K)`` for U problems of K batches each; the
    last variable is the label.  With ``E`` the batch mean and ``Cov`` the
    batch population covariance:

    ``E[e] = E[z]·w + b - E[y]``,
    ``g_w = Cov(z) w - Cov(z, y) + E[z]·E[e]``, ``g_b = E[e]``,
    ``loss = (wᵀCov(z)w - 2wᵀCov(z, y) + Var(y) + E[e]²) / 2``.
    """

    def __init__(self, moments: Moments, shift, scale):
        d = moments.p - 1
        s = scale[:, None, :]
        self.counts = moments.n
        self.ez = (moments.mean[..., :d] - shift[:, None, :]) * s
        self.czz = moments.cov[..., :d, :d] * s[..., :, None] * s[..., None, :]
        self.czy = moments.cov[..., :d, d] * s
        self.cyy = moments.cov[..., d, d]
        self.my = moments.mean[..., d]

    def __call__(self, t, k, w, b, rows):
        ez = self.ez[rows, k]
        czz = self.czz[rows, k]
        czy = self.czy[rows, k]
        ee = np.einsum("ud,ud->u", ez, w) + b - self.my[rows, k]
        cw = np.einsum("uij,uj->ui", czz, w)
        with np.errstate(over="ignore", invalid="ignore"):
            loss = 0.5 * (
                np.einsum("ui,ui->u", w, cw)
                - 2.0 * np.einsum("ui,ui->u", w, czy)
                + self.cyy[rows, k]
                + ee * ee
            )
            gw = cw - czy + ez * ee[:, None]
        return loss, gw, ee


# ---------------------------------------------------------------------------
# The loop
# ---------------------------------------------------------------------------


@dataclass
class DescentResult:
    w: np.ndarray  # (U, d) scaled weights
    b: np.ndarray  # (U,)
    history: np.ndarray  # (U, T) loss before each update, NaN after the stop
    iterations: np.ndarray  # (U,) updates run
    converged: np.ndarray  # (U,) bool
    diverged: np.ndarray  # (U,) bool
    iterates: np.ndarray | None = None  # (U, T, d + 1) after each update
    extra: dict = field(default_factory=dict)


def safe_norm(a) -> np.ndarray:
    """Row-wise Euclidean norm that does not overflow for huge finite entries."""
    a = np.asarray(a, dtype=float)
    big = np.max(np.abs(a), axis=-1)
    safe = np.where(big > 0, big, 1.0)
    with np.errstate(over="ignore", invalid="ignore"):
        return big * np.sqrt(np.sum((a / safe[..., None]) ** 2, axis=-1))


def batch_schedule(counts):
    """Order of non-empty batches per problem and their number."""
    counts = np.atleast_2d(np.asarray(counts))
    u, k = counts.shape
    order = np.zeros((u, max(k, 1)), dtype=int)
    nk = np.zeros(u, dtype=int)
    for i in range(u):
        nz = np.flatnonzero(counts[i] > 0)
        nk[i] = len(nz)
        order[i, : len(nz)] = nz
    return order, nk


def descend(
    oracle,
    counts,
    step,
    max_iter: int,
    tol: float,
    fit_intercept: bool,
    w0,
    b0,
    record: bool = False,
    start_iteration: int = 0,
    start_history=None,
    cycle_start=None,
    on_update=None,
) -> DescentResult:
    """Run descent for U problems; ``counts`` is ``(U, K)`` rows per batch.

    ``oracle(t, k, w, b, rows)`` returns loss, ``g_w`` and ``g_b`` at the
    current point for the batches ``k`` of problems ``rows``.  Problems stop
    individually on convergence or divergence.  ``on_update(t, w, b,
    history, cycle_start)`` is called after each update (for checkpoints).
    """
    w = np.array(w0, dtype=float, copy=True)
    b = np.array(b0, dtype=float, copy=True)
    if not fit_intercept:
        b = np.zeros_like(b)
    u, d = w.shape
    step = np.broadcast_to(np.asarray(step, dtype=float), (u,))
    order, nk = batch_schedule(counts)
    history = np.full((u, max_iter), np.nan)
    if start_history is not None and len(start_history):
        history[:, : len(start_history[0])] = start_history
    iterates = np.full((u, max_iter, d + 1), np.nan) if record else None
    iterations = np.full(u, start_iteration, dtype=int)
    converged = np.zeros(u, dtype=bool)
    diverged = np.zeros(u, dtype=bool)
    done = nk == 0
    theta_cycle = (
        np.array(cycle_start, dtype=float)
        if cycle_start is not None
        else np.concatenate([w, b[:, None]], axis=1)
    )
    for t in range(start_iteration, max_iter):
        rows = np.flatnonzero(~done)
        if rows.size == 0:
            break
        k = order[rows, t % nk[rows]]
        loss, gw, gb = oracle(t, k, w[rows], b[rows], rows)
        history[rows, t] = loss
        with np.errstate(over="ignore", invalid="ignore"):
            new_w = w[rows] - step[rows, None] * gw
            new_b = b[rows] - step[rows] * gb if fit_intercept else b[rows]
        bad = (
            ~np.isfinite(loss)
            | ~np.all(np.isfinite(new_w), axis=1)
            | ~np.isfinite(new_b)
        )
        diverged[rows[bad]] = True
        good = rows[~bad]
        w[good] = new_w[~bad]
        b[good] = new_b[~bad]
        iterations[good] = t + 1
        if record:
            iterates[good, t, :d] = w[good]
            iterates[good, t, d] = b[good]
        end_of_cycle = good[(t + 1) % nk[good] == 0]
        if end_of_cycle.size and tol > 0:
            theta = np.concatenate([w[end_of_cycle], b[end_of_cycle, None]], axis=1)
            with np.errstate(over="ignore", invalid="ignore"):
                delta = safe_norm(theta - theta_cycle[end_of_cycle])
            norm = safe_norm(theta)
            conv = np.isfinite(delta) & (delta <= tol * np.maximum(1.0, norm))
            converged[end_of_cycle[conv]] = True
        if end_of_cycle.size:
            theta_cycle[end_of_cycle] = np.concatenate(
                [w[end_of_cycle], b[end_of_cycle, None]], axis=1
            )
        done = done | converged | diverged
        if on_update is not None:
            on_update(t + 1, w, b, history[:, : t + 1], theta_cycle)
    return DescentResult(w, b, history, iterations, converged, diverged, iterates)


def automatic_step(moments: Moments, shift, scale, fit_intercept: bool):
    """``1 / trace(H)`` with ``H = E[a aᵀ]``, ``a = (z, 1)`` or ``z``.

    The trace bounds the largest eigenvalue, so the step never diverges on
    full batches.  Computed from the pooled moments of shape ``(U, K)``.
    """
    pooled = merge_moments(moments, axis=-1)
    d = pooled.p - 1
    ez = (pooled.mean[..., :d] - shift) * scale
    var_z = np.diagonal(pooled.cov, axis1=-2, axis2=-1)[..., :d] * scale * scale
    trace = np.sum(var_z + ez * ez, axis=-1) + (1.0 if fit_intercept else 0.0)
    with np.errstate(divide="ignore"):
        return np.where(trace > 0, 1.0 / np.where(trace > 0, trace, 1.0), 1.0)
