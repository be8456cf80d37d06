"""Loss and gradient at a point, one distributed pass each.

Three ways to get the sums ``m``, ``Σr²``, ``Σr`` and ``Σ r·z_j``:

* :func:`sql_sums` - plain aggregate expressions; Spark runs a partial
  aggregate in every task and merges one row per task.  Best for a few
  features: the whole pass stays in generated JVM code.
* :func:`block_sums` - a vectorised kernel over Arrow batches: each block of
  rows becomes a NumPy matrix ``X`` and the task computes ``r = Xw + b - y``
  and ``Xᵀr``.  Each task emits ``d + 3`` partial sums, merged by a small
  ``groupBy``.  Suits wide dense vectors.
* :func:`sparse_block_sums` - the same for sparse rows (``size``,
  ``indices``, ``values``), using sparse products, never densifying a row.

The points are sent to the executors as literals or closure constants, so
only ``O(tasks × d)`` numbers move per pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_SUM_SCHEMA = "pos int, value double"
# Positions of the scalar partial sums in the kernels' long output.
_POS_COUNT, _POS_SQ, _POS_R = -3, -2, -1
#: Blocks of fewer rows are multiplied together, up to this number of rows at once.
_STACKED_ROWS = 4096


def _finish(n, sum_sq, sum_r, sum_rz):
    if not n:
        raise ValueError("no rows to compute a gradient over")
    return {
        "n": int(n),
        "loss": sum_sq / (2.0 * n),
        "grad_w": np.asarray(sum_rz, dtype=float) / n,
        "grad_b": sum_r / n,
    }


def _lit(v: float):
    return F.lit(float(v)).cast("double")


def sql_sums(df: DataFrame, x_cols, y_col: str, w, b, shift=None, scale=None) -> dict:
    """Loss and gradient by aggregate expressions over scalar columns."""
    d = len(x_cols)
    shift = np.zeros(d) if shift is None else shift
    scale = np.ones(d) if scale is None else scale
    z = [
        (F.col(c) - _lit(shift[j])) * _lit(scale[j]) if (shift[j] != 0 or scale[j] != 1) else F.col(c)
        for j, c in enumerate(x_cols)
    ]
    r = _lit(b)
    for j in range(d):
        r = r + z[j] * _lit(w[j])
    r = r - F.col(y_col)
    staged = df.select(r.alias("_r"), *[zj.alias(f"_z{j}") for j, zj in enumerate(z)])
    row = staged.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_r") * F.col("_r")).alias("sq"),
        F.sum("_r").alias("sr"),
        *[F.sum(F.col("_r") * F.col(f"_z{j}")).alias(f"g{j}") for j in range(d)],
    ).first()
    return _finish(row["n"], row["sq"], row["sr"], [row[f"g{j}"] for j in range(d)])


def _collect_long(out: DataFrame, d: int) -> dict:
    rows = out.groupBy("pos").agg(F.sum("value").alias("value")).collect()
    vals = {r["pos"]: r["value"] for r in rows}
    n = vals.get(_POS_COUNT, 0.0)
    sum_rz = [vals.get(j, 0.0) for j in range(d)]
    return _finish(n, vals.get(_POS_SQ, 0.0), vals.get(_POS_R, 0.0), sum_rz)


def _emit(n, sq, sr, g):
    d = len(g)
    pos = np.concatenate([[_POS_COUNT, _POS_SQ, _POS_R], np.arange(d)]).astype(np.int32)
    val = np.concatenate([[n, sq, sr], g]).astype(np.float64)
    return pa.RecordBatch.from_arrays([pa.array(pos), pa.array(val)], names=["pos", "value"])


def _blocks(rows: int, block_size: int):
    """Slices of ``rows`` rows, each with the size of the equal blocks that it divides into."""
    whole = rows - rows % block_size
    step = block_size * max(1, _STACKED_ROWS // block_size)
    for start in range(0, whole, step):
        yield slice(start, min(start + step, whole)), block_size
    if whole < rows:
        yield slice(whole, rows), rows - whole


def dense_block_kernel(features_col, label_col, d, w, b, shift, scale, block_size):
    """Arrow kernel: partial least-squares sums over dense rows of width d."""
    w = np.asarray(w, dtype=float)
    shift = np.asarray(shift, dtype=float)
    scale = np.asarray(scale, dtype=float)
    b = float(b)

    def kernel(batches):
        np.seterr(over="ignore", invalid="ignore")
        n = 0
        sq = sr = 0.0
        g = np.zeros(d)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            feats = batch.column(batch.schema.get_field_index(features_col))
            flat = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            xs = flat.reshape(-1, d)
            ys = batch.column(batch.schema.get_field_index(label_col)).to_numpy(
                zero_copy_only=False
            ).astype(np.float64)
            for part, size in _blocks(len(ys), block_size):
                z = ((xs[part] - shift) * scale).reshape(-1, size, d)
                r = z @ w + b - ys[part].reshape(-1, size)
                n += r.size
                sq += float(np.vdot(r, r))
                sr += float(r.sum())
                g += (r[:, None] @ z).sum(axis=(0, 1))
        yield _emit(n, sq, sr, g)

    return kernel


def block_sums(
    df: DataFrame, features_col: str, label_col: str, d: int, w, b,
    shift=None, scale=None, block_size: int = 4096,
) -> dict:
    """Loss and gradient by matrix products over blocks of dense rows.

    Every row of ``features_col`` must hold exactly ``d`` non-null values.
    """
    shift = np.zeros(d) if shift is None else shift
    scale = np.ones(d) if scale is None else scale
    kernel = dense_block_kernel(features_col, label_col, d, w, b, shift, scale, block_size)
    src = df.select(
        F.col(features_col).cast("array<double>").alias(features_col),
        F.col(label_col).cast("double").alias(label_col),
    )
    return _collect_long(src.mapInArrow(kernel, _SUM_SCHEMA), d)


def sparse_block_kernel(features_col, label_col, dim, w, b, block_size):
    """Arrow kernel: partial sums over sparse rows ``struct<size, indices, values>``."""
    w = np.asarray(w, dtype=float)
    b = float(b)

    def kernel(batches):
        np.seterr(over="ignore", invalid="ignore")
        n = 0
        sq = sr = 0.0
        g = np.zeros(dim)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            for rows, _ in _blocks(batch.num_rows, block_size):
                part = batch.slice(rows.start, rows.stop - rows.start)
                feats = part.column(part.schema.get_field_index(features_col))
                idx_list = feats.field("indices")
                val_list = feats.field("values")
                lengths = pc_list_lengths(idx_list)
                idx = idx_list.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                val = val_list.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                y = part.column(part.schema.get_field_index(label_col)).to_numpy(
                    zero_copy_only=False
                ).astype(np.float64)
                rows = np.repeat(np.arange(len(y)), lengths)
                xw = np.bincount(rows, weights=val * w[idx], minlength=len(y))
                r = xw + b - y
                n += len(y)
                sq += float(r @ r)
                sr += float(r.sum())
                g += np.bincount(idx, weights=val * r[rows], minlength=dim)
        yield _emit(n, sq, sr, g)

    return kernel


def pc_list_lengths(list_array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.list_value_length(list_array).to_numpy(zero_copy_only=False).astype(np.int64)


def sparse_block_sums(
    df: DataFrame, features_col: str, label_col: str, dim: int, w, b, block_size: int = 4096
) -> dict:
    """Loss and gradient over valid sparse rows by sparse matrix products."""
    kernel = sparse_block_kernel(features_col, label_col, dim, w, b, block_size)
    src = df.select(features_col, F.col(label_col).cast("double").alias(label_col))
    return _collect_long(src.mapInArrow(kernel, _SUM_SCHEMA), dim)


class PassOracle:
    """Descent oracle that runs one distributed pass per update.

    ``frames[k]`` is the (cached) frame of batch ``k``; ``sums(frame, w, b)``
    is one of the functions above with its other arguments bound.
    """

    def __init__(self, frames, sums):
        self.frames = frames
        self.sums = sums

    def __call__(self, t, k, w, b, rows):
        out = self.sums(self.frames[int(k[0])], w[0], float(b[0]))
        return (
            np.array([out["loss"]]),
            out["grad_w"][None, :],
            np.array([out["grad_b"]]),
        )


def _term_frame(spark, out: dict, d: int):
    terms = [f"w{j}" for j in range(d)] + ["intercept"]
    grads = [float(v) for v in out["grad_w"]] + [float(out["grad_b"])]
    rows = [(t, g, float(out["loss"]), int(out["n"])) for t, g in zip(terms, grads)]
    return spark.createDataFrame(rows, "term string, gradient double, loss double, n bigint")


def loss_gradient(df: DataFrame, weights, intercept: float = 0.0, features_col: str = "features",
                  label_col: str = "label") -> DataFrame:
    """Loss and gradient at ``(weights, intercept)`` by one aggregate pass.

    ``features_col`` holds arrays of ``len(weights)`` finite values.  Returns
    one row per term (``w0``.., ``intercept``) with ``loss`` and ``n``.
    """
    d = len(weights)
    staged = df.select(*[F.get(F.col(features_col), j).cast("double").alias(f"_x{j}") for j in range(d)],
                       F.col(label_col).cast("double").alias("_y"))
    out = sql_sums(staged, [f"_x{j}" for j in range(d)], "_y", np.asarray(weights, dtype=float), intercept)
    return _term_frame(df.sparkSession, out, d)


def block_gradient(df: DataFrame, weights, intercept: float = 0.0, block_size: int = 4096,
                   features_col: str = "features", label_col: str = "label") -> DataFrame:
    """``loss_gradient`` computed as matrix products over blocks of rows."""
    d = len(weights)
    out = block_sums(df, features_col, label_col, d, np.asarray(weights, dtype=float), intercept,
                     block_size=block_size)
    return _term_frame(df.sparkSession, out, d)
