"""``GDRegression``: linear least squares by distributed gradient descent.

A standard Spark ML estimator/model pair: Params with getters and setters,
``copy``, ``fit(df, paramMap)``, ``transform``, persistence through
``DefaultParamsWritable`` and use inside ``Pipeline`` and ``CrossValidator``.

Solvers (all give the same iterates up to rounding):

* ``gram`` - one pass aggregates the counts, means and covariances of
  ``(x, y)``, per mini-batch when batching; every update is then exact
  moment algebra on the driver, so 200 updates cost one scan of the data.
* ``sql`` - one aggregate pass over the cached rows per update.
* ``block`` - one vectorised Arrow/NumPy pass per update, matrix products
  over blocks of ``blockSize`` rows.
* ``sparse`` - the same over sparse rows, by sparse products; no row is ever made
  dense, also when features are standardized.
* ``auto`` - ``sparse`` for a column of ``size, indices, values``; else ``gram`` for up
  to ``GRAM_MAX_FEATURES`` features and ``block`` beyond.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark import keyword_only
from pyspark.errors import AnalysisException
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasFitIntercept,
    HasHandleInvalid,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasStandardization,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from gdreg.functions.hashing import bucket
from gdreg.functions.validation import is_finite, valid_vector
from gdreg.operators.descent import (
    DivergenceError,
    MomentOracle,
    descend,
    from_original,
    scaling,
    to_original,
)
from gdreg.operators.block_moments import dense_moments, dense_spread, sparse_spread
from gdreg.operators.gradient import PassOracle, block_sums, sparse_block_sums, sql_sums
from gdreg.operators.moments import Moments, Spread, common_length, moment_aggregates, moments_from_rows
from gdreg.operators.scoring import sparse_dot, sparse_valid

#: The moments of wider vectors outweigh the passes that they save.
GRAM_MAX_FEATURES = 128
#: Up to so many features, moments come from Spark's aggregates, else from matrix products.
AGGREGATE_MAX_FEATURES = 16
SQL_MAX_FEATURES = 64
SOLVERS = ("auto", "gram", "sql", "block", "sparse")


class _GDParams(
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasTol,
    HasFitIntercept,
    HasStandardization,
    HasSeed,
    HasHandleInvalid,
):
    stepSize = Param(
        Params._dummy(), "stepSize",
        "constant step size; 0 picks the automatic step 1/trace(H)",
        typeConverter=TypeConverters.toFloat,
    )
    numBatches = Param(
        Params._dummy(), "numBatches", "number of mini-batches; 1 is full batch",
        typeConverter=TypeConverters.toInt,
    )
    idCol = Param(
        Params._dummy(), "idCol", "key column that assigns rows to mini-batches",
        typeConverter=TypeConverters.toString,
    )
    solver = Param(
        Params._dummy(), "solver", "auto, gram, sql, block or sparse",
        typeConverter=TypeConverters.toString,
    )
    blockSize = Param(
        Params._dummy(), "blockSize", "most rows per matrix block (block solver)",
        typeConverter=TypeConverters.toInt,
    )
    numFeatures = Param(
        Params._dummy(), "numFeatures", "feature vector length; 0 infers it",
        typeConverter=TypeConverters.toInt,
    )
    initialCoefficients = Param(
        Params._dummy(), "initialCoefficients",
        "warm start coefficients in original units; empty starts at zero",
        typeConverter=TypeConverters.toListFloat,
    )
    initialIntercept = Param(
        Params._dummy(), "initialIntercept", "warm start intercept",
        typeConverter=TypeConverters.toFloat,
    )
    checkpointDir = Param(
        Params._dummy(), "checkpointDir",
        "shared folder for descent state; a fit resumes from the last saved update",
        typeConverter=TypeConverters.toString,
    )
    checkpointInterval = Param(
        Params._dummy(), "checkpointInterval", "updates between saved states (per-pass solvers)",
        typeConverter=TypeConverters.toInt,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            featuresCol="features", labelCol="label", predictionCol="prediction",
            maxIter=100, tol=1e-6, fitIntercept=True, standardization=True,
            seed=42, handleInvalid="error", stepSize=0.0, numBatches=1,
            solver="auto", blockSize=4096, numFeatures=0,
            initialCoefficients=[], initialIntercept=0.0,
            checkpointDir="", checkpointInterval=10,
        )

    def getStepSize(self):
        return self.getOrDefault(self.stepSize)

    def getNumBatches(self):
        return self.getOrDefault(self.numBatches)

    def getIdCol(self):
        return self.getOrDefault(self.idCol)

    def getSolver(self):
        return self.getOrDefault(self.solver)

    def getBlockSize(self):
        return self.getOrDefault(self.blockSize)

    def getNumFeatures(self):
        return self.getOrDefault(self.numFeatures)


@dataclass
class TrainingSummary:
    """What happened during ``fit`` (not saved with the model)."""

    objectiveHistory: list
    totalIterations: int
    converged: bool
    numRows: int
    stepSize: float
    solver: str
    iterates: list = field(default_factory=list)


def _array_features(df: DataFrame, col: str):
    dtype = df.schema[col].dataType
    if isinstance(dtype, VectorUDT):
        return vector_to_array(F.col(col), "float64")
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.NumericType):
        return F.col(col).cast("array<double>")
    raise TypeError(f"column {col} must be a vector or a numeric array, not {dtype.simpleString()}")


def _sparse_features(df: DataFrame, col: str):
    """``struct<size, indices, values>`` from such a column or a vector column."""
    dtype = df.schema[col].dataType
    raw, size, indices = F.col(col), F.col(col)["size"], F.col(col)["indices"]
    if isinstance(dtype, VectorUDT):
        raw = F.unwrap_udt(col)
        dense = raw["type"] == 1
        size = F.when(dense, F.size(raw["values"])).otherwise(raw["size"])
        indices = F.when(dense, F.transform(raw["values"], lambda _, i: i)).otherwise(raw["indices"])
    elif not isinstance(dtype, T.StructType) or not {"size", "indices", "values"} <= set(dtype.names):
        raise TypeError(f"column {col} must be a vector or have size, indices and values, not {dtype.simpleString()}")
    parts = F.struct(size.cast("int").alias("size"), indices.cast("array<int>").alias("indices"), raw["values"].cast("array<double>").alias("values"))
    return F.when(raw.isNotNull(), parts)


def _check_label(df: DataFrame, col: str):
    if col not in df.columns:
        raise ValueError(f"label column {col} not found")
    if not isinstance(df.schema[col].dataType, T.NumericType):
        raise TypeError(f"label column {col} must be numeric")


class GDRegression(Estimator, _GDParams, DefaultParamsReadable, DefaultParamsWritable):
    """Linear regression fitted by distributed gradient descent.

    ``handleInvalid``: ``error`` fails on a row with a null or non-finite
    feature or label, ``skip`` and ``keep`` train without such rows (the
    fitted model then scores them as ``skip`` drops or ``keep`` nulls).
    """

    @keyword_only
    def __init__(
        self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
        maxIter=100, tol=1e-6, fitIntercept=True, standardization=True, stepSize=0.0,
        numBatches=1, idCol=None, seed=42, solver="auto", blockSize=4096,
        handleInvalid="error", numFeatures=0, initialCoefficients=None,
        initialIntercept=0.0, checkpointDir="", checkpointInterval=10,
    ):
        super().__init__()
        kwargs = self._input_kwargs
        self.setParams(**kwargs)

    @keyword_only
    def setParams(
        self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
        maxIter=100, tol=1e-6, fitIntercept=True, standardization=True, stepSize=0.0,
        numBatches=1, idCol=None, seed=42, solver="auto", blockSize=4096,
        handleInvalid="error", numFeatures=0, initialCoefficients=None,
        initialIntercept=0.0, checkpointDir="", checkpointInterval=10,
    ):
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        return self._set(**kwargs)

    # Setters in the Spark ML style.
    def setFeaturesCol(self, v): return self._set(featuresCol=v)
    def setLabelCol(self, v): return self._set(labelCol=v)
    def setPredictionCol(self, v): return self._set(predictionCol=v)
    def setMaxIter(self, v): return self._set(maxIter=v)
    def setTol(self, v): return self._set(tol=v)
    def setFitIntercept(self, v): return self._set(fitIntercept=v)
    def setStandardization(self, v): return self._set(standardization=v)
    def setStepSize(self, v): return self._set(stepSize=v)
    def setNumBatches(self, v): return self._set(numBatches=v)
    def setIdCol(self, v): return self._set(idCol=v)
    def setSeed(self, v): return self._set(seed=v)
    def setSolver(self, v): return self._set(solver=v)
    def setBlockSize(self, v): return self._set(blockSize=v)
    def setHandleInvalid(self, v): return self._set(handleInvalid=v)
    def setNumFeatures(self, v): return self._set(numFeatures=v)
    def setInitialCoefficients(self, v): return self._set(initialCoefficients=v)
    def setInitialIntercept(self, v): return self._set(initialIntercept=v)
    def setCheckpointDir(self, v): return self._set(checkpointDir=v)
    def setCheckpointInterval(self, v): return self._set(checkpointInterval=v)

    # -- parameter checks ---------------------------------------------------

    def _check_params(self, df: DataFrame):
        solver = self.getSolver()
        if solver not in SOLVERS:
            raise ValueError(f"solver must be one of {SOLVERS}, not {solver!r}")
        if self.getHandleInvalid() not in ("error", "skip", "keep"):
            raise ValueError("handleInvalid must be 'error', 'skip' or 'keep'")
        k = self.getNumBatches()
        if k < 1:
            raise ValueError("numBatches must be at least 1")
        if k > 1:
            if not self.isDefined(self.idCol) or not self.getIdCol():
                raise ValueError("numBatches > 1 needs idCol")
            if self.getIdCol() not in df.columns:
                raise ValueError(f"id column {self.getIdCol()} not found")
        if self.getMaxIter() < 0:
            raise ValueError("maxIter must be non-negative")
        if self.getStepSize() < 0:
            raise ValueError("stepSize must be positive, or 0 for automatic")
        if self.getBlockSize() < 1:
            raise ValueError("blockSize must be at least 1")
        if self.getFeaturesCol() not in df.columns:
            raise ValueError(f"features column {self.getFeaturesCol()} not found")
        _check_label(df, self.getLabelCol())

    def _infer_d(self, arr_df: DataFrame) -> int:
        d = self.getNumFeatures()
        if d > 0:
            return d
        if isinstance(arr_df.schema["features"].dataType, T.StructType):
            low, high = arr_df.agg(F.min("features.size"), F.max("features.size")).first()
            if low is None or low != high:
                raise ValueError(f"feature vectors have {low} to {high} elements; state the number of features to use")
            return high
        return common_length(arr_df, "features")

    # -- fitting ------------------------------------------------------------

    def _fit(self, dataset: DataFrame) -> "GDRegressionModel":
        self._check_params(dataset)
        k, solver = self.getNumBatches(), self.getSolver()
        if solver == "auto" and isinstance(dataset.schema[self.getFeaturesCol()].dataType, T.StructType):
            solver = "sparse"
        read = _sparse_features if solver == "sparse" else _array_features
        cols = [
            read(dataset, self.getFeaturesCol()).alias("features"),
            F.col(self.getLabelCol()).cast("double").alias("label"),
        ]
        if k > 1:
            cols.append(bucket("batch", F.col(self.getIdCol()), k, self.getSeed()).alias("batch_id"))
        else:
            cols.append(F.lit(0).alias("batch_id"))
        arr = dataset.select(*cols)
        d = self._infer_d(arr)
        valid_features = sparse_valid(F.col("features"), d) if solver == "sparse" else valid_vector(F.col("features"), d)
        valid = F.coalesce(valid_features, F.lit(False)) & is_finite(F.col("label"))
        if k > 1:
            valid = valid & F.col("batch_id").isNotNull()
        if solver == "auto":
            solver = "gram" if d <= GRAM_MAX_FEATURES else "block"
        if solver == "sql" and d > SQL_MAX_FEATURES:
            raise ValueError(f"solver 'sql' supports up to {SQL_MAX_FEATURES} features")
        if solver == "gram" and d > GRAM_MAX_FEATURES:
            raise ValueError(f"solver 'gram' supports up to {GRAM_MAX_FEATURES} features")
        strict = self.getHandleInvalid() == "error"
        if solver == "gram":
            if d > AGGREGATE_MAX_FEATURES:
                return self._fit_block_moments(arr, valid, d, k, strict)
            return self._fit_moments(arr, valid, d, k, strict)
        if strict:
            self._raise_on_invalid(arr, d, valid, length=F.col("features.size") if solver == "sparse" else None)
        return self._fit_passes(arr.where(valid), d, k, solver)

    @staticmethod
    def _invalid_counts(d: int, valid, length=None):
        length = F.size("features") if length is None else length
        return [
            F.count(F.when(~valid, 1)).alias("bad"),
            F.count(F.when(F.col("features").isNotNull() & (length != d), 1)).alias("len"),
        ]

    def _raise_on_invalid(self, arr: DataFrame, d: int, valid, bad=None, length=None):
        if bad is None:
            bad = arr.agg(*self._invalid_counts(d, valid, length)).first()
        if bad["len"]:
            raise ValueError(f"{bad['len']} rows have a feature vector whose length is not {d}")
        if bad["bad"]:
            raise ValueError(
                f"{bad['bad']} rows have null or non-finite features or labels; "
                "set handleInvalid='skip' to drop them"
            )

    def _scaled_start(self, d, shift, scale):
        init = self.getOrDefault(self.initialCoefficients)
        if init:
            if len(init) != d:
                raise ValueError(f"initialCoefficients has {len(init)} values, expected {d}")
            b0 = self.getOrDefault(self.initialIntercept) if self.getFitIntercept() else 0.0
            w, b = from_original(np.array(init), b0, shift, scale)
            return w[None, :], np.array([b if self.getFitIntercept() else 0.0])
        return np.zeros((1, d)), np.zeros(1)

    def _step(self, mean_x, var_x, shift, scale) -> float:
        """The step size as set, or one over the trace of the Hessian."""
        step = self.getStepSize()
        if step > 0:
            return step
        trace = np.sum(var_x * scale**2 + ((mean_x - shift) * scale) ** 2) + (1.0 if self.getFitIntercept() else 0.0)
        return float(1.0 / trace) if trace > 0 else 1.0

    def _fit_moments(self, arr: DataFrame, valid, d: int, k: int, strict: bool) -> "GDRegressionModel":
        state = _CheckpointState.open(arr.sparkSession, self.getOrDefault(self.checkpointDir))
        cols = [F.get(F.col("features"), j) for j in range(d)] + [F.col("label")]
        # One pass checks every row and aggregates the valid ones.  Gating
        # the inputs with ``when`` instead of filtering keeps the optimizer
        # from copying the validity test (and whatever computes the
        # features) below the projection.
        gated = [F.when(valid, c) for c in cols]
        extra = self._invalid_counts(d, valid) if strict else []
        got = arr.groupBy("batch_id").agg(
            *moment_aggregates(gated, F.count(F.when(valid, 1))), *extra
        ).collect()
        if strict:
            totals = {"bad": sum(r["bad"] for r in got), "len": sum(r["len"] for r in got)}
            self._raise_on_invalid(arr, d, valid, totals)
        moments = _place_batches(got, d + 1, k)
        return self._run(Spread.of(moments), moments, d, "gram", None, state)

    def _fit_block_moments(self, arr: DataFrame, valid, d: int, k: int, strict: bool) -> "GDRegressionModel":
        if strict:
            self._raise_on_invalid(arr, d, valid)
        state = _CheckpointState.open(arr.sparkSession, self.getOrDefault(self.checkpointDir))
        moments = dense_moments(arr.where(valid), d, k)
        return self._run(Spread.of(moments), moments, d, "gram", None, state)

    def _fit_passes(self, rows: DataFrame, d: int, k: int, solver: str) -> "GDRegressionModel":
        x_cols = [f"x{j}" for j in range(d)]
        if solver == "sql":
            staged = rows.select(
                "batch_id", *[F.get(F.col("features"), j).alias(x_cols[j]) for j in range(d)], "label"
            )
        else:
            staged = rows.select("batch_id", "features", "label")
        if k > 1:
            # Every task keeps its share of every batch, so each update runs on all of them.
            staged = staged.sortWithinPartitions("batch_id")
        cached = staged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            spread = {"sql": _column_spread, "block": dense_spread, "sparse": sparse_spread}[solver](cached, d, k)
            frames = [cached.where(F.col("batch_id") == b) for b in range(k)] if k > 1 else [cached]
            block = self.getBlockSize()
            state = _CheckpointState.open(rows.sparkSession, self.getOrDefault(self.checkpointDir))

            def make_oracle(shift, scale):
                if solver == "sql":
                    def sums(frame, w, b):
                        return sql_sums(frame, x_cols, "label", w, b, shift, scale)
                elif solver == "sparse":
                    def sums(frame, w, b):
                        # The scaled gradient follows from the plain one, so entries stay as stored.
                        out = sparse_block_sums(frame, "features", "label", d, *to_original(w, b, shift, scale), block)
                        return out | {"grad_w": (out["grad_w"] - shift * out["grad_b"]) * scale}
                else:
                    def sums(frame, w, b):
                        return block_sums(frame, "features", "label", d, w, b, shift, scale, block)
                return PassOracle(frames, sums)

            return self._run(spread, None, d, solver, make_oracle, state)
        finally:
            cached.unpersist()

    def _run(self, spread: Spread, oracle_moments, d, solver, make_oracle, state):
        n_rows, mean, var = spread.pooled()
        if n_rows <= 0:
            raise ValueError("no valid rows to fit")
        shift, scale = scaling(n_rows, mean[:d], var[:d], self.getStandardization(), self.getFitIntercept())
        step = self._step(mean[:d], var[:d], shift, scale)
        if oracle_moments is not None:
            oracle = MomentOracle(oracle_moments, shift[None, :], scale[None, :])
        else:
            oracle = make_oracle(shift, scale)
        w0, b0 = self._scaled_start(d, shift, scale)
        data = {"n": int(n_rows), "mean": mean.tolist(), "variance": var.tolist()}
        params = {p: self.getOrDefault(p) for p in ("tol", "fitIntercept", "standardization", "numBatches", "seed",
                                                    "initialCoefficients", "initialIntercept")}
        start = state.load_progress(step, data, params) if state else None
        max_iter = self.getMaxIter()
        kwargs = {}
        if start is not None:
            w0 = np.array([start["w"]])
            b0 = np.array([start["b"]])
            kwargs = dict(
                start_iteration=start["t"],
                start_history=np.array([start["history"]]),
                cycle_start=np.array([start["cycle"]]),
            )
            if start["t"] > max_iter:
                raise ValueError(f"the saved descent already took {start['t']} updates, more than maxIter={max_iter}")
            if start["converged"]:
                max_iter = start["t"]
        on_update, cycle_start = None, np.concatenate([w0, b0[:, None]], axis=1)
        if start is not None:
            cycle_start = kwargs["cycle_start"]
        if state:
            interval = max(1, self.getOrDefault(self.checkpointInterval))

            def on_update(t, w, b, history, cycle):
                cycle_start[:] = cycle
                if solver != "gram" and t % interval == 0:
                    state.save_progress(t, step, data, params, w[0], b[0], history[0], cycle[0], False)

        res = descend(
            oracle, spread.n[None], step, max_iter, self.getTol(),
            self.getFitIntercept(), w0, b0, record=True, on_update=on_update, **kwargs,
        )
        if res.diverged[0]:
            raise DivergenceError(
                f"gradient descent diverged at stepSize={step:g}: the loss or a weight "
                "became infinite or NaN; use a smaller stepSize"
            )
        t = int(res.iterations[0])
        converged = bool(res.converged[0]) or (start is not None and start["converged"])
        if state and (start is None or t > start["t"]):
            state.save_progress(t, step, data, params, res.w[0], res.b[0], res.history[0, :t], cycle_start[0], converged)
        coef, intercept = to_original(res.w[0], res.b[0], shift, scale)
        if not self.getFitIntercept():
            intercept = 0.0
        iterates = []
        for i in range(t):
            c, b = to_original(res.iterates[0, i, :d], res.iterates[0, i, d], shift, scale)
            iterates.append((c.tolist(), float(b) if self.getFitIntercept() else 0.0))
        summary = TrainingSummary(
            objectiveHistory=[float(v) for v in res.history[0, :t]],
            totalIterations=t,
            converged=converged,
            numRows=int(n_rows),
            stepSize=float(step),
            solver=solver,
            iterates=iterates,
        )
        model = GDRegressionModel(
            fittedCoefficients=[float(v) for v in coef],
            fittedIntercept=float(intercept),
        )
        self._copyValues(model)
        model._summary = summary
        return model


def _column_spread(rows: DataFrame, d: int, k: int) -> Spread:
    """Counts, means and variances by ``batch_id`` of scalar columns ``x0``.. and ``label``."""
    columns = [*(f"x{j}" for j in range(d)), "label"]
    aggregates = [F.count("*").alias("n"), *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.var_pop(c).alias(f"v_{c}") for c in columns]]
    spread = Spread(np.zeros(k), np.zeros((k, d + 1)), np.zeros((k, d + 1)))
    for row in rows.groupBy("batch_id").agg(*aggregates).collect():
        b = row["batch_id"]
        spread.n[b], spread.mean[b], spread.var[b] = row["n"], [row[f"m_{c}"] for c in columns], [row[f"v_{c}"] for c in columns]
    return spread


def _place_batches(got, p: int, k: int) -> Moments:
    """Moment rows keyed by ``batch_id`` as arrays shaped ``(1, k)``."""
    got = [r for r in got if r["batch_id"] is not None]
    per = moments_from_rows(got, p)
    n = np.zeros((1, k))
    mean = np.zeros((1, k, p))
    cov = np.zeros((1, k, p, p))
    for i, row in enumerate(got):
        b = int(row["batch_id"])
        n[0, b], mean[0, b], cov[0, b] = per.n[i], per.mean[i], per.cov[i]
    return Moments(n, mean, cov)


class _CheckpointState:
    """Descent state kept in a shared folder so an interrupted fit can resume.

    Each save writes a new sub-folder ``update=NNNNNNNN`` holding one JSON
    line; a resume reads the highest complete one.  Nothing is overwritten.
    """

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def open(cls, spark, root):
        return cls(spark, root) if root else None

    def _write(self, sub, payload: dict):
        df = self.spark.createDataFrame([(json.dumps(payload),)], "value string")
        df.coalesce(1).write.mode("overwrite").text(f"{self.root}/{sub}")

    def _read_all(self, pattern):
        try:
            rows = self.spark.read.text(f"{self.root}/{pattern}").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [json.loads(r["value"]) for r in rows]

    def save_progress(self, t, step, data, params, w, b, history, cycle, converged):
        self._write(f"update={t:08d}", {
            "t": int(t), "step": float(step), "data": data, "params": params, "w": [float(v) for v in w],
            "b": float(b), "history": [float(v) for v in history],
            "cycle": [float(v) for v in cycle], "converged": converged,
        })

    def load_progress(self, step, data, params):
        """The last saved update; fails when it belongs to other data or settings."""
        got = self._read_all("update=*")
        if not got:
            return None
        last = max(got, key=lambda s: (s["t"], s["converged"]))
        same_data = last["data"]["n"] == data["n"] and all(
            np.shape(last["data"][k]) == np.shape(data[k]) and np.allclose(last["data"][k], data[k], rtol=1e-9, atol=1e-12)
            for k in ("mean", "variance"))
        if not same_data or last["params"] != params or not np.isclose(last["step"], step, rtol=1e-9, atol=0):
            raise ValueError("saved descent state belongs to other data or other settings")
        return last


class GDRegressionModel(Model, HasFeaturesCol, HasPredictionCol, HasHandleInvalid, HasFitIntercept,
                        DefaultParamsReadable, DefaultParamsWritable):
    """A fitted linear model: ``prediction = x·coefficients + intercept``.

    ``handleInvalid`` decides what scoring does with a null, wrong-length or
    non-finite vector: ``error`` fails the job, ``skip`` drops the row and
    ``keep`` keeps it with a null prediction.
    """

    fittedCoefficients = Param(
        Params._dummy(), "fittedCoefficients", "fitted coefficients in original units",
        typeConverter=TypeConverters.toListFloat,
    )
    fittedIntercept = Param(
        Params._dummy(), "fittedIntercept", "fitted intercept",
        typeConverter=TypeConverters.toFloat,
    )

    @keyword_only
    def __init__(self, *, fittedCoefficients=None, fittedIntercept=0.0,
                 featuresCol="features", predictionCol="prediction", handleInvalid="error"):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction", fitIntercept=True,
                         handleInvalid="error", fittedCoefficients=[], fittedIntercept=0.0)
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)
        self._summary = None

    def setFeaturesCol(self, v): return self._set(featuresCol=v)
    def setPredictionCol(self, v): return self._set(predictionCol=v)
    def setHandleInvalid(self, v): return self._set(handleInvalid=v)

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.fittedCoefficients))

    @property
    def intercept(self) -> float:
        return float(self.getOrDefault(self.fittedIntercept))

    @property
    def numFeatures(self) -> int:
        return len(self.getOrDefault(self.fittedCoefficients))

    @property
    def hasSummary(self) -> bool:
        return self._summary is not None

    @property
    def summary(self) -> TrainingSummary:
        if self._summary is None:
            raise RuntimeError("no training summary: the model was loaded or built directly")
        return self._summary

    def predict(self, value) -> float:
        x = np.asarray(value.toArray() if hasattr(value, "toArray") else value, dtype=float)
        if x.shape != (self.numFeatures,):
            raise ValueError(f"expected {self.numFeatures} features, got {x.shape}")
        return float(x @ self.coefficients.toArray() + self.intercept)

    def prediction_expr(self, features):
        """``x·coefficients + intercept`` as a JVM expression over an array column."""
        coef = self.getOrDefault(self.fittedCoefficients)
        d = len(coef)
        if d <= SQL_MAX_FEATURES:
            acc = F.lit(0.0)
            for j, c in enumerate(coef):
                acc = acc + F.get(features, j) * F.lit(float(c))
            return acc + F.lit(self.intercept)
        lit_coef = F.array(*[F.lit(float(c)) for c in coef])
        dot = F.aggregate(
            F.zip_with(features, lit_coef, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v
        )
        return dot + F.lit(self.intercept)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pred_col = self.getPredictionCol()
        if pred_col in dataset.columns:
            raise ValueError(f"prediction column {pred_col} already exists")
        if self.getFeaturesCol() not in dataset.columns:
            raise ValueError(f"features column {self.getFeaturesCol()} not found")
        d = self.numFeatures
        if isinstance(dataset.schema[self.getFeaturesCol()].dataType, T.StructType):
            arr = _sparse_features(dataset, self.getFeaturesCol())
            valid = F.coalesce(sparse_valid(arr, d), F.lit(False))
            pred = sparse_dot(arr, self.getOrDefault(self.fittedCoefficients), self.intercept)
        else:
            arr = _array_features(dataset, self.getFeaturesCol())
            valid = valid_vector(arr, d)
            pred = self.prediction_expr(arr)
        if self.getHandleInvalid() == "skip":
            return dataset.where(valid).withColumn(pred_col, pred)
        if self.getHandleInvalid() == "keep":
            return dataset.withColumn(pred_col, F.when(valid, pred))
        checked = F.when(valid, pred).otherwise(
            F.raise_error(F.lit(f"feature vector is null, not of length {d}, or not finite; "
                                "set handleInvalid='skip' to drop such rows"))
        )
        return dataset.withColumn(pred_col, checked)

    def evaluate(self, dataset: DataFrame, labelCol: str = "label") -> DataFrame:
        """One row: ``n``, ``mse``, ``rmse``, ``mae`` and ``r2`` on ``dataset``."""
        from gdreg.operators.metrics import regression_metrics

        scored = self.transform(dataset)
        return regression_metrics(scored, labelCol, self.getPredictionCol())
