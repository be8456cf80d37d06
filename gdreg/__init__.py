"""Linear regression by distributed gradient descent on Spark.

The package is organised by role:

* ``functions`` - column expressions (reproducible hashing, validation, dates).
* ``sources`` - reading the input tables and keeping one current copy per key.
* ``operators`` - the distributed building blocks: moments, gradients, the
  descent loop, metrics and scoring.
* ``ml`` - ``GDRegression`` / ``GDRegressionModel``, a Spark ML estimator and
  model that work with pipelines, tuning and save/load.
* ``plans`` - ready-made jobs over a folder of input tables.
* ``streaming`` - Structured Streaming jobs over the same tables.
"""

from pyspark import cloudpickle as _cloudpickle

import gdreg as _self

# Executor tasks run this package's NumPy kernels; shipping the package's
# functions by value means executors need NumPy, pandas and PyArrow but not
# an installed copy of this package.
_cloudpickle.register_pickle_by_value(_self)

from gdreg.ml.regression import GDRegression, GDRegressionModel

__all__ = ["GDRegression", "GDRegressionModel"]
