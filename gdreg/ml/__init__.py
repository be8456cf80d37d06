"""Spark ML estimator and model for gradient-descent linear regression."""

from gdreg.ml.regression import GDRegression, GDRegressionModel, TrainingSummary

__all__ = ["GDRegression", "GDRegressionModel", "TrainingSummary"]
