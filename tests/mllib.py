"""Fit MLlib estimators and convert them to riskframe models for use as test baselines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.sql import DataFrame

from riskframe import defaults
from riskframe.models import ClusterModel, LinearModel
from riskframe.schema import FEATURES, LABEL


def kmeans_fit(
    df: DataFrame,
    k: int,
    features: Sequence[str] = FEATURES,
    seed: int = defaults.SEED,
    max_iter: int = defaults.KMEANS_MAX_ITER,
    init_steps: int = defaults.INIT_STEPS,
) -> ClusterModel:
    """Cluster complete rows with MLlib's ``KMeans``, on scaled features."""
    estimator = KMeans(k=k, seed=seed, maxIter=max_iter, initSteps=init_steps)
    return from_kmeans(f"k{k:02d}", features, *_fit_scaled(df, features, estimator))


def svm_fit(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    penalty: float = defaults.SVM_PENALTY,
    max_iter: int = defaults.SVM_MAX_ITER,
) -> LinearModel:
    """Train on labelled, complete rows with MLlib's ``LinearSVC``, on scaled features."""
    estimator = LinearSVC(
        labelCol=label, regParam=penalty, maxIter=max_iter, standardization=False
    )
    return from_linear_svc("svm", features, *_fit_scaled(train_df, features, estimator))


def from_kmeans(
    name: str, features: Sequence[str], scaler: StandardScalerModel, model: KMeansModel
) -> ClusterModel:
    """Convert ``scaler`` and ``model`` to an equivalent ``ClusterModel`` for unscaled rows."""
    if model.getDistanceMeasure() != "euclidean":
        raise ValueError("only Euclidean clusterings are supported")
    centres = np.array(model.clusterCenters())
    return ClusterModel(
        name, model.getK(), tuple(features), _scaler_stddevs(scaler), centres
    )


def from_linear_svc(
    name: str,
    features: Sequence[str],
    scaler: StandardScalerModel,
    model: LinearSVCModel,
) -> LinearModel:
    """Convert ``scaler`` and ``model`` to an equivalent ``LinearModel`` for unscaled rows."""
    weights = model.coefficients.toArray()
    return LinearModel(
        name, tuple(features), _scaler_stddevs(scaler), weights, model.intercept
    )


def _fit_scaled(df: DataFrame, features: Sequence[str], estimator: Estimator) -> list:
    """Fit ``estimator`` on scaled features and return the fitted scaler and model."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="unscaled")
    scaler = StandardScaler(inputCol="unscaled", outputCol="features")
    return Pipeline(stages=[assembler, scaler, estimator]).fit(df).stages[1:]


def _scaler_stddevs(scaler: StandardScalerModel) -> np.ndarray:
    if scaler.getWithMean() or not scaler.getWithStd():
        raise ValueError(
            "expected a scaler that divides by the deviation and does not centre"
        )
    return scaler.std.toArray()
