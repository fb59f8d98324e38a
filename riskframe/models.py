"""Fitted model parameters: a few hundred values per model, regardless of dataset size.

Each model stores the scaling used during fitting, so it is always applied to unscaled features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def divisors(deviations: np.ndarray) -> np.ndarray:
    """Return each feature's scaling divisor. Constant features get infinity, so they scale to 0."""
    return np.where(deviations > 0, deviations, np.inf)


def _check_widths(features: tuple[str, ...], **vectors: np.ndarray) -> None:
    for name, vector in vectors.items():
        if vector.shape[-1] != len(features):
            raise ValueError(
                f"{name} has {vector.shape[-1]} entries for {len(features)} features"
            )


@dataclass(frozen=True, eq=False)
class Scaler:
    """Mean and sample standard deviation of each feature over ``n_rows`` rows."""

    features: tuple[str, ...]
    n_rows: int
    means: np.ndarray
    deviations: np.ndarray

    def __post_init__(self) -> None:
        _check_widths(self.features, means=self.means, deviations=self.deviations)


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Cluster centres in scaled units. A cluster's id is the index of its centre.

    ``k`` is the requested number of clusters; data with fewer distinct points gives fewer centres.
    """

    name: str
    k: int
    features: tuple[str, ...]
    deviations: np.ndarray
    centres: np.ndarray

    def __post_init__(self) -> None:
        _check_widths(self.features, deviations=self.deviations, centres=self.centres)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model: margin = intercept + sum(weight * feature / standard deviation)."""

    name: str
    features: tuple[str, ...]
    deviations: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self) -> None:
        _check_widths(self.features, deviations=self.deviations, weights=self.weights)

    @property
    def coefficients(self) -> np.ndarray:
        """The change in margin per unit of each unscaled feature."""
        return self.weights / divisors(self.deviations)


def get_shared_features(
    models: Sequence[LinearModel | ClusterModel],
) -> tuple[str, ...]:
    """Return the models' feature names, validating that they are the same for every model."""
    if len({model.features for model in models}) != 1:
        raise ValueError("expected one or more models over the same features")
    return models[0].features
