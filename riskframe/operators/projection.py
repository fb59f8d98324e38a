"""Scatter matrices and principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from riskframe.functions import sqltext
from riskframe.kernels import product_totals
from riskframe.models import divisors
from riskframe.passes import RowBlocks

# Explained variance ratios up to this value are treated as floating-point noise.
NOISE_TOLERANCE = 1e-14


class PrincipalComponent(NamedTuple):
    """A principal component of scaled features, centred on their ``means``."""

    features: Sequence[str]
    deviations: np.ndarray
    means: np.ndarray
    loadings: np.ndarray
    variance_share: float

    def coordinate(self) -> Column:
        """Project each row onto this component, or return 0 if it explains no variance."""
        if not self.variance_share:
            return lit(0.0)
        feature_params = np.array(
            [divisors(self.deviations), self.means, self.loadings]
        ).T
        terms = (
            "({} / {} - {}) * {}".format(
                sqltext.name(feature), *map(sqltext.number, params)
            )
            for feature, params in zip(self.features, feature_params)
        )
        return expr(" + ".join(terms))


def scatter_matrix(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column means and scatter matrix (sums of centred cross-products).

    All products are summed in one pass. Values are shifted by the first row for numerical
    stability, which also keeps a constant column at exactly 0. All values must be finite.
    """
    first_row = df.select(expr(sqltext.column_array(columns))).first()
    origin = np.array(first_row[0]) if first_row else np.zeros(len(columns))
    n_rows, sums, products = RowBlocks(df, columns).total(
        partial(product_totals, origin=origin)
    )
    mean_offset = sums / max(n_rows, 1)
    return int(n_rows), origin + mean_offset, products - np.outer(sums, mean_offset)


def compute_principal_components(
    df: DataFrame, features: Sequence[str], deviations: np.ndarray
) -> list[PrincipalComponent]:
    """Return the principal components of the scaled features, ordered by descending variance.

    Each has unit norm, and its largest-magnitude loading (the first on ties) is positive.
    """
    _, means, scatter = scatter_matrix(df, features)
    scales = divisors(deviations)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(scales, scales))
    variance_ratios = eigenvalues / (eigenvalues.sum() or 1)
    components = []
    for ratio, eigenvector in zip(variance_ratios[::-1], eigenvectors.T[::-1]):
        loadings = eigenvector * np.sign(
            eigenvector[np.abs(eigenvector).round(12).argmax()]
        )
        ratio = float(ratio) if ratio > NOISE_TOLERANCE else 0.0
        components.append(
            PrincipalComponent(features, deviations, means / scales, loadings, ratio)
        )
    return components
