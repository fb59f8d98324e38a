"""Euclidean k-means for several values of k, seeds or row subsets at once, or from given centres.

Initialisation uses k-means|| (Bahmani et al., "Scalable K-Means++", 2012): a few passes reduce the
table to a coreset of a few hundred weighted points, on which k-means++ runs several times. Lloyd's
iterations then run on all rows. A seed gives the same clusters however the table is partitioned.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskframe import kernels
from riskframe.defaults import INIT_STEPS, KMEANS_MAX_ITER, SEED
from riskframe.models import ClusterModel, Scaler, divisors
from riskframe.operators.features import fit_scaler
from riskframe.passes import Fit, RowBlocks
from riskframe.schema import FEATURES

MIN_SAMPLES_PER_STEP = 150

# Number of candidates compared per centre in each k-means++ restart. Restarts use only the
# coreset, so they need no pass over the data.
INIT_CANDIDATE_COUNTS = (1, 2, 4, 8) * 4
CORESET_MAX_ITER = 20

# Duplicate points are sampled together, so a table with few distinct points yields few samples.
# While there are fewer than k, extra steps run, each multiplying the sampling rate by this factor.
EXTRA_STEPS = 10
OVERSAMPLING_FACTOR = 16.0

# A fit has converged when another iteration would reassign at most this fraction of the rows and
# reduce the cost by at most this fraction.
REASSIGNMENT_TOLERANCE = 0.005
COST_TOLERANCE = 1e-4

# Relative differences below this are floating-point noise.
NOISE_TOLERANCE = 1e-12


class Coreset(NamedTuple):
    """A weighted summary of a table: the centroid and row count of each of its regions."""

    points: np.ndarray
    weights: np.ndarray

    def costs(self, centres: np.ndarray) -> np.ndarray:
        """Return each point's weighted squared distance to its nearest centre."""
        nearest = centres[kernels.find_nearest_centres(self.points, centres)]
        return self.weights * kernels.squared_norms(self.points - nearest)


@dataclasses.dataclass(frozen=True)
class ClusterTrainer:
    """Fits k-means models to the same scaled rows. Create one with ``cluster_trainer``."""

    blocks: RowBlocks
    scaler: Scaler

    def fit(
        self,
        k_values: Sequence[int],
        seeds: Sequence[int] = (SEED,),
        max_iter: int = KMEANS_MAX_ITER,
        init_steps: int = INIT_STEPS,
    ) -> list[ClusterModel]:
        """Fit one model per seed and k, in that order, in about as many passes as a single fit."""
        if min(k_values, default=0) < 1:
            raise ValueError(
                f"expected one or more positive values of k, got {list(k_values)}"
            )
        scaler = self.scaler
        scaled_mean = scaler.means / divisors(scaler.deviations)
        coresets = self.blocks.run(
            [
                build_coreset(scaled_mean, max(k_values), seed, init_steps)
                for seed in seeds
            ]
        )
        grid = list(itertools.product(zip(seeds, coresets), k_values))
        fits = [
            fit_from_coreset(coreset, k, seed, max_iter) for (seed, coreset), k in grid
        ]
        return [
            ClusterModel(
                f"k{k:02d}_seed{seed}", k, scaler.features, scaler.deviations, centres
            )
            for ((seed, _), k), centres in zip(grid, self.blocks.run(fits))
        ]

    def resume(self, model: ClusterModel, max_iter: int) -> ClusterModel:
        """Resume fitting one of this trainer's models for up to ``max_iter`` more iterations."""
        (centres,) = self.blocks.run([lloyd(model.centres, max_iter)])
        return dataclasses.replace(model, centres=centres)


@contextmanager
def cluster_trainer(
    df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> Iterator[ClusterTrainer]:
    """Cache complete rows for a ``with`` block, and scale their features for clustering."""
    with RowBlocks(df, features, keep=keep) as blocks:
        scaler = fit_scaler(blocks.table(), features)
        yield ClusterTrainer(blocks.scale(scaler.deviations), scaler)


def kmeans_fit(
    df: DataFrame,
    k: int,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    max_iter: int = KMEANS_MAX_ITER,
    init_steps: int = INIT_STEPS,
) -> ClusterModel:
    """Cluster complete rows, after dividing each feature by its standard deviation."""
    with cluster_trainer(df, features) as trainer:
        return trainer.fit([k], [seed], max_iter, init_steps)[0]


def kmeans_refit(
    df: DataFrame, model: ClusterModel, max_iter: int = KMEANS_MAX_ITER
) -> ClusterModel:
    """Iterate from a model's centres until none moves, keeping its scaling and its cluster ids."""
    with RowBlocks(df, model.features).scale(model.deviations) as blocks:
        (centres,) = blocks.run([lloyd(model.centres, max_iter, settled_rows=0.0)])
    return dataclasses.replace(model, centres=centres)


def kmeans_fit_subclusters(
    assigned: DataFrame,
    parent: ClusterModel,
    cluster_ids: Sequence[int],
    k: int,
    seed: int = SEED,
    max_iter: int = KMEANS_MAX_ITER,
) -> list[ClusterModel]:
    """Fit subclusters within each of the given parent clusters, using the parent's scaling."""
    subsets = [[cluster_id] for cluster_id in cluster_ids]
    with RowBlocks(assigned, parent.features, "cluster_id").scale(
        parent.deviations
    ) as blocks:
        coresets = blocks.run(
            [
                build_coreset(parent.centres[cluster_id], k, seed)
                for cluster_id in cluster_ids
            ],
            subsets,
        )
        fits = [fit_from_coreset(coreset, k, seed, max_iter) for coreset in coresets]
        fitted_centres = blocks.run(fits, subsets)
    return [
        dataclasses.replace(
            parent, name=f"{parent.name}_{cluster_id}", k=k, centres=centres
        )
        for cluster_id, centres in zip(cluster_ids, fitted_centres)
    ]


def build_coreset(
    initial_centre: np.ndarray, k: int, seed: int, init_steps: int = INIT_STEPS
) -> Fit[Coreset]:
    """Build a coreset by repeatedly sampling rows that lie far from its current points."""
    n_samples = max(MIN_SAMPLES_PER_STEP, 2 * k)
    points = initial_centre[None]
    for step in itertools.count():
        sizes, offsets, costs = yield partial(kernels.cluster_totals, centres=points)
        non_empty = sizes > 0
        if not non_empty.any():
            return Coreset(points, np.ones(1))
        weights = sizes[non_empty]
        shifts = offsets[non_empty] / sizes[non_empty, None]
        points = points[non_empty] + shifts
        cost_is_negligible = costs.sum() <= NOISE_TOLERANCE**2 * (
            weights @ kernels.squared_norms(points)
        )
        if cost_is_negligible or step >= init_steps + (
            EXTRA_STEPS if len(points) < k else 0
        ):
            return Coreset(points, weights)

        cost = max(
            costs.sum() - weights @ kernels.squared_norms(shifts),
            NOISE_TOLERANCE * costs.sum(),
        )
        sampling_rate = (
            n_samples / cost * OVERSAMPLING_FACTOR ** max(step + 1 - init_steps, 0)
        )
        counts, sums = yield partial(
            kernels.draw_totals,
            centres=points,
            rate=sampling_rate,
            slots=4 * n_samples,
            seed=(seed, step),
        )
        points = np.vstack([points, sums[counts > 0] / counts[counts > 0, None]])


def fit_from_coreset(
    coreset: Coreset, k: int, seed: int, max_iter: int
) -> Fit[np.ndarray]:
    """Run Lloyd's algorithm from the lowest-cost of several k-means++ restarts on the coreset."""
    if len(coreset.points) <= k:
        return lloyd(coreset.points, max_iter, spare=coreset)
    rng = np.random.default_rng((seed, k))
    restarts = (
        _run_weighted_lloyd(
            coreset, _init_kmeans_plus_plus(coreset, k, n_candidates, rng)
        )
        for n_candidates in INIT_CANDIDATE_COUNTS
    )
    best_centres = min(restarts, key=lambda centres: coreset.costs(centres).sum())
    return lloyd(best_centres, max_iter, spare=coreset)


def lloyd(
    centres: np.ndarray,
    max_iter: int,
    settled_rows: float = REASSIGNMENT_TOLERANCE,
    spare: Coreset | None = None,
) -> Fit[np.ndarray]:
    """Run Lloyd's algorithm, moving each centre to the mean of its rows until convergence.

    An empty cluster keeps its centre, or is reseeded at the highest-cost point of the ``spare``
    coreset if one is given.
    """
    previous_centres, cost_converged = None, False
    for _ in range(max_iter):
        # Counting reassignments takes a second search, so defer it until the cost has converged.
        sizes, sums, sum_squares, n_reassigned = yield partial(
            kernels.lloyd_totals,
            centres=centres,
            previous=previous_centres if cost_converged else None,
        )
        if n_reassigned == 0:
            break
        if cost_converged and n_reassigned <= settled_rows * sizes.sum():
            # Both convergence criteria measure the step from the previous centres, so return those.
            return previous_centres
        means = np.divide(
            sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        cost = sum_squares - sizes @ kernels.squared_norms(means)
        cost_converged = (
            sizes @ kernels.squared_norms(means - centres) <= COST_TOLERANCE * cost
        )
        if spare and not sizes.all():
            means[sizes.argmin()] = spare.points[spare.costs(means).argmax()]
            cost_converged = False
        if np.array_equal(means, centres):
            break
        previous_centres, centres = centres, means
    return centres


def _init_kmeans_plus_plus(
    coreset: Coreset, k: int, n_candidates: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: each new centre is the best of a few candidates sampled by cost."""
    points, weights = coreset
    centres = []
    sampling_weights = weights
    min_sq_distances = np.inf
    while len(centres) < k:
        candidates = rng.choice(
            points,
            n_candidates if centres else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances,
            [kernels.squared_norms(points - point) for point in candidates],
        )
        best_idx = (candidate_sq_distances @ weights).argmin()
        centres.append(candidates[best_idx])
        min_sq_distances = candidate_sq_distances[best_idx]
        sampling_weights = weights * min_sq_distances
    return np.array(centres)


def _run_weighted_lloyd(coreset: Coreset, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on the weighted points of a coreset."""
    points, weights = coreset
    cluster_ids = kernels.find_nearest_centres(points, centres)
    for _ in range(CORESET_MAX_ITER):
        member_weights = (cluster_ids == np.arange(len(centres))[:, None]) * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        np.divide(member_weights @ points, sizes, out=centres, where=sizes > 0)
        previous_ids = cluster_ids
        cluster_ids = kernels.find_nearest_centres(points, centres)
        if np.array_equal(previous_ids, cluster_ids):
            break
    return centres
