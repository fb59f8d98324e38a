"""NumPy kernels that run inside Spark tasks, on one block of rows at a time.

A block is a matrix with one row per table row. The ``*_totals`` functions return partial aggregates
whose shapes do not depend on the block, so they can be summed to get the totals for a table.

This module is pickled by value with each task, so executors need only NumPy and PyArrow, not an
installed copy of this package. It must therefore import nothing from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Totals = tuple[np.ndarray, ...]
Kernel = Callable[[np.ndarray], Totals]

NEAR_TIE = 1e-9
MAX_EXPONENT = 60.0


def to_scaled_matrix(rows: pa.Array, divisors: np.ndarray) -> np.ndarray:
    """Convert an Arrow list array to a block and divide by ``divisors``. Nulls become NaN."""
    return (
        rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(divisors))
        / divisors
    )


def sum_blocks(
    batches: Iterator[pa.RecordBatch], divisors: np.ndarray, kernels: Sequence[Kernel]
) -> Iterator[pa.RecordBatch]:
    """Sum each kernel's totals over a partition and serialize them as one binary value."""

    def compute_flat_totals(batch: pa.RecordBatch) -> np.ndarray:
        block = to_scaled_matrix(batch.column(0), divisors)
        sums = [np.ravel(total) for kernel in kernels for total in kernel(block)]
        return np.concatenate(sums, dtype=float)

    return _sum_and_serialize(map(compute_flat_totals, batches))


def sum_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the serialized totals from multiple tasks."""
    payloads = (payload for batch in batches for payload in batch.column(0))
    return _sum_and_serialize(
        np.frombuffer(payload.as_buffer()) for payload in payloads
    )


def _sum_and_serialize(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(vectors, None)
    if first is not None:
        yield pa.record_batch({"totals": [sum(vectors, first).tobytes()]})


def on_parts(block: np.ndarray, kernel: Kernel, parts: Sequence[int]) -> Totals:
    """Apply a kernel to the rows whose last column is in ``parts``, excluding that column."""
    return kernel(block[np.isin(block[:, -1], parts), :-1])


def on_scaled(block: np.ndarray, kernel: Kernel, divisors: np.ndarray) -> Totals:
    """Apply a kernel after dividing each column by its divisor."""
    return kernel(block / divisors)


def product_totals(block: np.ndarray, origin: np.ndarray) -> Totals:
    """Return the row count, column sums and Gram matrix after subtracting ``origin``."""
    offsets = block - origin
    return np.array(len(block)), offsets.sum(axis=0), offsets.T @ offsets


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre. Ties go to the lowest index.

    One matrix product ranks the centres. Its rounding error can depend on the other rows in the
    block, so near ties are resolved with direct distances to assign identical points consistently.
    """
    diffs = centres - centres[0]
    sums = centres + centres[0]
    scores = (-2 * diffs) @ points.T
    scores += (diffs * sums).sum(axis=1, keepdims=True)
    best = scores.min(axis=0)
    is_close = scores <= best + NEAR_TIE * (
        np.abs(best) + np.abs(diffs * sums).sum(axis=1).max()
    )
    ids = is_close.argmax(axis=0)
    tie_indices = np.flatnonzero(is_close.sum(axis=0, dtype=np.int32) > 1)
    if tie_indices.size:
        tied = points[tie_indices]
        ids[tie_indices] = np.argmin(
            [squared_norms(tied - centre) for centre in centres], axis=0
        )
    return ids


def assign(
    rows: pa.Array, divisors: np.ndarray, centres: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return each row's nearest centre and the distance to it, or nulls for non-finite rows."""
    points = to_scaled_matrix(rows, divisors)
    is_invalid = ~np.isfinite(points).all(axis=1)
    points[is_invalid] = 0.0
    ids = find_nearest_centres(points, centres)
    distances = np.sqrt(squared_norms(points - centres[ids]))
    return pa.array(ids, pa.int32(), mask=is_invalid), pa.array(
        distances, mask=is_invalid
    )


def assign_two_level_clusters(
    rows: pa.Array,
    divisors: np.ndarray,
    centres: np.ndarray,
    subcentres: dict[int, np.ndarray],
) -> pa.Array:
    """Assign each row to its nearest cluster, then to the nearest subcluster within it."""
    points = to_scaled_matrix(rows, divisors)
    ids = find_nearest_centres(points, centres).astype(np.int32)
    sub_ids = np.zeros_like(ids)
    for cluster_id, child_centres in subcentres.items():
        sub_ids[ids == cluster_id] = find_nearest_centres(
            points[ids == cluster_id], child_centres
        )
    return pa.StructArray.from_arrays(
        [ids, sub_ids], names=["cluster_id", "subcluster_id"]
    )


def tally_clusters(
    batches: Iterator[pa.RecordBatch],
    divisors: Sequence[np.ndarray],
    centres: Sequence[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Aggregate class counts and costs from batches of (features, label).

    Results are grouped by model, cluster, and the cluster assigned by the first model.
    """
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for model_no, model_centres in enumerate(centres):
            if model_no == 0 or not np.array_equal(
                divisors[model_no], divisors[model_no - 1]
            ):
                points = to_scaled_matrix(batch.column(0), divisors[model_no])
            ids = find_nearest_centres(points, model_centres)
            if model_no == 0:
                first_ids = ids
            bins = ids * len(centres[0]) + first_ids
            sizes = np.bincount(bins)
            fraud_counts = np.bincount(bins, labels).astype(np.int64)
            costs = np.bincount(bins, squared_norms(points - model_centres[ids]))
            nonempty_bins = np.flatnonzero(sizes).astype(np.int32)
            yield pa.record_batch(
                {
                    "model_no": np.full_like(nonempty_bins, model_no),
                    "cluster_id": nonempty_bins // len(centres[0]),
                    "first_cluster_id": nonempty_bins % len(centres[0]),
                    "normal": (sizes - fraud_counts)[nonempty_bins],
                    "fraud": fraud_counts[nonempty_bins],
                    "cluster_cost": costs[nonempty_bins],
                }
            )


def build_membership_matrix(ids: np.ndarray, n_clusters: int) -> np.ndarray:
    """Build a one-hot matrix with a row per cluster. Its product with a block sums by cluster."""
    return (ids == np.arange(n_clusters)[:, None]).astype(float)


def cluster_totals(points: np.ndarray, centres: np.ndarray) -> Totals:
    """Return the point count, sum of offsets and sum of squared distances for each centre."""
    ids = find_nearest_centres(points, centres)
    membership = build_membership_matrix(ids, len(centres))
    offsets = points - centres[ids]
    return (
        membership.sum(axis=1),
        membership @ offsets,
        membership @ squared_norms(offsets),
    )


def lloyd_totals(
    points: np.ndarray, centres: np.ndarray, previous: np.ndarray | None
) -> Totals:
    """Return the sufficient statistics for one iteration of Lloyd's algorithm.

    These are the count and sum of points per cluster, the overall sum of squared norms, and the
    number of points whose assignment differs from that under the ``previous`` centres.
    """
    ids = find_nearest_centres(points, centres)
    membership = build_membership_matrix(ids, len(centres))
    n_reassigned = (
        len(ids)
        if previous is None
        else np.count_nonzero(ids != find_nearest_centres(points, previous))
    )
    return (
        membership.sum(axis=1),
        membership @ points,
        np.vdot(points, points),
        np.array(n_reassigned),
    )


def draw_totals(
    points: np.ndarray,
    centres: np.ndarray,
    rate: float,
    slots: int,
    seed: Sequence[int],
) -> Totals:
    """Sample points with probability ``rate`` times their squared distance to the nearest centre.

    Sampled points are counted and summed in a fixed number of slots. Sampling and slot assignment
    use a hash of the point, so both are deterministic across partitionings and task retries.
    """
    keys = np.random.default_rng(seed).integers(
        2**64, size=(points.shape[1] + 1, 2), dtype="u8"
    )
    hashes = points.astype("f4").view("u4").astype("u8") @ keys[1:] + keys[0]
    sample_rand, slot_rand = (hashes >> np.uint64(11)).T / 2.0**53
    is_sampled = sample_rand < rate * squared_norms(
        points - centres[find_nearest_centres(points, centres)]
    )
    slot_ids = (slot_rand[is_sampled] * slots).astype(int)
    sums = np.zeros((slots, points.shape[1]))
    np.add.at(sums, slot_ids, points[is_sampled])
    return np.bincount(slot_ids, minlength=slots), sums


def silhouette_totals(
    points: np.ndarray,
    centres: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    spreads: np.ndarray,
) -> Totals:
    """Sum the silhouette coefficients of the points, using squared Euclidean distance.

    A point's mean squared distance to a cluster's rows equals its squared distance to their mean
    plus the within-cluster variance (``spreads``), so no pairwise distances are needed. Empty
    clusters have infinite variance.
    """
    ids = find_nearest_centres(points, centres)
    assigned_indices = ids, np.arange(len(ids))
    origin = means[sizes.argmax()]
    points, means = points - origin, means - origin
    distances = (-2 * means) @ points.T
    distances += squared_norms(points)
    distances += (squared_norms(means) + spreads)[:, None]
    intra_dist = (
        distances[assigned_indices] * sizes[ids] / np.maximum(sizes[ids] - 1, 1)
    )
    distances[assigned_indices] = np.inf
    inter_dist = distances.min(axis=0)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_valid = (sizes[ids] > 1) & (max_dist > 0)
    return (np.sum((inter_dist - intra_dist)[is_valid] / max_dist[is_valid]),)


def weighted_gram_matrix(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of the columns, with one weight per row."""
    weighted = block * np.sqrt(weights)[:, None]
    return weighted.T @ weighted


def softplus(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute log(1 + exp(value)) and its first and second derivatives without overflow."""
    exp_neg_abs = np.exp(-np.minimum(np.abs(values), MAX_EXPONENT))
    sigmoid = np.where(values > 0, 1.0, exp_neg_abs) / (1 + exp_neg_abs)
    return (
        np.maximum(values, 0) + np.log1p(exp_neg_abs),
        sigmoid,
        exp_neg_abs / (1 + exp_neg_abs) ** 2,
    )


def hinge_totals(
    block: np.ndarray,
    means: np.ndarray,
    factors: np.ndarray,
    trials: np.ndarray,
    softness: float,
) -> Totals:
    """Compute hinge loss and its smoothed derivatives per class and candidate coefficient vector.

    The block's last column is the label. The totals for each class, normal first, are: row count,
    hinge loss, smoothed loss, its negative gradient, its Hessian, and the gradient's sensitivity to
    the smoothing parameter ``softness``.
    """
    class_totals = []
    for label, sign in ((0, -1.0), (1, 1.0)):
        signed_inputs = block[block[:, -1] == label]
        signed_inputs -= np.append(means, label - 1.0)
        signed_inputs *= sign * np.append(factors, 1.0)
        slack = 1 - trials @ signed_inputs.T
        loss, slope, curvature = softplus(slack / softness)
        curvature /= softness
        class_totals.append(
            (
                len(signed_inputs),
                np.maximum(slack, 0).sum(axis=1),
                softness * loss.sum(axis=1),
                slope @ signed_inputs,
                [weighted_gram_matrix(signed_inputs, weights) for weights in curvature],
                (curvature * slack) @ signed_inputs,
            )
        )
    return tuple(np.array(total) for total in zip(*class_totals))


def logistic_totals(
    block: np.ndarray,
    mean: float,
    factor: float,
    targets: np.ndarray,
    trials: np.ndarray,
) -> Totals:
    """Compute log loss, its gradient and Hessian, and squared error per candidate (slope, bias).

    The block's columns are margin and label; ``targets`` holds the target probability per label.
    """
    labels = block[:, 1]
    inputs = np.array([(block[:, 0] - mean) * factor, np.ones(len(block))])
    target = targets[labels.astype(int)]
    logits = trials @ inputs
    loss, probability, curvature = softplus(logits)
    return (
        (loss - target * logits).sum(axis=1),
        (probability - target) @ inputs.T,
        np.array([weighted_gram_matrix(inputs.T, weights) for weights in curvature]),
        squared_norms(probability - labels),
    )
