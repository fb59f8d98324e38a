"""Slow, independent reference implementations used to verify the library's fits and metrics."""

import numpy as np


def squared_distances(points, centres):
    return np.array([((points - centre) ** 2).sum(axis=1) for centre in centres]).T


def kmeans_cost(points, centres):
    return squared_distances(points, centres).min(axis=1).sum()


def update_centres(points, cluster_ids, centres):
    return np.array(
        [
            points[cluster_ids == idx].mean(axis=0) if idx in cluster_ids else centre
            for idx, centre in enumerate(centres)
        ]
    )


def run_lloyd(points, centres, max_iter=200):
    for _ in range(max_iter):
        new_centres = update_centres(
            points, squared_distances(points, centres).argmin(axis=1), centres
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def best_kmeans_cost(points, k, n_init=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centres = [rng.choice(points)]
        while len(centres) < k:
            min_sq_distances = squared_distances(points, centres).min(axis=1)
            centres.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        costs.append(kmeans_cost(points, run_lloyd(points, np.array(centres))))
    return min(costs)


def fraction_nearest_own_centroid(points, cluster_ids):
    unique_ids = np.unique(cluster_ids)
    centroids = [
        points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in unique_ids
    ]
    return (
        unique_ids[squared_distances(points, centroids).argmin(axis=1)] == cluster_ids
    ).mean()


def silhouette(points, cluster_ids):
    distance_matrix = squared_distances(points, points)
    scores = []
    for distances, cluster_id in zip(distance_matrix, cluster_ids):
        n_other_members = (cluster_ids == cluster_id).sum() - 1
        intra_distance = distances[cluster_ids == cluster_id].sum() / max(
            n_other_members, 1
        )
        inter_distance = min(
            distances[cluster_ids == other_id].mean()
            for other_id in set(cluster_ids) - {cluster_id}
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if n_other_members
            else 0
        )
    return np.mean(scores)


def row_weights(labels, balanced):
    if balanced:
        return 0.5 / np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum())
    return np.full(len(labels), 1 / len(labels))


def svm_objective(points, labels, weights, intercept, penalty=0.01, balanced=False):
    hinge_losses = np.maximum(0, 1 - (2 * labels - 1) * (points @ weights + intercept))
    return (
        row_weights(labels, balanced) @ hinge_losses + penalty / 2 * weights @ weights
    )


def fit_reference_svm(points, labels, penalty=0.01, balanced=False):
    """Fit weights and intercept by reweighted least squares, which majorises the hinge loss."""
    # Centring only moves the intercept, and keeps the equations well conditioned.
    means = points.mean(axis=0)
    design = np.column_stack([points - means, np.ones(len(points))])
    signs = 2 * labels - 1
    ridge = np.diag([penalty] * points.shape[1] + [0])
    solution = np.zeros(design.shape[1])
    for _ in range(1500):
        slack = np.abs(1 - signs * (design @ solution)).clip(min=1e-7)
        weighted = design.T * (row_weights(labels, balanced) / (2 * slack))
        solution = np.linalg.solve(
            weighted @ design + ridge, weighted @ (signs * (1 + slack))
        )
    return solution[:-1], solution[-1] - means @ solution[:-1]


def reference_svm_objective(points, labels, penalty=0.01, balanced=False):
    model = fit_reference_svm(points, labels, penalty, balanced)
    return svm_objective(points, labels, *model, penalty, balanced)


def recover_linear_model(points, margins):
    """Recover the weights and intercept from margins, which must be linear in the points."""
    design = np.column_stack([points, np.ones(len(points))])
    solution = np.linalg.lstsq(design, margins)[0]
    np.testing.assert_allclose(design @ solution, margins, atol=1e-8)
    return solution[:-1], solution[-1]


def confusion_counts(labels, predicted):
    actual = np.asarray(labels) == 1
    predicted = np.asarray(predicted) == 1
    masks = (
        actual & predicted,
        ~actual & predicted,
        ~actual & ~predicted,
        actual & ~predicted,
    )
    return tuple(int(mask.sum()) for mask in masks)


def pr_auc(scores, labels):
    thresholds = np.unique(scores)[::-1]
    true_positives = np.array(
        [labels[scores >= threshold].sum() for threshold in thresholds]
    )
    precision = true_positives / [
        (scores >= threshold).sum() for threshold in thresholds
    ]
    trapezoid_heights = (precision + np.append(precision[0], precision[:-1])) / 2
    return np.diff(true_positives, prepend=0) @ trapezoid_heights / labels.sum()


def pairwise_roc_auc(scores, labels):
    pair_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else 0.0
