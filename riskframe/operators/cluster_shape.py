"""Unsupervised cluster diagnostics: centres, profiles, silhouette scores and outliers.

All operators in this module expect rows with no missing feature values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, percentile_approx

from riskframe import kernels
from riskframe.frames import (
    collect_small,
    create_small_dataframe,
    get_target_task_count,
)
from riskframe.functions.lookups import number_at
from riskframe.functions.metrics import safe_divide
from riskframe.functions.moments import pooled_moments
from riskframe.models import ClusterModel, divisors
from riskframe.operators.clusters import kmeans_assign
from riskframe.operators.profile import summarise_columns
from riskframe.operators.ranking import running_totals
from riskframe.passes import Fit, RowBlocks
from riskframe.sources.folders import checkpointed

# Accuracy of the approximate percentile that prefilters outliers. The relative rank error is at
# most 1 / accuracy.
PRESELECTION_ACCURACY = 2000


def cluster_sizes(df: DataFrame, model: ClusterModel) -> np.ndarray:
    """Count the rows assigned to each cluster."""
    sizes = np.zeros(len(model.centres), dtype=np.int64)
    for cluster_id, size in collect_small(
        kmeans_assign(df, model).groupBy("cluster_id").count()
    ):
        sizes[cluster_id] = size
    return sizes


def centre_table(
    spark: SparkSession, model: ClusterModel, sizes: Sequence[int]
) -> DataFrame:
    """Return one row per cluster and feature with the scaled ``centre`` and the cluster size."""
    rows = [
        (cluster_id, feature, coordinate, int(size))
        for cluster_id, (centre, size) in enumerate(zip(model.centres.tolist(), sizes))
        for feature, coordinate in zip(model.features, centre)
    ]
    return create_small_dataframe(
        spark, rows, "cluster_id int, feature string, centre double, n_rows bigint"
    )


def cluster_profiles(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute each cluster's mean and standard deviation per feature, in the original units.

    ``shift`` is the cluster mean minus the overall mean, in overall standard deviations.
    """
    summary_df = summarise_columns(
        kmeans_assign(df, model), model.features, by=["cluster_id"]
    )
    overall = pooled_moments(Window.partitionBy("column_no"))
    return summary_df.select(
        "cluster_id",
        col("column_name").alias("feature"),
        "n_rows",
        "mean",
        "stddev",
        safe_divide(col("mean") - overall.mean, overall.stddev).alias("shift"),
    )


def cluster_silhouette(df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Compute each model's non-empty cluster count, total cost and mean silhouette score.

    Uses squared Euclidean distance. All models share two passes over the data. The silhouette is
    null if there are fewer than two clusters.
    """
    scores = RowBlocks(df, models[0].features).run(
        [_silhouette(model) for model in models]
    )
    schema = "model_name string, n_clusters int, total_cost double, silhouette double"
    return create_small_dataframe(df.sparkSession, scores, schema)


def cluster_outliers(assigned_df: DataFrame, top_pct: int = 1) -> DataFrame:
    """Return the farthest ``top_pct`` percent of each cluster's rows, with their rank in ``place``.

    Equal distances share a rank and all ties at the cutoff are kept. A quantile sketch, with a
    margin for its error, first filters out most rows, so only candidates are shuffled and ranked.
    """
    cutoff_quantile = max(1 - top_pct / 100 - 4 / PRESELECTION_ACCURACY, 0.0)
    cutoff = percentile_approx("distance", cutoff_quantile, PRESELECTION_ACCURACY)
    by_cluster = assigned_df.coalesce(
        get_target_task_count(assigned_df.sparkSession)
    ).groupBy("cluster_id")
    cluster_stats = collect_small(by_cluster.agg(count("*"), cutoff))
    cutoffs, max_ranks = np.zeros(
        (2, 1 + max((row.cluster_id for row in cluster_stats), default=0))
    )
    for cluster_id, size, distance in cluster_stats:
        cutoffs[cluster_id], max_ranks[cluster_id] = (
            distance,
            (size * top_pct + 99) // 100,
        )

    candidates_df = checkpointed(
        assigned_df.filter(col("distance") >= number_at(cutoffs, "cluster_id"))
    )
    ranks_df = (
        running_totals(
            candidates_df,
            "distance",
            {"n_rows": count("*")},
            ["cluster_id"],
            descending=True,
        )
        .selectExpr("cluster_id", "distance", "cum_n_rows - n_rows + 1 AS place")
        .filter(col("place") <= number_at(max_ranks, "cluster_id"))
    )
    return candidates_df.join(ranks_df, ["cluster_id", "distance"]).select(
        *assigned_df.columns, "place"
    )


def _silhouette(model: ClusterModel) -> Fit[tuple[str, int, float, float | None]]:
    def build_scaled_kernel(kernel, **kwargs) -> kernels.Kernel:
        bound_kernel = partial(kernel, centres=model.centres, **kwargs)
        return partial(
            kernels.on_scaled, kernel=bound_kernel, divisors=divisors(model.deviations)
        )

    sizes, offset_sums, costs = yield build_scaled_kernel(kernels.cluster_totals)
    n_clusters = int(np.count_nonzero(sizes))
    total_cost = float(costs.sum())
    if n_clusters < 2:
        return model.name, n_clusters, total_cost, None

    mean_offsets = offset_sums / sizes.clip(min=1)[:, None]
    variances = (costs / sizes.clip(min=1) - kernels.squared_norms(mean_offsets)).clip(
        min=0
    )
    (silhouette_sum,) = yield build_scaled_kernel(
        kernels.silhouette_totals,
        sizes=sizes,
        means=model.centres + mean_offsets,
        spreads=np.where(sizes > 0, variances, np.inf),
    )
    return model.name, n_clusters, total_cost, float(silhouette_sum / sizes.sum())
