"""Cluster detector experiments: k sweep, seed stability, subclustering and a stacked SVM.

All jobs expect labelled payments with no missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from riskframe.defaults import CANDIDATE_KS, SWEEP_MAX_ITER
from riskframe.frames import collect_small, materialize_small, create_small_dataframe
from riskframe.functions import scoring
from riskframe.functions.metrics import alias_columns, outcome_totals
from riskframe.models import ClusterModel
from riskframe.operators import clusters
from riskframe.operators.features import train_test_split
from riskframe.operators.svm import svm_score
from riskframe.schema import FEATURES, LABEL
from riskframe.training.kmeans import cluster_trainer, kmeans_fit_subclusters
from riskframe.training.svm import svm_fit


def k_sweep(
    df: DataFrame,
    k_values: Sequence[int] = CANDIDATE_KS,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    max_iter: int = SWEEP_MAX_ITER,
) -> DataFrame:
    """Fit each k and return its cluster statistics, fraud rate variance and ``chosen`` flag."""
    with cluster_trainer(df, features) as trainer:
        models = trainer.fit(k_values, max_iter=max_iter)
    counts = materialize_small(clusters.counts_per_model(df, models, label))
    return (
        clusters.cluster_fraud_rate(counts)
        .join(clusters.select_k(counts, models), "model_name")
        .select(
            "k",
            "cluster_id",
            "total",
            "fraud",
            "cluster_cost",
            "rate_variance",
            "chosen",
        )
    )


def seed_stability(
    df: DataFrame,
    k: int,
    seeds: Sequence[int],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Return each seed's cost, confusion matrix and agreement with the first seed.

    ``overlap`` is the Jaccard similarity of the two sets of flagged rows, or 1 if both are empty.
    """
    with cluster_trainer(df, features) as trainer:
        models = trainer.fit([k], seeds)
    # A contingency table of at most k * k cells per seed is enough to compare the predictions.
    crosstab = clusters.counts_per_model(df, models, label, crossed=True).withColumns(
        {
            "here": clusters.is_in_high_risk_group("model_name", "cluster_id"),
            "first": clusters.is_in_high_risk_group("model_name", "first_cluster_id"),
        }
    )
    intersection_size = F.sum(expr("if(here AND first, normal + fraud, 0)"))
    union_size = F.sum(expr("if(here OR first, normal + fraud, 0)"))
    model_seeds = [(model.name, seed) for model, seed in zip(models, seeds)]
    return (
        create_small_dataframe(
            df.sparkSession, model_seeds, "model_name string, seed int"
        )
        .join(crosstab, "model_name", "left")
        .groupBy("seed")
        .agg(
            coalesce(F.sum("cluster_cost"), lit(0.0)).alias("total_cost"),
            *alias_columns(outcome_totals(col("here"))),
            coalesce(try_divide(intersection_size, union_size), lit(1.0)).alias(
                "overlap"
            ),
        )
    )


def split_low_risk_clusters(
    df: DataFrame, model: ClusterModel, k: int, label: str = LABEL
) -> DataFrame:
    """Add ``cluster_id``, ``subcluster_id`` and ``predicted``, which flags high-risk subclusters.

    Each low-risk cluster is split into ``k`` subclusters; high-risk clusters become subcluster 0.
    """
    assigned = clusters.kmeans_assign(df, model)
    risk = clusters.cluster_risk_table(clusters.cluster_class_pivot(assigned, label))
    low_risk_ids = sorted(
        row.cluster_id for row in collect_small(risk.filter("NOT high_risk"))
    )
    submodels = dict(
        zip(low_risk_ids, kmeans_fit_subclusters(assigned, model, low_risk_ids, k))
    )

    leaf = scoring.nearest_subcluster(model, submodels)
    subclustered = df.withColumns(
        {"cluster_id": leaf.cluster_id, "subcluster_id": leaf.subcluster_id}
    )
    counts = clusters.cluster_class_pivot(subclustered, label, by=["subcluster_id"])
    leaf_id = col("cluster_id") * k + col("subcluster_id")
    high_risk_leaves = [
        row[0]
        for row in collect_small(clusters.high_risk_clusters(counts).select(leaf_id))
    ]
    return subclustered.withColumn(
        "predicted", leaf_id.isin(high_risk_leaves).cast("int")
    )


def svm_on_cluster_distances(
    df: DataFrame, key_col: str, model: ClusterModel, label: str = LABEL
) -> DataFrame:
    """Train an SVM with centroid distances as additional features and score the test set."""
    distance_cols = [
        f"distance_{cluster_id}" for cluster_id in range(len(model.centres))
    ]

    def with_distances(split_df: DataFrame) -> DataFrame:
        distances_df = split_df.withColumn("distances", scoring.centre_distances(model))
        columns = {name: col("distances")[i] for i, name in enumerate(distance_cols)}
        return distances_df.withColumns(columns).drop("distances")

    train, test = map(with_distances, train_test_split(df, key_col))
    return svm_score(
        test, svm_fit(train, [*model.features, *distance_cols], label).model
    )
