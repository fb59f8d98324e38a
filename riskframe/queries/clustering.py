"""Queries that apply the saved k-means models to the payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import cluster_shape, clusters
from riskframe.operators.features import filter_complete_rows, filter_labelled_rows
from riskframe.plans.cluster_map import run_cluster_map
from riskframe.schema import LABEL
from riskframe.sources.folders import new_work_folder
from riskframe.sources.tables import DataFolder

THRESHOLDS_PCT = range(0, 100, 5)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's nearest cluster and centroid distance under the active model."""
    data = DataFolder(spark, data_dir)
    assigned_df = clusters.kmeans_assign(data.payments(), data.clustering())
    return assigned_df.select("txn_id", "cluster_id", "distance")


def cluster_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete payments by cluster and label, including null and unknown labels."""
    data = DataFolder(spark, data_dir)
    assigned_df = clusters.kmeans_assign(
        filter_complete_rows(data.payments()), data.clustering()
    )
    return clusters.cluster_class_counts(assigned_df)


def cluster_class_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each cluster's payment counts into normal and fraud columns."""
    data = DataFolder(spark, data_dir)
    assigned_df = clusters.kmeans_assign(
        filter_labelled_rows(data.payments()), data.clustering()
    )
    return clusters.cluster_class_pivot(assigned_df)


def cluster_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's fraud rate, ranks and high-risk flag, highest fraud rate first."""
    risk_df = clusters.cluster_risk_table(cluster_class_pivot(spark, data_dir))
    ranked_df = clusters.rank_clusters(risk_df, "fraud_rate_pct", "rate_place")
    return clusters.rank_clusters(ranked_df, "fraud", "cases_place").orderBy(
        "rate_place"
    )


def high_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters with a fraud rate above 40% across all saved models."""
    data = DataFolder(spark, data_dir)
    counts_df = clusters.counts_per_model(
        filter_labelled_rows(data.payments()), data.clusterings()
    )
    return clusters.high_risk_clusters(counts_df.drop("cluster_cost"))


def cluster_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per cluster for each saved model."""
    data = DataFolder(spark, data_dir)
    counts_df = clusters.counts_per_model(
        filter_labelled_rows(data.payments()), data.clusterings()
    )
    return clusters.cluster_fraud_rate(counts_df.drop("cluster_cost"))


def fraud_rate_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of the fraud rate across the active model's clusters."""
    rates_df = clusters.cluster_fraud_rate(cluster_class_pivot(spark, data_dir))
    return clusters.fraud_rate_variance(rates_df)


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each saved model by fraud rate variance across clusters and mark the best one."""
    data = DataFolder(spark, data_dir)
    models = data.clusterings()
    counts_df = clusters.counts_per_model(filter_labelled_rows(data.payments()), models)
    return clusters.select_k(counts_df, models)


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved model at risk thresholds from 0% to 95%."""
    data = DataFolder(spark, data_dir)
    models = data.clusterings()
    counts_df = clusters.counts_per_model(filter_labelled_rows(data.payments()), models)
    return clusters.risk_threshold_sweep(counts_df, models, THRESHOLDS_PCT)


def flag_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every complete payment, labelled or not, that falls in a high-risk cluster."""
    data = DataFolder(spark, data_dir)
    assigned_df = clusters.kmeans_assign(
        filter_complete_rows(data.payments()), data.clustering()
    )
    high_risk_df = clusters.high_risk_clusters(
        clusters.cluster_class_pivot(assigned_df)
    )
    flagged_df = clusters.flag_by_cluster(assigned_df, high_risk_df)
    return flagged_df.select("txn_id", LABEL, "cluster_id", "predicted")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature statistics for each cluster in the original, unscaled units."""
    data = DataFolder(spark, data_dir)
    return cluster_shape.cluster_profiles(
        filter_complete_rows(data.payments()), data.clustering()
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's cost and silhouette score to evaluate k without labels."""
    data = DataFolder(spark, data_dir)
    return cluster_shape.cluster_silhouette(
        filter_complete_rows(data.payments()), data.clusterings()
    )


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1% of payments in each cluster that are farthest from its centroid.

    These outliers can indicate fraud outside the high-risk clusters.
    """
    data = DataFolder(spark, data_dir)
    assigned_df = clusters.kmeans_assign(
        filter_complete_rows(data.payments()), data.clustering()
    )
    distances_df = assigned_df.select("txn_id", LABEL, "cluster_id", "distance")
    return cluster_shape.cluster_outliers(distances_df)


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by cluster and 2D grid cell, for plotting clusters and their fraud."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_folder(spark, "cluster-map")
    return run_cluster_map(
        filter_complete_rows(data.payments()), data.clustering(), output_dir
    )
