"""Queries over the archived results of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import charts, clusters
from riskframe.sources.tables import DataFolder

RUN_KEY = ["run_id"]


def rank_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's clusters by fraud rate and by fraud count."""
    risk_df = (
        DataFolder(spark, data_dir)
        .run_clusters()
        .withColumnRenamed("prediction", "cluster_id")
    )
    ranked_df = clusters.rank_clusters(risk_df, "fraud_rate_pct", "rate_place", RUN_KEY)
    return clusters.rank_clusters(ranked_df, "fraud", "cases_place", RUN_KEY)


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix cells with class names and formatted counts."""
    confusion_df = DataFolder(spark, data_dir).run_confusions()
    return charts.label_confusion(confusion_df, [*RUN_KEY, "detector"]).drop("place")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both detectors for each run and metric, and report which scores higher."""
    return charts.compare_models(DataFolder(spark, data_dir).run_metrics(), RUN_KEY)


def comparison_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparison in long format: one captioned row per run, metric and detector."""
    return charts.comparison_long(
        DataFolder(spark, data_dir).run_metrics(), RUN_KEY
    ).drop("place")
