"""Queries that run a streaming job over all available input and return its stored output.

Given a ``state`` directory, a query resumes from it and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.schema import SECONDS_PER_DAY
from riskframe.sources.exports import stream_exports
from riskframe.sources.folders import new_work_folder
from riskframe.sources.tables import FILES_PER_BATCH, DataFolder
from riskframe.streaming import alerts, monitors
from riskframe.streaming.centres import CentreTracker
from riskframe.streaming.ingest import ExportIngest
from riskframe.streaming.retraining import RetrainingSettings, SvmRetraining

HISTORY_SECONDS = 15 * SECONDS_PER_DAY


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Ingest CSV exports as they arrive, and summarise accepted and rejected lines per file."""
    state = state or new_work_folder(spark, "export-ingest")
    job = ExportIngest(spark, state)
    source_path = DataFolder(spark, data_dir).exports_location
    job.catch_up(stream_exports(spark, source_path, FILES_PER_BATCH))
    return job.file_summary()


def stream_svm_alerts(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Score incoming payments with the live SVM, and emit each alert exactly once."""
    data = DataFolder(spark, data_dir)
    state = state or new_work_folder(spark, "svm-alerts")
    job = alerts.SvmAlerts(spark, state, data.svm())
    job.catch_up(data.payment_stream())
    return job.alerts()


def stream_alert_outcomes(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Join alerts to label updates from the next 14 days, returning each outcome and its delay."""
    data = DataFolder(spark, data_dir)
    state = state or new_work_folder(spark, "alert-outcomes")
    job = alerts.AlertOutcomes(spark, state, data.svm())
    job.catch_up(data.payment_stream(), data.label_update_stream())
    return job.matches()


def stream_cluster_flags(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Identify high-risk clusters from the first 15 days, and flag later payments in them."""
    data = DataFolder(spark, data_dir)
    state = state or new_work_folder(spark, "cluster-flags")
    job = alerts.ClusterFlags(spark, state, data.clustering())
    job.learn(data.payments().filter(col("time_s") < HISTORY_SECONDS))
    job.catch_up(data.payment_stream().filter(col("time_s") >= HISTORY_SECONDS))
    return job.flags()


def stream_cluster_risk(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Incrementally update the cluster risk table from the payment stream."""
    data = DataFolder(spark, data_dir)
    state = state or new_work_folder(spark, "cluster-risk")
    job = monitors.ClusterRiskMonitor(spark, state, data.clustering())
    job.catch_up(data.payment_stream())
    return job.read()


def stream_hourly_confusion(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Compute the live SVM's confusion counts per event-time hour, including late-arriving data."""
    data = DataFolder(spark, data_dir)
    state = state or new_work_folder(spark, "hourly-confusion")
    job = monitors.HourlyConfusionMonitor(spark, state, data.svm())
    job.catch_up(data.payment_stream())
    return job.read()


def stream_feature_profile(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Profile the features of incoming payments per day to catch data quality issues early."""
    state = state or new_work_folder(spark, "feature-profile")
    job = monitors.FeatureProfileMonitor(spark, state)
    job.catch_up(DataFolder(spark, data_dir).payment_stream())
    return job.read()


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Incrementally update the live k-means centres week by week, without refitting on history."""
    data = DataFolder(spark, data_dir)
    state = state or new_work_folder(spark, "centre-tracker")
    job = CentreTracker(spark, state, data.clustering())
    # Backlog files are not in chronological order, so the job first groups all of them by week.
    job.catch_up(data.payment_stream(files_per_batch=None))
    return job.centres()


def stream_svm_retraining(
    spark: SparkSession,
    data_dir: str,
    state: str | None = None,
    settings: RetrainingSettings = RetrainingSettings(),
) -> DataFrame:
    """Score the stream and retrain weekly; return each week's model, evaluation and alert count."""
    data = DataFolder(spark, data_dir)
    state = state or new_work_folder(spark, "svm-retraining")
    job = SvmRetraining(spark, state, data.svm(), settings)
    job.catch_up(data.payment_stream(), data.label_update_stream())
    return job.weekly_log()
