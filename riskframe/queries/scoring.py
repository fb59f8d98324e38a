"""Queries that score payments with the live SVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import svm
from riskframe.operators.features import filter_complete_rows, filter_labelled_rows
from riskframe.plans.repair import run_repair
from riskframe.schema import LABEL
from riskframe.sources.folders import new_work_folder
from riskframe.sources.tables import DataFolder


def svm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's margin and prediction; both null if a feature is null or non-finite."""
    data = DataFolder(spark, data_dir)
    return svm.svm_score(data.payments(), data.svm()).select(
        "txn_id", LABEL, "margin", "predicted"
    )


def svm_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that increase each alert's margin the most."""
    data = DataFolder(spark, data_dir)
    return svm.alert_reasons(filter_complete_rows(data.payments()), data.svm())


def svm_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance by replacing one feature at a time with its mean."""
    data = DataFolder(spark, data_dir)
    return svm.feature_ablation(filter_labelled_rows(data.payments()), data.svm())


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 highest-scoring payments for manual review."""
    data = DataFolder(spark, data_dir)
    return svm.daily_review_queue(
        svm.svm_score(filter_complete_rows(data.payments()), data.svm())
    )


def impute_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute null and non-finite features, then score; return one row per imputed value."""
    data = DataFolder(spark, data_dir)
    return run_repair(data.payments(), data.svm(), new_work_folder(spark, "repair"))
