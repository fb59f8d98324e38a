"""Queries that run a detector or the full study end to end from the CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.plans.kmeans_detection import run_kmeans_detector
from riskframe.plans.report import load_metrics
from riskframe.plans.study import run_study
from riskframe.plans.svm_detection import run_svm_detector
from riskframe.schema import LABEL
from riskframe.sources.folders import new_work_folder
from riskframe.sources.tables import DataFolder


def kmeans_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the k-means job and return each valid row with the selected k, cluster and prediction."""
    source_path = DataFolder(spark, data_dir).exports_location
    detection = run_kmeans_detector(
        spark, source_path, new_work_folder(spark, "kmeans-results")
    )
    k = lit(detection.model.k).alias("k")
    return detection.flagged.select("line_id", LABEL, k, "cluster_id", "predicted")


def svm_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SVM job and return each test row with its margin and prediction."""
    source_path = DataFolder(spark, data_dir).exports_location
    detection = run_svm_detector(
        spark, source_path, new_work_folder(spark, "svm-results")
    )
    return detection.scored.select("line_id", LABEL, "margin", "predicted")


def full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run profiling, both detectors and the report, and return the two saved metrics tables."""
    output_dir = new_work_folder(spark, "study")
    run_study(spark, DataFolder(spark, data_dir).exports_location, output_dir)
    return load_metrics(spark, output_dir)
