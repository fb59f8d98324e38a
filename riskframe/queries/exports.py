"""Queries that read, validate and write CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import parsing
from riskframe.operators.svm import svm_score
from riskframe.plans.exploration import run_exploration
from riskframe.plans.ingest import ingest_exports
from riskframe.schema import IDENTIFIERS, LABEL
from riskframe.sources import csv_files
from riskframe.sources.exports import read_exports
from riskframe.sources.folders import new_work_folder
from riskframe.sources.tables import DataFolder

SCORED_EXPORT_SCHEMA = (
    "txn_id bigint, merchant_id bigint, received_at timestamp_ntz, is_fraud int, margin double, "
    "predicted int"
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports into a typed table and return it, quarantining malformed lines."""
    source_path = DataFolder(spark, data_dir).exports_location
    return ingest_exports(
        spark, source_path, new_work_folder(spark, "ingest")
    ).well_formed()


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's lines by parse status, to show why lines are rejected."""
    return parsing.count_parse_statuses(_lines(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's schema to identify files that would break a detector."""
    return parsing.infer_schemas(_lines(spark, data_dir))


def data_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exports: shape, class counts, fraud rate, statistics and missing values."""
    source_path = DataFolder(spark, data_dir).exports_location
    return run_exploration(spark, source_path, new_work_folder(spark, "exploration"))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all payments with the active SVM, write them to CSV and read the output back."""
    data = DataFolder(spark, data_dir)
    output_dir = new_work_folder(spark, "scores")
    scored_df = svm_score(data.payments(), data.svm())
    csv_files.csv_sink(
        scored_df.select(*IDENTIFIERS, LABEL, "margin", "predicted"), output_dir
    )
    return csv_files.read_csv_table(spark, output_dir, SCORED_EXPORT_SCHEMA)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_exports(spark, DataFolder(spark, data_dir).exports_location)
