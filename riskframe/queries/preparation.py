"""Queries that preprocess the payments for a detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import create_small_dataframe
from riskframe.operators import features
from riskframe.plans.vector_table import write_vector_table
from riskframe.schema import LABEL
from riskframe.sources.folders import new_work_folder
from riskframe.sources.tables import DataFolder


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature columns: all columns except the identifiers and the label."""
    return features.select_features(_read_raw_payments(spark, data_dir))


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature vectors for valid payments, quarantine the rest and return both sets."""
    payments_df = _read_raw_payments(spark, data_dir)
    stored_df = write_vector_table(payments_df, new_work_folder(spark, "vectors"))
    return stored_df.select("txn_id", LABEL, "n_bad", "first_bad", "features")


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each feature over the complete payments."""
    scaler = features.fit_scaler(
        features.filter_complete_rows(DataFolder(spark, data_dir).payments())
    )
    feature_stats = zip(scaler.features, scaler.means, scaler.deviations)
    rows = [
        (feature, feature_index, scaler.n_rows, mean if scaler.n_rows else None, stddev)
        for feature_index, (feature, mean, stddev) in enumerate(feature_stats)
    ]
    schema = (
        "feature string, feature_no int, n_rows bigint, mean double, deviation double"
    )
    return create_small_dataframe(spark, rows, schema)


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of complete payments to unit standard deviation without centring."""
    payments_df = features.filter_complete_rows(DataFolder(spark, data_dir).payments())
    scaled_df = features.apply_scaler(payments_df, features.fit_scaler(payments_df))
    return scaled_df.drop("merchant_id", "received_at")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment to train or test using a deterministic, roughly 80/20 split."""
    split_df = features.assign_splits(DataFolder(spark, data_dir).payments(), "txn_id")
    return split_df.select("txn_id", LABEL, "bucket_no", "side")


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's class distribution to check that fraud is represented proportionally."""
    payments_df = features.filter_labelled_rows(DataFolder(spark, data_dir).payments())
    return features.split_distribution(features.assign_splits(payments_df, "txn_id"))


def feature_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct payments with identical features; flag label conflicts and split leakage."""
    payments_df = features.filter_labelled_rows(DataFolder(spark, data_dir).payments())
    duplicates_df = features.find_duplicate_features(
        features.assign_splits(payments_df, "txn_id"), "txn_id"
    )
    return duplicates_df.withColumnsRenamed(
        {"first_key": "first_txn_id", "last_key": "last_txn_id"}
    )


def _read_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payments with the stored Parquet schema so new columns and type changes are detected."""
    return spark.read.parquet(DataFolder(spark, data_dir).location("card_txns"))
