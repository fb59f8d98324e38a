"""Queries that profile the payments before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import spread
from riskframe.operators import distributions, profile
from riskframe.operators.features import filter_complete_rows, filter_labelled_rows
from riskframe.schema import FEATURES, LABEL
from riskframe.sources.tables import DataFolder


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the payments table."""
    return profile.table_shape(DataFolder(spark, data_dir).payments())


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by label, including null and unknown labels."""
    return profile.class_distribution(DataFolder(spark, data_dir).payments())


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count per class and the overall fraud rate."""
    return profile.class_balance(DataFolder(spark, data_dir).payments())


def class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments labelled as fraud, for inspection."""
    return profile.class_filter(DataFolder(spark, data_dir).payments())


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each feature and the label."""
    return profile.describe_columns(
        DataFolder(spark, data_dir).payments(), [*FEATURES, LABEL]
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and the counts of null, NaN and infinite values per column."""
    return profile.null_counts(DataFolder(spark, data_dir).payments())


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to detect keys and constants among candidate features."""
    return profile.distinct_counts(DataFolder(spark, data_dir).payments())


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how well each one separates fraud from normal payments on its own."""
    return distributions.class_separation(
        spread(DataFolder(spark, data_dir).payments())
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature and label correlations to find redundant and informative features."""
    payments_df = filter_labelled_rows(DataFolder(spark, data_dir).payments())
    return distributions.feature_correlations(payments_df, [*FEATURES, LABEL])


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-bin histogram of each feature per class."""
    return distributions.feature_histograms(DataFolder(spark, data_dir).payments())


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median, quartiles and tail quantiles per class.

    These describe the distribution better than the mean alone.
    """
    return distributions.feature_quantiles(
        spread(DataFolder(spark, data_dir).payments())
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly feature drift (PSI) against the first week, to indicate when to refit."""
    drift_features = [feature for feature in FEATURES if feature != "time_s"]
    payments_df = filter_complete_rows(DataFolder(spark, data_dir).payments())
    return distributions.feature_drift(payments_df, drift_features)
