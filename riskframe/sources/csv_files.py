"""CSV I/O for external tools and for the five detector result sets that the report consumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from riskframe.sources import folders

# The schema of each result set, as expected by report consumers.
RESULT_SCHEMAS = {
    "fraud_cluster_analysis": (
        "prediction int, normal bigint, fraud bigint, total bigint, fraud_rate_pct double"
    ),
    "kmeans_confusion_matrix": "Class int, predicted_fraud int, count bigint",
    "kmeans_metrics": "metric string, value double",
    "svm_confusion_matrix": "Class int, prediction double, count bigint",
    "svm_metrics": "metric string, value double",
}

# By default, Spark's CSV writer trims whitespace and truncates timestamps to milliseconds.
LOSSLESS_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def csv_scan(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read well-formed CSV files with headers, inferring the types unless ``schema`` is given.

    A malformed row or mismatched header fails the read. Use ``plans.ingest`` for dirty exports.
    """
    read_options = {"header": True, "mode": "FAILFAST", "enforceSchema": False}
    return spark.read.csv(
        path, schema=schema, inferSchema=schema is None, **read_options
    )


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files with headers, one per task, overwriting any earlier export."""
    folders.replace_table(df, path, "csv", **LOSSLESS_OPTIONS)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by ``csv_sink``, failing on an incomplete write or schema mismatch."""
    if not folders.is_write_complete(spark, path):
        raise FileNotFoundError(f"{path} is missing or was not written to its end")
    # Only string columns can contain line breaks, and multiLine makes files non-splittable.
    has_strings = any(
        field.dataType == StringType() for field in StructType.fromDDL(schema)
    )
    reader = spark.read.schema(schema).options(
        **LOSSLESS_OPTIONS, multiLine=has_strings
    )
    # Unquoted empty fields are always null; a custom nullValue preserves quoted empty strings.
    return reader.csv(path, mode="FAILFAST", enforceSchema=False, nullValue="\0")


def save_result(summary: DataFrame, results: str, name: str, *order) -> None:
    """Save a small summary as a single CSV file, sorted by ``order`` if given."""
    coalesced_df = summary.coalesce(1)
    csv_sink(
        coalesced_df.sortWithinPartitions(*order) if order else coalesced_df,
        f"{results}/{name}",
    )


def read_result_set(
    spark: SparkSession, results: str, name: str, per_run: bool = False
) -> DataFrame:
    """Read one of the five result sets from ``save_result`` output or a plain ``<name>.csv`` file.

    With ``per_run``, expect a leading ``run_id`` column.
    """
    schema = ("run_id bigint, " if per_run else "") + RESULT_SCHEMAS[name]
    path = f"{results}/{name}"
    if folders.is_file(spark, f"{path}.csv") and not folders.glob_paths(spark, path):
        return csv_scan(spark, f"{path}.csv", schema)
    return read_csv_table(spark, path, schema)
