"""Streaming sources that read existing and newly arriving files at a location.

If ``files_per_batch`` is not set, each micro-batch processes all new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from riskframe.sources import folders


def stream_parquet(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files with an explicit schema."""
    return (
        _reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_as_glob_pattern(spark, location))
    )


def stream_text(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files, including subdirectories. Lines are split on LF only."""
    reader = _reader(spark, files_per_batch)
    return reader.text(
        _as_glob_pattern(spark, location), lineSep="\n", recursiveFileLookup=True
    )


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.options(**options)


def _as_glob_pattern(spark: SparkSession, location: str) -> str:
    """Convert a single-file path to a glob, as file streams accept only directories and globs."""
    if not folders.is_file(spark, location):
        return location
    parent, slash, name = location.rpartition("/")
    return f"{parent}{slash}{{{name}}}"
