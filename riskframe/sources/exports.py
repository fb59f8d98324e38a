"""Read CSV payment exports as numbered lines: ``line_id, file_name, line_no, line_text``.

The source is either raw CSV files or, at a location ending in ``.parquet``, a table that already
has one row per line. Line 1 of every file is its header. Files are identified by their path
relative to the location, so identical names in different directories do not collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)

from riskframe.frames import broadcast_if_small, cached, spread
from riskframe.schema import LINES_SCHEMA
from riskframe.sources.folders import root_depth, stored_meanwhile
from riskframe.sources.streams import stream_parquet, stream_text


def read_exports(spark: SparkSession, location: str) -> DataFrame:
    """Read export lines from a file, directory or glob pattern. See ``numbered_lines``."""
    if _is_line_table(location):
        return spread(spark.read.schema(LINES_SCHEMA).parquet(location))
    return _with_file_metadata(
        spark.read.text(location, lineSep="\n", recursiveFileLookup=True), location
    )


def stream_exports(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from existing and newly arriving exports at a location."""
    if _is_line_table(location):
        return stream_parquet(spark, location, LINES_SCHEMA, files_per_batch)
    return _with_file_metadata(stream_text(spark, location, files_per_batch), location)


def read_first_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``file_name`` and header ``line_text`` of each export."""
    lines = read_exports(spark, location)
    if _is_line_table(location):
        return lines.filter("line_no = 1").select("file_name", "line_text")
    first_splits_df = lines.filter("split_start = 0").withColumn(
        "read_no", monotonically_increasing_id()
    )
    first_line = min_by("line_text", "read_no").alias("line_text")
    return (
        first_splits_df.groupBy("file_path", "root_depth")
        .agg(first_line)
        .select(_file_name(), "line_text")
    )


@contextmanager
def numbered_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield lines with a per-file line number and a hashed id, valid inside the ``with`` block.

    Large files are read as multiple splits. Lines are counted per split and the window runs over
    those counts only, so no task has to process a whole file. The lines are first staged in the
    shared directory with their read order, which keeps it stable across retries and replanned
    splits. Input that already has ``line_no`` is yielded unchanged.
    """
    if "line_no" in lines.columns:
        yield lines
        return
    split_key = ["file_path", "root_depth", "split_start"]
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offset = (last_line_no - F.max("read_no")).alias("shift")
    line_no = col("read_no") + col("shift")
    with (
        stored_meanwhile(
            lines.withColumn("read_no", monotonically_increasing_id())
        ) as staged_df,
        cached(staged_df.groupBy(*split_key).agg(offset, _file_name())) as offsets_df,
    ):
        yield staged_df.join(broadcast_if_small(offsets_df), split_key).select(
            xxhash64("file_name", line_no).alias("line_id"),
            "file_name",
            line_no.alias("line_no"),
            "line_text",
        )


def _is_line_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _with_file_metadata(text_df: DataFrame, location: str) -> DataFrame:
    return text_df.select(
        "_metadata.file_path",
        lit(root_depth(text_df.sparkSession, location)).alias("root_depth"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _file_name() -> Column:
    """Return the URL-decoded file path with the scheme, host and root directory removed."""
    root_pattern = format_string("^[^/]*(//[^/]*)?(/[^/]+){%d}/", "root_depth")
    relative_path = regexp_replace("file_path", root_pattern, "")
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name")
