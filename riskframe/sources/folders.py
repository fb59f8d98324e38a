"""File system helpers for any storage Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import itertools
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
GLOB_CHARS_PATTERN = r"[*?{}\[\]\\]"

# Files that Spark and Hadoop write alongside table data: markers, checksums and uncommitted output.
METADATA_FILE_PATTERNS = ("_*", ".*.crc", ".spark-staging-*")

# Force a full table overwrite and a success marker, regardless of the session configuration.
FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without the setting is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/riskframe/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary working directory and delete it when the ``with`` block exits."""
    scratch_dir = new_work_folder(spark, purpose)
    file_system, path = _resolve(spark, scratch_dir)
    file_system.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


@contextmanager
def stored_meanwhile(df: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame as temporary Parquet files for the duration of a ``with`` block."""
    with scratch_folder(df.sparkSession, "stage") as staging_dir:
        df.write.parquet(f"{staging_dir}/rows")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{staging_dir}/rows")


def create_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table with a success marker, failing if the path already exists."""
    df.write.options(**FULL_OVERWRITE_OPTIONS).parquet(path)


def replace_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Overwrite a table and write a success marker on completion.

    Raises ``FileExistsError`` if the path holds anything other than a table of this format and
    partitioning, so a mistyped path does not delete unrelated files.
    """
    file_system, hadoop_path = _resolve(df.sparkSession, path)

    def count_matches(*patterns: str) -> int:
        return len(
            file_system.globStatus(hadoop_path.suffix(f"/{{{','.join(patterns)}}}"))
            or ()
        )

    table_patterns = [
        f"part-*.{file_format}*",
        *METADATA_FILE_PATTERNS,
        *(f"{name}=*" for name in partition_by),
    ]
    if file_system.isFile(hadoop_path) or count_matches(
        *table_patterns
    ) < count_matches("*"):
        raise FileExistsError(
            f"{path} holds something other than an earlier {file_format} table"
        )
    df.write.save(
        path,
        file_format,
        "overwrite",
        list(partition_by) or None,
        **FULL_OVERWRITE_OPTIONS,
        **options,
    )


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table's last write completed, based on its success marker."""
    return is_file(spark, f"{table_path}/{SUCCESS_MARKER}")


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = _resolve(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def root_depth(spark: SparkSession, location: str) -> int:
    """How many levels down lies the folder that holds all of a file, folder or glob pattern."""
    file_system, path = _resolve(spark, location)
    parts = file_system.makeQualified(path).toUri().getPath().strip("/").split("/")
    literal_parts = list(
        itertools.takewhile(
            lambda part: part and not re.search(GLOB_CHARS_PATTERN, part), parts
        )
    )
    return len(literal_parts) - file_system.isFile(path)


def as_location(uri: str) -> str:
    """Decode a ``_metadata.file_path`` URI and escape glob characters to match only that file."""
    return re.sub(GLOB_CHARS_PATTERN, r"\\\g<0>", unquote(uri))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = _resolve(spark, location)
    if not file_system.isFile(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    file_system, path = _resolve(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
