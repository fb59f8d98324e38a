"""Helpers for tuning parallelism and moving small, size-checked tables to and from the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 100_000
MAX_BROADCAST_ROWS = 1_000_000
TASKS_PER_CORE = 4


def collect_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> list[Row]:
    """Collect a DataFrame to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {df.columns}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow so that Spark knows its exact size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct.names), struct
    )


def materialize_small(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame so that later actions do not rescan its source."""
    return create_small_dataframe(df.sparkSession, collect_small(df), df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``max_rows`` rows.

    The input should be narrow and, because this triggers a count, cached or materialized. A larger
    DataFrame is returned unchanged and falls back to a shuffle join.
    """
    return df.hint("broadcast") if df.count() <= max_rows else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all, then raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def get_target_task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, independent of the data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism, shuffle_partitions
    )


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_counts = df.groupBy(spark_partition_id()).count()
    return partition_counts.agg(F.max("count")).first()[0] or 0


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores, but only if it has too few partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df
