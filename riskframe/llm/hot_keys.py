"""Salted joins for skewed keys, such as the key of a heavily duplicated text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    isnull,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from riskframe.frames import (
    collect_small,
    create_small_dataframe,
    get_target_task_count,
)


class HotKeys:
    """The values of a join ``key`` whose row count exceeds the average number of rows per task.

    ``sizes`` must have one row per value, with its row count ``n``. There are always fewer hot keys
    than tasks, so the amount collected and broadcast does not grow with the data.
    """

    def __init__(self, sizes: DataFrame, key: str) -> None:
        spark = sizes.sparkSession
        n_tasks = get_target_task_count(spark)
        rows_per_task = (sizes.agg(F.sum("n")).first()[0] or 0) // n_tasks + 1
        n_buckets = ceil(col("n") / rows_per_task).alias("n_parts")
        hot_keys = sizes.filter(col("n") > rows_per_task).select(key, n_buckets)
        self._key = key
        self._hot = broadcast(
            create_small_dataframe(
                spark, collect_small(hot_keys, n_tasks), hot_keys.schema
            )
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Run an inner or left join, salting each hot key in ``df`` into task-sized buckets.

        Matching ``lookup`` rows are replicated to every bucket. The salt hashes a row's content and
        partition id, so duplicates from different partitions are spread out too and task retries
        are deterministic.
        """
        row_hash = xxhash64(*df.columns, spark_partition_id())
        salt = when(isnull("n_parts"), 0).otherwise(pmod(row_hash, col("n_parts")))
        all_salts = expr("explode(sequence(0L, coalesce(n_parts, 1) - 1))")
        salted = self._with_part(df, salt)
        replicated = self._with_part(lookup, all_salts)
        return salted.join(replicated, [self._key, *also_on, "part"], how).drop("part")

    def _with_part(self, df: DataFrame, salt: Column) -> DataFrame:
        return df.join(self._hot, self._key, "left").select(
            *df.columns, salt.alias("part")
        )
