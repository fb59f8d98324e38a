"""Split a Parquet backlog into incremental loads without copying it, and process each load once."""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add
from pyspark.sql.types import StructType

from riskframe.frames import collect_small, create_small_dataframe
from riskframe.functions.buckets import period_start
from riskframe.sources import folders
from riskframe.sources.stored import BatchTable

# Limit on file listings collected to the driver, where Spark also keeps its own file index.
MAX_LISTED_FILES = 5_000_000

PLAN_SCHEMA = "start date, end date, file_path string"


class Load(NamedTuple):
    """A set of input files, optionally filtered to ``start <= received_at < end``."""

    start: datetime.date | None
    end: datetime.date | None
    files: Sequence[str]

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read this load's rows, scanning only its own files."""
        df = spark.read.schema(schema).parquet(*map(folders.as_location, self.files))
        if self.start is None:
            return df
        return df.filter(
            (col("received_at") >= self.start) & (col("received_at") < self.end)
        )


def file_periods(payments_df: DataFrame, days: int) -> DataFrame:
    """Return the period bounds and file path for each row of a batch or streaming file source.

    Only the ``received_at`` column is read.
    """
    start = period_start("received_at", days)
    end = date_add(start, days)
    return payments_df.select(
        start.alias("start"), end.alias("end"), "_metadata.file_path"
    )


def plan_loads(periods_df: DataFrame) -> list[Load]:
    """Group the output of ``file_periods`` into one load per period, oldest first."""
    rows = sorted(collect_small(periods_df.distinct(), MAX_LISTED_FILES))
    by_period = itertools.groupby(rows, lambda row: row[:2])
    return [
        Load(*period, [row.file_path for row in file_rows])
        for period, file_rows in by_period
    ]


class LoadLog:
    """Tracks which files of a table have been loaded. Source files must be immutable.

    A run's load plan is persisted before its first load is processed. An interrupted load is
    therefore retried with the same rows and the same id, even if more files have arrived since.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._plans = BatchTable(spark, f"{folder}/plans", PLAN_SCHEMA)

    def catch_up(
        self,
        source_df: DataFrame,
        process_load: Callable[[DataFrame, str], None],
        days: int | None = None,
    ) -> None:
        """Call ``process_load`` with the DataFrame and id of each pending load.

        New input files of ``source_df`` form a single load, or one per period of ``days`` days.
        """
        known_paths = set()
        if n_plans := self._plans.n_batches():
            self._finish(
                n_plans - 1,
                plan_loads(self._plans.read_latest()),
                source_df.schema,
                process_load,
            )
            planned_rows = collect_small(
                self._plans.read().select("file_path"), MAX_LISTED_FILES
            )
            known_paths = {urlsplit(row.file_path).path for row in planned_rows}
        new_files = [
            file
            for file in source_df.inputFiles()
            if urlsplit(file).path not in known_paths
        ]
        if not new_files:
            return
        loads = [Load(None, None, new_files)]
        if days:
            loads = plan_loads(
                file_periods(loads[0].read(self._spark, source_df.schema), days)
            )
        plan = [(load.start, load.end, file) for load in loads for file in load.files]
        self._plans.write(
            create_small_dataframe(self._spark, plan, PLAN_SCHEMA).coalesce(1)
        )
        self._finish(n_plans, loads, source_df.schema, process_load)

    def _finish(
        self,
        plan_no: int,
        loads: Iterable[Load],
        schema: StructType,
        process_load: Callable[[DataFrame, str], None],
    ) -> None:
        for load_no, load in enumerate(loads):
            load_id = f"{plan_no}-{load_no}"
            commit_marker = f"{self._folder}/finished/{load_id}"
            if not folders.is_file(self._spark, commit_marker):
                process_load(load.read(self._spark, schema), load_id)
                folders.write_text_file(self._spark, commit_marker, "")
