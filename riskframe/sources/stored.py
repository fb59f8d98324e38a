"""Crash-safe Parquet tables for incremental loads."""

from __future__ import annotations

import bisect
import datetime
import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit

from riskframe.frames import create_small_dataframe
from riskframe.sources import folders

# Number of same-tier parts in a day partition that are compacted into one.
COMPACTION_FACTOR = 8


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per batch, numbered consecutively from 0.

    Readers see only committed batches. Rewriting a batch number overwrites that batch, so replays
    after a restart are idempotent. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: str
    partition_by: Sequence[str] = ()

    def n_batches(self) -> int:
        """Count committed batches, using binary search to avoid a full directory listing."""

        def is_missing(batch_no: int) -> bool:
            return not folders.is_write_complete(self.spark, self._folder(batch_no))

        bound = 1
        while not is_missing(bound - 1):
            bound *= 2
        return bisect.bisect_left(range(bound), True, lo=bound // 2, key=is_missing)

    def write(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append the next batch, or overwrite the latest one on replay."""
        next_no = self.n_batches()
        if batch_no not in (None, next_no, next_no - 1):
            raise ValueError(
                f"{self.path} has {next_no} batches and cannot take batch {batch_no}"
            )
        folder = self._folder(next_no if batch_no is None else batch_no)
        folders.replace_table(df, folder, partition_by=self.partition_by)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._read(range(self.n_batches()))

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch, for tables where each batch is a full snapshot."""
        return self._read(range(self.n_batches())[-1:])

    def _read(self, batch_nos: range) -> DataFrame:
        return _read_folders(self, map(self._folder, batch_nos)).drop("batch_no")

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/batch_no={batch_no}"


class Part(NamedTuple):
    """A subpartition of a day covering batches ``first`` to ``last``, compacted ``tier`` times."""

    last: int
    first: int
    tier: int

    def __str__(self) -> str:
        return "_".join(map(str, self))


@dataclass(frozen=True)
class DailyTable:
    """A streaming sink table partitioned by ``day`` and ``part``, with tiered compaction.

    Each batch adds one part to every day it touches. A replay overwrites only those parts, so
    writes are idempotent. Every eighth part of a tier is compacted with the previous seven, which
    it supersedes. Reading a day with thousands of batches thus scans at most a few dozen parts.
    """

    spark: SparkSession
    path: str
    data_columns: str

    @property
    def columns(self) -> str:
        """The storage schema, including metadata and partition columns."""
        return f"{self.data_columns}, second bigint, batch_no bigint, day date, part string"

    def write(
        self,
        df: DataFrame,
        batch_no: int,
        days_to_compact: Iterable[datetime.date] = (),
    ) -> None:
        """Write a batch and compact the given days. Requires ``second`` and ``day`` columns."""
        base_part = Part(batch_no, batch_no, 0)
        map_args = []
        compacted_paths = []
        for day, parts in self._parts(days_to_compact, before=batch_no).items():
            target = base_part
            while (
                len(tier_parts := [part for part in parts if part.tier == target.tier])
                >= COMPACTION_FACTOR - 1
            ):
                target = Part(
                    batch_no, min(part.first for part in tier_parts), target.tier + 1
                )
                compacted_paths += (self._folder(day, part) for part in tier_parts)
            map_args += lit(day), lit(str(target))
        part_by_day = create_map(*map_args).cast("map<string, string>")
        part_name = coalesce(
            part_by_day[col("day").cast("string")], lit(str(base_part))
        )
        existing_df = _read_folders(self, compacted_paths).drop("part")
        batch_df = df.withColumn("batch_no", lit(batch_no)).select(existing_df.columns)
        output_df = (
            batch_df.union(existing_df).hint("rebalance", "day")
            if compacted_paths
            else batch_df
        )
        writer = output_df.withColumn("part", part_name).write.partitionBy(
            "day", "part"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(
        self,
        days: Iterable[datetime.date] | None = None,
        since: int = 0,
        before: float = math.inf,
    ) -> DataFrame:
        """Read the given days and batch range, or the whole table by default."""
        paths = (
            self._folder(day, part)
            for day, parts in self._parts(days, before).items()
            for part in parts
            if part.last >= since
        )
        return _read_folders(self, paths).filter(col("batch_no") >= since).drop("part")

    def _parts(
        self, days: Iterable[datetime.date] | None, before: float
    ) -> dict[str, list[Part]]:
        """Map each day to the non-overlapping parts covering batches earlier than ``before``."""
        day_glob = "*" if days is None else "{" + ",".join(map(str, set(days))) + "}"
        partitions = (
            re.search(r"day=([^/]+)/part=(\d+)_(\d+)_(\d+)$", path).groups()
            for path in folders.glob_paths(
                self.spark, f"{self.path}/day={day_glob}/part=*"
            )
        )
        active_parts: dict[str, list[Part]] = {}
        for day, part in sorted(
            ((day, Part(*map(int, fields))) for day, *fields in partitions),
            reverse=True,
        ):
            newer_parts = active_parts.setdefault(day, [])
            if part.last < (newer_parts[-1].first if newer_parts else before):
                newer_parts.append(part)
        return active_parts

    def _folder(self, day: str, part: Part) -> str:
        return f"{self.path}/day={day}/part={part}"


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    ``merge`` must reduce its input to one row per key and be commutative, associative and
    idempotent. Upserts are stored alongside the latest snapshot and merged with it at read time.
    They are compacted into a new snapshot every ``compact_after`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
    ) -> None:
        self._path = path
        self._snapshots = BatchTable(spark, f"{path}/snapshots", columns)
        self._merge = merge
        self._compact_after = compact_after

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing ones. Missing columns are treated as null."""
        pending = self._pending()
        pending.write(df)
        if pending.n_batches() >= self._compact_after:
            self.compact()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        pending = self._pending()
        snapshot = self._snapshots.read_latest()
        if not pending.n_batches():
            return snapshot
        return self._merge(snapshot.unionByName(pending.read()))

    def compact(self) -> None:
        """Merge pending upserts into a new snapshot that can be read without a shuffle."""
        if self._pending().n_batches():
            self._snapshots.write(self.read())

    def _pending(self) -> BatchTable:
        """Return the table of upserts written since the latest snapshot."""
        path = f"{self._path}/upserts/for_snapshot_{self._snapshots.n_batches()}"
        return replace(self._snapshots, path=path)


def _read_folders(table: BatchTable | DailyTable, paths: Iterable[str]) -> DataFrame:
    paths = list(paths)
    if not paths:
        return create_small_dataframe(table.spark, [], table.columns)
    return (
        table.spark.read.schema(table.columns)
        .option("basePath", table.path)
        .parquet(*paths)
    )
