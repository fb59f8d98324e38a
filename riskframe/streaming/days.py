"""Date partitioning and deduplication helpers for the streaming jobs' state tables."""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_diff

from riskframe.frames import collect_small
from riskframe.functions.validity import is_labelled
from riskframe.schema import LABEL
from riskframe.sources.stored import DailyTable

LABEL_EVENTS_SCHEMA = (
    f"update_id bigint, txn_id bigint, reported_at timestamp_ntz, {LABEL} int"
)
LABEL_EVENT_COLUMNS = ("update_id", "txn_id", "reported_at", LABEL)

# Partition date for rows with a null timestamp.
NULL_DATE_SENTINEL = datetime.date(1970, 1, 1)


class TimeSpan(NamedTuple):
    """The distinct days in a batch, and its minimum and maximum ``second``."""

    days: list[datetime.date]
    first: int
    last: int


def with_time_columns(rows: DataFrame, timestamp_col: str) -> DataFrame:
    """Add a ``day`` partition column and an epoch ``second`` column for Parquet data skipping."""
    day = coalesce(col(timestamp_col).cast("date"), lit(NULL_DATE_SENTINEL))
    second = timestamp_diff(
        "SECOND", lit(NULL_DATE_SENTINEL).cast("timestamp_ntz"), col(timestamp_col)
    )
    return rows.withColumns({"day": day, "second": second})


def prepare_label_events(updates: DataFrame) -> DataFrame:
    """Filter to updates labelled 0 or 1 and add time columns derived from ``reported_at``."""
    return with_time_columns(
        updates.filter(is_labelled()).select(*LABEL_EVENT_COLUMNS), "reported_at"
    )


def get_time_span(rows: DataFrame) -> TimeSpan:
    """Return the time span covered by the ``day`` and ``second`` columns."""
    daily_bounds = collect_small(
        rows.groupBy("day").agg(F.min("second"), F.max("second"))
    )
    seconds = [
        second for _, *bounds in daily_bounds for second in bounds if second is not None
    ] or [0]
    return TimeSpan(sorted(row.day for row in daily_bounds), min(seconds), max(seconds))


def shift_days(days: Iterable[datetime.date], offsets: range) -> set[datetime.date]:
    """Return the distinct dates obtained by shifting each day by each offset."""
    return {day + datetime.timedelta(offset) for day in days for offset in offsets}


def store_first_seen(
    table: DailyTable,
    rows: DataFrame,
    key: Sequence[str],
    span: TimeSpan,
    batch_no: int,
) -> None:
    """Deduplicate rows by key and write those not already stored by an earlier batch.

    Duplicates share a timestamp, so the lookup is limited to the batch's ``span``.
    """
    existing_df = table.read(span.days, before=batch_no)
    overlap_df = existing_df.filter(col("second").between(span.first, span.last))
    new_df = rows.dropDuplicates(list(key)).join(overlap_df, list(key), "left_anti")
    table.write(new_df, batch_no, span.days)
