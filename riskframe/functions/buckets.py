"""Assign rows to buckets by key hash or event time."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    date_sub,
    datediff,
    floor,
    lit,
    md5,
    pmod,
    substring,
)

from riskframe.defaults import SEED
from riskframe.functions import sqltext

FIRST_MONDAY = datetime.date(1970, 1, 5)


def hash_bucket(key: str | Sequence[str], n_buckets: int, seed: int = SEED) -> Column:
    """Return a zero-based bucket id from the seed and key, reproducible on any engine.

    The id is the first 32 bits of the MD5 of ``<seed>:<key>``, modulo ``n_buckets``. Unlike random
    assignment, it does not depend on row order, partitioning or other rows.
    """
    key_cols = [key] if isinstance(key, str) else key
    key_strings = [col(sqltext.name(column)).cast("string") for column in key_cols]
    digest = md5(concat_ws(":", lit(str(seed)), *key_strings))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )


def period_index(seconds_col: str, period_seconds: int) -> Column:
    """Return the index of the tumbling window of ``period_seconds`` containing the event time."""
    return floor(col(seconds_col) / period_seconds)


def period_start(timestamp_col: str, days: int = 7) -> Column:
    """Return the start date of the ``days``-day calendar period. Whole weeks start on Monday."""
    date = col(timestamp_col).cast("date")
    return date_sub(date, pmod(datediff(date, lit(FIRST_MONDAY)), days))
