"""Combine per-group means and standard deviations without rescanning the source rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, greatest, lit, sqrt, try_divide

from riskframe.functions.metrics import safe_divide


class Moments(NamedTuple):
    """Count, mean and sample standard deviation (0 for fewer than two values)."""

    n_values: Column
    mean: Column
    stddev: Column


def pooled_moments(window: WindowSpec) -> Moments:
    """Pool the ``n_values``, ``mean`` and ``stddev`` of the groups in a window frame.

    Means are shifted by the first mean in the frame. This avoids precision loss from a large common
    offset and gives a constant feature a standard deviation of exactly 0.
    """
    count = col("n_values")
    origin = first("mean", ignorenulls=True).over(window)
    offset = col("mean") - origin
    group_sum_sq = (count - 1) * coalesce("stddev", lit(0.0)) ** 2 + count * offset**2
    n_values = F.sum(count).over(window)
    mean_offset = try_divide(F.sum(count * offset).over(window), n_values)
    sum_sq = greatest(
        F.sum(group_sum_sq).over(window) - n_values * mean_offset**2, lit(0.0)
    )
    return Moments(
        n_values, origin + mean_offset, sqrt(safe_divide(sum_sq, n_values - 1))
    )
