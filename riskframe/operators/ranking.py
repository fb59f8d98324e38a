"""Exact ranks and running totals for tables or groups too large to sort in a single task.

A standard window processes each group in one task. This module splits large groups into value
ranges of similar size, aggregates each independently and adds the totals of the preceding ranges.
The number of ranges and tasks scales with the table, so per-task memory stays bounded.
"""

from __future__ import annotations

import bisect
import math
import sys
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    rand,
    spark_partition_id,
    when,
    xxhash64,
)

from riskframe.frames import cached, materialize_small, get_target_task_count
from riskframe.functions import sqltext
from riskframe.functions.metrics import alias_columns

RANGES_PER_TASK = 2
PROBES_PER_RANGE = 20

# Bounds on average sizes. A task holds each distinct value in two hash maps and a sort, at about
# 100 bytes in each, so 650,000 values fill their first 64 MB memory pages. Ranges are hash
# partitioned, so many ranges per task are needed to keep the largest task that near the average.
MAX_ROWS_PER_RANGE = 50_000
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 400_000

# Caps the sample collected to the driver. Beyond this, ranges grow in size rather than number.
MAX_PROBES = 1_000_000

# part_no = range_no * PARTS_PER_RANGE + salt, where the salt starts at 1 (0 for unsalted ranges).
PARTS_PER_RANGE = 1 << 32
WHOLE_GROUP = -1

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def running_totals(
    df: DataFrame,
    value_col: str,
    aggs: Mapping[str, Column],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Return one row per group and distinct value, with per-value, cumulative and group totals.

    For each aggregate ``x`` in ``aggs`` the result has ``x`` (the rows with this value), ``cum_x``
    (this and all preceding values in the group) and ``all_x`` (the whole group). ``place`` is the
    1-based dense rank. Aggregates must be additive, like counts and sums. ``value_col`` must not
    contain nulls, and rows with a null group key are dropped.

    One scan samples the range boundaries, and a second feeds the only large shuffle, which is
    reused for the offsets. Each frequent value gets its own range, salted across tasks, so neither
    frequent values nor large groups cause skew. Nothing is persisted.
    """
    partition_cols = [*by, "part_no"]
    sum_cols = [*aggs, "place"]
    direction = desc if descending else asc
    # A filter on an aggregate is not pushed below the shuffle, so both branches reuse the exchange.
    is_split = (F.max("part_no") >= 0).alias("is_cut")
    value_totals = (
        with_range_partitions(df, value_col, by)
        .groupBy(*partition_cols, value_col)
        .agg(*alias_columns(aggs), lit(1).cast("bigint").alias("place"), is_split)
    )

    window = Window.partitionBy(*partition_cols).orderBy(direction(value_col))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_totals = value_totals.select(
        "*",
        *(
            F.sum(name).over(cumulative_window).alias(f"within_{name}")
            for name in sum_cols
        ),
        *(
            F.sum(name).over(_unbounded_window(window)).alias(f"part_{name}")
            for name in aggs
        ),
    )

    def range_total_if_salted(column: str, name: str) -> Column:
        return expr(f"if(is_spread, range_{name}, {column})")

    def cumulative_total(name: str) -> Column:
        return range_total_if_salted(f"within_{name}", name) + expr(
            f"coalesce(before_{name}, 0)"
        )

    # The window output already has the partitioning and ordering that a sort-merge join needs.
    offsets = _range_offsets(
        value_totals.filter("is_cut"), list(aggs), by, direction("range_no")
    )
    return (
        local_totals.join(offsets.hint("merge"), partition_cols, "left")
        .filter(f"part_no % {PARTS_PER_RANGE} = 0 OR is_spread")
        .select(
            *by,
            value_col,
            *(range_total_if_salted(name, name).alias(name) for name in aggs),
            *(cumulative_total(name).alias(f"cum_{name}") for name in aggs),
            *(
                coalesce(f"group_{name}", f"part_{name}").alias(f"all_{name}")
                for name in aggs
            ),
            cumulative_total("place").alias("place"),
        )
    )


def bucketize(
    df: DataFrame, value_col: str, boundaries: Sequence[float], range_no: str
) -> DataFrame:
    """Add a bucket index by binary search: the number of distinct boundaries <= each value."""
    inner_splits = sorted(
        {bound + 0.0 for bound in boundaries if math.isfinite(bound)}
    ) or [0.0]
    splits = [-math.inf, *inner_splits, math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=range_no, handleInvalid="keep"
    )
    # Make the column non-nullable, or a join on it would add a null check that repeats the search.
    non_null_bucket = coalesce(col(range_no).cast("int"), lit(-1))
    return bucketizer.transform(df).withColumn(range_no, non_null_bucket)


def exact_quantiles(
    df: DataFrame, value_col: str, parts: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct values at ranks ceil(j * n / parts), for 0 < j < parts.

    Requires a small number of groups. Only values near a quantile are ranked.
    """
    quantile_idx = expr(f"least({parts} * cum_n DIV all_n, {parts - 1})")
    prev_quantile_idx = expr(f"{parts} * (cum_n - n) DIV all_n")
    with cached(_quantile_candidates(df, value_col, parts, by)) as counts:
        totals = running_totals(counts, value_col, {"n": F.sum("count")}, by)
        return materialize_small(
            totals.filter(quantile_idx > prev_quantile_idx).select(*by, value_col)
        )


def exact_medians(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``median``, averaging the two middle values for an even count.

    Requires a small number of groups.
    """
    is_middle_value = "2 * cum_n >= all_n AND 2 * (cum_n - n) <= all_n"
    low, high = F.min(value_col), F.max(value_col)
    median = when(low == high, low).otherwise(low / 2 + high / 2).alias("median")
    with cached(_quantile_candidates(df, value_col, 2, by)) as counts:
        totals = running_totals(counts, value_col, {"n": F.sum("count")}, by)
        return materialize_small(
            totals.filter(is_middle_value).groupBy(*by).agg(median)
        )


def with_range_partitions(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Split large groups into bounded-size ranges and repartition by group and ``part_no``.

    Like Spark's range partitioner, this samples a fixed number of rows per range. The sample only
    affects partitioning, never the results.
    """
    for column in by:
        df = df.filter(col(column).isNotNull())
    # Adding zero normalises -0.0 to 0.0; a binary search would otherwise treat them as distinct.
    df = df.withColumn(value_col, col(value_col) + 0.0)
    group_hash = xxhash64(lit(0), *by)
    samples = _sample_rows(df.select(group_hash.alias("group"), value_col))
    group_sizes = Counter(row.group for row in samples)
    large_groups = {
        key for key, size in group_sizes.items() if size >= PROBES_PER_RANGE
    }
    values = np.sort(
        [row[value_col] for row in samples if row.group in large_groups]
    ).tolist()
    finite = list(filter(math.isfinite, values))
    skewed_values = [
        x for x, count in Counter(finite).items() if count >= PROBES_PER_RANGE
    ]
    skew_bounds = {
        x: math.nextafter(x, math.inf) for x in skewed_values if x < sys.float_info.max
    }
    boundaries = sorted(
        {
            *finite[PROBES_PER_RANGE::PROBES_PER_RANGE],
            *skew_bounds,
            *skew_bounds.values(),
        }
    )

    range_no = when(group_hash.isin(large_groups), col("range_no")).otherwise(
        WHOLE_GROUP
    )
    is_salted = col("range_no").isin(
        [bisect.bisect(boundaries, x) for x in skew_bounds]
    )
    # Multiplying prevents constant folding of the salt, which would hide the partitioning.
    salt = is_salted.cast("int") * (spark_partition_id() + 1)
    return (
        bucketize(df, value_col, boundaries, "range_no")
        .withColumn("range_no", range_no)
        .withColumn("part_no", col("range_no") * PARTS_PER_RANGE + salt)
        .repartition(_estimate_num_partitions(df.sparkSession, samples), *by, "part_no")
    )


def _sample_rows(df: DataFrame) -> list[Row]:
    """Collect the rows with the smallest random keys (``draw``) in one scan, sorted by key.

    The sample is large enough to fully use the cluster and to keep a large table's ranges small.
    """
    spark = df.sparkSession
    min_samples = PROBES_PER_RANGE * RANGES_PER_TASK * get_target_task_count(spark)
    cores = spark.sparkContext.defaultParallelism
    # Each task prefilters its rows with a sampling threshold that shrinks as it reads more of them.
    rows_read = monotonically_increasing_id() % (1 << 33)
    keyed = df.coalesce(cores).withColumns({"draw": rand(0), "rows_read": rows_read})
    in_base_sample = col("draw") < PROBES_PER_RANGE / MAX_ROWS_PER_RANGE
    candidates = keyed.filter(
        in_base_sample | (col("draw") * col("rows_read") < 2 * min_samples / cores)
    )
    bottom_k = (
        candidates.drop("rows_read").orderBy("draw").limit(max(min_samples, MAX_PROBES))
    )
    indexed = bottom_k.withColumn("probe_no", monotonically_increasing_id())
    return indexed.filter(in_base_sample | (col("probe_no") < min_samples)).collect()


def _estimate_num_partitions(spark: SparkSession, probes: Sequence[Row]) -> int:
    """Choose a partition count, estimating the table's row count from the sample's random keys.

    By default, Spark would never exceed the session's shuffle partitions, and would coalesce them
    by compressed size, which is a small fraction of the memory needed for ranking.
    """
    n_rows = len(probes) / probes[-1].draw if probes else 0
    target_parallelism = min(
        get_target_task_count(spark), math.ceil(n_rows / MIN_ROWS_PER_TASK)
    )
    # Spark would not treat a single partition as hash partitioned by ``part_no``.
    return max(2, target_parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def _range_offsets(
    value_totals: DataFrame, sum_cols: Sequence[str], by: Sequence[str], order: Column
) -> DataFrame:
    """Return the range, preceding and group totals per range, keyed by its lowest ``part_no``."""
    is_salted = F.min("part_no") % PARTS_PER_RANGE > 0
    ranges = value_totals.groupBy(
        *by, expr(f"part_no DIV {PARTS_PER_RANGE} AS range_no")
    ).agg(
        F.min("part_no").alias("part_no"),
        is_salted.alias("is_spread"),
        when(is_salted, 1).otherwise(F.count("*")).alias("range_place"),
        *(F.sum(name).alias(f"range_{name}") for name in sum_cols),
    )
    # This window processes only one row per range, regardless of group size.
    window = Window.partitionBy(*by).orderBy(order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return ranges.select(
        "*",
        *(
            F.sum(f"range_{name}").over(preceding).alias(f"before_{name}")
            for name in (*sum_cols, "place")
        ),
        *(
            F.sum(f"range_{name}")
            .over(_unbounded_window(window))
            .alias(f"group_{name}")
            for name in sum_cols
        ),
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _quantile_candidates(
    df: DataFrame, value_col: str, parts: int, by: Sequence[str]
) -> DataFrame:
    """Reduce the input to a small table of value counts with the same quantiles.

    A sketch, widened by its error margin, gives an interval around each quantile. Values outside
    the intervals are clamped to the preceding upper bound, so they aggregate before the shuffle.
    """
    tolerance = 2 / SKETCH_ACCURACY
    percentiles = np.clip(
        np.arange(1, parts)[:, None] / parts + [-tolerance, tolerance], 0, 1
    ).ravel()
    bounds_agg = percentile_approx(
        value_col, expr(sqltext.number_array(percentiles)), SKETCH_ACCURACY
    )
    keyed = df.withColumn("table_no", lit(0))
    group_cols = ["table_no", *by]
    grouped = keyed.coalesce(get_target_task_count(df.sparkSession)).groupBy(
        *group_cols
    )
    x, bounds = col(value_col), col("ends")
    clamped = (
        when(x >= bounds[i], least(x, bounds[i + 1]))
        for i in range(0, len(percentiles), 2)
    )
    return (
        keyed.join(
            broadcast(materialize_small(grouped.agg(bounds_agg.alias("ends")))),
            group_cols,
        )
        .groupBy(*by, greatest(lit(-math.inf), *clamped).alias(value_col))
        .count()
    )
