"""Compare feature distributions across classes and weeks, and compute feature correlations."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    ln,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    try_divide,
)

from riskframe.frames import (
    collect_small,
    get_max_partition_rows,
    create_small_dataframe,
    get_target_task_count,
)
from riskframe.functions.buckets import period_index
from riskframe.functions.lookups import number_at, text_at
from riskframe.functions.metrics import class_counts, alias_columns
from riskframe.functions.validity import is_finite, is_labelled
from riskframe.operators.curves import concordance, score_points
from riskframe.operators.profile import column_names, unpivot_columns, summarise_columns
from riskframe.operators.projection import scatter_matrix
from riskframe.operators.ranking import exact_quantiles
from riskframe.schema import FEATURES, LABEL, SECONDS_PER_WEEK

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# Pseudocount added to every drift histogram bin to avoid log(0) for empty bins.
SMOOTHING = 0.5

# A map task buffers all its output (about 60 bytes per value) above 200 shuffle partitions.
MAX_VALUES_PER_TASK = 4_000_000


def class_separation(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Rank features by univariate separation between the fraud and normal classes.

    ``auc`` is the fraction of (fraud, normal) pairs in which the fraud value is higher, and ``ks``
    is the Kolmogorov-Smirnov statistic. Both are computed exactly, without enumerating pairs.

    Large partitions are read in batches of features, so ``df`` should be columnar or cached.
    """
    values = _unpivot_finite_values_in_small_tasks(df, features, label)
    points = score_points(values, "value", label, by=["column_no"])
    n_normal = F.sum("normal")
    n_fraud = F.sum("fraud")
    # Cross-multiply and divide only once, so that rounding does not break ties between CDF gaps.
    cdf_gap = expr(
        "abs(double(cum_fraud) * all_normal - double(cum_normal) * all_fraud)"
    )
    feature_stats = points.groupBy("column_no").agg(
        n_normal.alias("n_normal"),
        n_fraud.alias("n_fraud"),
        try_divide(F.sum(expr("value * normal")), n_normal).alias("mean_normal"),
        try_divide(F.sum(expr("value * fraud")), n_fraud).alias("mean_fraud"),
        concordance().alias("auc"),
        try_divide(F.max(cdf_gap), n_normal.cast("double") * n_fraud).alias("ks"),
    )
    rank_window = Window.orderBy(desc_nulls_last("ks"), "column_no")
    return (
        column_names(df.sparkSession, features)
        .join(feature_stats, "column_no", "left")
        .fillna(0, ["n_normal", "n_fraud"])
        .withColumn("place", row_number().over(rank_window))
        .withColumnRenamed("column_name", "feature")
        .drop("column_no")
    )


def feature_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of all-finite columns; null if either is constant."""
    n_rows, _, scatter = scatter_matrix(df, columns)
    norms = np.sqrt(scatter.diagonal().clip(min=0))

    def pearson(a: int, b: int) -> float | None:
        if not norms[a] or not norms[b]:
            return None
        return float(np.clip(scatter[a, b] / norms[a] / norms[b], -1, 1))

    rows = [
        (columns[a], columns[b], n_rows, pearson(a, b))
        for a, b in itertools.combinations(range(len(columns)), 2)
    ]
    schema = "column_a string, column_b string, n_rows bigint, correlation double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def feature_histograms(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    bins: int = 32,
) -> DataFrame:
    """Count rows per class in equal-width bins over each feature's range, omitting empty bins."""
    min_values, spans = np.zeros((2, len(features)))
    summary = summarise_columns(df.filter(is_labelled(label)), features).filter(
        "n_values > 0"
    )
    for idx, min_value, max_value in collect_small(
        summary.select("column_no", "min_value", "max_value")
    ):
        min_values[idx], spans[idx] = min_value, max_value - min_value

    min_value = number_at(min_values, "column_no")
    span = number_at(spans, "column_no")
    raw_bin_no = floor(try_divide(bins * (col("value") - min_value), span))
    bin_no = least(coalesce(raw_bin_no, lit(0)), lit(bins - 1)).cast("int")
    counts = (
        _unpivot_finite_values(df, features, label)
        .groupBy("column_no", bin_no.alias("bin_no"))
        .agg(*alias_columns(class_counts(label)))
    )
    return counts.select(
        text_at(features, "column_no").alias("feature"),
        "bin_no",
        (min_value + col("bin_no") * span / bins).alias("bin_start"),
        (span / bins).alias("bin_width"),
        "normal",
        "fraud",
    )


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    pcts: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles of each feature per class, without interpolation."""
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in pcts], QUANTILE_ACCURACY
    )
    # Coalesce to reduce the number of quantile sketches to merge per feature.
    coalesced_df = df.coalesce(get_target_task_count(df.sparkSession))
    return (
        _unpivot_finite_values(coalesced_df, features, label)
        .groupBy("column_no", label)
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select("*", posexplode("quantiles").alias("pct_no", "quantile_value"))
        .select(
            text_at(features, "column_no").alias("feature"),
            label,
            number_at(pcts, "pct_no").cast("int").alias("pct"),
            "n_values",
            "quantile_value",
        )
    )


def feature_drift(
    df: DataFrame,
    features: Sequence[str],
    event_seconds: str = "time_s",
    bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and week against the first week.

    Bin edges are the first week's exact quantiles. All feature values must be finite.
    """
    weekly = df.withColumn("week_no", period_index(event_seconds, SECONDS_PER_WEEK))
    first_week = weekly.agg(F.min("week_no")).first()[0] or 0
    # The second filter is redundant, but lets predicate pushdown skip later row groups.
    baseline = weekly.filter(col("week_no") == first_week).filter(
        col(event_seconds) <= (first_week + 1.0) * SECONDS_PER_WEEK
    )
    edges = [[] for _ in features]
    quantiles = exact_quantiles(
        unpivot_columns(baseline, features), "value", bins, by=["column_no"]
    )
    for column_no, edge in sorted(collect_small(quantiles)):
        edges[column_no].append(edge)

    bin_window = Window.partitionBy("column_no", "bin_no").orderBy("week_no")
    actual = col("share")
    expected = col("expected")
    return (
        _weekly_bin_shares(unpivot_columns(weekly, features, keep=["week_no"]), edges)
        .withColumn("expected", first("share").over(bin_window))
        .filter(col("week_no") > first_week)
        .groupBy(text_at(features, "column_no").alias("feature"), "week_no", "n_rows")
        .agg(F.sum((actual - expected) * ln(actual / expected)).alias("psi"))
    )


def _unpivot_finite_values(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    values = unpivot_columns(df.filter(is_labelled(label)), features, keep=[label])
    return values.filter(is_finite(col("value")))


def _unpivot_finite_values_in_small_tasks(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Run ``_unpivot_finite_values`` in feature batches to split large partitions across tasks.

    Each task reads only its own columns and the label. Splitting by row would require a shuffle.
    """
    max_partition_rows = get_max_partition_rows(df.filter(is_labelled(label)))
    if max_partition_rows * len(features) <= MAX_VALUES_PER_TASK:
        return _unpivot_finite_values(df, features, label)
    batch_size = max(1, MAX_VALUES_PER_TASK // max_partition_rows)

    def unpivot_batch(offset: int) -> DataFrame:
        values = _unpivot_finite_values(
            df, features[offset : offset + batch_size], label
        )
        return values.withColumn("column_no", col("column_no") + offset)

    return reduce(
        DataFrame.union, map(unpivot_batch, range(0, len(features), batch_size))
    )


def _weekly_bin_shares(
    values: DataFrame, edges: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute smoothed weekly proportions for every bin from the cumulative count at each edge."""
    cumulative_counts = [
        count_if(col("value") <= number_at(nth_edges, "column_no"))
        for nth_edges in itertools.zip_longest(*edges, fillvalue=math.inf)
    ]
    counts = values.groupBy("column_no", "week_no").agg(
        count("*").alias("n_rows"),
        array(lit(0), *cumulative_counts, count("*")).alias("up_to"),
    )
    n_edges = number_at(map(len, edges), "column_no").cast("int")
    bin_count = expr("up_to[bin_no + 1] - up_to[bin_no]")
    return counts.withColumn("bin_no", explode(sequence(lit(0), n_edges))).withColumn(
        "share", (bin_count + SMOOTHING) / (col("n_rows") + SMOOTHING * (n_edges + 1))
    )
