"""Profile a table: shape, class distribution and per-column statistics.

Each operator scans its input once and shuffles only a small partial aggregate per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    posexplode,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from riskframe.frames import create_small_dataframe, get_target_task_count
from riskframe.functions import sqltext
from riskframe.functions.captions import class_name
from riskframe.functions.lookups import text_at
from riskframe.functions.metrics import percent
from riskframe.functions.validity import is_finite
from riskframe.schema import LABEL

FLOAT_TYPES = ("double", "float")

# Per-column statistics over all values (``value``) and finite values only (``finite``).
SUMMARY_AGGREGATES = {
    "n_rows": "count(*)",
    "n_null": "count_if(value IS NULL)",
    "n_nan": "count_if(isnan(value))",
    "n_infinite": "count_if(abs(value) = double('inf'))",
    "n_values": "count(finite)",
    "mean": "if(min(finite) = max(finite), min(finite), avg(finite))",
    "stddev": "if(min(finite) = max(finite), 0, 1) * stddev_samp(finite)",
    "min_value": "min(finite)",
    "max_value": "max(finite)",
}

# A theta sketch keeps the 2**14 smallest hashes: exact up to that cardinality, then ~0.8% error.
SKETCH_SIZE_LOG2 = 14


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the table's ``n_rows`` and ``n_columns``."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count the rows in each class, ordered by label."""
    return df.groupBy(label).agg(count("*").alias("n_rows")).orderBy(label)


def class_filter(df: DataFrame, label: str = LABEL, value: int = 1) -> DataFrame:
    """Filter to the rows of one class (fraud by default)."""
    return df.filter(col(label) == value)


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each class's row count and share, plus the overall fraud and normal percentages."""
    global_window = Window.partitionBy()
    fraud_rows = F.sum(when(col(label) == 1, col("n_rows"))).over(global_window)
    counts = (
        df.groupBy(label)
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "total_rows": F.sum("n_rows").over(global_window),
                "fraud_rows": fraud_rows,
            }
        )
    )
    fraud_pct = percent("fraud_rows", "total_rows")
    return counts.select(
        class_name(col(label)).alias("class_name"),
        "n_rows",
        percent("n_rows", "total_rows").alias("share_pct"),
        "total_rows",
        fraud_pct.alias("fraud_pct"),
        (100 - fraud_pct).alias("normal_pct"),
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_no`` (the index in ``columns``) and ``value``.

    In long format, one aggregate covers all columns, keeping the generated code small enough to
    compile. It runs in the scan stage, so the unpivoted rows are never materialised or shuffled.
    """
    pairs = posexplode(expr(sqltext.column_array(columns))).alias("column_no", "value")
    return df.select(*keep, pairs)


def column_names(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table from ``column_no`` to ``column_name``."""
    return create_small_dataframe(
        spark, enumerate(columns), "column_no int, column_name string"
    )


def summarise_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute null, NaN and infinity counts and finite-value statistics per group and column.

    ``stddev`` is the sample standard deviation, null for fewer than two values. A constant column
    has an exact mean and a standard deviation of exactly 0. Supports streaming DataFrames.
    """
    summary = (
        unpivot_columns(df, columns, keep=by)
        .withColumn("finite", when(is_finite(col("value")), col("value")))
        .groupBy(*by, "column_no")
        .agg(
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in SUMMARY_AGGREGATES.items()
            )
        )
    )
    return summary.withColumn("column_name", text_at(columns, "column_no"))


def summarise_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``summarise_columns`` ungrouped, returning one row per column even for empty input."""
    summary = summarise_columns(df, columns).drop("column_name")
    full_summary = column_names(df.sparkSession, columns).join(
        summary, "column_no", "left"
    )
    return full_summary.fillna(
        0, [name for name in SUMMARY_AGGREGATES if name.startswith("n_")]
    )


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample stddev, min and max of each column's finite values."""
    summary = summarise_table(df, columns or df.columns)
    return summary.select(
        "column_name", "n_values", "mean", "stddev", "min_value", "max_value"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the table's shape and the null, NaN and infinity counts of columns of any type."""
    numeric_exprs = [
        name if dtype in FLOAT_TYPES else f"if({name} IS NULL, NULL, 0D) AS {name}"
        for name, dtype in _quoted_types(df)
    ]
    return summarise_table(df.selectExpr(*numeric_exprs), df.columns).select(
        "column_name",
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        "n_null",
        "n_nan",
        "n_infinite",
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact count and approximate distinct count of each column's finite values.

    The estimate is unaffected by row order and duplicates.
    """
    hashes = ", ".join(
        f"if({_is_valid_sql(name, dtype)}, xxhash64({name}), NULL)"
        for name, dtype in _quoted_types(df)
    )
    estimate = theta_sketch_estimate(theta_sketch_agg("value", SKETCH_SIZE_LOG2))
    counts = (
        df.coalesce(get_target_task_count(df.sparkSession))
        .selectExpr(f"posexplode(array({hashes})) AS (column_no, value)")
        .groupBy("column_no")
        .agg(count("value").alias("n_values"), estimate.alias("n_distinct"))
    )
    names = column_names(df.sparkSession, df.columns)
    return names.join(counts, "column_no", "left").drop("column_no").fillna(0)


def _quoted_types(df: DataFrame) -> list[tuple[str, str]]:
    return [(sqltext.name(name), dtype) for name, dtype in df.dtypes]


def _is_valid_sql(name: str, dtype: str) -> str:
    return (
        f"abs({name}) < double('inf')"
        if dtype in FLOAT_TYPES
        else f"{name} IS NOT NULL"
    )
