"""Profiling job: compute summary statistics for a set of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, try_divide, when

from riskframe.functions.lookups import text_at
from riskframe.functions.metrics import alias_columns
from riskframe.operators.parsing import PAYMENT_EXPORT, ExportLayout
from riskframe.operators.profile import summarise_table
from riskframe.plans.ingest import IngestedExports, ingest_exports
from riskframe.sources.csv_files import read_csv_table, save_result

PROFILE_SCHEMA = "subject string, statistic string, stat_value double"

# Maps each statistic name in the profile to its column in the table summary.
COLUMN_STATISTICS = {
    "nulls": "n_null",
    "count": "n_values",
    "mean": "mean",
    "stddev": "stddev",
    "min": "min_value",
    "max": "max_value",
}


def run_exploration(
    spark: SparkSession,
    source: str,
    results: str,
    layout: ExportLayout = PAYMENT_EXPORT,
) -> DataFrame:
    """Profile the well-formed lines at ``source``; malformed lines are quarantined and counted."""
    save_profile(
        ingest_exports(spark, source, f"{results}/profile_lines", layout), results
    )
    return read_csv_table(spark, f"{results}/profile", PROFILE_SCHEMA)


def save_profile(exports: IngestedExports, results: str) -> None:
    """Save the profile of ingested exports as ``profile`` in the results directory."""
    profile_df = build_profile(exports.well_formed(), exports.layout)
    save_result(profile_df, results, "profile", "subject", "statistic")


def build_profile(df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Build a long-format profile where ``subject`` is 'table', a class or a column header."""
    label = col(layout.label)
    n_rows = col("count")
    class_counts = df.groupBy(label).count()
    n_fraud = F.sum(when(label == 1, n_rows).otherwise(0))
    table_stats = class_counts.agg(
        lit("table").alias("subject"),
        coalesce(F.sum(n_rows), lit(0)).alias("rows"),
        lit(len(layout.columns)).alias("columns"),
        try_divide(100 * n_fraud, F.sum(n_rows)).alias("fraud_pct"),
    )
    class_stats = class_counts.select(
        concat(lit("class="), coalesce(label.cast("string"), lit("null"))).alias(
            "subject"
        ),
        n_rows.alias("rows"),
    )
    column_stats = summarise_table(df, layout.columns).select(
        text_at(layout.headers, "column_no").alias("subject"),
        *alias_columns(
            {name: col(column) for name, column in COLUMN_STATISTICS.items()}
        ),
    )
    return (
        _to_long_format(table_stats)
        .union(_to_long_format(class_stats))
        .union(_to_long_format(column_stats))
    )


def _to_long_format(wide_df: DataFrame) -> DataFrame:
    long_df = wide_df.unpivot("subject", None, "statistic", "stat_value")
    return long_df.withColumn("stat_value", col("stat_value").cast("double"))
