"""Evaluate a detector's binary predictions, in column ``predicted``, against the labels.

Rows are aggregated once into the four confusion counts, from which every metric is derived.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from riskframe.functions import sqltext
from riskframe.functions.buckets import period_index
from riskframe.functions.metrics import (
    OUTCOMES,
    alias_columns,
    outcome_counts,
    outcome_totals,
    safe_divide,
)
from riskframe.schema import LABEL, SECONDS_PER_DAY

# Maps each metric column to its name in a saved metrics table, in output row order.
METRIC_NAMES = {
    "tp": "TP",
    "fp": "FP",
    "tn": "TN",
    "fn": "FN",
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1_Score",
    "auc_roc": "AUC_ROC",
    "auc_pr": "AUC_PR",
}


def confusion_matrix(
    scored: DataFrame,
    label: str = LABEL,
    by: Sequence[str] = (),
    amount: str | None = None,
) -> DataFrame:
    """Count rows per ``actual`` and ``predicted`` class.

    Adds ``total_amount`` if an ``amount`` column is given. Empty cells are omitted.
    """
    amount_aggregates = [F.sum(amount).alias("total_amount")] if amount else []
    grouped = scored.groupBy(*by, col(label).alias("actual"), "predicted")
    return grouped.agg(count("*").alias("n_rows"), *amount_aggregates)


def confusion_counts(
    scored: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per group, or over the whole table."""
    return scored.groupBy(*by).agg(
        *alias_columns(outcome_counts(col("predicted") == 1, label))
    )


def confusion_cells(counts: DataFrame) -> DataFrame:
    """Unpivot one row of confusion counts into a confusion matrix without rescanning the data."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)"
    return counts.selectExpr(stack_expr).filter("n_rows > 0")


def fill_missing_groups(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Return confusion counts for every row of ``groups``, filling missing groups with zeros."""
    return groups.join(counts, groups.columns, "left").fillna(0, list(OUTCOMES))


def add_detection_rates(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to confusion counts. A zero denominator gives 0."""
    precision = sqltext.ratio("tp", "tp + fp")
    recall = sqltext.ratio("tp", "tp + fn")
    f1 = sqltext.ratio(f"2 * {precision} * {recall}", f"{precision} + {recall}")
    return counts.selectExpr(
        "*", f"{precision} AS precision", f"{recall} AS recall", f"{f1} AS f1"
    )


def add_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` and the detection rates. Accuracy alone is misleading when fraud is rare."""
    accuracy = sqltext.ratio("tp + tn", "tp + fp + tn + fn")
    return add_detection_rates(counts.selectExpr("*", f"{accuracy} AS accuracy"))


def unpivot_metrics(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the available metric columns into ``metric`` and ``metric_value``."""
    aliases = {
        column: name
        for column, name in METRIC_NAMES.items()
        if column in metrics.columns
    }
    wide_df = metrics.selectExpr(
        *by, *(f"double({old}) AS {new}" for old, new in aliases.items())
    )
    return wide_df.unpivot(list(by), None, "metric", "metric_value")


def compare_rules(counts: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute each rule's confusion counts and rates from grouped ``normal``/``fraud`` counts."""
    outcomes = [
        struct(lit(name).alias("flag_rule"), *alias_columns(outcome_totals(flagged)))
        for name, flagged in rules.items()
    ]
    return add_detection_rates(
        counts.agg(array(*outcomes).alias("rules")).select(inline("rules"))
    )


def daily_metrics(
    scored: DataFrame,
    label: str = LABEL,
    by: Sequence[str] = (),
    trailing_days: int = 7,
) -> DataFrame:
    """Compute confusion counts, missed fraud amount and rolling precision and recall per event day.

    The rolling window spans calendar days, so days without rows still count towards its length.
    """
    flagged = col("predicted") == 1
    missed_amount = when(~flagged & (col(label) == 1), col("amount")).otherwise(0.0)
    daily = scored.groupBy(
        *by, period_index("time_s", SECONDS_PER_DAY).alias("day_no")
    ).agg(
        *alias_columns(outcome_counts(flagged, label)),
        F.sum(missed_amount).alias("missed_amount"),
    )
    rolling_window = (
        Window.partitionBy(*by).orderBy("day_no").rangeBetween(1 - trailing_days, 0)
    )
    tp, fp, _, fn = (F.sum(outcome).over(rolling_window) for outcome in OUTCOMES)
    return daily.withColumns(
        {
            f"precision_{trailing_days}d": safe_divide(tp, tp + fp),
            f"recall_{trailing_days}d": safe_divide(tp, tp + fn),
        }
    )
