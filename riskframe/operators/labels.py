"""Correct payment labels using late-arriving label updates from disputes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    lag,
    struct,
    when,
)

from riskframe.functions.metrics import OUTCOMES, alias_columns, outcome_totals
from riskframe.functions.validity import is_labelled
from riskframe.operators.evaluation import add_detection_rates
from riskframe.schema import LABEL

LABEL_UPDATE_TYPE = (
    f"struct<reported_at: timestamp_ntz, update_id: bigint, {LABEL}: int>"
)


def deduplicate_payments(payments: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``received_at`` and ``columns`` from the latest record for each ``txn_id``."""
    latest_cols = (
        expr(f"max_by({column}, received_at) AS {column}") for column in columns
    )
    return payments.groupBy("txn_id").agg(
        F.max("received_at").alias("received_at"), *latest_cols
    )


def latest_valid_label() -> Column:
    """Return an aggregate that selects the latest update labelled 0 or 1, or null if there is none.

    A null ``reported_at`` sorts as the oldest, and ties go to the highest ``update_id``.
    """
    return F.max(when(is_labelled(), struct("reported_at", "update_id", LABEL)))


def apply_label_updates(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite each payment's label with its latest valid update, if it has one."""
    latest_labels = updates.groupBy("txn_id").agg(
        latest_valid_label()[LABEL].alias("verdict")
    )
    joined = payments.join(latest_labels, "txn_id", "left")
    return joined.withColumn(LABEL, coalesce("verdict", LABEL)).drop("verdict")


def restated_metrics(scored: DataFrame, updates: DataFrame) -> DataFrame:
    """Restate a detector's metrics over all payments using the labels as of the end of each date.

    Payments are deduplicated to their latest record and excluded if that record has no prediction.
    The result has one row per date on which an included payment received a valid label update.

    Counts are computed incrementally rather than recomputed per date. Each update produces deltas
    that move one payment between confusion matrix cells, and these are summed cumulatively by date.
    """
    payments = deduplicate_payments(scored, ["predicted", LABEL]).filter(
        "predicted IS NOT NULL"
    )
    txn_window = Window.partitionBy("txn_id").orderBy("as_of_date")
    daily_labels = (
        updates.filter(is_labelled() & col("reported_at").isNotNull())
        .groupBy("txn_id", col("reported_at").cast("date").alias("as_of_date"))
        .agg(latest_valid_label()[LABEL].alias("verdict"))
        .withColumn("overruled", lag("verdict").over(txn_window))
    )
    # Count each payment's original label once, under a null date that sorts before all others.
    deltas = payments.join(daily_labels, "txn_id", "left").selectExpr(
        "predicted",
        f"""stack(3,
            date(NULL), if(overruled IS NULL, {LABEL}, NULL), 1,
            as_of_date, if(verdict IS NULL, NULL, coalesce(overruled, {LABEL})), -1,
            as_of_date, verdict, 1
        ) AS (as_of_date, label, step)""",
    )
    daily_deltas = (
        deltas.selectExpr(
            "*", "if(label = 0, step, 0) AS normal", "if(label = 1, step, 0) AS fraud"
        )
        .groupBy("as_of_date")
        .agg(*alias_columns(outcome_totals(col("predicted") == 1)))
    )
    cumulative_window = Window.orderBy(asc_nulls_first("as_of_date"))
    counts = daily_deltas.withColumns(
        {outcome: F.sum(outcome).over(cumulative_window) for outcome in OUTCOMES}
    )
    return add_detection_rates(counts.filter("as_of_date IS NOT NULL"))
