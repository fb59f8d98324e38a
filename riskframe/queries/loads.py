"""Queries that backfill the incremental tables from historical payments.

Given a ``state`` directory, a query resumes from its last run and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.incremental import LabelTable, IncrementalScaler, ScoreTable
from riskframe.sources.folders import new_work_folder
from riskframe.sources.loads import LoadLog
from riskframe.sources.tables import DataFolder

DAYS_PER_LOAD = 14


def incremental_scaler(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Return scaler statistics as of each date, updated without rereading earlier payments."""
    state = state or new_work_folder(spark, "running-scaler")
    scaler = IncrementalScaler(spark, f"{state}/moments")
    load_log = LoadLog(spark, f"{state}/loads")
    load_log.catch_up(
        DataFolder(spark, data_dir).payments(), scaler.add_load, DAYS_PER_LOAD
    )
    return scaler.history()


def incremental_scoring(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Upsert new and redelivered payments in batches and return each payment's current score."""
    data = DataFolder(spark, data_dir)
    state = state or new_work_folder(spark, "score-table")
    scores = ScoreTable(spark, state, data.svm())
    load_log = LoadLog(spark, f"{state}/loads")
    load_log.catch_up(
        data.payments(), lambda batch_df, _: scores.add_load(batch_df), DAYS_PER_LOAD
    )
    scores.table.compact()
    return scores.table.read()


def label_merge(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Merge late-arriving updates into the label table and return each payment's current label."""
    data = DataFolder(spark, data_dir)
    state = state or new_work_folder(spark, "label-table")
    labels = LabelTable(spark, state)
    payment_log = LoadLog(spark, f"{state}/loads")
    update_log = LoadLog(spark, f"{state}/update_loads")
    payment_log.catch_up(
        data.payments(), lambda batch_df, _: labels.add_payments(batch_df)
    )
    update_log.catch_up(
        data.label_updates(), lambda batch_df, _: labels.apply_updates(batch_df)
    )
    labels.table.compact()
    return labels.labels()
