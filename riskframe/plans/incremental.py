"""Incrementally maintained tables for feature scaling, scores and labels.

Each load reads only its own rows and the stored state, never historical payments. Loads are
idempotent, so an interrupted job recovers by replaying the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, xxhash64

from riskframe.frames import broadcast_if_small, cached, collect_small
from riskframe.functions.moments import pooled_moments
from riskframe.models import LinearModel, Scaler
from riskframe.operators.features import filter_complete_rows
from riskframe.operators.labels import LABEL_UPDATE_TYPE, latest_valid_label
from riskframe.operators.profile import summarise_columns
from riskframe.operators.svm import svm_score
from riskframe.schema import FEATURES, LABEL, LABEL_UPDATES_SCHEMA
from riskframe.sources.stored import BatchTable, KeyedTable


class IncrementalScaler:
    """Tracks each feature's cumulative mean and standard deviation over complete payments by date.

    The state table stores non-cumulative moments, with one row per load, date and feature.
    """

    STATE_SCHEMA = (
        "load_id string, load_date date, feature string, "
        "n_values bigint, mean double, stddev double"
    )

    def __init__(
        self, spark: SparkSession, path: str, features: Sequence[str] = FEATURES
    ) -> None:
        self._states = BatchTable(spark, path, self.STATE_SCHEMA)
        self._features = tuple(features)

    def add_load(self, payments: DataFrame, load_id: str | None = None) -> None:
        """Merge a load's statistics into the state, adding to other loads for the same dates.

        Replayed loads are deduplicated by ``load_id`` or, if it is omitted, by a per-date checksum
        of the rows.
        """
        complete_df = filter_complete_rows(payments, self._features).withColumn(
            "load_date", col("received_at").cast("date")
        )
        stats = summarise_columns(complete_df, self._features, by=["load_date"])
        if load_id is None:
            checksum = (
                F.sum(xxhash64("*").cast("decimal(38)")).cast("string").alias("load_id")
            )
            stats = stats.join(
                complete_df.groupBy("load_date").agg(checksum), "load_date"
            )
        else:
            stats = stats.withColumn("load_id", lit(load_id))
        state = self._states.read_latest()
        stats = stats.withColumnRenamed("column_name", "feature").select(state.columns)
        self._states.write(
            state.union(stats).dropDuplicates(["load_id", "load_date", "feature"])
        )

    def history(self) -> DataFrame:
        """Return the cumulative ``n_rows``, ``mean`` and ``deviation`` per date and feature."""
        running_moments = pooled_moments(
            Window.partitionBy("feature").orderBy("load_date")
        )
        history_df = self._states.read_latest().select(
            "load_date",
            "feature",
            running_moments.n_values.alias("n_rows"),
            running_moments.mean.alias("mean"),
            running_moments.stddev.alias("deviation"),
        )
        return history_df.dropDuplicates(["load_date", "feature"])

    def current(self) -> Scaler:
        """Return the scaler as of the latest date, for use in training or feature scaling."""
        latest = max_by(struct("n_rows", "mean", "deviation"), "load_date")
        stats_by_feature = dict(
            collect_small(self.history().groupBy("feature").agg(latest))
        )
        moments = [
            stats_by_feature.get(feature, (0, 0.0, 0.0)) for feature in self._features
        ]
        n_rows, means, stddevs = np.array(moments).T
        return Scaler(self._features, int(n_rows[0]), means, stddevs)


class ScoreTable:
    """Stores the score of each payment's latest delivery. Loads may arrive out of order."""

    SCHEMA = (
        "txn_id bigint, first_received_at timestamp_ntz, last_received_at timestamp_ntz, "
        "margin double, predicted int"
    )

    def __init__(self, spark: SparkSession, path: str, model: LinearModel) -> None:
        self.table = KeyedTable(spark, path, self.SCHEMA, self._latest_per_payment)
        self._model = model

    def add_load(self, payments: DataFrame) -> None:
        """Score a load and upsert it. An older delivery never overwrites a newer one."""
        scores = svm_score(payments, self._model).select(
            "txn_id",
            col("received_at").alias("first_received_at"),
            col("received_at").alias("last_received_at"),
            "margin",
            "predicted",
        )
        self.table.upsert(scores)

    @staticmethod
    def _latest_per_payment(scores: DataFrame) -> DataFrame:
        return scores.groupBy("txn_id").agg(
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            max_by("margin", "last_received_at").alias("margin"),
            max_by("predicted", "last_received_at").alias("predicted"),
        )


class LabelTable:
    """Stores each payment's original label and overriding update, regardless of arrival order."""

    SCHEMA = f"txn_id bigint, received_at timestamp_ntz, original_label int, verdict {LABEL_UPDATE_TYPE}"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, f"{path}/labels", self.SCHEMA, self._latest_per_payment
        )
        self._waiting = BatchTable(
            spark, f"{path}/unmatched_updates", LABEL_UPDATES_SCHEMA
        )

    def add_payments(self, payments: DataFrame) -> None:
        """Upsert the payments' original labels and retry any unmatched label updates."""
        original_label = col(LABEL).alias("original_label")
        self.table.upsert(payments.select("txn_id", "received_at", original_label))
        if self._waiting.n_batches():
            self.apply_updates(self.unmatched_updates())

    def apply_updates(self, updates: DataFrame) -> None:
        """Merge label updates. Those with no matching payment are stored and retried next time.

        If the update keys are small enough to broadcast, stored labels are scanned, not shuffled.
        """
        pending = updates.unionByName(self.unmatched_updates()).dropDuplicates(
            ["update_id"]
        )
        latest_updates = pending.groupBy("txn_id").agg(
            latest_valid_label().alias("verdict")
        )
        with cached(latest_updates):
            update_keys = broadcast_if_small(latest_updates.select("txn_id"))
            matched_keys = (
                self.table.read()
                .select("txn_id")
                .join(update_keys, "txn_id", "left_semi")
            )
            with cached(matched_keys):
                self.table.upsert(
                    latest_updates.join(matched_keys, "txn_id", "left_semi")
                )
                unmatched_keys = pending.select("update_id", "txn_id").join(
                    matched_keys, "txn_id", "left_anti"
                )
                self._waiting.write(
                    pending.join(unmatched_keys, "update_id", "left_semi")
                )

    def labels(self) -> DataFrame:
        """Return each payment's current label, its source ``update_id`` and a ``changed`` flag."""
        current_label = coalesce(f"verdict.{LABEL}", "original_label")
        return self.table.read().select(
            "txn_id",
            "original_label",
            current_label.alias(LABEL),
            "verdict.update_id",
            (~current_label.eqNullSafe(col("original_label"))).alias("changed"),
        )

    def unmatched_updates(self) -> DataFrame:
        """Return the label updates that have no matching payment yet."""
        return self._waiting.read_latest()

    @staticmethod
    def _latest_per_payment(df: DataFrame) -> DataFrame:
        return df.groupBy("txn_id").agg(
            F.max("received_at").alias("received_at"),
            max_by("original_label", "received_at").alias("original_label"),
            F.max("verdict").alias("verdict"),
        )
