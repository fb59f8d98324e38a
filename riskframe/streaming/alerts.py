"""Raise alerts on incoming payments and evaluate them against later label updates.

Duplicates and matching label updates can arrive arbitrarily late, so no watermark could safely
evict rows from a state store. Processed rows are kept in tables partitioned by day instead, and
each micro-batch reads only the time range relevant to its rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    lit,
    make_dt_interval,
)
from pyspark.sql.streaming import DataStreamWriter

from riskframe.frames import cached, collect_small, run_concurrently
from riskframe.functions.buckets import period_start
from riskframe.models import ClusterModel, LinearModel
from riskframe.operators import clusters
from riskframe.operators.features import assemble_vector, filter_labelled_rows
from riskframe.operators.svm import svm_score
from riskframe.schema import DELIVERY_KEY, IDENTIFIERS, LABEL, PAYMENTS_SCHEMA
from riskframe.sources import folders
from riskframe.sources.stored import BatchTable, DailyTable
from riskframe.streaming import days
from riskframe.streaming.job import StreamJob

DELIVERY_SCHEMA = "txn_id bigint, received_at timestamp_ntz"


class SvmAlerts(StreamJob):
    """Raises one alert per delivery flagged by the SVM, deduplicated across all batches."""

    ALERTS_SCHEMA = (
        f"{DELIVERY_SCHEMA}, merchant_id bigint, amount double, margin double"
    )
    QUARANTINE_SCHEMA = f"{PAYMENTS_SCHEMA}, n_bad int, first_bad string"

    def __init__(self, spark: SparkSession, folder: str, model: LinearModel) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._alerts = DailyTable(spark, f"{folder}/alerts", self.ALERTS_SCHEMA)
        self._quarantine = BatchTable(
            spark, f"{folder}/quarantine", self.QUARANTINE_SCHEMA
        )

    def writer(self, payments: DataFrame) -> DataStreamWriter:
        flagged_or_invalid = svm_score(payments, self._model).filter(
            "predicted IS DISTINCT FROM 0"
        )
        return flagged_or_invalid.drop("predicted").writeStream.foreachBatch(
            self._store
        )

    def alerts(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._alerts.read().drop("day", "second", "batch_no")

    def quarantine(self) -> DataFrame:
        """Return the deliveries that could not be scored, with their first invalid feature."""
        return self._quarantine.read()

    def _store(self, batch_df: DataFrame, batch_no: int) -> None:
        flagged = batch_df.filter("margin IS NOT NULL")
        alerts = days.with_time_columns(
            flagged.select(*IDENTIFIERS, "amount", "margin"), "received_at"
        )
        invalid_df = assemble_vector(
            batch_df.filter("margin IS NULL"), self._model.features
        )
        with cached(batch_df):
            span = days.get_time_span(alerts)
            days.store_first_seen(self._alerts, alerts, DELIVERY_KEY, span, batch_no)
            self._quarantine.write(invalid_df.drop("margin", "features"), batch_no)


class AlertOutcomes(StreamJob):
    """Joins SVM alerts to the label updates reported within ``max_days`` after each alert.

    Takes a payment stream and a label update stream. Either side may arrive first or late.
    """

    MATCHES_SCHEMA = (
        f"{DELIVERY_SCHEMA}, update_id bigint, confirmed boolean, delay_s bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, model: LinearModel, max_days: int = 14
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._max_days = max_days
        self._alerts = DailyTable(spark, f"{folder}/alerts", DELIVERY_SCHEMA)
        self._verdicts = DailyTable(
            spark, f"{folder}/verdicts", days.LABEL_EVENTS_SCHEMA
        )
        self._matches = BatchTable(spark, f"{folder}/matches", self.MATCHES_SCHEMA)

    def writer(self, payments: DataFrame, updates: DataFrame) -> DataStreamWriter:
        flagged = svm_score(payments, self._model).filter("predicted = 1")
        alerts = days.with_time_columns(flagged.select(*DELIVERY_KEY), "received_at")
        labels = days.prepare_label_events(updates.filter("reported_at IS NOT NULL"))
        events = alerts.unionByName(labels, allowMissingColumns=True)
        return events.writeStream.foreachBatch(self._store)

    def matches(self) -> DataFrame:
        """Return one row per matched alert and label update, with ``confirmed`` and ``delay_s``."""
        return self._matches.read()

    def _store(self, events: DataFrame, batch_no: int) -> None:
        alerts = events.filter("update_id IS NULL")
        labels = events.filter("update_id IS NOT NULL")
        with cached(events):
            span = days.get_time_span(events)
            store = partial(days.store_first_seen, span=span, batch_no=batch_no)
            run_concurrently(
                self.spark,
                partial(store, self._alerts, alerts, DELIVERY_KEY),
                partial(store, self._verdicts, labels, ["update_id"]),
            )

        # Each pair is emitted exactly once, in the batch where its second side arrives.
        new_alert_matches = self._match(
            self._alerts.read(span.days, since=batch_no),
            self._verdicts.read(days.shift_days(span.days, range(self._max_days + 1))),
        )
        old_alert_matches = self._match(
            self._alerts.read(
                days.shift_days(span.days, range(-self._max_days, 1)), before=batch_no
            ),
            self._verdicts.read(span.days, since=batch_no),
        )
        self._matches.write(new_alert_matches.union(old_alert_matches), batch_no)

    def _match(self, alerts: DataFrame, labels: DataFrame) -> DataFrame:
        """Join on payment and time bucket to limit skew from payments with many alerts and labels."""
        period_days = self._max_days + 1
        period = period_start("day", period_days)
        delay = col("reported_at") - col("received_at")
        max_delay_days = lit(self._max_days)
        return (
            alerts.withColumn("period", explode(array(period, period + period_days)))
            .join(labels.withColumn("period", period), ["txn_id", "period"])
            .filter(
                delay.between(make_dt_interval(), make_dt_interval(days=max_delay_days))
            )
            .select(
                *DELIVERY_KEY,
                "update_id",
                (col(LABEL) == 1).alias("confirmed"),
                delay.cast("bigint").alias("delay_s"),
            )
        )


class ClusterFlags(StreamJob):
    """Flags incoming payments assigned to a historically high-risk cluster."""

    RISKY_SCHEMA = "cluster_id int, history_rate_pct double"
    FLAGS_SCHEMA = "txn_id bigint, cluster_id int, history_rate_pct double"

    def __init__(self, spark: SparkSession, folder: str, model: ClusterModel) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._risky_path = f"{folder}/high_risk_clusters"
        self._flags_path = f"{folder}/flags"

    def learn(self, history: DataFrame) -> None:
        """Compute and save the high-risk clusters only once, so restarts apply the same rule."""
        if folders.is_write_complete(self.spark, self._risky_path):
            return
        assigned = clusters.kmeans_assign(
            filter_labelled_rows(history, self._model.features), self._model
        )
        high_risk_df = clusters.high_risk_clusters(
            clusters.cluster_class_pivot(assigned)
        )
        rates = high_risk_df.select(
            "cluster_id", col("fraud_rate_pct").alias("history_rate_pct")
        )
        folders.replace_table(rates, self._risky_path)

    def writer(self, payments: DataFrame) -> DataStreamWriter:
        high_risk_df = self.spark.read.schema(self.RISKY_SCHEMA).parquet(
            self._risky_path
        )
        rate_by_cluster = dict(collect_small(high_risk_df, len(self._model.centres)))
        rates = [
            rate_by_cluster.get(cluster_id)
            for cluster_id in range(len(self._model.centres))
        ]
        rate = get(lit(rates).cast("array<double>"), "cluster_id")
        # Use explode to drop rows with a null rate. A filter would be pushed down below the
        # cluster assignment, which would then be recomputed for the output.
        assigned = clusters.kmeans_assign(payments, self._model).select(
            "txn_id", "cluster_id"
        )
        flags = assigned.withColumn(
            "history_rate_pct", explode(array_compact(array(rate)))
        )
        return flags.writeStream.format("parquet").option("path", self._flags_path)

    def flags(self) -> DataFrame:
        """Return all rows flagged so far, each with its cluster's historical fraud rate."""
        return self.spark.read.schema(self.FLAGS_SCHEMA).parquet(self._flags_path)
