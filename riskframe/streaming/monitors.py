"""Streaming payment aggregations that remain correct with arbitrarily late data.

No watermark is set, because it would drop late rows. State stays small without one: it holds one
row per cluster, hour, or date and feature, regardless of payment volume.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, row_number
from pyspark.sql.streaming import DataStreamWriter

from riskframe.functions.buckets import period_index
from riskframe.functions.metrics import class_counts, alias_columns
from riskframe.models import ClusterModel, LinearModel
from riskframe.operators import clusters
from riskframe.operators.evaluation import confusion_counts, add_detection_rates
from riskframe.operators.features import filter_complete_rows, filter_labelled_rows
from riskframe.operators.profile import summarise_columns
from riskframe.operators.svm import svm_score
from riskframe.schema import FEATURES, SECONDS_PER_HOUR
from riskframe.sources.stored import KeyedTable
from riskframe.streaming.job import StreamJob


class Monitor(StreamJob):
    """Aggregates the stream in Spark's state store and upserts the changed rows into a table."""

    KEY: tuple[str, ...]
    SCHEMA: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{self.SCHEMA}, as_of_batch bigint"
        self._table = KeyedTable(spark, f"{folder}/table", schema, self._newest_per_key)

    @abstractmethod
    def summarise(self, payments: DataFrame) -> DataFrame:
        """Aggregate streaming or batch payments into a summary matching ``SCHEMA``."""

    def writer(self, payments: DataFrame) -> DataStreamWriter:
        return (
            self.summarise(payments)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def read(self) -> DataFrame:
        """Read the stored summary of all payments processed so far."""
        return self._table.read().drop("as_of_batch")

    def _upsert(self, batch_df: DataFrame, batch_no: int) -> None:
        self._table.upsert(
            batch_df.withColumn("as_of_batch", lit(batch_no).cast("bigint"))
        )

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.KEY).orderBy(desc("as_of_batch"))
        )
        return df.withColumn("age", row_num).filter("age = 1").drop("age")


class ClusterRiskMonitor(Monitor):
    """Tracks fraud risk per cluster, counting unlabelled payments separately."""

    KEY = ("cluster_id",)
    SCHEMA = (
        "cluster_id int, normal bigint, fraud bigint, unlabelled bigint, fraud_rate_pct double, "
        "high_risk boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, model: ClusterModel) -> None:
        super().__init__(spark, folder)
        self._model = model

    def summarise(self, payments: DataFrame) -> DataFrame:
        complete = filter_complete_rows(payments, self._model.features)
        assigned = clusters.kmeans_assign(complete, self._model)
        class_aggs = class_counts()
        unlabelled = count("*") - class_aggs["normal"] - class_aggs["fraud"]
        counts = assigned.groupBy("cluster_id").agg(
            *alias_columns(class_aggs), unlabelled.alias("unlabelled")
        )
        return clusters.cluster_risk_table(counts).drop("total")


class HourlyConfusionMonitor(Monitor):
    """Tracks an SVM's confusion matrix and detection rates per hour of event time."""

    KEY = ("hour_no",)
    SCHEMA = (
        "hour_no bigint, tp bigint, fp bigint, tn bigint, fn bigint, precision double, "
        "recall double, f1 double"
    )

    def __init__(self, spark: SparkSession, folder: str, model: LinearModel) -> None:
        super().__init__(spark, folder)
        self._model = model

    def summarise(self, payments: DataFrame) -> DataFrame:
        scored = svm_score(
            filter_labelled_rows(payments, self._model.features), self._model
        )
        hourly = scored.withColumn("hour_no", period_index("time_s", SECONDS_PER_HOUR))
        return add_detection_rates(confusion_counts(hourly, by=["hour_no"]))


class FeatureProfileMonitor(Monitor):
    """Tracks missing value counts and summary statistics per feature and load date."""

    KEY = ("load_date", "feature")
    SCHEMA = (
        "load_date date, feature string, n_rows bigint, n_null bigint, n_not_finite bigint, "
        "mean double, stddev double, min_value double, max_value double"
    )

    def summarise(self, payments: DataFrame) -> DataFrame:
        with_load_date = payments.withColumn(
            "load_date", col("received_at").cast("date")
        )
        return summarise_columns(with_load_date, FEATURES, by=["load_date"]).selectExpr(
            "load_date",
            "column_name AS feature",
            "n_rows",
            "n_null",
            "n_nan + n_infinite AS n_not_finite",
            "mean",
            "stddev",
            "min_value",
            "max_value",
        )
