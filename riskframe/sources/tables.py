"""Batch and streaming readers for the Parquet tables in a data folder, with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe import schema
from riskframe.models import ClusterModel, LinearModel
from riskframe.sources import model_store
from riskframe.sources.streams import stream_parquet

LIVE_CLUSTERING = "k09"
LIVE_SVM = "live"

# Cap the files per micro-batch to limit reprocessing if a job stops partway through a backlog.
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class DataFolder:
    """A folder containing one Parquet file or directory per table."""

    spark: SparkSession
    path: str

    def location(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.path}/{table}.parquet"

    @property
    def exports_location(self) -> str:
        """The path of the table of raw CSV export lines."""
        return self.location("txn_csv")

    def payments(self) -> DataFrame:
        """Read raw payments, including duplicates, resends and invalid values."""
        return self._read("card_txns", schema.PAYMENTS_SCHEMA)

    def payment_stream(
        self, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Read payments as a stream."""
        location = self.location("card_txns")
        return stream_parquet(
            self.spark, location, schema.PAYMENTS_SCHEMA, files_per_batch
        )

    def label_updates(self) -> DataFrame:
        """Read the label updates reported for earlier payments."""
        return self._read("label_updates", schema.LABEL_UPDATES_SCHEMA)

    def label_update_stream(
        self, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Read label updates as a stream."""
        location = self.location("label_updates")
        return stream_parquet(
            self.spark, location, schema.LABEL_UPDATES_SCHEMA, files_per_batch
        )

    def run_clusters(self) -> DataFrame:
        """Read the cluster tables from previous runs."""
        return self._read("run_clusters", schema.RUN_CLUSTERS_SCHEMA)

    def run_confusions(self) -> DataFrame:
        """Read the confusion matrices from previous runs."""
        return self._read("run_confusions", schema.RUN_CONFUSIONS_SCHEMA)

    def run_metrics(self) -> DataFrame:
        """Read the metrics from previous runs."""
        return self._read("run_metrics", schema.RUN_METRICS_SCHEMA)

    def clusterings(self) -> list[ClusterModel]:
        """Load all saved cluster models, sorted by name."""
        return model_store.load_cluster_models(
            self.spark, self.location("kmeans_models")
        )

    def clustering(self, name: str = LIVE_CLUSTERING) -> ClusterModel:
        """Load a cluster model by name, defaulting to the live model."""
        return model_store.get_model_by_name(self.clusterings(), name)

    def svms(self) -> list[LinearModel]:
        """Load all saved SVMs, sorted by name."""
        return model_store.load_linear_models(self.spark, self.location("svm_models"))

    def svm(self, name: str = LIVE_SVM) -> LinearModel:
        """Load an SVM by name, defaulting to the live model."""
        return model_store.get_model_by_name(self.svms(), name)

    def _read(self, table: str, table_schema: str) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self.location(table))
