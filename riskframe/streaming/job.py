"""Base class that manages the output folder, checkpoint and trigger of a streaming job."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and its tables under one folder.

    A job restarted with the same folder resumes from its checkpoint. Spark then replays the
    interrupted micro-batch, so every job must write its batches idempotently.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop. Suitable for scheduled runs."""
        self._checkpointed(*streams).trigger(
            availableNow=True
        ).start().awaitTermination()

    def start(self, *streams: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering one micro-batch per interval."""
        return self._checkpointed(*streams).trigger(processingTime=every).start()

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer configured with the job's sink."""

    def _checkpointed(self, *streams: DataFrame) -> DataStreamWriter:
        return self.writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
