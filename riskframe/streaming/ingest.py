"""Ingest CSV exports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from riskframe.operators import parsing
from riskframe.operators.parsing import PAYMENT_EXPORT, ExportLayout
from riskframe.plans.ingest import (
    IngestedExports,
    classify_lines,
    classified_lines_schema,
)
from riskframe.sources.exports import numbered_lines
from riskframe.sources.stored import BatchTable
from riskframe.streaming.job import StreamJob


class ExportIngest(StreamJob):
    """Appends well-formed lines to a typed table and quarantines the rest.

    Takes the stream from ``sources.exports.stream_exports``. Files with an irregular header are
    tracked across batches: when the source is a table of lines, the rest of a file may arrive later.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: ExportLayout = PAYMENT_EXPORT
    ) -> None:
        super().__init__(spark, folder)
        self._layout = layout
        self._lines = BatchTable(
            spark, f"{folder}/lines", classified_lines_schema(layout), ["section"]
        )
        self._irregular = BatchTable(
            spark, f"{folder}/irregular", parsing.IRREGULAR_FILES_SCHEMA
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._store)

    def exports(self) -> IngestedExports:
        """Return all exports ingested so far, for use by profiling and the detectors."""
        return IngestedExports(self._lines.read(), self._layout)

    def file_summary(self, amount: str = "amount") -> DataFrame:
        """Count accepted and rejected lines per file, with label and amount totals for accepted lines."""
        is_accepted = col("section") == "typed"
        label = col(self._layout.label)
        return (
            self._lines.read()
            .filter("section != 'headers'")
            .groupBy("file_name")
            .agg(
                count_if(is_accepted).alias("n_accepted"),
                count_if(~is_accepted).alias("n_rejected"),
                count_if(label == 1).alias("n_fraud"),
                count_if(is_accepted & label.isNull()).alias("n_unlabelled"),
                coalesce(F.sum(amount), lit(0.0)).alias("total_amount"),
            )
        )

    def _store(self, lines: DataFrame, batch_no: int) -> None:
        with numbered_lines(lines) as numbered:
            irregular_files = parsing.find_irregular_files(numbered, self._layout)
            if irregular_files.count():
                self._irregular.write(
                    self._irregular.read_latest().union(irregular_files).distinct()
                )
            classified = classify_lines(
                numbered, self._irregular.read_latest(), self._layout
            )
            self._lines.write(classified, batch_no)
