"""Load CSV exports into a typed table and a quarantine table, validating every line once."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from riskframe.frames import broadcast_if_small, collect_small
from riskframe.operators import parsing
from riskframe.operators.parsing import PAYMENT_EXPORT, ExportLayout
from riskframe.schema import LINES_SCHEMA
from riskframe.sources.exports import read_first_lines, numbered_lines, read_exports
from riskframe.sources.folders import replace_table

logger = logging.getLogger(__name__)

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text", "verdict")


def classified_lines_schema(layout: ExportLayout) -> str:
    """Return the output schema of ``classify_lines``."""
    return f"{LINES_SCHEMA}, verdict string, {layout.schema}, section string"


def classify_lines(
    lines: DataFrame,
    irregular_files: DataFrame,
    layout: ExportLayout,
    complete_only: bool = False,
) -> DataFrame:
    """Parse lines and assign each to a ``section``: 'typed', 'quarantine' or 'headers'.

    Malformed lines are quarantined, as are lines with empty fields if ``complete_only`` is set.
    All lines from ``irregular_files`` are quarantined unless their columns can be mapped by name.
    Partitioning the output by section writes all three tables in a single pass and commit. The
    raw text is set to null for lines with status 'ok' and retained for all others.
    """
    parse_status = col("verdict")
    section = (
        when(parse_status == "header", "headers")
        .when(
            parse_status.isin(["ok"] if complete_only else ["ok", "incomplete"]),
            "typed",
        )
        .otherwise("quarantine")
    )
    raw_text = when(parse_status != "ok", col("line_text"))
    if irregular_files.count():
        parsed_df = parsing.parse_by_header(
            lines, broadcast_if_small(irregular_files), layout
        )
    else:
        parsed_df = parsing.parse_lines(lines, layout)
    return parsed_df.withColumns({"line_text": raw_text, "section": section})


@dataclass(frozen=True)
class IngestedExports:
    """Persisted export lines. Header, typed and quarantined rows together cover the whole input."""

    lines: DataFrame
    layout: ExportLayout

    def well_formed(self) -> DataFrame:
        """Return well-formed lines as typed rows keyed by ``line_id``; empty fields are null."""
        return self._as_rows("section != 'headers' AND verdict IN ('ok', 'incomplete')")

    def complete(self) -> DataFrame:
        """Return the well-formed rows with no empty fields, as required by the detectors."""
        return self._as_rows("section = 'typed' AND verdict = 'ok'")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their source location and rejection reason."""
        return self.lines.filter("section = 'quarantine'").select(*LINE_COLUMNS)

    def verdict_counts(self) -> dict[str, int]:
        """Return the line count for each parse status."""
        return dict(sorted(collect_small(self.lines.groupBy("verdict").count())))

    def _as_rows(self, condition: str) -> DataFrame:
        return self.lines.filter(condition).select("line_id", *self.layout.columns)


def ingest_exports(
    spark: SparkSession,
    source: str,
    target: str,
    layout: ExportLayout = PAYMENT_EXPORT,
    complete_only: bool = False,
) -> IngestedExports:
    """Validate the exports at ``source`` and write them to ``target``, overwriting its contents."""
    observation = Observation()
    status_counts = (
        count_if(col("verdict") == status).alias(status)
        for status in parsing.PARSE_STATUSES
    )
    with numbered_lines(read_exports(spark, source)) as lines:
        classified_df = classify_lines(
            lines, parsing.find_irregular_files(lines, layout), layout, complete_only
        )
        replace_table(
            classified_df.observe(observation, *status_counts),
            target,
            partition_by=["section"],
        )
    logger.info("lines of %s by verdict: %s", source, observation.get)
    if n_header_mismatch := observation.get.get("foreign_header"):
        logger.warning(
            "quarantined %d lines of files with other columns than expected",
            n_header_mismatch,
        )
    return open_ingested(spark, target, layout)


def open_ingested(
    spark: SparkSession, target: str, layout: ExportLayout = PAYMENT_EXPORT
) -> IngestedExports:
    """Read the exports previously written by ``ingest_exports``."""
    return IngestedExports(
        spark.read.schema(classified_lines_schema(layout)).parquet(target), layout
    )


def layout_from_header(
    spark: SparkSession, source: str, label: str = "Class"
) -> ExportLayout:
    """Infer the layout from the export headers, treating every non-label column as a feature.

    All files must have the same column names. The layout uses the most common column order.
    """
    names = parsing.parse_header_names(col("line_text")).alias("names")
    header_counts = (
        read_first_lines(spark, source)
        .groupBy(names)
        .agg(count("*"), F.min("file_name"))
    )
    headers = sorted(collect_small(header_counts), key=lambda row: (-row[1], row[2]))
    if not headers:
        raise ValueError(f"{source} has no header line")
    expected_columns, _, reference_file = headers[0]
    for columns, _, file_name in headers:
        if sorted(columns) != sorted(expected_columns):
            raise ValueError(f"{file_name} names other columns than {reference_file}")
    return ExportLayout.from_headers(expected_columns, label)
