"""Shared helpers for document keys, materialized intermediate tables and text spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskframe.frames import broadcast_if_small
from riskframe.sources.folders import new_work_folder

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Keys and spans take tens of bytes each, so these limits cap a broadcast at tens of megabytes.
MAX_BROADCAST_KEYS = 300_000
MAX_BROADCAST_SPANS = 300_000

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    By default a text batch can reach 64 MB, and each task holds several copies in memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def document_key() -> Column:
    """Build the key that joins results back to source rows, even with null or duplicate ids."""
    # Match the stored key type exactly; an implicit cast in a join would hide its partitioning.
    return struct(doc_id(), xxhash64(text_bytes())).cast(KEY_TYPE).alias("key")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and binary ``text``, and configure Arrow batching for Python workers."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(doc_id(), text_bytes())


def select_texts_with_key(docs: DataFrame) -> DataFrame:
    """Select ``key`` and binary ``text``, and configure Arrow batching for Python workers."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(document_key(), text_bytes())


def dedup_sort_key(*tie_breakers: str) -> Column:
    """Build a sort key that orders by ascending ``key.doc_id``, with nulls last."""
    return struct(col("key.doc_id").isNull().alias("no_id"), "key", *tie_breakers)


def stored(df: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage so that it survives executor loss.

    Pass a scratch ``folder`` for temporary tables. Omit it for tables that a final result reads,
    which get a dedicated folder.
    """
    spark = df.sparkSession
    path = f"{folder}/{purpose}" if folder else new_work_folder(spark, purpose)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance scan results to avoid writing one small file per input split."""
    return df.hint("rebalance")


def nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def anti_join_on_key(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the materialized ``excluded`` table, preserving all columns."""
    keys = broadcast_if_small(excluded.select("key"), MAX_BROADCAST_KEYS)
    return nest_rows_with_key(docs).join(keys, "key", "left_anti").select("row.*")


def broadcast_if_few_spans(span_lists: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table has few ``spans``, else a sort-merge join."""
    n_spans = span_lists.agg(F.sum(size("spans"))).first()[0] or 0
    return span_lists.hint("broadcast" if n_spans <= MAX_BROADCAST_SPANS else "merge")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into sorted ``spans`` per ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.groupBy("key")
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .select("key", inline("spans"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(window))
        .groupBy("key", "span_no")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_length(spans: str) -> Column:
    """Return the total length of an array of spans, or 0 if it is null."""
    zero = lit(0).cast("bigint")
    return coalesce(
        aggregate(spans, zero, lambda acc, span: acc + span.end - span.start), zero
    )


def span_contents(text: Column, spans: Column) -> Column:
    """Pair each ``span`` in an array with the ``text`` bytes it covers."""

    def extract_spans(data: Column) -> Column:
        def with_content(span: Column) -> Column:
            content = substring(data, span.start + 1, span.end - span.start)
            return struct(span.alias("span"), content.alias("text"))

        return transform(spans, with_content)

    # Bind the text to a lambda argument so it is copied once rather than once per span.
    return transform(array(text.cast("binary")), extract_spans)[0]


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the text bytes outside the sorted, disjoint ``spans``, or all bytes for null spans."""
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], octet_length(text).cast("bigint"))
    gaps = zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))
    remaining = array_join(span_contents(text, gaps)["text"].cast("array<string>"), "")
    return when(spans.isNull(), text.cast("binary")).otherwise(remaining.cast("binary"))
