"""Remove blocks of lines duplicated across the corpus, such as menus, footers and licences.

Each document is hashed with a sliding window of a few lines, and the hashes are counted corpus-wide.
A chunk is a contiguous run of windows that also occur earlier in the corpus. A duplicate block is
therefore removed in full, regardless of the surrounding lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)

from riskframe.llm import documents
from riskframe.llm.documents import (
    KEY_TYPE,
    broadcast_if_few_spans,
    dedup_sort_key,
    stored,
)
from riskframe.llm.hash_filter import BloomFilter
from riskframe.llm.hot_keys import HotKeys
from riskframe.llm.texts import Texts, hash_ngrams, pieces
from riskframe.sources.folders import scratch_folder

WINDOWS_SCHEMA = f"key {KEY_TYPE}, start bigint, end bigint, line_no bigint, hash bigint, text binary"


@dataclass(frozen=True)
class ChunkSettings:
    """``window_lines`` is the sliding window size, and so the minimum size of a removed block.

    Blank lines are not counted.
    """

    window_lines: int = 2


def deduplicate_lines(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, and removed chunk, line and byte counts.

    Among byte-identical windows, the first occurrence is the earliest one in the document with the
    smallest id (nulls last). All other occurrences that do not overlap it are removed, along with
    their line feeds and trailing blank lines. The first occurrence of every line is thus preserved,
    and isolated duplicate lines are never removed. Consecutive removed lines count as one chunk.

    Null and empty texts are unchanged, and no row is dropped. Rows with the same id and text are
    treated as one document and each get the same result.
    """
    texts = docs.select(documents.document_key(), col("text").cast("string"))
    return texts.join(_find_spans_to_remove(docs, settings), "key", "left").select(
        "key.doc_id",
        _remaining_text(col("text")).alias("text"),
        coalesce(array_size("spans"), lit(0)).cast("bigint").alias("n_removed_chunks"),
        coalesce("n_lines", lit(0)).alias("n_removed_lines"),
        documents.total_length("spans").alias("n_removed_bytes"),
    )


def remove_repeated_chunks(
    docs: DataFrame, settings: ChunkSettings = ChunkSettings()
) -> DataFrame:
    """Return all rows and columns, with ``text`` deduplicated as in ``deduplicate_lines``."""
    docs_with_spans = documents.nest_rows_with_key(docs).join(
        _find_spans_to_remove(docs, settings), "key", "left"
    )
    cleaned = col("row").withField("text", _remaining_text(col("row.text")))
    return docs_with_spans.select(cleaned.alias("row")).select("row.*")


def _remaining_text(text: Column) -> Column:
    return documents.remove_spans(text, col("spans")).cast("string")


def _find_spans_to_remove(docs: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Return the byte ``spans`` to remove and their total ``n_lines`` for each ``key``.

    The first scan only counts window hashes. The second extracts the bytes of windows with a
    duplicate hash for exact comparison. No document is shuffled: a Bloom filter selects candidate
    windows map-side, and a semi join then drops its false positives. Both joins salt hot keys to
    spread very common windows across tasks.
    """
    texts = documents.select_texts_with_key(docs)
    with scratch_folder(docs.sparkSession, "line-chunks") as scratch:
        materialize = partial(stored, folder=scratch)
        hashes = texts.select("text").mapInArrow(
            partial(_hash_windows, settings), "hash bigint"
        )
        duplicate_hashes = (
            hashes.groupBy("hash").agg(count("*").alias("n")).filter("n > 1")
        )
        duplicate_hashes = materialize(duplicate_hashes, "repeated")
        hot_keys = HotKeys(duplicate_hashes, "hash")
        filter_fn = partial(
            _filter_windows, BloomFilter(duplicate_hashes, "hash"), settings
        )
        candidates = texts.mapInArrow(filter_fn, WINDOWS_SCHEMA)
        matched = materialize(
            hot_keys.join(candidates, duplicate_hashes, "left_semi"), "contents"
        )
        min_sort_key = F.min(dedup_sort_key("start", "end")).alias("first")
        first_occurrences = materialize(
            matched.groupBy("hash", "text").agg(min_sort_key), "firsts"
        )
        joined = hot_keys.join(matched, first_occurrences, also_on=["text"])
        duplicates = joined.filter("key != first.key OR start >= first.end")
        window = struct("start", "end", "line_no")
        windows_by_doc = duplicates.groupBy("key").agg(
            sort_array(collect_set(window)).alias("windows")
        )
        removals = windows_by_doc.select(
            "key", _merge_windows(col("windows"), settings).alias("spans")
        )
        n_lines = aggregate(
            "spans.n_lines", lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        return broadcast_if_few_spans(
            stored(removals.withColumn("n_lines", n_lines), "removals")
        )


def _merge_windows(windows: Column, settings: ChunkSettings) -> Column:
    """Merge sorted windows that overlap or are adjacent into spans, each with its ``n_lines``."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left.end < right.start, lit(True))

    def build_span(first: Column, last: Column) -> Column:
        n_lines = last.line_no - first.line_no + settings.window_lines
        return struct(
            first.start.alias("start"), last.end.alias("end"), n_lines.alias("n_lines")
        )

    run_starts = F.filter(
        windows, lambda window, i: has_gap(get(windows, i - 1), window)
    )
    run_ends = F.filter(windows, lambda window, i: has_gap(window, get(windows, i + 1)))
    return zip_with(run_starts, run_ends, build_span)


def _hash_windows(
    settings: ChunkSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        lines = Texts.of(batch).lines()
        _, hashes = hash_ngrams(lines.hashes(), lines.owners(), settings.window_lines)
        yield pa.record_batch({"hash": hashes.view(np.int64)})


def _filter_windows(
    wanted: BloomFilter, settings: ChunkSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each window that passes the Bloom filter, with the span to remove if a duplicate."""
    for batch in pieces(batches):
        texts = Texts.of(batch)
        lines = texts.lines()
        window_starts, hashes = hash_ngrams(
            lines.hashes(), lines.owners(), settings.window_lines
        )
        matches = wanted.passing(hashes.view(np.int64))
        start_lines = window_starts[matches]
        stop_lines = start_lines + settings.window_lines
        text_indices = lines.owners()[start_lines]
        text_starts = texts.offsets[text_indices]
        text_ends = texts.offsets[text_indices + 1] - 1
        next_starts = np.append(lines.starts, len(texts.data))[stop_lines]
        bounds = zip(
            lines.starts[start_lines].tolist(), lines.ends[stop_lines - 1].tolist()
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_indices),
                "start": lines.starts[start_lines] - text_starts,
                "end": np.minimum(next_starts, text_ends) - text_starts,
                "line_no": start_lines - lines.firsts()[text_indices],
                "hash": hashes[matches].view(np.int64),
                "text": pa.array(
                    [texts.data[start:end] for start, end in bounds], pa.binary()
                ),
            }
        )
