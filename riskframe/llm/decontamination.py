"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A document span that meets the
containment threshold must include at least one of the window's rarest shingles (its prefix):

1. Scan the corpus to count the frequency of each benchmark shingle.
2. Rank each window's shingles by frequency and keep only the prefix.
3. Scan the corpus again and join its shingles to the prefixes. Length and position filters drop
   candidates where the window would not fit in the document.
4. Verify the remaining candidates word by word against a document span of the window's length.

Both scans apply a Bloom filter, so only shingles that may have a match are shuffled.
The benchmark remains a DataFrame throughout and can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
)

from riskframe.frames import collect_small
from riskframe.llm import documents
from riskframe.llm.documents import KEY_TYPE, stored
from riskframe.llm.hash_filter import BloomFilter
from riskframe.llm.hot_keys import HotKeys
from riskframe.llm.texts import (
    ALPHANUMERIC,
    Spans,
    Texts,
    hash_ngrams,
    lengths_to_offsets,
    pieces,
    concat_ranges,
)
from riskframe.sources.folders import scratch_folder

PROBES_PER_BATCH = 10_000

WINDOWS_SCHEMA = "item_id string, words array<binary>, shingles array<bigint>"
PROBES_SCHEMA = (
    f"key {KEY_TYPE}, n_words bigint, shingle bigint, position bigint, "
    "context_start bigint, context array<binary>"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Window size, shingle size and match threshold for benchmark overlap detection.

    ``min_containment`` is the fraction of a window's shingles that must match at the same offsets;
    1.0 requires an exact match. An item shorter than a window is treated as one window, and a
    window shorter than a shingle as one shingle.
    """

    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.shingle_words <= self.window_words
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "shingles must fit into a window, and containment lie in (0, 1]"
            )


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, word ``spans`` and sorted ``item_ids`` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``n_hit``
    and ``spans`` cover the words inside any window match. Null and empty texts have no words in
    either input. Duplicate rows and rows with null ids each produce an output row. Duplicate items
    count once, and an item with a null id can match but is omitted from ``item_ids``.
    """
    sizes = documents.select_texts_with_key(docs).mapInArrow(
        _count_words, f"key {KEY_TYPE}, n_words bigint"
    )
    return sizes.join(
        _find_contaminated_documents(docs, benchmark, settings), "key", "left"
    ).select(
        "key.doc_id",
        "n_words",
        documents.total_length("spans").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    with scratch_folder(docs.sparkSession, "overlap") as scratch_dir:
        _, matches = _search_benchmark_windows(docs, benchmark, settings, scratch_dir)
        contaminated = stored(matches.select("key").distinct(), "contaminated")
    return documents.anti_join_on_key(docs, contaminated)


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all benchmark windows and their matches in the documents."""
    texts = documents.select_texts_with_key(docs)
    items = benchmark.select(col("item_id").cast("string"), documents.text_bytes())
    windows = items.mapInArrow(partial(_extract_windows, settings), WINDOWS_SCHEMA)
    windows = stored(windows, "windows", scratch_dir)
    prefixes = stored(
        _select_prefix_shingles(windows, texts, settings, scratch_dir),
        "prefixes",
        scratch_dir,
    )
    return windows, _find_window_occurrences(prefixes, texts, settings)


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Materialize the ``key``, ``spans`` and ``item_ids`` of each contaminated document."""
    with scratch_folder(docs.sparkSession, "overlap") as scratch_dir:
        windows, matches = _search_benchmark_windows(
            docs, benchmark, settings, scratch_dir
        )
        matches = stored(
            documents.compact_partitions(matches), "occurrences", scratch_dir
        )
        hot_windows = HotKeys(
            matches.groupBy("words").agg(F.count("*").alias("n")), "words"
        )
        item_ids = (
            hot_windows.join(matches.select("key", "words").distinct(), windows)
            .groupBy("key")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        return stored(
            documents.merge_spans(matches).join(item_ids, "key"), "contaminated"
        )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, settings: OverlapSettings, scratch_dir: str
) -> DataFrame:
    """Select the k + 1 rarest shingles of each distinct window, where k mismatches are allowed.

    ``n`` is the shingle's frequency in the corpus.
    """
    n_shingles = F.size("shingles")
    shingles = (
        windows.select("words", "shingles")
        .distinct()
        .select(
            "words",
            n_shingles.alias("n_shingles"),
            (F.size("words") - n_shingles + 1).alias("shingle_words"),
            ceil(F.round(n_shingles * settings.min_containment, 9)).alias("needed"),
            posexplode("shingles").alias("offset", "shingle"),
        )
    )
    shingles = stored(shingles, "members", scratch_dir)
    count = partial(
        _count_shingles,
        BloomFilter(shingles, "shingle"),
        _collect_shingle_sizes(shingles),
    )
    partial_counts = texts.select("text").mapInArrow(count, "shingle bigint, n bigint")
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest_first = Window.partitionBy("words").orderBy(
        asc_nulls_first("n"), "shingle", "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= n_shingles - needed + 1 AND n > 0")
        .drop("rank")
    )


def _find_window_occurrences(
    prefixes: DataFrame, texts: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return the document ``key``, ``start``, ``end`` and window ``words`` of each match."""
    probe = partial(
        _build_probes,
        BloomFilter(prefixes, "shingle"),
        _collect_shingle_sizes(prefixes),
        settings,
    )
    start = col("position") - col("offset")
    length = F.size("words")
    n_words = col("n_words")
    candidate = F.slice(
        "context", greatest(start - col("context_start"), lit(0)) + 1, length
    )
    matching_positions = F.filter(
        sequence(lit(1), "n_shingles"),
        lambda i: F.slice("stretch", i, "shingle_words")
        == F.slice("words", i, "shingle_words"),
    )
    hot_shingles = HotKeys(prefixes.select("shingle", "n").distinct(), "shingle")
    return (
        hot_shingles.join(texts.mapInArrow(probe, PROBES_SCHEMA), prefixes)
        .filter(length <= n_words)
        .filter(start.between(0, n_words - length))
        .withColumn("stretch", candidate)
        .filter(F.size(matching_positions) >= col("needed"))
        .select("key", start.alias("start"), (start + length).alias("end"), "words")
    )


def _collect_shingle_sizes(shingles: DataFrame) -> list[int]:
    return [
        size for (size,) in collect_small(shingles.select("shingle_words").distinct())
    ]


def _words(batch: pa.RecordBatch) -> Spans:
    return Texts.of(batch, lower=True).tokens(ALPHANUMERIC)


def _build_word_lists(
    words: Spans, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), words[concat_ranges(starts, lengths)].strings()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        yield pa.record_batch({"key": batch["key"], "n_words": _words(batch).counts()})


def _extract_windows(
    settings: OverlapSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = _words(batch)
        hashes = words.hashes()
        row_indices = words.owners()
        counts = words.counts()
        lengths = np.minimum(counts, settings.window_words)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.firsts()[item_indices], counts[item_indices] - length + 1
            )
            size = min(length, settings.shingle_words)
            positions, shingles = hash_ngrams(hashes, row_indices, size)
            n_shingles = np.full(len(starts), length - size + 1)
            window_shingles = shingles[
                concat_ranges(np.searchsorted(positions, starts), n_shingles)
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(row_indices[starts]),
                    "words": _build_word_lists(
                        words, starts, np.full(len(starts), length)
                    ),
                    "shingles": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_shingles), window_shingles
                    ),
                }
            )


def _filter_shingles(
    words: Spans, wanted: BloomFilter, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start positions and hashes of shingles passing the Bloom filter, in bounded chunks."""
    hashes = words.hashes()
    row_indices = words.owners()
    for size in sizes:
        positions, shingles = hash_ngrams(hashes, row_indices, size)
        candidates = wanted.passing(shingles.view(np.int64))
        for start in range(0, len(candidates), PROBES_PER_BATCH):
            indices = candidates[start : start + PROBES_PER_BATCH]
            yield positions[indices], shingles[indices].view(np.int64)


def _count_shingles(
    wanted: BloomFilter, sizes: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        for _, shingles in _filter_shingles(_words(batch), wanted, sizes):
            yield pa.record_batch(list(np.unique_counts(shingles)), ["shingle", "n"])


def _build_probes(
    wanted: BloomFilter,
    sizes: Sequence[int],
    settings: OverlapSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield candidate shingles with enough surrounding words to verify any enclosing window."""
    for batch in pieces(batches):
        words = _words(batch)
        doc_offsets = words.firsts()
        row_indices = words.owners()
        for positions, shingles in _filter_shingles(words, wanted, sizes):
            doc_start = doc_offsets[row_indices[positions]]
            doc_end = doc_offsets[row_indices[positions] + 1]
            context_start = np.maximum(
                positions - settings.window_words + settings.shingle_words, doc_start
            )
            context_end = np.minimum(positions + settings.window_words, doc_end)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices[positions]),
                    "n_words": doc_end - doc_start,
                    "shingle": shingles,
                    "position": positions - doc_start,
                    "context_start": context_start - doc_start,
                    "context": _build_word_lists(
                        words, context_start, context_end - context_start
                    ),
                }
            )
