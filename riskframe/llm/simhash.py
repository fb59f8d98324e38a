"""Group near-duplicate documents by SimHash.

Fingerprints are deduplicated first. The distinct fingerprints are then compared exactly in
``tiles``, and the resulting edges are grouped into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower, lpad, min_by, to_json

from riskframe.frames import broadcast_if_small
from riskframe.llm import documents
from riskframe.llm.components import connected_components
from riskframe.llm.documents import KEY_TYPE, MAX_BROADCAST_KEYS, dedup_sort_key, stored
from riskframe.llm.hot_keys import HotKeys
from riskframe.llm.texts import Texts, lengths_to_offsets, pieces, concat_ranges
from riskframe.llm.tiles import FINGERPRINT_BITS, find_near_duplicate_edges
from riskframe.sources.folders import scratch_folder

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle, maximum Hamming distance between matching fingerprints, and tile size."""

    shingle_words: int = 4
    radius: int = 4
    tile_size: int = 1 << 17


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    the XXH64 of more than half of the shingles. A text shorter than a shingle counts as one
    shingle. A null or blank text has fingerprint zero, which is matched like any other.

    Each group is a connected component, identified by its smallest id. Duplicate rows and rows with
    null ids are preserved; a group with only null ids has a null ``component_id``.
    """
    fingerprints = stored(_fingerprint_documents(docs, settings), "fingerprints")
    with scratch_folder(docs.sparkSession, "simhash") as scratch:
        representatives = stored(
            _select_representatives(fingerprints, settings, scratch), "keepers"
        )
    fingerprint_hex = lower(
        lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")
    ).alias("fingerprint")
    component_id = col("keeper.doc_id").alias("component_id")
    return _join_representatives(fingerprints, representatives).select(
        "key.doc_id", fingerprint_hex, component_id
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group, preserving all columns."""
    with scratch_folder(docs.sparkSession, "simhash") as scratch:
        fingerprints = stored(
            _fingerprint_documents(docs, settings), "fingerprints", scratch
        )
        groups = _select_representatives(fingerprints, settings, scratch).filter(
            "group_size > 1"
        )
        members = _join_representatives(fingerprints, stored(groups, "groups", scratch))
        key_counts = members.groupBy("key", "keeper").count()
        duplicate_keys = stored(
            key_counts.filter("key != keeper OR count > 1"), "surplus"
        )
    unique_docs = documents.anti_join_on_key(docs, duplicate_keys)
    tied_keys = duplicate_keys.filter("key = keeper").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = documents.nest_rows_with_key(docs).join(
        broadcast_if_small(tied_keys, MAX_BROADCAST_KEYS), "key"
    )
    deduplicated = tied_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _fingerprint_documents(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Compute the ``key`` and ``fingerprint`` of every row."""
    fingerprint_batches = partial(_compute_fingerprints, settings.shingle_words)
    fingerprints = documents.select_texts_with_key(docs).mapInArrow(
        fingerprint_batches, f"key {KEY_TYPE}, fingerprint long"
    )
    return documents.compact_partitions(fingerprints)


def _select_representatives(
    fingerprints: DataFrame, settings: SimHashSettings, scratch: str
) -> DataFrame:
    """Return each distinct ``fingerprint`` of a materialized table with its row count ``n``.

    ``keeper`` is the key of the group's representative, and ``group_size`` the group's row count.
    """
    row_count = count("*").alias("n")
    distinct = fingerprints.groupBy("fingerprint").agg(
        row_count, F.min(dedup_sort_key()).alias("senior")
    )
    distinct = stored(distinct, "distinct", scratch)
    edges = find_near_duplicate_edges(
        distinct, settings.radius, settings.tile_size, scratch
    )
    roots = connected_components(edges, scratch)
    members = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    representative = F.min("senior")["key"].alias("keeper")
    group_size = F.sum("n").alias("group_size")
    groups = stored(
        members.groupBy("root").agg(row_count, representative, group_size),
        "seniors",
        scratch,
    )
    return (
        HotKeys(groups, "root")
        .join(members.drop("senior"), groups.drop("n"))
        .drop("root")
    )


def _join_representatives(
    fingerprints: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Add ``keeper`` by inner-joining the materialized representatives on ``fingerprint``."""
    return HotKeys(representatives, "fingerprint").join(
        fingerprints, representatives.select("fingerprint", "keeper")
    )


def _compute_fingerprints(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in pieces(batches):
        texts = Texts(
            [b" ".join(text.lower().split()) for text in rows["text"].to_pylist()]
        )
        words = texts.tokens()
        word_offsets = words.firsts()
        n_words = words.counts()
        n_shingles = np.maximum(n_words - size + 1, n_words > 0)
        first_words = concat_ranges(word_offsets[:-1], n_shingles)
        last_words = (
            np.minimum(first_words + size, np.repeat(word_offsets[1:], n_shingles)) - 1
        )
        bounds = zip(
            words.starts[first_words].tolist(), words.ends[last_words].tolist()
        )
        data, digest = texts.data, xxhash.xxh64_intdigest
        hashes = np.array(
            [digest(data[start:end], HASH_SEED) for start, end in bounds], np.uint64
        )
        yield pa.record_batch(
            {"key": rows["key"], "fingerprint": _bitwise_majority(hashes, n_shingles)}
        )


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each consecutive group of ``counts`` hashes."""
    non_empty = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[non_empty]
    thresholds = counts[non_empty] // 2
    majority = np.zeros(len(counts), np.int64)
    hashes = hashes.view(np.int64)
    for bit in range(FINGERPRINT_BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, starts)
        majority[non_empty] |= (votes > thresholds).astype(np.int64) << bit
    return majority
