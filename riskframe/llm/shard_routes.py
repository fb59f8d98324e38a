"""Route runs of windows to the other shards that may contain duplicates of them.

Each shard lists the digests of its distinct windows. The lists are partitioned into bounded digest
ranges, and each range is processed by one task. Entries are shuffled as packed arrays, because one
row per window would cost more than the suffix arrays themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from riskframe.llm.texts import mark_run_starts, pieces

ENTRY_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("shard", "<i8"), ("run", "<i4")]
)
KNOWN_DUPLICATE = -1
RANGE_BYTES = 4 << 20


def serialize_window_entries(
    shard_id: int, windows: Iterator[bytes], run_ids: np.ndarray
) -> bytes:
    """Serialize a shard's window digests as a packed array.

    ``run_ids`` holds each window's run, or ``KNOWN_DUPLICATE`` if it is already known to repeat.
    """
    entries = np.empty(len(run_ids), ENTRY_DTYPE)
    digests = np.frombuffer(b"".join(map(xxhash.xxh128_digest, windows)), "<u8")
    entries["high"], entries["low"] = digests.reshape(-1, 2).T
    entries["shard"], entries["run"] = shard_id, run_ids
    return entries.tobytes()


def routes(shard_indexes: DataFrame) -> DataFrame:
    """Build ``(shard, run, target)`` lookup routes from the materialized ``windows`` of all shards.

    For each unresolved window of a run that other shards also list, one of them becomes a target.
    """
    n_ranges = (
        shard_indexes.agg(F.sum(length("windows"))).first()[0] or 0
    ) // RANGE_BYTES + 1
    partitioned = shard_indexes.select(col("windows").alias("text")).mapInArrow(
        partial(_partition_by_digest_range, n_ranges), "range_no bigint, entries binary"
    )
    paired = partitioned.groupBy("range_no").applyInArrow(
        _pair_shards_in_ring, "shard long, run long, target long"
    )
    return paired.distinct()


def _group_by_digest(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return entries sorted by digest, known duplicates first, and a mask of group starts."""
    entries = np.frombuffer(b"".join(packed.to_pylist()), ENTRY_DTYPE)
    entries = entries[
        np.lexsort([entries[field] for field in ("shard", "run", "low", "high")])
    ]
    return entries, mark_run_starts(entries["high"]) | mark_run_starts(entries["low"])


def _partition_by_digest_range(
    n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in pieces(batches, RANGE_BYTES):
        entries, is_first = _group_by_digest(rows["text"])
        # A frequent window is a known duplicate in all its shards, so one entry is enough.
        entries = entries[is_first | (entries["run"] != KNOWN_DUPLICATE)]
        range_ids = ((entries["high"] >> 32) * n_ranges >> 32).astype(np.int64)
        starts = np.flatnonzero(mark_run_starts(range_ids))
        parts = [part.tobytes() for part in np.split(entries, starts[1:])]
        yield pa.record_batch({"range_no": range_ids[starts], "entries": parts})


def _pair_shards_in_ring(rows: pa.Table) -> pa.Table:
    """Pair the shards that share a digest in a ring, so no single shard receives every lookup."""
    entries, is_first = _group_by_digest(rows["entries"])
    next_indices = np.arange(1, len(entries) + 1)
    next_indices[np.append(is_first[1:], True)] = np.flatnonzero(is_first)
    lookups = np.array(
        [entries["shard"], entries["run"], entries["shard"][next_indices]]
    )
    needs_lookup = (entries["run"] != KNOWN_DUPLICATE) & (lookups[0] != lookups[2])
    return pa.table(
        list(np.unique(lookups[:, needs_lookup], axis=1)), ["shard", "run", "target"]
    )
