"""Find all 64-bit fingerprints within a Hamming radius using exact, tile-by-tile comparison.

The difference between two fingerprints' population counts (popcounts) is a lower bound on their
Hamming distance, and the same holds for any subset of their bits. Fingerprints are therefore
bucketed into tiles by popcount, and tile pairs whose popcounts differ by more than the radius are
pruned. Each task subdivides its two tiles by the popcounts of the four 16-bit quarters, prunes
again, and compares the remaining candidates with an XOR and a bit count.

When a popcount has too many fingerprints for one tile, they are split by bit prefix. The distance
between two tiles' prefixes is subtracted from the radius. The pruned fraction thus grows with the
input: the number of candidate tiles per tile is only polylogarithmic in the fingerprint count.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    expr,
    pmod,
    struct,
    xxhash64,
)

from riskframe.llm.components import EDGES_SCHEMA, build_spanning_forest
from riskframe.llm.documents import stored
from riskframe.llm.texts import mark_run_starts, concat_ranges

FINGERPRINT_BITS = 64
PAIRS_PER_BLOCK = 1 << 16

# About one in this many random fingerprints has the most common popcount.
FULLEST_COUNT = 10


def find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int, tile_size: int, scratch: str
) -> DataFrame:
    """Return edges that connect all ``fingerprint`` values within the Hamming radius.

    Expects materialised, distinct fingerprints. Each task emits only a spanning forest of its
    matches, so its output for a dense group is linear in the group's size.
    """
    n_prefix_bits = (distinct_df.count() // (FULLEST_COUNT * tile_size)).bit_length()
    prefix_mask = sum(_leading_bit_masks(n_prefix_bits))
    fingerprint = col("fingerprint")
    bucket_keys = ["lead", "ones"]
    bucketed_df = distinct_df.select(
        fingerprint,
        fingerprint.bitwiseAND(prefix_mask).alias("lead"),
        bit_count(fingerprint.bitwiseAND(~prefix_mask)).alias("ones"),
    )
    # Near-duplicates of one text skew a few buckets, so salt by hash to split those across tiles.
    n_tiles = ceil(count("*") / tile_size).alias("n_tiles")
    buckets_df = stored(bucketed_df.groupBy(bucket_keys).agg(n_tiles), "cells", scratch)
    salt = pmod(xxhash64(fingerprint), col("n_tiles")).alias("share")
    tiles_df = (
        bucketed_df.join(buckets_df, bucket_keys)
        .groupBy(struct(*bucket_keys, salt).alias("tile"))
        .agg(collect_list(fingerprint))
    )
    return (
        _find_candidate_tile_pairs(buckets_df, n_prefix_bits, radius)
        .join(tiles_df.toDF("left_tile", "left"), "left_tile")
        .join(tiles_df.toDF("right_tile", "right").hint("merge"), "right_tile")
        .select("flipped", "left", "right")
        .mapInArrow(partial(_compare_tiles, radius), EDGES_SCHEMA)
    )


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield all pairs from two tiles within Hamming distance ``radius``, in bounded blocks."""
    left, left_popcounts, left_offsets = _group_by_quarter_popcounts(left)
    right, right_popcounts, right_offsets = _group_by_quarter_popcounts(right)
    right_sizes = np.diff(right_offsets)
    for popcounts, start, end in zip(left_popcounts.T, left_offsets, left_offsets[1:]):
        groups = np.flatnonzero(
            np.abs(right_popcounts - popcounts[:, None]).sum(axis=0) <= radius
        )
        candidates = right[concat_ranges(right_offsets[groups], right_sizes[groups])]
        block_size = PAIRS_PER_BLOCK // (len(candidates) + 1) + 1
        for block_start in range(start, end, block_size):
            block = left[block_start : min(block_start + block_size, end)]
            matches = np.flatnonzero(
                np.bitwise_count(block[:, None] ^ candidates) <= radius
            )
            if matches.size:
                row, column = np.divmod(matches, len(candidates))
                yield np.array([block[row], candidates[column]]).view(np.int64)


def _leading_bit_masks(n_bits: int) -> list[int]:
    """Return a mask for each of the ``n_bits`` most significant bits of a signed long."""
    return [
        1 << FINGERPRINT_BITS - 1 - i if i else -(1 << FINGERPRINT_BITS - 1)
        for i in range(n_bits)
    ]


def _find_candidate_tile_pairs(
    buckets_df: DataFrame, n_prefix_bits: int, radius: int
) -> DataFrame:
    """Return the tile pairs whose ``flipped`` prefix bits and popcounts still allow a match."""
    probes_sql = ", ".join(
        f"struct({sum(flipped_bits)}L, {popcount_delta})"
        for n_flipped in range(radius + 1)
        for flipped_bits in itertools.combinations(
            _leading_bit_masks(n_prefix_bits), n_flipped
        )
        for popcount_delta in range(n_flipped - radius, radius - n_flipped + 1)
    )
    salted_df = buckets_df.withColumn(
        "share", expr("explode(sequence(0L, n_tiles - 1))")
    )
    tiles_df = salted_df.select(
        "lead", "ones", struct("lead", "ones", "share").alias("tile")
    )
    return (
        tiles_df.selectExpr("*", f"inline(array({probes_sql})) AS (flipped, change)")
        .selectExpr(
            "tile", "flipped", "lead ^ flipped AS lead", "ones + change AS ones"
        )
        .withColumnRenamed("tile", "left_tile")
        .join(tiles_df.withColumnRenamed("tile", "right_tile"), ["lead", "ones"])
        .filter("left_tile <= right_tile")
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_edge_blocks() -> Iterator[np.ndarray]:
        for batch in batches:
            for flip_mask, left, right in zip(
                batch["flipped"].to_numpy(), *batch.columns[1:]
            ):
                left, aligned = (
                    left.values.to_numpy(),
                    right.values.to_numpy() ^ flip_mask,
                )
                suffix_radius = radius - flip_mask.view(np.uint64).bit_count()
                yield from (
                    pairs ^ [[0], [flip_mask]]
                    for pairs in find_pairs_within_radius(left, aligned, suffix_radius)
                )

    return build_spanning_forest(iter_edge_blocks())


def _group_by_quarter_popcounts(
    tile: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group a tile's fingerprints by the popcounts of their four 16-bit quarters.

    Returns the sorted fingerprints, each group's popcounts and the group offsets.
    """
    packed_popcounts = np.bitwise_count(tile.view(np.uint16)).view(np.uint32)
    order = np.argsort(packed_popcounts)
    starts = np.flatnonzero(mark_run_starts(packed_popcounts[order]))
    group_popcounts = (
        packed_popcounts[order[starts]].view(np.int8).reshape(-1, 4).T.copy()
    )
    return tile[order].view(np.uint64), group_popcounts, np.append(starts, len(tile))
