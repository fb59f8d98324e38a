"""Compute a content-defined anchor (minimizer) for every fixed-length window of a text.

The anchor is the minimum hash over the window's byte n-grams, where n is a quarter of the window
length, as in winnowing (Schleimer et al., 2003). Identical windows have identical anchors, and
adjacent windows usually share one, so only one row is needed per run of windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskframe.llm.documents import KEY_TYPE
from riskframe.llm.texts import GOLDEN_RATIO_64, Texts, mark_run_starts, pieces

WINDOWS_PER_BLOCK = 1 << 18
POSITION_BITS = 32

RUNS_SCHEMA = (
    f"key {KEY_TYPE}, start bigint, end bigint, anchor bigint, n_places bigint"
)


def anchor_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive ``length``-byte windows that share an anchor.

    Every window belongs to exactly one run, and each run spans less than three window lengths.
    ``start`` and ``end`` give the byte range its windows cover. ``n_places`` counts the positions
    at which they selected their ``anchor``, and exceeds 1 only for periodic text.
    """
    for batch in pieces(batches, WINDOWS_PER_BLOCK // 2):
        texts = Texts.of(batch)
        for block_start in range(0, len(texts.data) - length, WINDOWS_PER_BLOCK):
            text_indices, starts, stops, anchors = _find_anchor_runs(
                texts, block_start, length
            )
            run_starts = np.flatnonzero(
                mark_run_starts(text_indices)
                | mark_run_starts(anchors)
                | mark_run_starts(starts // length)
            )
            n_positions = np.diff(run_starts, append=len(text_indices))
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices[run_starts]),
                    "start": starts[run_starts],
                    "end": stops[run_starts + n_positions - 1] + length - 1,
                    "anchor": anchors[run_starts].view(np.int64),
                    "n_places": n_positions,
                }
            )


def _find_anchor_runs(
    texts: Texts, block_start: int, length: int
) -> tuple[np.ndarray, ...]:
    """Group a block's windows by anchor position; return text indices, starts, stops, anchors."""
    ngram_size = max(length // 4, 1)
    hashes = _rolling_hashes(
        texts.bytes[block_start : block_start + WINDOWS_PER_BLOCK + length - 1],
        ngram_size,
    )
    positions = _sliding_argmin(hashes, length - ngram_size + 1)
    text_starts = texts.offsets[:-1] - block_start
    text_stops = texts.offsets[1:] - length - block_start
    text_bounds = np.clip(np.concatenate([text_starts, text_stops]), 0, len(positions))
    run_bounds = np.union1d(np.flatnonzero(mark_run_starts(positions)), text_bounds)
    text_indices = np.searchsorted(text_starts, run_bounds[:-1], "right") - 1
    valid = np.flatnonzero(run_bounds[:-1] < text_stops[text_indices])
    text_indices = text_indices[valid]
    starts = run_bounds[valid]
    stops = run_bounds[valid + 1]
    text_offsets = text_starts[text_indices]
    return (
        text_indices,
        starts - text_offsets,
        stops - text_offsets,
        hashes[positions[starts]],
    )


def _rolling_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash, modulo 2**64, of every ``ngram_size``-byte substring."""
    prefix_sums = np.cumulative_sum(
        data * np.cumprod(np.full(len(data), GOLDEN_RATIO_64)), include_initial=True
    )
    inverse_base = np.full(
        len(prefix_sums) - ngram_size, pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64
    )
    inverse_base[0] = 1
    return (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) * np.cumprod(
        inverse_base
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's first minimum, comparing the upper 32 bits."""
    minima = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima.astype(np.uint32)
