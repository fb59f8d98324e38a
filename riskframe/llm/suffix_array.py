"""Suffix array construction, longest common prefixes (LCP) and search for one shard, in NumPy."""

from __future__ import annotations

import numpy as np

from riskframe.llm.texts import mark_run_starts

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
FIELD_BITS = 21
MAX_SYMBOLS = 1 << FIELD_BITS

SYMBOLS_PER_COMPARISON = 256


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse for small integers ending in a unique sentinel.

    Uses Larsson-Sadakane prefix doubling. Suffixes are first sorted by as many symbols as fit into
    a key. Each later pass sorts only the groups that are still tied, by the rank of the suffix
    ``depth`` symbols ahead, which doubles the depth.
    """
    n_symbols = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    if n_symbols > MAX_SYMBOLS:
        raise ValueError(f"a shard has at most {MAX_SYMBOLS} symbols")
    depth = 2 * FIELD_BITS // symbol_bits
    keys = np.zeros(n_symbols, np.int64)
    for step in range(depth):
        keys <<= symbol_bits
        keys[: max(n_symbols - step, 0)] |= symbols[step:]

    ranks = np.empty(n_symbols, np.int32)
    slots = np.arange(n_symbols)
    suffixes = np.arange(n_symbols)
    while suffixes.size:
        keys <<= FIELD_BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & (MAX_SYMBOLS - 1)
        is_group_start = mark_run_starts(keys >> FIELD_BITS)
        groups = np.maximum.accumulate(slots * is_group_start)
        ranks[suffixes] = groups
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = groups[tied] << FIELD_BITS | ranks[suffixes + depth]
        depth *= 2

    sorted_suffixes = np.empty(n_symbols, np.int32)
    sorted_suffixes[ranks] = np.arange(n_symbols)
    return sorted_suffixes, ranks


def build_lcp_array(
    symbols: np.ndarray,
    sorted_suffixes: np.ndarray,
    ranks: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, indexed by rank.

    Uses Kasai's algorithm: the LCP drops by at most one from one text position to the next, so each
    comparison resumes where the last one stopped. The ranges of ``counts`` suffixes beginning at
    ``starts`` are processed in lockstep. Suffixes outside these ranges get 0.
    """
    lcp = np.zeros(len(symbols), np.int32)
    padded = np.pad(symbols, (0, SYMBOLS_PER_COMPARISON))
    lookahead = np.lib.stride_tricks.sliding_window_view(padded, SYMBOLS_PER_COMPARISON)
    longest_first = np.argsort(-counts)
    starts = starts[longest_first]
    counts = counts[longest_first]
    n_matched = np.zeros(len(starts), np.int64)
    for step, n_active in enumerate(np.searchsorted(-counts, -np.arange(counts[0]))):
        suffixes = starts[:n_active] + step
        rank = ranks[suffixes]
        n_matched = np.maximum(n_matched[:n_active] - 1, 0)
        n_matched += _compute_match_lengths(
            lookahead,
            suffixes + n_matched,
            sorted_suffixes[rank - 1] + n_matched,
            rank > 0,
        )
        lcp[rank] = n_matched
    return lcp


def sliding_windows(text: bytes, length: int) -> np.ndarray:
    """Return a zero-copy view of all ``length``-byte substrings, indexed by start offset."""
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=1)


def binary_search(
    windows: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray
) -> np.ndarray:
    """Return whether each pattern matches one of the ``windows`` at the sorted ``suffixes``."""
    low = np.zeros(len(patterns), np.int64)
    size = len(suffixes)
    while size > 1:
        half = size // 2
        low += half * (windows[suffixes[low + half]] <= patterns)
        size -= half
    return windows[suffixes[low]] == patterns


def _compute_match_lengths(
    lookahead: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    should_compare: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length for each pair of positions.

    ``lookahead`` holds the block of symbols starting at each position.
    """
    lengths = np.zeros(len(left), np.int64)
    (active,) = (should_compare & (lookahead[left, 0] == lookahead[right, 0])).nonzero()
    while active.size:
        n_matched = lengths[active]
        mismatches = (
            lookahead[left[active] + n_matched] != lookahead[right[active] + n_matched]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), lookahead.shape[1]
        )
        active = active[~has_mismatch]
    return lengths
