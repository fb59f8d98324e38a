"""A Bloom filter for dropping unmatched rows before a join's shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

MIN_WORDS = 1 << 12
MAX_WORDS = 1 << 22

# Each hash sets four bits in one 64-bit word. The low 24 bits of the hash select the bit positions,
# and the next bits select the word.
BIT_SHIFTS = (0, 6, 12, 18)
WORD_SHIFT = 24


class BloomFilter:
    """A broadcast Bloom filter over a column of 64-bit hashes, capped at 32 MB.

    There are no false negatives. Many millions of hashes only raise the false positive rate.
    """

    def __init__(self, df: DataFrame, column: str) -> None:
        hashes = df.select(col(column).alias("hash"))
        n_words = min(max(1 << hashes.count().bit_length(), MIN_WORDS), MAX_WORDS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int((hash >> {shift}) & 63))" for shift in BIT_SHIFTS
        )
        by_word = hashes.groupBy(expr(f"(hash >> {WORD_SHIFT}) & {n_words - 1}"))
        word_indices, masks = by_word.agg(bit_or(expr(mask_sql))).toArrow().columns
        words = np.zeros(n_words, np.int64)
        words[word_indices.to_numpy()] = masks.to_numpy()
        self._words = df.sparkSession.sparkContext.broadcast(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""
        words = self._words.value
        probed_words = words[(hashes >> WORD_SHIFT) & (len(words) - 1)]
        all_bits_set = np.ones(len(hashes), np.int64)
        for shift in BIT_SHIFTS:
            all_bits_set &= probed_words >> ((hashes >> shift) & 63)
        return np.flatnonzero(all_bits_set)
