"""Vectorized tokenization, line splitting and hashing of texts with NumPy inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process text in chunks of this size to bound memory use and improve CPU cache locality.
CHUNK_BYTES = 1 << 19

# Byte class lookup tables. A token is a maximal run of one class; class 0 marks delimiters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC)))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def pieces(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    sizes: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``. A larger row gets its own slice.

    For compressed texts, ``sizes`` names the column that holds their uncompressed lengths.
    """
    for batch in batches:
        lengths = batch[sizes] if sizes else pc.binary_length(batch["text"])
        offsets = lengths_to_offsets(lengths.to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from its predecessor."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lookup_vocabulary_indices(
    vocabulary: pa.Array | pa.ChunkedArray, terms: pa.Array
) -> np.ndarray:
    """Return the index of each distinct term in a larger vocabulary, or -1 if it is missing."""
    term_indices = pc.index_in(vocabulary, terms).fill_null(len(terms)).to_numpy()
    vocabulary_indices = np.full(len(terms) + 1, -1)
    vocabulary_indices[term_indices] = np.arange(len(vocabulary))
    return vocabulary_indices[:-1]


class Texts:
    """UTF-8 texts in one buffer. Each is newline-terminated, so no word or line spans two texts."""

    def __init__(self, values: Sequence[bytes]) -> None:
        self.data = b"\n".join([*values, b""])
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.offsets = lengths_to_offsets([len(value) + 1 for value in values])

    @classmethod
    def of(cls, rows: pa.RecordBatch, lower: bool = False) -> Texts:
        """Build from a batch's binary ``text`` column, optionally lowercasing A-Z."""
        values = rows["text"].to_pylist()
        return cls([value.lower() for value in values] if lower else values)

    def tokens(self, byte_classes: bytes = NON_SPACE) -> Spans:
        """Return maximal runs of bytes of the same nonzero class; by default, the words."""
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(mark_run_starts(class_ids))
        token_runs = np.flatnonzero(class_ids[boundaries])
        return Spans(self, boundaries[token_runs], boundaries[token_runs + 1])

    def lines(self) -> Spans:
        """Return the non-blank lines, excluding their trailing newlines."""
        ends = np.flatnonzero(self.bytes == ord("\n"))
        starts = np.concatenate([[0], ends[:-1] + 1])
        in_word = np.frombuffer(self.data.translate(NON_SPACE), bool)
        is_non_blank = np.logical_or.reduceat(in_word, starts)
        return Spans(self, starts[is_non_blank], ends[is_non_blank])


@dataclass(frozen=True)
class Spans:
    """Byte ranges within the ``texts`` buffer, such as its words."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, selection: np.ndarray) -> Spans:
        return Spans(self.texts, self.starts[selection], self.ends[selection])

    def firsts(self) -> np.ndarray:
        """Return the number of spans before each text, followed by the total span count."""
        return np.searchsorted(self.starts, self.texts.offsets)

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.firsts())

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        counts = self.counts()
        return np.repeat(np.arange(len(counts)), counts)

    def strings(self) -> pa.Array:
        """Return the bytes of each span."""
        lengths = self.ends - self.starts
        return binary_array(
            self.texts.bytes[concat_ranges(self.starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span, eight bytes at a time. Spans must be non-empty."""
        data = self.texts.data
        uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        n_lanes = (self.ends - self.starts + 7) >> 3
        offsets = lengths_to_offsets(n_lanes)
        lane_starts = np.arange(0, 8 * offsets[-1], 8) + np.repeat(
            self.starts - 8 * offsets[:-1], n_lanes
        )
        n_remaining = np.repeat(self.ends, n_lanes) - lane_starts
        lanes = (
            mix64(uint64_view[lane_starts] & LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])
            + n_remaining.view(np.uint64) * GOLDEN_RATIO_64
        )
        return np.diff(np.cumsum(mix64(lanes))[offsets[1:] - 1], prepend=np.uint64(0))


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every ``size``-token n-gram within a single text."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = np.full(count, size, np.uint64)
    for step in range(size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += hashes[step : step + count]
    starts = np.flatnonzero(
        text_indices[:count] == text_indices[size - 1 : size - 1 + count]
    )
    return starts, mix64(ngram_hashes[starts])
