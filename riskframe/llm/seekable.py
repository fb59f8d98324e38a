"""Read and write the Zstandard seekable format: independent frames and a trailing seek table.

The seek table lists each frame's compressed size, decompressed size and content checksum. The table
and the writer's metadata are stored in skippable frames, so ``zstd -d`` outputs only the
concatenated contents.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from riskframe.llm.texts import mark_run_starts, lengths_to_offsets

# Magic numbers, checksum flag and record layouts defined by the seekable format.
METADATA_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
HEADER, ENTRY, FOOTER = "<II", "<III", "<IBI"
HEADER_BYTES, ENTRY_BYTES, FOOTER_BYTES = map(struct.calcsize, (HEADER, ENTRY, FOOTER))

# Adjacent frames are coalesced into reads of about this many bytes.
READ_BYTES = 4 << 20


class CorruptFileError(ValueError):
    """Raised when a file is truncated, is not in the seekable format, or fails a checksum."""


class FrameWriter:
    """Appends frames to a stream, followed by metadata and the seek table on ``finish``."""

    def __init__(self, stream: BinaryIO, level: int = 1) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Write a frame that can be decompressed independently."""
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Finalize the file by writing the metadata frame and the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._write(_build_skippable_frame(METADATA_MAGIC, compressed), b"")
        n_frames = len(self._entries) // ENTRY_BYTES
        footer = struct.pack(FOOTER, n_frames, HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._stream.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Loads a file's seek table, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - FOOTER_BYTES
        if footer_offset < 0:
            raise CorruptFileError("the file is too short for a seek table")
        n_frames, flags, magic = struct.unpack(
            FOOTER, file.read_at(FOOTER_BYTES, footer_offset)
        )
        entries_offset = footer_offset - n_frames * ENTRY_BYTES
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC) or entries_offset < 0:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        entries = np.frombuffer(
            file.read_at(footer_offset - entries_offset, entries_offset), "<u4"
        )
        frame_sizes, content_sizes, self._checksums = entries.reshape(-1, 3).T
        self._offsets = lengths_to_offsets(frame_sizes)
        if self._offsets[-1] + HEADER_BYTES != entries_offset:
            raise CorruptFileError("the seek table does not fit the size of the file")
        self.content_offsets = lengths_to_offsets(content_sizes[:-1])

    def note(self) -> bytes:
        """Return the metadata passed to ``FrameWriter.finish``."""
        start = self._offsets[-2] + HEADER_BYTES
        end = self._offsets[-1]
        return _decompress(
            zstandard.ZstdDecompressor(), self._file.read_at(end - start, start)
        )

    def frames(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Yield ``(indices, contents)`` batches for the frames at the given ascending indices."""
        decompressor = zstandard.ZstdDecompressor()
        offsets = self._offsets
        is_batch_start = mark_run_starts(
            indices - np.arange(len(indices))
        ) | mark_run_starts(offsets[indices] // READ_BYTES)
        for batch in np.split(indices, np.flatnonzero(is_batch_start))[1:]:
            bounds = offsets[batch[0] : batch[-1] + 2] - offsets[batch[0]]
            data = self._file.read_at(bounds[-1], offsets[batch[0]])
            contents = [
                _decompress(decompressor, data[a:b]) for a, b in zip(bounds, bounds[1:])
            ]
            if list(map(_checksum, contents)) != self._checksums[batch].tolist():
                raise CorruptFileError(
                    f"wrong checksum in frames {batch[0]} to {batch[-1]}"
                )
            yield batch, contents


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    try:
        return decompressor.decompress(frame)
    except zstandard.ZstdError as error:
        raise CorruptFileError(f"a frame cannot be decompressed: {error}") from error


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(HEADER, magic, len(content)) + content
