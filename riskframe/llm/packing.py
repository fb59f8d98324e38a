"""Pack documents into training sequences by first-fit decreasing, within random groups."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sqrt,
    substring,
    xxhash64,
)

from riskframe.frames import broadcast_if_small, get_target_task_count
from riskframe.llm.documents import MAX_BROADCAST_KEYS, select_texts_with_id, stored
from riskframe.llm.texts import pieces
from riskframe.llm.tokenizer import ID_TYPE, TEXT_BYTES_PER_CALL, Encoder, TokenizerFile

# Per-row overhead added to the text size, so that a group of empty documents is bounded too.
ROW_BYTES = 64

# Zstandard compresses prose better than Spark's default shuffle codec. Shorter texts are better
# left to that codec, which also exploits redundancy across rows.
MIN_COMPRESSED_BYTES = 700

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in PIECE_FIELDS)}>>"
)


@dataclass(frozen=True)
class PackingSettings:
    """The sequence format and the target size of each packing group in bytes."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    group_bytes: int = 4 << 20
    seed: int = 1


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids that fits in one sequence."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens`` (before padding), ``ids`` and ``pieces`` per sequence.

    Each document is tokenized and the end id appended; a null or empty text yields only the end id.
    Only documents longer than a sequence are split, into full sequences and a remainder. A seeded
    hash assigns documents to groups that are packed independently, so the result does not depend
    on the input partitioning. The same hash breaks ties between pieces of equal length.

    Null document ids stay null, and duplicate rows are packed each time. If the duplicates of a row
    would overflow a group, they are assigned to groups individually, like distinct documents.

    ``ids`` are little-endian unsigned 32-bit integers, padded to the full length unless the token
    count is a power of two. Sequence ids are unique but not consecutive.
    """
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)
    assigned = _assign_packing_groups(docs, settings).withColumn(
        "n_bytes", octet_length("text")
    )
    compressed = assigned.mapInArrow(_compress_texts, assigned.schema)
    grouped = compressed.repartition("group").sortWithinPartitions("group", "draw")
    return grouped.mapInArrow(
        partial(_pack_groups, tokenizer, settings), SEQUENCES_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document position, sequence position and ``ids``."""
    bytes_per_id = ID_TYPE.itemsize
    ids = substring(
        "ids", col("offset") * bytes_per_id + 1, col("length") * bytes_per_id
    )
    exploded = sequences.select("sequence_id", "ids", inline("pieces"))
    return exploded.select(
        *PIECE_FIELDS[:-1], "sequence_id", "offset", ids.alias("ids")
    )


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each bin's items as indices into ``lengths``. No length may exceed ``capacity``.

    The bins are the leaves of a tournament tree in which every node stores the maximum free space
    in its subtree, so the first bin that fits is found and updated in logarithmic time.
    """
    n_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins: dict[int, list[int]] = {}
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < lengths[item])
        bins.setdefault(node, []).append(item)
        free_space[node] -= lengths[item]
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return list(bins.values())


def _assign_packing_groups(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Return each text with its seeded hash (``draw``) and the ``group`` derived from it."""
    texts = select_texts_with_id(docs).withColumn(
        "draw", xxhash64(lit(settings.seed), "doc_id", "text")
    )
    key_bytes = F.sum(octet_length("text") + ROW_BYTES)
    is_hot_key = (count("*") > 1) & (key_bytes > settings.group_bytes)
    key_stats = texts.groupBy("draw").agg(
        key_bytes.alias("weight"), is_hot_key.alias("is_crowded")
    )
    n_bytes, has_hot_keys = key_stats.agg(
        F.sum("weight"), bool_or("is_crowded")
    ).first()
    if has_hot_keys:
        texts = _salt_hot_keys(
            texts,
            stored(key_stats.filter("is_crowded").select("draw"), "crowded-draws"),
        )
    n_groups = (n_bytes or 0) // settings.group_bytes + 1
    return texts.withColumn("group", pmod("draw", lit(n_groups)))


def _salt_hot_keys(texts: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Rehash ``draw`` for rows with a hot key, using each duplicate's index as the salt.

    Duplicates are counted and then regenerated in two explode steps, so that no single task
    generates all of them.
    """
    hot_keys = broadcast_if_small(hot_keys, MAX_BROADCAST_KEYS)
    salted = (
        texts.join(hot_keys, "draw", "left_semi")
        .groupBy("draw", "doc_id", "text")
        .agg(count("*").alias("n"), ceil(sqrt(count("*"))).alias("step"))
        .withColumn("first", expr("explode(sequence(0L, n - 1, step))"))
        .repartition(get_target_task_count(texts.sparkSession), "draw", "first")
        .withColumn(
            "copy_no", expr("explode(sequence(first, least(first + step, n) - 1))")
        )
        .select("doc_id", "text", xxhash64("draw", "copy_no").alias("draw"))
    )
    return texts.join(hot_keys, "draw", "left_anti").unionByName(salted)


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        column_index = batch.schema.get_field_index("text")
        texts = pa.array(
            _convert_long_texts(batch, compressor.compress), batch["text"].type
        )
        yield batch.set_column(column_index, batch.field(column_index), texts)


def _convert_long_texts(
    batch: pa.RecordBatch, convert: Callable[[bytes], bytes]
) -> list[bytes]:
    """Return all texts, converting those whose raw ``n_bytes`` meets the compression threshold."""
    return [
        convert(text) if n_bytes >= MIN_COMPRESSED_BYTES else text
        for text, n_bytes in zip(
            batch["text"].to_pylist(), batch["n_bytes"].to_pylist()
        )
    ]


def _pack_groups(
    tokenizer: TokenizerFile,
    settings: PackingSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keyed_pieces = _tokenize_and_split(tokenizer.encoder(), settings, batches)
    for group, members in itertools.groupby(keyed_pieces, itemgetter(0)):
        next_id = group << 32
        for subgroup in _split_oversized_group(
            map(itemgetter(1), members), settings.group_bytes
        ):
            lengths = [len(piece.ids) for piece in subgroup]
            bins = first_fit_decreasing(lengths, settings.sequence_length)
            yield _build_sequence_batch(
                [[subgroup[i] for i in indices] for indices in bins], next_id, settings
            )
            next_id += len(bins)


def _tokenize_and_split(
    encoder: Encoder, settings: PackingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Piece]]:
    end_token = np.array([settings.end_id], ID_TYPE)
    max_length = settings.sequence_length
    decompressor = zstandard.ZstdDecompressor()
    for batch in pieces(batches, TEXT_BYTES_PER_CALL, sizes="n_bytes"):
        groups, doc_ids = (batch[name].to_pylist() for name in ("group", "doc_id"))
        texts = _convert_long_texts(batch, decompressor.decompress)
        for group, document_id, text_ids in zip(groups, doc_ids, encoder.encode(texts)):
            ids = np.concatenate([text_ids, end_token])
            for start in range(0, len(ids), max_length):
                yield group, Piece(
                    document_id, start, len(ids), ids[start : start + max_length]
                )


def _split_oversized_group(
    group: Iterable[Piece], group_bytes: int
) -> Iterator[list[Piece]]:
    """Yield the whole group, or bounded subgroups if a huge or highly duplicated row skews it."""
    subgroup, size = [], 0
    for piece in group:
        if size > 2 * group_bytes:
            yield subgroup
            subgroup, size = [], 0
        subgroup.append(piece)
        size += len(piece.ids) + ROW_BYTES
    yield subgroup


def _build_sequence_batch(
    bins: list[list[Piece]], first_id: int, settings: PackingSettings
) -> pa.RecordBatch:
    token_counts, serialized_ids, layouts = [], [], []
    for bin_pieces in bins:
        ids = np.full(settings.sequence_length, settings.pad_id, ID_TYPE)
        layout = []
        offset = 0
        for piece in bin_pieces:
            layout.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            ids[offset : offset + len(piece.ids)] = piece.ids
            offset += len(piece.ids)
        token_counts.append(offset)
        serialized_ids.append(
            (ids[:offset] if offset.bit_count() == 1 else ids).tobytes()
        )
        layouts.append(layout)
    layout_type = pa.list_(pa.struct([(name, pa.int64()) for name in PIECE_FIELDS]))
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(bins)),
            "n_tokens": token_counts,
            "ids": serialized_ids,
            "pieces": pa.array(layouts, layout_type),
        }
    )
