"""Store token ids in compressed binary files that support random access by document.

A token store is a folder containing:

- ``shards/*.zst``: seekable Zstandard files with one frame of little-endian ids per document. Each
  file's metadata records the bytes per id and the ``doc_id`` of every frame.
- ``index``: a Parquet table with the ``shard`` and ``frame`` of every ``doc_id``.
- ``manifest``: a Parquet table with one row per shard, including its global token offset.

Every task attempt writes to unique file names, and only the attempts that Spark commits appear in
the index and the manifest. Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from riskframe.frames import get_target_task_count
from riskframe.llm.documents import doc_id, select_texts_with_id
from riskframe.llm.seekable import FrameReader, FrameWriter
from riskframe.llm.texts import pieces
from riskframe.llm.tokenizer import ID_TYPE, TEXT_BYTES_PER_CALL, TokenizerFile
from riskframe.sources import folders

SHARD_TOKENS = 1 << 28
SHARD_DOCUMENTS = 1 << 20
WRITE_BUFFER_BYTES = 1 << 20

INDEX_SCHEMA = "doc_id bigint, shard string, frame bigint, n_tokens bigint"
MANIFEST_SCHEMA = "shard string, n_documents bigint, n_tokens bigint, start bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files on a file system accessible to both Spark and PyArrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs_df: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Encode every row, append ``end_id``, and write the ids in ascending ``doc_id`` order.

        A null or empty text is stored as ``end_id`` alone. Duplicate rows are preserved, rows with
        the same id are ordered by text hash, and null ids sort last. A shard rolls over after the
        document that reaches its size limit. The folder must be new or empty.
        """
        if folders.glob_paths(self.spark, f"{self.folder}/*"):
            raise FileExistsError(f"{self.folder} is not empty")
        tokenizer = TokenizerFile(self.spark, tokenizer_path)
        # Duplicates can be in any order; the source partition id lets a range boundary split them.
        tie_breakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        sort_keys = asc_nulls_last("doc_id"), *tie_breakers
        texts_df = select_texts_with_id(docs_df).withColumns(tie_breakers)
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_partition = partial(
            _write_shards, self._shards(), tokenizer, end_id, shard_tokens
        )
        folders.create_table(
            sorted_df.mapInArrow(write_partition, INDEX_SCHEMA), f"{self.folder}/index"
        )

        size_aggs = count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        manifest_df = (
            self._index().groupBy("shard").agg(*size_aggs).withColumn("start", offset)
        )
        folders.create_table(manifest_df, f"{self.folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return one row per shard. Shard names sort in document order."""
        if not folders.is_write_complete(self.spark, f"{self.folder}/manifest"):
            raise FileNotFoundError(f"{self.folder} holds no finished token store")
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def read(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Read all documents, or only the frames whose ``doc_id`` is in ``doc_ids_df``.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` as
        little-endian unsigned 32-bit integers. A corrupt frame fails the read.
        """
        shards_df = self.manifest().select("shard", "start")
        if doc_ids_df is None:
            requests_df = shards_df.withColumn(
                "frames", lit(None).cast("array<bigint>")
            )
        else:
            keys_df = doc_ids_df.select(doc_id().alias("wanted_id"))
            matched_df = self._index().join(
                keys_df, expr("doc_id <=> wanted_id"), "left_semi"
            )
            frames_df = matched_df.groupBy("shard").agg(
                collect_list("frame").alias("frames")
            )
            requests_df = shards_df.join(frames_df, "shard")
        partitioned_df = requests_df.repartitionByRange(
            get_target_task_count(self.spark), "shard"
        )
        return partitioned_df.mapInArrow(
            partial(_read_shards, self._shards()), DOCUMENTS_SCHEMA
        )

    def _index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def _shards(self) -> str:
        return folders.qualify_path(self.spark, f"{self.folder}/shards")


def _write_shards(
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to shards and yield their index rows."""
    encoder = tokenizer.encoder()
    id_type = np.dtype("<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4")
    end_id_bytes = np.array(end_id, id_type).tobytes()
    documents = itertools.chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()))
        for batch in pieces(batches, TEXT_BYTES_PER_CALL)
    )
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    for shard_index, first_document in enumerate(documents):
        shard = f"{TaskContext.get().partitionId():08}-{shard_index:08}-{uuid.uuid4().hex}.zst"
        doc_ids = []
        lengths = []
        remaining_tokens = shard_tokens
        with file_system.open_output_stream(
            f"{path}/{shard}", None, WRITE_BUFFER_BYTES
        ) as stream:
            writer = FrameWriter(stream)
            for document_id, token_ids in itertools.chain([first_document], documents):
                writer.add(token_ids.astype(id_type).tobytes() + end_id_bytes)
                doc_ids.append(document_id)
                lengths.append(len(token_ids) + 1)
                remaining_tokens -= lengths[-1]
                if remaining_tokens <= 0 or len(doc_ids) == SHARD_DOCUMENTS:
                    break
            writer.finish(
                json.dumps({"id_bytes": id_type.itemsize, "doc_ids": doc_ids}).encode()
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "shard": pa.repeat(shard, len(doc_ids)),
                "frame": np.arange(len(doc_ids)),
                "n_tokens": lengths,
            }
        )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_file_system(folder)
    for request in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        with file_system.open_input_file(f"{path}/{request['shard']}") as file:
            yield from _read_documents(
                FrameReader(file), request["start"], request["frames"]
            )


def _read_documents(
    reader: FrameReader, shard_offset: int, frames: list[int] | None
) -> Iterator[pa.RecordBatch]:
    metadata = json.loads(reader.note())
    doc_ids = pa.array(metadata["doc_ids"], pa.int64())
    id_type = f"<u{metadata['id_bytes']}"
    token_offsets = shard_offset + reader.content_offsets // metadata["id_bytes"]
    requested_frames = np.arange(len(doc_ids)) if frames is None else np.sort(frames)
    for frame_indices, payloads in reader.frames(requested_frames):
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(frame_indices),
                "start": token_offsets[frame_indices],
                "n_tokens": token_offsets[frame_indices + 1]
                - token_offsets[frame_indices],
                "ids": [
                    np.frombuffer(ids, id_type).astype(ID_TYPE).tobytes()
                    for ids in payloads
                ],
            }
        )


def _resolve_file_system(hadoop_path: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop path, which is not percent-encoded."""
    return FileSystem.from_uri(quote(hadoop_path, safe="/:@"))
