"""Count tokens using a content-addressed cache, so the same content is not tokenized twice."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskframe.frames import broadcast_if_small, create_small_dataframe
from riskframe.llm.documents import (
    KEY_TYPE,
    MAX_BROADCAST_KEYS,
    select_texts_with_key,
    stored,
)
from riskframe.llm.hot_keys import HotKeys
from riskframe.llm.texts import pieces
from riskframe.llm.tokenizer import TEXT_BYTES_PER_CALL, TokenizerFile
from riskframe.sources import folders

CACHE_SCHEMA = "digest binary, n_tokens bigint"
DIGESTS_SCHEMA = f"key {KEY_TYPE}, n_bytes bigint, digest binary"


class CountCache:
    """Parquet cache of token counts keyed by content digest, with a folder per tokenizer version.

    Each append writes to its own folder and is visible only once complete, so concurrent jobs can
    share a cache.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tokenizer_version: str
    ) -> None:
        self._spark = spark
        self._folder = f"{folder}/tokenizer-{tokenizer_version}"

    def read(self) -> DataFrame:
        """Read all cached counts. Concurrent appends of the same digest leave duplicate rows."""
        markers = folders.glob_paths(
            self._spark, f"{self._folder}/*/{folders.SUCCESS_MARKER}"
        )
        if not markers:
            return create_small_dataframe(self._spark, [], CACHE_SCHEMA)
        committed_paths = [marker.rpartition("/")[0] for marker in markers]
        return self._spark.read.schema(CACHE_SCHEMA).parquet(*committed_paths)

    def append(self, counts_df: DataFrame) -> None:
        """Append token counts to the cache."""
        folders.create_table(counts_df, f"{self._folder}/{uuid.uuid4().hex}")


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, cache_folder: str
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, excluding BOS/EOS tokens.

    Each text is normalised in ways that cannot change its tokens, and its SHA-256 is looked up in
    the cache for this tokenizer version. One text per missing digest is encoded and its count is
    cached. If there are no cache misses, no text is re-read or shuffled.

    Null and empty texts have 0 bytes and 0 tokens. Duplicate rows and null ids are preserved.
    """
    spark = docs_df.sparkSession
    tokenizer = TokenizerFile(spark, tokenizer_path)
    cache = CountCache(spark, cache_folder, tokenizer.version)
    texts_df = select_texts_with_key(docs_df)
    digests_df = stored(
        texts_df.mapInArrow(partial(_compute_digests, tokenizer), DIGESTS_SCHEMA),
        "digests",
    )

    with folders.scratch_folder(spark, "token-counts") as scratch:
        distinct_df = digests_df.groupBy("digest").agg(
            count("*").alias("n"), F.min("key").alias("key")
        )
        distinct_df = stored(distinct_df, "distinct", scratch)
        hot_digests = HotKeys(distinct_df, "digest")
        misses_df = distinct_df.drop("n").join(cache.read(), "digest", "left_anti")
        misses_df = stored(misses_df, "misses", scratch)
        if not misses_df.isEmpty():
            uncached_df = texts_df.join(
                broadcast_if_small(misses_df, MAX_BROADCAST_KEYS), "key"
            )
            deduped_df = uncached_df.dropDuplicates(["key"]).select("digest", "text")
            cache.append(
                deduped_df.mapInArrow(
                    partial(_count_batch_tokens, tokenizer), CACHE_SCHEMA
                )
            )

    counts_df = hot_digests.join(digests_df, cache.read().distinct(), "left")
    return counts_df.select("key.doc_id", "n_bytes", "n_tokens")


def _compute_digests(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        normalised_texts = map(tokenizer.normalise, batch["text"].to_pylist())
        digests = [hashlib.sha256(text).digest() for text in normalised_texts]
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {"key": batch["key"], "n_bytes": n_bytes, "digest": digests}
        )


def _count_batch_tokens(
    tokenizer: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.encoder()
    for batch in pieces(batches, TEXT_BYTES_PER_CALL):
        counts = [len(ids) for ids in encoder.encode(batch["text"].to_pylist())]
        yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})
