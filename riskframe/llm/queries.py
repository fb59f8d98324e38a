"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains Parquet tables: ``documents`` (doc_id, text), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``conversations`` (conv_id, turn, role, text). For operators
that output text or token ids, the query reports their sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast, col, crc32, lit, sha2, size

from riskframe.frames import MAX_BROADCAST_ROWS, spread
from riskframe.llm import (
    chat,
    decontamination,
    line_chunks,
    packing,
    quality,
    simhash,
    substrings,
)
from riskframe.llm.documents import stored, total_length
from riskframe.llm.language_model import score_documents, train_language_model
from riskframe.llm.token_counts import count_tokens
from riskframe.llm.token_files import TokenStore
from riskframe.llm.tokenizer import tokenizer_path
from riskframe.sources.folders import new_work_folder, scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
STORED_END_ID = 2
N_FOLDS, HELD_OUT_FOLD = 5, 1
PACKING = packing.PackingSettings(end_id=1, sequence_length=2048)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if there are too few files to use every core."""
    return spread(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most four.
    """
    return simhash.find_near_duplicate_groups(read_documents(spark, data_dir))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, similarity to high-quality documents and filter decision."""
    docs = read_documents(spark, data_dir)
    return quality.evaluate_documents(
        docs, fit_quality_model_from_labels(docs, read_table(spark, data_dir, "labels"))
    )


def fit_quality_model_from_labels(
    docs: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    """Fit a quality model, using documents labelled as good and not as toxic as the reference."""
    reference_ids = labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    texts = docs.select("doc_id", "text")
    if reference_ids.count() <= MAX_BROADCAST_ROWS:
        return quality.fit_quality_model(
            texts.join(broadcast(reference_ids), "doc_id", "left_semi"), docs
        )
    # Materialize the join: it shuffles the corpus, and fitting reads the result several times.
    with scratch_folder(docs.sparkSession, "quality") as scratch:
        reference_docs = stored(
            texts.join(reference_ids, "doc_id", "left_semi"), "trusted", scratch
        )
        return quality.fit_quality_model(reference_docs, docs)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear earlier in the corpus from each document."""
    return line_chunks.deduplicate_lines(read_documents(spark, data_dir))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on four of five folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings duplicated in the corpus and summarize the result per document."""
    return substrings.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_length("spans").alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset and checksum."""
    store = TokenStore(spark, folder or new_work_folder(spark, "tokens"))
    store.write(
        read_documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER), STORED_END_ID
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's source, position and checksum."""
    return pack_documents(read_documents(spark, data_dir)).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 byte-level tokens.

    Return one row per document piece, with its token ids and checksum.
    """
    sequences = packing.pack_sequences(docs, tokenizer_path(BYTE_TOKENIZER), PACKING)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.explode_sequence_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length.

    If no ``cache`` directory from an earlier run is given, the counts are written to a new one.
    """
    docs = read_documents(spark, data_dir)
    cache = cache or new_work_folder(spark, "count-cache")
    counts = count_tokens(docs, tokenizer_path(WORD_TOKENIZER), cache)
    return counts.withColumn("over_limit", col("n_tokens") > PACKING.sequence_length)
