"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Each token maps
to a ``maxent`` symbol: the most frequent words get dedicated symbols, and the rest are hashed to
shared symbols by their first and last byte. A shared symbol's probability is split among its words
in proportion to their smoothed counts, with some mass reserved for unseen words. Every word in the
corpus therefore has its own probability.

The full word counts stay in a table. Only a bounded vocabulary of frequent words is broadcast to
the tasks; counts for the remaining words are joined to the documents afterwards.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from riskframe.frames import collect_small, get_target_task_count
from riskframe.llm.documents import select_texts_with_id, stored
from riskframe.llm.maxent import (
    N_SYMBOLS,
    Features,
    Learner,
    MaxEnt,
    compute_log_priors,
)
from riskframe.llm.texts import (
    Spans,
    Texts,
    mix64,
    lengths_to_offsets,
    pieces,
    lookup_vocabulary_indices,
)

SMOOTHING = 0.5
N_SHARED_SYMBOLS = 1024
N_OWN_SYMBOLS = N_SYMBOLS - N_SHARED_SYMBOLS
MAX_LISTED_BYTES = 64
LEVELS_PER_DOUBLING = 16
CHUNK_BYTES = 2 << 20
WEIGHTS_PER_BLOCK = 1 << 16

PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double, "
    "unlisted array<binary>"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for a single training pass over the corpus.

    Texts are hashed into ``n_steps`` shards. In each step, every task trains on its partition of
    one shard, starting from the same weights, and the weight deltas are averaged. ``listed_words``
    caps the broadcast vocabulary, so it only controls how many lookups are left to the join.
    """

    features: Features = Features()
    n_steps: int = 3
    rate: float = 1.5
    inertia: float = 16.0
    tokens_per_task: int = 3_000_000
    listed_words: int = 1 << 18
    seed: int = 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized ``counts`` for all words, plus the state sent to tasks."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    listed: Broadcast
    features: Features
    masses: np.ndarray
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train on every token of every row. A null or empty text yields only the end token.

    Duplicate rows count each time. With empty input, every word is unseen and equally likely. The
    counts are exact; the weights also depend on the seed and the input partitioning.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, shape long, n long"
    )
    counts = stored(
        partial_counts.groupBy("word", "shape").agg(F.sum("n").alias("n")),
        "word-counts",
    )

    shape_totals = np.zeros((N_SHARED_SYMBOLS, 2), np.int64)
    for shape, *totals in collect_small(
        counts.groupBy("shape").agg(F.sum("n"), count("*"))
    ):
        shape_totals[shape] = totals
    n_tokens, n_distinct = shape_totals.sum(axis=0).tolist()
    vocab = _get_most_frequent_words(counts, settings.listed_words)
    masses = _compute_symbol_masses(vocab, shape_totals)
    broadcast_vocab = spark.sparkContext.broadcast(vocab)

    weights = settings.features.zero_weights()
    n_tasks = min(
        n_tokens // (settings.n_steps * settings.tokens_per_task) + 1,
        get_target_task_count(spark),
    )
    shard = pmod(xxhash64(lit(settings.seed), "doc_id"), lit(settings.n_steps))
    for step in range(settings.n_steps):
        broadcast_weights = spark.sparkContext.broadcast(weights)
        train_fn = partial(
            _train_partition, settings, step, broadcast_vocab, masses, broadcast_weights
        )
        shard_texts = texts.filter(shard == step).select("text").coalesce(n_tasks)
        deltas = shard_texts.mapInArrow(
            train_fn, "first bigint, n_tokens bigint, change binary"
        )
        weights = weights + _aggregate_weight_deltas(deltas, weights.size).reshape(
            weights.shape
        )
        broadcast_weights.destroy()
    return LanguageModel(
        counts,
        n_tokens,
        n_distinct,
        broadcast_vocab,
        settings.features,
        masses,
        weights,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the smoothed
    unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text yields
    only the end token. Duplicate rows and rows with null ids are preserved.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    score_fn = partial(
        _score, model.features, model.listed, model.masses, broadcast_weights
    )
    partial_scores = select_texts_with_id(docs).mapInArrow(
        score_fn, PARTIAL_SCORES_SCHEMA
    )
    partial_scores = stored(
        partial_scores.withColumn("row_no", monotonically_increasing_id()),
        "partial-scores",
    )
    broadcast_weights.destroy()

    # Words outside the broadcast vocabulary were scored as unseen; correct from the full counts.
    log_correction = log10(col("n") / SMOOTHING + 1)
    corrections = (
        partial_scores.select("row_no", explode("unlisted").alias("word"))
        .join(model.counts, "word")
        .groupBy("row_no")
        .agg(count("*").alias("n_found"), F.sum(log_correction).alias("gain"))
    )
    log_total = float(np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1)))
    gain = coalesce("gain", lit(0.0))
    return partial_scores.join(corrections, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_found", lit(0))).alias("n_known"),
        (col("log_counts") + gain - col("n_tokens") * log_total).alias("base_score"),
        (col("score") + gain).alias("score"),
    )


def _get_most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` short words, most frequent first, using a histogram cutoff."""
    frequency_bucket = floor(log2("n") * LEVELS_PER_DOUBLING)
    short_words = counts.filter(length("word") <= MAX_LISTED_BYTES)
    histogram = sorted(
        collect_small(short_words.groupBy(frequency_bucket).count()), reverse=True
    )
    cumulative_sizes = itertools.accumulate(n_words for _, n_words in histogram)
    top_buckets = [
        row[0] for row, size in zip(histogram, cumulative_sizes) if size <= max_words
    ]
    words = short_words.filter(frequency_bucket.isin(top_buckets)).toArrow()
    return words.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()


def _compute_symbol_masses(vocab: pa.Table, shape_totals: np.ndarray) -> np.ndarray:
    """Sum smoothed word counts per symbol, including one unseen word for each shared symbol."""
    top_words = vocab[:N_OWN_SYMBOLS]
    masses = np.zeros(N_SYMBOLS)
    masses[: len(top_words)] = top_words["n"].to_numpy() + SMOOTHING
    top_mass_by_shape = np.bincount(
        top_words["shape"].to_numpy(), masses[: len(top_words)], N_SHARED_SYMBOLS
    )
    masses[N_OWN_SYMBOLS:] = (
        shape_totals @ [1, SMOOTHING] - top_mass_by_shape + SMOOTHING
    )
    return masses


def _aggregate_weight_deltas(deltas: DataFrame, n_weights: int) -> np.ndarray:
    """Average per-task weight deltas by block on the executors, and collect only the result."""
    partitioned = deltas.repartition("first").sortWithinPartitions("first")
    mean = np.zeros(n_weights, np.float32)
    for offset, delta in collect_small(
        partitioned.mapInArrow(_average_delta_blocks, "first bigint, change binary")
    ):
        mean[offset : offset + WEIGHTS_PER_BLOCK] = np.frombuffer(delta, np.float16)
    return mean


class _Tokens:
    """A batch's tokens, dictionary-encoded as ``indices`` into the distinct ``words``."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = Texts.of(batch, lower=True)
        words = texts.tokens()
        # Use the line feed after each text as its end token, since it cannot collide with a word.
        insert_indices = words.firsts()[1:]
        text_ends = texts.offsets[1:]
        starts = np.insert(words.starts, insert_indices, text_ends - 1)
        ends = np.insert(words.ends, insert_indices, text_ends)
        encoded = Spans(texts, starts, ends).strings().dictionary_encode()
        self.words = encoded.dictionary
        self.indices = encoded.indices.to_numpy()
        self.lengths = words.counts() + 1
        self.firsts = lengths_to_offsets(self.lengths)[:-1]
        self.positions = np.arange(len(starts)) - np.repeat(self.firsts, self.lengths)

        word_to_token = np.empty(len(self.words), np.int64)
        word_to_token[self.indices] = np.arange(len(starts))
        first_bytes = texts.bytes[starts[word_to_token]]
        last_bytes = texts.bytes[ends[word_to_token] - 1]
        self.shapes = (
            mix64(first_bytes.astype(np.uint64) << 8 | last_bytes) % N_SHARED_SYMBOLS
        ).view(np.int64)

    def look_up(self, listed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its count in the ``listed`` vocabulary (0 if absent)."""
        ranks = lookup_vocabulary_indices(listed["word"], self.words)
        has_own_symbol = (ranks >= 0) & (ranks < N_OWN_SYMBOLS)
        symbols = np.where(has_own_symbol, ranks, N_OWN_SYMBOLS + self.shapes)
        return symbols[self.indices], np.append(listed["n"], 0)[ranks][self.indices]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values, self.firsts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in map(_Tokens, pieces(batches, CHUNK_BYTES)):
        counts = np.bincount(tokens.indices)
        yield pa.record_batch(
            {"word": tokens.words, "shape": tokens.shapes, "n": counts}
        )


def _train_partition(
    settings: TrainingSettings,
    step: int,
    listed: Broadcast,
    masses: np.ndarray,
    weights: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield the weight deltas in blocks."""
    model = MaxEnt(settings.features, compute_log_priors(masses), weights.value.copy())
    seed = [settings.seed, step, TaskContext.get().partitionId()]
    learner = Learner(model, settings.rate, settings.inertia * (step + 1), seed)
    n_tokens = 0
    for tokens in map(_Tokens, pieces(batches, CHUNK_BYTES)):
        learner.learn(tokens.look_up(listed.value[:N_OWN_SYMBOLS])[0], tokens.positions)
        n_tokens += len(tokens.indices)
    if not n_tokens:
        return
    old_weights = weights.value.ravel()
    new_weights = model.weights.ravel()
    for offset in range(0, old_weights.size, WEIGHTS_PER_BLOCK):
        block = slice(offset, offset + WEIGHTS_PER_BLOCK)
        delta = (new_weights[block] - old_weights[block]).astype(np.float16).tobytes()
        yield pa.record_batch(
            {"first": [offset], "n_tokens": [n_tokens], "change": [delta]}
        )


def _average_delta_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for offset, block_rows in itertools.groupby(rows, itemgetter("first")):
        weighted_sum = n_tokens = 0
        for row in block_rows:
            weighted_sum += (
                np.frombuffer(row["change"], np.float16).astype(float) * row["n_tokens"]
            )
            n_tokens += row["n_tokens"]
        mean = (weighted_sum / n_tokens).astype(np.float16)
        yield pa.record_batch({"first": [offset], "change": [mean.tobytes()]})


def _score(
    features: Features,
    listed: Broadcast,
    masses: np.ndarray,
    weights: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    model = MaxEnt(features, compute_log_priors(masses), weights.value)
    for batch in pieces(batches, CHUNK_BYTES):
        tokens = _Tokens(batch)
        symbols, counts = tokens.look_up(listed.value)
        log_counts = np.log10(counts + SMOOTHING)
        symbol_log_probs = model.log10_probabilities(symbols, tokens.positions)
        n_known = tokens.per_text(np.sign(counts))
        oov_words = tokens.words.take(tokens.indices[counts == 0])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.lengths,
                "n_known": n_known,
                "log_counts": tokens.per_text(log_counts),
                "score": tokens.per_text(
                    symbol_log_probs + log_counts - np.log10(masses[symbols])
                ),
                "unlisted": pa.ListArray.from_arrays(
                    lengths_to_offsets(tokens.lengths - n_known), oov_words
                ),
            }
        )
