"""Judge documents by how much likelier they are as trusted text than as text of the raw corpus.

Both kinds of text are modelled as multinomials over hashed n-grams, as by Xie et al. (2023). Tokens
are words and runs of punctuation, and keep their case, since shouting and clutter are what tells
junk apart. A few plain counts catch what n-grams cannot see: texts that are short or repetitive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from riskframe.frames import collect_small
from riskframe.llm import documents
from riskframe.llm.texts import (
    NON_SPACE,
    WORDS_AND_PUNCTUATION,
    Spans,
    Texts,
    hash_ngrams,
    mix64,
    pieces,
)
from riskframe.sources.folders import scratch_folder

MAX_BUCKET_BITS = 20
SCORE_DECIMALS = 3
MIN_TEXTS_FOR_SPREAD = 30

# Byte classes: the symbols that are counted, and the first byte of a character in a word.
SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
WORD_CHARACTERS = bytes(NON_SPACE[byte] and byte >> 6 != 0b10 for byte in range(256))

COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
METRICS_TYPE = pa.struct({**dict.fromkeys(COUNTS, pa.int64()), "score": pa.float64()})


@dataclass(frozen=True)
class QualitySettings:
    """The n-gram features, and the limits that a document must keep.

    The spread of the trusted scores is the distance from their median down to their first decile.
    The lowest score that is kept lies ``spreads`` times that below the decile, but at most
    ``tolerance`` nats per n-gram: at 0.35, a document always goes if its typical n-gram has less
    than 0.7 times the likelihood ratio that it has in a trusted text at the decile.
    """

    max_gram: int = 2
    bucket_bits: int = 14
    tolerance: float = 0.35
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_pct: int = 30
    spreads: float = 8.0

    def __post_init__(self) -> None:
        if not 0 < self.bucket_bits <= MAX_BUCKET_BITS:
            raise ValueError(f"bucket_bits must lie between 1 and {MAX_BUCKET_BITS}")


@dataclass(frozen=True)
class QualityModel:
    """Per bucket of n-grams, the log of its probability in trusted text over that in the corpus."""

    settings: QualitySettings
    log_ratios: np.ndarray
    min_score: float

    def gram_scores(self, owners: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """The log-likelihood ratio of each n-gram, given its text and its bucket."""
        return self.log_ratios[buckets]


@dataclass(frozen=True)
class _LeaveOneOutScorer(QualityModel):
    """Scores each trusted text as if it alone were not trusted, so that it is not flattered."""

    in_trusted: np.ndarray
    raw: np.ndarray

    def gram_scores(self, owners: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        cells = owners << self.settings.bucket_bits | buckets
        _, cell, in_cell = np.unique(cells, return_inverse=True, return_counts=True)
        counts = self.in_trusted[buckets]
        total = self.in_trusted.sum()
        raw = self.raw[buckets]
        without = _compute_smoothed_ratios(
            counts - in_cell[cell], total - np.bincount(owners)[owners], raw
        )
        return self.log_ratios[buckets] + np.log(
            without / _compute_smoothed_ratios(counts, total, raw)
        )


def fit_quality_model(
    trusted: DataFrame, corpus: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Count all n-grams in the ``text`` of both tables. Each distinct text counts once.

    The trusted counts are smoothed towards the corpus, so a bucket with little evidence says
    little. Without any trusted text every score is 0, and only the plain counts decide.

    The lowest score that is kept follows the scores of the distinct trusted texts, up and down.
    """
    with scratch_folder(corpus.sparkSession, "quality-fit") as scratch:
        trusted = _deduplicate_texts(trusted, "copied-trusted", scratch)
        corpus = _deduplicate_texts(corpus, "copied", scratch)
        in_trusted = _collect_bucket_counts(trusted, settings)
        in_corpus = _collect_bucket_counts(corpus, settings)
        raw = (in_corpus + 1) / (in_corpus + 1).sum()
        ratios = _compute_smoothed_ratios(in_trusted, in_trusted.sum(), raw)
        log_ratios = np.log(ratios / (raw * ratios).sum())
        left_out = _LeaveOneOutScorer(settings, log_ratios, -np.inf, in_trusted, raw)
        return QualityModel(
            settings, log_ratios, _compute_score_threshold(trusted, left_out)
        )


def evaluate_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row: ``doc_id``, the plain counts, ``base_failed``, ``kept`` and ``score``.

    Words lie between ASCII white space. ``n_dup_lines`` counts the lines with a word that equal an
    earlier one, and ``n_repeat_words`` the words in windows that occur twice in the text. ``score``
    is the log-likelihood ratio divided by the number of n-grams. A document is kept unless the
    counts fail it or its score is below the limit; one exactly at a limit is kept.

    A null or empty text has no words, scores 0 and fails. Repeated rows and null ids each get
    their row.
    """
    documents.configure_arrow_batch_size(docs.sparkSession)
    measured = docs.select(
        documents.doc_id(), _quality_metrics_column(model).alias("measures")
    )
    base_failed, kept = _verdicts(col("measures"), model)
    *counts, score = (col("measures")[name].alias(name) for name in METRICS_TYPE.names)
    return measured.select("doc_id", *counts, base_failed, kept, score)


def drop_rejected(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns and without a shuffle."""
    documents.configure_arrow_batch_size(docs.sparkSession)
    measured = docs.select(
        struct("*").alias("row"), _quality_metrics_column(model).alias("measures")
    )
    _, kept = _verdicts(col("measures"), model)
    return measured.where(kept).select("row.*")


def _quality_metrics_column(model: QualityModel) -> Column:
    def measure(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts})
        parts = [
            _compute_quality_metrics(Texts.of(rows), model) for rows in pieces([batch])
        ]
        return pa.chunked_array(parts, METRICS_TYPE).combine_chunks()

    # Marked like this, the function is not copied into a filter that uses its result.
    once_per_row = arrow_udf(
        measure, from_arrow_type(METRICS_TYPE)
    ).asNondeterministic()
    return once_per_row(documents.text_bytes())


def _verdicts(measures: Column, model: QualityModel) -> tuple[Column, Column]:
    limits = model.settings
    repetitive = (
        100 * measures.n_repeat_words > limits.max_repeat_pct * measures.n_words
    )
    failed = (measures.n_words < limits.min_words) | repetitive
    kept = ~failed & (measures.score >= model.min_score)
    return failed.alias("base_failed"), kept.alias("kept")


def _compute_smoothed_ratios(
    counts: np.ndarray, total: np.ndarray | float, raw: np.ndarray
) -> np.ndarray:
    """Trusted counts over those that the corpus's probabilities would give, both smoothed."""
    return (counts + 1) / (raw * total + 1)


def _compute_score_threshold(trusted: DataFrame, model: QualityModel) -> float:
    """The limit, from the scores of all trusted texts that the counts do not fail.

    Too few of them show no spread, and get the whole tolerance.
    """
    measured = trusted.select(_quality_metrics_column(model).alias("measures"))
    failed, _ = _verdicts(col("measures"), model)
    histogram = (
        measured.where(~failed)
        .groupBy(F.round("measures.score", SCORE_DECIMALS))
        .count()
    )
    scores, counts = zip(*(collect_small(histogram) or [(0.0, 1)]))
    decile, median = np.quantile(
        scores, [0.1, 0.5], weights=counts, method="inverted_cdf"
    )
    known = sum(counts) >= MIN_TEXTS_FOR_SPREAD
    spread = max(median - decile, 10**-SCORE_DECIMALS) if known else np.inf
    return float(
        decile - min(model.settings.spreads * spread, model.settings.tolerance)
    )


def _deduplicate_texts(docs: DataFrame, purpose: str, folder: str) -> DataFrame:
    """Each ``text`` once. Unless very many have copies, only those are shuffled to be compared."""
    texts = docs.select(documents.text_bytes())
    hashed = texts.withColumn("hash", xxhash64("text"))
    copied = hashed.groupBy("hash").count().where("count > 1").select("hash")
    copied = broadcast(documents.stored(copied, purpose, folder))
    if copied.count() > documents.MAX_BROADCAST_KEYS:
        return texts.distinct()
    single, copies = (
        hashed.join(copied, "hash", how).drop("hash") for how in ("anti", "semi")
    )
    return single.union(copies.distinct())


def _collect_bucket_counts(docs: DataFrame, settings: QualitySettings) -> np.ndarray:
    documents.configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(documents.text_bytes())
    per_task = texts.mapInArrow(
        partial(_count_buckets, settings), "bucket bigint, n bigint"
    )
    buckets, totals = per_task.groupBy("bucket").sum("n").toArrow().columns
    counts = np.zeros(1 << settings.bucket_bits)
    counts[buckets.to_numpy()] = totals.to_numpy()
    return counts


def _assign_ngram_buckets(
    texts: Texts, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every n-gram."""
    tokens = texts.tokens(WORDS_AND_PUNCTUATION)
    hashes, owners = tokens.hashes(), tokens.owners()
    by_size = (
        hash_ngrams(hashes, owners, size + 1) for size in range(settings.max_gram)
    )
    places, grams = map(np.concatenate, zip(*by_size))
    return owners[places], (grams >> (64 - settings.bucket_bits)).view(np.int64)


def _count_buckets(
    settings: QualitySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << settings.bucket_bits, np.int64)
    for rows in pieces(batches):
        counts += np.bincount(
            _assign_ngram_buckets(Texts.of(rows), settings)[1], minlength=len(counts)
        )
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_quality_metrics(texts: Texts, model: QualityModel) -> pa.StructArray:
    words = texts.tokens()
    n_texts = len(texts.offsets) - 1
    owners, buckets = _assign_ngram_buckets(texts, model.settings)
    log_ratio = np.bincount(owners, model.gram_scores(owners, buckets), n_texts)
    measures = {
        "n_words": words.counts(),
        "word_chars": _count_bytes(texts, WORD_CHARACTERS),
        "n_symbols": _count_bytes(texts, SYMBOLS),
        "n_dup_lines": _count_duplicates(texts.lines()),
        "n_repeat_words": _count_words_in_repeats(words, model.settings.repeat_window),
        "score": log_ratio / np.bincount(owners, minlength=n_texts).clip(min=1),
    }
    return pa.record_batch(measures).to_struct_array()


def _count_bytes(texts: Texts, wanted: bytes) -> np.ndarray:
    is_wanted = np.frombuffer(texts.data.translate(wanted), np.uint8)
    return np.add.reduceat(is_wanted, texts.offsets[:-1], dtype=np.int64)


def _count_duplicates(spans: Spans) -> np.ndarray:
    """Per text, the spans that equal an earlier one."""
    owners, counts = spans.owners(), spans.counts()
    _, firsts = np.unique(
        spans.hashes() ^ mix64(owners.view(np.uint64)), return_index=True
    )
    return counts - np.bincount(owners[firsts], minlength=len(counts))


def _count_words_in_repeats(words: Spans, window: int) -> np.ndarray:
    """Per text, the words that lie in a window that it has twice."""
    owners = words.owners()
    places, windows = hash_ngrams(words.hashes(), owners, window)
    windows ^= mix64(owners[places].view(np.uint64))
    order = np.argsort(windows)
    twins = np.flatnonzero(np.diff(windows[order]) == 0)
    covered = np.zeros(len(words), bool)
    covered[places[order[np.union1d(twins, twins + 1)], None] + np.arange(window)] = (
        True
    )
    return np.bincount(owners[covered], minlength=len(words.counts()))
