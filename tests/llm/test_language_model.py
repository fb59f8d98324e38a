"""Test that the language model is normalized, learns from context and uses exact token counts."""

import collections
import math
import random

import numpy as np
import pytest

from riskframe.llm.language_model import (
    TrainingSettings,
    score_documents,
    train_language_model,
)
from riskframe.llm.maxent import N_SYMBOLS, Features, MaxEnt, compute_log_priors
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows

SMALL_TABLES = Features(table_bits=10)


def tokens(text):
    return [*brute_force.words(brute_force.lower(text)), ""]


def make_trigram_text(seed):
    """Generate trigrams where the first word determines the third and the second is random."""
    rng = random.Random(seed)
    key_filler_pairs = ((rng.randrange(16), rng.randrange(100)) for _ in range(40))
    return " ".join(
        f"open{key} fill{filler} close{key}" for key, filler in key_filler_pairs
    )


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=SMALL_TABLES.zero_weights().shape).astype(np.float32)
    model = MaxEnt(
        SMALL_TABLES, compute_log_priors(rng.integers(0, 9, N_SYMBOLS)), weights
    )
    sequences = np.array([(7, 3000, symbol) for symbol in range(N_SYMBOLS)])
    log_probs = model.log10_probabilities(
        sequences.ravel(), np.tile([0, 1, 2], N_SYMBOLS)
    )
    assert (10 ** log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[::3]) < 1e-6


@pytest.mark.parametrize("listed_words", [0, 40, TrainingSettings.listed_words])
def test_counts_are_exact_regardless_of_task_vocabulary_size(spark, listed_words):
    train_rows = edge_case_rows()
    rows = [*edge_case_rows(), (50, "never seen an")]
    settings = TrainingSettings(SMALL_TABLES, n_steps=1, listed_words=listed_words)
    model = train_language_model(documents(spark, train_rows), settings)
    scored_rows = score_documents(documents(spark, rows), model).collect()

    counts = collections.Counter(
        token for _, text in train_rows for token in tokens(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (
            str(doc_id),
            len(freqs),
            sum(map(bool, freqs)),
            np.log10((freqs + 0.5) / smoothed_total).sum(),
        )
        for doc_id, text in rows
        for freqs in [np.array([counts[token] for token in tokens(text)])]
    )
    actual = sorted((str(row.doc_id), *row[1:4]) for row in scored_rows)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_skip_gram_features_improve_held_out_score_unless_words_are_shuffled(spark):
    train_df = documents(
        spark, [(doc_id, make_trigram_text(doc_id)) for doc_id in range(1500)]
    )
    model = train_language_model(
        train_df, TrainingSettings(SMALL_TABLES, tokens_per_task=30_000)
    )
    words = make_trigram_text(-1234567).split()
    rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    in_order, shuffled = sorted(
        score_documents(documents(spark, rows), model).collect()
    )

    optimal_score = -40 * math.log10(16 * 100)
    assert 1.2 * optimal_score < in_order.score < optimal_score
    assert shuffled.score < shuffled.base_score == pytest.approx(in_order.base_score)


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_df = documents(spark, [])
    model = train_language_model(empty_df, TrainingSettings(SMALL_TABLES, n_steps=1))
    (row,) = score_documents(documents(spark, [(1, "a b")]), model).collect()
    assert row == (1, 3, 0, pytest.approx(0), pytest.approx(-3 * math.log10(1024)))
    assert score_documents(empty_df, model).count() == 0
