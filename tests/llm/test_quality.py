"""Test heuristic counts and that the likelihood ratio separates unseen clean and corrupted text."""

import pytest

from riskframe.llm.quality import drop_rejected, fit_quality_model, evaluate_documents
from tests.llm import brute_force
from tests.llm.corpus import assert_rows, documents, edge_case_rows, random_text

# Synthetic corruptions used to generate low-quality text.
CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
)
CLEAN_DOCS = [(doc_id, random_text(doc_id, 300)) for doc_id in range(100, 500)]
CORRUPTED_DOCS = [
    (doc_id, CORRUPTIONS[doc_id % 3](random_text(doc_id, 300)))
    for doc_id in range(500, 560)
]

XFAIL_NEAR_DUPLICATES = pytest.mark.xfail(
    reason="near copies each count and widen the spread, so the mildest junk stays",
    strict=True,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, CLEAN_DOCS[:200]),
        documents(spark, CLEAN_DOCS + CORRUPTED_DOCS),
    )


def test_counts_match_brute_force(spark, model):
    rows = [
        *edge_case_rows(),
        (20, "a <b>\n\n\na <b>\n a <b>\n \n \na <b>"),
        *CORRUPTED_DOCS[:3],
    ]
    evaluated_df = evaluate_documents(documents(spark, rows), model)
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert_rows(evaluated_df.drop("kept", "score"), expected)
    assert_rows(
        evaluated_df.filter("n_words = 0").select("kept", "score").distinct(),
        [(False, 0.0)],
    )


def test_heuristic_thresholds_are_inclusive(spark, model):
    unique_words = [f"w{i}" for i in range(60)]
    repeated_words = unique_words[:9] + unique_words[:51]
    rows = enumerate(
        map(
            " ".join,
            [unique_words[:19], unique_words[:20], repeated_words[:-1], repeated_words],
        )
    )
    evaluated_df = evaluate_documents(documents(spark, list(rows)), model)
    assert_rows(
        evaluated_df.select("doc_id", "base_failed"),
        enumerate([True, False, True, False]),
    )


def test_drops_corrupted_and_keeps_clean_documents_outside_trusted_set(spark, model):
    docs_df = documents(
        spark,
        [
            *CLEAN_DOCS[200:],
            *CORRUPTED_DOCS,
            CLEAN_DOCS[200],
            (None, CLEAN_DOCS[201][1]),
            (1, None),
        ],
    )
    accepted_df = drop_rejected(docs_df, model)
    assert accepted_df.dtypes == docs_df.dtypes
    assert_rows(
        accepted_df.select("doc_id", "text"),
        [*CLEAN_DOCS[200:], CLEAN_DOCS[200], (None, CLEAN_DOCS[201][1])],
    )


def test_large_trusted_outlier_does_not_cause_false_rejections(spark):
    outlier_rows = [(1, "word " * 200_000)]
    corpus_df = documents(spark, CLEAN_DOCS + CORRUPTED_DOCS + outlier_rows)
    model = fit_quality_model(
        documents(spark, CLEAN_DOCS[:200] + outlier_rows), corpus_df
    )
    assert_rows(drop_rejected(corpus_df, model).select("doc_id", "text"), CLEAN_DOCS)


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_duplicates_do_not_change_scores_or_threshold(
    spark, model, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("riskframe.llm.documents.MAX_BROADCAST_KEYS", broadcast_keys)
    trusted_rows = CLEAN_DOCS[:200] + [CLEAN_DOCS[0]] * 300
    corpus_rows = (
        trusted_rows
        + CLEAN_DOCS[200:]
        + CORRUPTED_DOCS
        + [CLEAN_DOCS[-1], CORRUPTED_DOCS[0]] * 300
    )
    refitted = fit_quality_model(
        documents(spark, trusted_rows), documents(spark, corpus_rows)
    )
    assert refitted.log_ratios == pytest.approx(model.log_ratios)
    assert refitted.min_score == pytest.approx(model.min_score)


@pytest.mark.parametrize(
    "ending", ["", pytest.param(" {}", marks=XFAIL_NEAR_DUPLICATES)]
)
def test_drops_rare_corrupted_documents_when_a_third_of_rows_are_duplicates(
    spark, ending
):
    # Synthetic documents with a corrupted suffix.
    corrupted_docs = [
        (n, f"{random_text(n, 230)}\n{CORRUPTIONS[n](random_text(n + 9, 70))}")
        for n in range(3)
    ]
    duplicates = [(n, CLEAN_DOCS[-1][1] + ending.format(n)) for n in range(1000, 1200)]
    corpus_df = documents(spark, CLEAN_DOCS + corrupted_docs + duplicates)
    model = fit_quality_model(documents(spark, CLEAN_DOCS[:200]), corpus_df)
    accepted_ids = {
        row.doc_id for row in drop_rejected(corpus_df, model).select("doc_id").collect()
    }
    assert accepted_ids.isdisjoint(dict(corrupted_docs)) and accepted_ids.issuperset(
        dict(CLEAN_DOCS[:-1])
    )
    assert ending or accepted_ids.issuperset(dict(CLEAN_DOCS + duplicates))


def test_score_is_length_normalized(spark, model):
    rows = [(1, CORRUPTED_DOCS[0][1]), (2, " ".join([CORRUPTED_DOCS[0][1]] * 20))]
    short_doc, long_doc = evaluate_documents(documents(spark, rows), model).collect()
    assert short_doc.score == pytest.approx(long_doc.score, rel=0.02)


def test_empty_trusted_set_falls_back_to_heuristics(spark):
    empty_df = documents(spark, [])
    corrupted_df = documents(spark, CORRUPTED_DOCS)
    for corpus_df in (empty_df, corrupted_df):
        neutral_model = fit_quality_model(empty_df, corpus_df)
        assert neutral_model.log_ratios == pytest.approx(0, abs=1e-9)
    assert drop_rejected(corrupted_df, neutral_model).count() == len(CORRUPTED_DOCS)
    assert evaluate_documents(empty_df, neutral_model).count() == 0
