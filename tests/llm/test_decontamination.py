"""Test the prefix-filtered join against a brute-force n-gram search."""

import numpy as np

from riskframe.llm.decontamination import (
    OverlapSettings,
    compute_benchmark_overlap,
    drop_contaminated,
)
from riskframe.llm.hash_filter import BloomFilter
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_rows,
    benchmark,
    documents,
    edge_case_rows,
    random_text,
)

# Synthetic benchmark items: long, short, no words, duplicated, overlapping and with a null id.
QUESTION = "Which of the twelve rivers flows north before it turns to the sea, and why?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, "Say " + QUESTION),
    (3, "two words"),
    (4, "again and again and again and again"),
    (5, "ONE"),
    (6, None),
    (7, "?!"),
    (None, random_text(3, 90)[:150]),
    (8, random_text(2, 150_000)[-300:]),
]
CONTAMINATED_DOCS = [
    (
        20,
        f"{random_text(20, 30)} {QUESTION.upper().replace(' ', ' - ')}\n{random_text(21, 30)} {QUESTION}",
    ),
    (21, " ".join(QUESTION.split()[:9])),
    (22, " ".join(QUESTION.split()[9:])),
    (23, " ".join(QUESTION.split()[2:12])),
    (24, QUESTION.replace("before", "after")),
    (25, " ".join(reversed(QUESTION.split()))),
]


def test_overlap_matches_brute_force(spark):
    rows = edge_case_rows() + CONTAMINATED_DOCS
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )
    expected = [
        (doc_id, *brute_force.overlap(text, BENCHMARK_ITEMS)) for doc_id, text in rows
    ]
    assert_rows(overlap_df.drop("spans"), expected)
    assert expected[-6:-2] == [
        (20, 90, 30, ["10", "2"]),
        (21, 9, 0, []),
        (22, 6, 0, []),
        (23, 10, 10, ["10", "2"]),
    ]


def test_drops_contaminated_rows_and_preserves_schema(spark):
    rows = edge_case_rows() + CONTAMINATED_DOCS
    docs_df = documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.dtypes == docs_df.dtypes
    expected = [
        row for row in rows if not brute_force.overlap(row[1], BENCHMARK_ITEMS)[1]
    ]
    assert_rows(clean_df.select("doc_id", "text"), expected)


def test_lower_containment_threshold_tolerates_edits_affecting_few_shingles(spark):
    words = QUESTION.split()[:10]
    rows = [
        (pos, " ".join([*words[:pos], "other", *words[pos + 1 :]])) for pos in range(10)
    ]
    settings = OverlapSettings(shingle_words=3, min_containment=0.75)
    benchmark_df = benchmark(spark, [(1, " ".join(words))])
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), benchmark_df, settings
    )
    assert_rows(
        overlap_df.filter("n_hit = 10").select("doc_id"), [(0,), (1,), (8,), (9,)]
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        compute_benchmark_overlap(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    overlap_df = compute_benchmark_overlap(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert_rows(overlap_df, [(1, 2, 0, [], [])])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom_filter = BloomFilter(hashes_df.filter("id < 3000"), "hash")
    matched_indices = bloom_filter.passing(np.array(hashes_df.toArrow()["hash"]))
    assert (
        matched_indices[:3000].tolist() == list(range(3000))
        and len(matched_indices) < 3020
    )
