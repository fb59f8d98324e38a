"""Tests for suffix arrays and repeated-substring removal against brute-force references."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import suffix_array
from riskframe.llm.substrings import RepeatSettings, remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import documents, edge_case_rows, random_text

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x00a\x80\xff"), min_size=3, max_size=60
).map(bytes)


def assert_matches_brute_force(spark, rows, repeat_settings):
    result = remove_repeats(documents(spark, rows), repeat_settings).collect()
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in result
    ]
    expected = brute_force.remove_repeated_spans(rows, repeat_settings.min_bytes)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return {doc_id: spans for doc_id, _, spans, _ in actual}


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 2, 3, 5000]), max_size=40), st.integers(1, 12))
def test_suffix_and_lcp_arrays_match_naive_sort(block, n_copies):
    symbols = [*block * n_copies, 0]
    order, ranks = suffix_array.build_suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda offset: symbols[offset:]
    )

    midpoint = len(symbols) // 2
    segments = np.array([0, midpoint]), np.array([midpoint, len(symbols) - midpoint])
    lcp = suffix_array.build_lcp_array(np.array(symbols), order, ranks, *segments)
    prefixes = (
        os.path.commonprefix([symbols[a:], symbols[b:]])
        for a, b in zip(order, order[1:])
    )
    assert lcp.tolist() == [0, *map(len, prefixes)]


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, SMALL_ALPHABET_BYTES)
def test_binary_search_matches_naive_substring_search(text, query_text):
    suffixes = np.array(sorted(range(len(text) - 2), key=lambda offset: text[offset:]))
    windows = suffix_array.sliding_windows(text, 3)
    queries = suffix_array.sliding_windows(query_text, 3)
    found = suffix_array.binary_search(windows, suffixes, queries)
    assert found.tolist() == [
        window in text for window in brute_force.windows(query_text, 3)
    ]


def test_edge_case_rows_and_repeats_at_length_threshold(spark):
    passage, shorter, halves = (
        "".join(random.Random(n).choices("abcd ", k=400)) for n in range(3)
    )
    boundary_rows = [
        (20, f"<{passage}>"),
        (21, f"[[{passage}]]"),
        (22, f"<{shorter[1:]}>"),
        (23, f"[[{shorter[1:]}]]"),
        (24, halves),
        (25, halves[:200]),
        (26, halves[200:]),
        (27, "z" * 400),
        (28, "y" * 401),
        (29, f"{passage[::-1]}é"),
        (30, f"{passage[::-1]}ü"),
    ]
    spans = assert_matches_brute_force(
        spark, edge_case_rows() + boundary_rows, RepeatSettings()
    )
    assert [spans[doc_id] for doc_id in range(20, 31)] == [
        *([(1, 401)], [(2, 402)]),
        *[[]] * 6,
        *[[(0, 401)]] * 3,
    ]


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(1, 3000), (12, 150), (40, 900)]
)
def test_repeats_are_found_across_many_small_shards(spark, min_bytes, shard_bytes):
    rng = random.Random(min_bytes)
    common = random_text(0, 9)

    def make_noise():
        return "".join(rng.choices("abé\x00", k=rng.randrange(30)))

    texts = [
        make_noise() + common[: rng.choice([0, 11, 30, 60])] + make_noise()
        for _ in range(200)
    ]
    rows = list(enumerate(texts + rng.sample(texts, 40)))
    assert_matches_brute_force(spark, rows, RepeatSettings(min_bytes, shard_bytes))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_rejects_shard_size_above_suffix_array_limit():
    with pytest.raises(ValueError, match="suffix array"):
        RepeatSettings(shard_bytes=1 << 30)
