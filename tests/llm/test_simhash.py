"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.components import connected_components, build_spanning_forest
from riskframe.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from riskframe.llm.tiles import find_pairs_within_radius, find_near_duplicate_edges
from tests.llm import brute_force
from tests.llm.corpus import assert_rows, documents, edge_case_rows, random_text


def make_near_duplicate_chain(count):
    """Yield (doc_id, text) rows where each text differs from the previous one by one word."""
    words = random_text(9, 500).split()
    for i in range(count):
        words[7 * i] = f"edit{i}"
        yield 200 - i, " ".join(words)


@pytest.mark.parametrize("tile_size", [2, SimHashSettings.tile_size])
def test_groups_match_brute_force(spark, tile_size):
    rows = [*edge_case_rows(), *make_near_duplicate_chain(60)]
    groups = find_near_duplicate_groups(
        documents(spark, rows), SimHashSettings(tile_size=tile_size)
    )
    expected = brute_force.near_duplicates(rows)
    assert_rows(groups, expected)

    hashes = {doc_id: int(fingerprint, 16) for doc_id, fingerprint, _ in expected[-60:]}
    distances = [
        (hashes[doc_id] ^ hashes[root]).bit_count()
        for doc_id, _, root in expected[-60:]
    ]
    assert max(distances) > 4


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    docs = documents(spark, edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    ids = [1, 3, 5, 8, 9, 10, 11, 12, 13, 14, 14, None, 15, -(2**63), 2**63 - 1]
    assert_rows(
        deduplicated.select("doc_id", "key"), [(doc_id, "mine") for doc_id in ids]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def clustered_fingerprints(seed, n_centres, count):
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(n_centres))]
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(count)
    )
    return np.array([rng.choice(centres) ^ mask for mask in masks], np.uint64).view(
        np.int64
    )


def test_splitting_tiles_by_bit_prefix_preserves_components(spark, tmp_path):
    hashes = np.unique(clustered_fingerprints(1, 700, 3000))
    df = spark.createDataFrame(pa.table({"fingerprint": hashes}))
    edges = find_near_duplicate_edges(
        df, radius=4, tile_size=8, scratch=str(tmp_path)
    ).collect()
    pair_indices = np.argwhere(
        np.bitwise_count((hashes[:, None] ^ hashes).view(np.uint64)) <= 4
    )
    expected = brute_force.components(hashes.tolist(), hashes[pair_indices].tolist())
    assert brute_force.components(hashes.tolist(), edges) == expected


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_tile_pruning_keeps_all_pairs_within_radius(radius):
    hashes = clustered_fingerprints(radius, 4, 700)
    left, right = hashes[:400], hashes[300:]

    actual = np.hstack(list(find_pairs_within_radius(left, right, radius))).T.tolist()
    pairs = itertools.product(left.tolist(), right.tolist())
    assert sorted(actual) == sorted(
        [a, b] for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius
    )


def test_dense_component_is_reduced_to_spanning_tree():
    nodes = np.arange(300)
    edge_blocks = (np.array([np.full(300, node), nodes]) for node in nodes)
    (edges,) = build_spanning_forest(edge_blocks, max_links=1000)
    assert edges.to_pydict() == {"node": nodes[1:].tolist(), "root": [0] * 299}


def test_finds_components_that_span_multiple_tasks(spark, tmp_path):
    chain = random.Random(1).sample(range(-30, 30), 60)
    pairs = [
        *itertools.pairwise(chain),
        *((100 + spoke, 200) for spoke in range(30)),
        (300, 301),
    ]
    random.Random(2).shuffle(pairs)
    edges = spark.createDataFrame(
        [sorted(pair)[::-1] for pair in pairs], "node long, root long"
    )

    components = brute_force.components(set(itertools.chain(*pairs)), pairs)
    assert_rows(
        connected_components(edges, str(tmp_path), links_per_task=25),
        [
            (node, min(group))
            for node, group in components.items()
            if node != min(group)
        ],
    )
