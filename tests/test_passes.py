"""Tests for kernel aggregation over a DataFrame and for the nearest-centre kernel."""

from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from riskframe import kernels, passes
from riskframe.passes import RowBlocks
from tests import brute_force

SUM_KERNEL = partial(kernels.product_totals, origin=np.zeros(1))


def grid_points(max_rows):
    shape = st.tuples(st.integers(1, max_rows), st.just(3))
    return arrays(float, shape, elements=st.integers(-3, 3).map(float))


def sum_repeatedly(n_passes):
    total = 0.0
    for _ in range(n_passes):
        _, (value,), _ = yield SUM_KERNEL
        total += value
    return total


@settings(deadline=None, database=None)
@given(grid_points(30), grid_points(6), st.sampled_from([0.0, 1e9]))
def test_nearest_centre_breaks_ties_by_index_even_with_large_offset(
    points, centres, offset
):
    expected = brute_force.squared_distances(points, centres).argmin(axis=1)
    assert np.array_equal(
        kernels.find_nearest_centres(points + offset, centres + offset), expected
    )


@pytest.mark.parametrize("fan_in", [2, passes.FAN_IN])
def test_tree_aggregation_does_not_depend_on_fan_in(spark, monkeypatch, fan_in):
    monkeypatch.setattr(passes, "FAN_IN", fan_in)
    n_rows, sums, products = RowBlocks(
        spark.range(1001, numPartitions=50), ["id"]
    ).total(SUM_KERNEL)
    assert (n_rows, sums.tolist(), products.tolist()) == (1001, [500500], [[333833500]])


def test_fits_share_passes_and_read_only_assigned_subsets(spark, monkeypatch):
    blocks = RowBlocks(
        spark.range(6).selectExpr("id", "id % 3 AS part"), ["id"], "part"
    )
    kernels_per_pass = []
    original_totals = blocks.totals

    def totals_spy(requests):
        kernels_per_pass.append(len(requests))
        return original_totals(requests)

    monkeypatch.setattr(blocks, "totals", totals_spy)
    fits = [sum_repeatedly(n_passes) for n_passes in (1, 3, 0, 2)]

    assert blocks.run(fits, parts=[[0], [1, 2], [0], [7]]) == [3, 36, 0, 0]
    assert kernels_per_pass == [3, 2, 1]


def test_evicted_blocks_are_recomputed_and_cache_is_released_on_exit(spark):
    spark.catalog.clearCache()
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    with RowBlocks(spark.range(100), ["id"]) as blocks:
        assert blocks.total(SUM_KERNEL)[1] == 4950
        (rdd_id,) = set(get_cached_rdds()) - initial_rdd_ids
        get_cached_rdds()[rdd_id].unpersist(True)
        assert blocks.total(SUM_KERNEL)[1] == 4950
    assert set(get_cached_rdds()) <= initial_rdd_ids
