"""Tests for feature selection, scaling and train/test splitting."""

import math

import pytest
from pyspark.sql.functions import col

from riskframe.operators import features
from riskframe.operators.distributions import feature_correlations
from riskframe.plans.vector_table import write_vector_table


def test_scaling_divides_without_centring_and_zeroes_constants(spark):
    df = spark.createDataFrame([(1, 0.1), (2, 0.1), (3, 0.1)], "a int, `b.c` double")
    scaled = features.apply_scaler(df, features.fit_scaler(df, df.columns))
    assert sorted(scaled.collect()) == [(1, 0), (2, 0), (3, 0)]


def test_single_row_has_zero_stddev(spark):
    scaler = features.fit_scaler(spark.range(5, 6), ["id"])
    assert (scaler.n_rows, scaler.means.tolist(), scaler.deviations.tolist()) == (
        1,
        [5],
        [0],
    )


def test_stddev_and_correlation_are_stable_under_large_offset(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id", "id + 1e12 AS far", "id % 4 AS part"
    )
    (pooled,) = features.fit_scalers(df, ["id", "far"], "part", [range(4)])
    for scaler in (features.fit_scaler(df, ["id", "far"]), pooled):
        assert scaler.deviations == pytest.approx(
            [math.sqrt(1000 * 1001 / 12)] * 2, rel=1e-7
        )
    assert feature_correlations(df, ["id", "far"]).first().correlation == pytest.approx(
        1
    )


def test_subset_scalers_match_separate_fits(spark):
    df = spark.range(50).selectExpr(
        "id * id AS x", "0.3D AS constant", "id % 5 AS part"
    )
    subsets = [{0}, {1, 2, 4}, {9}]
    scalers = features.fit_scalers(df, df.columns[:2], "part", subsets)
    for subset, pooled in zip(subsets, scalers):
        expected = features.fit_scaler(
            df.filter(col("part").isin(subset)), df.columns[:2]
        )
        assert pooled.n_rows == expected.n_rows and pooled.deviations[1] == 0
        assert pooled.means == pytest.approx(expected.means)
        assert pooled.deviations == pytest.approx(expected.deviations)


@pytest.mark.parametrize("value", [None, math.nan, math.inf])
def test_fit_scaler_rejects_null_and_non_finite_values(spark, value):
    with pytest.raises(ValueError, match="complete rows"):
        features.fit_scaler(
            spark.createDataFrame([(1.0,), (value,)], "x double"), ["x"]
        )


def test_rejects_string_feature_columns(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 2.0, "3", 0)], "txn_id long, a double, b string, is_fraud int"
    )
    with pytest.raises(TypeError, match="numeric: b"):
        write_vector_table(df, str(tmp_path))


def test_vectors_and_quarantined_rows_are_written_to_separate_partitions(
    spark, tmp_path
):
    rows = [(1, 1.0, 2, 0), (2, math.nan, None, 1), (3, 1.0, None, None)]
    df = spark.createDataFrame(rows, "txn_id long, a double, b int, is_fraud int")
    write_vector_table(df, str(tmp_path))
    vectors = spark.read.parquet(f"{tmp_path}/section=vectors").select(
        "txn_id", "features"
    )
    quarantine = spark.read.parquet(f"{tmp_path}/section=quarantine")
    assert vectors.collect() == [(1, [1.0, 2.0])]
    assert sorted(quarantine.select("txn_id", "n_bad", "first_bad").collect()) == [
        (2, 2, "a"),
        (3, 1, "b"),
    ]


@pytest.mark.parametrize("key", ["id", None])
def test_split_is_independent_of_partitioning_and_other_rows(spark, key):
    def collect_ids(df):
        return {row.id for row in df.collect()}

    train, test = map(
        collect_ids, features.train_test_split(spark.range(2000, numPartitions=1), key)
    )
    _, larger_test = features.train_test_split(spark.range(3000, numPartitions=3), key)

    assert sorted([*train, *test]) == list(range(2000))
    assert len(test) == pytest.approx(400, abs=60)
    assert collect_ids(larger_test.filter("id < 2000")) == test
