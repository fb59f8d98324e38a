"""Test that the skew join matches a regular join and spreads hot keys across tasks."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from riskframe.llm.hot_keys import HotKeys
from tests.helpers import setting
from tests.llm.corpus import assert_rows

N_ROWS = 3000


def make_skewed_df(spark, payload="id"):
    """Create a DataFrame where half the rows have key 0 and the rest have rare or null keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 99 != 1 THEN id % 700 END AS k"
    return spark.range(N_ROWS, numPartitions=24).selectExpr(
        key_expr, f"{payload} AS payload"
    )


def build_hot_keys(df):
    return HotKeys(df.groupBy("k").agg(count("*").alias("n")), "k")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(600).selectExpr("id % 400 AS k", "id AS found")
    assert_rows(
        build_hot_keys(df).join(df, lookup_df, how),
        df.join(lookup_df, "k", how).collect(),
    )


def test_joins_on_additional_keys(spark):
    df = make_skewed_df(spark, "id % 3")
    lookup_df = spark.range(400).selectExpr("id AS k", "1L AS payload")
    joined_df = build_hot_keys(df).join(df, lookup_df, also_on=["payload"])
    assert_rows(joined_df, df.join(lookup_df, ["k", "payload"]).collect())


@pytest.mark.parametrize("payload", ["id", "'the same in every row'"])
def test_hot_key_is_spread_across_partitions_without_aqe(spark, payload):
    df = make_skewed_df(spark, payload)
    lookup_df = spark.range(700).toDF("k").hint("merge")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = build_hot_keys(df).join(df, lookup_df).filter("k = 0")
        partition_sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == N_ROWS // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_empty_input_returns_no_rows(spark):
    df = make_skewed_df(spark).filter("false")
    assert build_hot_keys(df).join(df, spark.range(3).toDF("k")).count() == 0
