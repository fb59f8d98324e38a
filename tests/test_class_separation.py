"""Tests for class separation when a partition exceeds the per-task value limit."""

import math
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from riskframe.operators import curves, distributions
from riskframe.queries import profiling
from riskframe.schema import FEATURES, LABEL
from tests.helpers import assert_same_rows, run_sql, sql_for


@pytest.fixture
def limit_values(monkeypatch):
    """Return a function that limits how many values each task sends to the ranking stage."""
    return lambda n: monkeypatch.setattr(
        distributions, "MAX_VALUES_PER_TASK", n, raising=False
    )


@pytest.mark.parametrize("n_rows", [1000, 4000])
def test_ranking_input_partitions_stay_within_limit(
    spark, monkeypatch, limit_values, n_rows
):
    partition_sizes = []

    def score_points_spy(df, *args, **kwargs):
        partition_counts = df.groupBy(spark_partition_id()).count()
        partition_sizes.extend(row["count"] for row in partition_counts.collect())
        return curves.score_points(df, *args, **kwargs)

    limit_values(8000)
    monkeypatch.setattr(distributions, "score_points", score_points_spy)
    skewed_df = spark.range(n_rows, numPartitions=1).union(
        spark.range(50, numPartitions=5)
    )
    columns = [f"double(hash(id, '{name}')) AS {name}" for name in FEATURES]
    distributions.class_separation(
        skewed_df.selectExpr(*columns, f"int(id % 9 = 0) AS {LABEL}")
    )
    assert (
        sum(partition_sizes) == (n_rows + 50) * len(FEATURES)
        and max(partition_sizes) <= 8000
    )


def test_scans_each_feature_once_and_reuses_shuffle(
    spark, capsys, limit_values, small_dir
):
    limit_values(2000)
    result = profiling.class_separation(spark, small_dir)
    result.collect()
    result.explain(mode="formatted")
    final_plan, _, node_details = capsys.readouterr().out.partition(
        "== Initial Plan =="
    )
    scan_schemas = [
        re.search(
            rf"^\({node_id}\) Scan.*?ReadSchema: struct<(.*?)>",
            node_details,
            re.M | re.S,
        )[1]
        for node_id in re.findall(r"Scan parquet +\((\d+)\)", final_plan)
    ]
    assert len(scan_schemas) > 1 and final_plan.count("ReusedExchange") == 1
    assert sorted(re.findall(r"(\w+):double", ",".join(scan_schemas))) == sorted(
        FEATURES
    )


@pytest.mark.parametrize(
    "data_dir", ["small_dir", "awkward_dir", "empty_dir"], indirect=True
)
def test_matches_sql_when_features_are_split_across_tasks(
    spark, limit_values, data_dir
):
    limit_values(1000)
    expected = run_sql(sql_for("class_separation"), data_dir)
    assert_same_rows(profiling.class_separation(spark, data_dir), expected)


@pytest.mark.parametrize("max_values", [1, 12, 1000])
def test_handles_missing_values_duplicates_and_ties_at_any_limit(
    spark, limit_values, max_values
):
    rows = [
        (1.0, None, -0.0, 1.0, 0),
        (1.0, None, -0.0, 1.0, 0),
        (4.0, math.nan, math.inf, 4.0, 0),
        (4.0, -math.inf, 0.0, 4.0, 1),
        (9.0, 9.0, 9.0, 9.0, None),
        (9.0, 9.0, 9.0, 9.0, -1),
    ]
    df = spark.createDataFrame(
        rows, "d double, c double, b double, a double, y int"
    ).coalesce(1)
    limit_values(max_values)
    actual = distributions.class_separation(df, ["d", "c", "b", "a"], "y").orderBy(
        "place"
    )
    assert list(map(tuple, actual.collect())) == [
        ("d", 3, 1, 2.0, 4.0, 5 / 6, 2 / 3, 1),
        ("a", 3, 1, 2.0, 4.0, 5 / 6, 2 / 3, 2),
        ("b", 2, 1, 0.0, 0.0, 0.5, 0.0, 3),
        ("c", 0, 0, None, None, None, None, 4),
    ]
