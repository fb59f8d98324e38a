"""Tests for running totals and the evaluation curves built on them."""

import math
import random
import re

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from riskframe.operators import curves, ranking
from tests.helpers import assert_same_rows, sorted_rows


def compute_aucs(scored):
    return (
        curves.curve_areas(curves.score_points(scored))
        .select("auc_roc", "auc_pr")
        .first()
    )


def count_ranking_tasks(df, capsys):
    """Return the partition count of the ranking shuffle in the DataFrame's physical plan."""
    df.explain()
    plan = capsys.readouterr().out
    return int(
        re.search(r"hashpartitioning\([^)]*part_no[^,]*, (\d+)\), REPARTITION", plan)[1]
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the range and task size limits so tens of thousands of rows act as a large table."""
    monkeypatch.setattr(ranking, "MAX_ROWS_PER_RANGE", 100, raising=False)
    monkeypatch.setattr(ranking, "MAX_ROWS_PER_TASK", 1000, raising=False)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_window_functions(spark, descending):
    rng = random.Random(2)
    edge_values = [0.0, -0.0, math.inf, -math.inf, math.nan, 5e-324, 1.0, 1.0, 1.0]
    values = [
        rng.choice([rng.gauss(0, 1), rng.choice(edge_values)]) for _ in range(900)
    ]
    rows = [
        (rng.choice(["a", "a", "b", f"small{i % 60}"]), x) for i, x in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "team string, x double")
    team_window = Window.partitionBy("team")
    expected = df.groupBy("team", "x").agg(count("*").alias("n"))
    running_window = team_window.orderBy(desc("x") if descending else "x")
    totals = {
        "cum_n": F.sum("n").over(running_window),
        "all_n": F.sum("n").over(team_window),
    }

    assert_same_rows(
        ranking.running_totals(df, "x", {"n": count("*")}, ["team"], descending),
        expected.withColumns(totals | {"place": count("*").over(running_window)}),
    )


def test_range_sizes_stay_bounded_when_a_third_of_rows_tie(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 1e9, 1e9 + exp(id / 9000)) AS x"
    )
    range_counts = (
        ranking.with_range_partitions(df, "x", by=[]).groupBy("part_no").count()
    )
    sizes = [row["count"] for row in range_counts.collect()]
    assert len(sizes) >= 20 and max(sizes) <= 30_000 / df.rdd.getNumPartitions()


def test_only_large_groups_are_range_partitioned(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS shop", "double(id) AS x"
    )
    ranges = (
        ranking.with_range_partitions(df, "x", by=["shop"])
        .select("shop", "part_no")
        .distinct()
    )
    (split_group,) = ranges.groupBy("shop").count().where("count > 1").collect()
    assert split_group.shop == -1 and split_group["count"] >= 8


@pytest.mark.parametrize("n_rows", [20_000, 80_000])
def test_range_and_task_sizes_stay_bounded_as_table_grows(spark, small_tasks, n_rows):
    partitioned = ranking.with_range_partitions(
        spark.range(n_rows).selectExpr("double(hash(id)) AS x"), "x", by=[]
    )
    rows = partitioned.select("part_no", spark_partition_id().alias("task")).toPandas()
    assert len(rows) == n_rows
    assert rows.part_no.value_counts().max() <= 250
    assert rows.task.value_counts().max() <= 2500


def test_best_threshold_is_exact_across_many_partitions(spark, small_tasks, capsys):
    scored = spark.range(40_000).selectExpr(
        "id % 2 AS model_no",
        "double(id DIV 2) AS margin",
        "if(margin % 5 = 0, 'test', 'train') AS side",
        "int(margin >= 15000) AS is_fraud",
    )
    best = curves.best_threshold(scored, ["model_no"])
    assert count_ranking_tasks(best, capsys) >= 36
    assert sorted_rows(best) == [
        (model_no, 15001.0, 1.0, 999, 0, 3000, 1, 1998 / 1999) for model_no in (0, 1)
    ]


def test_most_profitable_threshold_is_exact_across_many_partitions(
    spark, small_tasks, capsys
):
    scored = spark.range(40_000).selectExpr(
        "id % 2 AS model_no",
        "double(model_no * (id DIV 2)) AS margin",
        "int(id >= 30000) AS is_fraud",
        "if(id >= 36000, 8D, 5D) AS amount",
    )
    best = curves.most_profitable_cut(scored, 5.0, ["model_no"])
    assert count_ranking_tasks(best, capsys) >= 36
    assert sorted_rows(best) == [
        (0, -69_000.0, 0.0, 20_000, 5000, 31_000.0),
        (1, 6000.0, 18_000.0, 2000, 2000, 16_000.0),
    ]


def test_default_limits_bound_task_size_for_ten_million_scores(spark, capsys):
    scored = spark.range(10_000_000).selectExpr(
        "id % 5 AS model_no",
        "double(hash(id)) AS margin",
        "0 AS is_fraud",
        "1D AS amount",
    )
    assert (
        count_ranking_tasks(
            curves.most_profitable_cut(scored, 5.0, ["model_no"]), capsys
        )
        >= 24
    )
    partitioned = ranking.with_range_partitions(scored, "margin", ["model_no"])
    sizes = [
        row["count"]
        for row in partitioned.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 10_000_000 and max(sizes) <= 650_000


@pytest.mark.parametrize("n_rows", [1, 2, 7, 10, 60_000, 60_001])
def test_exact_medians(spark, n_rows):
    values = spark.range(n_rows).selectExpr("pow(hash(id) % 9000, 3) AS x")
    assert (
        ranking.exact_medians(values, "x").first().median
        == values.toPandas().x.median()
    )


@pytest.mark.parametrize("n_rows", [1, 3, 10, 101, 200_003])
def test_exact_quantiles(spark, n_rows):
    values = spark.range(1, n_rows + 1).selectExpr("double(id) AS x")
    actual = sorted(row.x for row in ranking.exact_quantiles(values, "x", 10).collect())
    assert actual == sorted({math.ceil(j * n_rows / 10) for j in range(1, 10)})


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.3, 0), (0.1, 0)],
            (5 / 6, 61 / 72),
        ),
        ([(0.9, 0), (0.1, 0)], (0, 0)),
        ([(0.9, 1), (0.1, 1)], (1, 1)),
    ],
)
def test_auc_with_tied_scores_or_single_class(spark, rows, expected):
    scored = spark.createDataFrame(rows, "margin double, is_fraud int")
    assert compute_aucs(scored) == pytest.approx(expected)


def test_auc_matches_mllib(spark):
    scored = spark.range(3000).selectExpr(
        "int(id % 9 = 0) AS is_fraud",
        "double(hash(id) % 200 + 150 * is_fraud) AS margin",
    )
    evaluator_params = {
        "rawPredictionCol": "margin",
        "labelCol": "is_fraud",
        "numBins": 0,
    }
    expected = [
        BinaryClassificationEvaluator(metricName=name, **evaluator_params).evaluate(
            scored
        )
        for name in ("areaUnderROC", "areaUnderPR")
    ]
    assert compute_aucs(scored) == pytest.approx(expected, rel=1e-12)
