"""Tests for physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from riskframe.queries import all_queries

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
LARGEST_COMPILED_METHOD = 8000


def explain_query(spark, capsys, name, data_dir, mode="simple"):
    result = all_queries()[name](spark, data_dir)
    result.collect()
    result.explain(mode=mode)
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    [
        "auc_roc_pr",
        "class_separation",
        "gains_table",
        "merchant_metrics",
        "roc_pr_curve",
        "svm_best_threshold",
    ],
)
def test_ranking_queries_use_range_partitions_and_reuse_one_shuffle(
    spark, capsys, small_dir, name
):
    plan = explain_query(spark, capsys, name, small_dir)
    assert re.search(r"SortMergeJoin \[[^\]]*part_no", plan)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    # Only the input rows and the small offsets table are shuffled by part_no.
    assert len(re.findall(r"- Exchange hashpartitioning\([^)]*part_no", plan)) == 2
    assert not re.search("ExistingRDD|Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["kmeans_assign", "flag_by_cluster", "cluster_profiles"]
)
def test_python_udfs_run_in_single_arrow_eval_node(spark, capsys, small_dir, name):
    assert re.findall(
        r"\w*EvalPython", explain_query(spark, capsys, name, small_dir)
    ) == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "name",
    [
        "svm_score",
        "confusion_matrix",
        "describe_columns",
        "daily_metrics",
        "svm_best_threshold",
        "merchant_metrics",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, capsys, small_dir, name):
    code = explain_query(spark, capsys, name, small_dir, "codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", code)
    assert sizes and max(map(int, sizes)) < LARGEST_COMPILED_METHOD


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys, small_dir):
    assert "EqualTo(is_fraud,1)" in explain_query(
        spark, capsys, "class_filter", small_dir
    )
    assert "struct<is_fraud:int>" in explain_query(
        spark, capsys, "class_balance", small_dir
    )


def test_review_queue_applies_partial_limit_before_shuffle(spark, capsys, small_dir):
    assert "20, Partial" in explain_query(
        spark, capsys, "daily_review_queue", small_dir
    )
