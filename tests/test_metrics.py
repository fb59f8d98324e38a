"""Known-value tests for metrics and chart labels derived from cluster and confusion counts."""

import numpy as np
import pytest

from riskframe import ClusterModel, LinearModel
from riskframe.operators import charts, clusters, evaluation
from riskframe.operators.svm import svm_score

COUNTS_SCHEMA = "cluster_id int, normal bigint, fraud bigint"

# Known results for 284,807 card payments: (cluster, normal, fraud), by descending fraud rate.
KNOWN_CLUSTERS = [
    (5, 40, 203),
    (3, 2151, 16),
    (7, 3853, 11),
    (8, 19597, 38),
    (6, 97204, 114),
    (2, 110506, 106),
    (1, 34555, 4),
    (4, 424, 0),
    (0, 15985, 0),
]

# Expected metrics for the clusters above, and for an SVM evaluated on 20% of the same payments.
METRIC_NAMES = ["TP", "FP", "TN", "FN", "Accuracy", "Precision", "Recall", "F1_Score"]
KNOWN_KMEANS_COUNTS = [203, 40, 284275, 289]
KNOWN_KMEANS_RATES = [
    0.9988448317632642,
    0.8353909465020576,
    0.41260162601626016,
    0.5523809523809524,
]
KNOWN_SVM_COUNTS = [47, 11, 56865, 32]
KNOWN_SVM_RATES = [
    0.999245017996664,
    0.8103448275862069,
    0.5949367088607594,
    0.6861313868613138,
]


def collect_metric_rows(counts):
    return evaluation.unpivot_metrics(evaluation.add_binary_metrics(counts)).collect()


def test_cluster_metrics_match_known_values_exactly(spark):
    assigned = spark.createDataFrame(KNOWN_CLUSTERS, COUNTS_SCHEMA).selectExpr(
        "cluster_id",
        "explode(array_repeat(0, int(normal)) || array_repeat(1, int(fraud))) AS is_fraud",
    )
    counts = clusters.cluster_class_pivot(assigned)
    flagged = clusters.flag_by_cluster(assigned, clusters.high_risk_clusters(counts))
    expected = list(zip(METRIC_NAMES, KNOWN_KMEANS_COUNTS + KNOWN_KMEANS_RATES))

    assert collect_metric_rows(evaluation.confusion_counts(flagged)) == expected
    assert (
        collect_metric_rows(
            clusters.cluster_outcomes(clusters.cluster_risk_table(counts))
        )
        == expected
    )
    score = clusters.fraud_rate_variance(clusters.cluster_fraud_rate(counts)).first()
    assert score == pytest.approx((9, 0.077213), abs=1e-6)


def test_svm_metrics_and_confusion_cells_match_known_values(spark):
    counts = spark.createDataFrame(
        [KNOWN_SVM_COUNTS], "tp long, fp long, tn long, fn long"
    )
    cells = charts.label_confusion(evaluation.confusion_cells(counts))

    assert collect_metric_rows(counts) == list(
        zip(METRIC_NAMES, KNOWN_SVM_COUNTS + KNOWN_SVM_RATES)
    )
    assert sorted(cells.select("series", "category", "caption").collect()) == [
        ("Fraud", "Fraud", "47"),
        ("Fraud", "Normal", "32"),
        ("Normal", "Fraud", "11"),
        ("Normal", "Normal", "56,865"),
    ]


def test_bars_are_ranked_by_fraud_rate_then_lowest_cluster_id(spark):
    risk = clusters.cluster_risk_table(
        spark.createDataFrame(KNOWN_CLUSTERS, COUNTS_SCHEMA)
    )
    bars = charts.fraud_rate_bars(risk).orderBy("place").collect()
    assert [bar.category for bar in bars] == list("537862104")
    assert [bar.caption for bar in bars[:3]] == ["83.5%", "0.7%", "0.3%"]


def test_fraud_rate_equal_to_threshold_is_not_flagged(spark):
    risk = clusters.cluster_risk_table(
        spark.createDataFrame([(0, 3, 2)], COUNTS_SCHEMA)
    )
    assert [
        value for _, value in collect_metric_rows(clusters.cluster_outcomes(risk))
    ] == ([0, 0, 3, 2, 0.6, 0, 0, 0])


def test_margin_equal_to_threshold_is_not_flagged(spark):
    model = LinearModel("quarter", ("id",), np.array([4.0]), np.array([1.0]), 0.0)
    scored = svm_score(spark.range(1, 4), model)
    assert scored.collect() == [(1, 0.25, 0), (2, 0.5, 0), (3, 0.75, 1)]


def test_select_k_breaks_ties_by_smallest_k_and_ranks_undefined_scores_last(spark):
    high_variance = [(9, 1), (3, 7), (2, 1)]
    counts_by_k = {
        2: [(5, 5)],
        3: [(9, 1), (8, 2)],
        4: high_variance,
        5: high_variance[::-1],
    }
    rows = [
        (f"k{k}", i, *pair)
        for k, counts in counts_by_k.items()
        for i, pair in enumerate(counts)
    ]
    models = [
        ClusterModel(f"k{k}", k, ("x",), np.ones(1), np.zeros((k, 1)))
        for k in counts_by_k
    ]
    scores = clusters.select_k(
        spark.createDataFrame(rows, f"model_name string, {COUNTS_SCHEMA}"), models
    )
    assert [row.k for row in scores.collect() if row.chosen] == [4]
