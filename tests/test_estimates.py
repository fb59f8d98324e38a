"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskframe.operators import curves, intervals, profile
from riskframe.queries import profiling, quality
from riskframe.schema import FEATURES
from tests import brute_force
from tests.helpers import sorted_rows, run_sql, sql_for

ALL_DATA_DIRS = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "small_dir", "awkward_dir", "empty_dir"], indirect=True
)


def finite_values(table, column):
    values = table[column].drop_null().to_numpy()
    return values[np.isfinite(values)]


def make_scored_df(spark, scores, labels):
    rows = list(zip(scores.tolist(), labels.tolist()))
    return spark.createDataFrame(rows, "margin double, is_fraud int")


@ALL_DATA_DIRS
def test_distinct_counts(spark, data_dir):
    table = pq.read_table(f"{data_dir}/card_txns.parquet")
    rows = profiling.distinct_counts_approx(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(table.column_names)
    for row in rows:
        values = finite_values(table, row.column_name)
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(len(np.unique(values)), rel=0.03)


def test_high_cardinality_distinct_count_ignores_duplicates_and_order(spark):
    df = spark.range(300_000, numPartitions=1)
    baseline = profile.distinct_counts(df).first()
    with_duplicates = profile.distinct_counts(
        df.union(df).union(df).repartition(5)
    ).first()
    assert (
        baseline.n_distinct
        == with_duplicates.n_distinct
        == pytest.approx(300_000, rel=0.03)
    )


@ALL_DATA_DIRS
def test_quantiles(spark, data_dir):
    payments = pq.read_table(f"{data_dir}/card_txns.parquet").to_pandas()
    rows = profiling.feature_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == (len(FEATURES) * 2 * 5 if len(payments) else 0)
    for row in rows:
        values = payments[row.feature][payments.is_fraud == row.is_fraud].to_numpy()
        values = values[np.isfinite(values)]
        min_rank = (values < row.quantile_value).sum() + 1
        max_rank = (values <= row.quantile_value).sum()
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance
        )


@ALL_DATA_DIRS
def test_binned_auc(spark, data_dir):
    exact = sorted_rows(run_sql(sql_for("auc_roc_pr"), data_dir))
    binned = sorted_rows(quality.auc_binned(spark, data_dir))
    assert [row[:3] for row in binned] == [row[:3] for row in exact]
    for estimate, expected in zip(binned, exact):
        assert estimate[3:] == pytest.approx(expected[3:], abs=0.002)


def test_binned_auc_with_far_more_positives_than_bins(spark):
    scored = spark.range(200_000).selectExpr(
        "int(id % 20 = 0) AS is_fraud",
        "hash(id) / 2e9 + hash(-id) / 2e9 + is_fraud AS margin",
    )
    points = curves.binned_points(scored)
    exact = curves.curve_areas(curves.score_points(scored)).first()
    assert 900 < points.count() < 1100
    assert curves.curve_areas(points).first() == pytest.approx(exact, abs=0.002)


@pytest.mark.parametrize("resolution", [intervals.RESOLUTION, 20])
def test_confidence_intervals_match_row_level_bootstrap(spark, monkeypatch, resolution):
    monkeypatch.setattr(intervals, "RESOLUTION", resolution)
    rng = np.random.default_rng(11)
    labels = (rng.random(600) < 0.1).astype(int)
    scores = (rng.normal(size=600) + 2 * labels - 1).round(1)

    def compute_metrics(indices):
        tp, fp, _, fn = brute_force.confusion_counts(
            labels[indices], scores[indices] > 0.5
        )
        roc_auc = brute_force.pairwise_roc_auc(scores[indices], labels[indices])
        return tp / (tp + fp), tp / (tp + fn), 2 * tp / (2 * tp + fp + fn), roc_auc

    resampled = np.array(
        [compute_metrics(rng.integers(600, size=600)) for _ in range(4000)]
    )
    scored = make_scored_df(spark, scores, labels)
    result = intervals.metric_intervals(scored).collect()

    assert [row.point_value for row in result] == pytest.approx(
        compute_metrics(slice(None)), rel=1e-12
    )
    for row, values in zip(result, resampled.T):
        assert (
            np.quantile(values, 0.008) <= row.lower_bound <= np.quantile(values, 0.06)
        )
        assert (
            np.quantile(values, 0.94) <= row.upper_bound <= np.quantile(values, 0.992)
        )
    assert intervals.metric_intervals(scored.repartition(3)).collect() == result


def test_confidence_intervals_are_zero_for_empty_input(spark, empty_dir):
    assert {
        row[1:] for row in quality.metric_intervals(spark, empty_dir).collect()
    } == {(0, 0, 0)}
