"""Query tests on small synthetic payment datasets with hand-computed expected results.

Under the test model 'live', a payment's margin is ``v1 / 4``.
"""

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from riskframe import LinearModel
from riskframe.operators.features import filter_complete_rows
from riskframe.operators.svm import svm_score, svm_score_all
from riskframe.plans.cluster_map import run_cluster_map
from riskframe.plans.repair import run_repair, load_fill_values
from riskframe.queries import all_queries
from riskframe.sources.tables import DataFolder
from tests import brute_force, datasets
from tests.datasets import make_payment, verdict
from tests.helpers import load_payments, feature_matrix

WEEK_SECONDS = 604800.0


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, payments, updates=()):
        tables = {
            **datasets.make_model_tables(),
            "card_txns": payments,
            "label_updates": updates,
        }
        rows = all_queries()[name](
            spark, datasets.write_data_dir(tmp_path, tables)
        ).collect()
        return sorted(map(tuple, rows))

    return run_query


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_margin_equal_to_threshold_is_not_flagged(spark):
    models = [
        LinearModel("m", ("x",), np.array([d]), np.array([3.0]), 0.0)
        for d in (17.0, 34.0)
    ]
    df = spark.createDataFrame([(17 / 6,)], "x double")
    assert svm_score(df, models[0]).first()[1:] == (0.5, 0)
    scored_df = svm_score_all(df, models).select("margin", "predicted")
    assert scored_df.collect() == [(0.5, 0), (0.25, 0)]


def test_gains_table(run):
    rows = [(8, 1, 30), (4, 0, 5), (4, 1, 10), (0, 0, 5)]
    payments = [
        make_payment(n, 0, label, v1=v1, amount=amount)
        for n, (v1, label, amount) in enumerate(rows)
    ]
    assert run("gains_table", payments) == approx_rows(
        (1, 1, 1, 30, 1 / 2, 3 / 4, 2),
        (26, 2, 1, 10, 1, 1, 4 / 3),
        (76, 1, 0, 0, 1, 1, 1),
    )


def test_merchant_metrics(run):
    rows = [(1, 8, 1), (1, 4, 0), (1, 1, 1), (1, 1, 0), (2, 2, 1), (None, 8, 1)]
    payments = [
        make_payment(n, 0, label, merchant_id, v1=v1)
        for n, (merchant_id, v1, label) in enumerate(rows)
    ]
    assert run("merchant_metrics", payments) == [
        (1, 1, 1, 1, 1, 0.5, 0.5, 0.5, 2.5 / 4),
        (2, 0, 0, 0, 1, 0, 0, 0, None),
    ]


def test_restated_metrics(run):
    payments = [
        make_payment(1, v1=8),
        make_payment(2),
        make_payment(3, is_fraud=None, v1=8),
    ]
    updates = [
        verdict(*row)
        for row in [(1, 1, 1, 1), (2, 2, 2, 1), (3, 3, 2, 0), (4, 1, None, 0)]
    ]
    assert run("restated_metrics", payments, updates) == [
        (datetime.date(2025, 3, 4), 1, 0, 1, 0, 1, 1, 1),
        (datetime.date(2025, 3, 5), 1, 1, 0, 1, 0.5, 0.5, 0.5),
    ]


def test_feature_drift(run):
    rows = [(0, 1), (0, 2), (WEEK_SECONDS, 2), (WEEK_SECONDS, 3)]
    drift = run(
        "feature_drift",
        [make_payment(n, time_s=t, v1=v1) for n, (t, v1) in enumerate(rows)],
    )
    # Bin edges 1 and 2 give three bins, with proportions going from 3/7, 3/7, 1/7 to 1/7, 3/7, 3/7.
    assert [row for row in drift if row[3]] == approx_rows(
        ("v1", 1, 2, 4 / 7 * math.log(3))
    )


def test_class_separation(run):
    rows = [(1, 0), (2, 0), (2, 1), (3, 0), (4, 1)]
    payments = [make_payment(n, 0, label, v2=v2) for n, (v2, label) in enumerate(rows)]
    top_ranked = [row for row in run("class_separation", payments) if row[-1] == 1]
    assert top_ranked == approx_rows(("v2", 3, 2, 2, 3, 4.5 / 6, 1 / 2, 1))


def test_cluster_outliers(run):
    near_centre = [make_payment(n, v1=-1, v7=min(n, 99) / 1024) for n in range(101)]
    payments = [
        *near_centre,
        make_payment(200, v1=-1.5),
        make_payment(300, v1=8, v2=-5),
    ]
    assert run("cluster_outliers", payments) == [
        (99, 0, 0, 99 / 1024, 2),
        (100, 0, 0, 99 / 1024, 2),
        (200, 0, 0, 0.5, 1),
        (300, 0, 3, 3, 1),
    ]


def test_impute_and_score(run):
    complete = [
        make_payment(1, v1=1),
        make_payment(1, v1=1),
        make_payment(1, days=1, v1=2),
        make_payment(2, v1=10),
    ]
    incomplete = [make_payment(3, v1=math.nan, amount=None)] * 2 + [
        make_payment(4, v1=4, v9=-math.inf)
    ]
    assert [
        row[:1] + row[2:] for row in run("impute_and_score", complete + incomplete)
    ] == [
        (3, "amount", 0, 2, 0.75, 1),
        (3, "v1", 3, 2, 0.75, 1),
        (4, "v9", 0, 1, 1, 1),
    ]


def test_repair_overwrites_previous_output(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    for _ in range(2):
        run_repair(data.payments(), data.svm(), str(tmp_path))
    repaired = pd.read_parquet(tmp_path / "repaired")
    assert (
        sorted(repaired.txn_id) == [3, 300, 301, 302]
        and np.isfinite(feature_matrix(repaired)).all()
    )
    assert load_fill_values(spark, str(tmp_path))["v5"] == 0.125


def test_cluster_map_with_collinear_points(run):
    payments = [
        make_payment(1, v1=-1.1),
        make_payment(2, 0, 1, v1=-1.1),
        make_payment(3, 0, None, v1=2.2),
    ]
    assert run("cluster_map", payments) == [(0, -5, 0, 1, 1, 0), (1, 8, 0, 0, 0, 1)]
    assert run("cluster_map", []) == []


def test_cluster_map_matches_numpy_svd(spark, sample_dir, tmp_path):
    data = DataFolder(spark, sample_dir)
    rows = load_payments(sample_dir, labelled=False)
    model = data.clustering()
    points = feature_matrix(rows) / model.deviations
    _, singular_values, components = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in components[:2]]
    )
    cells = np.floor(4 * (points - points.mean(axis=0)) @ axes.T).astype(int)
    cluster_ids = brute_force.squared_distances(points, model.centres).argmin(axis=1)
    expected = (
        (rows.is_fraud == 1).groupby([cluster_ids, *cells.T]).agg(["size", "sum"])
    )

    map_rows = run_cluster_map(
        filter_complete_rows(data.payments()), model, str(tmp_path)
    ).collect()
    actual = sorted((row[:3], sum(row[3:]), row.fraud) for row in map_rows)
    assert actual == list(expected.itertuples())
    saved_axes = pd.read_csv(*(tmp_path / "map_axes").glob("*.csv"))
    np.testing.assert_allclose(saved_axes.loading, axes.ravel(), atol=1e-9)
    np.testing.assert_allclose(
        saved_axes.variance_share.unique(),
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )
