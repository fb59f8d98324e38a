"""Tests for k-means training."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler

from riskframe.operators.clusters import kmeans_assign
from riskframe.operators.features import filter_complete_rows
from riskframe.passes import RowBlocks
from riskframe.plans.cluster_experiments import split_low_risk_clusters
from riskframe.queries import clustering, fitting
from riskframe.schema import FEATURES
from riskframe.sources.tables import DataFolder
from riskframe.training.kmeans import Coreset, cluster_trainer, kmeans_fit, lloyd
from tests import brute_force, mllib
from tests.helpers import centres_and_sizes, load_payments, feature_matrix, scale_points

SMALL_AND_EDGE_CASE_DIRS = pytest.mark.parametrize(
    "data_dir", ["small_dir", "awkward_dir"], indirect=True
)


def make_points_df(spark, points):
    return spark.createDataFrame(
        np.array(points, dtype=float).tolist(), "x double, y double"
    )


@SMALL_AND_EDGE_CASE_DIRS
def test_fit_converges_near_best_cost_of_ten_restarts(spark, data_dir):
    centres, sizes = centres_and_sizes(fitting.kmeans_fit(spark, data_dir))
    points = scale_points(feature_matrix(load_payments(data_dir, labelled=False)))
    ids = brute_force.squared_distances(points, centres).argmin(axis=1)
    cost = brute_force.kmeans_cost(points, centres)

    assert sizes == np.bincount(ids).tolist() and len(sizes) == 9 and min(sizes) > 0
    means = brute_force.update_centres(points, ids, centres)
    assert ((points - means[ids]) ** 2).sum() > 0.999 * cost
    assert cost <= 1.2 * brute_force.best_kmeans_cost(points, 9)


@SMALL_AND_EDGE_CASE_DIRS
def test_warm_refit_matches_reference_lloyd_iterations(spark, data_dir):
    model = DataFolder(spark, data_dir).clustering()
    points = feature_matrix(load_payments(data_dir, labelled=False)) / model.deviations
    expected = brute_force.run_lloyd(points, model.centres)
    ids = brute_force.squared_distances(points, expected).argmin(axis=1)

    centres, sizes = centres_and_sizes(fitting.kmeans_warm_refit(spark, data_dir))

    np.testing.assert_allclose(centres, expected, atol=1e-10)
    assert sizes == np.bincount(ids, minlength=len(expected)).tolist()


@SMALL_AND_EDGE_CASE_DIRS
def test_sweep_scores_every_k_and_selects_highest_fraud_rate_variance(spark, data_dir):
    sweep = fitting.k_sweep(spark, data_dir).toPandas()
    payments = load_payments(data_dir)
    points = scale_points(feature_matrix(payments))

    assert sorted(set(sweep.k)) == list(range(2, 16))
    for k, rows in sweep.groupby("k"):
        assert (rows.total.sum(), rows.fraud.sum()) == (
            len(payments),
            payments.is_fraud.sum(),
        )
        np.testing.assert_allclose(rows.rate_variance, (rows.fraud / rows.total).var())
        assert rows.cluster_cost.sum() <= 1.2 * brute_force.best_kmeans_cost(points, k)
    best_k = sweep.sort_values(["rate_variance", "k"], ascending=[False, True]).k.iloc[
        0
    ]
    assert (sweep.chosen == (sweep.k == best_k)).all()


@SMALL_AND_EDGE_CASE_DIRS
def test_seed_stability_compares_predictions_across_seeds(spark, data_dir):
    payments = load_payments(data_dir)
    points = scale_points(feature_matrix(payments))
    labels = payments.is_fraud.to_numpy()
    with cluster_trainer(spark.createDataFrame(payments[list(FEATURES)])) as trainer:
        models = trainer.fit([9], seeds=[1, 2, 3, 4, 5])
    predictions = []
    for model in models:
        ids = brute_force.squared_distances(points, model.centres).argmin(axis=1)
        predictions.append(
            np.array([labels[ids == cluster_id].mean() > 0.4 for cluster_id in ids])
        )

    rows = sorted(fitting.kmeans_seed_stability(spark, data_dir).collect())

    assert [row.seed for row in rows] == [1, 2, 3, 4, 5]
    assert len({row.total_cost for row in rows}) > 1
    for row, model, flagged in zip(rows, models, predictions):
        assert (row.tp, row.fp, row.tn, row.fn) == brute_force.confusion_counts(
            labels, flagged
        )
        assert row.total_cost == pytest.approx(
            brute_force.kmeans_cost(points, model.centres)
        )
        union_size = (flagged | predictions[0]).sum()
        assert row.overlap == (
            (flagged & predictions[0]).sum() / union_size if union_size else 1
        )


@SMALL_AND_EDGE_CASE_DIRS
def test_subclustering_splits_only_low_risk_clusters(spark, data_dir):
    payments = load_payments(data_dir)
    assigned = fitting.kmeans_subclusters(spark, data_dir).toPandas()
    assert sorted(assigned.txn_id) == sorted(payments.txn_id)
    rates = assigned.groupby(["cluster_id", "subcluster_id"]).is_fraud.transform("mean")
    assert (assigned.predicted == (rates > 0.4)).all()

    model = DataFolder(spark, data_dir).clustering()
    rows = split_low_risk_clusters(
        spark.createDataFrame(payments), model, k=4
    ).toPandas()
    points = feature_matrix(rows) / model.deviations
    assert (
        rows.cluster_id
        == brute_force.squared_distances(points, model.centres).argmin(1)
    ).all()
    for _, cluster in rows.groupby("cluster_id"):
        ids = cluster.subcluster_id.to_numpy()
        n_distinct = len(np.unique(points[cluster.index], axis=0))
        assert set(ids) == set(
            range(1 if cluster.is_fraud.mean() > 0.4 else min(n_distinct, 4))
        )
        assert (
            brute_force.fraction_nearest_own_centroid(points[cluster.index], ids)
            >= 0.99
        )


@SMALL_AND_EDGE_CASE_DIRS
def test_silhouette_matches_pairwise_reference(spark, data_dir):
    rows = clustering.cluster_silhouette(spark, data_dir).collect()
    scores = {row.model_name: row for row in rows}
    for model in DataFolder(spark, data_dir).clusterings():
        points = (
            feature_matrix(load_payments(data_dir, labelled=False)) / model.deviations
        )
        ids = brute_force.squared_distances(points, model.centres).argmin(axis=1)
        score = scores[model.name]
        assert score.n_clusters == len(set(ids))
        assert score.total_cost == pytest.approx(
            brute_force.kmeans_cost(points, model.centres), rel=1e-9
        )
        if score.n_clusters < 2:
            assert score.silhouette is None
        else:
            assert score.silhouette == pytest.approx(
                brute_force.silhouette(points, ids), rel=1e-9
            )


def test_fit_does_not_depend_on_partitioning(spark, small_dir):
    payments = filter_complete_rows(DataFolder(spark, small_dir).payments())
    baseline = kmeans_fit(payments, 6)
    repartitioned = kmeans_fit(payments.repartition(7, "amount"), 6)
    np.testing.assert_allclose(baseline.centres, repartitioned.centres, atol=1e-9)


@pytest.mark.parametrize(
    ("distinct", "copies", "k"), [(1, 1, 3), (1, 50, 3), (3, 1, 5), (9, 500, 9)]
)
def test_cluster_count_is_capped_at_distinct_point_count(spark, distinct, copies, k):
    points = [(0.1 + i**2, 7.7) for i in range(distinct)] * copies
    model = kmeans_fit(make_points_df(spark, points), k, ["x", "y"])
    assert (model.k, len(model.centres)) == (k, distinct)


def test_empty_cluster_is_reseeded_at_highest_cost_point(spark):
    points = np.array([[0.0, 0.0], [1.0, 0.0], [9.0, 0.0]])
    fit = lloyd(
        np.array([[0.0, 0.0], [99.0, 0.0]]), 10, spare=Coreset(points, np.ones(3))
    )
    (centres,) = RowBlocks(make_points_df(spark, points), ["x", "y"]).run([fit])
    np.testing.assert_allclose(centres, [[0.5, 0], [9, 0]])


def test_fit_finds_small_outlier_cluster(spark):
    rng = np.random.default_rng(3)
    points = np.vstack([rng.normal(size=(5000, 2)), rng.normal(200, 1, size=(4, 2))])
    df = make_points_df(spark, points)
    sizes = (
        kmeans_assign(df, kmeans_fit(df, 2, ["x", "y"])).groupBy("cluster_id").count()
    )
    assert sorted(row["count"] for row in sizes.collect()) == [4, 5000]


def test_empty_input_produces_empty_clusters(spark, empty_dir):
    assert fitting.k_sweep(spark, empty_dir).count() == 0
    assert fitting.kmeans_subclusters(spark, empty_dir).count() == 0
    assert sorted(fitting.kmeans_seed_stability(spark, empty_dir).collect()) == [
        (seed, 0, 0, 0, 0, 0, 1) for seed in range(1, 6)
    ]
    centres, sizes = centres_and_sizes(fitting.kmeans_warm_refit(spark, empty_dir))
    assert np.array_equal(centres, DataFolder(spark, empty_dir).clustering().centres)
    assert not any(sizes)


def test_converted_model_assignments_match_mllib(spark, small_dir):
    payments = filter_complete_rows(DataFolder(spark, small_dir).payments())
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        payments
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(vectors)
    mllib_model = KMeans(k=4, seed=1, maxIter=3).fit(scaler.transform(vectors))

    model = mllib.kmeans_fit(payments, 4, max_iter=3)

    assigned = kmeans_assign(mllib_model.transform(scaler.transform(vectors)), model)
    assert assigned.where("cluster_id != prediction").count() == 0
