"""Tests for fitting linear SVMs and calibration curves."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskframe import Scaler
from riskframe.operators.features import filter_labelled_rows
from riskframe.operators.svm import svm_score
from riskframe.plans.validation import backtest_svm
from riskframe.queries import fitting
from riskframe.schema import FEATURES, SECONDS_PER_WEEK
from riskframe.sources.tables import DataFolder
from riskframe.training.kmeans import kmeans_fit
from riskframe.training.svm import TOLERANCE, SvmSettings, minimise_hinge_loss, svm_fit
from tests import brute_force, datasets, mllib
from tests.helpers import (
    frame,
    load_payments,
    feature_matrix,
    md5_buckets,
    scale_points,
)

SAMPLE_AND_EDGE_CASE_DIRS = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "awkward_dir"], indirect=True
)
OBJECTIVE_TOLERANCE = 1.5 * TOLERANCE


def load_train_test_split(data_dir):
    payments = load_payments(data_dir)
    is_test = md5_buckets(payments.txn_id, 100) >= 80
    return payments[~is_test], payments[is_test]


def fit_locally(train, penalty):
    """Fit the library's SVM on ``train`` as a single block, without Spark."""
    points = feature_matrix(train)
    scaler = Scaler(
        FEATURES, len(points), points.mean(axis=0), points.std(axis=0, ddof=1)
    )
    solver = minimise_hinge_loss("alone", scaler, SvmSettings(penalty))
    totals = None
    try:
        while True:
            totals = solver.send(totals)(np.column_stack([points, train.is_fraud]))
    except StopIteration as stop:
        return stop.value.model


def with_margins(test, scored):
    """Validate the scores and join them to the test payments whose ``txn_id`` is unique."""
    scored = scored.toPandas()
    assert sorted(scored.txn_id) == sorted(test.txn_id)
    assert (scored.predicted == (scored.margin > 0.5)).all()
    return test.drop_duplicates("txn_id", keep=False).merge(scored)


@SAMPLE_AND_EDGE_CASE_DIRS
def test_fit_minimises_objective(spark, data_dir):
    terms = fitting.svm_fit(spark, data_dir).toPandas().set_index("term")
    train, _ = load_train_test_split(data_dir)
    points = scale_points(feature_matrix(train))
    labels = train.is_fraud.to_numpy()
    weights = terms.weight[list(FEATURES)].to_numpy()

    np.testing.assert_allclose(
        terms.deviation[list(FEATURES)], feature_matrix(train).std(axis=0, ddof=1)
    )
    assert brute_force.svm_objective(
        points, labels, weights, terms.weight["intercept"]
    ) == (
        pytest.approx(
            brute_force.reference_svm_objective(points, labels), rel=OBJECTIVE_TOLERANCE
        )
    )


@SAMPLE_AND_EDGE_CASE_DIRS
def test_class_weighted_fit_minimises_balanced_objective(spark, data_dir):
    train, test = load_train_test_split(data_dir)
    test = with_margins(test, fitting.svm_class_weighted(spark, data_dir))
    model = brute_force.recover_linear_model(
        scale_points(feature_matrix(test), feature_matrix(train)), test.margin
    )
    points = scale_points(feature_matrix(train))
    labels = train.is_fraud.to_numpy()

    assert brute_force.svm_objective(
        points, labels, *model, balanced=True
    ) == pytest.approx(
        brute_force.reference_svm_objective(points, labels, balanced=True),
        rel=OBJECTIVE_TOLERANCE,
    )


@SAMPLE_AND_EDGE_CASE_DIRS
def test_fit_on_cluster_distances_minimises_objective(spark, data_dir):
    clustering = DataFolder(spark, data_dir).clustering()

    def build_features(rows):
        points = feature_matrix(rows) / clustering.deviations
        squared_distances = brute_force.squared_distances(points, clustering.centres)
        return np.hstack([feature_matrix(rows), np.sqrt(squared_distances)])

    train, test = load_train_test_split(data_dir)
    test = with_margins(test, fitting.svm_on_cluster_distances(spark, data_dir))
    model = brute_force.recover_linear_model(
        scale_points(build_features(test), build_features(train)), test.margin
    )
    points = scale_points(build_features(train))
    labels = train.is_fraud.to_numpy()

    assert brute_force.svm_objective(points, labels, *model) == pytest.approx(
        brute_force.reference_svm_objective(points, labels), rel=OBJECTIVE_TOLERANCE
    )


@pytest.mark.parametrize("data_dir", ["small_dir", "awkward_dir"], indirect=True)
def test_cross_validation_excludes_test_fold_for_each_penalty(spark, data_dir):
    result = fitting.svm_cross_validation(spark, data_dir).toPandas()
    payments = load_payments(data_dir)
    folds = md5_buckets(payments.txn_id, 3)

    assert len(result) == 9
    for row in result.itertuples():
        train = payments[folds != row.fold]
        test = payments[folds == row.fold]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.test_fraud == test.is_fraud.sum()
        points = scale_points(feature_matrix(train))
        labels = train.is_fraud.to_numpy()
        expected_objective = brute_force.reference_svm_objective(
            points, labels, row.penalty
        )
        assert row.objective == pytest.approx(
            expected_objective, rel=OBJECTIVE_TOLERANCE
        )
        model = fit_locally(train, row.penalty)
        margins = (feature_matrix(test) * model.coefficients).sum(axis=1)
        assert row.auc_pr == pytest.approx(
            brute_force.pr_auc(margins, test.is_fraud.to_numpy())
        )
    mean_auc_pr = result.groupby("penalty").auc_pr.mean().sort_index(ascending=False)
    assert set(result.penalty[result.chosen]) == {mean_auc_pr.idxmax()}


def test_backtest_trains_on_earlier_weeks_only(spark, small_dir):
    result = sorted(fitting.svm_backtest(spark, small_dir).collect())
    payments = load_payments(small_dir)
    weeks = payments.time_s // SECONDS_PER_WEEK

    assert [row.week_no for row in result] == sorted(set(weeks))[1:]
    for row in result:
        train = payments[weeks < row.week_no]
        test = payments[weeks == row.week_no]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        points = scale_points(feature_matrix(train))
        labels = train.is_fraud.to_numpy()
        weights, intercept = brute_force.fit_reference_svm(points, labels)
        expected_objective = brute_force.svm_objective(
            points, labels, weights, intercept
        )
        assert row.objective == pytest.approx(
            expected_objective, rel=OBJECTIVE_TOLERANCE
        )
        flagged = (
            scale_points(feature_matrix(test), feature_matrix(train)) @ weights
            + intercept
            > 0.5
        )
        expected_counts = brute_force.confusion_counts(test.is_fraud, flagged)
        assert (row.tp, row.fp, row.tn, row.fn) == pytest.approx(expected_counts, abs=1)


def test_backtest_requires_both_classes_and_skips_empty_weeks(spark):
    rows = [
        datasets.make_payment(
            txn_id, is_fraud=label, time_s=week * 604800.0, v1=5.0 * label
        )
        for txn_id, (week, label) in enumerate(
            [(-1, 0), (0, 0), (1, 1), (4, 1), (4, 0), (9, 0)]
        )
    ]
    result = backtest_svm(frame(spark, "card_txns", rows))
    assert sorted(result.select("week_no", "n_train", "n_test").collect()) == [
        (4, 3, 2),
        (9, 5, 1),
    ]


@SAMPLE_AND_EDGE_CASE_DIRS
def test_holdout_comparison_evaluates_both_detectors_on_test_set(spark, data_dir):
    kmeans, svm = sorted(fitting.detector_holdout_comparison(spark, data_dir).collect())
    train, test = load_train_test_split(data_dir)
    weights, intercept = brute_force.fit_reference_svm(
        scale_points(feature_matrix(train)), train.is_fraud.to_numpy()
    )
    svm_flagged = (
        scale_points(feature_matrix(test), feature_matrix(train)) @ weights + intercept
        > 0.5
    )

    assert kmeans[:3] == ("KMeans", len(test), test.is_fraud.sum())
    centres = kmeans_fit(spark.createDataFrame(train[list(FEATURES)]), k=9).centres
    train_cluster_ids, test_cluster_ids = (
        brute_force.squared_distances(
            scale_points(feature_matrix(split), feature_matrix(train)), centres
        ).argmin(axis=1)
        for split in (train, test)
    )
    kmeans_flagged = (
        train.is_fraud.groupby(train_cluster_ids).mean()[test_cluster_ids] > 0.4
    )
    assert (
        kmeans[3:7] == brute_force.confusion_counts(test.is_fraud, kmeans_flagged)
        and kmeans.precision > 0.4
    )
    assert svm[3:7] == pytest.approx(
        brute_force.confusion_counts(test.is_fraud, svm_flagged), abs=1
    )


@pytest.mark.parametrize(("labels", "predicted"), [([0, 0], 0), ([1, 1], 1)])
def test_single_class_fit_always_predicts_that_class(spark, labels, predicted):
    df = spark.createDataFrame(list(enumerate(labels)), "x int, is_fraud int")
    fit = svm_fit(df, ["x"], settings=SvmSettings(balanced=True))
    assert fit.objective == 0
    assert {row.predicted for row in svm_score(df, fit.model).collect()} == {predicted}


def test_weights_are_invariant_to_large_offset_and_constant_feature(spark):
    rng = np.random.default_rng(5)
    rows = [(float(x), 0.1, int(x + rng.normal() > 1)) for x in rng.normal(size=400)]
    df = spark.createDataFrame(rows, "x double, constant double, is_fraud int")
    baseline = svm_fit(df, ["x"])
    shifted = svm_fit(df.withColumn("x", col("x") + 1e9), ["x", "constant"])
    assert shifted.model.weights == pytest.approx(
        [baseline.model.weights[0], 0], abs=1e-4
    )


def test_fitting_on_empty_input_returns_no_scores(spark, empty_dir):
    for query in (
        fitting.svm_class_weighted,
        fitting.svm_backtest,
        fitting.margin_calibration,
    ):
        assert query(spark, empty_dir).count() == 0
    chosen_df = fitting.svm_cross_validation(spark, empty_dir).where("chosen")
    assert sorted(chosen_df.collect()) == [
        (0.1, fold, 0, 0, 0, 0, 0, True) for fold in range(3)
    ]


def test_mllib_objective_is_close_but_no_better(spark, small_dir):
    payments_df = filter_labelled_rows(DataFolder(spark, small_dir).payments())
    fit = svm_fit(payments_df)
    mllib_model = mllib.svm_fit(payments_df)

    scored = svm_score(payments_df, mllib_model).toPandas()
    hinge_loss = np.maximum(0, 1 - (2 * scored.is_fraud - 1) * scored.margin)
    mllib_objective = (
        hinge_loss.mean() + 0.005 * mllib_model.weights @ mllib_model.weights
    )
    assert fit.lower_bound <= mllib_objective <= 1.03 * fit.objective
    assert fit.objective <= (1 + TOLERANCE) * mllib_objective


@SAMPLE_AND_EDGE_CASE_DIRS
def test_calibration_converges_to_log_loss_stationary_point(spark, data_dir):
    curves = {
        row.model_name: row
        for row in fitting.margin_calibration(spark, data_dir).collect()
    }
    payments = load_payments(data_dir)
    labels = payments.is_fraud.to_numpy()
    n_fraud = labels.sum()
    n_normal = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_fraud + 1) / (n_fraud + 2), 1 / (n_normal + 2))

    assert curves["flat"].slope == 0
    for model in DataFolder(spark, data_dir).svms():
        curve = curves[model.name]
        margins = (
            feature_matrix(payments) / model.deviations @ model.weights
            + model.intercept
        )
        probs = 1 / (1 + np.exp(-(curve.slope * margins + curve.bias)))
        loss = -np.mean(targets * np.log(probs) + (1 - targets) * np.log1p(-probs))
        assert np.mean(probs - targets) == pytest.approx(0, abs=1e-10)
        assert np.mean((probs - targets) * margins) == pytest.approx(0, abs=1e-10)
        assert (curve.n_rows, curve.log_loss, curve.brier) == pytest.approx(
            (len(labels), loss, np.mean((probs - labels) ** 2)), rel=1e-9
        )
