"""Queries that train new models on the payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import create_small_dataframe, spread
from riskframe.operators.cluster_shape import centre_table, cluster_sizes
from riskframe.operators.features import (
    filter_complete_rows,
    filter_labelled_rows,
    train_test_split,
)
from riskframe.operators.svm import svm_score
from riskframe.plans import cluster_experiments, validation
from riskframe.schema import LABEL
from riskframe.sources import model_store
from riskframe.sources.folders import new_work_folder
from riskframe.sources.tables import DataFolder
from riskframe.training import kmeans, svm
from riskframe.training.calibration import calibrate_margins

N_CLUSTERS = 9
N_SUBCLUSTERS = 4
SEEDS = (1, 2, 3, 4, 5)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=9) on complete payments, save and reload it, and return its centroids."""
    payments_df = _load_complete_payments(spark, data_dir)
    model_dir = new_work_folder(spark, "kmeans-model")
    model_store.save_cluster_models(
        spark, [kmeans.kmeans_fit(payments_df, N_CLUSTERS)], model_dir
    )
    (model,) = model_store.load_cluster_models(spark, model_dir)
    return centre_table(spark, model, cluster_sizes(payments_df, model)).filter(
        "n_rows > 0"
    )


def kmeans_warm_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the active k-means model, warm-starting from its centroids to preserve cluster IDs."""
    payments_df = _load_complete_payments(spark, data_dir)
    model = kmeans.kmeans_refit(payments_df, DataFolder(spark, data_dir).clustering())
    return centre_table(spark, model, cluster_sizes(payments_df, model))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for every k from 2 to 15 and score each model by how well it separates fraud."""
    return cluster_experiments.k_sweep(_load_labelled_payments(spark, data_dir))


def kmeans_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of k-means (k=9) fraud predictions across random seeds."""
    return cluster_experiments.seed_stability(
        _load_labelled_payments(spark, data_dir), N_CLUSTERS, SEEDS
    )


def kmeans_subclusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each low-risk cluster into four subclusters to find concentrations of missed fraud."""
    payments_df = _load_labelled_payments(spark, data_dir)
    model = DataFolder(spark, data_dir).clustering()
    assigned_df = cluster_experiments.split_low_risk_clusters(
        payments_df, model, N_SUBCLUSTERS
    )
    return assigned_df.select(
        "txn_id", LABEL, "cluster_id", "subcluster_id", "predicted"
    )


def svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM on the training set, save and reload it, and return its weights and intercept."""
    train_df, _ = train_test_split(_load_labelled_payments(spark, data_dir), "txn_id")
    model_dir = new_work_folder(spark, "svm-model")
    model_store.save_linear_models(spark, [svm.svm_fit(train_df).model], model_dir)
    (model,) = model_store.load_linear_models(spark, model_dir)
    terms = list(zip(model.features, model.deviations, model.weights))
    terms.append(("intercept", None, model.intercept))
    return create_small_dataframe(
        spark, terms, "term string, deviation double, weight double"
    )


def svm_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM with balanced class weights and score the test set."""
    train_df, test_df = train_test_split(
        _load_labelled_payments(spark, data_dir), "txn_id"
    )
    fit_result = svm.svm_fit(train_df, settings=svm.SvmSettings(balanced=True))
    return svm_score(test_df, fit_result.model).select(
        "txn_id", LABEL, "margin", "predicted"
    )


def svm_on_cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with an SVM that uses distances to saved centroids as extra features."""
    payments_df = _load_labelled_payments(spark, data_dir)
    model = DataFolder(spark, data_dir).clustering()
    scored_df = cluster_experiments.svm_on_cluster_distances(
        payments_df, "txn_id", model
    )
    return scored_df.select("txn_id", LABEL, "margin", "predicted")


def svm_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the SVM's regularisation strength by PR AUC using three-fold cross-validation."""
    return validation.cross_validate_svm(
        _load_labelled_payments(spark, data_dir), "txn_id"
    )


def svm_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: evaluate each week with an SVM trained only on earlier data."""
    return validation.backtest_svm(_load_labelled_payments(spark, data_dir))


def detector_holdout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both detectors on the same payments and compare them on the same holdout set."""
    return validation.compare_on_holdout(
        _load_labelled_payments(spark, data_dir), "txn_id", N_CLUSTERS
    )


def margin_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration curve that maps margins to fraud probabilities for each saved SVM."""
    return calibrate_margins(
        _load_labelled_payments(spark, data_dir), DataFolder(spark, data_dir).svms()
    )


def _load_complete_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_rows(spread(DataFolder(spark, data_dir).payments()))


def _load_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_rows(spread(DataFolder(spark, data_dir).payments()))
