"""Queries that evaluate the saved detectors on the labelled, complete payments."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.frames import create_small_dataframe
from riskframe.operators import clusters, curves, evaluation, intervals, labels
from riskframe.operators.charts import KMEANS, SVM
from riskframe.operators.features import assign_splits, filter_labelled_rows
from riskframe.operators.svm import svm_score, svm_score_all, with_model_names
from riskframe.plans import validation
from riskframe.sources.tables import DataFolder

# Cost of investigating one alert, in the same currency as the payment amounts.
ALERT_COST = 5.0


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment counts and amounts by actual and predicted class for each saved SVM."""
    return _evaluate_per_svm(
        spark, data_dir, partial(evaluation.confusion_matrix, amount="amount")
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives for each saved SVM."""
    return _evaluate_per_svm(spark, data_dir, evaluation.confusion_counts)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, accuracy, precision, recall and F1 for each saved SVM."""
    return evaluation.add_binary_metrics(confusion_counts(spark, data_dir))


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts and metrics for all saved k-means and SVM models in long format."""
    data = DataFolder(spark, data_dir)
    payments_df = filter_labelled_rows(data.payments())
    kmeans_models = data.clusterings()
    svm_models = data.svms()
    risk_df = clusters.cluster_risk_table(
        clusters.counts_per_model(payments_df, kmeans_models)
    )
    kmeans_counts_df = clusters.cluster_outcomes(risk_df, by=["model_name"])
    svm_counts_df = evaluation.confusion_counts(
        svm_score_all(payments_df, svm_models), by=["model_name"]
    )
    counts_df = kmeans_counts_df.withColumn("detector", lit(KMEANS)).unionByName(
        svm_counts_df.withColumn("detector", lit(SVM))
    )

    names = [(KMEANS, model.name) for model in kmeans_models] + [
        (SVM, model.name) for model in svm_models
    ]
    detectors_df = create_small_dataframe(
        spark, names, "detector string, model_name string"
    )
    metrics_df = evaluation.add_binary_metrics(
        evaluation.fill_missing_groups(detectors_df, counts_df)
    )
    return evaluation.unpivot_metrics(metrics_df, by=detectors_df.columns)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved SVM's daily confusion counts and trailing 7-day precision and recall."""
    return _evaluate_per_svm(spark, data_dir, evaluation.daily_metrics)


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the active SVM's ROC curve."""
    return curves.auc_roc(_score_with_live_svm(spark, data_dir))


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the active SVM's precision-recall curve."""
    return curves.auc_pr(_score_with_live_svm(spark, data_dir))


def auc_roc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and PR AUC for each saved SVM."""
    return _evaluate_per_svm(spark, data_dir, curves.auc)


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each saved SVM's ROC AUC and PR AUC from binned scores, without ranking payments."""
    return _evaluate_per_svm(spark, data_dir, partial(curves.auc, bins=1000))


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active SVM's ROC and PR curve points, for plotting and threshold selection."""
    return curves.roc_pr_curve(_score_with_live_svm(spark, data_dir))


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains in fraud count and amount by the active SVM's score percentile."""
    return curves.gains_table(_score_with_live_svm(spark, data_dir))


def svm_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each saved SVM's threshold by training set F1 and evaluate it on the test set."""
    return _evaluate_per_svm(spark, data_dir, curves.best_threshold)


def svm_most_profitable_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each saved SVM's threshold by fraud amount detected minus a fixed cost per alert."""
    return _evaluate_per_svm(
        spark, data_dir, partial(curves.most_profitable_cut, alert_cost=ALERT_COST)
    )


def kmeans_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout AUCs for each saved k-means model, using cluster fraud rates as scores."""
    data = DataFolder(spark, data_dir)
    payments_df = filter_labelled_rows(data.payments())
    return validation.cluster_ranking_areas(payments_df, "txn_id", data.clusterings())


def merchant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the active SVM per merchant to locate false negatives and false positives."""
    return curves.group_metrics(_score_with_live_svm(spark, data_dir), "merchant_id")


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the active SVM's metrics.

    The point estimates are uncertain because they are based on few fraud cases.
    """
    return intervals.metric_intervals(_score_with_live_svm(spark, data_dir))


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two active detectors, individually and combined, on the same holdout set."""
    data = DataFolder(spark, data_dir)
    payments_df = filter_labelled_rows(data.payments())
    return validation.detector_agreement(
        payments_df, "txn_id", data.clustering(), data.svm()
    )


def restated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the active SVM's metrics for each day as late-arriving updates correct labels."""
    data = DataFolder(spark, data_dir)
    return labels.restated_metrics(
        svm_score(data.payments(), data.svm()), data.label_updates()
    )


def _score_with_live_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return svm_score(filter_labelled_rows(data.payments()), data.svm())


def _evaluate_per_svm(
    spark: SparkSession, data_dir: str, metric_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Apply ``metric_fn`` to each saved SVM's scores.

    Rows are grouped by model number because it sorts faster than the model name.
    """
    data = DataFolder(spark, data_dir)
    split_df = assign_splits(filter_labelled_rows(data.payments()), "txn_id")
    models = data.svms()
    metrics_df = metric_fn(svm_score_all(split_df, models), by=["model_no"])
    return with_model_names(metrics_df, models).drop("model_no")
