"""Evaluate the detectors on held-out data.

Every job here takes labelled, complete payments and trains its models in shared passes over them.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    desc,
    first,
    lit,
    sequence,
)

from riskframe.frames import collect_small, materialize_small, create_small_dataframe
from riskframe.functions.buckets import hash_bucket, period_index
from riskframe.functions.metrics import OUTCOMES, class_counts, alias_columns
from riskframe.models import ClusterModel, LinearModel
from riskframe.operators import charts, clusters, curves
from riskframe.operators.evaluation import compare_rules, confusion_counts
from riskframe.operators.features import assign_splits, train_test_split
from riskframe.operators.svm import svm_score, svm_score_all
from riskframe.schema import FEATURES, LABEL, SECONDS_PER_WEEK
from riskframe.training.kmeans import kmeans_fit
from riskframe.training.svm import SvmSettings, SvmTask, svm_fit, svm_fit_many

TEST_SIZE_EXPRS = ("tp + fp + tn + fn AS n_test", "tp + fn AS test_fraud")


def cross_validate_svm(
    df: DataFrame,
    key: str,
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
    n_folds: int = 3,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Return metrics per penalty and fold; ``chosen`` marks the best penalty by mean ``auc_pr``.

    Rows with the same key share a fold. Ties go to the largest penalty (the simplest model).
    """
    folds_df = df.withColumn("fold", hash_bucket(key, n_folds))
    grid = list(itertools.product(range(n_folds), penalties))
    tasks = [
        SvmTask(
            f"fold{fold}_{penalty}", set(range(n_folds)) - {fold}, SvmSettings(penalty)
        )
        for fold, penalty in grid
    ]
    fits = svm_fit_many(folds_df, "fold", tasks, features, label)

    first_model_no = col("fold") * len(penalties)
    fold_model_nos = sequence(first_model_no, first_model_no + len(penalties) - 1)
    scored_df = svm_score_all(
        folds_df, [fit.model for fit in fits], model_nos=fold_model_nos
    )
    auc_df = curves.auc_pr(scored_df, "margin", label, by=["model_no"])

    training_summary = create_small_dataframe(
        df.sparkSession,
        [
            (model_no, penalty, fold, fit.n_rows, fit.objective)
            for model_no, ((fold, penalty), fit) in enumerate(zip(grid, fits))
        ],
        "model_no int, penalty double, fold int, n_train bigint, objective double",
    )
    penalty_window = (
        Window.partitionBy("penalty")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    best_penalty = first("penalty").over(
        Window.orderBy(desc("mean_area"), desc("penalty"))
    )
    return (
        training_summary.join(auc_df, "model_no", "left")
        .fillna(0)
        .withColumn("mean_area", avg("auc_pr").over(penalty_window))
        .select(
            "penalty",
            "fold",
            "n_train",
            col("n_rows").alias("n_test"),
            col("n_fraud").alias("test_fraud"),
            "objective",
            "auc_pr",
            (col("penalty") == best_penalty).alias("chosen"),
        )
    )


def backtest_svm(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    event_seconds: str = "time_s",
    settings: SvmSettings = SvmSettings(),
) -> DataFrame:
    """Return each week's confusion counts for an SVM trained on all prior weeks.

    A week is skipped unless its training data contains both classes.
    """
    weekly_df = df.withColumn("week_no", period_index(event_seconds, SECONDS_PER_WEEK))
    train_windows = _expanding_train_windows(weekly_df, label)
    tasks = [
        SvmTask(f"week{week_no}", train_weeks, settings)
        for week_no, train_weeks in train_windows.items()
    ]
    fits = svm_fit_many(weekly_df, "week_no", tasks, features, label)
    training_summary = create_small_dataframe(
        df.sparkSession,
        [
            (week_no, fit.n_rows, fit.objective)
            for week_no, fit in zip(train_windows, fits)
        ],
        "week_no bigint, n_train bigint, objective double",
    )
    if fits:
        week_model_no = (
            array_position(lit(list(train_windows)), col("week_no")).cast("int") - 1
        )
        test_df = weekly_df.filter(col("week_no") >= min(train_windows))
        scored_df = svm_score_all(
            test_df, [fit.model for fit in fits], model_nos=array(week_model_no)
        )
        outcomes = training_summary.join(
            confusion_counts(scored_df, label, by=["week_no"]), "week_no"
        )
    else:
        outcomes = training_summary.withColumns(
            {name: lit(0).cast("bigint") for name in OUTCOMES}
        )
    return outcomes.selectExpr(
        "week_no", "n_train", *TEST_SIZE_EXPRS, "objective", *OUTCOMES
    )


def detector_agreement(
    df: DataFrame,
    key: str,
    kmeans_model: ClusterModel,
    svm_model: LinearModel,
    label: str = LABEL,
) -> DataFrame:
    """Evaluate each detector and their 'both' (AND) and 'either' (OR) ensembles on the test set.

    High-risk clusters are learned from the training set. A single scan counts rows per split,
    cluster and SVM prediction, and all results are derived from that small aggregate.
    """
    predictions = clusters.kmeans_assign(
        svm_score(assign_splits(df, key), svm_model), kmeans_model
    )
    counts = materialize_small(
        clusters.cluster_class_pivot(predictions, label, by=["side", "predicted"])
    )
    train_by_cluster = counts.filter("side = 'train'").groupBy("cluster_id")
    high_risk_df = clusters.high_risk_clusters(
        train_by_cluster.agg(
            F.sum("normal").alias("normal"), F.sum("fraud").alias("fraud")
        )
    )
    test_counts = counts.filter("side = 'test'").withColumnRenamed(
        "predicted", "by_svm"
    )
    kmeans_flagged = col("predicted") == 1
    svm_flagged = col("by_svm") == 1
    rules = {
        charts.KMEANS: kmeans_flagged,
        charts.SVM: svm_flagged,
        "both": kmeans_flagged & svm_flagged,
        "either": kmeans_flagged | svm_flagged,
    }
    return compare_rules(clusters.flag_by_cluster(test_counts, high_risk_df), rules)


def cluster_ranking_areas(
    df: DataFrame, key: str, models: Sequence[ClusterModel], label: str = LABEL
) -> DataFrame:
    """Compute test-set AUCs for cluster models, so that they can be compared with an SVM.

    A row's score is its cluster's training fraud rate, or 0 if the cluster has no training rows.
    Each cluster maps to a single curve point, which avoids ranking individual rows.
    """
    train_counts, test_counts = (
        clusters.counts_per_model(split_df, models, label)
        for split_df in train_test_split(df, key)
    )
    fraud_rates = clusters.cluster_fraud_rate(train_counts).select(
        "model_name", "cluster_id", "fraud_rate"
    )
    counts_by_score = (
        test_counts.join(fraud_rates, ["model_name", "cluster_id"], "left")
        .fillna(0, ["fraud_rate"])
        .groupBy("model_name", "fraud_rate")
        .agg(F.sum("normal").alias("normal"), F.sum("fraud").alias("fraud"))
    )
    points = curves.points_from_bin_counts(
        counts_by_score, "fraud_rate", by=["model_name"]
    )
    return curves.curve_areas(points, by=["model_name"])


def compare_on_holdout(
    df: DataFrame,
    key: str,
    k: int,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Fit both detectors on the training set and evaluate each on the test set."""
    train_df, _ = train_test_split(df, key)
    kmeans_model = kmeans_fit(train_df, k, features)
    svm_model = svm_fit(train_df, features, label).model
    return (
        detector_agreement(df, key, kmeans_model, svm_model, label)
        .filter(col("flag_rule").isin(charts.KMEANS, charts.SVM))
        .selectExpr("flag_rule AS detector", *TEST_SIZE_EXPRS, "* EXCEPT (flag_rule)")
    )


def _expanding_train_windows(weekly_df: DataFrame, label: str) -> dict[int, list[int]]:
    """Map each week to its prior weeks, omitting weeks whose history lacks either class."""
    weeks = sorted(
        collect_small(
            weekly_df.groupBy("week_no").agg(*alias_columns(class_counts(label)))
        )
    )
    return {
        week.week_no: [prior_week.week_no for prior_week in weeks[:i]]
        for i, week in enumerate(weeks)
        if any(prior_week.normal for prior_week in weeks[:i])
        and any(prior_week.fraud for prior_week in weeks[:i])
    }
