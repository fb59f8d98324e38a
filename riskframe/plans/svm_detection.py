"""SVM detection job: train a linear SVM on labelled payments and evaluate it on a holdout set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe import defaults
from riskframe.frames import materialize_small, run_concurrently, create_small_dataframe
from riskframe.functions.metrics import alias_columns, outcome_totals
from riskframe.operators.curves import area_aggregates, score_points
from riskframe.operators.evaluation import (
    add_binary_metrics,
    confusion_cells,
    unpivot_metrics,
)
from riskframe.operators.features import fit_scaler, train_test_split
from riskframe.operators.parsing import PAYMENT_EXPORT, ExportLayout
from riskframe.operators.svm import svm_score
from riskframe.plans.ingest import IngestedExports, ingest_exports
from riskframe.schema import FEATURES, LABEL
from riskframe.sources.csv_files import save_result
from riskframe.sources.model_store import save_linear_models
from riskframe.training.svm import FittedSvm, SvmSettings, svm_fit

logger = logging.getLogger(__name__)

SPLIT_SCHEMA = "side string, normal bigint, fraud bigint"


@dataclass(frozen=True)
class HoldoutSettings:
    """Train/test split settings and the margin threshold above which a test row is flagged."""

    test_pct: int = defaults.TEST_PCT
    seed: int = defaults.SEED
    threshold: float = defaults.MARGIN_THRESHOLD


@dataclass(frozen=True)
class SvmDetection:
    """The fitted SVM, the scored test set and one row of confusion counts, rates and AUCs."""

    fit: FittedSvm
    scored: DataFrame
    metrics: DataFrame


def run_svm_detector(
    spark: SparkSession,
    source: str,
    results: str,
    layout: ExportLayout = PAYMENT_EXPORT,
    settings: SvmSettings = SvmSettings(),
    holdout: HoldoutSettings = HoldoutSettings(),
) -> SvmDetection:
    """Run the job on the CSV exports at ``source``, overwriting previous output.

    Malformed and incomplete lines are quarantined under ``svm_lines`` in the results directory.
    """
    exports = ingest_exports(
        spark, source, f"{results}/svm_lines", layout, complete_only=True
    )
    return detect_and_save(exports, results, settings, holdout)


def detect_and_save(
    exports: IngestedExports,
    results: str,
    settings: SvmSettings = SvmSettings(),
    holdout: HoldoutSettings = HoldoutSettings(),
) -> SvmDetection:
    """Run the detector on ingested exports and save its two result sets, split counts and model."""
    layout = exports.layout
    detection = svm_detector(
        exports.complete(),
        "line_id",
        layout.features,
        layout.label,
        settings,
        "all",
        holdout,
    )
    confusion_matrix = confusion_cells(detection.metrics).selectExpr(
        "actual AS Class", "double(predicted) AS prediction", "n_rows AS count"
    )
    metrics = unpivot_metrics(detection.metrics).toDF("metric", "value")
    spark = metrics.sparkSession
    counts = _class_counts(detection)
    run_concurrently(
        spark,
        partial(save_result, confusion_matrix, results, "svm_confusion_matrix"),
        partial(save_result, metrics, results, "svm_metrics"),
        partial(
            save_result,
            create_small_dataframe(spark, counts, SPLIT_SCHEMA),
            results,
            "svm_split",
        ),
        partial(
            save_linear_models, spark, [detection.fit.model], f"{results}/svm_model"
        ),
    )
    for split, n_normal, n_fraud in counts:
        logger.info("%s: %d normal and %d fraud rows", split, n_normal, n_fraud)
    return detection


def svm_detector(
    df: DataFrame,
    key: str | Sequence[str] | None,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    settings: SvmSettings = SvmSettings(),
    scale_on: Literal["train", "all"] = "train",
    holdout: HoldoutSettings = HoldoutSettings(),
) -> SvmDetection:
    """Split labelled, complete rows by their key, train on one side and score the other.

    ``scale_on`` names the rows whose deviations scale the features. Test labels are never used.
    """
    train_df, test_df = train_test_split(df, key, holdout.test_pct, holdout.seed)
    scaler = fit_scaler({"train": train_df, "all": df}[scale_on], features)
    fit = svm_fit(train_df, features, label, settings, scaler)
    scored_df = svm_score(test_df, fit.model, holdout.threshold)
    outcomes = outcome_totals(col("margin") > holdout.threshold)
    totals = score_points(scored_df, "margin", label).agg(
        *alias_columns(outcomes), *alias_columns(area_aggregates())
    )
    return SvmDetection(fit, scored_df, add_binary_metrics(materialize_small(totals)))


def _class_counts(detection: SvmDetection) -> list[tuple[str, int, int]]:
    """Return normal and fraud counts overall and per split, reusing the fit and metrics totals."""
    train = detection.fit
    test = detection.metrics.first()
    split_counts = {
        "all": (train.n_rows + test.n_rows, train.n_fraud + test.n_fraud),
        "train": (train.n_rows, train.n_fraud),
        "test": (test.n_rows, test.n_fraud),
    }
    return [
        (split, n_rows - n_fraud, n_fraud)
        for split, (n_rows, n_fraud) in split_counts.items()
    ]
