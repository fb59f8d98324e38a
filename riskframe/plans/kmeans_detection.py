"""K-means detection job: select k by fraud separation and flag payments in high-risk clusters.

The same labelled rows are used to select k, identify high-risk clusters and evaluate the detector,
so the metrics are in-sample. See ``plans.validation`` for evaluation on held-out data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from riskframe import defaults
from riskframe.frames import collect_small, materialize_small, run_concurrently
from riskframe.models import ClusterModel
from riskframe.operators import clusters
from riskframe.operators.evaluation import (
    add_binary_metrics,
    confusion_cells,
    unpivot_metrics,
)
from riskframe.operators.parsing import PAYMENT_EXPORT, ExportLayout
from riskframe.plans.ingest import IngestedExports, ingest_exports
from riskframe.schema import FEATURES, LABEL
from riskframe.sources.csv_files import save_result
from riskframe.sources.model_store import save_cluster_models
from riskframe.training.kmeans import cluster_trainer

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusterSettings:
    """Hyperparameters for the search over k, and the fraud rate threshold for flagging clusters."""

    ks: Sequence[int] = defaults.CANDIDATE_KS
    seed: int = defaults.SEED
    init_steps: int = defaults.INIT_STEPS
    sweep_max_iter: int = defaults.SWEEP_MAX_ITER
    max_iter: int = defaults.KMEANS_MAX_ITER
    threshold_pct: float = defaults.RISK_THRESHOLD_PCT


@dataclass(frozen=True)
class ClusterDetection:
    """The selected model, the score for each k, the risk table and the rows with predictions."""

    model: ClusterModel
    sweep: DataFrame
    risk: DataFrame
    flagged: DataFrame


def run_kmeans_detector(
    spark: SparkSession,
    source: str,
    results: str,
    layout: ExportLayout = PAYMENT_EXPORT,
    settings: ClusterSettings = ClusterSettings(),
) -> ClusterDetection:
    """Run the job on the CSV exports at ``source``, overwriting previous output.

    Malformed and incomplete lines are quarantined under ``kmeans_lines`` in the results directory.
    """
    exports = ingest_exports(
        spark, source, f"{results}/kmeans_lines", layout, complete_only=True
    )
    return detect_and_save(exports, results, settings)


def detect_and_save(
    exports: IngestedExports,
    results: str,
    settings: ClusterSettings = ClusterSettings(),
) -> ClusterDetection:
    """Run the detector on ingested exports and save its three result sets, sweep and model."""
    layout = exports.layout
    detection = kmeans_detector(
        exports.complete(), layout.features, layout.label, settings
    )
    analysis = detection.risk.drop("high_risk").withColumnRenamed(
        "cluster_id", "prediction"
    )
    outcomes = materialize_small(clusters.cluster_outcomes(detection.risk))
    confusion_matrix = confusion_cells(outcomes).toDF(
        "Class", "predicted_fraud", "count"
    )
    metrics = unpivot_metrics(add_binary_metrics(outcomes)).toDF("metric", "value")

    spark = outcomes.sparkSession
    sort_cols = (desc("fraud_rate_pct"), "prediction")
    run_concurrently(
        spark,
        partial(save_result, analysis, results, "fraud_cluster_analysis", *sort_cols),
        partial(save_result, confusion_matrix, results, "kmeans_confusion_matrix"),
        partial(save_result, metrics, results, "kmeans_metrics"),
        partial(
            save_result,
            detection.sweep.drop("model_name"),
            results,
            "kmeans_sweep",
            "k",
        ),
        partial(
            save_cluster_models, spark, [detection.model], f"{results}/kmeans_model"
        ),
    )

    tp, fp, tn, fn = outcomes.first()
    logger.info(
        "clustered %d rows: %d normal, %d fraud", tp + fp + tn + fn, fp + tn, tp + fn
    )
    logger.info(
        "k=%d flags %d of %d frauds and %d normal rows",
        detection.model.k,
        tp,
        tp + fn,
        fp,
    )
    return detection


def kmeans_detector(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    settings: ClusterSettings = ClusterSettings(),
) -> ClusterDetection:
    """Scale labelled, complete rows, try every k, refit the best and flag its risky clusters.

    A refit from the same seed would first repeat the sweep's iterations, so it goes on from there.
    """
    with cluster_trainer(df, features, keep=[label]) as trainer:
        count_classes = partial(
            clusters.counts_per_model, trainer.blocks.table(), label=label
        )
        models = trainer.fit(
            settings.ks, [settings.seed], settings.sweep_max_iter, settings.init_steps
        )
        sweep_df = materialize_small(clusters.select_k(count_classes(models), models))
        scores = sorted(collect_small(sweep_df), key=lambda score: score.k)
        for score in scores:
            logger.info("k=%d: fraud rate variance %s", score.k, score.rate_variance)
        best_k = next(score.k for score in scores if score.chosen)
        best_model = next(model for model in models if model.k == best_k)
        model = trainer.resume(best_model, settings.max_iter - settings.sweep_max_iter)
        counts = materialize_small(
            count_classes([model]).select("cluster_id", "normal", "fraud")
        )

    risk_df = clusters.cluster_risk_table(counts, settings.threshold_pct)
    predictions = clusters.flag_by_cluster(
        clusters.kmeans_assign(df, model), risk_df.filter("high_risk")
    )
    return ClusterDetection(model, sweep_df, risk_df, predictions)
