"""Bootstrap confidence intervals for a detector's metrics, without resampling individual rows.

A resample's metrics depend only on its class counts at each score. Spark ranks the rows and
aggregates them into a bounded histogram. Sampling its counts from a multinomial distribution is
equivalent to sampling rows with replacement, at a cost independent of table size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from riskframe.defaults import MARGIN_THRESHOLD, SEED
from riskframe.frames import collect_small, create_small_dataframe
from riskframe.operators.curves import score_points
from riskframe.schema import LABEL

METRICS = ("Precision", "Recall", "F1_Score", "AUC_ROC")

# A bin with multiple distinct scores holds less than 1 / RESOLUTION of either class.
RESOLUTION = 1000


def metric_intervals(
    scored: DataFrame,
    score: str = "margin",
    label: str = LABEL,
    threshold: float = MARGIN_THRESHOLD,
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute exact precision, recall, F1 and ROC AUC, each with a percentile bootstrap interval.

    The bootstrap is exact for the first three metrics, and for AUC with up to ``RESOLUTION`` fraud
    rows. Beyond that, the only approximation is that score order within a bin is ignored.
    """
    bins = sorted(collect_small(_score_histogram(scored, score, label, threshold)))
    _, unflagged, normal, fraud, concordant_pairs = (
        np.array(bins, dtype=float).reshape(-1, 5).T
    )
    flagged = 1 - unflagged
    bin_concordance = _safe_divide(concordant_pairs, normal * fraud)

    counts = np.array([normal, fraud])
    samples = np.zeros((resamples, *counts.shape))
    if bins:
        rng = np.random.default_rng(seed)
        samples.flat = rng.multinomial(
            int(counts.sum()), counts.ravel() / counts.sum(), resamples
        )

    tail = (1 - confidence) / 2
    point_estimates = _compute_sample_metrics(counts[None], flagged, bin_concordance)[
        :, 0
    ]
    bootstrap_metrics = _compute_sample_metrics(samples, flagged, bin_concordance)
    lower, upper = np.quantile(
        bootstrap_metrics, [tail, 1 - tail], axis=1, method="inverted_cdf"
    )
    schema = "metric string, point_value double, lower_bound double, upper_bound double"
    return create_small_dataframe(
        scored.sparkSession, zip(METRICS, point_estimates, lower, upper), schema
    )


def _score_histogram(
    scored: DataFrame, score: str, label: str, threshold: float
) -> DataFrame:
    """Count rows per class in at most 4 * RESOLUTION + 2 bins, numbered by descending score.

    Each class's cumulative count crosses RESOLUTION quantile boundaries. A point's bin number sums
    the quantile indices just before and just after it, so a point that crosses a boundary gets its
    own bin.
    """
    bin_expr = " + ".join(
        f"({RESOLUTION} * ({cum_count}) DIV greatest(all_{name}, 1))"
        for name in ("normal", "fraud")
        for cum_count in (f"cum_{name} - {name}", f"cum_{name}")
    )
    cross_bin_pairs = F.sum("normal") * F.min(expr("double(cum_fraud - fraud)"))
    concordant_pairs = F.sum(expr("normal * (cum_fraud - fraud / 2)")) - cross_bin_pairs
    return (
        score_points(scored, score, label)
        .groupBy(
            expr(bin_expr).alias("bin_no"), (col(score) <= threshold).alias("unflagged")
        )
        .agg(
            F.sum("normal"), F.sum("fraud"), concordant_pairs.alias("pairs_won_within")
        )
    )


def _compute_sample_metrics(
    samples: np.ndarray, flagged: np.ndarray, bin_concordance: np.ndarray
) -> np.ndarray:
    """Compute the four ``METRICS`` for each sample from its counts per class and bin."""
    normal, fraud = samples[:, 0], samples[:, 1]
    tp = fraud @ flagged
    fp = normal @ flagged
    n_fraud = fraud.sum(axis=1)
    fraud_above = fraud.cumsum(axis=1) - fraud * (1 - bin_concordance)
    return np.array(
        [
            _safe_divide(tp, tp + fp),
            _safe_divide(tp, n_fraud),
            _safe_divide(2 * tp, tp + fp + n_fraud),
            _safe_divide(
                (normal * fraud_above).sum(axis=1), n_fraud * normal.sum(axis=1)
            ),
        ]
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.inf)
