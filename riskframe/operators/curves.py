"""Ranking metrics for a detector: ROC and precision-recall curves, gains and threshold selection.

All metrics derive from curve *points*: one row per distinct score in descending order, with class
counts at that score (``fraud``, ``normal``), at or above it (``cum_fraud``, ``cum_normal``) and in
total (``all_fraud``, ``all_normal``). Tied scores form one point and are flagged together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from riskframe.defaults import MARGIN_THRESHOLD
from riskframe.frames import collect_small, get_target_task_count
from riskframe.functions import sqltext
from riskframe.functions.metrics import (
    class_counts,
    f1_from_counts,
    alias_columns,
    outcome_totals,
    safe_divide,
)
from riskframe.operators.evaluation import add_detection_rates
from riskframe.operators.ranking import bucketize, running_totals
from riskframe.schema import LABEL


def score_points(
    scored: DataFrame, score: str = "margin", label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact curve points for each group."""
    return running_totals(scored, score, class_counts(label), by, descending=True)


def concordance() -> Column:
    """Aggregate curve points into the fraction of (fraud, normal) pairs where fraud scores higher.

    Ties count as half. The result equals ROC AUC, and is null if either class is missing.
    """
    concordant_pairs = F.sum(expr("normal * (cum_fraud - fraud / 2)"))
    total_pairs = F.max("cum_fraud").cast("double") * F.max("cum_normal")
    return try_divide(concordant_pairs, total_pairs)


def area_aggregates() -> dict[str, Column]:
    """Return aggregates over curve points for ``n_rows``, ``n_fraud`` and both trapezoidal AUCs.

    The precision-recall curve starts at recall 0 with the precision of its first point. Both AUCs
    are 0 if there are no fraud rows and 1 if there are only fraud rows.
    """
    precision = expr("cum_fraud / (cum_fraud + cum_normal)")
    prev_precision = expr(
        "try_divide(cum_fraud - fraud, cum_fraud + cum_normal - fraud - normal)"
    )
    trapezoid_area = (
        col("fraud") * (precision + coalesce(prev_precision, precision)) / 2
    )
    n_fraud = coalesce(F.sum("fraud"), lit(0))
    return {
        "n_rows": n_fraud + coalesce(F.sum("normal"), lit(0)),
        "n_fraud": n_fraud,
        "auc_roc": coalesce(concordance(), (n_fraud > 0).cast("double")),
        "auc_pr": safe_divide(F.sum(trapezoid_area), n_fraud),
    }


def curve_areas(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_fraud``, ``auc_roc`` and ``auc_pr`` for each group."""
    return points.groupBy(*by).agg(*alias_columns(area_aggregates()))


def auc(
    scored: DataFrame,
    score: str = "margin",
    label: str = LABEL,
    by: Sequence[str] = (),
    bins: int = 0,
) -> DataFrame:
    """Compute exact ROC and PR AUC, or approximate them with about ``bins`` bins if set."""
    if bins:
        return curve_areas(binned_points(scored, score, label, by, bins), by)
    return curve_areas(score_points(scored, score, label, by), by)


def auc_roc(
    scored: DataFrame, score: str = "margin", label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return auc(scored, score, label, by).drop("auc_pr")


def auc_pr(
    scored: DataFrame, score: str = "margin", label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact area under the precision-recall curve."""
    return auc(scored, score, label, by).drop("auc_roc")


def binned_points(
    scored: DataFrame,
    score: str = "margin",
    label: str = LABEL,
    by: Sequence[str] = (),
    bins: int = 1000,
) -> DataFrame:
    """Approximate curve points for a few groups by binning scores, without shuffling scored rows.

    Recall only increases at fraud rows, so the split points are quantiles of each group's fraud
    scores, and each split point gets its own bin. At most about 2 / ``bins`` of the fraud rows fall
    between two split points, which bounds the AUC error regardless of class imbalance. Split points
    are pooled across groups, which only makes each group's bins finer.
    """
    steps = max(bins // 2, 1)
    probabilities = expr(
        sqltext.number_array(step / steps for step in range(steps + 1))
    )
    quantiles = percentile_approx(score, probabilities, accuracy=4 * steps)
    fraud_df = scored.filter(col(label) == 1).coalesce(
        get_target_task_count(scored.sparkSession)
    )
    group_quantiles = (
        fraud_df.groupBy(*by).agg(quantiles.alias("cuts")).select(explode("cuts"))
    )
    splits = [split for (split,) in collect_small(group_quantiles)]
    edges = [*splits, *(math.nextafter(split, math.inf) for split in splits)]

    # Adding zero normalises -0.0 to 0.0; a binary search would otherwise treat them as distinct.
    binned = bucketize(
        scored.withColumn(score, col(score) + 0.0), score, edges, "bin_no"
    )
    counts = binned.groupBy(*by, "bin_no").agg(*alias_columns(class_counts(label)))
    return points_from_bin_counts(counts, "bin_no", by)


def points_from_bin_counts(
    counts: DataFrame, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build curve points from class counts per score. Assumes few distinct scores per group."""
    cumulative_window = Window.partitionBy(*by).orderBy(desc(score))
    return counts.withColumns(
        {
            f"cum_{name}": F.sum(name).over(cumulative_window)
            for name in ("normal", "fraud")
        }
    )


def roc_pr_curve(
    scored: DataFrame, score: str = "margin", label: str = LABEL
) -> DataFrame:
    """Return every operating point, using each distinct score as an inclusive threshold."""
    return score_points(scored, score, label).select(
        "place",
        col(score).alias("cut"),
        col("cum_fraud").alias("tp"),
        col("cum_normal").alias("fp"),
        safe_divide("cum_fraud", "all_fraud").alias("recall"),
        safe_divide("cum_normal", "all_normal").alias("fpr"),
        expr("cum_fraud / (cum_fraud + cum_normal)").alias("precision"),
    )


def gains_table(
    scored: DataFrame, score: str = "margin", label: str = LABEL, bands: int = 100
) -> DataFrame:
    """Compute cumulative gains (fraud count and amount) and lift per band, highest scores first.

    Tied scores share a band, so bands can be uneven or empty.
    """
    aggregates = _fraud_aggregates(label)
    band = expr(f"int(1 + {bands} * (cum_n_rows - n_rows) DIV all_n_rows)")

    def cumulative_share(name: str) -> Column:
        return max_by(safe_divide(f"cum_{name}", f"all_{name}"), "cum_n_rows")

    return (
        running_totals(scored, score, aggregates, descending=True)
        .groupBy(band.alias("band"))
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            cumulative_share("fraud").alias("cum_recall"),
            cumulative_share("fraud_amount").alias("cum_amount_share"),
            safe_divide(cumulative_share("fraud"), cumulative_share("n_rows")).alias(
                "lift"
            ),
        )
    )


def best_threshold(
    sided: DataFrame, by: Sequence[str], score: str = "margin", label: str = LABEL
) -> DataFrame:
    """Find the threshold that maximises train F1 per group, with its test confusion counts and F1.

    Rows at or above the threshold are flagged, and ties go to the highest threshold. Both splits
    are ranked together, so each candidate already has its test counts and nothing is scored twice.
    """
    aggregates = {
        f"{split}_{name}": count_if((col("side") == split) & (col(label) == value))
        for split in ("train", "test")
        for value, name in enumerate(("normal", "fraud"))
    }

    def build_split_metrics(split: str) -> dict[str, Column]:
        tp = col(f"cum_{split}_fraud")
        fp = col(f"cum_{split}_normal")
        tn = col(f"all_{split}_normal") - fp
        fn = col(f"all_{split}_fraud") - tp
        return {
            "tp": tp,
            "fp": fp,
            "tn": tn,
            "fn": fn,
            f"{split}_f1": f1_from_counts(tp, fp, fn),
        }

    train_f1 = build_split_metrics("train")["train_f1"]
    test_metrics = build_split_metrics("test")
    candidate = struct(
        *alias_columns({"train_f1": train_f1, "best_cut": col(score), **test_metrics})
    )
    return (
        running_totals(sided, score, aggregates, by, descending=True)
        .filter("train_normal + train_fraud > 0")
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
        .select(
            *by, *(f"best.{name}" for name in ("best_cut", "train_f1", *test_metrics))
        )
    )


def most_profitable_cut(
    scored: DataFrame,
    alert_cost: float,
    by: Sequence[str],
    score: str = "margin",
    label: str = LABEL,
) -> DataFrame:
    """Find the threshold that maximises detected fraud amount minus alert costs, per group.

    Rows at or above the threshold are flagged, and ties go to the highest threshold. ``saving`` is
    negative if alert costs exceed the detected amount even at the best threshold.
    """
    net_saving = col("cum_fraud_amount") - alert_cost * col("cum_n_rows")
    candidate = struct(
        net_saving.alias("saving"),
        col(score).alias("best_cut"),
        col("cum_n_rows").alias("n_alerts"),
        col("cum_fraud").alias("fraud_caught"),
        col("cum_fraud_amount").alias("amount_caught"),
    )
    points = running_totals(
        scored, score, _fraud_aggregates(label), by, descending=True
    )
    return points.groupBy(*by).agg(F.max(candidate).alias("best")).select(*by, "best.*")


def group_metrics(
    scored: DataFrame,
    group: str,
    score: str = "margin",
    label: str = LABEL,
    threshold: float = MARGIN_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, detection rates and exact ``auc_roc`` per group.

    Scales to any number and size of groups. Rows with a null group key are excluded. The AUC is
    null unless the group contains both classes.
    """
    points = score_points(
        scored.filter(col(group).isNotNull()), score, label, by=[group]
    )
    outcomes = outcome_totals(col(score) > threshold)
    counts = points.groupBy(group).agg(
        *alias_columns(outcomes), concordance().alias("auc_roc")
    )
    return add_detection_rates(counts).select(
        group, *outcomes, "precision", "recall", "f1", "auc_roc"
    )


def _fraud_aggregates(label: str) -> dict[str, Column]:
    is_fraud = col(label) == 1
    return {
        "n_rows": count("*"),
        "fraud": count_if(is_fraud),
        "fraud_amount": F.sum(when(is_fraud, col("amount")).otherwise(0.0)),
    }
