"""Convert result tables into ordered, labelled chart marks for a plotting tool.

A mark is a bar or a heatmap tile, with ``category`` on the axis, ``series`` as the colour or second
axis, a ``mark_value``, a text label in ``caption`` and, for ranked bars, a rank in ``place``.
``by`` lists the grouping columns that identify each run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from riskframe.functions import captions
from riskframe.operators.clusters import rank_clusters

MARKS_SCHEMA = (
    "category string, series string, place int, mark_value double, caption string"
)
COMPARED_METRICS = ("Accuracy", "Precision", "Recall", "F1_Score")
KMEANS, SVM = "KMeans", "SVM"


def fraud_rate_bars(risk_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one bar per cluster, ranked by descending fraud rate."""
    caption = captions.format_percent(col("fraud_rate_pct"))
    return _build_cluster_bars(risk_df, "fraud_rate_pct", caption, by)


def fraud_case_bars(risk_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one bar per cluster, ranked by descending fraud count."""
    return _build_cluster_bars(risk_df, "fraud", col("fraud").cast("string"), by)


def label_confusion(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one tile per confusion matrix cell, with the predicted class as the category.

    Classes are named by value, so a matrix with a single predicted class is labelled correctly.
    """
    predicted, actual = (
        captions.class_name(col(name)) for name in ("predicted", "actual")
    )
    caption = captions.format_count(col("n_rows"))
    return _build_marks(confusion_df, by, predicted, actual, "n_rows", caption)


def comparison_long(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one bar per compared metric and detector from (detector, metric, metric_value) rows."""
    caption = captions.format_decimal(col("metric_value"), 3)
    category = col("metric")
    series = col("detector")
    return _build_marks(
        _filter_compared_metrics(metrics_df),
        by,
        category,
        series,
        "metric_value",
        caption,
    )


def compare_models(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot to one row per metric with both detectors' values, the ``gap`` and the ``winner``.

    ``gap`` is SVM minus k-means. ``gap`` and ``winner`` are null if either value is missing.
    """

    def get_metric_value(detector: str) -> Column:
        return F.max(when(col("detector") == detector, col("metric_value")))

    gap = col("svm") - col("kmeans")
    winner = when(gap > 0, SVM).when(gap < 0, KMEANS).when(gap == 0, "tie")
    return (
        _filter_compared_metrics(metrics_df)
        .groupBy(*by, "metric")
        .agg(
            get_metric_value(KMEANS).alias("kmeans"), get_metric_value(SVM).alias("svm")
        )
        .withColumns({"gap": gap, "winner": winner})
    )


def _filter_compared_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.filter(col("metric").isin(*COMPARED_METRICS))


def _build_cluster_bars(
    risk_df: DataFrame, measure: str, caption: Column, by: Sequence[str]
) -> DataFrame:
    ranked_df = rank_clusters(risk_df, measure, by=by)
    return _build_marks(
        ranked_df, by, col("cluster_id").cast("string"), lit(KMEANS), measure, caption
    )


def _build_marks(
    df: DataFrame,
    by: Sequence[str],
    category: Column,
    series: Column,
    value_col: str,
    caption: Column,
) -> DataFrame:
    return df.select(
        *by,
        category.alias("category"),
        series.alias("series"),
        "place" if "place" in df.columns else lit(None).cast("int").alias("place"),
        col(value_col).cast("double").alias("mark_value"),
        caption.alias("caption"),
    )
