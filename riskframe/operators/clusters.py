"""Cluster-based fraud detection: assign clusters, compute fraud rates and flag high-risk clusters.

Rows are aggregated map-side to counts per cluster and class. Downstream steps process at most k
rows per model, regardless of skew in cluster sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    when,
)

from riskframe.defaults import RISK_THRESHOLD_PCT
from riskframe.frames import collect_small, create_small_dataframe
from riskframe.functions import sqltext
from riskframe.functions.lookups import text_at
from riskframe.functions.metrics import (
    class_counts,
    alias_columns,
    outcome_totals,
    percent,
    safe_divide,
)
from riskframe.functions.scoring import nearest_centre
from riskframe.kernels import tally_clusters
from riskframe.models import ClusterModel, divisors, get_shared_features
from riskframe.operators.evaluation import add_detection_rates
from riskframe.schema import LABEL

CLUSTER_COUNTS_SCHEMA = (
    "model_no int, cluster_id int, first_cluster_id int, normal bigint, fraud bigint, "
    "cluster_cost double"
)


def kmeans_assign(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and ``distance``; null if any feature is missing."""
    cluster_id, distance = nearest_centre(model)
    return df.withColumns({"cluster_id": cluster_id, "distance": distance})


def build_model_table(spark: SparkSession, models: Sequence[ClusterModel]) -> DataFrame:
    """Return one row per model with its ``model_name`` and ``k``."""
    rows = [(model.name, model.k) for model in models]
    return create_small_dataframe(spark, rows, "model_name string, k int")


def cluster_class_counts(
    assigned_df: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per cluster and label."""
    return assigned_df.groupBy(*by, "cluster_id", label).agg(count("*").alias("n_rows"))


def cluster_class_pivot(
    assigned_df: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cluster with ``normal`` and ``fraud`` counts, 0 for an absent class."""
    return assigned_df.groupBy(*by, "cluster_id").agg(
        *alias_columns(class_counts(label))
    )


def counts_per_model(
    df: DataFrame,
    models: Sequence[ClusterModel],
    label: str = LABEL,
    crossed: bool = False,
) -> DataFrame:
    """Aggregate ``normal``, ``fraud`` and ``cluster_cost`` per model and cluster in one pass.

    Rows must be labelled and have no missing features. They are assigned and counted in the same
    batch, so they are never duplicated per model. With ``crossed``, counts are also grouped by
    ``first_cluster_id``, the cluster assigned by the first model, for comparing models.
    """
    count_partition = partial(
        tally_clusters,
        divisors=[divisors(model.deviations) for model in models],
        centres=[model.centres for model in models],
    )
    model_name = text_at([model.name for model in models], "model_no").alias(
        "model_name"
    )
    return (
        df.select(
            expr(sqltext.column_array(get_shared_features(models))).alias("cells"),
            label,
        )
        .mapInArrow(count_partition, CLUSTER_COUNTS_SCHEMA)
        .groupBy(model_name, "cluster_id", *(["first_cluster_id"] if crossed else []))
        .agg(*(F.sum(name).alias(name) for name in ("normal", "fraud", "cluster_cost")))
    )


def cluster_fraud_rate(counts_df: DataFrame) -> DataFrame:
    """Add each cluster's ``total`` of labelled rows and its ``fraud_rate``, from 0 to 1."""
    total = col("normal") + col("fraud")
    return counts_df.withColumns(
        {"total": total, "fraud_rate": safe_divide("fraud", total)}
    )


def fraud_rate_variance(rates_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the sample variance of fraud rates across clusters.

    Non-empty clusters are weighted equally; the variance is null if there are fewer than two.
    Rates are summed in sorted order, so models with the same rates tie exactly in floating point.
    """
    sorted_rates_df = rates_df.groupBy(*by).agg(
        sort_array(collect_list("fraud_rate")).alias("rates")
    )
    return sorted_rates_df.selectExpr(
        *by,
        "size(rates) AS n_clusters",
        "try_divide(aggregate(rates, 0D, (total, rate) -> total + rate), size(rates)) AS mean",
        "rates",
    ).selectExpr(
        *by,
        "n_clusters",
        "aggregate(rates, 0D, (total, rate) -> total + pow(rate - mean, 2))"
        " / if(n_clusters > 1, n_clusters - 1, NULL) AS rate_variance",
    )


def select_k(counts_df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Score each model from its class counts per cluster, and mark exactly one as ``chosen``.

    Models are ranked by descending ``rate_variance``, nulls last, with ties broken by smallest k.
    """
    scores_df = fraud_rate_variance(cluster_fraud_rate(counts_df), by=["model_name"])
    rank_window = Window.orderBy(desc_nulls_last("rate_variance"), "k", "model_name")
    return (
        build_model_table(counts_df.sparkSession, models)
        .join(scores_df, "model_name", "left")
        .fillna(0, ["n_clusters"])
        .withColumn("chosen", row_number().over(rank_window) == 1)
    )


def cluster_risk_table(
    counts_df: DataFrame, threshold_pct: float = RISK_THRESHOLD_PCT
) -> DataFrame:
    """Add ``total``, ``fraud_rate_pct`` and ``high_risk`` (rate strictly above the threshold)."""
    total = col("normal") + col("fraud")
    rate = percent("fraud", total)
    return counts_df.withColumns(
        {"total": total, "fraud_rate_pct": rate, "high_risk": rate > threshold_pct}
    )


def high_risk_clusters(
    counts_df: DataFrame, threshold_pct: float = RISK_THRESHOLD_PCT
) -> DataFrame:
    """Return the risk table filtered to high-risk clusters."""
    return (
        cluster_risk_table(counts_df, threshold_pct)
        .filter("high_risk")
        .drop("high_risk")
    )


def is_in_high_risk_group(
    *group_cols: str, threshold_pct: float = RISK_THRESHOLD_PCT
) -> Column:
    """Return whether the overall fraud rate of the row's group exceeds the threshold.

    Intended for class counts at a finer grain than one row per cluster.
    """
    group_window = Window.partitionBy(*group_cols)
    fraud = F.sum("fraud").over(group_window)
    normal = F.sum("normal").over(group_window)
    return safe_divide(100 * fraud, normal + fraud) > threshold_pct


def rank_clusters(
    risk_df: DataFrame, measure: str, rank_col: str = "place", by: Sequence[str] = ()
) -> DataFrame:
    """Rank clusters from 1 by descending ``measure``, breaking ties by lowest cluster id."""
    rank_window = Window.partitionBy(*by).orderBy(desc(measure), "cluster_id")
    return risk_df.withColumn(rank_col, row_number().over(rank_window))


def flag_by_cluster(assigned_df: DataFrame, high_risk_df: DataFrame) -> DataFrame:
    """Add ``predicted``: 1 for every row, labelled or not, whose cluster is in ``high_risk_df``."""
    cluster_ids = [
        row.cluster_id for row in collect_small(high_risk_df.select("cluster_id"))
    ]
    is_flagged = when(
        col("cluster_id").isNotNull(), col("cluster_id").isin(cluster_ids)
    )
    return assigned_df.withColumn("predicted", is_flagged.cast("int"))


def cluster_outcomes(risk_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion matrix counts for flagging a risk table's high-risk clusters.

    The same labels are used to select and evaluate the clusters, so these counts are in-sample.
    """
    return risk_df.groupBy(*by).agg(*alias_columns(outcome_totals(col("high_risk"))))


def risk_threshold_sweep(
    counts_df: DataFrame, models: Sequence[ClusterModel], thresholds_pct: Sequence[int]
) -> DataFrame:
    """Evaluate each model at each threshold.

    Returns the number of high-risk clusters, confusion matrix counts and detection rates.
    """
    is_high_risk = expr("100 * fraud > threshold_pct * (normal + fraud)")
    outcomes_df = (
        build_model_table(counts_df.sparkSession, models)
        .join(counts_df, "model_name", "left")
        .withColumn("threshold_pct", explode(lit(list(thresholds_pct))))
        .groupBy("model_name", "threshold_pct")
        .agg(
            count_if(is_high_risk).cast("int").alias("n_risky"),
            *alias_columns(outcome_totals(is_high_risk)),
        )
    )
    return add_detection_rates(outcomes_df)
