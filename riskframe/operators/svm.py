"""Score rows with linear SVMs and explain the scores through feature contributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    row_number,
    sequence,
    when,
)

from riskframe.defaults import MARGIN_THRESHOLD
from riskframe.functions import scoring
from riskframe.functions.lookups import number_at, text_at
from riskframe.functions.metrics import (
    OUTCOMES,
    f1_from_counts,
    alias_columns,
    outcome_counts,
)
from riskframe.functions.validity import all_finite
from riskframe.models import LinearModel
from riskframe.operators.features import fit_scaler
from riskframe.operators.profile import column_names, unpivot_columns
from riskframe.schema import DELIVERY_KEY, LABEL


def svm_score(
    df: DataFrame, model: LinearModel, threshold: float = MARGIN_THRESHOLD
) -> DataFrame:
    """Add ``margin`` and ``predicted``; both are null unless all features are finite.

    The threshold applies to the raw margin, not to a probability.
    """
    margin = when(all_finite(model.features), scoring.margin(model))
    return _with_prediction(df.withColumn("margin", margin), threshold)


def svm_score_all(
    df: DataFrame,
    models: Sequence[LinearModel],
    threshold: float = MARGIN_THRESHOLD,
    model_nos: Column | None = None,
) -> DataFrame:
    """Score complete rows under several models in one pass: a row per row and ``model_name``.

    ``model_nos``, an array of positions in ``models``, limits which models score each row.
    """
    if model_nos is None:
        model_nos = sequence(lit(0), lit(len(models) - 1))
    exploded = with_model_names(df.withColumn("model_no", explode(model_nos)), models)
    scored = exploded.withColumn(
        "parameters", scoring.parameters_by_model(models, "model_no")
    )
    scored = scored.withColumn(
        "margin", scoring.margin_by_model(models, "model_no", "parameters")
    )
    return _with_prediction(scored.drop("parameters"), threshold)


def with_model_names(df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Prepend a ``model_name`` column, looked up by ``model_no``."""
    names = [model.name for model in models]
    return df.select(text_at(names, "model_no").alias("model_name"), "*")


def alert_reasons(
    df: DataFrame,
    model: LinearModel,
    threshold: float = MARGIN_THRESHOLD,
    top_n: int = 3,
    key_cols: Sequence[str] = DELIVERY_KEY,
) -> DataFrame:
    """For each alert among complete rows, the features that raise its margin most.

    A feature's ``contribution`` is how far it moves the margin from that of the average row. Rows
    with equal keys are copies and raise one alert. The earlier feature wins a tie.
    """
    margin = scoring.margin(model)
    alerts = (
        df.filter(margin > threshold)
        .dropDuplicates(list(key_cols))
        .withColumn("margin", margin)
    )
    rank_window = Window.partitionBy(*key_cols).orderBy(
        desc("contribution"), "column_no"
    )
    return (
        unpivot_columns(alerts, model.features, keep=[*key_cols, "margin"])
        .withColumn("contribution", _contribution(df, model))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *key_cols,
            "place",
            text_at(model.features, "column_no").alias("feature"),
            col("value").alias("feature_value"),
            "contribution",
            "margin",
        )
    )


def feature_ablation(
    df: DataFrame,
    model: LinearModel,
    label: str = LABEL,
    threshold: float = MARGIN_THRESHOLD,
) -> DataFrame:
    """Evaluate the model on labelled rows, replacing one feature at a time with its mean.

    This just subtracts the feature's contribution from the margin, so one pass covers all features.
    """
    scored = svm_score(df, model, threshold)
    ablated = unpivot_columns(
        scored, model.features, keep=[label, "margin", "predicted"]
    ).withColumn("margin", col("margin") - _contribution(df, model))
    is_flagged = col("margin") > threshold
    hinge_loss = greatest(1 - (2 * col(label) - 1) * col("margin"), lit(0.0))
    metrics = ablated.groupBy("column_no").agg(
        *alias_columns(outcome_counts(is_flagged, label)),
        count_if(is_flagged.cast("int") != col("predicted")).alias("n_flipped"),
        avg(hinge_loss).alias("hinge_loss"),
    )
    return (
        column_names(df.sparkSession, model.features)
        .join(metrics, "column_no", "left")
        .fillna(0, [*OUTCOMES, "n_flipped"])
        .select(
            col("column_name").alias("feature"),
            *OUTCOMES,
            "n_flipped",
            f1_from_counts(col("tp"), col("fp"), col("fn")).alias("f1"),
            "hinge_loss",
        )
    )


def daily_review_queue(scored: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top-scoring payments per arrival date, using each one's latest score that day.

    Ties are broken by lowest ``txn_id``. Spark applies the rank limit in each task before the
    shuffle, so even the busiest date shuffles only ``top_n`` rows per task.
    """
    detail_cols = ("merchant_id", "amount", "margin")
    payments = scored.groupBy(
        col("received_at").cast("date").alias("queue_date"), "txn_id"
    ).agg(*(max_by(column, "received_at").alias(column) for column in detail_cols))
    rank_window = Window.partitionBy("queue_date").orderBy(desc("margin"), "txn_id")
    return (
        payments.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("queue_date", "place", "txn_id", *detail_cols)
    )


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.withColumn("predicted", scoring.prediction(col("margin"), threshold))


def _contribution(df: DataFrame, model: LinearModel) -> Column:
    """Return an unpivoted feature's margin contribution, relative to its mean over ``df``."""
    mean = number_at(fit_scaler(df, model.features).means, "column_no")
    return number_at(model.coefficients, "column_no") * (col("value") - mean)
