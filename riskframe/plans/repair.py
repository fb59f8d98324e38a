"""Repair job: impute missing features and score the payments that detectors would otherwise skip.

Null, NaN and infinite values count as missing. They are imputed with the feature's exact median,
which is robust to heavy-tailed distributions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, broadcast, explode, size, when

from riskframe.frames import (
    MAX_BROADCAST_ROWS,
    cached,
    collect_small,
    create_small_dataframe,
)
from riskframe.functions import sqltext
from riskframe.functions.lookups import number_at, text_at
from riskframe.functions.validity import all_finite, is_finite
from riskframe.models import LinearModel
from riskframe.operators.profile import unpivot_columns
from riskframe.operators.ranking import exact_medians
from riskframe.operators.svm import svm_score
from riskframe.schema import DELIVERY_KEY
from riskframe.sources.folders import replace_table

FILL_VALUES_SCHEMA = "feature string, fill_value double"


def run_repair(payments: DataFrame, model: LinearModel, results: str) -> DataFrame:
    """Write ``fill_values`` and the ``repaired`` deliveries, overwriting previous output.

    Returns one row per imputed value, with its delivery's ``n_filled`` and new score. Duplicate
    deliveries are counted once.
    """
    spark = payments.sparkSession
    features = model.features
    fill_values = median_fill_values(payments, features)
    replace_table(
        create_small_dataframe(spark, fill_values.items(), FILL_VALUES_SCHEMA),
        f"{results}/fill_values",
    )

    incomplete_df = payments.filter(~all_finite(features)).dropDuplicates(
        list(DELIVERY_KEY)
    )
    repaired_df = svm_score(impute_missing(incomplete_df, fill_values), model)
    replace_table(repaired_df, f"{results}/repaired")
    saved_df = spark.read.schema(repaired_df.schema).parquet(f"{results}/repaired")
    return saved_df.withColumn("gap", explode("gaps")).select(
        *DELIVERY_KEY,
        text_at(fill_values, "gap").alias("feature"),
        number_at(fill_values.values(), "gap").alias("fill_value"),
        size("gaps").alias("n_filled"),
        "margin",
        "predicted",
    )


def median_fill_values(
    payments: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Return the median of each feature's finite values in distinct deliveries, or 0 if none."""
    with _deduplicate_deliveries(payments) as deliveries:
        finite_df = unpivot_columns(deliveries, features).filter(
            is_finite(F.col("value"))
        )
        medians = dict(
            collect_small(exact_medians(finite_df, "value", by=["column_no"]))
        )
    return {feature: medians.get(i, 0.0) for i, feature in enumerate(features)}


def load_fill_values(spark: SparkSession, results: str) -> dict[str, float]:
    """Load a previous run's fill values, for use with ``impute_missing`` on new payments."""
    saved_df = spark.read.schema(FILL_VALUES_SCHEMA).parquet(f"{results}/fill_values")
    return dict(collect_small(saved_df))


def impute_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Impute missing features and record their indices in ``fill_values`` as a ``gaps`` column."""
    feature_cols = {feature: F.col(sqltext.name(feature)) for feature in fill_values}
    missing_indices = (
        when(is_finite(col), None).otherwise(i)
        for i, col in enumerate(feature_cols.values())
    )
    imputed_cols = {
        name: when(is_finite(col), col).otherwise(fill_values[name])
        for name, col in feature_cols.items()
    }
    return df.withColumns(
        {**imputed_cols, "gaps": array_compact(array(*missing_indices))}
    )


@contextmanager
def _deduplicate_deliveries(payments: DataFrame) -> Iterator[DataFrame]:
    """Yield one row per delivery key.

    If the duplicate keys are small enough to broadcast, full rows are shuffled only for those keys.
    """
    key = list(DELIVERY_KEY)
    with cached(
        payments.groupBy(key).count().filter("count > 1").select(key)
    ) as duplicate_keys:
        if duplicate_keys.count() > MAX_BROADCAST_ROWS:
            yield payments.dropDuplicates(key)
        else:
            deduped_df = payments.join(
                broadcast(duplicate_keys), key, "left_semi"
            ).dropDuplicates(key)
            yield payments.join(broadcast(duplicate_keys), key, "left_anti").union(
                deduped_df
            )
