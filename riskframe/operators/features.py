"""Preprocessing for the detectors: feature selection, validation, scaling and train/test splits."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    transform,
    when,
    xxhash64,
)

from riskframe.defaults import SEED, TEST_PCT
from riskframe.frames import collect_small, create_small_dataframe
from riskframe.functions import sqltext
from riskframe.functions.buckets import hash_bucket
from riskframe.functions.lookups import text_at
from riskframe.functions.metrics import class_counts, alias_columns, percent
from riskframe.functions.moments import pooled_moments
from riskframe.functions.validity import (
    all_finite,
    is_finite,
    is_labelled,
    require_numeric,
)
from riskframe.models import Scaler
from riskframe.operators.profile import summarise_columns
from riskframe.schema import FEATURES, IDENTIFIERS, LABEL

SPLITS = ("train", "test")


def select_features(
    df: DataFrame, label: str = LABEL, exclude: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Select all columns except the label and ``exclude``, in schema order. All must be numeric."""
    features_df = df.drop(label, *exclude)
    require_numeric(features_df, features_df.columns)
    return features_df


def filter_complete_rows(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Keep rows that are valid for scoring: all features are finite."""
    return df.filter(all_finite(features))


def filter_labelled_rows(
    df: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> DataFrame:
    """Keep rows that are valid for training and evaluation: finite features and a 0 or 1 label."""
    return df.filter(is_labelled(label) & all_finite(features))


def assemble_vector(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add a ``features`` array column, which is null if any value is null, NaN or infinite.

    ``n_bad`` counts the invalid values and ``first_bad`` names the first invalid column.
    """
    require_numeric(df, features)
    values = expr(sqltext.column_array(features))
    is_complete = all_finite(features)
    positions = transform(
        values, lambda value, i: when(is_finite(value), None).otherwise(i)
    )
    invalid_positions = when(~is_complete, array_compact(positions))
    return (
        df.withColumn("bad_positions", invalid_positions)
        .withColumns(
            {
                "n_bad": coalesce(array_size("bad_positions"), lit(0)),
                "first_bad": text_at(features, get("bad_positions", 0)),
                "features": when(isnull("bad_positions"), values),
            }
        )
        .drop("bad_positions")
    )


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    """Learn each feature's mean and sample standard deviation from complete rows.

    The deviation is 0 for a constant feature and under two rows. A row that is not complete fails
    the fit, because it would silently spoil every model trained on it.
    """
    require_numeric(df, features)
    return _build_scaler(features, collect_small(summarise_columns(df, features)))


def fit_scalers(
    df: DataFrame,
    features: Sequence[str],
    group_col: str,
    subsets: Sequence[Collection[int]],
) -> list[Scaler]:
    """Fit one scaler per subset of ``group_col`` values in a single scan."""
    require_numeric(df, features)
    members = [
        (subset_no, value)
        for subset_no, values in enumerate(subsets)
        for value in values
    ]
    membership = create_small_dataframe(
        df.sparkSession, members, f"subset_no int, {group_col} bigint"
    )
    subset_window = Window.partitionBy("subset_no", "column_no")
    pooled_stats = (
        summarise_columns(df, features, by=[group_col])
        .join(membership, group_col)
        .select(
            "subset_no",
            "column_no",
            F.sum("n_rows").over(subset_window).alias("n_rows"),
            *alias_columns(pooled_moments(subset_window)._asdict()),
        )
        .dropDuplicates(["subset_no", "column_no"])
    )
    summaries = [[] for _ in subsets]
    for row in collect_small(pooled_stats, len(subsets) * len(features)):
        summaries[row.subset_no].append(row)
    return [_build_scaler(features, summary) for summary in summaries]


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Scale features to unit standard deviation, without centring. Constant features become 0."""
    stddevs = dict(zip(scaler.features, scaler.deviations))

    def build_scale_expr(column: str) -> str:
        name = sqltext.name(column)
        if column not in stddevs:
            return name
        if stddevs[column] == 0:
            return f"0D AS {name}"
        return f"{name} / {sqltext.number(stddevs[column])} AS {name}"

    return df.selectExpr(*map(build_scale_expr, df.columns))


def assign_splits(
    df: DataFrame,
    key: str | Sequence[str] | None,
    test_pct: int = TEST_PCT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``bucket_no`` (0 to 99) and the split column ``side``, 'test' for the highest buckets.

    Rows with the same key share a split, so a redelivered payment cannot leak from train into test.
    If ``key`` is None, all columns are hashed.
    """
    split = when(col("bucket_no") >= 100 - test_pct, "test").otherwise("train")
    bucket = hash_bucket(df.columns if key is None else key, 100, seed)
    return df.withColumn("bucket_no", bucket).withColumn("side", split)


def train_test_split(
    df: DataFrame,
    key: str | Sequence[str] | None,
    test_pct: int = TEST_PCT,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return disjoint, deterministic, unstratified train and test sets using ``assign_splits``."""
    split_df = assign_splits(df, key, test_pct, seed)
    train, test = (
        split_df.filter(col("side") == split).drop("bucket_no", "side")
        for split in SPLITS
    )
    return train, test


def split_distribution(split_df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count rows per split and class, including zeros, with percentages of the split and class."""
    combinations = [(split, value) for split in SPLITS for value in (0, 1)]
    grid = create_small_dataframe(
        split_df.sparkSession, combinations, f"side string, {sqltext.name(label)} int"
    )
    counts = split_df.groupBy("side", label).agg(count("*").alias("n_rows"))
    split_total = F.sum("n_rows").over(Window.partitionBy("side"))
    class_total = F.sum("n_rows").over(Window.partitionBy(label))
    return (
        grid.join(counts, ["side", label], "left")
        .fillna(0, ["n_rows"])
        .withColumns(
            {
                "side_rows": split_total,
                "pct_of_side": percent("n_rows", split_total),
                "pct_of_class": percent("n_rows", class_total),
            }
        )
    )


def find_duplicate_features(
    split_df: DataFrame,
    key: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Return one row per feature vector that occurs under more than one key.

    Duplicates with both labels are ``conflicting``: no detector can classify them all correctly.
    Duplicates in both splits are ``leaking``: they inflate test metrics. Rows are grouped by a
    128-bit hash of their features to avoid shuffling the feature columns.
    """
    values = expr(sqltext.column_array(features))
    fingerprint = {f"hash_{salt}": xxhash64(lit(salt), values) for salt in range(2)}
    return (
        split_df.groupBy(*alias_columns(fingerprint))
        .agg(
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
            *alias_columns(class_counts(label)),
            (F.min(label) < F.max(label)).alias("conflicting"),
            expr("bool_or(side = 'train') AND bool_or(side = 'test') AS leaking"),
        )
        .filter("first_key < last_key")
        .drop(*fingerprint)
    )


def _build_scaler(features: Sequence[str], summary: Sequence[Row]) -> Scaler:
    invalid_cols = sorted(
        features[row.column_no] for row in summary if row.n_values < row.n_rows
    )
    if invalid_cols:
        raise ValueError(
            f"null, NaN or infinite values in {invalid_cols}; fit on complete rows only"
        )
    means, stddevs = np.zeros((2, len(features)))
    for row in summary:
        means[row.column_no], stddevs[row.column_no] = row.mean, row.stddev or 0.0
    return Scaler(tuple(features), summary[0].n_rows if summary else 0, means, stddevs)
