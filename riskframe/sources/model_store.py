"""Persist models as portable Parquet tables with one row per model.

Tables without a ``features`` column default to the standard payment features.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import Row, SparkSession

from riskframe.frames import collect_small, create_small_dataframe
from riskframe.models import ClusterModel, LinearModel
from riskframe.schema import FEATURES
from riskframe.sources.folders import replace_table

CLUSTER_MODELS_SCHEMA = (
    "model_name string, k int, features array<string>, deviations array<double>, "
    "centres array<array<double>>"
)
LINEAR_MODELS_SCHEMA = (
    "model_name string, features array<string>, deviations array<double>, "
    "weights array<double>, intercept double"
)

# Models are serialized with every task, so model tables must stay small.
MAX_MODELS = 1000

Model = TypeVar("Model", ClusterModel, LinearModel)


def save_cluster_models(
    spark: SparkSession, models: Sequence[ClusterModel], path: str
) -> None:
    """Write cluster models to ``path``, overwriting any existing table."""
    rows = [
        (
            model.name,
            model.k,
            model.features,
            model.deviations.tolist(),
            model.centres.tolist(),
        )
        for model in models
    ]
    replace_table(
        create_small_dataframe(spark, rows, CLUSTER_MODELS_SCHEMA).coalesce(1), path
    )


def load_cluster_models(spark: SparkSession, path: str) -> list[ClusterModel]:
    """Load the cluster models at ``path``, sorted by name."""
    return [
        ClusterModel(
            name=row.model_name,
            k=row.k,
            features=tuple(row.features or FEATURES),
            deviations=np.array(row.deviations),
            centres=np.array(row.centres),
        )
        for row in _read_model_rows(spark, path, CLUSTER_MODELS_SCHEMA)
    ]


def save_linear_models(
    spark: SparkSession, models: Sequence[LinearModel], path: str
) -> None:
    """Write linear models to ``path``, overwriting any existing table."""
    rows = map(linear_model_row, models)
    replace_table(
        create_small_dataframe(spark, rows, LINEAR_MODELS_SCHEMA).coalesce(1), path
    )


def load_linear_models(spark: SparkSession, path: str) -> list[LinearModel]:
    """Load the linear models at ``path``, sorted by name."""
    return [
        linear_model_from_row(row)
        for row in _read_model_rows(spark, path, LINEAR_MODELS_SCHEMA)
    ]


def linear_model_row(model: LinearModel) -> tuple:
    """Convert a linear model to a row matching ``LINEAR_MODELS_SCHEMA``."""
    vectors = model.deviations.tolist(), model.weights.tolist()
    return model.name, model.features, *vectors, model.intercept


def linear_model_from_row(row: Row) -> LinearModel:
    """Build a linear model from a row matching ``LINEAR_MODELS_SCHEMA``."""
    return LinearModel(
        name=row.model_name,
        features=tuple(row.features or FEATURES),
        deviations=np.array(row.deviations),
        weights=np.array(row.weights),
        intercept=row.intercept,
    )


def get_model_by_name(models: Sequence[Model], name: str) -> Model:
    """Return the model with the given name, or raise ``LookupError``."""
    models_by_name = {model.name: model for model in models}
    if name not in models_by_name:
        raise LookupError(f"no model named {name!r} among {sorted(models_by_name)}")
    return models_by_name[name]


def _read_model_rows(spark: SparkSession, path: str, schema: str) -> list[Row]:
    rows = collect_small(spark.read.schema(schema).parquet(path), MAX_MODELS)
    return sorted(rows, key=lambda row: row.model_name)
