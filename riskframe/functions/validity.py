"""Validity checks for detector features and labels."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import NumericType

from riskframe.functions import sqltext
from riskframe.schema import FEATURES, LABEL


def require_numeric(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``TypeError`` for non-numeric feature columns instead of casting them."""
    schema = df.schema
    non_numeric = [
        name for name in features if not isinstance(schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise TypeError(f"feature columns must be numeric: {', '.join(non_numeric)}")


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity). Nulls propagate."""
    return F.abs(value) < math.inf


def all_finite(features: Sequence[str] = FEATURES) -> Column:
    """Check that no feature is null, NaN or infinite. The result is never null.

    Multiplying by zero gives zero only for finite numbers, so one comparison covers all features.
    The optimizer handles this much faster than one condition per feature.
    """
    return expr(" * ".join(["0D", *map(sqltext.name, features)]) + " <=> 0D")


def is_labelled(label: str = LABEL) -> Column:
    """Check that the label is 0 (normal) or 1 (fraud), rather than null or another code."""
    return col(label).isin(0, 1)
