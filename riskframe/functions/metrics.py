"""Evaluation metrics for detectors. Fraud is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from riskframe.schema import LABEL

OUTCOMES = ("tp", "fp", "tn", "fn")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 where the total is 0.

    Multiplies before dividing so that, for example, 2 of 5 is exactly 40.
    """
    return safe_divide(100 * col(part), total)


def class_counts(label: str = LABEL) -> dict[str, Column]:
    """Return the ``normal`` and ``fraud`` aggregates, which count labels 0 and 1."""
    return {"normal": count_if(col(label) == 0), "fraud": count_if(col(label) == 1)}


def outcome_counts(is_flagged: Column, label: str = LABEL) -> dict[str, Column]:
    """Return confusion matrix aggregates (``tp``, ``fp``, ``tn``, ``fn``) over labelled rows."""
    is_fraud = col(label) == 1
    is_normal = col(label) == 0
    return {
        "tp": count_if(is_flagged & is_fraud),
        "fp": count_if(is_flagged & is_normal),
        "tn": count_if(~is_flagged & is_normal),
        "fn": count_if(~is_flagged & is_fraud),
    }


def outcome_totals(is_flagged: Column) -> dict[str, Column]:
    """Return confusion matrix aggregates from pre-aggregated ``normal`` and ``fraud`` counts."""

    def sum_if(condition: Column, count_col: str) -> Column:
        return coalesce(F.sum(when(condition, col(count_col))), lit(0))

    return {
        "tp": sum_if(is_flagged, "fraud"),
        "fp": sum_if(is_flagged, "normal"),
        "tn": sum_if(~is_flagged, "normal"),
        "fn": sum_if(~is_flagged, "fraud"),
    }


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute F1 with a single division so that tied thresholds compare exactly equal."""
    return safe_divide(2 * tp, 2 * tp + fp + fn)


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``agg`` or ``select``."""
    return [column.alias(name) for name, column in columns.items()]
