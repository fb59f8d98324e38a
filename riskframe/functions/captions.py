"""Formatting expressions for chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    when,
)


def class_name(label: Column) -> Column:
    """Map 0 to 'Normal', 1 to 'Fraud' and null to 'Unlabelled'. Cast other codes to string."""
    known_name = when(label == 0, "Normal").when(label == 1, "Fraud")
    return coalesce(known_name, label.cast("string"), lit("Unlabelled"))


def format_decimal(value: Column, decimals: int) -> Column:
    """Format a number with fixed decimal places, such as '0.120', rounding half up."""
    return format_string(f"%.{decimals}f", F.round(value, decimals))


def format_percent(value: Column) -> Column:
    """Format a percentage with one decimal place, such as '12.0%'."""
    return concat(format_decimal(value, 1), lit("%"))


def format_count(value: Column) -> Column:
    """Format a count with thousands separators, such as '12,345'."""
    return format_number(value, 0)
