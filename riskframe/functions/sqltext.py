"""Render identifiers and literals as Spark SQL strings.

An expression over thirty features has hundreds of nodes. Passing it to Spark as a single string
takes a millisecond, whereas building it with the Column API takes one JVM call per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def name(column: str) -> str:
    """Quote a column name so that it can contain spaces, dots or keywords."""
    return "`" + column.replace("`", "``") + "`"


def number(value: float) -> str:
    """Render ``value`` as a double literal without loss of precision."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def number_array(values: Iterable[float]) -> str:
    """Render an array of double literals."""
    return f"array({', '.join(map(number, values))})"


def ratio(numerator: str, denominator: str) -> str:
    """Render a division that returns 0 where the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def column_array(columns: Iterable[str]) -> str:
    """Render an array of the given columns, cast to double."""
    return f"array({', '.join(f'double({name(column)})' for column in columns)})"
