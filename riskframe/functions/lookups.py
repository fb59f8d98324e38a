"""Join-free lookups in short lists that are known when the query is built."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, get

from riskframe.functions import sqltext


def number_at(values: Iterable[float], index: str | Column) -> Column:
    """Return the element of ``values`` at a zero-based index, or null if out of bounds."""
    return get(expr(sqltext.number_array(values)), index)


def text_at(texts: Iterable[str], index: str | Column) -> Column:
    """Return the element of ``texts`` at a zero-based index, or null if out of bounds."""
    literals = (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in texts
    )
    return get(expr(f"array({', '.join(literals)})").cast("array<string>"), index)
