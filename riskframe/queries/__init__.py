"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds the tables
described by ``sources.tables.DataFolder``. Queries that persist data write to a new directory
under ``spark.checkpoint.dir``; incremental and streaming queries also take a ``state`` directory.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    modules = [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
