"""Helpers for comparing results and loading test tables outside Spark for brute-force checks."""

import hashlib
import importlib
import importlib.util
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.queries import all_queries
from riskframe.schema import FEATURES
from tests.datasets import COLUMNS, make_arrow_table


def sql_for(name):
    """Return the reference SQL for a query, or None if it has no SQL equivalent."""
    module_name = f"{all_queries()[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in COLUMNS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def sorted_rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def frame(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the schema of a standard table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def load_payments(data_dir, labelled=True):
    """Load payments with all-finite features into pandas, by default only labelled ones."""
    payments = pq.read_table(f"{data_dir}/card_txns.parquet").to_pandas()
    is_valid = np.isfinite(feature_matrix(payments)).all(axis=1)
    return (
        payments[is_valid & payments.is_fraud.isin([0, 1])]
        if labelled
        else payments[is_valid]
    )


def feature_matrix(pdf):
    """Return the feature columns of a pandas DataFrame as a float matrix."""
    return pdf[list(FEATURES)].to_numpy(dtype=float)


def scale_points(points, reference=None):
    """Scale by the standard deviation of ``reference`` (default ``points``); zero constant columns."""
    reference = points if reference is None else reference
    has_variance = np.ptp(reference, axis=0) > 0
    return points / np.where(has_variance, reference.std(axis=0, ddof=1), np.inf)


def md5_buckets(keys, n_buckets, seed=1):
    """Return the seeded MD5 hash bucket of each key."""
    digests = (hashlib.md5(f"{seed}:{key}".encode()).hexdigest() for key in keys)
    return np.array([int(digest[:8], 16) % n_buckets for digest in digests])


def centres_and_sizes(centres_df):
    """Return the cluster centres as a matrix and the cluster sizes as a list."""
    pdf = centres_df.toPandas()
    centres = pdf.pivot(index="cluster_id", columns="feature", values="centre")
    return feature_matrix(centres), pdf.groupby("cluster_id").n_rows.first().tolist()


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{round(value, 9) + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
