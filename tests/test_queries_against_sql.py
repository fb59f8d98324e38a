"""Compare each query with its reference SQL, if any, on typical, edge-case and empty datasets."""

from functools import partial

import pytest

from riskframe.frames import run_concurrently
from riskframe.queries import all_queries
from tests.helpers import assert_same_rows, run_sql, sql_for


@pytest.mark.parametrize("name", [name for name in all_queries() if sql_for(name)])
def test_query_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    def assert_matches_sql(data_dir):
        assert_same_rows(
            all_queries()[name](spark, data_dir), run_sql(sql_for(name), data_dir)
        )

    run_concurrently(
        spark,
        *(
            partial(assert_matches_sql, path)
            for path in (sample_dir, awkward_dir, empty_dir)
        )
    )
