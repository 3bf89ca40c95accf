"""Every named query equals its DuckDB statement on the small and the odd
tables (the odd copy carries nulls, repeated rows and repeated keys)."""

import pytest

from channelmix.plans import queries
from channelmix.plans.duckdb_sql import QUERY_SQL
from tests.compare import assert_same_rows, duckdb_frame

CHECKED = sorted(n for n in QUERY_SQL if hasattr(queries, n))


@pytest.mark.parametrize("name", CHECKED)
def test_small_tables(spark, sf_small, name):
    assert_same_rows(getattr(queries, name)(spark, sf_small), duckdb_frame(sf_small, QUERY_SQL[name]))


@pytest.mark.parametrize("name", CHECKED)
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(queries, name)(spark, odd_dir), duckdb_frame(odd_dir, QUERY_SQL[name]))
