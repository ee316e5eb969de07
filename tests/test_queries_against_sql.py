"""Tests that every query with a SQL equivalent returns exactly what DuckDB computes from the same tables."""

import pytest

from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.sql import list_sql_queries
from tests.support.compare import assert_same_rows
from tests.support.duck import run_reference_query


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_reference_query(name, data_dir)
    )
