"""Helpers for running the reference SQL queries against exported tables in DuckDB."""

from pathlib import Path

import duckdb

from tallyhouse.queries.sql import build_statement
from tests.support.exports import EXPORTED_TABLES


def connect(data_dir):
    """Return a DuckDB connection with a view of each exported table."""
    connection = duckdb.connect()
    for table in EXPORTED_TABLES:
        path = Path(table.path_in(data_dir))
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_query(name, data_dir):
    """Run the named SQL query in DuckDB and return the result as an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(build_statement(name)).to_arrow_table()
