"""Helpers for writing test rows as a directory of exported Parquet tables."""

from datetime import timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.tables import (
    API_PAGES,
    DETAIL_STATE_TABLES,
    STAGING_STATE_TABLES,
    STREAMED_PAGES,
)

EXPORTED_TABLES = (
    API_PAGES,
    STREAMED_PAGES,
    *STAGING_STATE_TABLES,
    *DETAIL_STATE_TABLES,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(2,1)": pa.decimal128(2, 1),
}


def write_export(output_dir, rows_by_table, files=1):
    """Write each table's rows as Parquet. Tables missing from ``rows_by_table`` are written empty.

    The exception is ``STREAMED_PAGES``, which defaults to the API pages with every seventh one arriving five days late.
    """
    delays = (timedelta(days=5), *[timedelta(seconds=3)] * 6)
    streamed_pages = [
        (*page, page[3] + delay)
        for page, delay in zip(rows_by_table.get(API_PAGES, []), cycle(delays))
    ]
    rows_by_table = {STREAMED_PAGES: streamed_pages} | rows_by_table
    for table in EXPORTED_TABLES:
        path = Path(table.path_in(str(output_dir)))
        rows = rows_by_table.get(table, [])
        path.mkdir(parents=True)
        for file_index in range(min(files, len(rows)) or 1):
            pq.write_table(
                make_arrow_table(table, rows[file_index::files]),
                path / f"{file_index}.parquet",
            )
    return str(output_dir)


def make_arrow_table(table, rows):
    """Build an Arrow table from tuples using the table's schema. Trailing columns may be omitted."""
    columns = list(table.columns)[: len(rows[0]) if rows else None]
    schema = pa.schema({name: ARROW_TYPES[table.columns[name]] for name in columns})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
