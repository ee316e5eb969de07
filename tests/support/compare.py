"""Helpers for comparing Spark results with independently computed expected rows."""

import json
from collections import Counter
from decimal import Decimal

# JSON columns are compared by parsed value, so differences in serialization are ignored.
JSON_COLUMNS = ("document", "object_value")


def assert_same_rows(result_df, expected):
    """Assert that a DataFrame and an Arrow table have the same column names, types and rows, ignoring row order."""
    actual = result_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts = _counted(actual)
    expected_counts = _counted(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=str)[:2]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:2]}"
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _counted(table):
    return Counter(
        tuple(_normalize_value(column, value) for column, value in row.items())
        for row in table.to_pylist()
    )


def _normalize_value(column, value):
    if isinstance(value, float):
        return round(value, 12)
    if column in JSON_COLUMNS and value is not None:
        try:
            parsed = json.loads(value, parse_float=Decimal, parse_int=Decimal)
        except ValueError:
            return value
        return json.dumps(
            parsed,
            sort_keys=True,
            default=lambda number: ["number", str(number.normalize())],
        )
    return value
