"""Parse JSON payloads into typed columns, with a rejection reason for each invalid payload."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tallyhouse.functions.casts import to_amount, to_rating, to_time

# Delivery fields that are kept as strings, mapped to their output columns.
TEXT_FIELDS = {
    "order_id": "order_key",
    "courier_id": "courier_key",
    "address": "address",
}
# Fields that are cast, mapped to (output column, cast function), in the order in which errors are reported.
CAST_FIELDS = {
    "delivery_ts": ("delivery_ts", to_time),
    "order_ts": ("order_ts", to_time),
    "rate": ("rating", to_rating),
    "sum": ("order_sum", to_amount),
    "tip_sum": ("tip_sum", to_amount),
}
DELIVERY_FIELDS = (*TEXT_FIELDS, *CAST_FIELDS)
DELIVERY_COLUMNS = (
    "order_key",
    "courier_key",
    "address",
    "order_ts",
    "delivery_ts",
    "order_sum",
    "tip_sum",
    "rating",
)
VALID_PAYLOAD_CONDITION = "reason IS NULL"


def parse_dimension_members(df: DataFrame, payload: str = "object_value") -> DataFrame:
    """Add ``name`` to couriers or restaurants, and a ``reason`` if the payload is not a JSON object."""
    reason_expr = "if(fields IS NULL, 'not_object', NULL) AS reason"
    parsed = add_json_fields(df, payload, ("name",))
    return parsed.selectExpr(
        "*", "fields.name", reason_expr, "string(NULL) AS bad_fields"
    ).drop("fields")


def parse_deliveries(df: DataFrame, payload: str = "object_value") -> DataFrame:
    """Parse delivery payloads and add the columns of :func:`add_delivery_columns`."""
    return add_delivery_columns(add_json_fields(df, payload, DELIVERY_FIELDS))


def parse_valid_deliveries(staged: DataFrame) -> DataFrame:
    """Return ``object_id`` and the typed columns of the staged deliveries with a valid payload."""
    return (
        parse_deliveries(staged)
        .filter(VALID_PAYLOAD_CONDITION)
        .selectExpr("object_id", *DELIVERY_COLUMNS)
    )


def add_json_fields(df: DataFrame, payload: str, names: tuple[str, ...]) -> DataFrame:
    """Add ``fields``, a struct of the named JSON fields as strings; null if the payload is not a JSON object."""
    return df.select("*", _fields(payload, names))


def add_delivery_columns(df: DataFrame) -> DataFrame:
    """Replace ``fields`` with ``DELIVERY_COLUMNS``, ``reason`` and ``bad_fields``.

    ``reason`` is null for a valid payload, otherwise ``not_object`` or ``unreadable``. In the latter case
    ``bad_fields`` lists the non-null fields that cannot be cast; their columns are null.
    """
    cast_failures = {
        field: f"fields.{field} IS NOT NULL AND {column} IS NULL"
        for field, (column, _) in CAST_FIELDS.items()
    }
    any_cast_failed = " OR ".join(cast_failures.values())
    failed_names = ", ".join(
        f"if({condition}, '{field}', NULL)"
        for field, condition in cast_failures.items()
    )
    reason_expr = f"CASE WHEN fields IS NULL THEN 'not_object' WHEN {any_cast_failed} THEN 'unreadable' END AS reason"
    bad_fields_expr = (
        f"if({any_cast_failed}, concat_ws(',', {failed_names}), NULL) AS bad_fields"
    )
    return (
        df.select("*", _build_typed_columns())
        .selectExpr("*", reason_expr, bad_fields_expr)
        .drop("fields")
    )


# The expressions below are single-row generators. Catalyst inlines a projected expression into every
# filter that references it, which would parse each payload many times; it does not inline generators.


@cache
def _fields(payload: str, names: tuple[str, ...]) -> Column:
    return F.explode(
        F.array(
            strict_json.parse_json_fields(F.col(payload), names, amounts=CAST_FIELDS)
        )
    ).alias("fields")


@cache
def _build_typed_columns() -> Column:
    text_cols = [
        F.col(f"fields.{field}").alias(column) for field, column in TEXT_FIELDS.items()
    ]
    cast_cols = [
        cast(F.col(f"fields.{field}")).alias(column)
        for field, (column, cast) in CAST_FIELDS.items()
    ]
    return F.inline(F.array(F.struct(*text_cols, *cast_cols)))
