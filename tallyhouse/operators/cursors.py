"""Cursors (high-water marks) for incremental loads, stored in append-only logs.

A cursor is the maximum parseable value logged under a load's key rather than the most recent one, so an
out-of-order or malformed entry can never move it backwards.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.casts import to_id, to_time
from tallyhouse.functions.times import MIN_TIMESTAMP, moment
from tallyhouse.operators.payloads import add_json_fields

Cursor = int | datetime

DELIVERIES_CURSOR = "api.deliveries"
# Maps each load's workflow key to the column that its cursor tracks.
CURSOR_COLUMNS = {
    DELIVERIES_CURSOR: "update_ts",
    "dm_couriers": "id",
    "dm_restaurants": "id",
    "dm_orders": "order_ts",
    "fct_order_deliveries": "delivery_ts",
}


def get_cursor_positions(cursor_log: DataFrame) -> DataFrame:
    """Return ``entries``, ``cursor_ts``, ``cursor_id`` and ``last_entry_id`` for each ``workflow_key``."""
    return (
        add_json_fields(cursor_log, "workflow_settings", ("update_ts", "max_id"))
        .groupBy("workflow_key")
        .agg(*_build_position_aggregates())
    )


def serialize_cursor(value: Cursor) -> str:
    """Serialize a cursor to JSON for the log, stripping trailing zeros from fractional seconds."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
        return json.dumps(
            {"update_ts": text.rstrip("0") if value.microsecond else text}
        )
    return json.dumps({"max_id": str(value)})


@dataclass(frozen=True)
class CursorStore:
    """A snapshot of the cursors for all known loads, read once at the start of a run."""

    values: dict[str, Cursor]
    last_entry_id: int

    @classmethod
    def read(cls, cursor_log: DataFrame) -> CursorStore:
        """Read the cursors from a log. Unknown keys are grouped under null to bound the number of rows collected."""
        workflow_key = F.col("workflow_key")
        normalized_log = cursor_log.withColumn(
            "workflow_key", F.when(workflow_key.isin(*CURSOR_COLUMNS), workflow_key)
        )
        positions = {
            row.workflow_key: row
            for row in get_cursor_positions(normalized_log).collect()
        }
        values: dict[str, Cursor] = {}
        for name, column in CURSOR_COLUMNS.items():
            field, default = (
                ("cursor_id", 0) if column == "id" else ("cursor_ts", MIN_TIMESTAMP)
            )
            values[name] = positions[name][field] if name in positions else default
        return cls(
            values, max((row.last_entry_id for row in positions.values()), default=0)
        )

    def passed(self, workflow_key: str) -> Column:
        """Return a predicate for rows strictly after a load's cursor. Null values never match."""
        value = self.values[workflow_key]
        return F.col(CURSOR_COLUMNS[workflow_key]) > (
            moment(value) if isinstance(value, datetime) else value
        )

    def deliveries_from(self) -> Column:
        """Return the starting order time for a new deliveries scan: the cursor truncated to whole seconds."""
        return moment(self.values[DELIVERIES_CURSOR].replace(microsecond=0))

    def in_poll_window(self, earlier_start: Column | None = None) -> Column:
        """Return a predicate for delivery documents whose order time is between the scan start and the poll time.

        The scan start is :meth:`deliveries_from`, or ``earlier_start`` if that is earlier. Without the upper
        bound, a single future-dated timestamp could advance the cursor by years.
        """
        window_start = (
            self.deliveries_from()
            if earlier_start is None
            else F.least(earlier_start, self.deliveries_from())
        )
        return F.col("update_ts").between(window_start, F.col("polled_at"))

    def entries(self, spark: SparkSession, values: Mapping[str, Cursor]) -> DataFrame:
        """Build the log rows for one or more new cursor values."""
        rows = (
            F.struct(
                F.lit(entry_id).cast("bigint").alias("id"),
                F.lit(key).alias("workflow_key"),
                F.lit(serialize_cursor(value)).alias("workflow_settings"),
            )
            for entry_id, (key, value) in enumerate(
                values.items(), self.last_entry_id + 1
            )
        )
        return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*rows)))


@cache
def _build_position_aggregates() -> tuple[Column, ...]:
    return (
        F.count("*").alias("entries"),
        F.coalesce(
            F.max(to_time(F.col("fields.update_ts"))), moment(MIN_TIMESTAMP)
        ).alias("cursor_ts"),
        F.coalesce(F.max(to_id(F.col("fields.max_id"))), F.lit(0)).alias("cursor_id"),
        F.max("id").alias("last_entry_id"),
    )
