"""Date and time arithmetic on ``timestamp_ntz`` values. Results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Couriers are paid on the 10th, so a settlement month runs from the 11th through the 10th of the next month.
CUTOFF_DAYS = 10
PERIOD_COLUMNS = ("settlement_year", "settlement_month")
# Initial value of a timestamp cursor before the first load.
MIN_TIMESTAMP = datetime(1980, 1, 1)


def moment(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def derive_period_columns(
    timestamp_col: str = "delivery_ts", cutoff_days: int = CUTOFF_DAYS
) -> dict[str, Column]:
    """Return the settlement year and month expressions for a timestamp column, keyed by output column name."""
    shifted_date = f"date_sub(CAST({timestamp_col} AS date), {cutoff_days})"
    return {
        "settlement_year": F.expr(f"smallint(year({shifted_date}))"),
        "settlement_month": F.expr(f"smallint(month({shifted_date}))"),
    }


def format_period() -> Column:
    """Format the settlement year and month columns as ``YYYY-MM``, or ``none`` if they are null."""
    return F.expr(
        "if(settlement_year IS NULL, 'none', printf('%04d-%02d', settlement_year, settlement_month))"
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    truncated_seconds = (end - start).cast("bigint")
    return truncated_seconds - (
        end - start < truncated_seconds.cast("interval second")
    ).cast("int")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift values in a DST gap of the session time zone."""
    return F.expr(
        f"CAST(CAST({timestamp_col} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp_col}))"
    )
