"""Casts from raw strings to the warehouse's data types. Invalid input returns null and never raises.

Spark's built-in casts are too permissive for payment data: they accept ``2024`` as a timestamp and ``+.5``
as an amount. Each cast here first validates the string against the format the source is known to use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.strict_json import INTEGER_PATTERN

MONEY = "decimal(14,2)"
MONEY_TOTAL = "decimal(24,2)"
RATING = "decimal(2,1)"

_TIMESTAMP_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)
_MANTISSA_PATTERN = rf"{INTEGER_PATTERN}(?:\.\d++)?"
_AMOUNT_PATTERN = rf"^ *{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})? *\z"
# Numbers that round to zero, but whose exponent a cast would reject or take minutes to expand.
_ROUNDS_TO_ZERO_PATTERN = (
    rf"^ *(?:-?0(?:\.0++)?[eE]\+?|{_MANTISSA_PATTERN}[eE]-0*+\d{{4}})\d++ *\z"
)


def to_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` with a space or ``T`` separator. Any time zone suffix is ignored."""
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def to_amount(text: Column) -> Column:
    """Parse a JSON number with optional surrounding spaces, rounding to cents half away from zero."""
    return F.coalesce(
        F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY)),
        F.when(text.rlike(_ROUNDS_TO_ZERO_PATTERN), F.lit(0).cast(MONEY)),
    )


def to_rating(text: Column) -> Column:
    """Parse an amount and round it again to one decimal place, so 4.449 becomes 4.45 and then 4.5."""
    return to_amount(text).try_cast(RATING)


def to_id(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return F.when(text.rlike(r"^-?\d++\z"), text.try_cast("bigint"))
