"""Rewrite rules that normalize fields affected by format drift.

Each rule takes a field's raw string and returns it unchanged unless it matches the format that the rule handles.
Ambiguous amounts are never rewritten, so their deliveries stay in quarantine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json

Rewrite = Callable[[Column], Column]

# Currency labels and null placeholders seen in the source. "pending" is deliberately excluded: it means the value
# will arrive later, and a fact already loaded with a null would never receive it.
CURRENCY_NAMES = ("cr", "coin")
NULL_PLACEHOLDERS = ("", "?", "n/a")
RATING_WORDS = ("one", "two", "three", "four", "five")


def decimal_comma(text: Column) -> Column:
    """Convert ``712,50`` to ``712.50``. A comma before three digits may be a thousands separator and is kept."""
    return F.regexp_replace(text, r"^( *-?\d+),(\d{1,2} *)\z", "$1.$2")


def currency_suffix(text: Column) -> Column:
    """Strip a known currency suffix: ``5395 cr`` becomes ``5395``."""
    return F.regexp_replace(text, rf"(?<=\d) +(?:{'|'.join(CURRENCY_NAMES)})\z", "")


def money_object(text: Column) -> Column:
    """``{"amount": 12.5, "unit": "coin"}`` becomes ``12.5``."""
    money = strict_json.parse_json_fields(text, ("amount", "unit"))
    return F.coalesce(
        F.when(money["unit"].isin(*CURRENCY_NAMES), money["amount"]), text
    )


def single_element(text: Column) -> Column:
    """Unwrap a single-element numeric array: ``[5]`` becomes ``5``."""
    return F.regexp_replace(text, rf"^\[({strict_json.NUMBER_PATTERN})\]\z", "$1")


def rating_word(text: Column) -> Column:
    """Convert a spelled-out rating to a digit: ``five`` becomes ``5``."""
    position = F.array_position(F.lit(list(RATING_WORDS)), F.lower(text))
    return F.when(position > 0, position.cast("string")).otherwise(text)


def placeholder(text: Column) -> Column:
    """Replace placeholders such as ``n/a`` with null, meaning the value was not reported."""
    return F.when(~text.isin(*NULL_PLACEHOLDERS), text)


def day_first_time(text: Column) -> Column:
    """``31.07.2024 at 17:59`` becomes ``2024-07-31 17:59:00``."""
    return F.regexp_replace(
        text, r"^(\d\d)\.(\d\d)\.(\d{4}) at (\d\d:\d\d)\z", "$3-$2-$1 $4:00"
    )


# Tips and ratings are nullable. The order sum is required because the courier's pay depends on it.
KNOWN_REWRITES: dict[str, tuple[Rewrite, ...]] = {
    "delivery_ts": (day_first_time,),
    "order_ts": (day_first_time,),
    "rate": (single_element, rating_word, placeholder),
    "sum": (money_object, currency_suffix, decimal_comma),
    "tip_sum": (money_object, currency_suffix, decimal_comma, placeholder),
}
