"""Tests for casts, format rewrites and datetime arithmetic. The malformed values are synthetic test data."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import casts, times
from tallyhouse.functions.rewrites import KNOWN_REWRITES


@pytest.fixture
def applied(spark):
    def apply(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return apply


def build_expected_decimals(valid_cases, invalid_inputs):
    return {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)


def test_to_amount_rounds_half_away_from_zero_and_rejects_invalid_input(applied):
    valid_cases = {
        "10.005": "10.01",
        "-3.335": "-3.34",
        " 7 ": "7",
        "1.25e2": "125",
        "1.00499999999999999999": "1",
        "999999999999.994": "999999999999.99",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    invalid_inputs = [
        None,
        "",
        "1,5",
        "+5",
        ".5",
        "5.",
        "05",
        "1e13",
        "999999999999.995",
        "1e999999999",
        "NaN",
        "5\n",
        "٥",
    ]
    expected = build_expected_decimals(valid_cases, invalid_inputs)
    assert applied(casts.to_amount, expected) == expected


def test_to_rating_rounds_twice(applied):
    expected = build_expected_decimals(
        {"4.449": "4.5", "4.444": "4.4", "9.944": "9.9", "-1": "-1"}, ["9.945", "five"]
    )
    assert applied(casts.to_rating, expected) == expected


def test_to_time_ignores_timezone_and_rejects_invalid_timestamps(applied):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:30:00.5+03:00": datetime(2024, 2, 29, 23, 30, 0, 500000),
        "0001-01-01 00:00:00.000001Z": datetime(1, 1, 1, 0, 0, 0, 1),
    }
    out_of_range = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        None,
        "2024",
        "2024-01-01",
        "2024-1-1 10:00:00",
        " 2024-01-01 10:00:00",
        "2024-01-01 10:00:00.1234567",
    ]
    expected |= dict.fromkeys(out_of_range + malformed)
    assert applied(casts.to_time, expected) == expected


def test_to_id_accepts_only_64_bit_integers(applied):
    expected = {
        "12": 12,
        "-4": -4,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "9.5": None,
        "none": None,
    }
    assert applied(casts.to_id, expected) == expected


def test_settlement_period_runs_from_11th_through_10th(applied):
    expected = {
        datetime(2024, 1, 10, 23, 59, 59, 999999): (2023, 12),
        datetime(2024, 1, 11): (2024, 1),
        datetime(2024, 3, 10, 2, 30): (2024, 2),
        None: (None, None),
    }
    assert (
        applied(
            lambda _: F.struct(*times.derive_period_columns("value").values()),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_durations_are_exact_in_micros_and_floored_in_seconds_across_dst(applied):
    start = datetime(2024, 3, 10, 1, 30)
    offsets = (-1_000_001, -1_000_000, -1, 0, 999_999, 7_200_000_001)
    expected_micros = {
        start + timedelta(microseconds=offset): offset for offset in offsets
    }
    expected_seconds = {
        end: offset // 1_000_000 for end, offset in expected_micros.items()
    }
    assert (
        applied(
            lambda end: times.micros_between(times.moment(start), end),
            expected_micros,
            "timestamp_ntz",
        )
        == expected_micros
    )
    assert (
        applied(
            lambda end: times.seconds_between(times.moment(start), end),
            expected_micros,
            "timestamp_ntz",
        )
        == expected_seconds
    )


@pytest.mark.parametrize(
    ("field", "mended", "left_alone"),
    [
        (
            "sum",
            {
                "712,50": "712.50",
                "5395 cr": "5395",
                '{"amount":12.5,"unit":"coin"}': "12.5",
            },
            ["1,500", "n/a"],
        ),
        (
            "tip_sum",
            {"": None},
            ["pending", '{"amount":1,"unit":"gold"}', "5 gold", "false"],
        ),
        ("rate", {"[5]": "5", "Four": "4"}, ["[4,5]", "great"]),
        (
            "order_ts",
            {"31.07.2024 at 17:59": "2024-07-31 17:59:00"},
            ["soon", "07/08/2024"],
        ),
    ],
)
def test_rewrites_normalize_known_formats_and_leave_others_unchanged(
    applied, field, mended, left_alone
):
    expected = mended | {text: text for text in left_alone}
    assert (
        applied(
            lambda col: reduce(
                lambda acc, rewrite: rewrite(acc), KNOWN_REWRITES[field], col
            ),
            expected,
        )
        == expected
    )
