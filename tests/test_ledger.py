"""Tests for the payout rules against hand-calculated ledgers."""

from decimal import Decimal

import pytest

from tallyhouse.functions.tariff import STANDARD_TARIFF, Tariff, Tier
from tallyhouse.operators.ledger import find_ledger_violations, compute_settlements
from tallyhouse.tables import AMOUNTS_SCHEMA, LEDGER_KEY
from tests.support.compare import collect_tuples
from tests.support.rows import make_star_schema

NOON = "2022-09-15 12:00:00"
# (courier, time, rating, sum, tip). Covers each tier's exact threshold, both period boundaries and a year rollover.
DELIVERIES = [
    (1, "2022-09-10 23:59:59.999999", "5", "1000.00", "100.00"),
    (1, "2022-09-11 00:00:00", "5", "3000.00", "0.10"),
    (1, "2022-10-10 12:00:00", "4.8", "2000.00", "0.00"),
    (2, "2022-09-15 12:00:00", "4", "1000.10", "10.00"),
    (2, "2022-09-16 12:00:00", "5", "500.00", "20.00"),
    (3, "2023-01-05 12:00:00", "4", "5000.00", "50.00"),
    (4, "2022-09-20 12:00:00", "3.9", "100.10", "0.10"),
]


@pytest.fixture
def lines(spark):
    def compute_ledger_lines(deliveries, *columns, tariff=STANDARD_TARIFF):
        return [
            " ".join(map(str, row))
            for row in collect_tuples(
                compute_settlements(*make_star_schema(spark, deliveries), tariff),
                *columns,
            )
        ]

    return compute_ledger_lines


def test_standard_tariff_amounts(lines):
    assert lines(DELIVERIES, *LEDGER_KEY, "orders_count", *AMOUNTS_SCHEMA) == [
        "1 2022 8 1 1000.00 5.00 250.00 100.00 100.00 195.00",
        "1 2022 9 2 5000.00 4.90 1250.00 500.00 0.10 500.10",
        "2 2022 9 2 1500.10 4.50 375.03 120.01 30.00 148.51",
        "3 2022 12 1 5000.00 4.00 1250.00 350.00 50.00 397.50",
        "4 2022 9 1 100.10 3.90 25.03 5.01 0.10 5.10",
    ]


def test_minimum_payout_applies_per_period(lines):
    columns = (
        *LEDGER_KEY,
        "courier_order_sum",
        "courier_reward_sum",
        "minimum_applied",
    )
    assert lines(DELIVERIES, *columns, tariff=Tariff(period_minimum=True)) == [
        "1 2022 8 200.00 295.00 True",
        "1 2022 9 500.00 500.10 False",
        "2 2022 9 350.00 378.50 True",
        "3 2022 12 350.00 397.50 False",
        "4 2022 9 100.00 100.10 True",
    ]


def test_tariff_parameters_are_configurable(lines):
    tariff = Tariff(
        (Tier(None, 50, Decimal(0)),),
        fee_share=Decimal("0.1"),
        tip_share=Decimal(1),
        cutoff_days=0,
    )
    columns = ("settlement_month", "order_processing_fee", "courier_reward_sum")
    assert lines(DELIVERIES[:3], *columns, tariff=tariff) == [
        "9 400.00 2100.10",
        "10 200.00 1000.00",
    ]


def test_tiers_must_be_in_descending_order():
    with pytest.raises(ValueError, match="Tiers must fall"):
        Tariff(STANDARD_TARIFF.tiers[::-1])


def test_tier_is_based_on_unrounded_average_rating(lines):
    deliveries = [(1, NOON, "4.9", "1", "0")] * 29_999 + [(1, NOON, "4.8", "1", "0")]
    assert lines(deliveries, "rate_avg", "tier_percent") == ["4.90 8"]


def test_excludes_facts_with_unknown_courier_or_null_timestamp(lines):
    assert (
        lines(
            [
                (None, NOON, "5", "1", "1"),
                (99, NOON, "5", "1", "1"),
                (1, None, "5", "1", "1"),
            ]
        )
        == []
    )


def test_fact_without_order_counts_toward_rating_and_tips_only(spark):
    facts, orders, couriers = make_star_schema(
        spark, [(1, NOON, "5", "1000", "10"), (1, NOON, "3", "7777", "30")]
    )
    row = compute_settlements(facts, orders.filter("id = 1"), couriers).first()
    assert (
        row.orders_count,
        row.orders_total_sum,
        row.rate_avg,
        row.courier_reward_sum,
    ) == (1, 1000, 4, 108)


def test_null_negative_and_overflowing_amounts_fail_validation_instead_of_becoming_zero(
    spark,
):
    max_sum_delivery = (3, NOON, "5", "999999999999.99", "1")
    ledger = compute_settlements(
        *make_star_schema(
            spark,
            [
                (1, NOON, "5", "1", None),
                (2, NOON, "5", "1", "-2"),
                max_sum_delivery,
                max_sum_delivery,
            ],
        )
    )
    assert collect_tuples(ledger, "valid") == [(False,)] * 3
    assert collect_tuples(
        find_ledger_violations(ledger),
        "courier_id",
        "column_name",
        "rule_name",
        "bad_value",
    ) == [
        (1, "courier_reward_sum", "not_null", None),
        (1, "courier_tips_sum", "not_null", None),
        (2, "courier_tips_sum", "range", -2),
        (3, "orders_total_sum", "not_null", None),
    ]
