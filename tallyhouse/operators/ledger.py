"""Settlement logic: aggregate facts into exact totals per courier and period, then price them into a ledger.

Totals are unrounded and additive, so batch and streaming jobs share them. Pricing is not additive: one
more rating may move all of a period's orders to another tier. It always starts from complete totals,
and rounds once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.casts import MONEY
from tallyhouse.functions.tariff import STANDARD_TARIFF, Tariff
from tallyhouse.operators.constraints import (
    all_rules_pass,
    find_rule_violations,
    in_range,
    not_null,
)
from tallyhouse.operators.star import join_couriers, join_orders
from tallyhouse.tables import (
    AMOUNTS_SCHEMA,
    LEDGER_KEY,
    LEDGER_VALUE_COLUMNS,
    TOTALS_SCHEMA,
)

# Row-level constraints of the mart. The fee and the reward have no range check of their own.
LEDGER_RULES = (
    *(not_null(column) for column in LEDGER_VALUE_COLUMNS),
    in_range("settlement_year", 1981, 2499),
    in_range("settlement_month", 1, 12),
    in_range("orders_count", 0),
    in_range("orders_total_sum", 0),
    in_range("rate_avg", 0),
    in_range("courier_order_sum", 0),
    in_range("courier_tips_sum", 0),
)

# Group totals used for pricing: null if the group has no non-null values.
ORDER_TOTAL_SQL = "if(order_sums > 0, order_total, NULL)"
TIP_TOTAL_SQL = "if(tips > 0, tip_total, NULL)"


def compute_settlements(
    facts: DataFrame,
    orders: DataFrame,
    couriers: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return what each known courier is owed per settlement period, with the columns of :func:`apply_tariff`.

    Couriers are joined after the aggregation, so even a hot courier key has only one row per period in the join.
    """
    totals = aggregate_deliveries(
        filter_payable(join_orders(facts, orders), tariff), LEDGER_KEY
    )
    return apply_tariff(join_couriers(totals, couriers), tariff)


def filter_payable(
    facts: DataFrame, tariff: Tariff = STANDARD_TARIFF, courier_col: str = "courier_id"
) -> DataFrame:
    """Keep facts with a non-null courier and delivery timestamp, and add their settlement period."""
    return facts.filter(
        f"{courier_col} IS NOT NULL AND delivery_ts IS NOT NULL"
    ).withColumns(tariff.period())


def aggregate_deliveries(
    deliveries: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate deliveries into the ``TOTALS_SCHEMA`` columns."""
    return deliveries.groupBy(*group_cols).agg(
        *build_delivery_aggregates(), *extra_aggs
    )


def build_delivery_aggregates() -> list[Column]:
    """Return the aggregate expressions for the ``TOTALS_SCHEMA`` columns.

    A delivery without an order counts toward rating and tips, but not toward the order count or total.
    """
    return [
        F.expr("count(*) AS deliveries"),
        F.expr("count_if(has_order) AS orders_count"),
        F.expr("sum(order_sum) AS order_total"),
        F.expr("count(order_sum) AS order_sums"),
        *build_rating_aggregates(),
        F.expr("sum(tip_sum) AS tip_total"),
        F.expr("count(tip_sum) AS tips"),
    ]


def build_rating_aggregates() -> list[Column]:
    """Return the rating aggregates that determine the tariff tier."""
    return [
        F.expr("sum(CAST(rating AS decimal(8,1))) AS rating_total"),
        F.expr("count(rating) AS ratings"),
    ]


def add_totals(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum the ``TOTALS_SCHEMA`` columns of two DataFrames per group."""
    combined = left.select(*group_cols, *TOTALS_SCHEMA).unionByName(
        right.select(*group_cols, *TOTALS_SCHEMA)
    )
    return combined.groupBy(*group_cols).agg(
        *(
            F.expr(f"CAST(sum({name}) AS {data_type}) AS {name}")
            for name, data_type in TOTALS_SCHEMA.items()
        )
    )


def negate_totals(totals: DataFrame) -> DataFrame:
    """Negate the ``TOTALS_SCHEMA`` columns, so that adding the result retracts ``totals``."""
    return totals.withColumns({name: F.expr(f"-{name}") for name in TOTALS_SCHEMA})


def apply_tariff(totals: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Add the ``AMOUNTS_SCHEMA`` columns, ``tier_percent``, ``minimum_applied`` and ``valid`` to period totals.

    ``totals`` must include the courier name. An amount is null if one of its inputs is missing or if it
    overflows. Such a row is not ``valid``; nulls are never filled with zeros.
    """
    tiered = totals.withColumns(_build_tier_columns(tariff))
    return (
        tiered.withColumns(_build_rounded_columns(tariff))
        .drop("payout")
        .withColumn("valid", all_rules_pass(LEDGER_RULES))
    )


def find_ledger_violations(ledger: DataFrame) -> DataFrame:
    """Return one row per violation of ``LEDGER_RULES``, with the offending value."""
    return find_rule_violations(ledger, LEDGER_KEY, LEDGER_RULES).withColumn(
        "bad_value", F.col("bad_value").cast(MONEY)
    )


def compute_exact_payout(tariff: Tariff) -> Column:
    """Return the unrounded payout for a group's orders, computed from its ``TOTALS_SCHEMA`` columns."""
    minimum_payout = F.col("orders_count") * tariff.order_minimum()
    earned_payout = F.expr(ORDER_TOTAL_SQL) * tariff.share()
    return (
        F.when(minimum_payout > earned_payout, minimum_payout).otherwise(earned_payout)
        if tariff.period_minimum
        else earned_payout
    )


@cache
def _build_tier_columns(tariff: Tariff) -> dict[str, Column]:
    payout = compute_exact_payout(tariff)
    minimum_applied = payout > F.expr(ORDER_TOTAL_SQL) * tariff.share()
    return {
        "payout": payout,
        "tier_percent": tariff.percent(),
        "minimum_applied": minimum_applied,
    }


@cache
def _build_rounded_columns(tariff: Tariff) -> dict[str, Column]:
    order_total = F.expr(ORDER_TOTAL_SQL)
    tip_total = F.expr(TIP_TOTAL_SQL)
    payout = F.col("payout")
    exact_amounts = {
        "orders_total_sum": order_total,
        "rate_avg": F.try_divide("rating_total", "ratings"),
        "order_processing_fee": order_total * tariff.fee_share,
        "courier_order_sum": payout,
        "courier_tips_sum": tip_total,
        "courier_reward_sum": payout + tip_total * tariff.tip_share,
    }
    return {
        name: amount.try_cast(AMOUNTS_SCHEMA[name])
        for name, amount in exact_amounts.items()
    }
