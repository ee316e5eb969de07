"""Settlement reports for finance and couriers. All of them reconcile with the ledger to the cent."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.casts import MONEY_TOTAL
from tallyhouse.functions.tariff import STANDARD_TARIFF, MAX_RATING, Tariff
from tallyhouse.functions.times import MIN_TIMESTAMP, PERIOD_COLUMNS, moment
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.ledger import (
    ORDER_TOTAL_SQL,
    add_totals,
    build_delivery_aggregates,
    compute_exact_payout,
    negate_totals,
    filter_payable,
    apply_tariff,
    build_rating_aggregates,
    aggregate_deliveries,
)
from tallyhouse.operators.ordered import running_sum, add_preceding_aggregates
from tallyhouse.operators.payloads import (
    VALID_PAYLOAD_CONDITION,
    parse_dimension_members,
    parse_valid_deliveries,
)
from tallyhouse.operators.skew import HotKeys, aggregate_for_skew_join
from tallyhouse.operators.star import join_couriers, join_orders
from tallyhouse.runtime import checkpoint
from tallyhouse.tables import AMOUNTS_SCHEMA, LEDGER_KEY, TOTALS_SCHEMA


def compute_ledger_from_staging(
    staged_deliveries_df: DataFrame,
    staged_couriers_df: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute the ledger that a full reload of the staged payloads would produce, without writing to any layer."""
    deliveries_df = checkpoint(
        parse_valid_deliveries(staged_deliveries_df).drop("address")
    )
    orders_df = deliveries_df.filter(
        F.col("order_ts") > moment(MIN_TIMESTAMP)
    ).selectExpr("object_id AS order_key", "order_sum", "true AS has_order")
    facts_df = deliveries_df.filter(F.col("delivery_ts") > moment(MIN_TIMESTAMP)).drop(
        "order_sum"
    )
    joined_df = HotKeys.of(facts_df, "order_key").join(
        filter_payable(facts_df, tariff, "courier_key"), orders_df, "left", "object_id"
    )
    totals_df = aggregate_deliveries(joined_df, ["courier_key", *PERIOD_COLUMNS])
    return apply_tariff(
        join_couriers(
            totals_df,
            parse_dimension_members(staged_couriers_df).filter(VALID_PAYLOAD_CONDITION),
            on="courier_key",
        ),
        tariff,
    )


def preview_restatement(
    staged_deliveries_df: DataFrame,
    facts_df: DataFrame,
    orders_df: DataFrame,
    couriers_df: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return the rewards that would change if loaded facts used the currently staged order amount, tip and rating.

    Only courier periods that contain a corrected fact are recomputed.
    """
    facts_df = filter_payable(facts_df, tariff).drop("id", "address", "restaurant_id")
    corrected_df = _find_corrected_facts(staged_deliveries_df, facts_df, orders_df)
    affected_df = prefilter_by_keys(facts_df, corrected_df, *LEDGER_KEY)
    loaded_totals_df = aggregate_deliveries(
        join_orders(affected_df, orders_df), LEDGER_KEY
    )
    staged_totals_df = aggregate_deliveries(
        corrected_df.select(*LEDGER_KEY, "has_order", "staged.*"), LEDGER_KEY
    )
    delta_df = staged_totals_df.unionByName(
        negate_totals(aggregate_deliveries(corrected_df, LEDGER_KEY))
    )
    old_and_new_totals_df = add_totals(
        loaded_totals_df.selectExpr("*", "explode(array(false, true)) AS restated"),
        delta_df.selectExpr("*", "true AS restated"),
        [*LEDGER_KEY, "restated"],
    )
    return (
        apply_tariff(join_couriers(old_and_new_totals_df, couriers_df), tariff)
        .groupBy(*LEDGER_KEY)
        .agg(
            F.expr(
                "max(courier_reward_sum) FILTER (WHERE NOT restated) AS old_reward_sum"
            ),
            F.expr("max(courier_reward_sum) FILTER (WHERE restated) AS new_reward_sum"),
        )
        .filter("old_reward_sum IS DISTINCT FROM new_reward_sum")
        .withColumn(
            "adjustment", F.expr("new_reward_sum - old_reward_sum").cast(MONEY_TOTAL)
        )
    )


def summarize_by_tier(ledger_df: DataFrame) -> DataFrame:
    """Sum the rounded amounts of valid ledger rows by period and tier."""
    money_columns = [name for name in AMOUNTS_SCHEMA if name != "rate_avg"]
    return (
        ledger_df.filter("valid")
        .groupBy(*PERIOD_COLUMNS, "tier_percent")
        .agg(
            F.count("*").alias("couriers"),
            F.sum("orders_count").alias("orders_count"),
            *(F.sum(name).alias(name) for name in money_columns),
        )
    )


def rank_top_earners(ledger_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` highest-paid couriers per period, with their share of the period's valid rewards."""
    valid_df = ledger_df.filter("valid")
    # Spark pushes the row_number limit below the shuffle, so no task sorts an entire period.
    rank_window = Window.partitionBy(*PERIOD_COLUMNS).orderBy(
        F.desc("courier_reward_sum"), "courier_id"
    )
    top_earners_df = valid_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    period_totals_df = valid_df.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("courier_reward_sum").alias("period_rewards")
    )
    return top_earners_df.join(period_totals_df, list(PERIOD_COLUMNS)).selectExpr(
        *PERIOD_COLUMNS,
        "place",
        "courier_id",
        "courier_name",
        "orders_count",
        "courier_reward_sum",
        "try_divide(double(courier_reward_sum), double(period_rewards)) AS reward_share",
    )


def compute_next_tier_gap(
    ledger_df: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute the rating gap to the next tier and the extra payout for each ledger row below the top tier.

    ``top_ratings_needed`` is the number of consecutive maximum ratings needed to raise the unrounded mean to
    that tier. ``gain`` is the extra payout from applying that tier's share to the existing orders.
    """
    next_tier_by_tier = {lower: higher for higher, lower in pairwise(tariff.tiers)}
    rating_threshold = tariff.by_tier(
        lambda tier: next_tier_by_tier.get(tier, tier).from_rating
    )
    shortfall = rating_threshold * F.col("ratings") - F.col("rating_total")
    gain = F.expr(f"{ORDER_TOTAL_SQL} * (next_percent - tier_percent) * 0.01")
    return (
        ledger_df.withColumn(
            "next_percent",
            tariff.by_tier(lambda tier: next_tier_by_tier.get(tier, tier).percent),
        )
        .filter("next_percent <> tier_percent")
        .select(
            *LEDGER_KEY,
            "ratings",
            "rate_avg",
            "tier_percent",
            "next_percent",
            F.ceil(F.try_divide(shortfall, MAX_RATING - rating_threshold))
            .cast("bigint")
            .alias("top_ratings_needed"),
            gain.cast(MONEY_TOTAL).alias("gain"),
        )
    )


def compare_minimum_rules(
    facts_df: DataFrame,
    orders_df: DataFrame,
    couriers_df: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Sum each period's valid payouts with no minimum, a per-period minimum and a per-order minimum.

    The tier is known only after aggregation, so per-order pay is computed for every tier up front
    to avoid a second pass over the facts.
    """
    pay_column_by_tier = {
        tier: f"per_order_pay_{index}" for index, tier in enumerate(tariff.tiers)
    }
    per_order_aggs = []
    for tier, name in pay_column_by_tier.items():
        order_pay = F.greatest(
            F.col("order_sum") * tier.share, F.lit(tier.order_minimum)
        )
        per_order_aggs.append(F.sum(F.when(F.col("has_order"), order_pay)).alias(name))
    totals_df = aggregate_deliveries(
        filter_payable(join_orders(facts_df, orders_df), tariff),
        LEDGER_KEY,
        *per_order_aggs,
    )
    payouts = {
        "payout_no_minimum": compute_exact_payout(
            replace(tariff, period_minimum=False)
        ),
        "payout_period_minimum": compute_exact_payout(
            replace(tariff, period_minimum=True)
        ),
        "payout_order_minimum": tariff.by_tier(
            lambda tier: F.col(pay_column_by_tier[tier])
        ),
    }
    return (
        apply_tariff(join_couriers(totals_df, couriers_df), tariff)
        .filter("valid")
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("couriers"),
            *(
                F.sum(payout.cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias(name)
                for name, payout in payouts.items()
            ),
        )
    )


def count_tier_transitions(
    facts_df: DataFrame, couriers_df: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Count couriers by previous and current tier for each period. Tier 0 means no rated deliveries."""
    rating_totals_df = (
        filter_payable(facts_df.filter("rating IS NOT NULL"), tariff)
        .groupBy(*LEDGER_KEY)
        .agg(*build_rating_aggregates())
    )
    tiers_df = join_couriers(rating_totals_df, couriers_df).select(
        "courier_id",
        F.expr("settlement_year * 12 + settlement_month - 1").alias("month_no"),
        tariff.percent().alias("tier"),
    )
    transitions_df = (
        tiers_df.selectExpr(
            "courier_id",
            "stack(2, month_no, 0, tier, month_no + 1, tier, 0) AS (month_no, was, now)",
        )
        .groupBy("courier_id", "month_no")
        .agg(F.max("was").alias("from_tier"), F.max("now").alias("to_tier"))
        .groupBy("month_no", "from_tier", "to_tier")
        .agg(F.count("*").alias("couriers"))
    )
    return (
        transitions_df.withColumn(
            "anyone_rated", F.max("to_tier").over(Window.partitionBy("month_no")) > 0
        )
        .filter("anyone_rated")
        .selectExpr(
            "smallint(floor(month_no / 12)) AS settlement_year",
            "smallint(pmod(month_no, 12) + 1) AS settlement_month",
            "from_tier",
            "to_tier",
            "couriers",
        )
    )


def compute_daily_accrual(
    facts_df: DataFrame,
    orders_df: DataFrame,
    couriers_df: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute each courier's period-to-date reward at the end of every day with deliveries.

    The window runs over daily totals, so each partition has at most 31 rows regardless of delivery volume.
    """
    deliveries_df = filter_payable(join_orders(facts_df, orders_df), tariff).withColumn(
        "delivery_date", F.expr("date(delivery_ts)")
    )
    daily_totals_df = aggregate_deliveries(
        deliveries_df, [*LEDGER_KEY, "delivery_date"]
    )
    cumulative_window = Window.partitionBy(*LEDGER_KEY).orderBy("delivery_date")
    running_totals_df = daily_totals_df.withColumns(
        {
            name: F.sum(name).over(cumulative_window).cast(data_type)
            for name, data_type in TOTALS_SCHEMA.items()
        }
    )
    return apply_tariff(join_couriers(running_totals_df, couriers_df), tariff).select(
        "courier_id",
        "delivery_date",
        "orders_count",
        "orders_total_sum",
        "rate_avg",
        "courier_tips_sum",
        "courier_reward_sum",
    )


def build_statement_lines(
    facts_df: DataFrame,
    orders_df: DataFrame,
    couriers_df: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Break down each valid reward into one statement line per delivery.

    Each line is the difference between consecutive rounded running totals, so the lines sum exactly to the ledger.
    """
    deliveries_df = filter_payable(join_orders(facts_df, orders_df), tariff).select(
        *LEDGER_KEY,
        "delivery_ts",
        "id",
        "delivery_key",
        "has_order",
        "order_sum",
        "tip_sum",
        "rating",
    )
    lines_df = add_preceding_aggregates(
        deliveries_df,
        LEDGER_KEY,
        ["delivery_ts", "id"],
        lines_before=running_sum(F.lit(1)),
        orders_before=running_sum(F.col("order_sum")),
        tips_before=running_sum(F.col("tip_sum")),
    )
    ledger_df = apply_tariff(
        join_couriers(
            aggregate_for_skew_join(lines_df, LEDGER_KEY, *build_delivery_aggregates()),
            couriers_df,
        ),
        tariff,
    )
    shares_df = ledger_df.filter("valid").select(
        *LEDGER_KEY, tariff.share().alias("share")
    )

    def compute_reward(order_column: str, tip_column: str) -> Column:
        return (
            F.zeroifnull(order_column) * F.col("share")
            + F.zeroifnull(tip_column) * tariff.tip_share
        )

    preceding_reward = compute_reward("orders_before", "tips_before")
    running_reward = (preceding_reward + compute_reward("order_sum", "tip_sum")).cast(
        MONEY_TOTAL
    )
    lines_with_share_df = HotKeys.of(lines_df, *LEDGER_KEY).join(lines_df, shares_df)
    return lines_with_share_df.select(
        "delivery_key",
        *LEDGER_KEY,
        (F.zeroifnull("lines_before") + 1).alias("line_no"),
        (running_reward - preceding_reward.cast(MONEY_TOTAL))
        .cast(MONEY_TOTAL)
        .alias("line_reward"),
        running_reward.alias("running_reward"),
    )


def draw_audit_sample(
    facts_df: DataFrame,
    couriers_df: DataFrame,
    sample_size: int = 3,
    seed: str = "audit:",
) -> DataFrame:
    """Sample up to ``sample_size`` deliveries per courier and period, by lowest SHA-256 of ``seed`` plus delivery key.

    An auditor can reproduce the sample without Spark. The weights in each group sum to the group size.
    """
    deliveries_df = filter_payable(facts_df).select("delivery_key", *LEDGER_KEY)
    group_sizes_df = join_couriers(
        deliveries_df.groupBy(*LEDGER_KEY).agg(F.count("*").alias("group_size")),
        couriers_df,
    )
    # Spark pushes the row_number limit below the shuffle, so rows for high-volume couriers are pruned early.
    sample_window = Window.partitionBy(*LEDGER_KEY).orderBy(
        F.sha2(F.concat(F.lit(seed), "delivery_key"), 256)
    )
    sample_df = deliveries_df.withColumn(
        "draw_no", F.row_number().over(sample_window)
    ).filter(F.col("draw_no") <= sample_size)
    weight = F.col("group_size") / F.least("group_size", F.lit(sample_size))
    return sample_df.join(group_sizes_df, list(LEDGER_KEY)).select(
        "delivery_key", *LEDGER_KEY, "draw_no", "group_size", weight.alias("weight")
    )


def _find_corrected_facts(
    staged_deliveries_df: DataFrame, facts_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return facts whose valid payload has a different order amount, tip or rating, with the new values in ``staged``."""
    values_struct_sql = "struct(order_sum, tip_sum, rating)"
    payloads_df = parse_valid_deliveries(staged_deliveries_df).selectExpr(
        "object_id AS delivery_key", f"{values_struct_sql} AS staged"
    )
    return checkpoint(
        join_orders(facts_df.join(payloads_df, "delivery_key"), orders_df)
        .withColumn(
            "staged",
            F.col("staged").withField(
                "order_sum", F.expr("if(has_order, staged.order_sum, NULL)")
            ),
        )
        .filter(f"staged <> {values_struct_sql}")
    )
