"""Operational metrics on the delivery star schema: durations, shifts, reach and order sizes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.casts import MONEY_TOTAL
from tallyhouse.functions.times import (
    MIN_TIMESTAMP,
    PERIOD_COLUMNS,
    micros_between,
    moment,
    derive_period_columns,
    format_period,
    seconds_between,
)
from tallyhouse.operators.ledger import filter_payable
from tallyhouse.operators.star import join_orders
from tallyhouse.runtime import checkpoint
from tallyhouse.tables import LEDGER_KEY

ORDER_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_duration_percentiles(
    facts_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return the exact median, 90th percentile and maximum delivery duration per courier and period.

    Durations are pre-aggregated into one-second buckets. The window then runs over that histogram,
    whose size does not grow with a courier's delivery count.
    """
    histogram_df = (
        filter_payable(join_orders(facts_df, orders_df))
        .filter("delivery_ts >= order_ts")
        .groupBy(
            *LEDGER_KEY,
            seconds_between(F.col("order_ts"), F.col("delivery_ts")).alias("seconds"),
        )
        .count()
    )
    period_window = Window.partitionBy(*LEDGER_KEY)
    cumulative_df = histogram_df.withColumns(
        {
            "last_place": F.sum("count").over(period_window.orderBy("seconds")),
            "deliveries": F.sum("count").over(period_window),
        }
    )
    return cumulative_df.groupBy(*LEDGER_KEY, "deliveries").agg(
        F.expr(
            "min(seconds) FILTER (WHERE 2 * last_place >= deliveries) AS median_seconds"
        ),
        F.expr(
            "min(seconds) FILTER (WHERE 10 * last_place >= 9 * deliveries) AS p90_seconds"
        ),
        F.max("seconds").alias("max_seconds"),
    )


def sessionize_shifts(
    facts_df: DataFrame, orders_df: DataFrame, max_gap_seconds: int = 7200
) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, splitting on gaps longer than ``max_gap_seconds``.

    Such a gap cannot fall within a time slot of that length, so deliveries are pre-aggregated by slot.
    By default, the window then processes at most 12 rows per courier and day.
    """
    slot = F.floor(
        seconds_between(moment(MIN_TIMESTAMP), F.col("delivery_ts")) / max_gap_seconds
    )
    slot_totals_df = (
        filter_payable(join_orders(facts_df, orders_df))
        .groupBy("courier_id", slot.alias("slot"))
        .agg(
            F.min("delivery_ts").alias("first_ts"),
            F.max("delivery_ts").alias("last_ts"),
            F.count("*").alias("deliveries"),
            F.sum("order_sum").alias("order_total"),
            F.sum("tip_sum").alias("tip_total"),
        )
    )
    courier_window = Window.partitionBy("courier_id").orderBy("slot")
    gap_micros = micros_between(
        F.lag("last_ts").over(courier_window), F.col("first_ts")
    )
    return (
        slot_totals_df.withColumn(
            "after_break", gap_micros > max_gap_seconds * 1_000_000
        )
        .withColumn("shift_no", F.count_if("after_break").over(courier_window))
        .groupBy("courier_id", "shift_no")
        .agg(
            F.min("first_ts").alias("shift_start"),
            F.max("last_ts").alias("shift_end"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("order_total").cast(MONEY_TOTAL).alias("order_total"),
            F.sum("tip_total").cast(MONEY_TOTAL).alias("tip_total"),
        )
        .drop("shift_no")
    )


def estimate_period_reach(facts_df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct couriers and addresses per period and overall, typically to within 1%.

    The facts are read once; the overall row merges the per-period HyperLogLog sketches.
    """
    # Hash the addresses because the sketch would otherwise ignore empty strings.
    sketches_df = (
        facts_df.filter("delivery_ts IS NOT NULL")
        .withColumns(derive_period_columns())
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg("courier_id", lg_config_k).alias("couriers"),
            F.hll_sketch_agg(
                F.expr("nvl2(address, xxhash64(address), NULL)"), lg_config_k
            ).alias("addresses"),
        )
    )
    overall_df = sketches_df.select(
        F.lit("all").alias("settlement_period"),
        F.zeroifnull(F.sum("deliveries")).alias("deliveries"),
        F.hll_union_agg("couriers").alias("couriers"),
        F.hll_union_agg("addresses").alias("addresses"),
    )
    per_period_df = sketches_df.withColumn("settlement_period", format_period()).drop(
        *PERIOD_COLUMNS
    )
    estimates = {
        name: F.hll_sketch_estimate(name) for name in ("couriers", "addresses")
    }
    return overall_df.unionByName(per_period_df).withColumns(estimates)


def estimate_order_quantiles(
    facts_df: DataFrame, orders_df: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of delivered order amounts per period, with a rank error of 1 / ``accuracy``."""
    estimates = F.percentile_approx(
        "order_sum", list(ORDER_QUANTILES.values()), accuracy
    )
    return (
        join_orders(facts_df, orders_df)
        .filter("delivery_ts IS NOT NULL AND order_sum IS NOT NULL")
        .withColumns(derive_period_columns())
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.count("*").alias("amounts"), estimates.alias("estimates"))
        .select(
            *PERIOD_COLUMNS,
            "amounts",
            *(
                F.col("estimates")[i].alias(name)
                for i, name in enumerate(ORDER_QUANTILES)
            ),
        )
    )


def find_frequent_addresses(
    facts_df: DataFrame, min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Return exact counts for addresses with at least ``min_share`` of the deliveries that have an address.

    The first pass counts rows in 65,536 hash buckets. An address can reach the threshold only if its bucket
    does, so the second pass counts addresses in those few buckets and avoids shuffling the long tail.
    """
    addresses_df = facts_df.filter("address IS NOT NULL").selectExpr(
        "address", "shiftright(xxhash64(address), 48) AS bucket"
    )
    bucket_counts_df = checkpoint(
        addresses_df.groupBy("bucket").agg(F.count("*").alias("deliveries"))
    )
    is_frequent = (
        F.col("deliveries")
        >= bucket_counts_df.agg(F.sum("deliveries")).scalar() * min_share
    )
    candidates_df = addresses_df.join(
        F.broadcast(bucket_counts_df.filter(is_frequent)), "bucket", "left_semi"
    )
    return (
        candidates_df.groupBy("address")
        .agg(F.count("*").alias("deliveries"))
        .filter(is_frequent)
    )


def summarize_facts_by_period(facts_df: DataFrame) -> DataFrame:
    """Return the row count, distinct key count, tip total and delivery time range for each period."""
    return (
        facts_df.withColumns(derive_period_columns())
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("delivery_key").alias("distinct_keys"),
            F.sum("tip_sum").alias("tip_total"),
            F.min("delivery_ts").alias("first_ts"),
            F.max("delivery_ts").alias("last_ts"),
        )
        .select(format_period().alias("settlement_period"), "*")
        .drop(*PERIOD_COLUMNS)
    )
