"""Queries that build the payout ledger and its reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.tariff import Tariff
from tallyhouse.functions.times import moment
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ledger import compute_settlements
from tallyhouse.plans.mart import (
    LedgerOptions,
    export_star,
    publish_ledger,
    refresh_ledger,
    update_ledger,
)
from tallyhouse.plans.restatement import restate
from tallyhouse.queries.trial import (
    SETTLEMENT_TABLES,
    read_exported_tables,
    create_trial_warehouse,
)
from tallyhouse.reports import payouts
from tallyhouse.tables import (
    DELIVERY_STAR,
    DETAIL,
    DETAIL_TABLES,
    DM_COURIERS,
    FACTS,
    LEDGER,
    LEDGER_COLUMNS,
    LEDGER_HOLDBACK,
    LEDGER_KEY,
    MART,
    RUNNING_LEDGER,
    STAGING,
    STG_COURIERS,
    STG_DELIVERIES,
)

EARLIER_REFRESHES = (datetime(2024, 4, 1), datetime(2024, 7, 11))
LAST_UPDATE = datetime(2024, 7, 1)


def courier_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ledger, and return each courier's payout per settlement month, including invalid rows."""
    warehouse = create_trial_warehouse(spark, data_dir, *SETTLEMENT_TABLES)
    return refresh_ledger(
        warehouse.open(DETAIL), warehouse.open(MART)
    ).candidate.select(*LEDGER_COLUMNS, "valid")


def courier_ledger_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with each tier's minimum pay per order enforced at the period level."""
    ledger = compute_settlements(
        *read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES),
        Tariff(period_minimum=True),
    )
    return ledger.select(*LEDGER_COLUMNS, "valid", "minimum_applied")


def ledger_publish_gate(
    spark: SparkSession,
    data_dir: str,
    earlier: tuple[datetime, ...] = EARLIER_REFRESHES,
) -> DataFrame:
    """Refresh the ledger as of each ``earlier`` time and then in full, and return the last version to pass validation."""
    facts, orders, couriers = read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES)
    warehouse = create_trial_warehouse(spark, data_dir)
    warehouse.create([LEDGER])
    for facts_snapshot in (
        *(facts.filter(F.col("delivery_ts") < moment(cutoff)) for cutoff in earlier),
        facts,
    ):
        publish_ledger(
            compute_settlements(facts_snapshot, orders, couriers), warehouse.open(MART)
        )
    return warehouse.read(LEDGER).select(*LEDGER_COLUMNS, "refresh_no")


def ledger_publish_with_holdback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid ledger rows, write the invalid ones to the holdback table, and return both tables."""
    warehouse = create_trial_warehouse(spark, data_dir, *SETTLEMENT_TABLES)
    mart = warehouse.open(MART)
    refresh_ledger(warehouse.open(DETAIL), mart, LedgerOptions(hold_back=True))
    return union_all(
        mart.read(table).select(*LEDGER_COLUMNS, F.lit(name).alias("stored_in"))
        for name, table in (("ledger", LEDGER), ("holdback", LEDGER_HOLDBACK))
    )


def ledger_incremental_update(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_UPDATE
) -> DataFrame:
    """Write the ledger as of ``cutoff``, merge in the later facts, and return each row with its merge action."""
    warehouse = create_trial_warehouse(spark, data_dir, *SETTLEMENT_TABLES)
    detail = warehouse.open(DETAIL)
    mart = warehouse.open(MART)
    facts, orders, couriers = map(detail.read, SETTLEMENT_TABLES)
    is_new = F.col("delivery_ts") >= moment(cutoff)
    mart.replace(
        RUNNING_LEDGER, compute_settlements(facts.filter(~is_new), orders, couriers)
    )
    mart.publish()
    before = mart.read(RUNNING_LEDGER)
    previous_rewards = before.selectExpr(
        *LEDGER_KEY, "courier_reward_sum AS previous_reward_sum", "true AS stored"
    )
    recomputed_keys = update_ledger(facts.filter(is_new), detail, mart).selectExpr(
        *LEDGER_KEY, "true AS repriced"
    )
    action_expr = "CASE WHEN repriced AND stored THEN 'updated' WHEN repriced THEN 'inserted' ELSE 'kept' END AS action"
    return (
        mart.read(RUNNING_LEDGER)
        .join(previous_rewards, list(LEDGER_KEY), "left")
        .join(recomputed_keys, list(LEDGER_KEY), "left")
        .selectExpr(*LEDGER_COLUMNS, "valid", action_expr, "previous_reward_sum")
    )


def apply_source_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged corrections into orders and facts, and return each ledger row with its change type."""
    warehouse = create_trial_warehouse(
        spark, data_dir, STG_DELIVERIES, *SETTLEMENT_TABLES
    )
    values_expr = f"struct({', '.join(name for name in LEDGER_COLUMNS if name not in LEDGER_KEY)}, valid)"
    before = compute_settlements(*map(warehouse.read, SETTLEMENT_TABLES)).selectExpr(
        *LEDGER_KEY, f"{values_expr} AS old"
    )
    after = restate(*map(warehouse.open, (STAGING, DETAIL, MART))).ledger.candidate
    action_expr = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        ELSE if(old = new, 'kept', 'updated') END AS action"""
    return (
        before.join(
            after.selectExpr(*LEDGER_KEY, f"{values_expr} AS new"),
            list(LEDGER_KEY),
            "full",
        )
        .selectExpr(
            *LEDGER_KEY,
            "new.*",
            action_expr,
            "old.courier_reward_sum AS previous_reward_sum",
        )
        .select(*LEDGER_COLUMNS, "valid", "action", "previous_reward_sum")
    )


def ledger_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ledger directly from the staged payloads."""
    ledger = payouts.compute_ledger_from_staging(
        *read_exported_tables(spark, data_dir, STG_DELIVERIES, STG_COURIERS)
    )
    return ledger.select(*LEDGER_COLUMNS, "valid")


def ledger_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rewards that later source corrections would change, with the differences."""
    return payouts.preview_restatement(
        *read_exported_tables(spark, data_dir, STG_DELIVERIES, *SETTLEMENT_TABLES)
    )


def payout_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each period's cost with no minimum pay, a minimum per period and a minimum per order."""
    return payouts.compare_minimum_rules(
        *read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES)
    )


def settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise orders, fees and payouts by period and tier, for the financial close."""
    return payouts.summarize_by_tier(
        compute_settlements(*read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES))
    )


def top_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paid couriers of each period, with their share of its payouts."""
    return payouts.rank_top_earners(
        compute_settlements(*read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES))
    )


def courier_tier_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per courier and period, the number of top ratings needed to reach the next tier and the extra pay."""
    return payouts.compute_next_tier_gap(
        compute_settlements(*read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES))
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the couriers that moved between each pair of tiers from one period to the next."""
    return payouts.count_tier_transitions(
        *read_exported_tables(spark, data_dir, FACTS, DM_COURIERS)
    )


def courier_daily_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's period-to-date earnings at the end of every working day."""
    return payouts.compute_daily_accrual(
        *read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES)
    )


def courier_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each valid reward across its deliveries, in whole cents that sum to the ledger amount."""
    return payouts.build_statement_lines(
        *read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to three deliveries per courier and period, with sampling weights."""
    return payouts.draw_audit_sample(
        *read_exported_tables(spark, data_dir, FACTS, DM_COURIERS)
    )


def delivery_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the facts joined to their three dimensions."""
    warehouse = create_trial_warehouse(spark, data_dir, *DETAIL_TABLES)
    export_star(warehouse.open(DETAIL), warehouse.open(MART))
    return warehouse.read(DELIVERY_STAR)
