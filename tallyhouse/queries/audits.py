"""Data quality and reconciliation queries on the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cursors import CursorStore
from tallyhouse.operators.ledger import find_ledger_violations, compute_settlements
from tallyhouse.queries.trial import (
    SETTLEMENT_TABLES,
    read_exported_tables,
    create_trial_warehouse,
)
from tallyhouse.reports import integrity
from tallyhouse.tables import (
    DDS_CURSORS,
    DETAIL,
    DETAIL_STATE_TABLES,
    DM_ORDERS,
    FACTS,
    FOREIGN_KEYS,
    STAGING,
    STAGING_TABLES,
    STG_DELIVERIES,
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows past a cursor whose id or business key already exists in the detail layer."""
    warehouse = create_trial_warehouse(
        spark, data_dir, *STAGING_TABLES.values(), *DETAIL_STATE_TABLES
    )
    return integrity.find_key_collisions(
        warehouse.open(STAGING), warehouse.open(DETAIL)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned facts, which reference a nonexistent order, courier or restaurant."""
    dimensions = {table: table.read(spark, data_dir) for table in FOREIGN_KEYS}
    return integrity.find_orphaned_facts(FACTS.read(spark, data_dir), dimensions)


def check_ledger_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every not-null and range constraint violation in the candidate ledger."""
    return find_ledger_violations(
        compute_settlements(*read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES))
    )


def unresolved_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose order or courier lookup failed, with the affected amounts."""
    return integrity.find_failed_lookups(
        *read_exported_tables(spark, data_dir, FACTS, DM_ORDERS)
    )


def staging_detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every staged delivery as loaded, changed since loading, pending, late, undelivered or invalid."""
    cursors = CursorStore.read(DDS_CURSORS.read(spark, data_dir))
    return integrity.reconcile(
        *read_exported_tables(spark, data_dir, STG_DELIVERIES, FACTS, DM_ORDERS),
        cursors,
    ).drop("courier_id")


def ledger_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-period control totals of the facts paid in full, paid tips only or excluded from the ledger."""
    return integrity.compute_control_totals(
        *read_exported_tables(spark, data_dir, *SETTLEMENT_TABLES)
    )


def duplicate_order_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate orders (same courier, address and amount within a minute), which may be paid twice."""
    return integrity.find_duplicate_orders(
        *read_exported_tables(spark, data_dir, FACTS, DM_ORDERS)
    )
