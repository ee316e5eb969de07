"""Trial warehouses: scratch warehouses initialized from exported tables without copying the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.detail import FactOptions
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import (
    DETAIL_STATE_TABLES,
    DM_COURIERS,
    DM_ORDERS,
    FACTS,
    LEDGER_CANDIDATE,
    LEDGER_VALUE_COLUMNS,
    STAGING_STATE_TABLES,
    Table,
)

SETTLEMENT_TABLES = (FACTS, DM_ORDERS, DM_COURIERS)
# For trial runs that omit the restaurant dimension and so cannot enforce foreign keys to it.
UNENFORCED_FACT_OPTIONS = FactOptions(enforced=())


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse initialized with the given tables from the exports in ``data_dir``."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create(tables, data_dir)
    return warehouse


def restore_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse from the exported staging and detail layers, including their cursors."""
    return create_trial_warehouse(
        spark, data_dir, *STAGING_STATE_TABLES, *DETAIL_STATE_TABLES
    )


def read_candidate_by_business_key(warehouse: Warehouse) -> DataFrame:
    """Return the latest candidate ledger with business keys in place of the trial run's surrogate keys."""
    courier_keys_df = warehouse.read(DM_COURIERS).selectExpr(
        "id AS courier_id", "object_id AS courier_key"
    )
    return (
        warehouse.read(LEDGER_CANDIDATE)
        .join(courier_keys_df, "courier_id")
        .select("courier_key", *LEDGER_VALUE_COLUMNS, "valid")
    )


def read_exported_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read the given tables from ``data_dir``."""
    return [table.read(spark, data_dir) for table in tables]
