"""Queries that load, correct or compact the detail layer."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import PERIOD_COLUMNS, derive_period_columns
from tallyhouse.operators.cursors import get_cursor_positions
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.star import prefilter_orders, join_dimensions, join_orders
from tallyhouse.plans.compaction import compact
from tallyhouse.plans.corrections import (
    load_late_deliveries,
    load_skipped_members,
    repair_facts,
    sync_names,
)
from tallyhouse.plans.detail import load_detail
from tallyhouse.plans.drift import replay_quarantine, validate_deliveries
from tallyhouse.queries.trial import (
    SETTLEMENT_TABLES,
    UNENFORCED_FACT_OPTIONS,
    create_trial_warehouse,
)
from tallyhouse.reports.deliveries import summarize_facts_by_period
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import (
    DDS_CURSORS,
    DETAIL,
    DETAIL_STATE_TABLES,
    DM_COURIERS,
    DM_ORDERS,
    DM_RESTAURANTS,
    FACTS,
    MEMBER_SOURCES,
    STAGING,
    STAGING_TABLES,
    STG_COURIERS,
    STG_CURSORS,
    STG_DELIVERIES,
    Table,
    month_partition_expr,
)


def staging_to_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three dimensions and then the fact table, and return the new facts joined to their dimensions.

    The facts are returned even if a key violation prevented them from being written.
    """
    staging, detail = _open_layers(
        spark, data_dir, *STAGING_TABLES.values(), *DETAIL_STATE_TABLES
    )
    facts = load_detail(staging, detail).loads[FACTS].rows
    orders = prefilter_orders(facts, detail.read(DM_ORDERS))
    return join_dimensions(
        facts, orders, detail.read(DM_COURIERS), detail.read(DM_RESTAURANTS)
    ).select(
        "delivery_key",
        "delivery_ts",
        "tip_sum",
        "rating",
        "address",
        "order_ts",
        "order_sum",
        "courier_id",
        "courier_name",
        "restaurant_id",
        "restaurant_name",
    )


def load_dim_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the couriers past the id cursor, and return the full dimension with the new rows flagged."""
    return _load_members(spark, data_dir, DM_COURIERS)


def load_dim_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the restaurants past the id cursor, and return the full dimension with the new rows flagged."""
    return _load_members(spark, data_dir, DM_RESTAURANTS)


def load_dim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new orders past the timestamp cursor, and return them."""
    staging, detail = _open_layers(
        spark, data_dir, STG_DELIVERIES, DM_ORDERS, DDS_CURSORS
    )
    start_version = detail.version
    load_detail(staging, detail, [DM_ORDERS])
    return detail.read(DM_ORDERS, since=start_version).selectExpr(
        "order_key", "id", "order_ts", "sum AS order_sum"
    )


def load_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new couriers, orders and facts, and return the full fact table with the new rows flagged."""
    staging, detail = _open_layers(
        spark, data_dir, STG_DELIVERIES, STG_COURIERS, DDS_CURSORS, *SETTLEMENT_TABLES
    )
    return _load_and_flag_new(
        staging, detail, DM_COURIERS, DM_ORDERS, FACTS
    ).selectExpr(
        "delivery_key",
        "id",
        "order_id",
        "order_id IS NOT NULL AS has_order",
        "courier_id",
        "delivery_ts",
        "tip_sum",
        "rating",
        "address",
        "restaurant_id",
        "is_new",
    )


def load_late_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving deliveries that the timestamp cursor skipped, and return them with their settlement period."""
    staging, detail = _open_layers(
        spark, data_dir, STG_DELIVERIES, DDS_CURSORS, *SETTLEMENT_TABLES
    )
    facts = load_late_deliveries(staging, detail, UNENFORCED_FACT_OPTIONS)
    return (
        join_orders(facts, prefilter_orders(facts, detail.read(DM_ORDERS)))
        .withColumns(derive_period_columns())
        .select(
            "delivery_key",
            "delivery_ts",
            *PERIOD_COLUMNS,
            "courier_id",
            "order_added",
            "order_sum",
            "tip_sum",
            "rating",
        )
    )


def load_late_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the couriers and restaurants that the id cursors have skipped, and return them."""
    return load_skipped_members(
        *_open_layers(
            spark, data_dir, *MEMBER_SOURCES, *MEMBER_SOURCES.values(), DDS_CURSORS
        )
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries with schema drift, replay those that known rewrites can fix, and return each outcome."""
    staging, detail = _open_layers(spark, data_dir, STG_DELIVERIES, *SETTLEMENT_TABLES)
    validate_deliveries(staging, detail)
    return replay_quarantine(staging, detail, options=UNENFORCED_FACT_OPTIONS).select(
        "object_id",
        "outcome",
        "drifted_fields",
        "bad_fields",
        "fact_id",
        "courier_id",
        "order_ts",
        "delivery_ts",
        "order_sum",
        "tip_sum",
        "rating",
    )


def repair_unresolved_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the null order and courier ids that can now be resolved, and return the repaired facts."""
    repairs = repair_facts(
        *_open_layers(spark, data_dir, STG_DELIVERIES, *SETTLEMENT_TABLES)
    )
    return repairs.selectExpr(
        "id AS fact_id", "delivery_key", "order_id", "courier_id", "repaired"
    )


def sync_dimension_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staged name changes to the courier and restaurant dimensions, and return them."""
    return sync_names(
        *_open_layers(spark, data_dir, *MEMBER_SOURCES, *MEMBER_SOURCES.values())
    )


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts in monthly batches, compact them by settlement period, and summarise the result."""
    detail = create_trial_warehouse(spark, data_dir).open(DETAIL)
    batches = replace(
        FACTS, name="monthly_batches", partition=month_partition_expr("delivery_ts")
    )
    detail.append(batches, FACTS.read(spark, data_dir))
    detail.create(FACTS, *map(detail.location, detail.folders(batches)))
    detail.publish()
    compact(detail, FACTS)
    return summarize_facts_by_period(detail.read(FACTS))


def cursor_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor position of every load in the staging and detail cursor logs."""
    return union_all(
        get_cursor_positions(cursor_table.read(spark, data_dir))
        .filter("workflow_key IS NOT NULL")
        .select(
            F.lit(cursor_table.layer).alias("layer"),
            "workflow_key",
            "entries",
            "cursor_ts",
            "cursor_id",
        )
        for cursor_table in (STG_CURSORS, DDS_CURSORS)
    )


def cursor_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detail loads, and return each load's logged cursor and new row count."""
    staging, detail = _open_layers(
        spark, data_dir, *STAGING_TABLES.values(), *DETAIL_STATE_TABLES
    )
    start_version = detail.version
    run = load_detail(staging, detail, options=UNENFORCED_FACT_OPTIONS)
    advanced_keys = [
        key
        for key, value in run.next_cursors.items()
        if value > run.cursors.values[key]
    ]
    row_counts = union_all(
        load.rows.selectExpr(f"'{table.name}' AS workflow_key", "count(*) AS new_rows")
        for table, load in run.loads.items()
    )
    logged_cursors = detail.read(DDS_CURSORS, since=start_version).drop("id")
    return logged_cursors.join(row_counts, "workflow_key").withColumn(
        "moved", F.col("workflow_key").isin(advanced_keys)
    )


def _open_layers(
    spark: SparkSession, data_dir: str, *tables: Table
) -> tuple[Layer, Layer]:
    warehouse = create_trial_warehouse(spark, data_dir, *tables)
    return warehouse.open(STAGING), warehouse.open(DETAIL)


def _load_members(spark: SparkSession, data_dir: str, dimension: Table) -> DataFrame:
    return _load_and_flag_new(
        *_open_layers(
            spark, data_dir, MEMBER_SOURCES[dimension], dimension, DDS_CURSORS
        ),
        dimension,
    )


def _load_and_flag_new(staging: Layer, detail: Layer, *tables: Table) -> DataFrame:
    """Load the tables, and return the last one with ``is_new`` set on the appended rows."""
    start_version = detail.version
    existing_rows = detail.read(tables[-1])
    load_detail(staging, detail, tables, UNENFORCED_FACT_OPTIONS)
    new_rows = detail.read(tables[-1], since=start_version)
    return existing_rows.withColumn("is_new", F.lit(False)).unionByName(
        new_rows.withColumn("is_new", F.lit(True))
    )
