"""Queries that load the staging layer or read its payloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import moment
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.payloads import (
    parse_deliveries,
    parse_dimension_members,
    parse_valid_deliveries,
)
from tallyhouse.operators.upsert import assign_ids, greatest_id
from tallyhouse.plans.drift import validate_deliveries
from tallyhouse.plans.ingest import FullLoad, ingest
from tallyhouse.plans.retention import archive_deliveries
from tallyhouse.plans.staging import StagingRun, backfill_deliveries, load_staging
from tallyhouse.queries.source import BACKFILL_RANGE
from tallyhouse.queries.trial import (
    read_exported_tables,
    restore_warehouse,
    create_trial_warehouse,
)
from tallyhouse.reports.source import profile_payload_fields
from tallyhouse.sources.pages import COLLECTIONS, get_deliveries_between
from tallyhouse.tables import (
    API_PAGES,
    ARRIVAL_COLUMNS,
    ARRIVAL_ORDER,
    DETAIL,
    PAYLOAD_QUARANTINE,
    STAGING,
    STAGING_TABLES,
    STG_CURSORS,
    STG_DELIVERIES,
)

ARCHIVE_CUTOFF = datetime(2024, 7, 1)
FULL_LOADS = (
    FullLoad("deliveries", "order_id"),
    FullLoad("deliveries", "courier_id"),
    FullLoad("couriers", "id"),
    FullLoad("restaurants", "name"),
)


def api_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three collections into staging and return every staged row with its upsert action."""
    run = _stage(spark, data_dir, *COLLECTIONS)
    staged_df = union_all(
        _read_staged_with_actions(run, collection) for collection in COLLECTIONS
    )
    return staged_df.select(
        "collection",
        "object_id",
        "id",
        "action",
        "object_value",
        "update_ts",
        *ARRIVAL_COLUMNS,
    )


def ingest_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the courier listings and return every staged courier with its current name."""
    return _ingest_members(spark, data_dir, "couriers")


def ingest_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the restaurant listings and return every staged restaurant with its current name."""
    return _ingest_members(spark, data_dir, "restaurants")


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert deliveries from the saved cursor and return those rows with the next cursor."""
    run = _stage(spark, data_dir, "deliveries")
    return parse_deliveries(run.changes["deliveries"]).select(
        "object_id",
        "id",
        "action",
        "update_ts",
        "courier_key",
        "tip_sum",
        "documents_merged",
        moment(run.next_cursor).alias("next_cursor"),
    )


def ingest_any_collection(
    spark: SparkSession, data_dir: str, loads: Sequence[FullLoad] = FULL_LOADS
) -> DataFrame:
    """Stage collections by the given key fields and return the latest document per key for each load."""
    staging = create_trial_warehouse(spark, data_dir).open(STAGING)
    return union_all(
        staging.read(load.table)
        .join(changes_df.select("id", "documents_merged"), "id")
        .withColumns(
            {"collection": F.lit(load.collection), "key_field": F.lit(load.key_field)}
        )
        .select(
            "collection",
            "key_field",
            "object_id",
            "object_value",
            *ARRIVAL_COLUMNS,
            "documents_merged",
        )
        for load, changes_df in ingest(
            API_PAGES.read(spark, data_dir), staging, loads
        ).items()
    )


def backfill_time_range(
    spark: SparkSession,
    data_dir: str,
    bounds: tuple[datetime | None, datetime | None] = BACKFILL_RANGE,
) -> DataFrame:
    """Backfill the deliveries in an order-time range, ignoring the cursor, and return the upserted rows."""
    warehouse = create_trial_warehouse(spark, data_dir, STG_DELIVERIES)
    changes_df = backfill_deliveries(
        API_PAGES.read(spark, data_dir), warehouse.open(STAGING), *bounds
    )
    return changes_df.select(
        "object_id", "action", "update_ts", "previous_update_ts", *ARRIVAL_COLUMNS
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a surrogate key per confirmed order key: its staged id, or the next unused id in arrival order."""
    pages_df, staged_df = read_exported_tables(
        spark, data_dir, API_PAGES, STG_DELIVERIES
    )
    keys_df = (
        get_deliveries_between(pages_df)
        .groupBy("object_id")
        .agg(F.expr(f"min({ARRIVAL_ORDER}) AS first_arrival"))
    )
    keys_with_ids_df = keys_df.join(
        staged_df.selectExpr("object_id", "id AS stored_id"), "object_id", "left"
    )
    return assign_ids(keys_with_ids_df, greatest_id(staged_df.select("id"))).select(
        "object_id", "id", "is_new"
    )


def typed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged deliveries parsed into typed columns."""
    return parse_valid_deliveries(STG_DELIVERIES.read(spark, data_dir))


def schema_drift_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged deliveries and return the quarantined rows."""
    warehouse = create_trial_warehouse(spark, data_dir, STG_DELIVERIES)
    validate_deliveries(warehouse.open(STAGING), warehouse.open(DETAIL))
    return warehouse.read(PAYLOAD_QUARANTINE).select(
        "object_id", "id", "reason", "bad_fields", "object_value"
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of staged deliveries, with their frequency and first occurrence."""
    return profile_payload_fields(STG_DELIVERIES.read(spark, data_dir))


def archive_loaded_deliveries(
    spark: SparkSession, data_dir: str, before: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Move loaded, unchanged deliveries older than ``before`` out of staging and return the archived rows."""
    warehouse = restore_warehouse(spark, data_dir)
    archived_df = archive_deliveries(
        warehouse.open(STAGING), warehouse.open(DETAIL), before
    )
    return archived_df.select("id", "object_id", "object_value", "update_ts")


def _stage(spark: SparkSession, data_dir: str, *collections: str) -> StagingRun:
    tables = [STAGING_TABLES[name] for name in collections]
    if STG_DELIVERIES in tables:
        tables.append(STG_CURSORS)
    warehouse = create_trial_warehouse(spark, data_dir, *tables)
    return load_staging(
        API_PAGES.read(spark, data_dir),
        warehouse.open(STAGING),
        warehouse.open(DETAIL),
        collections,
    )


def _read_staged_with_actions(run: StagingRun, collection: str) -> DataFrame:
    """Read a published staging table, adding its ``collection`` and the run's upsert ``action`` to each row."""
    write_action = F.when(F.col("id") > run.last_ids[collection], "inserted").otherwise(
        "updated"
    )
    action = F.when(F.col("revision") == run.staging.version, write_action).otherwise(
        "kept"
    )
    return run.staging.read(STAGING_TABLES[collection]).withColumns(
        {"collection": F.lit(collection), "action": action}
    )


def _ingest_members(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    run = _stage(spark, data_dir, collection)
    members_df = parse_dimension_members(_read_staged_with_actions(run, collection))
    with_counts_df = members_df.join(
        run.changes[collection].select("id", "documents_merged"), "id", "left"
    )
    return with_counts_df.select(
        "object_id", "id", "action", "name", "documents_merged"
    ).fillna({"documents_merged": 0})
