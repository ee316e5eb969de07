"""Queries on the raw pages ingested from the source API."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cursors import CursorStore
from tallyhouse.plans.history import (
    archive_pages,
    rebuild_name_history,
    get_source_snapshots,
)
from tallyhouse.queries.trial import read_exported_tables, create_trial_warehouse
from tallyhouse.reports.source import (
    compute_arrival_lag,
    build_change_feed,
    find_missed_deliveries,
    audit_scans,
    find_deleted_keys,
)
from tallyhouse.sources.pages import (
    get_confirmed_documents,
    get_deliveries_between,
    rejected,
)
from tallyhouse.tables import (
    API_PAGES,
    ARRIVAL_COLUMNS,
    COURIER_NAMES,
    DETAIL,
    DOCUMENT_QUARANTINE,
    FACTS,
    RAW,
    STAGING,
    STAGING_TABLES,
    STG_CURSORS,
    STG_DELIVERIES,
)

SNAPSHOT_TIMES = (datetime(2024, 9, 8), datetime(2024, 9, 22))
BACKFILL_RANGE = (datetime(2024, 8, 10), datetime(2024, 9, 5))


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document of every complete scan, with its ingestion metadata and key."""
    docs = get_confirmed_documents(API_PAGES.read(spark, data_dir))
    return docs.select(
        "collection", *ARRIVAL_COLUMNS, "polled_at", "object_id", "document"
    )


def time_range_scan(
    spark: SparkSession,
    data_dir: str,
    bounds: tuple[datetime | None, datetime | None] = BACKFILL_RANGE,
) -> DataFrame:
    """Return every confirmed version of the deliveries ordered within ``bounds``."""
    docs = get_deliveries_between(API_PAGES.read(spark, data_dir), *bounds)
    return docs.selectExpr(
        *ARRIVAL_COLUMNS, "object_id", "update_ts AS order_ts", "document"
    )


def source_outage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scan completed and, if not, where and why it failed."""
    return audit_scans(API_PAGES.read(spark, data_dir))


def rejected_source_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the confirmed documents that cannot be staged, and return them with their rejection reasons."""
    staging = create_trial_warehouse(spark, data_dir).open(STAGING)
    staging.append_unseen(
        DOCUMENT_QUARANTINE,
        rejected(get_confirmed_documents(API_PAGES.read(spark, data_dir))),
    )
    staging.publish()
    return staging.read(DOCUMENT_QUARANTINE)


def raw_history_snapshot(
    spark: SparkSession, data_dir: str, moments: tuple[datetime, ...] = SNAPSHOT_TIMES
) -> DataFrame:
    """Archive all pages, and rebuild point-in-time snapshots of the source from the archive, as of ``moments``."""
    warehouse = create_trial_warehouse(spark, data_dir)
    archive_pages(API_PAGES.read(spark, data_dir), warehouse.open(RAW))
    return get_source_snapshots(warehouse.read(API_PAGES), moments)


def courier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the effective-dated history of each courier's name."""
    warehouse = create_trial_warehouse(spark, data_dir)
    rebuild_name_history(API_PAGES.read(spark, data_dir), warehouse.open(DETAIL))
    return warehouse.read(COURIER_NAMES)


def delivery_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source change to an order's amount, tip or rating, with the before and after values."""
    return build_change_feed(API_PAGES.read(spark, data_dir))


def source_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the deliveries that took over 15 minutes, an hour or a day to appear in the source."""
    return compute_arrival_lag(API_PAGES.read(spark, data_dir))


def vanished_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged couriers and restaurants that are no longer present in the source."""
    staged = {
        name: STAGING_TABLES[name].read(spark, data_dir)
        for name in ("couriers", "restaurants")
    }
    return find_deleted_keys(API_PAGES.read(spark, data_dir), staged)


def missed_source_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders seen in the source that the regular loads will never pick up, with the reason."""
    cursors = CursorStore.read(STG_CURSORS.read(spark, data_dir))
    return find_missed_deliveries(
        *read_exported_tables(spark, data_dir, API_PAGES, STG_DELIVERIES, FACTS),
        cursors,
    )
