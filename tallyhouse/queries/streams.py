"""Queries that replay an exported table through a streaming job, with restarts, and return its output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import MIN_TIMESTAMP, moment, seconds_between
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.star import join_orders
from tallyhouse.queries.trial import (
    UNENFORCED_FACT_OPTIONS,
    read_candidate_by_business_key,
    restore_warehouse,
    create_trial_warehouse,
)
from tallyhouse.sources.warehouse import Layer, Warehouse
from tallyhouse.streaming.ledgers import fact_ledger_stream, source_ledger_stream
from tallyhouse.streaming.loads import fact_stream, refresh_stream, staging_stream
from tallyhouse.streaming.monitors import health_stream, lateness_stream
from tallyhouse.streaming.replay import split_into_ranges, replay
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.tables import (
    API_PAGES,
    ARRIVAL_COLUMNS,
    DETAIL,
    DM_COURIERS,
    DM_ORDERS,
    FACTS,
    LATE_DELIVERIES,
    LEDGER_COLUMNS,
    LEDGER_VALUE_COLUMNS,
    RUNNING_LEDGER,
    SOURCE_HEALTH,
    SOURCE_LEDGER,
    STAGING_TABLES,
    STREAMED_PAGES,
)

TRIGGER_BOUNDARY = datetime(2024, 9, 16)


def stream_warehouse_refresh(
    spark: SparkSession, data_dir: str, between: datetime = TRIGGER_BOUNDARY
) -> DataFrame:
    """Run the full pipeline on a stream of pages in two triggers and return the final candidate ledger.

    Pages are replayed from ``streamed_pages`` in landing order. A scan that spans both triggers is buffered
    in the raw layer until its last page arrives, and later polls that completed first take precedence over it.
    """
    warehouse = restore_warehouse(spark, data_dir)
    pages_df = STREAMED_PAGES.read(spark, data_dir)
    in_first_batch = F.col("landed_at") < moment(between)
    replay(
        refresh_stream(),
        warehouse,
        [
            API_PAGES.conform(pages_df.filter(condition))
            for condition in (in_first_batch, ~in_first_batch)
        ],
    )
    return read_candidate_by_business_key(warehouse)


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into empty staging tables and return the latest document per key."""
    warehouse = create_trial_warehouse(spark, data_dir)
    staging = _replay_stream(
        staging_stream(warehouse), warehouse, data_dir, F.col("poll_id")
    )
    return union_all(
        staging.read(table).select(
            F.lit(name).alias("collection"),
            "object_id",
            "object_value",
            "update_ts",
            *ARRIVAL_COLUMNS,
        )
        for name, table in STAGING_TABLES.items()
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into the fact table and return the appended facts."""
    warehouse = create_trial_warehouse(spark, data_dir, DM_COURIERS, FACTS)
    start_version = warehouse.open(DETAIL).version
    detail = _replay_stream(
        fact_stream(UNENFORCED_FACT_OPTIONS), warehouse, data_dir, F.col("poll_id")
    )
    appended_df = join_orders(
        detail.read(FACTS, since=start_version), detail.read(DM_ORDERS)
    )
    return appended_df.select(
        "delivery_key", "courier_id", "delivery_ts", "order_sum", "tip_sum", "rating"
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages and return the late-arriving deliveries that the high-water mark excludes."""
    poll_time_seconds = seconds_between(moment(MIN_TIMESTAMP), F.col("polled_at"))
    return _replay_stream(
        lateness_stream(),
        create_trial_warehouse(spark, data_dir),
        data_dir,
        poll_time_seconds,
    ).read(LATE_DELIVERIES)


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facts into a running ledger and return it."""
    warehouse = create_trial_warehouse(spark, data_dir, DM_ORDERS, DM_COURIERS)
    layer = _replay_stream(
        fact_ledger_stream(warehouse), warehouse, data_dir, F.col("id")
    )
    return layer.read(RUNNING_LEDGER).select(*LEDGER_COLUMNS, "valid")


def stream_corrected_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages into a ledger that applies every correction and rename, and return it."""
    layer = _replay_stream(
        source_ledger_stream(),
        create_trial_warehouse(spark, data_dir),
        data_dir,
        F.col("poll_id"),
    )
    return (
        layer.read(SOURCE_LEDGER)
        .filter("courier_id IS NOT NULL")
        .select("courier_key", *LEDGER_VALUE_COLUMNS, "valid")
    )


def stream_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages and return hourly counts of responses, failures and documents."""
    return _replay_stream(
        health_stream(),
        create_trial_warehouse(spark, data_dir),
        data_dir,
        F.col("poll_id"),
    ).read(SOURCE_HEALTH)


def _replay_stream(
    job: StreamJob, warehouse: Warehouse, data_dir: str, order: Column
) -> Layer:
    replay(
        job,
        warehouse,
        split_into_ranges(job.source.read(warehouse.spark, data_dir), order),
    )
    return warehouse.open(job.layer)
