"""End-to-end queries that run the jobs of several layers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import moment
from tallyhouse.operators.joins import broadcast_if_small, union_all
from tallyhouse.operators.skew import aggregate_for_skew_join
from tallyhouse.operators.star import prefilter_orders, join_dimensions
from tallyhouse.plans.adoption import adopt
from tallyhouse.plans.corrections import load_late_deliveries
from tallyhouse.plans.detail import load_detail, write_detail
from tallyhouse.plans.history import archive_pages
from tallyhouse.plans.mart import LedgerOptions, refresh_ledger
from tallyhouse.plans.payments import run_payments
from tallyhouse.plans.refresh import load, refresh, run_ledger_job, stage
from tallyhouse.plans.staging import load_staging, write_staging
from tallyhouse.queries.trial import (
    UNENFORCED_FACT_OPTIONS,
    read_candidate_by_business_key,
    restore_warehouse,
    create_trial_warehouse,
)
from tallyhouse.reports.integrity import compute_table_growth
from tallyhouse.runtime import COMPACT_CODEC, checkpoint, materialize_to_parquet
from tallyhouse.tables import (
    API_PAGES,
    DETAIL,
    FACTS,
    FOREIGN_KEYS,
    MART,
    PAYMENTS,
    RAW,
    SCAN_KEY,
    STAGING,
)

RUN_BOUNDARIES = (datetime(2024, 9, 10), datetime(2024, 9, 20))
# Sample runs from three 15-minute schedules, staggered by five minutes.
RUN_TIMES = {
    "stage": (datetime(2024, 9, 16), datetime(2024, 10, 2)),
    "load": (datetime(2024, 9, 15, 23, 50), datetime(2024, 10, 2, 0, 5)),
    "settle": (
        datetime(2024, 9, 15, 23, 40),
        datetime(2024, 9, 16, 0, 10),
        datetime(2024, 10, 2, 0, 10),
    ),
}
PAYMENT_DATES = (datetime(2024, 6, 11), datetime(2024, 7, 11))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline once on the exported warehouse, and return the candidate ledger by courier key."""
    warehouse = restore_warehouse(spark, data_dir)
    refresh(warehouse, API_PAGES.read(spark, data_dir))
    return read_candidate_by_business_key(warehouse)


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the API pages alone, and return its candidate ledger by courier key."""
    warehouse = create_trial_warehouse(spark, data_dir)
    refresh(warehouse, API_PAGES.read(spark, data_dir))
    return read_candidate_by_business_key(warehouse)


def warehouse_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported tables if their keys pass validation, and return the metrics for every checked key."""
    return adopt(create_trial_warehouse(spark, data_dir), data_dir).report


def warehouse_successive_runs(
    spark: SparkSession,
    data_dir: str,
    boundaries: tuple[datetime, ...] = RUN_BOUNDARIES,
) -> DataFrame:
    """Load the scans in several incremental runs, each resuming from stored state, and return every run's new facts.

    A scan is assigned to a run by its start time; ``boundaries`` are the cutoffs between runs.
    """
    warehouse = restore_warehouse(spark, data_dir)
    pages = API_PAGES.read(spark, data_dir)
    run_number_expr = sum(
        (
            (F.min("polled_at") >= moment(boundary)).cast("int")
            for boundary in boundaries
        ),
        F.lit(1),
    )
    scan_runs = broadcast_if_small(
        checkpoint(
            aggregate_for_skew_join(pages, SCAN_KEY, run_number_expr.alias("run"))
        )
    )
    pages_by_run = materialize_to_parquet(
        pages.join(scan_runs, list(SCAN_KEY)),
        partition_by="run",
        compression=COMPACT_CODEC,
    )
    new_facts = []
    for run in range(1, len(boundaries) + 2):
        staging = warehouse.open(STAGING)
        detail = warehouse.open(DETAIL)
        start_version = detail.version
        load_staging(
            pages_by_run.filter(F.col("run") == run).drop("run"), staging, detail
        )
        load_detail(staging, detail)
        new_facts.append(
            detail.read(FACTS, since=start_version).withColumn("run", F.lit(run))
        )
    facts = union_all(new_facts)
    orders, couriers, restaurants = map(warehouse.read, FOREIGN_KEYS)
    enriched_facts = join_dimensions(
        facts, prefilter_orders(facts, orders), couriers, restaurants
    )
    return enriched_facts.select(
        "delivery_key",
        "run",
        "delivery_ts",
        "tip_sum",
        "rating",
        "courier_key",
        "order_sum",
    )


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery, and return the final published size and cursor of each table.

    Each load is aborted once after writing its data but before committing its cursor, and is then
    restarted from stored state.
    """
    warehouse = restore_warehouse(spark, data_dir)
    pages = API_PAGES.read(spark, data_dir)
    before = {layer: warehouse.open(layer) for layer in (STAGING, DETAIL)}
    write_staging(pages, warehouse.open(STAGING), warehouse.open(DETAIL))
    load_staging(pages, warehouse.open(STAGING), warehouse.open(DETAIL))
    write_detail(warehouse.open(STAGING), warehouse.open(DETAIL))
    load_detail(warehouse.open(STAGING), warehouse.open(DETAIL))
    return compute_table_growth(
        before, after={layer: warehouse.open(layer) for layer in before}
    )


def overlapping_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Mapping[str, Sequence[datetime]] = RUN_TIMES,
) -> DataFrame:
    """Run each layer job on its own schedule, and return every ledger run's candidate ledger, numbered by ``tick``.

    Each staging run processes the pages polled since the previous one, and the last processes all remaining pages.
    Jobs do not wait for each other: each reads whatever is published at its scheduled time. With the default times,
    the first ledger covers the exported facts, the second adds the staged backlog, and the third adds the pages.
    """
    warehouse = restore_warehouse(spark, data_dir)
    pending_pages = API_PAGES.read(spark, data_dir)
    ledgers = []
    for time, job in sorted(
        (time, job) for job, times in run_times.items() for time in times
    ):
        if job == "stage":
            in_batch = (F.col("polled_at") < moment(time)) | F.lit(
                time == max(run_times[job])
            )
            archive_pages(pending_pages.filter(in_batch), warehouse.open(RAW))
            pending_pages = pending_pages.filter(~in_batch)
            stage(warehouse)
        elif job == "load":
            load(warehouse)
        else:
            refresh_no = run_ledger_job(warehouse).refresh_no
            ledgers.append(
                read_candidate_by_business_key(warehouse).select(
                    F.lit(refresh_no).alias("tick"), "*"
                )
            )
    return union_all(ledgers)


def payment_runs(
    spark: SparkSession,
    data_dir: str,
    paydays: tuple[datetime, datetime] = PAYMENT_DATES,
) -> DataFrame:
    """Pay the ended periods, load the late deliveries, pay again a month later, and return all payments.

    The second run settles the new month and adjusts earlier months whose payouts changed due to late deliveries.
    """
    staging, detail, mart = map(
        restore_warehouse(spark, data_dir).open, (STAGING, DETAIL, MART)
    )
    refresh_ledger(detail, mart, LedgerOptions(hold_back=True))
    run_payments(mart, paydays[0])
    load_late_deliveries(staging, detail, UNENFORCED_FACT_OPTIONS)
    refresh_ledger(detail, mart, LedgerOptions(hold_back=True))
    run_payments(mart, paydays[1])
    return mart.read(PAYMENTS)
