"""Tests for streaming jobs under crashes, replays and out-of-order pages."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.refresh import load, stage
from tallyhouse.queries.trial import UNENFORCED_FACT_OPTIONS, create_trial_warehouse
from tallyhouse.streaming.ledgers import fact_ledger_stream, source_ledger_stream
from tallyhouse.streaming.loads import fact_stream, refresh_stream, staging_stream
from tallyhouse.streaming.monitors import health_stream, lateness_stream
from tallyhouse.streaming.replay import split_into_ranges, replay
from tallyhouse.tables import (
    API_PAGES,
    ARRIVAL_COLUMNS,
    DETAIL,
    DM_COURIERS,
    DM_ORDERS,
    DOCUMENT_QUARANTINE,
    FACT_QUARANTINE,
    FACTS,
    LATE_DELIVERIES,
    LEDGER_COLUMNS,
    RUNNING_LEDGER,
    SOURCE_HEALTH,
    SOURCE_LEDGER,
    STAGING_TABLES,
    STG_DELIVERIES,
    TIMELY_DELIVERIES,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.duck import run_reference_query
from tests.support.rows import (
    COURIERS,
    make_delivery,
    make_first_poll,
    make_pages_df,
    scan,
)


def crash(*_):
    raise RuntimeError("crashed")


def replay_with_crashes(job, warehouse, batches):
    """Replay the batches, crashing the first before it is published and the second after, then process the rest."""

    def apply_and_crash(batch_df, layer):
        job.apply(batch_df, layer)
        crash()

    for batch_df, failing_job in zip(
        batches,
        (replace(job, apply=apply_and_crash), replace(job, follow_up=crash)),
        strict=False,
    ):
        with pytest.raises(StreamingQueryException, match="crashed"):
            replay(failing_job, warehouse, [batch_df])
    replay(job, warehouse, batches[2:])


@pytest.fixture
def jumbled_pages(spark, unruly_dir):
    """Return the pages as three overlapping, out-of-order batches, with the latest polls first."""
    pages_df = API_PAGES.read(spark, unruly_dir)
    return [
        pages_df.filter("poll_id >= 20"),
        pages_df.filter("poll_id < 12"),
        pages_df.filter("poll_id BETWEEN 8 AND 30"),
    ]


def test_health_stream_counts_pages_exactly_once_despite_crashes_and_duplicates(
    warehouse, unruly_dir, jumbled_pages
):
    replay_with_crashes(health_stream(), warehouse, jumbled_pages)
    assert_same_rows(
        warehouse.read(SOURCE_HEALTH),
        run_reference_query("stream_source_health", unruly_dir),
    )


def test_ledger_stream_applies_batches_exactly_once_despite_crashes(spark, unruly_dir):
    facts_df = FACTS.read(spark, unruly_dir)
    warehouse = create_trial_warehouse(spark, unruly_dir, DM_ORDERS, DM_COURIERS)
    job = fact_ledger_stream(warehouse)
    replay_with_crashes(job, warehouse, split_into_ranges(facts_df, F.hash("id")))
    ledger_df = (
        warehouse.open(job.layer).read(RUNNING_LEDGER).select(*LEDGER_COLUMNS, "valid")
    )
    assert_same_rows(ledger_df, run_reference_query("courier_ledger", unruly_dir))


def test_running_ledger_includes_orders_loaded_after_stream_start(spark, warehouse):
    job = fact_ledger_stream(warehouse)
    for batch_id, poll in enumerate(
        (
            make_first_poll(make_delivery("o1", 15)),
            scan(2, "deliveries", [make_delivery("o2", 16)]),
        )
    ):
        start_version = warehouse.open(DETAIL).version
        stage(warehouse, make_pages_df(spark, poll))
        job.process(
            warehouse, load(warehouse).detail.read(FACTS, since=start_version), batch_id
        )
    assert collect_tuples(
        warehouse.open(job.layer).read(RUNNING_LEDGER),
        "orders_count",
        "courier_reward_sum",
    ) == [(2, 390)]


def test_staging_out_of_order_scans_matches_single_batch_load(
    spark, warehouse, empty_dir
):
    delayed_scans = [
        scan(1, "couriers", [{"_id": "c1", "name": "Old"}]),
        scan(
            1,
            "deliveries",
            [make_delivery("o1", 15, tip_sum=1), make_delivery("only in 1", 10)],
        ),
    ]
    late_scan = scan(2, "deliveries", [make_delivery("only in 2", 11)])
    latest_poll = scan(3, "couriers", [{"_id": "c1", "name": "New"}]) + scan(
        3, "deliveries", [make_delivery("o1", 15, tip_sum=2)]
    )
    batches = [
        make_pages_df(spark, latest_poll, *(pages[:1] for pages in delayed_scans)),
        make_pages_df(spark, late_scan, *(pages[1:] for pages in delayed_scans)),
    ]
    replay(refresh_stream(), warehouse, batches)
    expected_staging = stage(
        create_trial_warehouse(spark, empty_dir), union_all(batches)
    ).staging
    for table in STAGING_TABLES.values():
        columns = ("object_id", "object_value", *ARRIVAL_COLUMNS)
        assert collect_tuples(warehouse.read(table), *columns) == collect_tuples(
            expected_staging.read(table), *columns
        )
    staged_rows = collect_tuples(warehouse.read(STG_DELIVERIES), "object_id", "poll_id")
    assert staged_rows == [("o1", 3), ("only in 1", 1), ("only in 2", 2)]


def test_staging_result_is_independent_of_page_order(
    warehouse, unruly_dir, jumbled_pages
):
    replay(staging_stream(warehouse), warehouse, jumbled_pages)
    staged_df = union_all(
        warehouse.read(table).selectExpr(
            f"'{name}' AS collection",
            "object_id",
            "object_value",
            "update_ts",
            *ARRIVAL_COLUMNS,
        )
        for name, table in STAGING_TABLES.items()
    )
    assert_same_rows(
        staged_df, run_reference_query("stream_staging_upsert", unruly_dir)
    )
    quarantined_rows = collect_tuples(warehouse.read(DOCUMENT_QUARANTINE))
    assert len(quarantined_rows) == len(set(quarantined_rows)) > 0


def test_correction_retracts_old_values_and_deletes_empty_ledger_rows(spark, warehouse):
    def process_and_read_ledger(batch_id, *scans):
        source_ledger_stream().process(
            warehouse, make_pages_df(spark, *scans), batch_id
        )
        ledger_df = warehouse.read(SOURCE_LEDGER)
        return collect_tuples(
            ledger_df,
            "courier_id",
            "courier_name",
            "settlement_month",
            "courier_reward_sum",
        )

    assert process_and_read_ledger(
        0, scan(1, "deliveries", [make_delivery("o1", 5)])
    ) == [(None, None, 8, 195)]
    assert process_and_read_ledger(1, scan(2, "couriers", COURIERS)) == [
        (1, "Anna", 8, 195)
    ]
    corrected_delivery = make_delivery("o1", 15, courier_id="c2", tip_sum=0)
    assert process_and_read_ledger(2, scan(3, "deliveries", [corrected_delivery])) == [
        (2, "O'Brien", 9, 100)
    ]
    assert (
        process_and_read_ledger(
            3, scan(4, "deliveries", [corrected_delivery | {"sum": "n/a"}])
        )
        == []
    )


def test_fact_stream_keeps_first_valid_version_and_quarantines_invalid_records(
    spark, warehouse
):
    job = fact_stream(UNENFORCED_FACT_OPTIONS)
    first_scan = scan(
        1,
        "deliveries",
        [make_delivery("o1", sum="n/a"), make_delivery("o1", tip_sum=1), {}],
    )
    second_scan = scan(
        2, "deliveries", [make_delivery("o1", tip_sum=2), make_delivery("late", 1)]
    )
    for batch_id, pages in (
        (0, first_scan),
        (0, first_scan),
        (1, first_scan + second_scan),
    ):
        job.process(warehouse, make_pages_df(spark, pages), batch_id)
    assert collect_tuples(warehouse.read(FACTS), "id", "delivery_key", "tip_sum") == [
        (1, "o1", 1),
        (2, "late", 100),
    ]
    assert collect_tuples(warehouse.read(FACT_QUARANTINE), "reason") == [
        ("missing_key",),
        ("unreadable",),
    ]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, warehouse
):
    job = replace(fact_stream(), apply=lambda batch_df, layer: None)
    job.process(warehouse, make_pages_df(spark), batch_id=5)
    with pytest.raises(RuntimeError, match="lost its saved progress"):
        job.process(warehouse, make_pages_df(spark), batch_id=0)


def test_high_water_mark_ignores_same_poll_deliveries_across_batches(spark, warehouse):
    split_scan = scan(
        1, "deliveries", [make_delivery("o1", 20)], [make_delivery("o2", 10)]
    )
    next_scan = scan(
        2,
        "deliveries",
        [make_delivery("o3", 20), make_delivery("o4", 21)],
        polled_at=datetime(2024, 10, 2),
    )
    replay(
        lateness_stream(),
        warehouse,
        [
            make_pages_df(spark, split_scan[:1]),
            make_pages_df(spark, split_scan[1:], next_scan),
        ],
    )
    assert collect_tuples(warehouse.read(TIMELY_DELIVERIES), "object_id") == [
        ("o1",),
        ("o2",),
        ("o4",),
    ]
    late_rows = collect_tuples(
        warehouse.read(LATE_DELIVERIES), "object_id", "high_water_mark"
    )
    assert late_rows == [("o3", datetime(2024, 9, 20, 12))]


def test_processing_time_trigger_limits_files_per_batch(warehouse, unruly_dir):
    query = health_stream().start(
        warehouse, API_PAGES.path_in(unruly_dir), every="1 second", files_per_batch=1
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.open(SOURCE_HEALTH.layer).version == 2
    assert_same_rows(
        warehouse.read(SOURCE_HEALTH),
        run_reference_query("stream_source_health", unruly_dir),
    )
