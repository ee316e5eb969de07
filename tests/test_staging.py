"""Tests for staging loads: upserts, cursors, quarantine, backfills and idempotency."""

import json
from datetime import datetime

import pytest

from tallyhouse.operators.cursors import DELIVERIES_CURSOR, CursorStore
from tallyhouse.plans.history import archive_pages
from tallyhouse.plans.staging import (
    backfill_deliveries,
    load_staging,
    stage_new_history,
    write_staging,
)
from tallyhouse.tables import (
    API_PAGES,
    DETAIL,
    DOCUMENT_QUARANTINE,
    RAW,
    STAGING,
    STG_COURIERS,
    STG_CURSORS,
    STG_DELIVERIES,
)
from tests.support.compare import collect_tuples
from tests.support.events import EventLog
from tests.support.rows import (
    COURIERS,
    POLLED_AT,
    make_delivery,
    make_first_poll,
    make_pages_df,
    scan,
)


@pytest.fixture
def stage(spark, warehouse):
    return lambda *scans: load_staging(
        make_pages_df(spark, *scans), warehouse.open(STAGING), warehouse.open(DETAIL)
    )


def read_deliveries_cursor(warehouse):
    return CursorStore.read(warehouse.read(STG_CURSORS)).values[DELIVERIES_CURSOR]


def read_payloads(warehouse, table=STG_DELIVERIES):
    return {
        row_id: json.loads(payload)
        for row_id, payload in collect_tuples(
            warehouse.read(table), "id", "object_value"
        )
    }


def test_upsert_replaces_payload_with_latest_arrival_and_preserves_id(warehouse, stage):
    stage(make_first_poll(make_delivery("o1", 10)))
    older_delivery = make_delivery("o1", 12, vehicle="bike")
    updated_courier = {"_id": "c2", "zone": {"night": True}}
    stage(
        scan(
            2,
            "deliveries",
            [make_delivery("o2", 11), make_delivery("o1", 20)],
            [older_delivery],
        ),
        scan(2, "couriers", [updated_courier]),
    )
    assert read_payloads(warehouse) == {1: older_delivery, 2: make_delivery("o2", 11)}
    assert read_payloads(warehouse, STG_COURIERS) == {
        1: COURIERS[0],
        2: updated_courier,
    }
    assert read_deliveries_cursor(warehouse) == datetime(2024, 9, 20, 11, 30)
    assert collect_tuples(warehouse.read(STG_CURSORS), "id") == [(1,), (2,)]


def test_rerun_or_empty_scan_leaves_data_unchanged(warehouse, stage):
    poll = make_first_poll(make_delivery("o1"), {"no": "key"})
    before = stage(poll).staging
    assert stage(poll).staging.version == before.version
    after = stage(scan(2, "deliveries")).staging
    for table in (STG_DELIVERIES, STG_COURIERS, STG_CURSORS, DOCUMENT_QUARANTINE):
        assert after.folders(table) == before.folders(table) != []


def test_failed_scan_is_skipped_without_affecting_other_collections(warehouse, stage):
    first_page = scan(1, "deliveries", [make_delivery("o1")])[0]
    stage(
        [first_page, (1, "deliveries", 50, POLLED_AT, 503, "Service Unavailable")],
        scan(1, "couriers", COURIERS),
    )
    assert (read_payloads(warehouse), read_deliveries_cursor(warehouse)) == (
        {},
        datetime(1980, 1, 1),
    )
    assert warehouse.read(STG_COURIERS).count() == 2


def test_invalid_documents_are_quarantined_and_future_timestamp_does_not_advance_cursor(
    warehouse, stage
):
    # These documents are intentionally malformed.
    invalid_docs = [
        None,
        {},
        make_delivery(1.5),
        make_delivery("o3", order_ts=None),
        make_delivery("o4", order_ts="soon"),
    ]
    stage(
        scan(
            1,
            "deliveries",
            [
                *invalid_docs,
                make_delivery("o5", order_ts="2031-01-01 00:00:00"),
                make_delivery(6, sum="n/a"),
            ],
        )
    )
    assert [
        reason
        for _, reason in collect_tuples(
            warehouse.read(DOCUMENT_QUARANTINE), "doc_position", "reason"
        )
    ] == [
        "not_object",
        "missing_key",
        "bad_key",
        "missing_order_ts",
        "bad_order_ts",
    ]
    assert collect_tuples(warehouse.read(STG_DELIVERIES), "object_id") == [("6",)]
    assert read_deliveries_cursor(warehouse) == datetime(2024, 9, 15, 11, 30)


def test_run_interrupted_before_cursor_update_publishes_nothing(
    spark, warehouse, stage
):
    write_staging(
        make_pages_df(spark, make_first_poll(make_delivery("o1"))),
        warehouse.open(STAGING),
        warehouse.open(DETAIL),
    )
    assert (read_payloads(warehouse), read_deliveries_cursor(warehouse)) == (
        {},
        datetime(1980, 1, 1),
    )
    stage(make_first_poll(make_delivery("o1")))
    assert read_payloads(warehouse) == {1: make_delivery("o1")}


def test_backfill_loads_late_deliveries_without_moving_cursor(spark, warehouse, stage):
    late_scan = scan(
        2,
        "deliveries",
        [make_delivery("o1", 3), make_delivery("o2", 4), make_delivery("o3", 9)],
    )
    stage(make_first_poll(make_delivery("o1", 20)))
    stage(late_scan)
    backfill_deliveries(
        make_pages_df(spark, late_scan),
        warehouse.open(STAGING),
        end=datetime(2024, 9, 4, 11, 30),
    )
    assert read_payloads(warehouse) == {
        1: make_delivery("o1", 3),
        2: make_delivery("o2", 4),
    }
    assert read_deliveries_cursor(warehouse) == datetime(2024, 9, 20, 11, 30)


def test_history_deduplicates_pages_and_stages_scan_once_complete(spark, warehouse):
    pages = [
        *scan(1, "deliveries", [make_delivery("o1")], [make_delivery("o2")]),
        (0, "couriers", 0, POLLED_AT, None, None),
    ]
    for batch, expected_count in ((pages[:1] * 2, 0), (pages[1:3], 2), (pages, 2)):
        archive_pages(make_pages_df(spark, batch), warehouse.open(RAW))
        stage_new_history(*map(warehouse.open, (RAW, STAGING, DETAIL)))
        assert len(read_payloads(warehouse)) == expected_count
    assert collect_tuples(warehouse.read(API_PAGES)) == sorted(pages)


def test_already_staged_pages_are_not_reshuffled(spark, warehouse, stage):
    large_scan = scan(1, "deliveries", [make_delivery("o1", comment="x" * 500_000)])
    stage(large_scan)
    event_log = EventLog(spark)
    stage(large_scan, scan(2, "deliveries", [make_delivery("o2", 16)]))
    assert event_log.shuffled_bytes() < 100_000
    assert collect_tuples(warehouse.read(STG_DELIVERIES), "id", "object_id") == [
        (1, "o1"),
        (2, "o2"),
    ]
