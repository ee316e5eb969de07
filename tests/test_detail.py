"""Tests for the insert-only detail load and the opt-in jobs that handle the records and updates it skips."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.operators import joins
from tallyhouse.operators.cursors import CursorStore
from tallyhouse.plans import corrections
from tallyhouse.plans.detail import FactOptions, load_detail, write_detail
from tallyhouse.plans.drift import replay_quarantine, validate_deliveries
from tallyhouse.plans.restatement import find_corrected_rows
from tallyhouse.plans.retention import archive_deliveries
from tallyhouse.plans.staging import load_staging
from tallyhouse.queries.detail import quarantine_replay
from tallyhouse.queries.staging import typed_deliveries
from tallyhouse.queries.trial import restore_warehouse
from tallyhouse.tables import (
    ACCEPTED_DELIVERIES,
    BUSINESS_KEYS,
    DDS_CURSORS,
    DETAIL,
    DETAIL_STATE_TABLES,
    DETAIL_TABLES,
    DM_COURIERS,
    DM_ORDERS,
    FACTS,
    KEY_VIOLATIONS,
    PAYLOAD_QUARANTINE,
    STAGING,
    STG_COURIERS,
    STG_DELIVERIES,
)
from tests.support.compare import collect_tuples
from tests.support.events import EventLog
from tests.support.exports import write_export
from tests.support.rows import (
    RESTAURANTS,
    make_delivery,
    make_first_poll,
    make_df,
    make_pages_df,
    scan,
)


def open_layers(warehouse):
    return warehouse.open(STAGING), warehouse.open(DETAIL)


@pytest.fixture
def load(spark, warehouse):
    def stage_and_load(*scans):
        load_staging(make_pages_df(spark, *scans), *open_layers(warehouse))
        return load_detail(*open_layers(warehouse))

    return stage_and_load


@pytest.fixture
def unruly(spark, unruly_dir):
    return restore_warehouse(spark, unruly_dir)


def test_load_keeps_first_version_and_skips_late_arriving_rows(warehouse, load):
    load(make_first_poll(make_delivery("o1", 15)))
    second_batch = [
        make_delivery("o1", 20, sum=5, tip_sum=5),
        make_delivery("late", 15),
        make_delivery("o2", 16, courier_id="c9"),
    ]
    load(
        scan(2, "deliveries", second_batch),
        scan(2, "couriers", [{"_id": "c1", "name": "Renamed"}]),
    )
    facts = collect_tuples(
        warehouse.read(FACTS), "id", "delivery_key", "order_id", "courier_id", "tip_sum"
    )
    assert facts == [(1, "o1", 1, 1, 100), (2, "o2", 2, None, 100)]
    assert collect_tuples(warehouse.read(DM_ORDERS), "order_key", "sum") == [
        ("o1", 1000),
        ("o2", 1000),
    ]
    assert collect_tuples(warehouse.read(DM_COURIERS), "name") == [
        ("Anna",),
        ("O'Brien",),
    ]
    assert CursorStore.read(warehouse.read(DDS_CURSORS)).values[FACTS.name] == datetime(
        2024, 9, 16, 12
    )


def test_load_commits_rows_and_cursors_atomically_and_is_idempotent(unruly):
    rows_before = {
        table: collect_tuples(unruly.read(table)) for table in DETAIL_STATE_TABLES
    }
    uncommitted_run = write_detail(*open_layers(unruly))
    assert {
        table: collect_tuples(unruly.read(table)) for table in DETAIL_STATE_TABLES
    } == rows_before
    run = load_detail(*open_layers(unruly))
    assert all(
        set(collect_tuples(unruly.read(table))) > set(rows_before[table])
        for table in (DM_ORDERS, FACTS, DDS_CURSORS)
    )
    assert collect_tuples(run.loads[FACTS].rows) == collect_tuples(
        uncommitted_run.loads[FACTS].rows
    )
    assert load_detail(*open_layers(unruly)).detail.version == run.detail.version


def test_rerun_after_losing_watermarks_inserts_no_duplicates(unruly):
    load_detail(*open_layers(unruly))
    staging, detail = open_layers(unruly)
    start_version = detail.version
    detail.marks.clear()
    load_detail(staging, detail)
    assert not any(
        detail.folders(table, since=start_version)
        for table in (*DETAIL_TABLES, PAYLOAD_QUARANTINE)
    )


def test_fact_load_is_blocked_until_restaurant_exists(warehouse, load):
    assert load(scan(1, "deliveries", [make_delivery("o1")])).loads[FACTS].blocked
    assert collect_tuples(warehouse.read(KEY_VIOLATIONS)) == [
        (FACTS.name, "restaurant_id", "foreign_key", "1", 1)
    ]
    assert (warehouse.read(DM_ORDERS).count(), warehouse.read(FACTS).count()) == (1, 0)
    load(scan(2, "restaurants", RESTAURANTS))
    assert collect_tuples(warehouse.read(FACTS), "delivery_key", "order_id") == [
        ("o1", 1)
    ]


def test_duplicate_key_blocks_dimension_and_fact_loads(spark, warehouse, load):
    staging = warehouse.open(STAGING)
    duplicate_rows = [
        (row_id, "twin", json.dumps({"name": "Twin"}), None, 0, 0, 0, 1)
        for row_id in (7, 8)
    ]
    staging.append(STG_COURIERS, make_df(spark, STG_COURIERS, duplicate_rows))
    staging.publish()
    run = load(make_first_poll(make_delivery("o1")))
    assert [table for table, result in run.loads.items() if result.blocked] == [
        DM_COURIERS,
        FACTS,
    ]
    assert warehouse.read(DM_COURIERS).isEmpty()
    assert warehouse.read(FACTS).isEmpty()


def test_corrections_keep_keys_unique_preserve_cursors_and_are_idempotent(unruly):
    old_facts_df = unruly.read(FACTS).drop("order_id", "courier_id")
    cursor_log = collect_tuples(unruly.read(DDS_CURSORS))
    change_counts = {
        name: df.count()
        for name, df in corrections.apply_detail_corrections(
            *open_layers(unruly)
        ).items()
    }
    assert all(change_counts.values())
    assert collect_tuples(unruly.read(DDS_CURSORS)) == cursor_log
    assert (
        unruly.read(FACTS).count()
        == old_facts_df.count() + change_counts["late_deliveries"]
    )
    assert set(collect_tuples(unruly.read(FACTS), *old_facts_df.columns)) >= set(
        collect_tuples(old_facts_df)
    )
    for table in DETAIL_TABLES:
        ids, keys = zip(
            *collect_tuples(unruly.read(table), "id", BUSINESS_KEYS[table]), strict=True
        )
        assert len(set(ids)) == len(set(keys)) == len(ids)

    version = unruly.open(DETAIL).version
    assert all(
        df.isEmpty()
        for df in corrections.apply_detail_corrections(*open_layers(unruly)).values()
    )
    assert unruly.open(DETAIL).version == version


def test_corrections_do_not_fan_out_on_duplicate_business_keys(spark, tmp_path):
    rows_by_table = {
        STG_COURIERS: [
            (1, "c1", '{"name": "Earlier"}'),
            (2, "c1", '{"name": "Later"}'),
        ],
        STG_DELIVERIES: [
            (row_id, "o1", json.dumps(make_delivery("o1"))) for row_id in (1, 2)
        ],
        DM_COURIERS: [(1, "c1", "First")],
        DM_ORDERS: [(1, "o1"), (2, "o1")],
        FACTS: [(1, "o1", None, None)],
    }
    warehouse = restore_warehouse(spark, write_export(tmp_path, rows_by_table))
    corrections.sync_names(*open_layers(warehouse))
    corrections.repair_facts(*open_layers(warehouse))
    assert collect_tuples(warehouse.read(DM_COURIERS)) == [(1, "c1", "Later")]
    assert collect_tuples(warehouse.read(FACTS), "id", "order_id", "courier_id") == [
        (1, None, 1)
    ]


def test_correction_with_key_violation_is_not_published(unruly):
    with pytest.raises(corrections.KeyViolationError, match="restaurant_id"):
        corrections.load_late_deliveries(
            *open_layers(unruly), FactOptions(restaurant_id=404)
        )
    assert unruly.open(DETAIL).version == 1


def test_archiving_retains_pending_rows_and_resent_key_keeps_its_id(warehouse, load):
    load(
        make_first_poll(
            make_delivery("open", delivery_ts=None),
            make_delivery("corrected"),
            make_delivery("done"),
        )
    )
    load(scan(2, "deliveries", [make_delivery("corrected", tip_sum=1)]))
    assert collect_tuples(
        archive_deliveries(*open_layers(warehouse), datetime(2024, 10, 1)),
        "id",
        "object_id",
    ) == [(3, "done")]
    assert archive_deliveries(*open_layers(warehouse), datetime(2024, 10, 1)).isEmpty()
    load(scan(3, "deliveries", [make_delivery("done", 20)]))
    assert collect_tuples(warehouse.read(STG_DELIVERIES), "id", "object_id") == [
        (1, "open"),
        (2, "corrected"),
        (3, "done"),
    ]
    assert warehouse.read(FACTS).count() == 2


def test_archiving_does_not_affect_repairs_or_corrections(spark, sample_dir):
    results = []
    for cutoff in (datetime(1980, 1, 1), datetime(2030, 1, 1)):
        warehouse = restore_warehouse(spark, sample_dir)
        archived_df = archive_deliveries(*open_layers(warehouse), cutoff)
        corrected_dfs = find_corrected_rows(
            warehouse.read(STG_DELIVERIES), warehouse.open(DETAIL)
        )
        repairs_df = corrections.repair_facts(*open_layers(warehouse)).filter(
            "repaired <> 'order'"
        )
        results.append(
            [
                collect_tuples(repairs_df),
                *(collect_tuples(df, "new.*") for df in corrected_dfs.values()),
            ]
        )
    assert not archived_df.isEmpty() and all(results[0])
    assert results[0] == results[1]


def test_pending_tip_stays_quarantined_until_amount_arrives(warehouse, load):
    load(make_first_poll(make_delivery("o1", tip_sum="pending")))
    assert collect_tuples(replay_quarantine(*open_layers(warehouse)), "outcome") == [
        ("still_unsound",)
    ]
    load(scan(2, "deliveries", [make_delivery("o1", tip_sum=100)]))
    assert collect_tuples(warehouse.read(FACTS), "delivery_key", "tip_sum") == [
        ("o1", 100)
    ]


def test_every_staged_delivery_is_either_accepted_or_quarantined(unruly):
    for _ in range(2):
        validate_deliveries(*open_layers(unruly))
    accepted, quarantined = (
        collect_tuples(unruly.read(table), "object_id")
        for table in (ACCEPTED_DELIVERIES, PAYLOAD_QUARANTINE)
    )
    assert sorted(accepted + quarantined) == collect_tuples(
        unruly.read(STG_DELIVERIES), "object_id"
    )


def test_replay_loads_repairable_records_exactly_once(warehouse, load):
    # These field values are intentionally malformed.
    drifted_deliveries = [
        make_delivery("comma", sum="712,50", rate="four"),
        make_delivery("garbled", sum="1,500"),
        make_delivery("open", tip_sum="n/a", delivery_ts=None),
        make_delivery("replaced", sum="9,99"),
    ]
    load(make_first_poll(*drifted_deliveries))
    load_staging(
        make_pages_df(
            warehouse.spark, scan(2, "deliveries", [make_delivery("replaced")])
        ),
        *open_layers(warehouse),
    )
    outcomes = collect_tuples(
        replay_quarantine(*open_layers(warehouse)), "object_id", "outcome"
    )
    assert outcomes == [
        ("comma", "loaded"),
        ("garbled", "still_unsound"),
        ("open", "undelivered"),
    ]
    assert ("comma", "already_loaded") in collect_tuples(
        replay_quarantine(*open_layers(warehouse)), "object_id", "outcome"
    )
    assert collect_tuples(
        warehouse.read(FACTS), "delivery_key", "order_id", "courier_id", "rating"
    ) == [("comma", 1, 1, 4)]
    assert collect_tuples(warehouse.read(DM_ORDERS), "id", "sum") == [
        (1, Decimal("712.50"))
    ]


def test_replay_recovers_original_values_from_all_known_formats(spark, tmp_path):
    # Pair each valid delivery with an intentionally malformed equivalent in a format the source has drifted to.
    format_pairs = [
        ({"sum": -12.5}, {"sum": "-12,5"}),
        ({"sum": 5395}, {"sum": "5395 cr"}),
        ({"tip_sum": 0.125}, {"tip_sum": {"unit": "coin", "amount": 0.125}}),
        ({"tip_sum": None, "rate": None}, {"tip_sum": "", "rate": "?"}),
        ({"rate": 4.449}, {"rate": [4.449]}),
        ({"order_ts": None}, {"order_ts": None, "delivery_ts": "15.09.2024 at 12:00"}),
    ]

    def export_variants(name, variants):
        rows = [
            (n, f"o{n}", json.dumps(make_delivery(f"o{n}", **fields)))
            for n, fields in enumerate(variants)
        ]
        return write_export(
            tmp_path / name,
            {STG_DELIVERIES: [*rows, (8, "lost", None), (9, "cut", "{")]},
        )

    valid_dir, drifted_dir = map(
        export_variants, ("sound", "drifted"), zip(*format_pairs, strict=True)
    )
    columns = ("object_id", "order_ts", "delivery_ts", "order_sum", "tip_sum", "rating")
    replayed_df = quarantine_replay(spark, drifted_dir)
    assert collect_tuples(
        replayed_df.filter("outcome = 'loaded'"), *columns
    ) == collect_tuples(typed_deliveries(spark, valid_dir), *columns)
    assert collect_tuples(
        replayed_df.filter("outcome = 'still_unsound'"), "object_id"
    ) == [("cut",), ("lost",)]


def test_large_batch_looks_up_existing_orders_without_shuffling_their_keys(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    keys = [f"{row_id:01000}" for row_id in range(1010)]
    staged_rows = [
        (row_id, keys[row_id], json.dumps(make_delivery(keys[row_id])))
        for row_id in range(998, 1010)
    ]
    export_dir = write_export(
        tmp_path, {DM_ORDERS: list(enumerate(keys[:1000])), STG_DELIVERIES: staged_rows}
    )
    warehouse = restore_warehouse(spark, export_dir)
    event_log = EventLog(spark)
    load_detail(*open_layers(warehouse), options=FactOptions(enforced=()))
    assert event_log.shuffled_bytes() < 500_000
    assert collect_tuples(warehouse.read(FACTS), "order_id", "delivery_key") == [
        row[:2] for row in staged_rows
    ]
