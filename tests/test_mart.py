"""Tests for ledger publishing, incremental refreshes and payment runs."""

from datetime import datetime

import pytest

from tallyhouse.functions.tariff import STANDARD_TARIFF, Tariff
from tallyhouse.operators import joins
from tallyhouse.operators.ledger import compute_settlements
from tallyhouse.plans.corrections import load_late_deliveries, repair_facts, sync_names
from tallyhouse.plans.mart import (
    LedgerOptions,
    catch_up_ledger,
    export_star,
    publish_ledger,
    refresh_ledger,
    update_ledger,
)
from tallyhouse.plans.payments import run_payments
from tallyhouse.queries.trial import restore_warehouse
from tallyhouse.tables import (
    DELIVERY_STAR,
    DETAIL,
    DM_COURIERS,
    FACTS,
    LEDGER,
    LEDGER_COLUMNS,
    LEDGER_HOLDBACK,
    LEDGER_VIOLATIONS,
    MART,
    RUNNING_LEDGER,
    STAGING,
)
from tests.support.compare import collect_tuples
from tests.support.events import EventLog
from tests.support.exports import write_export
from tests.support.rows import make_star_schema

# (courier, time, rating, sum, tip)
FIRST_DELIVERY = (1, "2024-08-15 12:00:00", "5", "1000", "0")
SECOND_DELIVERY = (2, "2024-08-15 12:00:00", "5", "3000", "0")
UNRATED_DELIVERY = (3, "2024-08-15 12:00:00", None, "1000", "0")


@pytest.fixture
def publish(spark, warehouse):
    def settle_and_publish(*deliveries, hold_back=False):
        return publish_ledger(
            compute_settlements(*make_star_schema(spark, deliveries)),
            warehouse.open(MART),
            hold_back,
        )

    return settle_and_publish


def test_valid_ledger_overwrites_previous_ledger(warehouse, publish):
    publish(FIRST_DELIVERY, SECOND_DELIVERY)
    assert len(set(collect_tuples(warehouse.read(LEDGER), "id"))) == 2
    assert publish(SECOND_DELIVERY).published
    assert collect_tuples(warehouse.read(LEDGER), "courier_id", "refresh_no") == [
        (2, 2)
    ]


def test_invalid_row_blocks_publish_and_records_violation(warehouse, publish):
    publish(FIRST_DELIVERY)
    assert not publish(SECOND_DELIVERY, UNRATED_DELIVERY).published
    assert collect_tuples(warehouse.read(LEDGER), "courier_id", "refresh_no") == [
        (1, 1)
    ]
    assert (2, 3, "rate_avg") in collect_tuples(
        warehouse.read(LEDGER_VIOLATIONS), "refresh_no", "courier_id", "column_name"
    )


def test_failed_rebuild_preserves_previous_ledger(spark, warehouse, publish):
    publish(FIRST_DELIVERY)
    failing_df = compute_settlements(
        *make_star_schema(spark, [FIRST_DELIVERY, SECOND_DELIVERY])
    ).filter("assert_true(orders_total_sum < 2000, 'lost') IS NULL")
    with pytest.raises(Exception, match="lost"):
        publish_ledger(failing_df, warehouse.open(MART))
    assert collect_tuples(warehouse.read(LEDGER), "courier_id", "refresh_no") == [
        (1, 1)
    ]


def test_held_back_rows_are_published_once_valid(warehouse, publish):
    publish(FIRST_DELIVERY, UNRATED_DELIVERY, hold_back=True)
    assert [
        collect_tuples(warehouse.read(table), "courier_id")
        for table in (LEDGER, LEDGER_HOLDBACK)
    ] == [[(1,)], [(3,)]]
    publish(FIRST_DELIVERY, UNRATED_DELIVERY, (3, *FIRST_DELIVERY[1:]), hold_back=True)
    assert [
        collect_tuples(warehouse.read(table), "courier_id")
        for table in (LEDGER, LEDGER_HOLDBACK)
    ] == [[(1,), (3,)], []]


def test_payments_settle_after_period_close_and_adjust_for_ledger_changes(
    warehouse, publish
):
    def run_payments_at(*datetime_args):
        payments_df = run_payments(warehouse.open(MART), datetime(*datetime_args))
        return collect_tuples(
            payments_df, "payment_run", "courier_id", "kind", "amount"
        )

    publish(FIRST_DELIVERY, SECOND_DELIVERY)
    assert run_payments_at(2024, 9, 10, 23, 59, 59) == []
    assert run_payments_at(2024, 9, 11) == [
        (1, 1, "settlement", 100),
        (1, 2, "settlement", 300),
    ]
    assert run_payments_at(2024, 9, 12) == []
    # A late-arriving low rating halves the payout percentage for the whole month.
    publish(FIRST_DELIVERY, (1, "2024-08-20 12:00:00", "1", "200", "0"))
    assert run_payments_at(2024, 10, 11) == [(2, 1, "adjustment", -40)]


def test_incremental_refresh_matches_full_rebuild_after_each_change_type(
    spark, unruly_dir
):
    staging, detail, mart = map(
        restore_warehouse(spark, unruly_dir).open, (STAGING, DETAIL, MART)
    )

    def refresh_and_collect(tariff=STANDARD_TARIFF, incremental=False):
        candidate = refresh_ledger(
            detail, mart, LedgerOptions(tariff, incremental=incremental)
        ).candidate
        return collect_tuples(candidate, *LEDGER_COLUMNS, "valid")

    previous = refresh_and_collect(incremental=True)
    for apply_correction in (load_late_deliveries, repair_facts, sync_names):
        apply_correction(staging, detail)
        current = refresh_and_collect(incremental=True)
        assert previous != current == refresh_and_collect()
        previous = current
    for tariff in (Tariff(period_minimum=True), Tariff(cutoff_days=0)):
        assert refresh_and_collect(tariff, incremental=True) == refresh_and_collect(
            tariff
        )


def test_merging_facts_is_idempotent(spark, unruly_dir):
    detail, mart = map(restore_warehouse(spark, unruly_dir).open, (DETAIL, MART))
    initial_rows = collect_tuples(catch_up_ledger(detail, mart))
    assert catch_up_ledger(detail, mart).isEmpty()
    assert not update_ledger(
        detail.read(FACTS).filter("rating = 3"), detail, mart
    ).isEmpty()
    assert collect_tuples(mart.read(RUNNING_LEDGER)) == initial_rows


def test_star_export_overwrites_previous_export(spark, unruly_dir):
    warehouse = restore_warehouse(spark, unruly_dir)
    for _ in range(2):
        export_star(warehouse.open(DETAIL), warehouse.open(MART))
    assert collect_tuples(
        warehouse.read(DELIVERY_STAR), "delivery_key"
    ) == collect_tuples(warehouse.read(FACTS), "delivery_key")


def test_updating_many_couriers_does_not_shuffle_facts_from_other_months(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    facts = [
        (n, f"o{n}", n, n % 10, datetime(2024, 9 if n < 20 else 1, 15))
        for n in range(2000)
    ]
    export_dir = write_export(
        tmp_path, {DM_COURIERS: [(n, f"c{n}") for n in range(10)], FACTS: facts}
    )
    detail, mart = map(restore_warehouse(spark, export_dir).open, (DETAIL, MART))
    event_log = EventLog(spark)
    updated_df = update_ledger(detail.read(FACTS).filter("id < 10"), detail, mart)
    assert max(map(sum, event_log.shuffled_rows().values())) < 200
    assert collect_tuples(
        updated_df, "courier_id", "settlement_month", "deliveries"
    ) == [(n, 9, 2) for n in range(10)]
