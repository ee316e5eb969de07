"""Tests for the scan volume of a routine refresh and for isolation between the layer jobs."""

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

from tallyhouse.plans.compaction import compact
from tallyhouse.plans.refresh import load, refresh, run_ledger_job, stage
from tallyhouse.plans.staging import StagingRun
from tallyhouse.queries.trial import restore_warehouse
from tallyhouse.tables import (
    DETAIL,
    DM_COURIERS,
    DM_ORDERS,
    DM_RESTAURANTS,
    FACTS,
    LEDGER,
)
from tests.support.compare import collect_tuples
from tests.support.events import EventLog
from tests.support.exports import write_export
from tests.support.rows import make_delivery, make_first_poll, make_pages_df, scan

OLD_FACTS, OLD_ORDERS = 10_000, 1_000


def test_routine_refresh_scans_history_only_for_key_lookups(spark, tmp_path):
    historical_ts = datetime(2024, 1, 15)
    one = Decimal(1)
    history = {
        DM_COURIERS: [(1, "c1", "Anna")],
        DM_RESTAURANTS: [(1, "r1", "North Kitchen")],
        DM_ORDERS: [(n, f"old{n}", historical_ts, one) for n in range(OLD_ORDERS)],
        FACTS: [
            (n, f"old{n}", n, 1, historical_ts, one, one, "", 1)
            for n in range(OLD_FACTS)
        ],
    }
    warehouse = restore_warehouse(spark, write_export(tmp_path, history))
    compact(warehouse.open(DETAIL), FACTS)
    refresh(
        warehouse,
        make_pages_df(spark, scan(1, "deliveries", [make_delivery("o1", 15)])),
    )
    event_log = EventLog(spark)
    new_courier_pages = scan(2, "couriers", [{"_id": "c2", "name": "Bo"}])
    refresh(
        warehouse,
        make_pages_df(
            spark,
            new_courier_pages,
            scan(
                2,
                "deliveries",
                [make_delivery("o2", 16), make_delivery("o3", 16, courier_id="c2")],
            ),
        ),
    )
    fact_scans, remaining_rows = divmod(
        sum(
            row_count
            for row_count in event_log.scanned_rows()
            if row_count >= OLD_ORDERS
        ),
        OLD_FACTS,
    )
    # Facts are scanned once to find new keys; orders twice, to find new keys and to look up the new facts' order ids.
    assert (fact_scans, remaining_rows // OLD_ORDERS) == (1, 2)
    ledger = collect_tuples(
        warehouse.read(LEDGER), "settlement_month", "courier_name", "courier_reward_sum"
    )
    assert ledger == [(1, "Anna", 9550), (9, "Anna", 390), (9, "Bo", 195)]


def test_stalled_staging_run_does_not_block_load_or_ledger_jobs(
    spark, warehouse, monkeypatch
):
    stage(warehouse, make_pages_df(spark, make_first_poll(make_delivery("o1", 15))))
    commit_reached = threading.Event()
    commit_allowed = threading.Event()
    original_commit = StagingRun.commit

    def stalled_commit(run):
        commit_reached.set()
        commit_allowed.wait()
        return original_commit(run)

    def load_and_count_orders():
        load(warehouse)
        return collect_tuples(run_ledger_job(warehouse).candidate, "orders_count")

    monkeypatch.setattr(StagingRun, "commit", stalled_commit)
    with ThreadPoolExecutor(1) as pool:
        staging_future = pool.submit(
            stage,
            warehouse,
            make_pages_df(spark, scan(2, "deliveries", [make_delivery("o2", 16)])),
        )
        try:
            assert commit_reached.wait(timeout=600)
            assert [load_and_count_orders(), load_and_count_orders()] == [
                [(1,)],
                [(1,)],
            ]
        finally:
            commit_allowed.set()
        staging_future.result()
    assert load_and_count_orders() == [(2,)]
