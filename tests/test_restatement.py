"""Tests for merging source corrections into existing orders and facts."""

from tallyhouse.plans.refresh import refresh, stage
from tallyhouse.plans.restatement import restate
from tallyhouse.tables import (
    DDS_CURSORS,
    DETAIL,
    DM_ORDERS,
    FACTS,
    LEDGER,
    MART,
    STAGING,
)
from tests.support.compare import collect_tuples
from tests.support.rows import make_delivery, make_first_poll, make_pages_df, scan


def test_restating_moved_delivery_recomputes_both_periods_and_is_idempotent(
    spark, warehouse
):
    def read_ledger():
        return collect_tuples(
            warehouse.read(LEDGER),
            "courier_id",
            "settlement_month",
            "courier_reward_sum",
        )

    refresh(
        warehouse,
        make_pages_df(
            spark,
            make_first_poll(
                make_delivery("o1", 10),
                make_delivery("o2", 15),
                make_delivery("o3", 15),
            ),
        ),
    )
    assert read_ledger() == [(1, 8, 195), (1, 9, 390)]
    corrections = [
        make_delivery("o1", 20, courier_id="c2", sum=2000),
        make_delivery("o2", 15, courier_id="unknown", tip_sum=None, sum=None, rate=4),
        make_delivery("o3", 15, tip_sum=7, sum="n/a"),
        make_delivery("o4", 21),
    ]
    stage(warehouse, make_pages_df(spark, scan(2, "deliveries", corrections)))
    cursors = collect_tuples(warehouse.read(DDS_CURSORS))

    assert restate(*map(warehouse.open, (STAGING, DETAIL, MART))).ledger.published
    facts = collect_tuples(
        warehouse.read(FACTS), "id", "order_id", "courier_id", "tip_sum", "rating"
    )
    assert facts == [(1, 1, 2, 100, 5), (2, 2, 1, 100, 4), (3, 3, 1, 100, 5)]
    assert collect_tuples(warehouse.read(DM_ORDERS), "id", "sum") == [
        (1, 2000),
        (2, 1000),
        (3, 1000),
    ]
    assert (read_ledger(), collect_tuples(warehouse.read(DDS_CURSORS))) == (
        [(1, 9, 350), (2, 9, 295)],
        cursors,
    )

    version = warehouse.open(DETAIL).version
    restate(*map(warehouse.open, (STAGING, DETAIL, MART)))
    assert (read_ledger(), warehouse.open(DETAIL).version) == (
        [(1, 9, 350), (2, 9, 295)],
        version,
    )
