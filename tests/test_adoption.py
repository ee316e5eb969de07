"""Tests for initializing a warehouse from an existing export."""

import pytest

from tallyhouse.operators import joins, skew
from tallyhouse.plans.adoption import ADOPTED_TABLES, adopt
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import (
    BROKEN_KEYS,
    DETAIL,
    DM_COURIERS,
    DM_ORDERS,
    FACTS,
    STAGING,
)
from tests.support.compare import collect_tuples
from tests.support.events import EventLog
from tests.support.exports import write_export

PROFILE_COLUMNS = (
    "column_name",
    "row_count",
    "null_rows",
    "distinct_values",
    "broken_rows",
    "greatest_id",
)


def test_reports_foreign_key_violations_and_adopts_tables_unchanged(spark, tmp_path):
    rows_by_table = {
        DM_COURIERS: [(1, "c1"), (2, "C1")],
        FACTS: [(1, "o1", 9, 1), (2, "o2", 9, None), (3, "o3", None, 2)],
    }
    warehouse = Warehouse(spark, str(tmp_path / "house"))
    export_dir = write_export(tmp_path / "export", rows_by_table)
    result = adopt(warehouse, export_dir)
    assert result.adopted and result.report.filter("adopted").count() == 19
    assert collect_tuples(
        result.report.filter("rule_name = 'foreign'"), *PROFILE_COLUMNS
    ) == [
        ("courier_id", 3, 1, 2, 0, 2),
        ("order_id", 3, 1, 1, 2, 9),
        ("restaurant_id", 3, 3, 0, 0, None),
    ]
    assert collect_tuples(warehouse.read(BROKEN_KEYS), "business_key", "bad_value") == [
        ("o1", "9"),
        ("o2", "9"),
    ]
    assert all(
        collect_tuples(warehouse.read(table))
        == collect_tuples(table.read(spark, export_dir))
        for table in ADOPTED_TABLES
    )


def test_primary_or_unique_key_violation_rejects_entire_export(spark, tmp_path):
    orders = [(1, "o1"), (1, "o2"), (None, "o3"), (4, "o3"), (5, None), (6, None)]
    warehouse = Warehouse(spark, str(tmp_path / "house"))
    result = adopt(warehouse, write_export(tmp_path / "export", {DM_ORDERS: orders}))
    assert not result.adopted
    assert collect_tuples(result.report.filter("row_count > 0"), *PROFILE_COLUMNS) == [
        ("id", 6, 1, 4, 3, 6),
        ("order_key", 6, 2, 3, 2, None),
    ]
    assert collect_tuples(
        warehouse.read(BROKEN_KEYS), "rule_name", "id", "business_key"
    ) == [
        ("primary", None, "o3"),
        ("primary", 1, "o1"),
        ("primary", 1, "o2"),
        ("unique", None, "o3"),
        ("unique", 4, "o3"),
    ]
    assert warehouse.open(STAGING).version == warehouse.open(DETAIL).version == 0


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_key_validation_respects_rows_per_task_limit(
    spark, tmp_path, monkeypatch, many_partitions, broadcast_rows
):
    monkeypatch.setattr(skew, "GROUPED_ROWS_PER_TASK", 5000)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    orders = [(n, f"o{n}") for n in range(1, 10_000)]
    facts = [(n, f"o{n}", n, 1) for n in range(10_000)]
    export_dir = write_export(
        tmp_path / "export", {DM_COURIERS: [(1, "c1")], DM_ORDERS: orders, FACTS: facts}
    )
    warehouse = Warehouse(spark, str(tmp_path / "house"))
    event_log = EventLog(spark)
    assert adopt(warehouse, export_dir).adopted
    count_stage, *report_stages = (
        rows_per_task
        for _, rows_per_task in sorted(event_log.shuffled_rows().items())
        if sum(rows_per_task) > 10_000
    )
    assert max(count_stage) <= 5000
    assert len(report_stages) == (broadcast_rows == 0)
    assert collect_tuples(
        warehouse.read(BROKEN_KEYS), "column_name", "business_key"
    ) == [("order_id", "o0")]
