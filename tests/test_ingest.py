"""Tests for full loads with a caller-specified key field."""

from tallyhouse.plans.ingest import FullLoad, ingest
from tallyhouse.tables import STAGING
from tests.support.compare import collect_tuples
from tests.support.rows import make_pages_df, scan

BY_CODE = FullLoad("zones", "code")
BY_ODD_NAME = FullLoad("zones", 'a.`b` "c"')


def test_ingest_upserts_on_exact_string_or_integer_keys_into_separate_tables(
    spark, warehouse
):
    zones = [
        {"code": 7},
        {"code": "7", 'a.`b` "c"': "true"},
        {"code": ""},
        {"Code": "x"},
        {"code": 1.5},
        {"code": True},
        3,
    ]
    pages_df = make_pages_df(
        spark,
        scan(2, "zones", zones) * 2,
        scan(3, "zones", [{"code": "broken off"}])[:1],
    )
    changes = ingest(pages_df, warehouse.open(STAGING), [BY_CODE, BY_ODD_NAME])
    assert collect_tuples(
        changes[BY_CODE], "object_id", "doc_position", "documents_merged"
    ) == [("", 2, 1), ("7", 1, 2)]
    assert collect_tuples(warehouse.read(BY_ODD_NAME.table), "id", "object_id") == [
        (1, "true")
    ]
    assert collect_tuples(
        warehouse.read(BY_CODE.quarantine), "doc_position", "reason"
    ) == [
        (3, "missing_key"),
        (4, "bad_key"),
        (5, "bad_key"),
        (6, "not_object"),
    ]

    version = warehouse.open(STAGING).version
    assert ingest(pages_df, warehouse.open(STAGING), [BY_CODE])[BY_CODE].isEmpty()
    assert warehouse.open(STAGING).version == version

    new_pages_df = make_pages_df(
        spark,
        scan(1, "zones", [{"code": ""}]),
        scan(4, "zones", [{"code": "new"}, {"code": 7}]),
    )
    ingest(new_pages_df, warehouse.open(STAGING), [BY_CODE])
    assert collect_tuples(
        warehouse.read(BY_CODE.table), "id", "object_id", "poll_id"
    ) == [(1, "7", 4), (2, "", 2), (3, "new", 4)]


def test_key_fields_differing_only_in_case_or_punctuation_get_distinct_table_names():
    assert (
        len({FullLoad("zones", key).table.name for key in ("id", "ID", "i.d", "i/d")})
        == 4
    )
