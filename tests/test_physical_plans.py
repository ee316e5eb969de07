"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.star import prefilter_orders_by_range
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.trial import read_exported_tables
from tallyhouse.streaming.replay import split_into_ranges
from tallyhouse.tables import DM_ORDERS, FACTS

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def extract_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_ledger_scans_each_table_once_and_prunes_unused_columns(plan):
    plan_text = plan("courier_ledger_minimum")
    columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]
    assert columns == [
        ["order_id", "courier_id", "delivery_ts", "tip_sum", "rating"],
        ["id", "sum"],
        ["id", "name"],
    ]
    assert "PushedFilters: [IsNotNull(courier_id), IsNotNull(delivery_ts)]" in plan_text
    assert "BroadcastExchange" not in plan_text


def test_payload_is_parsed_once_without_python_udf_or_shuffle(plan):
    plan_text = plan("typed_deliveries")
    assert sum("from_json(" in line for line in plan_text.splitlines()) == 1
    assert set(extract_operators(plan_text)) <= {
        "Scan",
        "ColumnarToRow",
        "Generate",
        "Filter",
        "Project",
    }


def test_page_bodies_are_shuffled_once_and_collection_filter_is_pushed_down(plan):
    plan_text = plan("time_range_scan")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert (
        sum("body" in columns or "first#" in columns for columns in shuffle_inputs) == 1
    )
    assert all(
        "EqualTo(collection,deliveries)" in pushed_filters
        for pushed_filters in re.findall("PushedFilters: .*", plan_text)
    )


@pytest.mark.parametrize("name", ["top_couriers", "audit_sample"])
def test_top_n_per_group_is_limited_before_shuffle(plan, name):
    assert re.search(r"\) WindowGroupLimit\n.*\nArguments: .*Partial", plan(name))


def test_full_table_joins_skip_key_prefilter(plan):
    plan_text = plan("staging_detail_reconciliation")
    assert "BroadcastExchange" not in plan_text
    assert extract_operators(plan_text).count("Scan") == 3


def test_foreign_keys_are_checked_in_one_scan_after_sampling(plan):
    assert len(re.findall(r"ReadSchema: .*order_id", plan("check_foreign_keys"))) == 1


def test_batch_id_range_is_pushed_down_to_fact_and_order_scans(
    spark, sample_dir, capsys
):
    facts, orders = read_exported_tables(spark, sample_dir, FACTS, DM_ORDERS)
    prefilter_orders_by_range(split_into_ranges(facts, F.col("id"))[1], orders).explain(
        "formatted"
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", capsys.readouterr().out))
    assert re.search(
        r"GreaterThanOrEqual\(id,\d+\), LessThanOrEqual\(id,\d+\)", pushed_filters
    )
    assert re.search(
        r"GreaterThan\(id,\d+\), LessThanOrEqual\(id,\d+\)", pushed_filters
    )
