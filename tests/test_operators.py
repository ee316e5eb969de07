"""Tests for the distributed operators against their naive, single-task equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import find_key_violations
from tallyhouse.operators.ordered import (
    running_last,
    add_row_number,
    running_max,
    running_sum,
    add_preceding_aggregates,
)
from tallyhouse.operators.skew import HotKeys
from tests.support.compare import collect_tuples
from tests.support.events import EventLog

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def events(spark):
    """Return a skewed DataFrame with one large group, a null group, many small groups and some null values."""
    rng = random.Random(5)
    groups = [0] * 6 + [None, 1, 2]
    rows = [
        (rng.choice([*groups, position]), position, rng.choice([None, *range(-3, 9)]))
        for position in range(400)
    ]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "team int, place int, value int"
    )


@pytest.mark.parametrize("splits", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(events, splits):
    numbered_df = add_row_number(events.repartition(splits), ["value", "place"])
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(collect_tuples(events, "value", "place"), 1)
    ]
    assert collect_tuples(numbered_df, "value", "place", "serial") == expected


@pytest.mark.parametrize("group", [["team"], []])
def test_preceding_aggregates_match_window_functions(events, group):
    value = F.col("value")
    actual_df = add_preceding_aggregates(
        events,
        group,
        ["place"],
        sum=running_sum(value),
        max=running_max(value),
        last=running_last("value"),
    )
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = events.select(
        "*",
        *(
            agg.over(preceding_window)
            for agg in (F.sum(value), F.max(value), F.last(F.struct(value)))
        ),
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 1])
def test_filtered_joins_are_exact_for_small_and_large_batches(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    table_df = spark.range(-500, 500)
    batch_df = spark.range(400, 700)
    assert collect_tuples(joins.prefilter_by_keys(table_df, batch_df, "id")) == [
        (n,) for n in range(400, 500)
    ]
    assert collect_tuples(joins.semi_join_on_key(table_df, batch_df, "id")) == [
        (n,) for n in range(400, 500)
    ]
    assert collect_tuples(joins.unseen(batch_df, table_df, "id")) == [
        (n,) for n in range(500, 700)
    ]
    assert collect_tuples(joins.untouched(table_df, batch_df, "id")) == [
        (n,) for n in range(-500, 400)
    ]


@pytest.mark.parametrize("n_keys", [10, 11])
def test_distinct_keys_are_broadcast_only_within_threshold(
    spark, monkeypatch, capsys, n_keys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    joins.prefilter_by_keys(
        spark.range(100), spark.range(1000).selectExpr(f"id % {n_keys} AS id"), "id"
    ).explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == (n_keys == 10)


def test_prefilter_has_low_false_positive_rate(spark):
    assert (
        joins.prefilter_by_keys(
            spark.range(1_000_000), spark.range(-200_000, 0), "id"
        ).count()
        < 100
    )


def test_semi_join_matches_int_and_long_keys(spark):
    batch_df = spark.range(2).selectExpr("int(id) AS id")
    assert collect_tuples(joins.semi_join_on_key(spark.range(5), batch_df, "id")) == [
        (0,),
        (1,),
    ]


def test_unseen_is_null_safe(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (2, None)], "id int, text string")
    assert collect_tuples(joins.unseen(df, df.filter("id = 1"), "id", "text")) == [
        (2, None)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    # Three hot keys: one with two matches, one unmatched and null. The key is int on the left and long on the right.
    key_expr = "CASE WHEN id < 1500 THEN 1 WHEN id < 3000 THEN 2 WHEN id >= 4500 THEN int(id) END AS key"
    skewed_df = spark.range(0, 6000, numPartitions=4).selectExpr("id", key_expr)
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (5000, "d"), (2**40, "e")],
        "key long, text string",
    )
    hot_keys = HotKeys.of(skewed_df, "key")
    assert len(hot_keys.parts) == 3
    assert collect_tuples(hot_keys.join(skewed_df, lookup_df, how)) == collect_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


def test_key_violations_count_duplicates_and_orphans_but_ignore_nulls(spark):
    rows = [(1, "a", 1), (2, "a", 9), (3, None, 9), (4, None, None)]
    batch_df = spark.createDataFrame(rows, "id long, k string, to long")
    violations_df = find_key_violations(batch_df, ["id", "k"], {"to": spark.range(3)})
    assert collect_tuples(violations_df) == [
        ("k", "unique", "a", 2),
        ("to", "foreign_key", "9", 2),
    ]


def test_null_primary_key_is_a_violation(spark):
    batch_df = spark.createDataFrame([(None, None), (1, None)], "id long, k string")
    assert collect_tuples(find_key_violations(batch_df, ["id", "k"], {})) == [
        ("id", "not_null", None, 1)
    ]


def test_large_batch_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    unmatched_df = joins.untouched(spark.range(5), spark.range(3), "id")
    assert collect_tuples(unmatched_df) == [(3,), (4,)]
    assert (
        "Broadcast" not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("lacking", [joins.unseen, joins.untouched])
def test_large_anti_join_with_low_overlap_shuffles_only_key_hashes(
    spark, monkeypatch, lacking
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    columns = (
        "repeat(sha2(string(id), 256), 4) AS key",
        "id",
        "repeat(string(id), 200) AS payload",
    )
    left_df = spark.range(1000).selectExpr(*columns)
    right_df = spark.range(990, 1990).selectExpr(*columns)
    event_log = EventLog(spark)
    assert collect_tuples(lacking(left_df, right_df, "key")) == collect_tuples(
        left_df.filter("id < 990")
    )
    assert event_log.shuffled_bytes() < 2000 * 30


@pytest.mark.parametrize("broadcast_rows", [100, 20, 0])
def test_unseen_handles_hash_collisions(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    # Spark's hash functions skip nulls, so the first two rows collide.
    batch_df = spark.createDataFrame(
        [(1, None), (None, 1), *((n, n) for n in range(30))], "a int, b int"
    )
    table_df = spark.createDataFrame(
        [(1, None), (0, 0), (0, 0), (2**40, 1)], "a long, b long"
    )
    assert collect_tuples(joins.unseen(batch_df, table_df, "a", "b")) == [
        (None, 1),
        *((n, n) for n in range(1, 30)),
    ]


def test_connected_components_handles_long_randomly_ordered_chain(spark):
    chain = random.Random(2).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (1, 2),
        (2, 1),
        (3, 2),
        (-5, 7),
        (9, 9),
    ]
    expected = [
        (-5, -5),
        (1, 1),
        (2, 1),
        (3, 1),
        (7, -5),
        *((node, 100) for node in range(100, 300)),
    ]
    assert (
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )
