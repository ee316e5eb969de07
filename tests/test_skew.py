"""Check that no query processes all rows of a hot key in a single task.

The Spark config simulates cluster query planning on small data: automatic broadcast joins are disabled,
and the skewed partition threshold is lowered to 1 KB.
"""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.star import join_orders
from tallyhouse.queries.catalog import QUERIES
from tallyhouse.queries.trial import read_exported_tables
from tallyhouse.tables import DM_ORDERS, FACTS
from tests.support.events import EventLog
from tests.support.settings import settings
from tests.support.skewed import NUM_FILES, write_skewed_export

SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": str(NUM_FILES),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Queries must not rely on this setting, since a caller's session may not enable it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
# Stages with fewer rows than this process aggregated data and are excluded from the skew check.
LARGE_STAGE_THRESHOLD = 1000
# The hot key accounts for a third of the rows.
MAX_TASK_SHARE = 0.25


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    return write_skewed_export(tmp_path_factory.mktemp("skewed"))


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    return write_skewed_export(tmp_path_factory.mktemp("fleet"), shared_order=False)


def find_skewed_stages(spark, build_query, adaptive_splits=True):
    event_log = EventLog(spark)
    with settings(
        spark,
        SMALL_CLUSTER_CONF | {"spark.sql.adaptive.skewJoin.enabled": adaptive_splits},
    ):
        build_query().write.format("noop").mode("append").save()
    large_stages = {
        stage: counts
        for stage, counts in event_log.shuffled_rows().items()
        if sum(counts) >= LARGE_STAGE_THRESHOLD
    }
    return {
        stage: (max(counts), sum(counts))
        for stage, counts in large_stages.items()
        if max(counts) > MAX_TASK_SHARE * sum(counts)
    }


def test_skew_check_detects_window_partitioned_by_hot_key(spark, skewed_dir):
    facts_df = FACTS.read(spark, skewed_dir)
    assert find_skewed_stages(
        spark,
        lambda: facts_df.selectExpr(
            "sum(tip_sum) OVER (PARTITION BY courier_id ORDER BY id)"
        ),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_hot_key_is_distributed_across_tasks(spark, skewed_dir, name):
    assert not find_skewed_stages(spark, lambda: QUERIES[name](spark, skewed_dir))


@pytest.mark.parametrize(
    "name",
    [
        "staging_to_detail",
        "delivery_star_export",
        "check_foreign_keys",
        "courier_statement_lines",
        "adjusted_courier_ratings",
        "tip_model",
    ],
)
def test_handles_hot_courier_and_address_keys_without_aqe_skew_join(
    spark, fleet_dir, name
):
    assert not find_skewed_stages(
        spark, lambda: QUERIES[name](spark, fleet_dir), adaptive_splits=False
    )


def test_join_orders_handles_null_keys_without_aqe_skew_join(spark, fleet_dir):
    facts_df, orders_df = read_exported_tables(spark, fleet_dir, FACTS, DM_ORDERS)
    null_skewed_df = facts_df.withColumn(
        "order_id", F.expr("if(courier_id = 1, order_id, NULL)")
    )
    assert not find_skewed_stages(
        spark, lambda: join_orders(null_skewed_df, orders_df), adaptive_splits=False
    )


@pytest.mark.parametrize("hub", [1, 5000])
def test_connected_components_handles_high_degree_node_without_aqe_skew_join(
    spark, hub
):
    edges_df = spark.range(5001, numPartitions=NUM_FILES).withColumn(
        "hub", F.lit(hub).cast("long")
    )
    results = []

    def compute_components():
        results.append(connected_components(edges_df))
        return results[0]

    assert not find_skewed_stages(spark, compute_components, adaptive_splits=False)
    assert results[0].groupBy("component").count().collect() == [(0, 5001)]
