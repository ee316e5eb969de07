"""Integrity and reconciliation checks across staging, the detail layer and the ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.casts import MONEY_TOTAL
from tallyhouse.functions.times import (
    PERIOD_COLUMNS,
    micros_between,
    moment,
    derive_period_columns,
    format_period,
)
from tallyhouse.operators.cursors import DELIVERIES_CURSOR, CursorStore
from tallyhouse.operators.joins import (
    prefilter_by_keys,
    union_all,
    find_duplicate_candidates,
)
from tallyhouse.operators.ordered import running_last, add_preceding_aggregates
from tallyhouse.operators.payloads import (
    VALID_PAYLOAD_CONDITION,
    parse_deliveries,
    parse_dimension_members,
)
from tallyhouse.operators.star import (
    prefilter_orders,
    join_dimensions_salted,
    join_orders,
)
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import (
    BUSINESS_KEYS,
    DDS_CURSORS,
    DM_ORDERS,
    FACTS,
    FOREIGN_KEYS,
    MEMBER_SOURCES,
    STG_CURSORS,
    STG_DELIVERIES,
    Table,
)


def find_key_collisions(staging: Layer, detail: Layer) -> DataFrame:
    """Find staged rows that would violate a primary or unique key if the load filtered by cursor alone."""
    cursors = CursorStore.read(detail.read(DDS_CURSORS))
    deliveries_df = checkpoint(
        parse_deliveries(staging.read(STG_DELIVERIES))
        .filter(VALID_PAYLOAD_CONDITION)
        .select("id", "object_id", "order_ts", "delivery_ts")
    )
    candidates = {
        table: parse_dimension_members(staging.read(source)).filter(
            VALID_PAYLOAD_CONDITION
        )
        for table, source in MEMBER_SOURCES.items()
    }
    candidates |= {DM_ORDERS: deliveries_df, FACTS: deliveries_df}

    def find_collisions(
        table: Table, staged_column: str, target_column: str
    ) -> DataFrame:
        pending_df = candidates[table].filter(cursors.passed(table.name))
        existing_df = detail.read(table).selectExpr(
            f"{target_column} AS {staged_column}", "id AS existing_id"
        )
        if table not in MEMBER_SOURCES:
            existing_df = prefilter_by_keys(existing_df, pending_df, staged_column)
        label_exprs = (
            f"'{table.name}' AS table_name",
            f"'{target_column}' AS column_name",
        )
        return pending_df.join(existing_df, staged_column).selectExpr(
            *label_exprs, "id AS staged_id", "object_id", "existing_id"
        )

    business_key_collisions = [
        find_collisions(table, "object_id", BUSINESS_KEYS[table])
        for table in candidates
    ]
    return union_all(
        business_key_collisions
        + [find_collisions(table, "id", "id") for table in MEMBER_SOURCES]
    )


def compute_table_growth(
    before: Mapping[str, Layer], after: Mapping[str, Layer]
) -> DataFrame:
    """Summarize each staging and detail table, and count the rows added between two snapshots of the layers."""
    staging_cursors, detail_cursors = (
        CursorStore.read(after[cursor_table.layer].read(cursor_table)).values
        for cursor_table in (STG_CURSORS, DDS_CURSORS)
    )
    cursor_timestamps = {
        STG_DELIVERIES: staging_cursors[DELIVERIES_CURSOR],
        DM_ORDERS: detail_cursors[DM_ORDERS.name],
        FACTS: detail_cursors[FACTS.name],
    }
    amount_aggs = {DM_ORDERS: F.sum("sum"), FACTS: F.sum("tip_sum")}

    def summarize_table(table: Table, key: str) -> DataFrame:
        before_df, after_df = (
            layers[table.layer].read(table) for layers in (before, after)
        )
        return after_df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("key_count"),
            (F.count("*") - before_df.agg(F.count("*")).scalar()).alias("added_rows"),
            amount_aggs.get(table, F.lit(None)).cast(MONEY_TOTAL).alias("amount_total"),
            moment(cursor_timestamps.get(table)).alias("cursor_ts"),
        )

    return union_all(
        summarize_table(table, key) for table, key in BUSINESS_KEYS.items()
    )


def find_orphaned_facts(
    facts_df: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return one row per fact and foreign key with no matching dimension row. Null keys are ignored."""
    dimensions_by_fk = {FOREIGN_KEYS[table]: df for table, df in dimensions.items()}
    id_lookups = {
        column: df.selectExpr(f"id AS {column}", f"true AS has_{column}")
        for column, df in dimensions_by_fk.items()
    }
    stack_args = ", ".join(
        f"'{column}', if(has_{column}, NULL, {column})" for column in dimensions_by_fk
    )
    return (
        join_dimensions_salted(facts_df, id_lookups)
        .selectExpr(
            "id AS fact_id",
            "delivery_key",
            f"stack({len(dimensions_by_fk)}, {stack_args}) AS (column_name, missing_id)",
        )
        .filter("missing_id IS NOT NULL")
        .select("fact_id", "column_name", "delivery_key", "missing_id")
    )


def find_failed_lookups(facts_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return facts with a null order id or courier id, along with the affected amounts."""
    missing_courier_df = facts_df.filter("order_id IS NOT NULL AND courier_id IS NULL")
    missing_order_df = facts_df.filter("order_id IS NULL")
    joined_by_id_df = join_orders(
        missing_courier_df, prefilter_orders(missing_courier_df, orders_df)
    )
    order_lookup_df = orders_df.selectExpr(
        "order_key AS delivery_key", "sum AS order_sum"
    )
    joined_by_key_df = missing_order_df.join(
        prefilter_by_keys(order_lookup_df, missing_order_df, "delivery_key"),
        "delivery_key",
        "left",
    )
    missing_sql = "CASE WHEN order_id IS NOT NULL THEN 'courier' WHEN courier_id IS NULL THEN 'both' ELSE 'order' END"
    return (
        joined_by_key_df.unionByName(joined_by_id_df.select(joined_by_key_df.columns))
        .withColumns(derive_period_columns())
        .selectExpr(
            "delivery_key",
            f"{missing_sql} AS missing",
            *PERIOD_COLUMNS,
            "order_sum",
            "tip_sum",
        )
    )


def reconcile(
    staged_deliveries_df: DataFrame,
    facts_df: DataFrame,
    orders_df: DataFrame,
    cursors: CursorStore,
) -> DataFrame:
    """Return each staged delivery's load status, its fact's ``courier_id`` and the fields changed since loading."""
    parsed_df = parse_deliveries(staged_deliveries_df)
    staged_df = parsed_df.withColumnRenamed("order_sum", "staged_sum").drop(
        "order_key", "order_ts"
    )
    fact_struct_sql = "struct(address, delivery_ts, rating, tip_sum) AS fact"
    loaded_df = facts_df.selectExpr(
        "delivery_key AS object_id",
        "id AS fact_id",
        "order_id",
        "courier_id",
        fact_struct_sql,
    )
    change_conditions = {
        "address": "address IS DISTINCT FROM fact.address",
        "delivery_ts": "delivery_ts IS DISTINCT FROM fact.delivery_ts",
        "rate": "rating IS DISTINCT FROM fact.rating",
        "sum": "has_order AND staged_sum IS DISTINCT FROM order_sum",
        "tip_sum": "tip_sum IS DISTINCT FROM fact.tip_sum",
    }
    changed_fields_sql = ", ".join(
        f"if({condition}, '{field}', NULL)"
        for field, condition in change_conditions.items()
    )
    status_sql = f"""CASE
        WHEN NOT ({VALID_PAYLOAD_CONDITION}) THEN 'unsound'
        WHEN fact_id IS NOT NULL THEN if(differing = '', 'loaded', 'changed')
        WHEN delivery_ts IS NULL THEN 'undelivered'
        ELSE if(due, 'pending', 'late') END"""
    return (
        join_orders(
            staged_df.join(loaded_df, "object_id", "left"),
            orders_df,
            spread_by="object_id",
        )
        .withColumns(
            {
                "differing": F.expr(f"concat_ws(',', {changed_fields_sql})"),
                "due": cursors.passed(FACTS.name),
            }
        )
        .withColumn("status", F.expr(status_sql))
        .withColumn("changed_fields", F.expr("if(status = 'changed', differing, NULL)"))
        .select("object_id", "fact_id", "status", "changed_fields", "courier_id")
    )


def compute_control_totals(
    facts_df: DataFrame, orders_df: DataFrame, couriers_df: DataFrame
) -> DataFrame:
    """Aggregate all facts by period and ledger treatment. The groups sum to the fact table's totals."""
    courier_totals_df = (
        join_orders(facts_df, orders_df, spread_by="id")
        .withColumns(derive_period_columns())
        .groupBy("courier_id", *PERIOD_COLUMNS, "has_order")
        .agg(
            F.count("*").alias("facts"),
            F.sum("order_sum").alias("order_total"),
            F.sum("tip_sum").alias("tip_total"),
        )
    )
    treatment_sql = """CASE
        WHEN settlement_year IS NULL THEN 'no_time'
        WHEN known IS NULL THEN 'no_courier'
        ELSE if(has_order, 'paid', 'tips_only') END"""
    return (
        courier_totals_df.join(
            couriers_df.selectExpr("id AS courier_id", "true AS known"),
            "courier_id",
            "left",
        )
        .groupBy(
            format_period().alias("settlement_period"),
            F.expr(treatment_sql).alias("treatment"),
        )
        .agg(
            F.sum("facts").alias("facts"),
            F.zeroifnull(F.sum("order_total")).cast(MONEY_TOTAL).alias("order_total"),
            F.zeroifnull(F.sum("tip_total")).cast(MONEY_TOTAL).alias("tip_total"),
        )
    )


def find_duplicate_orders(
    facts_df: DataFrame, orders_df: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Find orders placed at most ``within_seconds`` after one with the same courier, address and amount.

    Each fact is compared only with its predecessor, so a sequence of duplicates yields one row per duplicate.
    """
    match_columns = ["courier_id", "order_sum", "address"]
    deliveries_df = (
        join_orders(facts_df, orders_df, "id")
        .select(*match_columns, "order_ts", "id", "delivery_key")
        .dropna()
    )
    # Almost all groups contain a single order, so filter those out before sorting.
    candidates_df = checkpoint(find_duplicate_candidates(deliveries_df, *match_columns))
    with_previous_df = add_preceding_aggregates(
        candidates_df,
        match_columns,
        ["order_ts", "id"],
        previous=running_last("delivery_key", "order_ts"),
    )
    return (
        with_previous_df.withColumn(
            "gap_micros", micros_between(F.col("previous.order_ts"), F.col("order_ts"))
        )
        .filter(F.col("gap_micros") <= within_seconds * 1_000_000)
        .selectExpr(
            "delivery_key",
            "previous.delivery_key AS previous_key",
            "courier_id",
            "order_sum",
            "gap_micros",
        )
    )
