"""Opt-in backfill and repair jobs for data that the insert-only, cursor-driven detail load misses.

They change payouts, so none of them is part of the routine refresh. Each is idempotent and leaves
the cursors unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cursors import CursorStore
from tallyhouse.operators.joins import prefilter_by_keys, union_all
from tallyhouse.operators.ordered import add_row_number
from tallyhouse.operators.payloads import (
    VALID_PAYLOAD_CONDITION,
    parse_dimension_members,
    parse_valid_deliveries,
)
from tallyhouse.plans.detail import (
    DEFAULT_FACT_OPTIONS,
    FactOptions,
    validate_and_append,
    last_id,
    build_new_facts,
    find_new_members,
)
from tallyhouse.plans.peaks import HighWaterMarks
from tallyhouse.runtime import checkpoint, run_concurrently, map_concurrently
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import (
    DDS_CURSORS,
    DM_COURIERS,
    DM_ORDERS,
    FACTS,
    KEY_VIOLATIONS,
    MEMBER_SOURCES,
    STG_DELIVERIES,
    Table,
)


class KeyViolationError(Exception):
    """New rows would violate a unique or foreign key constraint, so nothing was published."""


def apply_detail_corrections(
    staging: Layer, detail: Layer, options: FactOptions = DEFAULT_FACT_OPTIONS
) -> dict[str, DataFrame]:
    """Run all four corrections, dimensions first so that facts can reference them, and return the rows each changed."""
    return {
        "skipped_members": load_skipped_members(staging, detail),
        "renames": sync_names(staging, detail),
        "late_deliveries": load_late_deliveries(staging, detail, options),
        "repaired_facts": repair_facts(staging, detail),
    }


def load_late_deliveries(
    staging: Layer, detail: Layer, options: FactOptions = DEFAULT_FACT_OPTIONS
) -> DataFrame:
    """Backfill late-arriving staged deliveries that are behind the fact cursor, and return the new facts."""
    behind_cursor = ~CursorStore.read(detail.read(DDS_CURSORS)).passed(FACTS.name)
    late_deliveries = checkpoint(
        parse_valid_deliveries(staging.read(STG_DELIVERIES)).filter(behind_cursor)
    )
    new_facts = append_deliveries(late_deliveries, detail, options)
    detail.publish()
    return new_facts


def load_skipped_members(staging: Layer, detail: Layer) -> DataFrame:
    """Backfill staged couriers and restaurants that are behind the id cursors, and return the new rows."""
    cursors = CursorStore.read(detail.read(DDS_CURSORS))

    def load_dimension(dimension: Table, source: Table) -> DataFrame:
        skipped = parse_dimension_members(
            staging.read(source).filter(~cursors.passed(dimension.name))
        ).filter(VALID_PAYLOAD_CONDITION)
        return _append_or_raise(
            detail, dimension, find_new_members(skipped, detail, dimension)
        )

    return _update_member_dimensions(detail, load_dimension)


def append_deliveries(
    deliveries: DataFrame, detail: Layer, options: FactOptions = DEFAULT_FACT_OPTIONS
) -> DataFrame:
    """Append a fact for each delivery that has none, first inserting its order if that is missing.

    ``deliveries`` must be parsed and checkpointed. New rows are identified by key alone, regardless of their
    timestamps. Returns the new facts with ``order_added``; the caller is responsible for publishing.
    """
    new_facts = build_new_facts(
        deliveries.withColumn("order_key", F.col("object_id")), detail, options
    )
    new_facts = new_facts.selectExpr("*", "order_id IS NOT NULL AS has_order")
    # Deliveries without an order sort first, so one row numbering gives gapless ids for both tables.
    numbered, high_water_marks = run_concurrently(
        detail.spark,
        lambda: add_row_number(new_facts, ["has_order", "delivery_ts", "delivery_key"]),
        lambda: map_concurrently(
            detail.spark,
            (DM_ORDERS, FACTS),
            lambda table: HighWaterMarks.of(detail, table),
        ),
    )
    facts = numbered.withColumns(
        {
            "id": F.col("serial") + last_id(high_water_marks, FACTS),
            "order_id": F.coalesce(
                "order_id", F.col("serial") + last_id(high_water_marks, DM_ORDERS)
            ),
            "order_added": ~F.col("has_order"),
        }
    )
    orders = facts.filter("order_added").selectExpr(
        "order_id AS id", "order_key", "order_ts", "order_sum AS sum"
    )
    _append_or_raise(detail, DM_ORDERS, orders)
    _append_or_raise(detail, FACTS, facts, options.enforced)
    map_concurrently(
        detail.spark,
        high_water_marks,
        lambda table: high_water_marks[table].note_changes(),
    )
    return facts.select(*FACTS.columns, "order_added")


def repair_facts(staging: Layer, detail: Layer) -> DataFrame:
    """Backfill null order and courier ids in facts from late-arriving dimension rows.

    A non-null id never changes, even if it is orphaned, and a null is filled only if exactly one id matches.
    Returns the repaired facts, with ``repaired`` indicating what was filled in: ``order``, ``courier`` or ``both``.
    """
    incomplete_facts = checkpoint(
        detail.read(FACTS).filter("order_id IS NULL OR courier_id IS NULL")
    )
    orders = detail.read(DM_ORDERS).selectExpr(
        "order_key AS delivery_key", "id AS found_order"
    )
    keys_without_courier = incomplete_facts.filter("courier_id IS NULL").selectExpr(
        "delivery_key AS object_id"
    )
    couriers = (
        parse_valid_deliveries(
            prefilter_by_keys(
                staging.read(STG_DELIVERIES), keys_without_courier, "object_id"
            )
        )
        .join(
            detail.read(DM_COURIERS).selectExpr("object_id AS courier_key", "id"),
            "courier_key",
        )
        .selectExpr("object_id AS delivery_key", "id AS found_courier")
    )
    repair_type_expr = """CASE
        WHEN order_id IS NULL AND found_order IS NOT NULL
            THEN if(courier_id IS NULL AND found_courier IS NOT NULL, 'both', 'order')
        WHEN courier_id IS NULL AND found_courier IS NOT NULL THEN 'courier' END"""
    repaired_facts = checkpoint(
        incomplete_facts.join(
            _filter_unambiguous_matches(
                prefilter_by_keys(orders, incomplete_facts, "delivery_key"),
                "found_order",
            ),
            "delivery_key",
            "left",
        )
        .join(
            _filter_unambiguous_matches(couriers, "found_courier"),
            "delivery_key",
            "left",
        )
        .withColumns(
            {
                "repaired": F.expr(repair_type_expr),
                "order_id": F.coalesce("order_id", "found_order"),
                "courier_id": F.coalesce("courier_id", "found_courier"),
            }
        )
        .filter("repaired IS NOT NULL")
        .select(*FACTS.columns, "repaired")
    )
    detail.merge(FACTS, repaired_facts)
    detail.publish()
    return repaired_facts


def sync_names(staging: Layer, detail: Layer) -> DataFrame:
    """Propagate name changes from staging to the courier and restaurant dimensions, and return the changes.

    A null name or a malformed payload never overwrites an existing name.
    """

    def sync_dimension(dimension: Table, source: Table) -> DataFrame:
        named_members = parse_dimension_members(staging.read(source)).filter(
            "name IS NOT NULL"
        )
        latest_names = named_members.groupBy("object_id").agg(
            F.max_by("name", "id").alias("name")
        )
        stored = detail.read(dimension).withColumnRenamed("name", "old_name")
        renamed = checkpoint(
            stored.join(latest_names, "object_id").filter(
                "name IS DISTINCT FROM old_name"
            )
        )
        detail.merge(dimension, renamed)
        return renamed.selectExpr("id", "object_id", "old_name", "name AS new_name")

    return _update_member_dimensions(detail, sync_dimension)


def _filter_unambiguous_matches(matches: DataFrame, column: str) -> DataFrame:
    """Return one row per delivery whose matches have exactly one distinct non-null value in ``column``."""
    unique_value = F.expr(
        f"if(min({column}) = max({column}), min({column}), NULL) AS {column}"
    )
    return matches.groupBy("delivery_key").agg(unique_value).dropna()


def _update_member_dimensions(
    detail: Layer, update_fn: Callable[[Table, Table], DataFrame]
) -> DataFrame:
    """Apply ``update_fn`` to both member dimensions, publish, and return the changed rows with their ``table_name``."""
    changes = map_concurrently(
        detail.spark,
        MEMBER_SOURCES,
        lambda dimension: update_fn(dimension, MEMBER_SOURCES[dimension]),
    )
    detail.publish()
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "*")
        for table, df in changes.items()
    )


def _append_or_raise(
    detail: Layer, table: Table, df: DataFrame, dimensions: Collection[Table] = ()
) -> DataFrame:
    result = validate_and_append(detail, table, df, dimensions)
    if result.blocked:
        violation = (
            detail.read(KEY_VIOLATIONS)
            .filter(F.col("table_name") == table.name)
            .first()
        )
        raise KeyViolationError(
            f"New rows break a key, for example {violation.asDict()}"
        )
    return result.rows
