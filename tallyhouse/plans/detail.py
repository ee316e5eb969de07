"""Load the detail layer from staging: three dimensions and then the delivery fact, all insert-only.

Each table receives the valid staged rows that are past its cursor and whose key it does not contain, so the
first version of a row is never overwritten. A run parses only the rows written to staging since the previous
run. This is equivalent to a full scan, because cursors never decrease and keys are never deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import find_key_violations
from tallyhouse.operators.cursors import CURSOR_COLUMNS, Cursor, CursorStore
from tallyhouse.operators.joins import (
    is_broadcastable,
    prefilter_by_keys,
    prefilter_by_key_hashes,
    union_all,
    unseen,
)
from tallyhouse.operators.ordered import add_row_number
from tallyhouse.operators.payloads import (
    DELIVERY_COLUMNS,
    VALID_PAYLOAD_CONDITION,
    parse_deliveries,
    parse_dimension_members,
)
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.peaks import HighWaterMarks
from tallyhouse.runtime import checkpoint, run_concurrently, map_concurrently
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import (
    BUSINESS_KEYS,
    DDS_CURSORS,
    DETAIL_SOURCES,
    DETAIL_TABLES,
    DM_COURIERS,
    DM_ORDERS,
    DM_RESTAURANTS,
    FACTS,
    FOREIGN_KEYS,
    KEY_VIOLATIONS,
    MEMBER_SOURCES,
    PAYLOAD_QUARANTINE,
    STG_DELIVERIES,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactOptions:
    """Options for linking facts to dimensions.

    The source does not identify the restaurant, so every delivery is assigned ``restaurant_id``. ``enforced``
    lists the dimensions whose foreign keys are validated for new facts. Order and courier ids
    need no validation, since they are looked up from their dimensions.
    """

    restaurant_id: int = 1
    enforced: tuple[Table, ...] = (DM_RESTAURANTS,)


DEFAULT_FACT_OPTIONS = FactOptions()


@dataclass(frozen=True)
class Load:
    """The rows selected for one table. If ``blocked``, a key violation prevented all of them from being appended."""

    rows: DataFrame
    blocked: bool


@dataclass(frozen=True)
class DetailRun:
    """A detail load whose rows are written but not yet published.

    ``cursors`` holds the cursors at the start of the run, and ``next_cursors`` each table's maximum id or timestamp.
    ``read_through`` is the staging version that each table has fully processed.
    """

    detail: Layer
    loads: dict[Table, Load]
    cursors: CursorStore
    next_cursors: dict[str, Cursor]
    read_through: dict[str, int]

    def commit(self) -> DetailRun:
        """Append the new cursors and publish them atomically with the rows."""
        if self.next_cursors:
            self.detail.append(
                DDS_CURSORS, self.cursors.entries(self.detail.spark, self.next_cursors)
            )
        self.detail.marks.update(self.read_through)
        self.detail.publish()
        return self


def load_detail(
    staging: Layer,
    detail: Layer,
    tables: Collection[Table] = DETAIL_TABLES,
    options: FactOptions = DEFAULT_FACT_OPTIONS,
) -> DetailRun:
    """Load the given detail tables from one staging version, and publish rows and cursors atomically.

    If a table's new rows violate a key constraint, none are loaded and the next run retries them. A blocked
    dimension also blocks the facts, which would otherwise be left with permanently missing foreign keys.
    """
    return write_detail(staging, detail, tables, options).commit()


def write_detail(
    staging: Layer,
    detail: Layer,
    tables: Collection[Table] = DETAIL_TABLES,
    options: FactOptions = DEFAULT_FACT_OPTIONS,
) -> DetailRun:
    """Write the rows for :func:`load_detail`. Commit the returned run to save the cursors and publish."""
    spark = detail.spark
    cursors, high_water_marks, deliveries = run_concurrently(
        spark,
        lambda: CursorStore.read(detail.read(DDS_CURSORS)),
        lambda: map_concurrently(
            spark,
            {*tables, FACTS} if DM_ORDERS in tables else tables,
            partial(HighWaterMarks.of, detail),
        ),
        lambda: checkpoint(
            parse_staged_deliveries(
                _read_unprocessed_rows(STG_DELIVERIES, staging, detail, tables)
            )
        ),
    )
    parsed_by_source = {STG_DELIVERIES: deliveries} | {
        source: parse_dimension_members(
            _read_unprocessed_rows(source, staging, detail, tables).filter(
                cursors.passed(dimension.name)
            )
        )
        for dimension, source in MEMBER_SOURCES.items()
        if dimension in tables
    }
    pending_rows = {
        table: parsed_by_source[DETAIL_SOURCES[table]]
        .filter(VALID_PAYLOAD_CONDITION)
        .filter(cursors.passed(table.name))
        for table in tables
    }
    loads, _ = run_concurrently(
        spark,
        lambda: _load_tables(detail, pending_rows, high_water_marks, options),
        lambda: quarantine(detail, parsed_by_source),
    )

    stale_tables = [
        table for table in tables if detail.marks.get(table.name, 0) < staging.version
    ]
    caught_up_names = [
        table.name
        for table in stale_tables
        if staging.folders(DETAIL_SOURCES[table]) and not loads[table].blocked
    ]
    processed_versions = dict.fromkeys(caught_up_names, staging.version)
    high_water_marks = map_concurrently(
        spark, high_water_marks, lambda table: high_water_marks[table].raised().note()
    )
    max_values = {
        table.name: high_water_marks[table].values.get(CURSOR_COLUMNS[table.name])
        for table in stale_tables
    }
    next_cursors = {
        name: value for name, value in max_values.items() if value is not None
    }
    return DetailRun(detail, loads, cursors, next_cursors, processed_versions)


def parse_staged_deliveries(staged_deliveries: DataFrame) -> DataFrame:
    """Parse staged deliveries, keeping the raw payload only for rows that will be quarantined."""
    payload_expr = f"if({VALID_PAYLOAD_CONDITION}, NULL, object_value) AS object_value"
    parsed = parse_deliveries(staged_deliveries)
    return parsed.selectExpr(
        "id", "object_id", *DELIVERY_COLUMNS, "reason", "bad_fields", payload_expr
    )


def quarantine(detail: Layer, parsed_by_source: Mapping[Table, DataFrame]) -> None:
    """Quarantine the invalid rows of parsed staging tables, recording each payload version only once."""
    invalid_dfs = (
        PAYLOAD_QUARANTINE.conform(
            rows.filter(f"NOT ({VALID_PAYLOAD_CONDITION})").withColumn(
                "table_name", F.lit(source.name)
            )
        )
        for source, rows in parsed_by_source.items()
    )
    detail.append_unseen(PAYLOAD_QUARANTINE, union_all(invalid_dfs))


def find_new_members(members: DataFrame, detail: Layer, dimension: Table) -> DataFrame:
    """Return the parsed couriers or restaurants whose id and business key are both absent from the dimension."""
    existing = detail.read(dimension)
    for key in ("id", "object_id"):
        members = members.join(existing.select(key), key, "left_anti")
    return checkpoint(dimension.conform(members))


def build_new_facts(
    deliveries: DataFrame, detail: Layer, options: FactOptions
) -> DataFrame:
    """Return the parsed deliveries that have no fact yet, with their dimension ids (null if unmatched)."""
    deliveries = deliveries.selectExpr("object_id AS delivery_key", *DELIVERY_COLUMNS)
    new_folders = detail.folders(DM_ORDERS, since=detail.version)
    published_folders = [
        folder for folder in detail.folders(DM_ORDERS) if folder not in new_folders
    ]
    existing_orders, new_orders = (
        detail.read_folders(DM_ORDERS, folders).selectExpr(
            "order_key", "id AS order_id"
        )
        for folders in (published_folders, new_folders)
    )
    couriers = detail.read(DM_COURIERS).selectExpr(
        "object_id AS courier_key", "id AS courier_id"
    )
    facts, order_ids, courier_ids, hot_keys = run_concurrently(
        detail.spark,
        lambda: unseen(deliveries, detail.read(FACTS), "delivery_key"),
        lambda: prefilter_by_key_hashes(
            existing_orders, deliveries, "order_key"
        ).unionByName(new_orders),
        lambda: prefilter_by_keys(couriers, deliveries, "courier_key"),
        lambda: HotKeys.of_each(
            deliveries, "order_key", "courier_key", exact=is_broadcastable(deliveries)
        ),
    )
    for join_key, id_lookup in (("order_key", order_ids), ("courier_key", courier_ids)):
        facts = hot_keys[join_key].join(
            facts, id_lookup, "left", spread_by="delivery_key"
        )
    return facts.withColumn(
        "restaurant_id", F.lit(options.restaurant_id).cast("bigint")
    )


def last_id(high_water_marks: Mapping[Table, HighWaterMarks], table: Table) -> int:
    """Return the highest surrogate id in use for orders or facts.

    Ids referenced by orphaned facts count as used; otherwise an old fact would be paid against a new order.
    """
    return max(
        high_water_marks[table].last_id(),
        high_water_marks[FACTS].last_id(FOREIGN_KEYS.get(table, "id")),
    )


def validate_and_append(
    detail: Layer, table: Table, rows: DataFrame, dimensions: Collection[Table] = ()
) -> Load:
    """Append checkpointed rows, or record the violations and append nothing if they violate a key constraint.

    The rows must already be deduplicated against the stored keys. This checks key uniqueness within
    the batch and referential integrity against ``dimensions``. The files are written concurrently
    with validation, but are added to the table only if it passes.
    """
    rows = table.conform(rows)
    dimensions_by_foreign_key = {
        FOREIGN_KEYS[dimension]: detail.read(dimension) for dimension in dimensions
    }
    violations = find_key_violations(
        rows, ("id", BUSINESS_KEYS[table]), dimensions_by_foreign_key
    )
    folders, is_valid = run_concurrently(
        detail.spark, lambda: detail.write(table, rows), violations.isEmpty
    )
    if is_valid:
        detail.relist(table, folders)
    else:
        log.warning("New rows of %s break a key and were not loaded.", table.name)
        detail.append_unseen(
            KEY_VIOLATIONS, violations.withColumn("table_name", F.lit(table.name))
        )
    return Load(rows, blocked=not is_valid)


def _read_unprocessed_rows(
    source: Table, staging: Layer, detail: Layer, tables: Collection[Table]
) -> DataFrame:
    """Return the rows of a staging table that at least one of ``tables`` has not processed yet."""
    processed_versions = [
        detail.marks.get(table.name, 0)
        for table in tables
        if DETAIL_SOURCES[table] is source
    ]
    since = min(processed_versions, default=staging.version)
    rows = staging.read(source, since)
    return rows.filter(F.col("revision") > since) if since else rows


def _load_tables(
    detail: Layer,
    pending_rows: Mapping[Table, DataFrame],
    high_water_marks: Mapping[Table, HighWaterMarks],
    options: FactOptions,
) -> dict[Table, Load]:
    def load_dimension(table: Table) -> Load:
        if table in MEMBER_SOURCES:
            return validate_and_append(
                detail, table, find_new_members(pending_rows[table], detail, table)
            )
        orders = pending_rows[table].selectExpr(
            "object_id AS order_key", "order_ts", "order_sum AS sum"
        )
        return validate_and_append(
            detail,
            table,
            _assign_surrogate_ids(
                high_water_marks, table, unseen(orders, detail.read(table), "order_key")
            ),
        )

    loads = map_concurrently(
        detail.spark,
        [table for table in pending_rows if table is not FACTS],
        load_dimension,
    )
    if FACTS in pending_rows:
        facts = _assign_surrogate_ids(
            high_water_marks,
            FACTS,
            build_new_facts(pending_rows[FACTS], detail, options),
        )
        if any(load.blocked for load in loads.values()):
            loads[FACTS] = Load(FACTS.conform(facts), blocked=True)
        else:
            loads[FACTS] = validate_and_append(detail, FACTS, facts, options.enforced)
    return loads


def _assign_surrogate_ids(
    high_water_marks: Mapping[Table, HighWaterMarks], table: Table, rows: DataFrame
) -> DataFrame:
    """Assign sequential ids in timestamp order, which also leaves the output files sorted by timestamp."""
    rows = rows.selectExpr(*(name for name in table.columns if name != "id"))
    sort_columns = [CURSOR_COLUMNS[table.name], BUSINESS_KEYS[table]]
    return add_row_number(rows, sort_columns).withColumn(
        "id", F.col("serial") + last_id(high_water_marks, table)
    )
