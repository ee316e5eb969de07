"""Merge later corrections from the source into the stored orders and facts.

Regular loads are insert-only. This job changes historical payouts, so it runs only on demand.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.payloads import (
    DELIVERY_COLUMNS,
    VALID_PAYLOAD_CONDITION,
    parse_deliveries,
)
from tallyhouse.operators.skew import HotKeys, aggregate_for_skew_join
from tallyhouse.plans.mart import (
    RESTATED,
    INCREMENTAL_REFRESH,
    LedgerOptions,
    LedgerRefresh,
    refresh_ledger,
)
from tallyhouse.runtime import checkpoint, map_concurrently
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import (
    BUSINESS_KEYS,
    DM_COURIERS,
    DM_ORDERS,
    FACTS,
    STG_DELIVERIES,
    Table,
)

# Maps each correctable stored column to its source column in a parsed delivery.
CORRECTABLE_COLUMNS = {
    DM_ORDERS: {"order_ts": "order_ts", "sum": "order_sum"},
    FACTS: {
        name: name
        for name in ("delivery_ts", "tip_sum", "rating", "address", "courier_id")
    },
}


@dataclass(frozen=True)
class RestatementResult:
    """The merged rows from :func:`find_corrected_rows`, and the subsequent ledger refresh."""

    corrected: dict[Table, DataFrame]
    ledger: LedgerRefresh


def restate(
    staging: Layer,
    detail: Layer,
    mart: Layer,
    options: LedgerOptions = INCREMENTAL_REFRESH,
) -> RestatementResult:
    """Publish the corrected orders and facts atomically, then refresh the ledger.

    Ids and cursors are preserved, and no order or fact is inserted or deleted. A delivery may move to another courier
    or period, and ledger rows left with no deliveries are removed. A rerun finds no corrections and yields the same ledger.
    """
    corrections = find_corrected_rows(staging.read(STG_DELIVERIES), detail)

    def merge_corrections(table: Table) -> None:
        versions = corrections[table].selectExpr(
            "stack(2, old, false, new, true) AS (version, is_new)"
        )
        detail.merge(table, versions.select("version.*", "is_new"), keep="is_new")

    map_concurrently(detail.spark, corrections, merge_corrections)
    if any(detail.folders(table, since=detail.version) for table in corrections):
        detail.marks[RESTATED] = detail.version + 1
        detail.publish()
    return RestatementResult(corrections, refresh_ledger(detail, mart, options))


def find_corrected_rows(
    staged_deliveries: DataFrame, detail: Layer
) -> dict[Table, DataFrame]:
    """Return the orders and facts that differ from their valid staged payloads, as ``old`` and ``new`` structs.

    A null field or an unknown courier keeps the stored value. For duplicate staged keys, the latest row is used.
    """
    latest_payload = F.max_by(F.struct(*DELIVERY_COLUMNS), "id").alias("payload")
    valid_deliveries = parse_deliveries(staged_deliveries).filter(
        VALID_PAYLOAD_CONDITION
    )
    deliveries = checkpoint(
        valid_deliveries.groupBy("object_id")
        .agg(latest_payload)
        .select("object_id", "payload.*")
    )
    couriers = detail.read(DM_COURIERS).withColumnRenamed("object_id", "courier_key")
    courier_ids = aggregate_for_skew_join(
        couriers, ["courier_key"], F.max("id").alias("courier_id")
    )
    enriched = checkpoint(
        HotKeys.of(deliveries, "courier_key").join(
            deliveries, courier_ids, "left", spread_by="object_id"
        )
    )

    def find_corrections(table: Table, column_mapping: Mapping[str, str]) -> DataFrame:
        join_key = BUSINESS_KEYS[table]
        corrected_exprs = (
            (
                f"coalesce(payload.{column_mapping[name]}, {name}) AS {name}"
                if name in column_mapping
                else name
            )
            for name in table.columns
        )
        return checkpoint(
            detail.read(table)
            .join(
                enriched.selectExpr(
                    f"object_id AS {join_key}",
                    f"struct({', '.join(column_mapping.values())}) AS payload",
                ),
                join_key,
            )
            .selectExpr(
                f"struct({', '.join(table.columns)}) AS old",
                f"struct({', '.join(corrected_exprs)}) AS new",
            )
            .filter("old <> new")
        )

    return map_concurrently(
        detail.spark,
        CORRECTABLE_COLUMNS,
        lambda table: find_corrections(table, CORRECTABLE_COLUMNS[table]),
    )
