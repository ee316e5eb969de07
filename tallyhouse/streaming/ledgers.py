"""Streaming jobs that incrementally maintain a ledger.

Both jobs store exact totals per courier and period, add each micro-batch to them and reprice the affected
rows. Periods are never finalized, and nothing is rounded between batches. The totals are stored in a table
rather than in Spark's state store, because a stateful query would shuffle the whole order dimension for
every batch and could not retract a corrected delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.tariff import STANDARD_TARIFF, Tariff
from tallyhouse.operators.joins import prefilter_by_keys, semi_join_on_key
from tallyhouse.operators.ledger import (
    add_totals,
    negate_totals,
    filter_payable,
    apply_tariff,
    aggregate_deliveries,
)
from tallyhouse.operators.payloads import (
    parse_dimension_members,
    parse_valid_deliveries,
)
from tallyhouse.operators.star import (
    prefilter_couriers,
    prefilter_orders_by_range,
    join_couriers,
    join_orders,
)
from tallyhouse.plans.staging import get_last_staging_ids
from tallyhouse.runtime import checkpoint, run_concurrently
from tallyhouse.sources.pages import extract_documents, filter_collections
from tallyhouse.sources.warehouse import Layer, Warehouse
from tallyhouse.streaming.loads import upsert_latest_documents
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.tables import (
    API_PAGES,
    DETAIL,
    DM_COURIERS,
    DM_ORDERS,
    FACT_LEDGER,
    FACTS,
    LEDGER_KEY,
    RUNNING_LEDGER,
    SOURCE_LEDGER,
    STG_COURIERS,
    STG_DELIVERIES,
)


def fact_ledger_stream(
    warehouse: Warehouse, tariff: Tariff = STANDARD_TARIFF
) -> StreamJob:
    """Build a job that maintains ``RUNNING_LEDGER`` in a dedicated layer from a stream of facts.

    Each batch is priced using the orders and couriers published in the detail layer at processing time.
    """
    return StreamJob(
        "ledger",
        FACTS,
        FACT_LEDGER,
        partial(_merge_fact_batch, warehouse=warehouse, tariff=tariff),
    )


def source_ledger_stream(tariff: Tariff = STANDARD_TARIFF) -> StreamJob:
    """Build a job that maintains ``SOURCE_LEDGER`` from a stream of pages, applying all corrections and renames.

    ``courier_id`` is null until the source has listed the courier. The job has its own staging tables,
    so documents and totals are committed atomically.
    """
    return StreamJob(
        "ledger",
        API_PAGES,
        SOURCE_LEDGER.layer,
        partial(_merge_page_batch, tariff=tariff),
    )


def _merge_fact_batch(
    facts: DataFrame, layer: Layer, warehouse: Warehouse, tariff: Tariff
) -> None:
    facts = filter_payable(facts, tariff)
    detail = warehouse.open(DETAIL)
    deltas = checkpoint(
        aggregate_deliveries(
            join_orders(
                facts, prefilter_orders_by_range(facts, detail.read(DM_ORDERS))
            ),
            LEDGER_KEY,
        )
    )
    totals = add_totals(
        prefilter_by_keys(layer.read(RUNNING_LEDGER), deltas, *LEDGER_KEY),
        deltas,
        LEDGER_KEY,
    )
    enriched_totals = join_couriers(
        totals, prefilter_couriers(deltas, detail.read(DM_COURIERS))
    )
    layer.merge(RUNNING_LEDGER, checkpoint(apply_tariff(enriched_totals, tariff)))


def _merge_page_batch(pages: DataFrame, layer: Layer, tariff: Tariff) -> None:
    last_ids = get_last_staging_ids(("deliveries", "couriers"), layer)
    docs = checkpoint(extract_documents(filter_collections(pages, *last_ids)))
    deltas, changed_couriers = run_concurrently(
        layer.spark,
        lambda: _apply_delivery_changes(docs, layer, last_ids, tariff),
        lambda: _apply_courier_changes(docs, layer, last_ids),
    )
    ledger = layer.read(SOURCE_LEDGER)
    affected_rows = prefilter_by_keys(ledger, deltas, *SOURCE_LEDGER.key).union(
        prefilter_by_keys(ledger, changed_couriers, "courier_key")
    )
    totals = checkpoint(add_totals(affected_rows.distinct(), deltas, SOURCE_LEDGER.key))
    couriers = prefilter_by_keys(
        layer.read(STG_COURIERS),
        totals.selectExpr("courier_key AS object_id"),
        "object_id",
    )
    enriched_totals = join_couriers(
        totals, parse_dimension_members(couriers), on="courier_key", how="left"
    )
    layer.merge(
        SOURCE_LEDGER,
        checkpoint(apply_tariff(enriched_totals, tariff)),
        keep="deliveries > 0",
    )


def _apply_delivery_changes(
    docs: DataFrame, layer: Layer, last_ids: Mapping[str, int], tariff: Tariff
) -> DataFrame:
    """Upsert deliveries into staging and return ledger deltas that add the new versions and retract the old ones."""

    def compute_totals(staged_rows: DataFrame) -> DataFrame:
        deliveries = filter_payable(
            parse_valid_deliveries(staged_rows), tariff, "courier_key"
        ).withColumn("has_order", F.lit(True))
        return aggregate_deliveries(deliveries, SOURCE_LEDGER.key)

    previous_snapshot = layer.read(STG_DELIVERIES)
    changes = upsert_latest_documents(docs, "deliveries", layer, last_ids)
    superseded_rows = semi_join_on_key(
        previous_snapshot, changes.filter("NOT is_new"), "id"
    )
    return checkpoint(
        compute_totals(changes).unionByName(
            negate_totals(compute_totals(superseded_rows))
        )
    )


def _apply_courier_changes(
    docs: DataFrame, layer: Layer, last_ids: Mapping[str, int]
) -> DataFrame:
    """Upsert couriers into staging and return the ``courier_key`` and ``name`` of new or renamed couriers."""

    def extract_names(staged_rows: DataFrame) -> DataFrame:
        return parse_dimension_members(staged_rows).selectExpr(
            "object_id AS courier_key", "name"
        )

    previous_snapshot = layer.read(STG_COURIERS)
    changes = upsert_latest_documents(docs, "couriers", layer, last_ids)
    return checkpoint(
        extract_names(changes).subtract(
            extract_names(prefilter_by_keys(previous_snapshot, changes, "id"))
        )
    )
