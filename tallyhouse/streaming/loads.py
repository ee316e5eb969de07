"""Streaming jobs that load source pages into the warehouse.

:func:`refresh_stream` runs the full batch pipeline on every trigger. The other two jobs skip its
completeness check for lower latency: they load documents from every valid page without waiting for the
scan to complete. They use no cursor, so a partial scan cannot cause data loss.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.payloads import DELIVERY_COLUMNS, parse_deliveries
from tallyhouse.plans.corrections import append_deliveries
from tallyhouse.plans.detail import DEFAULT_FACT_OPTIONS, FactOptions
from tallyhouse.plans.history import write_history
from tallyhouse.plans.mart import INCREMENTAL_REFRESH, LedgerOptions
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.staging import get_last_staging_ids, upsert
from tallyhouse.runtime import checkpoint, run_concurrently, map_concurrently
from tallyhouse.sources.pages import (
    HAS_VALID_KEY,
    extract_documents,
    filter_collections,
    rejected,
)
from tallyhouse.sources.warehouse import Layer, Warehouse
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.tables import (
    API_PAGES,
    ARRIVAL_ORDER,
    DETAIL,
    DOCUMENT_QUARANTINE,
    FACT_QUARANTINE,
    RAW,
    STAGING,
    STAGING_TABLES,
)


def refresh_stream(options: LedgerOptions = INCREMENTAL_REFRESH) -> StreamJob:
    """Build a job that archives each batch of pages, then refreshes all layers from the scans completed so far."""
    return StreamJob(
        "refresh",
        API_PAGES,
        RAW,
        write_history,
        follow_up=partial(refresh, options=options),
    )


def staging_stream(warehouse: Warehouse) -> StreamJob:
    """Build a job that keeps the latest document per key in staging, even if pages arrive out of order."""
    return StreamJob(
        "staging",
        API_PAGES,
        STAGING,
        lambda pages, layer: _stage_batch(pages, layer, warehouse.open(DETAIL)),
    )


def fact_stream(options: FactOptions = DEFAULT_FACT_OPTIONS) -> StreamJob:
    """Build a job that appends each order and its fact once, from its first valid document with a delivery timestamp."""
    return StreamJob("facts", API_PAGES, DETAIL, partial(_load_facts, options=options))


def upsert_latest_documents(
    docs: DataFrame, collection: str, staging: Layer, last_ids: Mapping[str, int]
) -> DataFrame:
    """Upsert a collection's documents with valid keys unless a newer version is staged, and return the changed rows."""
    valid_docs = filter_collections(docs, collection).filter(HAS_VALID_KEY)
    return upsert(valid_docs, STAGING_TABLES[collection], staging, last_ids[collection])


def _stage_batch(pages: DataFrame, staging: Layer, detail: Layer) -> None:
    docs = checkpoint(extract_documents(pages))
    last_ids = get_last_staging_ids(STAGING_TABLES, staging, detail)
    run_concurrently(
        staging.spark,
        lambda: map_concurrently(
            staging.spark,
            last_ids,
            lambda name: upsert_latest_documents(docs, name, staging, last_ids),
        ),
        lambda: staging.append_unseen(DOCUMENT_QUARANTINE, rejected(docs)),
    )


def _load_facts(pages: DataFrame, detail: Layer, options: FactOptions) -> None:
    docs = checkpoint(
        parse_deliveries(
            extract_documents(filter_collections(pages, "deliveries")), "document"
        )
        .withColumn("rejection", F.coalesce("rejection", "reason"))
        .withColumn("document", F.expr(f"if({HAS_VALID_KEY}, NULL, document)"))
    )
    first_versions = (
        docs.filter(f"{HAS_VALID_KEY} AND delivery_ts IS NOT NULL")
        .groupBy("object_id")
        .agg(
            F.min_by(F.struct(*DELIVERY_COLUMNS), F.expr(ARRIVAL_ORDER)).alias("first")
        )
        .select("object_id", "first.*")
    )
    run_concurrently(
        detail.spark,
        lambda: append_deliveries(checkpoint(first_versions), detail, options),
        lambda: detail.append_unseen(FACT_QUARANTINE, rejected(docs)),
    )
