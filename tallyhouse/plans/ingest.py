"""Generic full loads for any collection and key field, so a new or renamed key requires no code change."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tallyhouse.plans.peaks import HighWaterMarks
from tallyhouse.plans.staging import upsert
from tallyhouse.runtime import checkpoint, run_concurrently, map_concurrently
from tallyhouse.sources.pages import (
    HAS_VALID_KEY,
    with_key_field,
    find_new_scans,
    filter_collections,
    parse_pages,
    rejected,
)
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import DOCUMENT_QUARANTINE, STAGED_SCANS, STG_COURIERS, Table


@dataclass(frozen=True)
class FullLoad:
    """A collection and the key field of its documents. Each pair has its own set of tables."""

    collection: str
    key_field: str

    @property
    def table(self) -> Table:
        """The staging table with the latest document per key."""
        return self._own(STG_COURIERS, "stg")

    @property
    def quarantine(self) -> Table:
        """The table of documents whose key field is neither a string nor an integer."""
        return self._own(DOCUMENT_QUARANTINE, "quarantine")

    @property
    def scans(self) -> Table:
        """The table of scans that have already been loaded."""
        return self._own(STAGED_SCANS, "scans")

    def _own(self, template: Table, prefix: str) -> Table:
        """Copy ``template`` under this load's name. A hash suffix prevents collisions between sanitized names."""
        sanitized_name = re.sub(
            "[^a-z0-9_]", "_", f"{self.collection}_by_{self.key_field}".lower()
        )[:80]
        digest = hashlib.sha256(
            json.dumps([self.collection, self.key_field]).encode()
        ).hexdigest()[:12]
        return replace(template, name=f"{prefix}_{sanitized_name}_{digest}")


def ingest(
    pages: DataFrame, staging: Layer, loads: Collection[FullLoad]
) -> dict[FullLoad, DataFrame]:
    """Upsert the confirmed documents of each load's collection, publish atomically, and return the changes per load.

    No time filter or cursor is applied. Each load processes a scan only once, so reruns are idempotent. Loads
    share only the page parsing, and produce the same rows whether they run together or separately.
    """
    spark = staging.spark
    parsed = parse_pages(
        filter_collections(pages, *(load.collection for load in loads))
    )

    def run_load(load: FullLoad) -> DataFrame:
        scans, elements = find_new_scans(
            filter_collections(parsed, load.collection), staging.read(load.scans)
        )
        docs = checkpoint(with_key_field(elements, load.key_field))
        changes, _, _ = run_concurrently(
            spark,
            lambda: upsert(
                docs.filter(HAS_VALID_KEY),
                load.table,
                staging,
                HighWaterMarks.of(staging, load.table).last_id(),
            ),
            lambda: staging.append(load.quarantine, rejected(docs)),
            lambda: staging.append(load.scans, scans),
        )
        return changes

    changes_by_load = map_concurrently(spark, dict.fromkeys(loads), run_load)
    staging.publish()
    return changes_by_load
