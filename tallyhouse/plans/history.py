"""Archive unmodified API responses in the raw layer, and derive snapshots and name history from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import moment
from tallyhouse.operators.ordered import extract_versions
from tallyhouse.operators.payloads import parse_dimension_members
from tallyhouse.operators.upsert import get_latest_per_key
from tallyhouse.sources.pages import (
    HAS_VALID_KEY,
    get_confirmed_documents,
    extract_documents,
    filter_collections,
)
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import (
    API_PAGES,
    ARRIVAL_COLUMNS,
    ARRIVAL_ORDER,
    COURIER_NAMES,
    PAGE_KEY,
)


def archive_pages(pages: DataFrame, raw: Layer) -> None:
    """Append the pages that are not yet archived, including failed ones, with their bodies unchanged."""
    write_history(pages, raw)
    raw.publish()


def write_history(pages: DataFrame, raw: Layer) -> None:
    """Write the pages for :func:`archive_pages`. The caller is responsible for publishing."""
    raw.append_unseen(API_PAGES, pages.dropDuplicates(list(PAGE_KEY)))


def get_source_snapshots(
    history: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return the latest source document per key as of each given timestamp.

    Documents from incomplete scans are included, since the source did return them. The history is parsed
    once for all timestamps.
    """
    docs = extract_documents(
        history.filter(F.col("polled_at") <= moment(max(as_of_times)))
    ).filter(HAS_VALID_KEY)
    docs_as_of = docs.withColumn(
        "as_of", F.explode(F.array(*map(moment, set(as_of_times))))
    ).filter("polled_at <= as_of")
    key_columns = ["as_of", "collection", "object_id"]
    latest = get_latest_per_key(
        docs_as_of,
        key_columns,
        F.expr("min(polled_at) AS first_seen"),
        F.expr("max(polled_at) AS last_seen"),
    )
    return latest.selectExpr(
        *key_columns,
        *ARRIVAL_COLUMNS,
        "document",
        "first_seen",
        "last_seen",
        "documents_merged AS times_seen",
    )


def build_name_history(pages: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of courier names. Reverting to an earlier name creates a new version."""
    couriers = parse_dimension_members(
        get_confirmed_documents(filter_collections(pages, "couriers")).filter(
            HAS_VALID_KEY
        ),
        "document",
    )
    names_per_poll = couriers.groupBy("object_id", "polled_at").agg(
        F.expr(f"max_by(name, {ARRIVAL_ORDER}) AS name")
    )
    versions = extract_versions(names_per_poll, ["object_id"], ["polled_at"], ["name"])
    next_versions = versions.selectExpr(
        "object_id", "version_no - 1 AS version_no", "polled_at AS valid_to"
    )
    return versions.join(next_versions, ["object_id", "version_no"], "left").selectExpr(
        "object_id", "version_no", "name", "polled_at AS valid_from", "valid_to"
    )


def rebuild_name_history(pages: DataFrame, detail: Layer) -> None:
    """Overwrite the stored history of courier names."""
    detail.replace(COURIER_NAMES, build_name_history(pages))
    detail.publish()
