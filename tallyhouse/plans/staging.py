"""Load source API pages into the staging layer.

Every scan is a full snapshot of couriers or restaurants; deliveries are loaded incrementally from the
saved cursor. Rows are never deleted. Incomplete scans are skipped, so an outage of one collection
neither corrupts its table nor blocks the others. Scans may complete out of order: a document never
overwrites one that arrived after it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cursors import DELIVERIES_CURSOR, CursorStore
from tallyhouse.operators.joins import is_broadcastable, untouched
from tallyhouse.operators.ordered import RunningAggregate, add_preceding_aggregates
from tallyhouse.operators.skew import HotKeys
from tallyhouse.operators.upsert import greatest_id, compute_upsert_changes
from tallyhouse.plans.peaks import HighWaterMarks
from tallyhouse.runtime import checkpoint, run_concurrently, map_concurrently
from tallyhouse.sources.pages import (
    COLLECTIONS,
    HAS_VALID_KEY,
    get_deliveries_between,
    find_new_scans,
    filter_collections,
    parse_pages,
    rejected,
    with_envelope,
)
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import (
    API_PAGES,
    ARCHIVED_DELIVERIES,
    DDS_CURSORS,
    DOCUMENT_QUARANTINE,
    FACTS,
    FOREIGN_KEYS,
    MEMBER_SOURCES,
    POLL_CURSORS,
    SCAN_KEY,
    STAGED_SCANS,
    STAGING_TABLES,
    STG_CURSORS,
    STG_DELIVERIES,
    Table,
)


@dataclass(frozen=True)
class StagingRun:
    """A staging run whose data is written but not yet committed.

    Both dicts are keyed by collection: ``changes`` holds the upserted rows, and ``last_ids`` the id after
    which new surrogate ids were assigned.
    """

    staging: Layer
    cursors: CursorStore
    changes: dict[str, DataFrame]
    last_ids: dict[str, int]
    next_cursor: datetime | None

    def commit(self) -> StagingRun:
        """Log the deliveries cursor, if any delivery was eligible, and publish it together with the data."""
        if self.next_cursor is not None:
            cursor_entry = self.cursors.entries(
                self.staging.spark, {DELIVERIES_CURSOR: self.next_cursor}
            )
            self.staging.append(STG_CURSORS, cursor_entry)
        self.staging.publish()
        return self


def load_staging(
    pages: DataFrame,
    staging: Layer,
    detail: Layer,
    collections: Sequence[str] = COLLECTIONS,
) -> StagingRun:
    """Upsert the documents of the complete scans in ``pages`` into staging, and publish.

    ``detail`` is only read, to keep new ids from colliding with those it already uses. Each scan is
    staged once, so the load is idempotent.
    """
    return write_staging(pages, staging, detail, collections).commit()


def stage_new_history(
    raw: Layer, staging: Layer, detail: Layer, collections: Sequence[str] = COLLECTIONS
) -> StagingRun:
    """Run :func:`load_staging` incrementally, on the polls with new pages in the raw layer since the last run.

    Their earlier pages are reread, so a scan that spans several batches is staged once it is complete. If the
    cursor has advanced in the meantime, the scan is filtered by the cursor in effect when it began.
    """
    mark_keys = [f"{API_PAGES.name}.{name}" for name in collections]
    new_pages = filter_collections(
        raw.read(API_PAGES, since=min(staging.marks.get(key, 0) for key in mark_keys)),
        *collections,
    )
    first_poll_id, last_poll_id = new_pages.selectExpr(
        "min(poll_id)", "max(poll_id) FILTER (WHERE collection = 'deliveries')"
    ).first()
    last_seen_poll_id = staging.marks.get(POLL_CURSORS.name)
    poll_filter = F.col("poll_id") >= F.lit(first_poll_id)
    has_late_pages = (
        None not in (first_poll_id, last_seen_poll_id)
        and first_poll_id <= last_seen_poll_id
    )
    poll_cursors = (
        staging.read(POLL_CURSORS).filter(poll_filter) if has_late_pages else None
    )
    run = write_staging(
        raw.read(API_PAGES).filter(poll_filter),
        staging,
        detail,
        collections,
        poll_cursors,
    )
    if last_poll_id is not None and (
        last_seen_poll_id is None or last_poll_id > last_seen_poll_id
    ):
        cursor_columns = {
            "poll_id": F.lit(last_poll_id),
            "cursor_ts": run.cursors.deliveries_from(),
        }
        staging.append(
            POLL_CURSORS,
            staging.spark.range(0, 1, numPartitions=1).withColumns(cursor_columns),
        )
        staging.marks[POLL_CURSORS.name] = last_poll_id
    staging.marks.update(dict.fromkeys(mark_keys, raw.version))
    return run.commit()


def write_staging(
    pages: DataFrame,
    staging: Layer,
    detail: Layer,
    collections: Sequence[str] = COLLECTIONS,
    poll_cursors: DataFrame | None = None,
) -> StagingRun:
    """Write the data for :func:`load_staging`; committing the returned run logs the cursor and publishes.

    ``poll_cursors`` holds rows of ``POLL_CURSORS``, for scans that began before the cursor reached its current value.
    """
    spark = staging.spark

    def read_unstaged_scans() -> tuple[DataFrame, DataFrame]:
        candidate_pages = filter_collections(pages, *collections)
        staged_scans = staging.read(STAGED_SCANS)
        if staging.folders(STAGED_SCANS):
            candidate_pages = untouched(candidate_pages, staged_scans, *SCAN_KEY)
        new_scans, elements = find_new_scans(parse_pages(candidate_pages), staged_scans)
        return new_scans, checkpoint(with_envelope(elements))

    (scans, docs), cursors, last_ids = run_concurrently(
        spark,
        read_unstaged_scans,
        lambda: CursorStore.read(staging.read(STG_CURSORS)),
        lambda: get_last_staging_ids(collections, staging, detail),
    )
    in_window = cursors.in_poll_window()
    if poll_cursors is not None:
        docs = checkpoint(_with_start_cursors(docs, scans, poll_cursors))
        in_window = cursors.in_poll_window(F.col("start_cursor"))
    eligible_docs = docs.filter(HAS_VALID_KEY).filter(
        (F.col("collection") != "deliveries") | in_window
    )

    def upsert_collection(name: str) -> DataFrame:
        return upsert(
            filter_collections(eligible_docs, name),
            STAGING_TABLES[name],
            staging,
            last_ids[name],
        )

    changes, next_cursor, _, _ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, collections, upsert_collection),
        lambda: eligible_docs.agg(F.max("update_ts")).first()[0],
        lambda: staging.append_unseen(DOCUMENT_QUARANTINE, rejected(docs)),
        lambda: staging.append(STAGED_SCANS, scans),
    )
    return StagingRun(staging, cursors, changes, last_ids, next_cursor)


def backfill_deliveries(
    pages: DataFrame,
    staging: Layer,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Upsert the deliveries ordered between ``start`` and ``end``, without reading or advancing the cursor.

    Returns the upserted rows.
    """
    docs, last_ids = run_concurrently(
        staging.spark,
        lambda: checkpoint(get_deliveries_between(pages, start, end)),
        lambda: get_last_staging_ids(["deliveries"], staging),
    )
    changes = upsert(
        docs, STG_DELIVERIES, staging, last_ids["deliveries"], only_later=False
    )
    staging.publish()
    return changes


def upsert(
    docs: DataFrame, table: Table, staging: Layer, last_id: int, only_later: bool = True
) -> DataFrame:
    """Merge keyed documents into one staging table, without publishing, and return the changed rows.

    ``last_id`` must be at least the table's maximum id.
    """
    has_archive = table is STG_DELIVERIES and staging.folders(ARCHIVED_DELIVERIES)
    archive = staging.read(ARCHIVED_DELIVERIES) if has_archive else None
    changes = compute_upsert_changes(
        staging.read(table), docs, last_id, only_later, archive
    )
    _, max_id = run_concurrently(
        staging.spark,
        lambda: staging.merge(
            table, changes.withColumn("revision", F.lit(staging.version + 1))
        ),
        lambda: greatest_id(changes.select("id")),
    )
    HighWaterMarks(
        staging, table, {"id": max(max_id, last_id)}, frozenset(staging.folders(table))
    ).note()
    return changes


def get_last_staging_ids(
    collections: Collection[str], staging: Layer, detail: Layer | None = None
) -> dict[str, int]:
    """Return, per collection, the id after which its staging table can assign new surrogate ids.

    Archived deliveries keep their ids. Courier and restaurant ids carry over to their dimensions, so a new id
    must exceed the dimension load's cursor and must not collide with a dimension row or an orphaned fact.
    """
    tables = [STAGING_TABLES[name] for name in collections]
    has_detail = detail is not None and detail.version
    dimension_by_source = {
        source: dimension
        for dimension, source in MEMBER_SOURCES.items()
        if has_detail and source in tables
    }
    layer_by_table = dict.fromkeys([*tables, ARCHIVED_DELIVERIES], staging)
    layer_by_table |= dict.fromkeys(
        [*dimension_by_source.values(), FACTS] if dimension_by_source else [], detail
    )
    high_water_marks, cursors = run_concurrently(
        staging.spark,
        lambda: map_concurrently(
            staging.spark,
            layer_by_table,
            lambda table: HighWaterMarks.of(layer_by_table[table], table),
        ),
        lambda: (
            CursorStore.read(detail.read(DDS_CURSORS)).values
            if dimension_by_source
            else {}
        ),
    )
    max_reserved_ids = {
        STG_DELIVERIES: high_water_marks[ARCHIVED_DELIVERIES].last_id()
    } | {
        source: max(
            high_water_marks[dimension].last_id(),
            high_water_marks[FACTS].last_id(FOREIGN_KEYS[dimension]),
            cursors[dimension.name],
        )
        for source, dimension in dimension_by_source.items()
    }
    return {
        name: max(high_water_marks[table].last_id(), max_reserved_ids.get(table, 0))
        for name, table in zip(collections, tables, strict=True)
    }


def _with_start_cursors(
    docs: DataFrame, scans: DataFrame, poll_cursors: DataFrame
) -> DataFrame:
    """Add ``start_cursor``, the cursor of the first previous run that saw the document's poll or a later one, if any."""
    polls = filter_collections(scans, "deliveries").selectExpr(
        "poll_id", "true AS is_scan"
    )
    timeline = polls.unionByName(poll_cursors, allowMissingColumns=True).withColumn(
        "age", F.bitwise_not("poll_id")
    )
    with_cursors = add_preceding_aggregates(
        timeline,
        [],
        ["age", "is_scan"],
        start_cursor=RunningAggregate(F.col("cursor_ts"), F.min, F.least),
    )
    start_cursors = with_cursors.filter("is_scan").select("poll_id", "start_cursor")
    if is_broadcastable(scans):
        return docs.join(F.broadcast(start_cursors), "poll_id", "left")
    return HotKeys.of(docs, "poll_id").join(
        docs, start_cursors, "left", spread_by="page_offset"
    )
