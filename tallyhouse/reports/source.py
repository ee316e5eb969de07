"""Source monitoring reports: outages, arrival lag, corrections, deleted keys and schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.cursors import CursorStore
from tallyhouse.operators.joins import union_all, unseen, find_duplicate_candidates
from tallyhouse.operators.ordered import extract_versions
from tallyhouse.operators.payloads import DELIVERY_FIELDS
from tallyhouse.runtime import checkpoint
from tallyhouse.sources.pages import (
    HAS_VALID_KEY,
    IS_WITHIN_SCAN,
    get_confirmed_documents,
    get_confirmed_pages,
    extract_documents,
    filter_collections,
    summarize_pages,
    compute_scan_outcomes,
    parse_valid_deliveries,
)
from tallyhouse.tables import ARRIVAL_COLUMNS, ARRIVAL_ORDER, PAGE_KEY, SCAN_KEY

LAG_THRESHOLDS = {
    "over_15_minutes": "15 MINUTES",
    "over_1_hour": "1 HOUR",
    "over_1_day": "1 DAY",
}
# Columns that affect courier payouts, keyed by their name in the change feed.
PAYOUT_FIELDS = {"sum": "order_sum", "tip_sum": "tip_sum", "rating": "rating"}


def audit_scans(pages: DataFrame) -> DataFrame:
    """Report each scan's outcome, stop offset, HTTP status, document counts and ignored pages."""
    summaries = checkpoint(summarize_pages(pages).dropDuplicates(list(PAGE_KEY)))
    # Group by a struct so the aggregation does not reuse the join's partitioning and a skewed scan can be split.
    scan_struct = F.struct(*SCAN_KEY, "outcome", "stop_offset", "http_status").alias(
        "scan"
    )
    return (
        summaries.drop("http_status")
        .join(compute_scan_outcomes(summaries), list(SCAN_KEY))
        .groupBy(scan_struct)
        .agg(
            F.expr(f"sum(if({IS_WITHIN_SCAN}, documents, 0)) AS documents_read"),
            F.expr(
                f"sum(if({IS_WITHIN_SCAN} AND outcome = 'complete', documents, 0)) AS documents_confirmed"
            ),
            F.expr(
                f"count_if(NOT ({IS_WITHIN_SCAN}) AND page_offset <> stop_offset) AS ignored_pages"
            ),
        )
        .select("scan.*", "documents_read", "documents_confirmed", "ignored_pages")
    )


def find_missed_deliveries(
    pages: DataFrame,
    staged_deliveries: DataFrame,
    facts: DataFrame,
    cursors: CursorStore,
) -> DataFrame:
    """Find orders returned by the source that are missing from the warehouse and that staging would skip.

    These orders are excluded from payouts until their time range is backfilled or refetched. ``reason`` comes
    from the order's latest document: ``dated_ahead`` (of its poll), ``before_cursor`` or ``broken_scan``.
    """
    pages = filter_collections(pages, "deliveries")
    reason_expr = """CASE
        WHEN update_ts > polled_at THEN 'dated_ahead'
        WHEN NOT in_window THEN 'before_cursor'
        WHEN confirmed IS NULL THEN 'broken_scan' END AS reason"""
    skipped_orders = checkpoint(
        extract_documents(pages)
        .filter(HAS_VALID_KEY)
        .join(
            get_confirmed_pages(pages).withColumn("confirmed", F.lit(True)),
            list(PAGE_KEY),
            "left",
        )
        .withColumn("in_window", cursors.in_poll_window())
        .selectExpr("*", reason_expr)
        .groupBy("object_id")
        .agg(
            F.expr(
                f"max_by(struct(reason, update_ts AS order_ts, polled_at), {ARRIVAL_ORDER}) AS last"
            ),
            F.expr("count(*) AS times_seen"),
            F.expr("bool_or(reason IS NULL) AS counts"),
        )
        .filter("NOT counts")
        .select("object_id", "last.*", "times_seen")
    )
    return unseen(
        skipped_orders,
        staged_deliveries.select("object_id").union(facts.select("delivery_key")),
        "object_id",
    )


def compute_arrival_lag(pages: DataFrame) -> DataFrame:
    """Summarize, per poll date, the lag between an order's delivery and its first appearance in the source."""
    first_seen = (
        _get_confirmed_deliveries(pages)
        .filter("delivery_ts IS NOT NULL")
        .groupBy("object_id")
        .agg(
            F.expr(f"min_by(struct(polled_at, delivery_ts), {ARRIVAL_ORDER}) AS first")
        )
        .select("first.*")
    )
    return first_seen.groupBy(F.col("polled_at").cast("date").alias("poll_date")).agg(
        F.count("*").alias("deliveries"),
        *(
            F.expr(f"count_if(polled_at - delivery_ts > INTERVAL {lag}) AS {name}")
            for name, lag in LAG_THRESHOLDS.items()
        ),
        F.max(seconds_between(F.col("delivery_ts"), F.col("polled_at"))).alias(
            "max_lag_seconds"
        ),
    )


def build_change_feed(pages: DataFrame) -> DataFrame:
    """Return one row per change to an order's sum, tip or rating, with the old and new values."""
    tracked_columns = list(PAYOUT_FIELDS.values())
    docs = checkpoint(
        _get_confirmed_deliveries(pages).select(
            "object_id", *ARRIVAL_COLUMNS, "polled_at", *tracked_columns
        )
    )
    versions = extract_versions(
        find_duplicate_candidates(docs, "object_id"),
        ["object_id"],
        ARRIVAL_COLUMNS,
        tracked_columns,
    )
    select_exprs = ["object_id", "version_no - 1 AS change_no", "polled_at"]
    for name, column in PAYOUT_FIELDS.items():
        select_exprs += [f"previous.{column} AS old_{name}", f"{column} AS new_{name}"]
    return versions.filter("version_no > 1").selectExpr(*select_exprs)


def find_deleted_keys(
    pages: DataFrame, staged_by_collection: Mapping[str, DataFrame]
) -> DataFrame:
    """Find staged keys that are missing from their collection's latest listing.

    A collection without a confirmed listing yields no rows, so an outage is not reported as a deletion.
    """
    listed_docs = get_confirmed_documents(
        filter_collections(pages, *staged_by_collection)
    ).filter(HAS_VALID_KEY)
    last_seen = checkpoint(
        listed_docs.groupBy("collection", "object_id").agg(
            F.max("polled_at").alias("last_seen")
        )
    )
    # Safe to broadcast: at most one row per collection in ``staged_by_collection``.
    latest_listings = F.broadcast(
        last_seen.groupBy("collection").agg(F.max("last_seen").alias("last_listing"))
    )
    staged_keys = union_all(
        df.select(F.lit(collection).alias("collection"), "object_id", "id")
        for collection, df in staged_by_collection.items()
    )
    return (
        staged_keys.join(latest_listings, "collection")
        .join(last_seen, ["collection", "object_id"], "left")
        .filter("last_seen IS DISTINCT FROM last_listing")
        .drop("last_listing")
    )


def profile_payload_fields(staged_deliveries: DataFrame) -> DataFrame:
    """Count payloads per top-level field and JSON type, with first-seen and last-seen timestamps."""
    shape_stats = checkpoint(
        staged_deliveries.select(
            "update_ts", strict_json.shape(F.col("object_value")).alias("shape")
        )
        .groupBy("shape")
        .agg(
            F.count("*").alias("payloads"),
            F.min("update_ts").alias("first"),
            F.max("update_ts").alias("last"),
        )
    ).filter("shape IS NOT NULL")
    return (
        shape_stats.select("*", F.inline(strict_json.get_field_types(F.col("shape"))))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("payloads").alias("payloads"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .select(
            "field_name",
            "json_type",
            "payloads",
            (F.col("payloads") / shape_stats.agg(F.sum("payloads")).scalar()).alias(
                "share"
            ),
            "first_seen",
            "last_seen",
            F.col("field_name").isin(*DELIVERY_FIELDS).alias("expected"),
        )
    )


def _get_confirmed_deliveries(pages: DataFrame) -> DataFrame:
    return parse_valid_deliveries(
        get_confirmed_documents(filter_collections(pages, "deliveries"))
    )
