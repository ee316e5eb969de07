"""Streaming jobs that monitor source availability and late-arriving deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import MIN_TIMESTAMP, truncate_to_hour, moment
from tallyhouse.operators.joins import unseen
from tallyhouse.operators.ordered import running_max, add_preceding_aggregates
from tallyhouse.operators.skew import HotKeys
from tallyhouse.runtime import checkpoint, run_concurrently
from tallyhouse.sources.pages import (
    extract_documents,
    summarize_pages,
    parse_valid_deliveries,
)
from tallyhouse.sources.warehouse import Layer, get_partition_names
from tallyhouse.streaming.runner import StreamJob
from tallyhouse.tables import (
    API_PAGES,
    ARRIVAL_ORDER,
    LATE_DELIVERIES,
    POLL_HIGH_WATER_MARKS,
    SOURCE_HEALTH,
    TIMELY_DELIVERIES,
)

HEALTH_COUNTS = {
    "responses": "count(*)",
    "failed": "count_if(http_status IS DISTINCT FROM 200)",
    "malformed": "count_if(http_status = 200 AND documents IS NULL)",
    "documents": "sum(coalesce(documents, 0))",
}


def health_stream() -> StreamJob:
    """Build a job that counts responses, failures and documents per collection and hour, ignoring duplicate pages."""
    return StreamJob(
        "health",
        API_PAGES,
        SOURCE_HEALTH.layer,
        _update_health_counts,
        aggregate=_summarize_new_pages,
    )


def lateness_stream() -> StreamJob:
    """Build a job that classifies deliveries as timely or late, by whether a timestamp cursor would load them.

    Pages must arrive in poll time order. The high-water mark is tracked per poll time rather than per
    micro-batch, so the result does not depend on batch boundaries.
    """
    return StreamJob("lateness", API_PAGES, LATE_DELIVERIES.layer, _classify_deliveries)


def _summarize_new_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate a stream of pages, emitting each page's summary in the first micro-batch that contains it.

    Duplicates can arrive arbitrarily late, so there is no watermark; the state is only a few numbers per page.
    Unlike ``dropDuplicates``, an aggregation combines large numbers of duplicates before the shuffle.
    """
    summaries = summarize_pages(pages)
    return (
        summaries.withColumn("batch_time", F.current_timestamp())
        .groupBy(summaries.columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
    )


def _update_health_counts(summaries: DataFrame, layer: Layer) -> None:
    batch_counts_df = checkpoint(
        summaries.groupBy(
            "collection", truncate_to_hour("polled_at").alias("hour_start")
        ).agg(
            *(
                F.expr(count_expr).alias(name)
                for name, count_expr in HEALTH_COUNTS.items()
            )
        )
    )
    if partitions := get_partition_names(SOURCE_HEALTH, batch_counts_df):
        grouped = (
            layer.read_partitions(SOURCE_HEALTH, partitions)
            .unionByName(batch_counts_df)
            .groupBy(*SOURCE_HEALTH.key)
        )
        layer.replace_partitions(
            SOURCE_HEALTH,
            partitions,
            grouped.agg(*(F.sum(name).alias(name) for name in HEALTH_COUNTS)),
        )


def _classify_deliveries(pages: DataFrame, layer: Layer) -> None:
    first_seen_df = checkpoint(
        parse_valid_deliveries(extract_documents(pages))
        .filter("delivery_ts IS NOT NULL")
        .groupBy("object_id")
        .agg(F.expr(f"min(struct(polled_at, {ARRIVAL_ORDER}, delivery_ts)) AS first"))
        .select("object_id", "first.polled_at", "first.delivery_ts")
    )
    existing_df = layer.read(TIMELY_DELIVERIES).unionByName(layer.read(LATE_DELIVERIES))
    new_df = checkpoint(unseen(first_seen_df, existing_df, "object_id"))
    poll_max_df = (
        POLL_HIGH_WATER_MARKS.conform(new_df)
        .unionByName(layer.read(POLL_HIGH_WATER_MARKS))
        .groupBy("polled_at")
        .agg(F.max("delivery_ts").alias("delivery_ts"))
    )
    prior_max_df = checkpoint(
        add_preceding_aggregates(
            poll_max_df,
            [],
            ["polled_at"],
            earlier_peak=running_max(F.col("delivery_ts")),
        )
    )
    high_water_mark = F.greatest("earlier_peak", moment(MIN_TIMESTAMP)).alias(
        "high_water_mark"
    )
    joined_df = HotKeys.of(new_df, "polled_at").join(
        new_df, prior_max_df.select("polled_at", high_water_mark), spread_by="object_id"
    )
    run_concurrently(
        layer.spark,
        lambda: layer.append(
            LATE_DELIVERIES, joined_df.filter("delivery_ts <= high_water_mark")
        ),
        lambda: layer.append(
            TIMELY_DELIVERIES, joined_df.filter("delivery_ts > high_water_mark")
        ),
        lambda: layer.replace(POLL_HIGH_WATER_MARKS, poll_max_df),
    )
