"""From landed responses of the paged source to documents.

One poll reads each collection in a *scan*: offsets 0, 50, 100 and so on, up to the first empty
array. A page is *good* if its status is 200 and its body a JSON array. A scan that reaches its empty
page over good pages alone is *complete*, and only then are its documents *confirmed*: half a listing
must not move a cursor past the half that was never read.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tallyhouse.functions.casts import to_time
from tallyhouse.functions.times import moment
from tallyhouse.operators.joins import is_broadcastable
from tallyhouse.operators.payloads import VALID_PAYLOAD_CONDITION, parse_deliveries
from tallyhouse.operators.skew import aggregate_for_skew_join
from tallyhouse.runtime import COMPACT_CODEC, checkpoint, materialize_to_parquet
from tallyhouse.tables import ARRIVAL_COLUMNS, PAGE_KEY, SCAN_KEY, STAGING_TABLES

PAGE_SIZE = 50
COLLECTIONS = tuple(STAGING_TABLES)
# A document can be staged if it has a key and, for a delivery, an order time.
HAS_VALID_KEY = "rejection IS NULL"
IS_PAGE_ALIGNED = f"page_offset >= 0 AND page_offset % {PAGE_SIZE} = 0"
# The pages that a scan went through before it stopped.
IS_WITHIN_SCAN = f"{IS_PAGE_ALIGNED} AND page_offset < stop_offset"

_RAW_KEY_EXPR = "if(collection = 'deliveries', fields.order_id, fields._id)"


def filter_collections(rows: DataFrame, *collections: str) -> DataFrame:
    """Keep the rows of the named collections, or of all known ones."""
    return rows.filter(F.col("collection").isin(*(collections or COLLECTIONS)))


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Replace each body by its number of ``documents``, which is null unless the page is good."""
    return (
        filter_collections(pages)
        .withColumn("documents", _document_count())
        .drop("body")
    )


def compute_scan_outcomes(summaries: DataFrame) -> DataFrame:
    """Return each scan's ``stop_offset``, the ``http_status`` found there and its ``outcome``.

    A scan can stop only at offset 0 or just after a page that landed. It does so at the least such
    offset without documents. That takes two aggregations and no walk, however long the scan.
    """
    places = f"stack(3, page_offset, true, 0L, false, try_add(page_offset, {PAGE_SIZE}), false)"
    offsets = (
        summaries.selectExpr(
            *SCAN_KEY, "http_status", "documents", f"{places} AS (page_offset, landed)"
        )
        .filter(IS_PAGE_ALIGNED)
        .groupBy(*PAGE_KEY)
        .agg(
            F.expr("bool_or(landed) AS landed"),
            F.expr("max(http_status) FILTER (WHERE landed) AS http_status"),
            F.expr("max(documents) FILTER (WHERE landed) AS documents"),
        )
    )
    stops = aggregate_for_skew_join(
        offsets.filter("(documents > 0) IS NOT TRUE"),
        SCAN_KEY,
        F.expr("min(page_offset) AS stop_offset"),
        *(
            F.expr(f"min_by({name}, page_offset) AS {name}")
            for name in ("landed", "http_status", "documents")
        ),
    )
    outcome = """CASE
        WHEN NOT landed THEN 'missing_page'
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN documents IS NULL THEN 'bad_body'
        ELSE 'complete' END AS outcome"""
    return stops.selectExpr(*SCAN_KEY, outcome, "stop_offset", "http_status")


def find_complete_scans(pages: DataFrame) -> DataFrame:
    """Return the complete scans, each with the offset of its closing page as ``stop_offset``."""
    return _filter_complete_scans(summarize_pages(pages))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Store each page of any collection once, with its ``elements`` and their number, ``documents``.

    This is the only time that a load reads or parses a body. Scans are then judged from the narrow columns.
    """
    parsed = pages.dropDuplicates(list(PAGE_KEY)).select(
        *PAGE_KEY, "polled_at", "http_status", _parse_elements()
    )
    return materialize_to_parquet(
        parsed.withColumn("documents", F.array_size("elements")),
        compression=COMPACT_CODEC,
    )


def find_new_scans(
    parsed: DataFrame, known_scans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the complete scans of :func:`parsed_pages` that are not known yet, and each ``document`` of theirs."""
    scans = checkpoint(
        _filter_complete_scans(parsed).join(known_scans, list(SCAN_KEY), "left_anti")
    )
    if is_broadcastable(scans):
        confirmed = parsed.join(F.broadcast(scans), list(SCAN_KEY)).filter(
            IS_WITHIN_SCAN
        )
    else:
        confirmed = parsed.join(
            get_confirmed_pages(parsed, scans), list(PAGE_KEY), "left_semi"
        )
    return scans, confirmed.select(
        *PAGE_KEY,
        "polled_at",
        F.posexplode("elements").alias("doc_position", "document"),
    )


def get_confirmed_pages(pages: DataFrame, scans: DataFrame | None = None) -> DataFrame:
    """Return the keys of the pages that the given complete scans, or all of them, went through."""
    scans = find_complete_scans(pages) if scans is None else scans
    return (
        pages.select(*PAGE_KEY)
        .distinct()
        .join(scans, list(SCAN_KEY))
        .filter(IS_WITHIN_SCAN)
        .select(*PAGE_KEY)
    )


def get_confirmed_documents(pages: DataFrame) -> DataFrame:
    """Return the :func:`documents` of the :func:`confirmed_pages`.

    Only page keys meet their scans. The bodies are shuffled once, by page, so even a first full load,
    which is one long scan, is parsed by all executors.
    """
    return _explode_pages(
        _deduplicate_successful_pages(pages).join(
            get_confirmed_pages(pages), list(PAGE_KEY), "left_semi"
        )
    )


def extract_documents(pages: DataFrame) -> DataFrame:
    """Return one row per element of a good page. A page that landed twice counts once.

    Besides its origin, a row has the JSON text as ``document``, the key as ``object_id``, a delivery's
    order time as ``update_ts``, and a ``rejection`` unless it is keyed.
    """
    return _explode_pages(_deduplicate_successful_pages(pages))


def parse_valid_deliveries(docs: DataFrame) -> DataFrame:
    """Keep the keyed deliveries whose fields can all be read, with their typed columns."""
    return parse_deliveries(
        filter_collections(docs, "deliveries").filter(HAS_VALID_KEY), "document"
    ).filter(VALID_PAYLOAD_CONDITION)


def rejected(docs: DataFrame) -> DataFrame:
    """Return the documents that are not keyed, each with its ``reason``."""
    unkeyed = docs.filter(f"NOT ({HAS_VALID_KEY})")
    return unkeyed.selectExpr(
        "collection", *ARRIVAL_COLUMNS, "rejection AS reason", "object_id", "document"
    )


def get_deliveries_between(
    pages: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the confirmed, keyed deliveries ordered within the bounds, which are optional and included."""
    docs = get_confirmed_documents(filter_collections(pages, "deliveries")).filter(
        HAS_VALID_KEY
    )
    return docs.filter(
        F.col("update_ts").between(
            moment(start or datetime.min), moment(end or datetime.max)
        )
    )


def with_envelope(elements: DataFrame) -> DataFrame:
    """Add ``object_id``, ``update_ts`` and ``rejection`` to each ``document`` of the three known collections."""
    rejection = f"""CASE
        WHEN fields IS NULL THEN 'not_object'
        WHEN {_RAW_KEY_EXPR} IS NULL THEN 'missing_key'
        WHEN object_id IS NULL THEN 'bad_key'
        WHEN collection = 'deliveries' AND fields.order_ts IS NULL THEN 'missing_order_ts'
        WHEN collection = 'deliveries' AND update_ts IS NULL THEN 'bad_order_ts' END AS rejection"""
    return (
        elements.select("*", _parse_key_fields())
        .select("*", _extract_envelope())
        .selectExpr("*", rejection)
        .drop("fields")
    )


def with_key_field(elements: DataFrame, key_field: str) -> DataFrame:
    """Add the columns of :func:`with_envelope`, with the field ``key_field`` as the key and without a time."""
    document = F.col("document")
    key = F.col("fields")[key_field]
    rejection = (
        F.when(F.isnull("fields"), "not_object")
        .when(key.isNull(), "missing_key")
        .when(F.isnull("object_id"), "bad_key")
    )
    return (
        elements.withColumn(
            "fields",
            F.explode(F.array(strict_json.parse_key_fields(document, [key_field]))),
        )
        .withColumn(
            "object_id",
            _valid_key_or_null(key, strict_json.is_string_field(document, key_field)),
        )
        .withColumns({"update_ts": moment(None), "rejection": rejection})
        .drop("fields")
    )


def _filter_complete_scans(summaries: DataFrame) -> DataFrame:
    return (
        compute_scan_outcomes(summaries)
        .filter("outcome = 'complete'")
        .select(*SCAN_KEY, "stop_offset")
    )


def _deduplicate_successful_pages(pages: DataFrame) -> DataFrame:
    return (
        filter_collections(pages)
        .filter("http_status = 200")
        .dropDuplicates(list(PAGE_KEY))
    )


def _explode_pages(pages: DataFrame) -> DataFrame:
    return with_envelope(pages.select(*PAGE_KEY, "polled_at", _explode_elements()))


def _valid_key_or_null(key: Column, is_string: Column) -> Column:
    """Keep the text of a key only if it was a string or an integer."""
    could_be_other_json = key.rlike(
        rf'^(?:[\[{{"]|(?:true|false|(?=-?\d++[.eE]){strict_json.NUMBER_PATTERN})\z)'
    )
    return F.when(~could_be_other_json, key).when(is_string, key)


@cache
def _parse_elements() -> Column:
    return F.when(
        F.col("http_status") == 200, strict_json.elements(F.col("body"))
    ).alias("elements")


@cache
def _document_count() -> Column:
    return F.when(F.col("http_status") == 200, strict_json.array_length(F.col("body")))


@cache
def _explode_elements() -> Column:
    return F.posexplode(strict_json.elements(F.col("body"))).alias(
        "doc_position", "document"
    )


@cache
def _parse_key_fields() -> Column:
    """Generate ``fields``. As a generator, the parse is not copied into the filters that follow."""
    fields = strict_json.parse_key_fields(
        F.col("document"), ("_id", "order_id", "order_ts")
    )
    return F.explode(F.array(fields)).alias("fields")


@cache
def _extract_envelope() -> Column:
    """Generate ``object_id`` and ``update_ts``."""
    is_delivery = F.col("collection") == "deliveries"
    key = F.expr(_RAW_KEY_EXPR)
    document = F.col("document")
    is_string = F.when(
        is_delivery, strict_json.is_string_field(document, "order_id")
    ).otherwise(strict_json.is_string_field(document, "_id"))
    object_id = _valid_key_or_null(key, is_string)
    update_ts = F.when(is_delivery, to_time(F.col("fields.order_ts")))
    return F.inline(
        F.array(F.struct(object_id.alias("object_id"), update_ts.alias("update_ts")))
    )
