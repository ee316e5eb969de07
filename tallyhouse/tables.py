"""Warehouse table definitions: schemas, keys and partitioning.

Data flows through four layers. ``raw`` stores unmodified source responses, ``stg`` the latest
payload per business key, ``dds`` a typed star schema and ``cdm`` the data marts built on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.casts import MONEY, MONEY_TOTAL, RATING
from tallyhouse.functions.times import CUTOFF_DAYS, PERIOD_COLUMNS

RAW = "raw"
STAGING = "stg"
DETAIL = "dds"
MART = "cdm"
# Some streams have a dedicated layer so that they can run concurrently with the batch jobs.
FACT_LEDGER, PAGE_LEDGER, LATENESS, HEALTH = STREAM_LAYERS = (
    "fact_ledger",
    "page_ledger",
    "lateness",
    "health",
)
# Export validation reports use a separate layer because they are written even if the export is rejected.
ADOPTION = "adoption"
ID = "bigint"
INT = "int"
COUNT = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``key`` is the merge key. ``partition`` is a SQL expression for a row's partition and must never
    be null. A merge that moves a key to another partition must delete it from the old one.
    """

    name: str
    layer: str
    columns: dict[str, str]
    key: tuple[str, ...] = ("id",)
    partition: str = "'all'"

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path_in(self, data_dir: str) -> str:
        """Return this table's Parquet path in an export directory."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from an export directory using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path_in(data_dir))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


def month_partition_expr(date_expr: str) -> str:
    """Return a SQL expression that partitions a date or timestamp by calendar month."""
    return f"if({date_expr} IS NULL, 'none', concat(year({date_expr}), '-', lpad(month({date_expr}), 2, '0')))"


# New keys get the highest IDs and corrections affect recent keys, so an upsert rewrites few partitions.
_BY_ID_BLOCK = "id DIV 20000000"
_BY_DELIVERY_PERIOD = month_partition_expr(
    f"date_sub(CAST(delivery_ts AS date), {CUTOFF_DAYS})"
)
_BY_PERIOD = (
    "coalesce(concat(settlement_year, '-', lpad(settlement_month, 2, '0')), 'none')"
)
_BY_POLL_MONTH = month_partition_expr("polled_at")

# Raw layer

SCAN_KEY = ("collection", "poll_id")
PAGE_KEY = (*SCAN_KEY, "page_offset")

API_PAGES = Table(
    "api_pages",
    RAW,
    {
        "poll_id": ID,
        "collection": TEXT,
        "page_offset": ID,
        "polled_at": TIME,
        "http_status": INT,
        "body": TEXT,
    },
    key=PAGE_KEY,
    partition=_BY_POLL_MONTH,
)
# Log of the pages that landed in a stream's input directory, with arrival times. May contain duplicate pages.
STREAMED_PAGES = Table(
    "streamed_pages",
    RAW,
    {**API_PAGES.columns, "landed_at": TIME},
    key=(*PAGE_KEY, "landed_at"),
)

# Staging layer

# Document lineage columns. Sorting by them in this order gives the arrival order.
_ARRIVAL_SCHEMA = {"poll_id": ID, "page_offset": ID, "doc_position": INT}
ARRIVAL_COLUMNS = tuple(_ARRIVAL_SCHEMA)
ARRIVAL_ORDER = f"struct({', '.join(ARRIVAL_COLUMNS)})"

# Only deliveries have an update_ts. The revision is the layer version that last wrote the row; rows
# imported from an export have null revision and arrival columns.
_STAGING_SCHEMA = {
    "id": ID,
    "object_id": TEXT,
    "object_value": TEXT,
    "update_ts": TIME,
    **_ARRIVAL_SCHEMA,
    "revision": INT,
}
_CURSOR_LOG_SCHEMA = {"id": ID, "workflow_key": TEXT, "workflow_settings": TEXT}

STG_COURIERS = Table("stg_couriers", STAGING, _STAGING_SCHEMA, partition=_BY_ID_BLOCK)
STG_RESTAURANTS = Table(
    "stg_restaurants", STAGING, _STAGING_SCHEMA, partition=_BY_ID_BLOCK
)
STG_DELIVERIES = Table(
    "stg_deliveries", STAGING, _STAGING_SCHEMA, partition=_BY_ID_BLOCK
)
ARCHIVED_DELIVERIES = Table(
    "archived_deliveries", STAGING, _STAGING_SCHEMA, partition=_BY_ID_BLOCK
)
STG_CURSORS = Table("stg_cursors", STAGING, _CURSOR_LOG_SCHEMA)
STAGED_SCANS = Table(
    "staged_scans",
    STAGING,
    {"collection": TEXT, "poll_id": ID, "stop_offset": ID},
    key=SCAN_KEY,
)
# For each staging run, the latest poll it read a deliveries page from and the run's starting cursor.
POLL_CURSORS = Table(
    "poll_cursors", STAGING, {"poll_id": ID, "cursor_ts": TIME}, key=("poll_id",)
)
DOCUMENT_QUARANTINE = Table(
    "document_quarantine",
    STAGING,
    {
        "collection": TEXT,
        **_ARRIVAL_SCHEMA,
        "reason": TEXT,
        "object_id": TEXT,
        "document": TEXT,
    },
    key=("collection", *ARRIVAL_COLUMNS),
)
STAGING_TABLES = {
    "couriers": STG_COURIERS,
    "restaurants": STG_RESTAURANTS,
    "deliveries": STG_DELIVERIES,
}

# Detail layer

_MEMBER_SCHEMA = {"id": ID, "object_id": TEXT, "name": TEXT}
_DELIVERY_SCHEMA = {
    "delivery_ts": TIME,
    "tip_sum": MONEY,
    "rating": RATING,
    "address": TEXT,
}
_ORDER_SCHEMA = {"order_key": TEXT, "order_ts": TIME, "order_sum": MONEY}

DM_COURIERS = Table("dm_couriers", DETAIL, _MEMBER_SCHEMA)
DM_RESTAURANTS = Table("dm_restaurants", DETAIL, _MEMBER_SCHEMA)
DM_ORDERS = Table(
    "dm_orders",
    DETAIL,
    {"id": ID, "order_key": TEXT, "order_ts": TIME, "sum": MONEY},
    partition=_BY_ID_BLOCK,
)
FACTS = Table(
    "fct_order_deliveries",
    DETAIL,
    {
        "id": ID,
        "delivery_key": TEXT,
        "order_id": ID,
        "courier_id": ID,
        **_DELIVERY_SCHEMA,
        "restaurant_id": ID,
    },
    partition=_BY_DELIVERY_PERIOD,
)
DDS_CURSORS = Table("dds_cursors", DETAIL, _CURSOR_LOG_SCHEMA)
ACCEPTED_DELIVERIES = Table(
    "accepted_deliveries",
    DETAIL,
    {"object_id": TEXT, "courier_key": TEXT, **_ORDER_SCHEMA, **_DELIVERY_SCHEMA},
    key=("object_id",),
)
PAYLOAD_QUARANTINE = Table(
    "payload_quarantine",
    DETAIL,
    {
        "table_name": TEXT,
        "id": ID,
        "object_id": TEXT,
        "reason": TEXT,
        "bad_fields": TEXT,
        "object_value": TEXT,
    },
    key=("table_name", "id", "object_value"),
)
# Records rejected by the fact stream, which bypasses staging.
FACT_QUARANTINE = Table(
    "fact_quarantine", DETAIL, DOCUMENT_QUARANTINE.columns, DOCUMENT_QUARANTINE.key
)
KEY_VIOLATIONS = Table(
    "key_violations",
    DETAIL,
    {
        "table_name": TEXT,
        "column_name": TEXT,
        "rule_name": TEXT,
        "bad_value": TEXT,
        "row_count": COUNT,
    },
    key=("table_name", "column_name", "rule_name", "bad_value"),
)
COURIER_NAMES = Table(
    "courier_name_history",
    DETAIL,
    {
        "object_id": TEXT,
        "version_no": INT,
        "name": TEXT,
        "valid_from": TIME,
        "valid_to": TIME,
    },
    key=("object_id", "version_no"),
)
# The source staging table for each member dimension and for each table in the star schema.
MEMBER_SOURCES = {DM_COURIERS: STG_COURIERS, DM_RESTAURANTS: STG_RESTAURANTS}
DETAIL_SOURCES = {**MEMBER_SOURCES, DM_ORDERS: STG_DELIVERIES, FACTS: STG_DELIVERIES}
DETAIL_TABLES = tuple(DETAIL_SOURCES)
# The unique business key of each staging and detail table.
BUSINESS_KEYS = {
    **dict.fromkeys((*STAGING_TABLES.values(), *MEMBER_SOURCES), "object_id"),
    DM_ORDERS: "order_key",
    FACTS: "delivery_key",
}
# The fact table's foreign key column for each dimension.
FOREIGN_KEYS = {
    DM_ORDERS: "order_id",
    DM_COURIERS: "courier_id",
    DM_RESTAURANTS: "restaurant_id",
}
BROKEN_KEYS = Table(
    "broken_keys",
    ADOPTION,
    {
        "table_name": TEXT,
        "column_name": TEXT,
        "rule_name": TEXT,
        "bad_value": TEXT,
        "id": ID,
        "business_key": TEXT,
    },
    key=("table_name", "column_name", "id"),
)

# Marts

LEDGER_KEY = ("courier_id", *PERIOD_COLUMNS)
# The calculated amount columns of a ledger row.
AMOUNTS_SCHEMA = {
    "orders_total_sum": MONEY,
    "rate_avg": "decimal(3,2)",
    "order_processing_fee": MONEY,
    "courier_order_sum": MONEY,
    "courier_tips_sum": MONEY,
    "courier_reward_sum": MONEY,
}
# The unrounded totals that ledger amounts are calculated from. Each sum is paired with a non-null count,
# which distinguishes "no values" from a true zero even after values have been retracted.
TOTALS_SCHEMA = {
    "deliveries": COUNT,
    "orders_count": COUNT,
    "order_total": MONEY_TOTAL,
    "order_sums": COUNT,
    "rating_total": "decimal(18,1)",
    "ratings": COUNT,
    "tip_total": MONEY_TOTAL,
    "tips": COUNT,
}
_PERIOD_SCHEMA = dict.fromkeys(PERIOD_COLUMNS, "smallint")
_LEDGER_VALUES_SCHEMA = {
    "courier_name": TEXT,
    **_PERIOD_SCHEMA,
    "orders_count": COUNT,
    **AMOUNTS_SCHEMA,
}
_LEDGER_SCHEMA = {
    "id": ID,
    "courier_id": ID,
    **_LEDGER_VALUES_SCHEMA,
    "refresh_no": INT,
}
LEDGER_VALUE_COLUMNS = tuple(_LEDGER_VALUES_SCHEMA)
LEDGER_COLUMNS = ("courier_id", *LEDGER_VALUE_COLUMNS)

LEDGER = Table("dm_courier_ledger", MART, _LEDGER_SCHEMA, key=LEDGER_KEY)
LEDGER_CANDIDATE = Table(
    "ledger_candidate", MART, {**_LEDGER_SCHEMA, "valid": "boolean"}, key=LEDGER_KEY
)
LEDGER_HOLDBACK = Table("ledger_holdback", MART, _LEDGER_SCHEMA, key=LEDGER_KEY)
LEDGER_VIOLATIONS = Table(
    "ledger_violations",
    MART,
    {
        "refresh_no": INT,
        "courier_id": ID,
        **_PERIOD_SCHEMA,
        "column_name": TEXT,
        "rule_name": TEXT,
        "bad_value": MONEY,
    },
    key=("refresh_no", *LEDGER_KEY, "column_name"),
)
RUNNING_LEDGER = Table(
    "running_ledger",
    MART,
    {"courier_id": ID, **_LEDGER_VALUES_SCHEMA, "valid": "boolean", **TOTALS_SCHEMA},
    key=LEDGER_KEY,
    partition=_BY_PERIOD,
)
PAYMENTS = Table(
    "payments",
    MART,
    {
        "payment_run": INT,
        "courier_id": ID,
        **_PERIOD_SCHEMA,
        "kind": TEXT,
        "amount": MONEY_TOTAL,
        "booked_at": TIME,
        "refresh_no": INT,
    },
    key=("payment_run", *LEDGER_KEY),
)
DELIVERY_STAR = Table(
    "delivery_star",
    MART,
    {
        "delivery_key": TEXT,
        **_DELIVERY_SCHEMA,
        **_ORDER_SCHEMA,
        "courier_key": TEXT,
        "courier_name": TEXT,
        "restaurant_name": TEXT,
        **_PERIOD_SCHEMA,
    },
    key=("delivery_key",),
    partition=_BY_PERIOD,
)

# Stream layers

_LATENESS_SCHEMA = {
    "object_id": TEXT,
    "polled_at": TIME,
    "delivery_ts": TIME,
    "high_water_mark": TIME,
}

SOURCE_LEDGER = Table(
    "source_ledger",
    PAGE_LEDGER,
    {"courier_key": TEXT, **RUNNING_LEDGER.columns},
    key=("courier_key", *PERIOD_COLUMNS),
    partition=_BY_PERIOD,
)
TIMELY_DELIVERIES = Table(
    "timely_deliveries", LATENESS, _LATENESS_SCHEMA, ("object_id",), _BY_POLL_MONTH
)
LATE_DELIVERIES = Table(
    "late_deliveries", LATENESS, _LATENESS_SCHEMA, ("object_id",), _BY_POLL_MONTH
)
# The maximum delivery_ts among the deliveries first seen at each poll time.
POLL_HIGH_WATER_MARKS = Table(
    "poll_peaks", LATENESS, {"polled_at": TIME, "delivery_ts": TIME}, key=("polled_at",)
)
SOURCE_HEALTH = Table(
    "source_health",
    HEALTH,
    {
        "collection": TEXT,
        "hour_start": TIME,
        "responses": COUNT,
        "failed": COUNT,
        "malformed": COUNT,
        "documents": COUNT,
    },
    key=("collection", "hour_start"),
    partition=month_partition_expr("hour_start"),
)

# State persisted between runs. Together with the ledger, these are the ten tables in every warehouse.
STAGING_STATE_TABLES = (*STAGING_TABLES.values(), STG_CURSORS)
DETAIL_STATE_TABLES = (*DETAIL_TABLES, DDS_CURSORS)
CORE_TABLES = (*STAGING_STATE_TABLES, *DETAIL_STATE_TABLES, LEDGER)
# Every run appends a directory to these tables, so they need periodic compaction.
APPENDED_TABLES = (
    API_PAGES,
    STG_CURSORS,
    STAGED_SCANS,
    POLL_CURSORS,
    DOCUMENT_QUARANTINE,
    ARCHIVED_DELIVERIES,
    *DETAIL_STATE_TABLES,
    FACT_QUARANTINE,
    PAYLOAD_QUARANTINE,
    LEDGER_VIOLATIONS,
    PAYMENTS,
    TIMELY_DELIVERIES,
    LATE_DELIVERIES,
)
