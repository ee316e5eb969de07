"""Test data builders for individual job tests. All names and addresses are fictitious."""

import json
from datetime import datetime
from decimal import Decimal

from tallyhouse.tables import API_PAGES, DM_COURIERS, DM_ORDERS, FACTS
from tests.support.exports import make_arrow_table

POLLED_AT = datetime(2024, 10, 1)
COURIERS = [{"_id": "c1", "name": "Anna"}, {"_id": "c2", "name": "O'Brien"}]
RESTAURANTS = [{"_id": "r1", "name": "North Kitchen"}]


def make_df(spark, table, rows):
    """Build a DataFrame from tuples using the table's schema. Trailing columns may be omitted."""
    arrow_table = make_arrow_table(table, list(rows))
    return spark.createDataFrame(
        arrow_table,
        ", ".join(f"{name} {table.columns[name]}" for name in arrow_table.column_names),
    )


def make_delivery(key, day=15, **overrides):
    """Build a valid delivery for courier ``c1`` on the given day of September 2024, with optional field overrides."""
    timestamps = {
        "order_ts": f"2024-09-{day:02} 11:30:00",
        "delivery_ts": f"2024-09-{day:02} 12:00:00",
    }
    defaults = {
        "courier_id": "c1",
        "address": "1 Main St",
        "rate": 5,
        "sum": 1000,
        "tip_sum": 100,
    }
    return {"order_id": key, **timestamps, **defaults, **overrides}


def scan(poll_id, collection, *pages, polled_at=POLLED_AT):
    """Build the API page rows of a complete scan: one per list of documents, plus the final empty page."""
    bodies = enumerate(map(json.dumps, [*pages, []]))
    return [
        (poll_id, collection, 50 * page_index, polled_at, 200, body)
        for page_index, body in bodies
    ]


def make_first_poll(*deliveries):
    """Build the API page rows of a first poll with the default couriers and restaurant and the given deliveries."""
    return (
        scan(1, "couriers", COURIERS)
        + scan(1, "restaurants", RESTAURANTS)
        + scan(1, "deliveries", deliveries)
    )


def make_pages_df(spark, *scans):
    """Combine the rows of the given scans into one API pages DataFrame."""
    return make_df(spark, API_PAGES, [row for rows in scans for row in rows])


def make_star_schema(spark, deliveries):
    """Build fact, order and courier DataFrames from ``(courier_id, delivery_ts, rating, sum, tip_sum)`` tuples.

    Timestamps and decimal values are passed as strings.
    """
    facts, orders = [], []
    for row_id, (courier_id, delivery_ts, *measures) in enumerate(deliveries, 1):
        delivery_ts = delivery_ts and datetime.fromisoformat(delivery_ts)
        rating, order_sum, tip_sum = (
            measure and Decimal(measure) for measure in measures
        )
        facts.append(
            (
                row_id,
                f"o{row_id}",
                row_id,
                courier_id,
                delivery_ts,
                tip_sum,
                rating,
                "1 Main St",
                1,
            )
        )
        orders.append((row_id, f"o{row_id}", delivery_ts, order_sum))
    couriers = [
        (courier_id, f"c{courier_id}", f"Courier {courier_id}")
        for courier_id in range(1, 6)
    ]
    return (
        make_df(spark, FACTS, facts),
        make_df(spark, DM_ORDERS, orders),
        make_df(spark, DM_COURIERS, couriers),
    )
