"""Build an export with data skew on every key the tables allow, where one hot key holds a third of the rows.

All names and addresses are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse import tables
from tests.support.exports import write_export

NUM_ROWS = 6000
NUM_COURIERS = 900
NUM_FILES = 16
START_TS = datetime(2024, 5, 11)
POLLED_AT = datetime(2024, 9, 1)


def write_skewed_export(export_dir, shared_order=True):
    """Write the skewed export. If ``shared_order`` is false, each hot delivery gets its own order."""
    rng = random.Random(3)
    courier_ids = range(1, NUM_COURIERS + 1)
    rows_by_table = {
        tables.API_PAGES: _make_pages(rng),
        tables.STG_COURIERS: [
            (n, f"c{n}", json.dumps({"name": f"Courier {n}"})) for n in courier_ids
        ],
        tables.STG_RESTAURANTS: [(1, "r1", '{"name": "Kitchen"}')],
        tables.STG_DELIVERIES: [
            _make_staged_delivery(rng, n, shared_order)
            for n in range(NUM_ROWS // 2, NUM_ROWS * 2)
        ],
        tables.DM_COURIERS: [(n, f"c{n}", f"Rider {n}") for n in courier_ids],
        tables.DM_RESTAURANTS: [(1, "r1", "Kitchen")],
        tables.DM_ORDERS: [
            (n, f"o{n}", START_TS, Decimal(100 + n % 997)) for n in range(NUM_ROWS)
        ],
        tables.FACTS: [_make_fact(rng, n, shared_order) for n in range(NUM_ROWS)],
        tables.DDS_CURSORS: [
            (1, "fct_order_deliveries", '{"update_ts": "2024-06-10 00:00:00"}')
        ],
    }
    return write_export(
        export_dir,
        {table: rng.sample(rows, len(rows)) for table, rows in rows_by_table.items()},
        NUM_FILES,
    )


def _is_hot(index):
    return index % 3 == 0


def _make_fact(rng, row_id, shared_order):
    """Build a fact row.

    Hot rows share a courier, address and period, and also an order if ``shared_order`` is set.
    About a fifth of the other rows have null order and courier foreign keys.
    """
    if _is_hot(row_id):
        foreign_keys = (0 if shared_order else row_id, 1)
        address = "1 Depot Road"
        day_offset = rng.randrange(20)
    else:
        foreign_keys = (
            (row_id, rng.randrange(2, NUM_COURIERS))
            if rng.random() < 0.8
            else (None, None)
        )
        address = f"{rng.randrange(NUM_ROWS // 3)} Long Lane"
        day_offset = rng.randrange(60)
    tip = Decimal(rng.randrange(50))
    rating = Decimal(rng.choice("3455"))
    return (
        row_id,
        f"o{row_id}",
        *foreign_keys,
        START_TS + timedelta(days=day_offset),
        tip,
        rating,
        address,
        1,
    )


def _make_delivery(rng, order_key, is_hot):
    timestamp = (START_TS + timedelta(days=rng.randrange(60))).isoformat()
    courier_key = "c1" if is_hot else f"c{rng.randrange(2, NUM_COURIERS)}"
    measures = {"rate": rng.choice([4, 5]), "sum": rng.randrange(1000), "tip_sum": 5}
    return {
        "order_id": order_key,
        "courier_id": courier_key,
        "order_ts": timestamp,
        "delivery_ts": timestamp,
        **measures,
    }


def _make_staged_delivery(rng, row_id, shared_order):
    payload = _make_delivery(
        rng, "o0" if shared_order and _is_hot(row_id) else f"o{row_id}", _is_hot(row_id)
    )
    return (
        row_id,
        f"o{row_id}",
        json.dumps(payload | ({"sum": "1,5"} if rng.random() < 0.2 else {})),
        START_TS,
    )


def _make_pages(rng):
    """Build skewed API page rows.

    One poll holds about half of the distinct pages, a third of the documents share a key,
    and a third of the rows are duplicates of a single page.
    """

    def make_document(collection, index):
        if collection == "deliveries":
            return _make_delivery(
                rng,
                "stuck" if _is_hot(index) else f"n{rng.randrange(10**9)}",
                index == 1,
            )
        key = "c1" if _is_hot(index) else f"c{rng.randrange(2, 3 * NUM_COURIERS)}"
        return {"_id": key, "name": rng.choice(["Anna", "Vera"])}

    def make_scan(poll_id, collection, num_pages):
        bodies = [
            json.dumps([make_document(collection, index) for index in range(3)])
            for _ in range(num_pages)
        ] + ["[]"]
        return [
            (
                poll_id,
                collection,
                50 * page_index,
                POLLED_AT + timedelta(days=poll_id % 25, seconds=page_index),
                200,
                body,
            )
            for page_index, body in enumerate(bodies)
        ]

    pages = (
        make_scan(0, "restaurants", 1)
        + make_scan(300, "deliveries", NUM_ROWS // 3)
        + make_scan(300, "couriers", NUM_ROWS // 6)
    )
    for poll_id in (*range(300), *range(301, 600)):
        pages += make_scan(poll_id, "deliveries", 2) + make_scan(poll_id, "couriers", 1)
    return pages + [pages[-4]] * (len(pages) // 2)
