"""Build a small fuzzed warehouse export with frequent nulls, key collisions, boundary values and malformed text.

All names, addresses and corrupted values are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse import tables
from tests.support.exports import write_export

NAMES = [
    "Anna",
    "anna",
    "Anna ",
    "O'Brien",
    'Вера "V"',
    "Zo\u00eb",
    "Zoe\u0308",
    "\U0001f6f5",
    "",
    None,
]
ADDRESSES = (
    ["1 Main St"] * 5
    + ["1 main st", "2 Elm\nRoad", "", None]
    + [f"{n} Long Lane" for n in range(12)]
)
COURIER_KEYS = [f"c{n}" for n in range(1, 20)] + ["7", "true", "1.5", ""]
# Dimension rows whose id or key belongs to another courier in staging.
UNMATCHED_COURIERS = [(11, "gone", "G"), (30, "c12", "M")]
STAGING_CURSOR = datetime(2024, 8, 30, 12, 0, 0, 500000)
ORDER_CURSOR = datetime(2024, 7, 12, 11)
FACT_CURSOR = datetime(2024, 7, 12, 12)
# Period and year boundaries, report cutoffs and a timestamp in the daylight saving time gap.
FACT_BOUNDARY_TIMES = [
    datetime(2024, month, day)
    for month, day in ((1, 1), (1, 11), (4, 1), (6, 11), (7, 1), (7, 11))
] + [datetime(2024, 3, 10, 2, 30)]
TIME_OFFSETS = [
    timedelta(seconds=s, microseconds=m)
    for s in (-7200, -60, 0, 0, 60, 900, 7200)
    for m in (-1, 0, 0, 1)
]
EDGE_CASE_AMOUNTS = [
    '"12.5"',
    '" 7 "',
    "1.25e2",
    "10.005",
    "-3.335",
    "null",
    '"1,5"',
    '""',
    "true",
    "{}",
    "1e13",
    '"+5"',
]
EDGE_CASE_RATINGS = ["4.449", '"4.95"', "9.944", "9.945", "-1", "null", '"five"', "[5]"]
EDGE_CASE_TIMES = [
    '"1980-01-01 00:00:00"',
    '"1970-01-01T00:00:00Z"',
    '"2024-02-30 10:00:00"',
    '"2024-09-01"',
    '"01.09.2024 at 10:00"',
    "1723456789012",
    "null",
]
INVALID_CURSOR_SETTINGS = [
    None,
    '{"max_id": "9',
    '{"max_id": 99999999999999999999}',
    '{"max_id": 99.5}',
    '{"update_ts": "2099"}',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    '{"name": "cut',
    "{'name': 'quoted'}",
    "[]",
    "null",
    '{"name": "x"} and more',
]


def write_fuzzed_export(export_dir, seed=1):
    rng = random.Random(seed)
    restaurant_keys = [f"r{n}" for n in range(1, 9)]
    rows_by_table = {
        tables.API_PAGES: _random_pages(rng, restaurant_keys),
        tables.STG_COURIERS: _random_staged_dimension_rows(rng, COURIER_KEYS[:15]),
        tables.STG_RESTAURANTS: _random_staged_dimension_rows(rng, restaurant_keys[:6]),
        tables.STG_DELIVERIES: [
            _random_staged_delivery(rng, order_num) for order_num in range(350, 800)
        ],
        tables.STG_CURSORS: _build_cursor_log({"api.deliveries": STAGING_CURSOR}),
        tables.DM_COURIERS: [(n, f"c{n}", rng.choice(NAMES)) for n in range(1, 9)]
        + UNMATCHED_COURIERS,
        tables.DM_RESTAURANTS: [(n, f"r{n}", rng.choice(NAMES)) for n in (1, 2)],
        tables.DDS_CURSORS: _build_cursor_log(
            {
                "dm_couriers": 9,
                "dm_restaurants": 40,
                "dm_orders": ORDER_CURSOR,
                "fct_order_deliveries": FACT_CURSOR,
            }
        ),
    }
    rows_by_table[tables.DM_ORDERS], rows_by_table[tables.FACTS] = (
        _random_orders_and_facts(rng)
    )
    return write_export(
        export_dir,
        {table: rng.sample(rows, len(rows)) for table, rows in rows_by_table.items()},
        files=2,
    )


def _maybe_edge_case(rng, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_json_object(rng, fields):
    """Build a JSON object string from serialized values, occasionally dropping, duplicating or adding a field."""
    members = [
        f'"{name}": {value_json}'
        for name, value_json in fields.items()
        if rng.random() > 0.02
    ]
    extra_members = _maybe_edge_case(
        rng,
        [],
        [
            ['"tip_sum": 999'],
            ['"Sum": 1'],
            ['"payment": {"sum": 2, "sum": 3}'],
            ['"": null'],
        ],
    )
    return "{" + ", ".join(extra_members + rng.sample(members, len(members))) + "}"


def _format_timestamp(rng, timestamp):
    return json.dumps(
        timestamp.isoformat(rng.choice(" T")) + rng.choice(["", "", "Z", "+03:00"])
    )


def _make_delivery(rng, key_json, order_ts, delivery_ts):
    return _make_json_object(
        rng,
        {
            "order_id": key_json,
            "order_ts": _maybe_edge_case(
                rng, _format_timestamp(rng, order_ts), EDGE_CASE_TIMES, 0.06
            ),
            "courier_id": _maybe_edge_case(
                rng,
                json.dumps(rng.choice(COURIER_KEYS + ["c1"] * 10)),
                ["7", "null", '"C1"'],
            ),
            "address": json.dumps(rng.choice(ADDRESSES)),
            "delivery_ts": _maybe_edge_case(
                rng, _format_timestamp(rng, delivery_ts), EDGE_CASE_TIMES, 0.06
            ),
            "rate": _maybe_edge_case(rng, rng.choice("3455555"), EDGE_CASE_RATINGS),
            "sum": _maybe_edge_case(
                rng, f"{rng.randrange(100, 500000) / 100}", EDGE_CASE_AMOUNTS
            ),
            "tip_sum": _maybe_edge_case(
                rng, rng.choice(["0", "0.10", "50"]), EDGE_CASE_AMOUNTS
            ),
        },
    )


def _random_staged_delivery(rng, order_num):
    order_ts = (
        ORDER_CURSOR
        + timedelta(days=rng.choice([-40, 0, 0, 1, 35]))
        + rng.choice(TIME_OFFSETS)
    )
    key_json = _maybe_edge_case(rng, f'"o{order_num}"', ['"o5"', '"o700"', "null"])
    payload = _make_delivery(
        rng,
        key_json,
        order_ts,
        order_ts
        + timedelta(hours=1)
        + _maybe_edge_case(rng, timedelta(), TIME_OFFSETS, 0.5),
    )
    return (
        2 * order_num,
        f"o{order_num}",
        _maybe_edge_case(rng, payload, [*MALFORMED_PAYLOADS, "{}"]),
        _maybe_edge_case(rng, order_ts, [None]),
    )


def _random_dimension_payload(rng, key_json):
    return _make_json_object(
        rng, {"_id": key_json, "name": json.dumps(rng.choice(NAMES + ["Anna"] * 8))}
    )


def _random_staged_dimension_rows(rng, keys):
    return [
        (
            n,
            key,
            _maybe_edge_case(
                rng, _random_dimension_payload(rng, f'"{key}"'), MALFORMED_PAYLOADS, 0.2
            ),
        )
        for n, key in enumerate(keys, 1)
    ]


def _random_source_document(rng, collection, dimension_keys, polled_at):
    edge_case_keys = ["7", "7.0", "true", "null", '{"oid": "o1"}', '"{}"']
    if collection == "deliveries":
        base_ts = rng.choice(
            [polled_at] * 3
            + [polled_at - timedelta(days=2), STAGING_CURSOR, datetime(2024, 9, 5)]
        )
        order_ts = _maybe_edge_case(
            rng,
            base_ts + rng.choice(TIME_OFFSETS),
            [datetime(2031, 1, 1), datetime(2024, 8, 10)],
            0.04,
        )
        key_json = _maybe_edge_case(
            rng,
            f'"o{rng.choice([900, rng.randrange(550, 1100), rng.randrange(780, 1100)])}"',
            edge_case_keys,
        )
        document = _make_delivery(
            rng, key_json, order_ts, order_ts + rng.choice(TIME_OFFSETS)
        )
    else:
        document = _random_dimension_payload(
            rng,
            _maybe_edge_case(
                rng, json.dumps(rng.choice(dimension_keys)), edge_case_keys
            ),
        )
    return _maybe_edge_case(
        rng,
        document,
        ["null", "0", '"withheld"', json.dumps(document), f"[{document}]"],
        0.04,
    )


def _random_pages(rng, restaurant_keys):
    pages = []
    keys_by_collection = {
        "deliveries": [],
        "couriers": COURIER_KEYS,
        "restaurants": restaurant_keys,
        "x": ["x"],
    }
    for poll_id in range(40):
        for collection, keys in keys_by_collection.items():
            polled_at = datetime(2024, 9, 2) + timedelta(days=poll_id // 3 * 2)
            num_data_pages = rng.randrange(5 if collection == "deliveries" else 3)
            for offset in [
                *range(0, 50 * num_data_pages + 1, 50),
                *_maybe_edge_case(
                    rng, [], [[25], [-50], [50 * num_data_pages + 50]], 0.3
                ),
            ]:
                page_size = (
                    0
                    if offset == 50 * num_data_pages
                    else rng.randrange(1, 30 if collection == "deliveries" else 9)
                )
                body = (
                    "["
                    + ",".join(
                        _random_source_document(rng, collection, keys, polled_at)
                        for _ in range(page_size)
                    )
                    + "]"
                )
                malformed_bodies = [None, body[:-1], f'{{"data": {body}}}', body + "x"]
                bad_responses = [
                    (None, None),
                    (503, body),
                    *((200, malformed_body) for malformed_body in malformed_bodies),
                ]
                response = _maybe_edge_case(rng, (200, body), bad_responses, 0.06)
                page_ts = polled_at + _maybe_edge_case(rng, timedelta(), TIME_OFFSETS)
                pages += [
                    (poll_id, collection, offset, page_ts, *response)
                ] * _maybe_edge_case(rng, 1, [0, 2, 2, 3], 0.15)
    return pages


def _build_cursor_log(cursors):
    entries = [
        (None, '{"max_id": 999}'),
        ("DM_ORDERS", '{"update_ts": "2030-01-01 00:00:00"}'),
        ("other", '{"max_id": -4}'),
    ]
    for key, value in cursors.items():
        field, lower_value = (
            ("max_id", 5)
            if isinstance(value, int)
            else ("update_ts", "2024-01-01T00:00:00Z")
        )
        valid_settings = [
            json.dumps({field: str(value)}),
            json.dumps({field: lower_value}),
        ]
        entries += [
            (key, settings_json)
            for settings_json in valid_settings + INVALID_CURSOR_SETTINGS
        ]
    return [(3 * n, *entry) for n, entry in enumerate(entries, 1)]


def _random_orders_and_facts(rng):
    orders, facts = [], []
    for order_id in range(1, 601):
        delivery_ts = (
            rng.choice(FACT_BOUNDARY_TIMES)
            + rng.choice(TIME_OFFSETS)
            + _maybe_edge_case(rng, timedelta(), [timedelta(days=-3)], 0.2)
        )
        delivery_ts = _maybe_edge_case(
            rng, delivery_ts, [datetime(1980, 1, 5), datetime(1981, 1, 11)], 0.01
        )
        order_ts = delivery_ts - timedelta(
            seconds=rng.choice([-5, 0, 0.999999, 1800, 1800, 1800, 90000])
        )
        amount = rng.choice(["100.10", "100.10", "2500", "1999.99"])
        amount = _maybe_edge_case(rng, amount, ["0", "-9000", "999999999999.99"], 0.03)
        if rng.random() < 0.95:
            orders.append(
                (
                    order_id,
                    f"o{order_id}",
                    _maybe_edge_case(rng, order_ts, [None]),
                    _maybe_edge_case(rng, Decimal(amount), [None]),
                )
            )
        facts.append(
            (
                7 * order_id % 1009,
                f"o{order_id}",
                _maybe_edge_case(rng, order_id, [None, None, 1, 601, 650], 0.2),
                _maybe_edge_case(
                    rng,
                    rng.choice([1, 1, 1, 1, *range(1, 9), 11, 30]),
                    [None, None, 16, 31],
                    0.15,
                ),
                _maybe_edge_case(rng, delivery_ts, [None], 0.05),
                _maybe_edge_case(
                    rng,
                    Decimal(rng.choice(["0", "0.10", "0.01", "33.33"])),
                    [None, None, Decimal(-50)],
                ),
                _maybe_edge_case(
                    rng,
                    Decimal(rng.choice(["5", "5", "5", "5", "4.8", "4", "3"])),
                    [None, None, Decimal(-1)],
                ),
                rng.choice(ADDRESSES),
                _maybe_edge_case(rng, 1, [None, 2, 7]),
            )
        )
    return orders, facts
