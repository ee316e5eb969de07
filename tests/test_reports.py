"""Boundary tests for each report, using small synthetic inputs and hand-calculated results."""

import hashlib
import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.queries import analytics, audits, ledger, source, staging
from tallyhouse.tables import (
    API_PAGES,
    DDS_CURSORS,
    DM_COURIERS,
    DM_ORDERS,
    DM_RESTAURANTS,
    FACTS,
    STG_COURIERS,
    STG_CURSORS,
    STG_DELIVERIES,
    STG_RESTAURANTS,
)
from tests.support.compare import collect_tuples
from tests.support.exports import write_export
from tests.support.rows import POLLED_AT, make_delivery, scan

NOON = datetime(2024, 9, 15, 12)
ONE_MICROSECOND = timedelta(microseconds=1)
LAST_OF_DECEMBER = datetime(2024, 1, 11) - ONE_MICROSECOND
FIRST_OF_JANUARY = datetime(2024, 1, 11)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the selected columns as sorted tuples."""
    return lambda query, tables, *columns: collect_tuples(
        query(spark, write_export(tmp_path, tables)), *columns
    )


def make_fact(
    courier=1,
    at=NOON,
    rating="5",
    amount="1000",
    tip="0",
    address="1 Main St",
    **overrides,
):
    return {
        "courier": courier,
        "at": at,
        "rating": rating,
        "amount": amount,
        "tip": tip,
        "address": address,
    } | overrides


def build_detail_tables(*facts):
    """Build the detail tables: facts with ids from 1, one order per fact, couriers 1 to 3 and one restaurant."""
    tables = {
        DM_COURIERS: [(n, f"c{n}", f"Courier {n}") for n in (1, 2, 3)],
        DM_RESTAURANTS: [(1, "r1")],
    }
    for n, row in enumerate(facts, 1):
        rating, amount, tip = (
            row[name] and Decimal(row[name]) for name in ("rating", "amount", "tip")
        )
        foreign_keys = row.get("order", n), row["courier"]
        values = row["at"], tip, rating, row["address"], row.get("restaurant", 1)
        tables.setdefault(FACTS, []).append((n, f"o{n}", *foreign_keys, *values))
        tables.setdefault(DM_ORDERS, []).append(
            (n, f"o{n}", row.get("ordered", row["at"]), amount)
        )
    return tables


def build_staged_deliveries(*documents):
    return {
        STG_DELIVERIES: [
            (n, document["order_id"], json.dumps(document))
            for n, document in enumerate(documents, 1)
        ]
    }


def cursors(table, values):
    settings = (
        (key, {"max_id" if isinstance(value, int) else "update_ts": str(value)})
        for key, value in values.items()
    )
    return {
        table: [
            (n, key, json.dumps(setting)) for n, (key, setting) in enumerate(settings)
        ]
    }


def build_collection_scans(collection, *listings):
    """Build the API pages for one complete scan per listing, polled on consecutive days from October 1."""
    scans = (
        scan(day, collection, listing, polled_at=october_datetime(day))
        for day, listing in enumerate(listings, 1)
    )
    return {API_PAGES: [page for pages in scans for page in pages]}


def october_datetime(day):
    return datetime(2024, 10, day)


def test_ledger_from_staging(run):
    clock_reset_ts = "1980-01-01 00:00:00"
    deliveries = build_staged_deliveries(
        make_delivery("o1", 10),
        make_delivery("o2", 11, rate=4.449),
        make_delivery("o3", 11, rate=4.5, order_ts=clock_reset_ts),
        make_delivery("o4", delivery_ts=clock_reset_ts),
        make_delivery("o5", courier_id="C1"),
    )
    tables = deliveries | {STG_COURIERS: [(7, "c1", '{"name": "Anna"}')]}
    columns = ("courier_id", "settlement_month", "orders_count", "courier_reward_sum")
    assert run(ledger.ledger_from_staging, tables, *columns) == [
        (7, 8, 1, 195),
        (7, 9, 1, 80 + 190),
    ]


def test_ledger_restatement(run):
    facts = build_detail_tables(
        make_fact(1, tip="100"),
        make_fact(1),
        make_fact(2, tip="100"),
        make_fact(3, tip="100"),
    )
    corrections = build_staged_deliveries(
        make_delivery("o1", rate=4, sum=2000),
        make_delivery("o3", 1, courier_id="c1"),
        make_delivery("o4", rate=None),
    )
    assert run(ledger.ledger_restatement, facts | corrections) == [
        (1, 2024, 9, 200 + 95, 240 + 95, 40),
        (3, 2024, 9, 195, None, None),
    ]


def test_settlement_summary_sums_rounded_amounts_by_tier_of_unrounded_rating(run):
    just_below_top_tier = [
        make_fact(1, rating="4.8", amount="0.07"),
        *[make_fact(1, rating="4.9", amount="0")] * 20,
    ]
    tables = build_detail_tables(
        *just_below_top_tier,
        make_fact(2, rating="4.5", amount="0.07"),
        make_fact(3, rating=None),
    )
    columns = ("tier_percent", "couriers", "orders_count", "courier_order_sum")
    assert run(ledger.settlement_summary, tables, *columns) == [
        (8, 2, 22, Decimal("0.02"))
    ]


def test_courier_tier_outlook(run):
    tables = build_detail_tables(
        make_fact(1, rating="4"),
        make_fact(2, rating="4.5"),
        make_fact(2, rating="4.6"),
        make_fact(3, rating="4.9"),
    )
    columns = (
        "courier_id",
        "tier_percent",
        "next_percent",
        "top_ratings_needed",
        "gain",
    )
    assert run(ledger.courier_tier_outlook, tables, *columns) == [
        (1, 7, 8, 1, 10),
        (2, 8, 10, 7, 40),
    ]


def test_payout_rule_comparison(run):
    tables = build_detail_tables(
        make_fact(amount="4000"),
        make_fact(amount="1000"),
        make_fact(amount=None),
        make_fact(order=None),
        make_fact(2, rating=None),
    )
    assert run(ledger.payout_rule_comparison, tables) == [
        (2024, 9, 1, 500, 600, 400 + 200 + 200)
    ]


def test_tier_transitions_from_december_to_january(run):
    december_facts = [
        make_fact(1, LAST_OF_DECEMBER, "4.9"),
        make_fact(2, LAST_OF_DECEMBER, "3.9"),
    ]
    tables = build_detail_tables(
        *december_facts,
        make_fact(1, FIRST_OF_JANUARY, "4"),
        make_fact(2, FIRST_OF_JANUARY, None),
        make_fact(9, FIRST_OF_JANUARY),
    )
    assert run(ledger.tier_transitions, tables) == [
        (2023, 12, 0, 5, 1),
        (2023, 12, 0, 10, 1),
        (2024, 1, 5, 0, 1),
        (2024, 1, 10, 7, 1),
    ]


def test_daily_accrual_can_decrease_and_resets_at_period_start(run):
    tables = build_detail_tables(
        make_fact(at=datetime(2024, 1, 9)),
        make_fact(1, LAST_OF_DECEMBER, "1", "200"),
        make_fact(at=FIRST_OF_JANUARY),
    )
    assert run(
        ledger.courier_daily_accrual,
        tables,
        "delivery_date",
        "orders_count",
        "courier_reward_sum",
    ) == [
        (date(2024, 1, 9), 1, 100),
        (date(2024, 1, 10), 2, 60),
        (date(2024, 1, 11), 1, 100),
    ]


def test_statement_lines_carry_rounding_remainder_forward(run):
    tables = build_detail_tables(
        make_fact(amount="0.05"),
        make_fact(amount="0.05"),
        make_fact(at=NOON - ONE_MICROSECOND, amount="0.05"),
        make_fact(2, rating=None),
    )
    cent = Decimal("0.01")
    assert run(
        ledger.courier_statement_lines,
        tables,
        "line_no",
        "delivery_key",
        "line_reward",
        "running_reward",
    ) == [
        (1, "o3", cent, cent),
        (2, "o1", 0, cent),
        (3, "o2", cent, 2 * cent),
    ]


def test_audit_sample(run):
    hash_ordered_keys = sorted(
        (f"o{n}" for n in range(1, 7)),
        key=lambda key: hashlib.sha256(f"audit:{key}".encode()).digest(),
    )
    tables = build_detail_tables(
        *[make_fact()] * 6, make_fact(2), make_fact(9), make_fact(at=None)
    )
    assert run(
        ledger.audit_sample,
        tables,
        "courier_id",
        "draw_no",
        "delivery_key",
        "group_size",
        "weight",
    ) == [
        *((1, rank, key, 6, 2.0) for rank, key in enumerate(hash_ordered_keys[:3], 1)),
        (2, 1, "o7", 1, 1.0),
    ]


def test_check_unique_only_checks_rows_strictly_after_cursors(run):
    dds_cursors = cursors(
        DDS_CURSORS,
        {"dm_couriers": 2, "dm_orders": datetime(2024, 9, 1), FACTS.name: NOON},
    )
    staged_couriers = {
        STG_COURIERS: [
            (2, "c2", "{}"),
            (3, "other", "{}"),
            (4, "c1", "{}"),
            (5, "c3", "{"),
        ]
    }
    tables = (
        build_detail_tables(make_fact(), make_fact())
        | build_staged_deliveries(
            make_delivery("o1", 15), make_delivery("o2", 16), make_delivery("O2", 16)
        )
        | dds_cursors
        | staged_couriers
    )
    assert run(audits.check_unique, tables) == [
        ("dm_couriers", "id", 3, "other", 3),
        ("dm_couriers", "object_id", 4, "c1", 1),
        ("dm_orders", "order_key", 1, "o1", 1),
        ("dm_orders", "order_key", 2, "o2", 2),
        (FACTS.name, "delivery_key", 2, "o2", 2),
    ]


def test_check_foreign_keys(run):
    tables = build_detail_tables(
        make_fact(),
        make_fact(None, order=None, restaurant=None),
        make_fact(7, order=8, restaurant=9),
    )
    assert run(audits.check_foreign_keys, tables) == [
        (3, "courier_id", "o3", 7),
        (3, "order_id", "o3", 8),
        (3, "restaurant_id", "o3", 9),
    ]


def test_unresolved_facts(run):
    null_key_facts = [
        make_fact(None, LAST_OF_DECEMBER, order=4),
        make_fact(amount="2", order=None),
        make_fact(None, None, amount="3", order=None),
    ]
    assert run(
        audits.unresolved_facts,
        build_detail_tables(*null_key_facts, make_fact(9, amount="4", order=99)),
    ) == [
        ("o1", "courier", 2023, 12, 4, 0),
        ("o2", "order", 2024, 9, 2, 0),
        ("o3", "both", None, None, 3, 0),
    ]


def test_staging_detail_reconciliation(run):
    facts = build_detail_tables(
        make_fact(tip="100"),
        make_fact(tip=None, amount="1"),
        make_fact(tip="100", amount="1", order=None),
        make_fact(),
    )
    other_deliveries = [
        make_delivery("o4", sum="n/a"),
        make_delivery("o5", delivery_ts=None),
        make_delivery("o6", 15),
        make_delivery("o7", 16),
    ]
    payloads = build_staged_deliveries(
        make_delivery("o1", sum="1e3"),
        make_delivery("o2"),
        make_delivery("o3"),
        *other_deliveries,
    )
    assert run(
        audits.staging_detail_reconciliation,
        facts | payloads | cursors(DDS_CURSORS, {FACTS.name: NOON}),
    ) == [
        ("o1", 1, "loaded", None),
        ("o2", 2, "changed", "sum,tip_sum"),
        ("o3", 3, "loaded", None),
        ("o4", 4, "unsound", None),
        ("o5", None, "undelivered", None),
        ("o6", None, "late", None),
        ("o7", None, "pending", None),
    ]


def test_ledger_control_totals(run):
    tables = build_detail_tables(
        make_fact(),
        make_fact(order=1),
        make_fact(order=99, tip="3"),
        make_fact(9, LAST_OF_DECEMBER, tip=None),
        make_fact(None, None),
    )
    assert run(audits.ledger_control_totals, tables) == [
        ("2023-12", "no_courier", 1, 1000, 0),
        ("2024-09", "paid", 2, 2000, 0),
        ("2024-09", "tips_only", 1, 0, 3),
        ("none", "no_time", 1, 1000, 0),
    ]


def test_duplicate_orders_are_at_most_sixty_seconds_apart(run):
    minute = timedelta(seconds=60)
    duplicates = [
        make_fact(ordered=NOON + offset)
        for offset in (0 * minute, 0 * minute, minute, 2 * minute + ONE_MICROSECOND)
    ]
    tables = build_detail_tables(
        *duplicates,
        make_fact(address="1 main st"),
        make_fact(2),
        make_fact(amount="1"),
        make_fact(None),
        make_fact(None),
    )
    assert run(audits.duplicate_order_suspects, tables) == [
        ("o2", "o1", 1, 1000, 0),
        ("o3", "o2", 1, 1000, 60_000_000),
    ]


def test_source_outage_audit(run):
    last_pages = [
        (50, 200, "[]"),
        (100, 200, "[]"),
        (50, None, None),
        (50, 503, "[]"),
        (50, 200, "{}"),
    ]
    pages = [
        (poll_id, "couriers", offset, POLLED_AT, status, body)
        for poll_id, last_page in enumerate(last_pages)
        for offset, status, body in ((0, 200, "[1, 2]"), (0, 200, "[1, 2]"), last_page)
    ]
    assert [row[2:] for row in run(source.source_outage_audit, {API_PAGES: pages})] == [
        ("complete", 50, 200, 2, 2, 0),
        ("missing_page", 50, None, 2, 0, 1),
        ("no_response", 50, None, 2, 0, 0),
        ("http_error", 50, 503, 2, 0, 0),
        ("bad_body", 50, 200, 2, 0, 0),
    ]


def test_missed_source_deliveries(run):
    source_deliveries = [
        make_delivery("o1", 14),
        make_delivery("early", 14),
        make_delivery("on time"),
        make_delivery("ahead", order_ts="2024-10-01 00:00:01"),
    ]
    pages = {
        API_PAGES: scan(1, "deliveries", source_deliveries)
        + scan(2, "deliveries", [make_delivery("cut", 20), source_deliveries[2]])[:1]
    }
    stg_cursors = cursors(STG_CURSORS, {"api.deliveries": "2024-09-15 11:30:00.9"})
    assert run(
        source.missed_source_deliveries,
        build_detail_tables(make_fact()) | pages | stg_cursors,
        "object_id",
        "reason",
    ) == [
        ("ahead", "dated_ahead"),
        ("cut", "broken_scan"),
        ("early", "before_cursor"),
    ]


def test_arrival_lag_counts_deliveries_strictly_above_each_threshold(run):
    thresholds = (timedelta(minutes=15), timedelta(hours=1), timedelta(days=1))
    lags = [
        threshold + offset
        for threshold in thresholds
        for offset in (0 * ONE_MICROSECOND, ONE_MICROSECOND)
    ]
    first_listing = [
        make_delivery(f"o{n}", delivery_ts=str(october_datetime(1) - lag))
        for n, lag in enumerate(lags)
    ]
    tables = build_collection_scans(
        "deliveries",
        first_listing,
        [
            first_listing[0],
            make_delivery(
                "ahead", delivery_ts=str(october_datetime(2) + ONE_MICROSECOND)
            ),
        ],
    )
    assert run(source.source_arrival_lag, tables) == [
        (date(2024, 10, 1), 6, 5, 3, 1, 86_400),
        (date(2024, 10, 2), 1, 0, 0, 0, -1),
    ]


def test_delivery_change_feed(run):
    versions = [
        {},
        {"sum": "1e3", "address": "moved"},
        {"tip_sum": None},
        {"sum": "n/a"},
        {},
    ]
    tables = build_collection_scans(
        "deliveries", *([make_delivery("o1", **fields)] for fields in versions)
    )
    columns = ("change_no", "polled_at", "old_tip_sum", "new_tip_sum", "new_sum")
    assert run(source.delivery_change_feed, tables, *columns) == [
        (1, october_datetime(3), 100, None, 1000),
        (2, october_datetime(5), None, 100, 1000),
    ]


def test_vanished_source_keys_ignores_collections_without_scans(run):
    listings = build_collection_scans(
        "couriers", [{"_id": "a"}, {"_id": "b"}], [{"_id": "a"}, {"_id": "B"}]
    )
    staged_dimensions = {
        STG_COURIERS: [(1, "a"), (2, "b"), (3, "never")],
        STG_RESTAURANTS: [(1, "r1")],
    }
    assert run(source.vanished_source_keys, listings | staged_dimensions) == [
        ("couriers", "b", 2, october_datetime(1)),
        ("couriers", "never", 3, None),
    ]


def test_payload_field_profile(run):
    payloads = [
        ('{"sum": 1, "sum": "1", "Sum": {"rate": 5}}', october_datetime(1)),
        ('{"sum": "2"}', None),
        ("[]", october_datetime(2)),
    ]
    tables = {
        STG_DELIVERIES: [(n, f"o{n}", *payload) for n, payload in enumerate(payloads)]
    }
    assert run(staging.payload_field_profile, tables) == [
        ("Sum", "object", 1, 0.5, october_datetime(1), october_datetime(1), False),
        ("sum", "string", 2, 1.0, october_datetime(1), october_datetime(1), True),
    ]


def test_snapshot_includes_as_of_timestamp_and_incomplete_scans(run):
    first_as_of = datetime(2024, 9, 8)
    second_as_of = datetime(2024, 9, 22)
    polls = enumerate(
        (first_as_of, first_as_of + ONE_MICROSECOND, second_as_of + ONE_MICROSECOND)
    )
    pages = {
        API_PAGES: [
            scan(poll_id, "couriers", [{"_id": "a"}], polled_at=polled_at)[0]
            for poll_id, polled_at in polls
        ]
    }
    assert run(
        source.raw_history_snapshot,
        pages,
        "as_of",
        "poll_id",
        "first_seen",
        "last_seen",
        "times_seen",
    ) == [
        (first_as_of, 0, first_as_of, first_as_of, 1),
        (second_as_of, 1, first_as_of, first_as_of + ONE_MICROSECOND, 2),
    ]


def test_reverted_courier_name_creates_new_version(run):
    listings = [
        [{"_id": "a", "name": name} for name in names]
        for names in (["X", "A"], ["A"], [None], [None], ["A"])
    ]
    assert run(
        source.courier_name_history, build_collection_scans("couriers", *listings)
    ) == [
        ("a", 1, "A", october_datetime(1), october_datetime(3)),
        ("a", 2, None, october_datetime(3), october_datetime(5)),
        ("a", 3, "A", october_datetime(5), None),
    ]


def test_delivery_time_percentiles_use_nearest_rank(run):
    durations = [0, 1, 2, 3, 4.999999, 50, 60, 70, 80, 900, -0.000001]
    tables = build_detail_tables(
        *(
            make_fact(9, ordered=NOON - timedelta(seconds=duration))
            for duration in durations
        ),
        make_fact(9, ordered=None),
    )
    assert run(analytics.delivery_time_percentiles, tables) == [
        (9, 2024, 9, 10, 4, 80, 900)
    ]


def test_gap_of_exactly_two_hours_does_not_end_shift(run):
    start = datetime(2024, 1, 10, 23)
    max_gap = timedelta(hours=2)
    next_shift_start = start + 2 * max_gap + ONE_MICROSECOND
    tables = build_detail_tables(
        make_fact(at=start),
        make_fact(at=start, tip="2"),
        make_fact(at=start + max_gap),
        make_fact(at=next_shift_start, tip=None, order=None),
    )
    assert run(analytics.courier_shifts, tables) == [
        (1, start, start + max_gap, 3, 3000, 2),
        (1, next_shift_start, next_shift_start, 1, None, None),
    ]


def test_frequent_address_threshold_is_inclusive(run):
    addresses = [*[""] * 3, *[None] * 50, *map(str, range(2997))]
    assert run(
        analytics.frequent_addresses,
        build_detail_tables(*(make_fact(address=address) for address in addresses)),
    ) == [("", 3)]


def test_rating_rings_require_three_top_ratings_and_five_percent_share(run):
    edges = [
        (1, "x", 3),
        (2, "x", 3),
        (2, "y", 3),
        (3, "y", 3),
        (4, "y", 3),
        (5, "y", 2),
        (6, "", 3),
        (7, "", 3),
    ]
    top_rated_facts = [
        make_fact(courier, address=address)
        for courier, address, count in edges
        for _ in range(count)
    ]
    tables = build_detail_tables(
        *top_rated_facts,
        *[make_fact(3, rating="4.9")] * 57,
        *[make_fact(4, rating="4.9")] * 58,
    )
    assert run(analytics.rating_rings, tables) == [
        (1, 1, 3, 1),
        (2, 1, 3, 2),
        (3, 1, 3, 1),
    ]
