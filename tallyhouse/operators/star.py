"""Joins from the delivery fact table to its dimensions.

Orders and couriers grow with the facts, so Spark decides whether to broadcast them. The restaurant key is
heavily skewed (one restaurant has nearly all deliveries), so that dimension is broadcast if its row count is small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    is_broadcastable,
    prefilter_by_keys,
    prefilter_if_small,
)
from tallyhouse.operators.skew import HotKeys
from tallyhouse.runtime import run_concurrently

_COURIER_COLUMNS = (
    "id AS courier_id",
    "object_id AS courier_key",
    "name AS courier_name",
)


def prefilter_orders(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Prefilter orders by the ids in ``facts`` if it is small, to avoid shuffling the whole dimension."""
    return prefilter_if_small(orders, facts.selectExpr("order_id AS id"), "id")


def prefilter_orders_by_range(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Like :func:`prefilter_orders`, but also let the scan skip files outside the id range that ``facts`` references."""
    min_id, max_id = facts.agg(F.min("order_id"), F.max("order_id")).first()
    return prefilter_orders(
        facts, orders.filter(F.col("id").between(F.lit(min_id), F.lit(max_id)))
    )


def prefilter_couriers(facts: DataFrame, couriers: DataFrame) -> DataFrame:
    """Prefilter couriers by the ids in ``facts``."""
    return prefilter_by_keys(couriers, facts.selectExpr("courier_id AS id"), "id")


def join_orders(
    facts: DataFrame, orders: DataFrame, spread_by: str = "delivery_ts"
) -> DataFrame:
    """Add ``has_order`` and the matched order's ``order_key``, ``order_ts`` and ``order_sum``.

    Facts with a null order id are distributed by hashing ``spread_by``; otherwise they would all go to one task.
    Pass a key column if facts with a null timestamp are needed too.
    """
    order_lookup = orders.selectExpr(
        "id AS matched_id", "order_key", "order_ts", "sum AS order_sum"
    )
    join_condition = F.expr(
        f"coalesce(order_id, xxhash64({spread_by})) = matched_id AND order_id IS NOT NULL"
    )
    joined = facts.join(order_lookup, join_condition, "left")
    return joined.selectExpr("*", "matched_id IS NOT NULL AS has_order").drop(
        "matched_id"
    )


def join_couriers(
    totals: DataFrame, couriers: DataFrame, on: str = "courier_id", how: str = "inner"
) -> DataFrame:
    """Join ``courier_id``, ``courier_key`` and ``courier_name`` to totals; by default, keep known couriers only.

    Intended for aggregated data, which has few rows per courier.
    """
    return totals.join(couriers.selectExpr(*_COURIER_COLUMNS), on, how)


def join_dimensions(
    facts: DataFrame, orders: DataFrame, couriers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Add the columns of all three dimensions. Unmatched facts get nulls and are never dropped."""
    dimensions = {
        "order_id": orders.selectExpr(
            "id AS order_id", "order_key", "order_ts", "sum AS order_sum"
        ),
        "courier_id": couriers.selectExpr(*_COURIER_COLUMNS),
        "restaurant_id": restaurants.selectExpr(
            "id AS restaurant_id", "name AS restaurant_name"
        ),
    }
    return join_dimensions_salted(facts, dimensions)


def join_dimensions_salted(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join the three dimensions, salting hot keys. ``dimensions`` maps each join key to its dimension."""
    hot_keys, broadcast_restaurants = run_concurrently(
        facts.sparkSession,
        lambda: HotKeys.of_each(facts, *dimensions, exact=is_broadcastable(facts)),
        lambda: is_broadcastable(dimensions["restaurant_id"]),
    )
    for join_key, dimension in dimensions.items():
        if join_key == "restaurant_id" and broadcast_restaurants:
            facts = facts.join(F.broadcast(dimension), join_key, "left")
        else:
            facts = hot_keys[join_key].join(facts, dimension, "left")
    return facts
