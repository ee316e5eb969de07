"""Detect rating fraud rings: couriers linked by addresses that repeatedly give top ratings, a sign of pay-tier abuse."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.tariff import MAX_RATING
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import aggregate_for_skew_join
from tallyhouse.runtime import materialize_to_parquet


def find_rings(
    facts: DataFrame, min_ratings: int = 3, min_share: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return each ring member with its ``ring_id`` (the minimum courier id), ``ring_size`` and linked address count.

    A courier is linked to an address that gave them at least ``min_ratings`` top ratings, if these make up at
    least ``min_share`` of the courier's deliveries. Couriers linked to the same address belong to the same ring.
    """
    assigned_deliveries = facts.filter("courier_id IS NOT NULL")
    delivery_counts = aggregate_for_skew_join(
        assigned_deliveries, ["courier_id"], F.count("*").alias("deliveries")
    )
    links = materialize_to_parquet(
        assigned_deliveries.filter(
            (F.col("rating") == MAX_RATING) & (F.col("address") != "")
        )
        .groupBy("courier_id", "address")
        .agg(F.count("*").alias("top_ratings"))
        .filter(F.col("top_ratings") >= min_ratings)
        .join(delivery_counts, "courier_id")
        .filter(F.col("top_ratings") >= F.col("deliveries") * min_share)
        .select("courier_id", "address")
    )
    # Connecting an address's couriers to one hub courier yields the same components as generating all pairs.
    hubs = aggregate_for_skew_join(links, ["address"], F.min("courier_id").alias("hub"))
    members = connected_components(
        links.join(hubs, "address").select("courier_id", "hub")
    ).toDF("courier_id", "ring_id")
    return (
        members.join(
            aggregate_for_skew_join(
                members, ["ring_id"], F.count("*").alias("ring_size")
            ),
            "ring_id",
        )
        .join(
            links.groupBy("courier_id").agg(F.count("*").alias("tied_addresses")),
            "courier_id",
        )
        .select("courier_id", "ring_id", "ring_size", "tied_addresses")
    )
