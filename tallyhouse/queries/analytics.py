"""Descriptive analytics and model queries on the deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.deliveries import expect_tips, score_low_ratings
from tallyhouse.models.forecast import forecast_orders
from tallyhouse.models.ratings import compute_adjusted_ratings
from tallyhouse.models.rings import find_rings
from tallyhouse.queries.trial import read_exported_tables
from tallyhouse.reports import deliveries
from tallyhouse.tables import DM_ORDERS, FACTS

# Train/test split: the models train on data before this timestamp and predict from it onwards.
HOLDOUT_START = datetime(2024, 6, 11)


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 90th percentile and maximum delivery time per courier and period."""
    return deliveries.compute_duration_percentiles(
        *read_exported_tables(spark, data_dir, FACTS, DM_ORDERS)
    )


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, split at gaps of over two hours, with turnover and tips."""
    return deliveries.sessionize_shifts(
        *read_exported_tables(spark, data_dir, FACTS, DM_ORDERS)
    )


def approx_period_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active couriers and served addresses, per period and overall."""
    return deliveries.estimate_period_reach(FACTS.read(spark, data_dir))


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the order amounts per period."""
    return deliveries.estimate_order_quantiles(
        *read_exported_tables(spark, data_dir, FACTS, DM_ORDERS)
    )


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that receive at least 0.1% of all deliveries."""
    return deliveries.find_frequent_addresses(FACTS.read(spark, data_dir))


def adjusted_courier_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each courier's mean rating, both raw and adjusted for customer rating bias."""
    return compute_adjusted_ratings(FACTS.read(spark, data_dir))


def rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of couriers connected by addresses that repeatedly give them top ratings."""
    return find_rings(FACTS.read(spark, data_dir))


def low_rating_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the probability of a rating below 4 for every delivery from ``cutoff`` onwards."""
    return score_low_ratings(
        *read_exported_tables(spark, data_dir, FACTS, DM_ORDERS), cutoff
    )


def tip_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the expected tip for every delivery from ``cutoff`` onwards."""
    return expect_tips(*read_exported_tables(spark, data_dir, FACTS, DM_ORDERS), cutoff)


def daily_order_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual orders for the 30 days starting at ``cutoff``."""
    return forecast_orders(DM_ORDERS.read(spark, data_dir), cutoff.date())
