"""Per-delivery predictions of low-rating probability and expected tip.

Both models train on deliveries before a cutoff and score those at or after it. Courier and address
cardinality is too high for one-hot encoding, so both use smoothed target encodings computed with joins,
which keeps the regressions to a few features.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import moment, seconds_between
from tallyhouse.operators.skew import HotKeys, aggregate_for_skew_join
from tallyhouse.operators.star import join_orders
from tallyhouse.runtime import materialize_to_parquet

LOW_RATING_THRESHOLD = 4
# Target-encoding smoothing: the delivery count at which a courier's or address's own mean gets 50% weight.
SHRINKAGE = {"courier_id": 20, "address": 8}


def score_low_ratings(
    facts: DataFrame, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return ``is_low`` and ``low_probability`` for every delivery at or after ``cutoff``, including unrated ones."""
    duration_minutes = seconds_between(F.col("order_ts"), F.col("delivery_ts")) / 60
    deliveries = materialize_to_parquet(
        _split_by_cutoff(facts, orders, cutoff)
        .withColumns(
            {
                "is_low": F.col("rating") < LOW_RATING_THRESHOLD,
                "minutes": duration_minutes,
            }
        )
        .selectExpr(
            "delivery_key",
            *SHRINKAGE,
            "recent",
            "is_low",
            "if(recent, NULL, double(is_low)) AS label",
            "sign(minutes) * log1p(abs(minutes)) AS slowness",
        )
    )
    base_rate = deliveries.selectExpr("avg(label)").first()[0]
    if base_rate in (None, 0.0, 1.0):
        probability = F.lit(0.5 if base_rate is None else base_rate)
    else:
        # Negative durations are clock errors, so they get a separate coefficient.
        duration_features = (
            "greatest(slowness, 0)",
            "least(slowness, 0)",
            "slowness IS NULL",
        )
        features = ("courier_id_effect", "address_effect", *duration_features)
        deliveries = _add_features(deliveries, F.col("label") - base_rate, features)
        log_odds = _fit_linear_predictor(
            LogisticRegression(regParam=1e-4, tol=1e-5), deliveries
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return deliveries.filter("recent").select(
        "delivery_key", "is_low", probability.alias("low_probability")
    )


def expect_tips(facts: DataFrame, orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``tip_sum`` and ``expected_tip`` for every delivery at or after ``cutoff``.

    The tip is modelled as a fraction of the order amount that varies with the rating and the customer's tip history.
    """
    deliveries = materialize_to_parquet(
        _split_by_cutoff(facts, orders, cutoff).selectExpr(
            "delivery_key",
            *SHRINKAGE,
            "recent",
            "tip_sum",
            "if(recent, NULL, double(tip_sum)) AS label",
            "double(order_sum) AS amount",
            "double(rating) AS stars",
        )
    )
    # asinh dampens outliers: it is nearly linear for typical tip rates and logarithmic for very large ones.
    tip_rate = F.expr("asinh(try_divide(label, amount))")
    aggregates = (
        F.avg("label"),
        F.stddev_pop("label"),
        F.avg(tip_rate),
        F.avg("amount"),
        F.avg("stars"),
    )
    mean_tip, tip_stddev, mean_tip_rate, mean_amount, mean_stars = (
        deliveries.filter("label IS NOT NULL")
        .agg(*map(F.zeroifnull, aggregates))
        .first()
    )
    if not tip_stddev:
        prediction = F.lit(mean_tip)
    else:
        amount = f"coalesce(amount, {mean_amount}D)"
        stars = f"coalesce(stars, {mean_stars}D)"
        address_effect = "address_effect"
        rate_terms = (
            "1",
            stars,
            f"pow({stars}, 2)",
            address_effect,
            f"{stars} * {address_effect}",
            "courier_id_effect",
        )
        features = (
            stars,
            address_effect,
            *(f"{amount} * {term}" for term in rate_terms),
        )
        deliveries = _add_features(deliveries, tip_rate - mean_tip_rate, features)
        prediction = _fit_linear_predictor(
            LinearRegression(solver="normal", regParam=1e-4 * tip_stddev), deliveries
        )
    expected_tip = F.greatest(prediction, F.lit(0.0)).alias("expected_tip")
    return deliveries.filter("recent").select("delivery_key", "tip_sum", expected_tip)


def _split_by_cutoff(
    facts: DataFrame, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Flag the deliveries to score as ``recent``. Addresses are only used as keys, so they are replaced by hashes."""
    hashed = facts.withColumn(
        "address", F.expr("nvl2(address, xxhash64(address), NULL)")
    )
    deliveries = join_orders(hashed.filter("delivery_ts IS NOT NULL"), orders)
    return deliveries.withColumn("recent", F.col("delivery_ts") >= moment(cutoff))


def _add_features(
    deliveries: DataFrame, residual: Column, features: Sequence[str]
) -> DataFrame:
    """Add a ``features`` array from SQL expressions that may reference ``courier_id_effect`` and ``address_effect``.

    Each effect is a leave-one-out target encoding: the smoothed mean ``residual`` of the key's other
    deliveries. Excluding the row's own outcome prevents target leakage.
    """
    encoded = with_residuals = deliveries.withColumn("surprise", residual)
    hot_keys = HotKeys.of_each(deliveries, *SHRINKAGE)
    for key, shrinkage in SHRINKAGE.items():
        labelled = with_residuals.dropna(subset=[key, "surprise"])
        key_stats = aggregate_for_skew_join(
            labelled,
            [key],
            F.sum("surprise").alias("key_total"),
            F.count("*").alias("key_count"),
        )
        leave_one_out_mean = f"(key_total - coalesce(surprise, 0)) / (key_count - int(surprise IS NOT NULL) + {shrinkage})"
        joined = hot_keys[key].join(
            encoded, key_stats, "left", spread_by="delivery_key"
        )
        encoded = joined.selectExpr(
            *encoded.columns, f"coalesce({leave_one_out_mean}, 0) AS {key}_effect"
        )
    feature_array = F.array(*(F.expr(feature).cast("double") for feature in features))
    return materialize_to_parquet(
        encoded.select(*deliveries.columns, feature_array.alias("features")).drop(
            *SHRINKAGE
        )
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression, deliveries: DataFrame
) -> Column:
    """Fit on the labelled rows, and return the linear predictor as a plain column expression."""
    training = deliveries.filter("label IS NOT NULL").select(
        "label", array_to_vector("features").alias("features")
    )
    model = estimator.fit(training)
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
