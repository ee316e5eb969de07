"""Forecast daily order volume from its trend and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime import checkpoint

# Prior scale of the trend slope, as a fraction of mean volume per day.
PLAUSIBLE_GROWTH = 0.01


def forecast_orders(
    orders: DataFrame, start_date: date, days: int = 30, half_life_days: int = 180
) -> DataFrame:
    """Return ``actual_orders`` and ``forecast_orders`` for ``days`` consecutive dates beginning at ``start_date``.

    A separate linear trend is fitted per weekday, so the weekend peak scales with overall growth. The fit
    uses every date from the first order up to ``start_date``, including dates with no orders, with weights
    that halve every ``half_life_days``. A ridge penalty proportional to the residual variance shrinks the
    slope, so a short, noisy history forecasts close to its mean. The fit runs on one aggregated row per date.
    """
    daily_counts = checkpoint(
        orders.groupBy(F.expr("date(order_ts)").alias("order_date")).count()
    )
    start = F.lit(start_date)
    dates = F.sequence(F.least(F.min("order_date"), start), F.date_add(start, days - 1))
    series = daily_counts.select(F.explode(dates).alias("order_date")).join(
        daily_counts, "order_date", "left"
    )

    day_offset = F.datediff("order_date", start).cast("double")
    actual = F.zeroifnull("count")
    weight = F.when(day_offset < 0, F.pow(2.0, day_offset / half_life_days))
    weekday_window = Window.partitionBy(F.dayofweek("order_date"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(weekday_window) / F.sum(weight).over(
            weekday_window
        )

    def weighted_cov(x: Column, y: Column) -> Column:
        return weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)

    # The epsilon prevents rounding errors from producing a slope when there is only one week of history.
    day_variance = weighted_cov(day_offset, day_offset) + 1e-6
    covariance = weighted_cov(day_offset, actual)
    residual_variance = F.greatest(
        weighted_cov(actual, actual) - covariance * covariance / day_variance,
        F.lit(0.0),
    )
    ridge_penalty = F.zeroifnull(
        F.try_divide(
            residual_variance, F.pow(PLAUSIBLE_GROWTH * weighted_mean(actual), 2)
        )
    )
    slope = covariance / (
        day_variance + ridge_penalty / F.sum(weight).over(weekday_window)
    )
    forecast = F.greatest(
        weighted_mean(actual) + slope * (day_offset - weighted_mean(day_offset)),
        F.lit(0.0),
    )
    return series.select(
        "order_date", actual.alias("actual_orders"), forecast.alias("forecast_orders")
    ).filter(day_offset >= 0)
