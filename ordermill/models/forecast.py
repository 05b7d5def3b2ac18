"""Forecast daily completed orders per restaurant."""

from __future__ import annotations

from collections import Counter
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import zero_if_null
from ordermill.functions.money import safe_divide
from ordermill.functions.times import TimestampLike, timestamp_ntz_literal
from ordermill.metrics.restaurants import count_daily_orders
from ordermill.operators.joins import skew_join
from ordermill.scratch import materialize_table

SHARE_HALF_LIFE_DAYS = 28
RECENT_WEEKS = 4


def forecast_demand(
    orders: DataFrame, start: TimestampLike, horizon_days: int = 14
) -> DataFrame:
    """Return daily forecast and actual orders from `start`, for restaurants with a prior order.

    Most restaurants have too few orders to estimate their own weekly seasonality or trend, so the
    forecast is top-down: the market total is forecast, then allocated by recent market share.
    """
    start_date = F.to_date(timestamp_ntz_literal(start))
    daily_counts = materialize_table(
        count_daily_orders(orders).withColumn(
            "day", F.datediff("order_date", start_date)
        )
    )
    history = daily_counts.where(F.col("day") < 0)
    market_forecast = F.posexplode(
        F.lit(_forecast_market_orders(history, horizon_days))
    ).alias("day", "market")
    forecasts = _compute_market_shares(history).select("*", market_forecast)
    return forecasts.join(
        daily_counts.where(F.col("day") >= 0), ["restaurant_id", "day"], "left"
    ).select(
        "restaurant_id",
        F.date_add(start_date, "day").alias("order_date"),
        zero_if_null("order_count").alias("actual_orders"),
        (F.col("share") * F.col("market")).alias("forecast_orders"),
    )


def _forecast_market_orders(history: DataFrame, horizon_days: int) -> list[float]:
    """Forecast total orders for days 0, 1, ... from recent same-weekday totals, adjusted for trend.

    Both the level and the trend use medians, so holidays and outages do not distort the forecast.
    """
    window_days = 7 * RECENT_WEEKS
    recent_totals = (
        history.where(F.col("day") >= -2 * window_days)
        .groupBy("day")
        .sum("order_count")
    )
    totals = Counter(dict(recent_totals.collect()))
    growth_ratios = [
        totals[day] / totals[day - window_days]
        for day in range(-window_days, 0)
        if totals[day - window_days]
    ]
    daily_growth = median(growth_ratios or [1]) ** (1 / window_days)

    def forecast_day(day: int) -> float:
        same_weekdays = range(day % 7 - window_days, 0, 7)
        return median(
            totals[past_day] * daily_growth ** (day - past_day)
            for past_day in same_weekdays
        )

    return [forecast_day(day) for day in range(horizon_days)]


def _compute_market_shares(history: DataFrame) -> DataFrame:
    """Compute each restaurant's recency-weighted `share` of all orders since its first order."""
    weighted_orders = F.sum(
        F.col("order_count") * F.pow(2, F.col("day") / SHARE_HALF_LIFE_DAYS)
    )
    restaurant_totals = history.groupBy("restaurant_id").agg(
        F.min("day").alias("day"), weighted_orders.alias("own")
    )
    # The unpartitioned window sees only one row per calendar day.
    cumulative_orders = F.sum(weighted_orders).over(Window.orderBy(F.desc("day")))
    market_totals = history.groupBy("day").agg(cumulative_orders.alias("all_since"))
    share = zero_if_null(safe_divide("own", "all_since"))
    return skew_join(restaurant_totals, market_totals, "day").select(
        "restaurant_id", share.alias("share")
    )
