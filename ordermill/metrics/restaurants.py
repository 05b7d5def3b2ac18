"""Restaurant performance metrics and order volume anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import all_not_null, zero_if_null, sum_or_zero
from ordermill.functions.money import safe_divide
from ordermill.functions.orders import is_completed, is_failed
from ordermill.metrics.sales import completed, summarise_orders

# Lags in days that form the baseline: the same weekday in each of the previous four weeks.
BASELINE_LAGS = (7, 14, 21, 28)


def build_restaurant_scorecard(
    restaurants: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute total and failed order counts, revenue, buyers and cross-sell rate per restaurant.

    Revenue, buyers and cross-sell rate only include sold orders: completed orders that have lines.
    """
    is_sold = is_completed() & all_not_null("item_count")
    per_customer = (
        summarise_orders(orders, items, "left")
        .groupBy("restaurant_id", "user_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_failed()).alias("failed_orders"),
            F.sum(F.when(is_sold, F.col("item_revenue"))).alias("total_revenue"),
            F.count_if(is_sold).alias("sold"),
            F.count_if(is_sold & F.col("is_cross_sell")).alias("cross_sold"),
        )
    )
    agg_exprs = {
        **{
            name: F.sum(name)
            for name in ("order_count", "failed_orders", "total_revenue")
        },
        "buyers": F.count(F.when(F.col("sold") >= 1, F.col("user_id"))),
        "repeat_buyers": F.count(F.when(F.col("sold") >= 2, F.col("user_id"))),
    }
    per_restaurant = per_customer.groupBy("restaurant_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items()),
        safe_divide(F.sum("cross_sold"), F.sum("sold")).alias("cross_sell_rate"),
    )
    return restaurants.join(per_restaurant, "restaurant_id", "left").select(
        "restaurant_id",
        *(zero_if_null(name).alias(name) for name in agg_exprs),
        "cross_sell_rate",
    )


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count completed orders per restaurant and day, omitting days with none."""
    valid_orders = completed(orders).where(
        all_not_null("restaurant_id", "order_timestamp")
    )
    grouped = valid_orders.groupBy(
        "restaurant_id", F.to_date("order_timestamp").alias("order_date")
    )
    return grouped.agg(F.count("*").alias("order_count"))


def detect_order_anomalies(
    orders: DataFrame, min_baseline: float = 3, factor: float = 2
) -> DataFrame:
    """Find days when a restaurant's orders are above `baseline * factor` or below `baseline / factor`.

    The baseline is the median count for the same weekday over the previous four weeks. Each daily
    count is exploded onto the later dates whose baseline includes it, so days with no orders are
    also checked without needing a calendar table.
    """
    daily_counts = count_daily_orders(orders)
    max_order_date = daily_counts.agg(F.max("order_date")).scalar()
    lagged_counts = [
        sum_or_zero(F.when(F.col("lag") == lag, F.col("order_count")))
        for lag in (0, *BASELINE_LAGS)
    ]
    prior_counts = F.sort_array(F.array(*lagged_counts[1:]))
    with_baseline = (
        daily_counts.withColumn("lag", F.explode(F.lit([0, *BASELINE_LAGS])))
        .groupBy("restaurant_id", F.date_add("order_date", "lag").alias("order_date"))
        .agg(
            lagged_counts[0].alias("order_count"),
            ((prior_counts[1] + prior_counts[2]) / 2).alias("baseline"),
        )
    )
    count = F.col("order_count")
    baseline = F.col("baseline")
    direction = F.when(count > baseline * factor, "spike").when(
        count * factor < baseline, "drop"
    )
    eligible_days = with_baseline.where(
        (F.col("order_date") <= max_order_date) & (baseline >= min_baseline)
    )
    return eligible_days.withColumn("direction", direction).where(
        all_not_null("direction")
    )
