"""Jobs that compute product metrics from a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import TimestampLike
from ordermill.job import job
from ordermill.metrics import buyers, products, restaurants, revenue, sketches
from ordermill.metrics.sales import filter_purchases, get_sold_lines, summarise_orders
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import (
    ITEM_CHANGES,
    ITEMS,
    ORDER_CHANGES,
    ORDERS,
    PRODUCTS,
    RESTAURANTS,
    USERS,
)
from ordermill.sources.warehouse import MARTS, Warehouse


@job
def daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Report each day's completed orders, revenue and average order value."""
    tables = Extracts(spark, source)
    return revenue.daily_revenue(summarise_orders(tables[ORDERS], tables[ITEMS]))


@job
def revenue_restatement(spark: SparkSession, source: str) -> DataFrame:
    """List the dates whose published totals change due to late orders, refunds or corrections."""
    tables = Extracts(spark, source)
    return revenue.compute_restatement(
        tables[ORDERS], tables[ITEMS], tables[ORDER_CHANGES], tables[ITEM_CHANGES]
    )


@job
def revenue_cube(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write a cube of orders, buyers and revenue by month, category, platform and channel."""
    tables = Extracts(spark, source)
    order_summary = summarise_orders(tables[ORDERS], tables[ITEMS])
    cube = revenue.revenue_cube(order_summary, tables[RESTAURANTS], tables[USERS])
    return Warehouse(spark, warehouse).replace(MARTS, "revenue_cube", cube)


@job
def order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Recompute each order's total and basket size from its lines, and flag header mismatches."""
    tables = Extracts(spark, source)
    return revenue.reconcile_order_totals(tables[ORDERS], tables[ITEMS])


@job
def top_products(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """List the top products by revenue from completed orders."""
    tables = Extracts(spark, source)
    return products.get_top_products(
        get_sold_lines(tables[ORDERS], tables[ITEMS]), tables[PRODUCTS], n
    )


@job
def top_products_by_category(
    spark: SparkSession, source: str, n: int = 10
) -> DataFrame:
    """List the top products by revenue for each month and restaurant category."""
    tables = Extracts(spark, source)
    lines = get_sold_lines(tables[ORDERS], tables[ITEMS])
    return products.get_top_products_by_category(
        lines, tables[RESTAURANTS], tables[PRODUCTS], n
    )


@job
def product_revenue_classes(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by revenue and classify them as head (A), middle (B) or long tail (C)."""
    tables = Extracts(spark, source)
    return products.classify_products_by_revenue(
        get_sold_lines(tables[ORDERS], tables[ITEMS])
    )


@job
def order_breadth(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct products in each completed order."""
    tables = Extracts(spark, source)
    return products.count_products_per_order(tables[ORDERS], tables[ITEMS])


@job
def cross_sell_rate(
    spark: SparkSession, source: str, min_products: int = 2
) -> DataFrame:
    """Report the percentage of completed orders with at least `min_products` distinct products."""
    tables = Extracts(spark, source)
    if min_products == 2:
        return products.cross_sell_rate(summarise_orders(tables[ORDERS], tables[ITEMS]))
    return products.compute_multi_product_rate(
        tables[ORDERS], tables[ITEMS], min_products
    )


@job
def user_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count each buyer's completed orders and distinct products purchased."""
    tables = Extracts(spark, source)
    return buyers.summarise_users(get_sold_lines(tables[ORDERS], tables[ITEMS]))


@job
def rolling_activity(spark: SparkSession, source: str) -> DataFrame:
    """Report daily active buyers, plus rolling 7-day and 28-day buyers and revenue."""
    return buyers.compute_rolling_activity(
        filter_purchases(Extracts(spark, source)[ORDERS])
    )


@job
def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly buyer retention for each sign-up month cohort."""
    tables = Extracts(spark, source)
    return buyers.compute_cohort_retention(
        tables[USERS], filter_purchases(tables[ORDERS])
    )


@job
def channel_value(
    spark: SparkSession,
    source: str,
    signed_up_before: TimestampLike = "2024-06-01",
    first_days: int = 30,
) -> DataFrame:
    """Compare acquisition channels by purchase activity within `first_days` days of sign-up.

    Use `signed_up_before` to exclude users whose observation window is incomplete.
    """
    tables = Extracts(spark, source)
    purchases = filter_purchases(tables[ORDERS])
    return buyers.compute_channel_value(
        tables[USERS], purchases, signed_up_before, first_days
    )


@job
def user_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend for campaign targeting."""
    return buyers.compute_rfm_scores(filter_purchases(Extracts(spark, source)[ORDERS]))


@job
def user_order_sequence(spark: SparkSession, source: str) -> DataFrame:
    """Number each user's purchases and add the time since the previous one and cumulative spend."""
    return buyers.build_order_sequence(
        filter_purchases(Extracts(spark, source)[ORDERS])
    )


@job
def restaurant_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report each restaurant's orders, failed orders, revenue, repeat buyers and cross-sell rate."""
    tables = Extracts(spark, source)
    return restaurants.build_restaurant_scorecard(
        tables[RESTAURANTS], tables[ORDERS], tables[ITEMS]
    )


@job
def daily_order_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag days when a restaurant's order count is over double or under half its weekday baseline."""
    return restaurants.detect_order_anomalies(Extracts(spark, source)[ORDERS])


@job
def approx_active_buyers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and use them to estimate active buyers over longer periods."""
    daily_sketches = sketches.build_daily_buyer_sketches(
        filter_purchases(Extracts(spark, source)[ORDERS])
    )
    stored_sketches = Warehouse(spark, warehouse).replace(
        MARTS, "daily_buyer_sketches", daily_sketches
    )
    return sketches.estimate_active_buyers(stored_sketches)


@job
def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail order values per month and restaurant category."""
    tables = Extracts(spark, source)
    return sketches.estimate_order_value_quantiles(tables[ORDERS], tables[RESTAURANTS])


@job
def approx_best_sellers(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate each month's most frequently ordered products using bounded memory."""
    tables = Extracts(spark, source)
    return sketches.estimate_best_sellers(
        get_sold_lines(tables[ORDERS], tables[ITEMS]), min_share
    )
