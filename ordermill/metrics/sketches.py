"""Approximate metrics from bounded-size sketches, for dashboards that do not need exact values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import all_not_null
from ordermill.functions.times import month_key
from ordermill.metrics.sales import completed, with_category

# 2^15 HyperLogLog registers: at most 32 KB a day, for a standard error of 0.6%.
BUYER_SKETCH_BITS = 15

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A product's estimated line count is off by at most 3.5 / MAX_TRACKED_PRODUCTS of the monthly total.
MAX_TRACKED_PRODUCTS = 10_000


def build_daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Return each day's exact purchase count and a mergeable HyperLogLog sketch of its buyers."""
    return purchases.groupBy(F.to_date("order_timestamp").alias("order_date")).agg(
        F.count("*").alias("order_count"),
        F.hll_sketch_agg("user_id", BUYER_SKETCH_BITS).alias("buyers"),
    )


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into purchase and estimated buyer counts by day, week, month and overall."""
    period_starts = {
        "day": F.col("order_date"),
        "week": F.trunc("order_date", "week"),
        "month": F.trunc("order_date", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = sketches.withColumns(period_starts).unpivot(
        ["order_count", "buyers"], list(period_starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Estimate quantiles of completed order totals per month and restaurant category."""
    valid_orders = completed(orders).where(all_not_null("total", "order_timestamp"))
    estimates = F.percentile_approx(
        "total", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped = with_category(valid_orders, restaurants).groupBy(
        month_key("order_timestamp").alias("order_month"), "restaurant_category"
    )
    return grouped.agg(
        F.count("*").alias("order_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def estimate_best_sellers(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products estimated to account for at least `min_share` of a month's sold lines.

    A frequent-items sketch per month keeps memory independent of catalogue size. It never
    underestimates, so there may be a few false positives but no best seller is missed.
    """
    max_error = 3.5 / MAX_TRACKED_PRODUCTS
    if min_share < 3 * max_error:
        raise ValueError(
            f"Shares under {3 * max_error:.2%} are lost in the sketch's error"
        )
    max_candidates = math.ceil(1 / (min_share - max_error))
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("product_id"),
        F.lit(max_candidates),
        F.lit(MAX_TRACKED_PRODUCTS),
    )
    monthly_counts = (
        lines.where(all_not_null("product_id", "order_timestamp"))
        .groupBy(month_key("order_timestamp").alias("order_month"))
        .agg(F.count("*").alias("month_lines"), frequent_items.alias("frequent"))
    )
    candidates = monthly_counts.select(
        "order_month",
        "month_lines",
        F.inline("frequent").alias("product_id", "lines_estimate"),
    )
    return candidates.where(
        F.col("lines_estimate") / F.col("month_lines") >= min_share
    ).select("order_month", "product_id", "month_lines", "lines_estimate")
