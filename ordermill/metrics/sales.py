"""Base datasets for metrics, at line-item or order grain.

Each can be built from the source tables or from the stored fact table. Both forms have the same
columns, so a metric can run on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import all_not_null, sum_or_zero
from ordermill.functions.orders import is_completed
from ordermill.operators.joins import skew_join
from ordermill.plans.staging import stg_order_items

_LINE_COLUMNS = (
    "item_id",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "item_revenue",
)


def completed(df: DataFrame) -> DataFrame:
    """Filter orders or fact rows to those with a completed status."""
    return df.where(is_completed())


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return completed orders with a non-null user and timestamp, with or without line items."""
    return completed(orders).where(all_not_null("user_id", "order_timestamp"))


def get_sold_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join line items to completed orders, keeping both sides' columns plus `item_revenue`."""
    return skew_join(stg_order_items(items), completed(orders), "order_id", "inner")


def summarise_orders(
    orders: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join orders to their line-item totals; `how="left"` keeps orders without line items.

    Items are aggregated before the join, so it sees one row per order regardless of order size.
    """
    item_totals = stg_order_items(items).groupBy("order_id").agg(*_line_aggregates())
    return orders.join(item_totals, "order_id", how)


def summarise_fact(fact: DataFrame, *keep_columns: str) -> DataFrame:
    """Aggregate the fact table to order grain, counting the amount charged once as `total`.

    If `keep_columns` is given, only those order columns and the order id are kept. The rest are
    shuffled as a single 64-bit hash, which still distinguishes different orders that share an id.
    """
    order_columns = [name for name in fact.columns if name not in _LINE_COLUMNS]
    keys = [
        name
        for name in order_columns
        if not keep_columns or name in ("order_id", *keep_columns)
    ]
    if hashed_columns := [name for name in order_columns if name not in keys]:
        # xxhash64 skips nulls, so also hash each column's null indicator.
        keys.append(
            F.xxhash64(*hashed_columns, *map(F.isnull, hashed_columns)).alias("_others")
        )
    orders = fact.groupBy(keys).agg(*_line_aggregates()).drop("_others")
    return orders.withColumnRenamed("order_revenue", "total")


def with_category(df: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add `restaurant_category` to orders or line items; it is null for an unknown restaurant."""
    categories = restaurants.select(
        "restaurant_id", F.col("category").alias("restaurant_category")
    )
    return skew_join(df, categories, "restaurant_id")


def with_channel(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add `acquisition_channel` to orders or line items; it is null for an unknown user."""
    return skew_join(df, users.select("user_id", "acquisition_channel"), "user_id")


def _line_aggregates() -> list[Column]:
    """Return the per-order aggregates over line items.

    A multi-item order has at least two lines, even of the same product. A cross-sell has at least
    two distinct products.
    """
    return [
        F.count("*").alias("item_count"),
        sum_or_zero("quantity").alias("total_item_quantity"),
        sum_or_zero("item_revenue").alias("item_revenue"),
        (F.count("*") >= 2).alias("is_multi_item"),
        F.coalesce(F.min("product_id") < F.max("product_id"), F.lit(False)).alias(
            "is_cross_sell"
        ),
    ]
