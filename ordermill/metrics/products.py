"""Product sales metrics. `lines` holds sold order lines or completed lines from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import all_not_null, sum_or_zero
from ordermill.functions.money import percentage, safe_divide
from ordermill.functions.times import month_key
from ordermill.metrics.sales import completed, with_category
from ordermill.operators.ordered import (
    OrderedGroups,
    group_sum,
    row_number,
    running_sum,
)

# A product gets the first class whose limit exceeds the revenue share of all higher-ranked products.
CLASS_LIMITS_PCT = {"A": 80, "B": 95, "C": 100}


def get_top_products(
    lines: DataFrame, products: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Return the top `n` products by revenue, breaking ties by lowest product ID.

    Names come from `products`, or from `lines` when it is read from the fact table. Lines with a
    null product ID are grouped and ranked as a single product.
    """
    revenue = sum_or_zero("item_revenue").alias("total_revenue")
    if products is None:
        product_revenue = lines.groupBy("product_id", "product_name").agg(revenue)
    else:
        product_revenue = _with_product_names(
            lines.groupBy("product_id").agg(revenue), products
        )
    top_products = product_revenue.orderBy(
        F.desc("total_revenue"), F.asc_nulls_last("product_id")
    ).limit(n)
    return top_products.select("product_id", "product_name", "total_revenue")


def get_top_products_by_category(
    lines: DataFrame, restaurants: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` products by revenue per month and category of the order's restaurant."""
    group_cols = ["order_month", "restaurant_category"]
    lines_with_month = lines.where(
        all_not_null("product_id", "order_timestamp")
    ).withColumn("order_month", month_key("order_timestamp"))
    product_revenue = (
        with_category(lines_with_month, restaurants)
        .groupBy(*group_cols, "product_id")
        .agg(sum_or_zero("item_revenue").alias("total_revenue"))
    )
    # Spark applies the rank filter in each task before the shuffle, avoiding shuffling whole groups.
    rank_window = Window.partitionBy(group_cols).orderBy(
        F.desc("total_revenue"), "product_id"
    )
    ranked = product_revenue.withColumn(
        "revenue_rank", F.row_number().over(rank_window)
    )
    top_products = _with_product_names(
        ranked.where(F.col("revenue_rank") <= n), products
    )
    return top_products.select(
        *group_cols, "revenue_rank", "product_id", "product_name", "total_revenue"
    )


def classify_products_by_revenue(lines: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes (head, middle or long tail)."""
    product_revenue = (
        lines.where(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.sum("item_revenue").alias("total_revenue"))
        .where(F.col("total_revenue") > 0)
    )
    ranked = OrderedGroups.of(
        product_revenue, [], [F.desc("total_revenue"), "product_id"]
    ).scan(
        revenue_rank=row_number(),
        cumulative=running_sum("total_revenue"),
        overall=group_sum("total_revenue"),
    )
    preceding_revenue = F.col("cumulative") - F.col("total_revenue")
    class_exprs = [
        F.when(preceding_revenue * 100 < F.col("overall") * limit_pct, name)
        for name, limit_pct in CLASS_LIMITS_PCT.items()
    ]
    return ranked.rows.select(
        "product_id",
        "total_revenue",
        "revenue_rank",
        safe_divide("cumulative", "overall").alias("cumulative_share"),
        F.coalesce(*class_exprs).alias("revenue_class"),
    )


def count_products_per_order(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count distinct products per completed order, aggregating before the join."""
    distinct_products = F.count_distinct("product_id").alias("distinct_products")
    product_counts = items.groupBy("order_id").agg(distinct_products)
    return product_counts.join(completed(orders), "order_id", "left_semi")


def cross_sell_rate(order_summary: DataFrame) -> DataFrame:
    """Compute the percentage of completed orders with two or more distinct products.

    The result is a single row, with a null rate if there are no completed orders.
    """
    rate = percentage(F.count_if("is_cross_sell"), F.count("*"))
    return completed(order_summary).agg(rate.alias("cross_sell_rate_pct"))


def compute_multi_product_rate(
    orders: DataFrame, items: DataFrame, min_products: int
) -> DataFrame:
    """Compute the cross-sell rate for any `min_products`, at the cost of an exact distinct count."""
    rate = percentage(
        F.count_if(F.col("distinct_products") >= min_products), F.count("*")
    )
    return count_products_per_order(orders, items).agg(
        rate.alias("cross_sell_rate_pct")
    )


def _with_product_names(df: DataFrame, products: DataFrame) -> DataFrame:
    product_names = products.select("product_id", F.col("name").alias("product_name"))
    return df.join(product_names, "product_id", "left")
