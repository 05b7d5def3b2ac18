"""Revenue by day and by business dimension.

`order_summary` has one row per order with its line totals (see `ordermill.metrics.sales`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import zero_if_null, sum_or_zero
from ordermill.functions.money import rounded_ratio
from ordermill.functions.times import month_key
from ordermill.metrics.sales import completed, summarise_orders, with_category
from ordermill.operators.changes import apply_changes
from ordermill.operators.joins import semi_join, skew_join, union_by_name
from ordermill.operators.partitions import spread
from ordermill.scratch import materialize_table

# The bit that each dimension of the cube sets in `rollup_mask` when it is rolled up.
CUBE_BITS = {
    "order_month": 8,
    "restaurant_category": 4,
    "platform": 2,
    "acquisition_channel": 1,
}


def daily_revenue(order_summary: DataFrame) -> DataFrame:
    """Compute completed orders, line revenue and average order value per calendar day."""
    avg_order_value = rounded_ratio("total_revenue", "completed_orders")
    daily_totals = _aggregate_daily_totals(order_summary).withColumn(
        "avg_order_value", avg_order_value
    )
    return daily_totals.orderBy(F.asc_nulls_last("order_date"))


def compute_restatement(
    orders: DataFrame,
    items: DataFrame,
    order_changes: DataFrame,
    item_changes: DataFrame,
) -> DataFrame:
    """Return the dates whose completed orders or revenue change after applying the change logs.

    The full history is aggregated only once. The delta is computed from the affected orders by
    subtracting their old contribution and adding their new one.
    """
    items_before_change = semi_join(items, item_changes, "item_id")
    order_id_dfs = (
        df.select("order_id")
        for df in (order_changes, item_changes, items_before_change)
    )
    affected_order_ids = materialize_table(union_by_name(order_id_dfs).distinct())
    old_orders = orders.join(affected_order_ids, "order_id", "left_semi")
    old_items = skew_join(items, affected_order_ids, "order_id", "left_semi")
    new_orders = apply_changes(old_orders, order_changes, "order_id")
    new_items = apply_changes(old_items, item_changes, "item_id")

    def compute_weighted_totals(
        orders_df: DataFrame, items_df: DataFrame, before: int, after: int
    ) -> DataFrame:
        totals = _aggregate_daily_totals(summarise_orders(orders_df, items_df))
        return totals.withColumns({"before": F.lit(before), "after": F.lit(after)})

    contributions = [
        compute_weighted_totals(orders, items, before=1, after=1),
        compute_weighted_totals(old_orders, old_items, before=0, after=-1),
        compute_weighted_totals(new_orders, new_items, before=0, after=1),
    ]
    measures = {"orders": "completed_orders", "revenue": "total_revenue"}
    agg_exprs = [
        F.sum(F.col(column) * F.col(state)).alias(f"{measure}_{state}")
        for measure, column in measures.items()
        for state in ("before", "after")
    ]
    daily_totals = union_by_name(contributions).groupBy("order_date").agg(*agg_exprs)
    daily_totals = daily_totals.withColumn(
        "revenue_delta", F.col("revenue_after") - F.col("revenue_before")
    )
    return daily_totals.where(
        (F.col("orders_before") != F.col("orders_after"))
        | (F.col("revenue_delta") != 0)
    )


def revenue_cube(
    order_summary: DataFrame, restaurants: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute completed orders, exact buyer counts and revenue for all 16 `CUBE_BITS` grouping sets.

    A plain cube with a distinct count would shuffle every user's rows 16 times. Instead, rows are
    pre-aggregated by user, month, category and platform, then repartitioned by user once. Each task
    counts a disjoint set of users, so the counts are additive. Each user has a single channel, so
    the counts are also additive across channels.
    """
    masks = range(0, 16, 2)
    pre_aggregated = materialize_table(
        with_category(completed(order_summary), restaurants)
        .withColumn("order_month", month_key("order_timestamp"))
        .groupBy("user_id", "order_month", "restaurant_category", "platform")
        .agg(
            F.count("*").alias("completed_orders"),
            F.sum("item_revenue").alias("total_revenue"),
        )
    )
    user_cells = (
        spread(pre_aggregated, ["user_id"], pre_aggregated.count() * len(masks))
        .join(users.select("user_id", "acquisition_channel"), "user_id", "left")
        .withColumn("rollup_mask", F.lit(0))
    )
    group_cols = ["rollup_mask", *CUBE_BITS]
    orders_sum, revenue_sum = (
        F.sum(name).alias(name) for name in ("completed_orders", "total_revenue")
    )
    per_user = (
        _expand_grouping_sets(user_cells, masks)
        .groupBy("user_id", *group_cols)
        .agg(orders_sum, revenue_sum)
    )
    per_channel = per_user.groupBy(group_cols).agg(
        orders_sum, F.count("user_id").alias("buyers"), revenue_sum
    )
    buyers_sum = F.sum("buyers").alias("buyers")
    return (
        _expand_grouping_sets(per_channel, range(2))
        .groupBy(group_cols)
        .agg(orders_sum, buyers_sum, revenue_sum)
    )


def reconcile_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Recompute each order's total and basket size from its lines and compare with stored values."""
    total = zero_if_null("item_revenue")
    basket_size = zero_if_null("item_count")
    is_consistent = total.eqNullSafe(F.col("total")) & basket_size.eqNullSafe(
        F.col("basket_size")
    )
    return summarise_orders(orders, items, "left").select(
        "order_id",
        total.alias("total"),
        basket_size.cast("int").alias("basket_size"),
        F.col("total").alias("stored_total"),
        F.col("basket_size").alias("stored_basket_size"),
        is_consistent.alias("is_consistent"),
    )


def _aggregate_daily_totals(order_summary: DataFrame) -> DataFrame:
    grouped = completed(order_summary).groupBy(
        F.to_date("order_timestamp").alias("order_date")
    )
    return grouped.agg(
        F.count("*").alias("completed_orders"),
        sum_or_zero("item_revenue").alias("total_revenue"),
    )


def _expand_grouping_sets(df: DataFrame, masks: range) -> DataFrame:
    """Replicate each row once per mask, setting the mask's rolled-up dimensions to null."""
    exploded = df.withColumn("added", F.explode(F.lit(list(masks))))
    masked_dimensions = {
        name: F.when(F.col("added").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_BITS.items()
    }
    return exploded.withColumns(
        {**masked_dimensions, "rollup_mask": F.col("rollup_mask") + F.col("added")}
    )
