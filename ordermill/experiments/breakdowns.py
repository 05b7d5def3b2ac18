"""Break down experiment effects by segment, time and order value.

`orders` are orders of enrolled users, as in `ordermill.experiments.readout`. Only completed
orders placed after an exposure are included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import exposed, control_value
from ordermill.functions.columns import all_not_null, sum_or_zero
from ordermill.functions.money import safe_divide
from ordermill.functions.times import days_interval
from ordermill.metrics.sales import completed
from ordermill.operators.ordered import contains_quantile, value_ranks

DIMENSIONS = ["platform", "acquisition_channel", "restaurant_category"]
PERCENTILES = (10, 25, 50, 75, 90, 99)


def compare_by_segment(orders: DataFrame) -> DataFrame:
    """Compute each arm's multi-item rate and revenue per user for every segment of `DIMENSIONS`."""
    id_cols = ["exp_variant", "user_id", "is_multi_item", "total"]
    segments = _filter_exposed_completed(orders).unpivot(
        id_cols, DIMENSIONS, "dimension", "segment"
    )
    return _compare_to_control(segments, ["dimension", "segment"])


def compare_by_exposure_week(orders: DataFrame) -> DataFrame:
    """Compute each arm's multi-item rate by full weeks since the user's first exposure."""
    weeks = F.call_function(
        "div", F.col("order_timestamp") - F.col("exposed_at"), days_interval(7)
    )
    comparison = _compare_to_control(
        _filter_exposed_completed(orders).withColumn("week_no", weeks), ["week_no"]
    )
    measures = ["order_count", "user_count", "multi_item_rate", "rate_diff"]
    return comparison.select("exp_variant", F.col("week_no").cast("int"), *measures)


def compute_cumulative_readout(orders: DataFrame) -> DataFrame:
    """Compute each arm's cumulative metrics through each day on which it has orders.

    Users are counted on their first order date, which turns the distinct count into a running sum.
    In both windows, a partition holds at most one row per calendar day.
    """
    daily_user_totals = (
        _filter_exposed_completed(orders)
        .groupBy(
            "exp_variant", "user_id", F.to_date("order_timestamp").alias("order_date")
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_multi_item").alias("multi_item"),
            sum_or_zero("total").alias("revenue"),
        )
    )
    day_rank = F.row_number().over(Window.partitionBy("user_id").orderBy("order_date"))
    sum_cols = ["orders", "multi_item", "revenue", "new_users"]
    daily_arm_totals = (
        daily_user_totals.withColumn("new_users", (day_rank == 1).cast("int"))
        .groupBy("exp_variant", "order_date")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    cumulative_window = Window.partitionBy("exp_variant").orderBy("order_date")
    return daily_arm_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in sum_cols}
    ).select(
        "exp_variant",
        "order_date",
        F.col("orders").alias("order_count"),
        F.col("new_users").alias("user_count"),
        safe_divide("multi_item", "orders").alias("multi_item_rate"),
        safe_divide("revenue", "new_users").alias("revenue_per_user"),
    )


def compare_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compare each arm's exact order value percentiles (no interpolation) with control's."""
    orders_with_total = _filter_exposed_completed(orders).where(all_not_null("total"))
    return (
        value_ranks(orders_with_total, ["exp_variant"], "total")
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .where(contains_quantile(F.col("percentile"), 100))
        .select(
            "exp_variant",
            "percentile",
            F.col("group_size").alias("order_count"),
            F.col("total").alias("order_value"),
            (F.col("total") - control_value("total", "percentile")).alias("value_diff"),
        )
    )


def _filter_exposed_completed(orders: DataFrame) -> DataFrame:
    return exposed(completed(orders))


def _compare_to_control(orders: DataFrame, keys: list[str]) -> DataFrame:
    arm_metrics = orders.groupBy(*keys, "exp_variant").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("user_id").alias("user_count"),
        safe_divide(F.count_if("is_multi_item"), F.count("*")).alias("multi_item_rate"),
        safe_divide(sum_or_zero("total"), F.count_distinct("user_id")).alias(
            "revenue_per_user"
        ),
    )
    control_rate = control_value("multi_item_rate", *keys)
    return arm_metrics.withColumn("rate_diff", F.col("multi_item_rate") - control_rate)
