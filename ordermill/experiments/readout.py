"""Experiment readout metrics.

`orders` are orders of enrolled users with `exp_variant` and `is_exp_exposed`, from
`get_enrolled_orders` or the fact table. Users with no orders are therefore excluded, and means
are per buyer; `build_scorecard` and the tests on `user_outcomes` cover all assigned users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import (
    CONTROL,
    get_enrolled_orders,
    exposed,
    control_value,
)
from ordermill.functions.columns import all_not_null, zero_if_null, sum_or_zero
from ordermill.functions.money import (
    percentage,
    safe_divide,
    rounded_ratio,
    widen_decimal,
)
from ordermill.metrics.sales import completed

# Each readout metric as (numerator, denominator) over the columns of `aggregate_arm_totals`.
METRICS = {
    "avg_orders_per_user": ("orders", "users"),
    "multi_item_order_pct": ("100 * multi_item_orders", "orders"),
    "avg_revenue_per_user": ("spend", "users"),
}


def compute_assignment_split(orders: DataFrame) -> DataFrame:
    """Compute each variant's count and share of users with orders."""
    arms = orders.groupBy("exp_variant").agg(
        F.count_distinct("user_id").alias("assigned_users")
    )
    total_users = F.sum("assigned_users").over(Window.partitionBy())
    return arms.withColumn(
        "assignment_share", rounded_ratio("assigned_users", total_users, places=4)
    )


def compute_exposure_rate(orders: DataFrame) -> DataFrame:
    """Compute the share of each variant's ordering users who ordered after an exposure."""
    users = orders.groupBy("exp_variant", "user_id").agg(
        F.max("is_exp_exposed").alias("exposed")
    )
    arms = users.groupBy("exp_variant").agg(
        F.count("*").alias("total_assigned_users"),
        F.sum("exposed").alias("exposed_users"),
    )
    return arms.withColumn(
        "exposure_rate_pct", percentage("exposed_users", "total_assigned_users")
    )


def summarise_completed_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders with their line item count, total quantity and amount charged."""
    return completed(orders).select(
        "order_id",
        "user_id",
        "exp_variant",
        "is_exp_exposed",
        "item_count",
        "total_item_quantity",
        F.col("total").alias("order_total_spend"),
    )


def aggregate_user_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders by user and exposure status.

    A user who ordered both before and after exposure has two rows.
    """
    orders_by_user = completed(orders).groupBy(
        "user_id", "is_exp_exposed", "exp_variant"
    )
    return orders_by_user.agg(
        F.count("*").alias("completed_orders"),
        F.count_if("is_multi_item").alias("multi_item_orders"),
        F.sum("total_item_quantity").alias("total_item_quantity"),
        sum_or_zero("total").alias("total_spend"),
    )


def aggregate_arm_totals(user_metrics: DataFrame) -> DataFrame:
    """Sum the output of `aggregate_user_metrics` by variant and exposure status."""
    return user_metrics.groupBy("exp_variant", "is_exp_exposed").agg(
        F.count("*").alias("users"),
        F.sum("completed_orders").alias("orders"),
        F.sum("multi_item_orders").alias("multi_item_orders"),
        F.sum("total_spend").alias("spend"),
    )


def treatment_effect(user_metrics: DataFrame) -> DataFrame:
    """Compute `METRICS` by variant and exposure status.

    Sample sizes are not additive across exposure statuses, since a user can appear in both.
    """
    metrics = [
        rounded_ratio(F.expr(numerator), denominator).alias(name)
        for name, (numerator, denominator) in METRICS.items()
    ]
    group_keys = ["exp_variant", "is_exp_exposed"]
    sample_size = F.col("users").alias("sample_size")
    return (
        aggregate_arm_totals(user_metrics)
        .select(*group_keys, sample_size, *metrics)
        .orderBy(group_keys)
    )


def compute_lift(user_metrics: DataFrame) -> DataFrame:
    """Compute each variant's lift over control on `METRICS`, among exposed users."""
    ratio_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            widen_decimal(F.expr(numerator)).alias("top"),
            F.col(denominator).alias("bottom"),
        )
        for name, (numerator, denominator) in METRICS.items()
    ]
    variants_with_control = (
        aggregate_arm_totals(exposed(user_metrics))
        .select("exp_variant", F.inline(F.array(ratio_structs)))
        .withColumn("control", control_value(F.struct("top", "bottom"), "metric"))
        .where((F.col("exp_variant") != CONTROL) & all_not_null("control"))
    )
    control = safe_divide("control.top", "control.bottom")
    variant = safe_divide("top", "bottom")
    # Cross-multiply so that lift is a ratio of exact values, with no intermediate rounding.
    baseline = F.col("control.top") * F.col("bottom")
    return variants_with_control.select(
        "exp_variant",
        "metric",
        control.alias("control_value"),
        variant.alias("variant_value"),
        (variant - control).alias("abs_diff"),
        percentage(F.col("top") * F.col("control.bottom") - baseline, baseline).alias(
            "lift_pct"
        ),
    )


def build_scorecard(order_summary: DataFrame, participants: DataFrame) -> DataFrame:
    """Build the funnel from assignment to post-exposure sales for each experiment and variant."""
    arm_keys = ["experiment_name", "variant"]
    user_counts = participants.groupBy(arm_keys).agg(
        F.count("*").alias("assigned_users"),
        F.count("exposed_at").alias("exposed_users"),
    )
    measures = {
        "buyers": F.count_distinct("user_id"),
        "order_count": F.count("*"),
        "multi_item_orders": F.count_if("is_multi_item"),
        "revenue": F.sum("total"),
    }
    sales = (
        exposed(get_enrolled_orders(completed(order_summary), participants))
        .groupBy("experiment_name", F.col("exp_variant").alias("variant"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return user_counts.join(sales, arm_keys, "left").withColumns(
        {name: zero_if_null(name) for name in measures}
    )
