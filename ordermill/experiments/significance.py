"""Closed-form significance tests comparing each variant with control.

`user_metrics` is the output of `readout.aggregate_user_metrics`, and `outcomes` is the output of
`enrolment.user_outcomes`.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import CONTROL, TREATMENT, exposed, control_value
from ordermill.experiments.readout import aggregate_arm_totals
from ordermill.functions.columns import all_not_null, sum_or_zero
from ordermill.functions.money import safe_divide, widen_decimal
from ordermill.functions.stats import exact_mean, pooled_z, sample_variance, two_sided_p
from ordermill.operators.ordered import OrderedGroups, running_sum


def multi_item_ztest(
    user_metrics: DataFrame, size: Literal["users", "orders"] = "users"
) -> DataFrame:
    """Run a pooled two-proportion z-test of each variant's multi-item rate among exposed orders.

    The rate is per order, and `size` selects users or orders as each arm's sample size. Neither
    accounts for correlation among a user's orders; use `clustered_rate_test` for that.
    """
    arms = aggregate_arm_totals(exposed(user_metrics)).select(
        "exp_variant",
        F.col(size).alias("size"),
        safe_divide("multi_item_orders", "orders").alias("rate"),
    )
    variants_with_control = arms.withColumn(
        "control", control_value(F.struct("rate", "size"))
    ).where((F.col("exp_variant") != CONTROL) & all_not_null("control"))
    z = pooled_z(*map(F.col, ("rate", "size", "control.rate", "control.size")))
    results = variants_with_control.select(
        "exp_variant",
        F.col("control.size").alias(f"control_{size}"),
        F.col("size").alias(f"variant_{size}"),
        F.col("control.rate").alias("control_rate"),
        F.col("rate").alias("variant_rate"),
        z.alias("z"),
    )
    return results.withColumn("p_value", F.bround(two_sided_p(F.col("z")), 4))


def clustered_rate_test(user_metrics: DataFrame) -> DataFrame:
    """Test the multi-item rate of exposed orders using standard errors clustered by user."""
    orders = F.col("completed_orders")
    multi_item = F.col("multi_item_orders")
    frequency = F.col("count")
    # Group users with identical counts, reducing N orders to at most about 2 * N^(2/3) rows.
    histogram = exposed(user_metrics).groupBy("exp_variant", orders, multi_item).count()
    arm_window = Window.partitionBy("exp_variant")
    total_orders, total_multi_item = (
        F.sum(column * frequency).over(arm_window) for column in (orders, multi_item)
    )
    residual = safe_divide(
        widen_decimal(multi_item) * total_orders
        - widen_decimal(orders) * total_multi_item,
        total_orders,
    )
    user_count = F.sum(frequency)
    order_count = F.sum(orders * frequency)
    corrected_sum_squares = F.sum(frequency * F.col("residual") ** 2) * safe_divide(
        user_count, user_count - 1
    )
    arms = (
        histogram.withColumn("residual", residual)
        .groupBy("exp_variant")
        .agg(
            user_count.alias("user_count"),
            safe_divide(F.sum(multi_item * frequency), order_count).alias(
                "multi_item_rate"
            ),
            (F.sqrt(corrected_sum_squares) / order_count).alias("std_error"),
        )
    )
    rate_diff = F.col("multi_item_rate") - control_value("multi_item_rate")
    z = F.try_divide(rate_diff, F.hypot("std_error", control_value("std_error")))
    return arms.withColumn("z", F.when(F.col("exp_variant") != CONTROL, z))


def intent_to_treat(outcomes: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic for each variant's spend per assigned user against control.

    Users are included whether or not they were exposed.
    """
    arms = outcomes.groupBy("experiment_name", "variant").agg(
        F.count("*").alias("users"),
        exact_mean("spend").alias("mean"),
        (sample_variance("spend") / F.count("*")).alias("noise"),
    )
    control_stats = control_value(
        F.struct("users", "mean", "noise"), "experiment_name", variant="variant"
    )
    variants_with_control = arms.withColumn("control", control_stats).where(
        (F.col("variant") != CONTROL) & all_not_null("control")
    )
    std_error = F.sqrt(F.col("noise") + F.col("control.noise"))
    return variants_with_control.select(
        "experiment_name",
        "variant",
        F.col("users").alias("variant_users"),
        F.col("control.users").alias("control_users"),
        F.col("mean").alias("variant_mean"),
        F.col("control.mean").alias("control_mean"),
        std_error.alias("std_error"),
        F.try_divide(F.col("mean") - F.col("control.mean"), std_error).alias("t_stat"),
    )


def compute_cuped_spend(outcomes: DataFrame) -> DataFrame:
    """Compute each arm's spend mean and variance, raw and adjusted for pre-assignment spend.

    Implements CUPED (Deng et al., "Improving the Sensitivity of Online Controlled Experiments by
    Utilizing Pre-Experiment Data", 2013). Each arm's moments are computed in a single pass; the
    slope `theta`, pooled over all arms, and the adjusted statistics are derived from them.
    """
    x, y = "prior_spend", "spend"
    arms = outcomes.groupBy(
        "experiment_name", F.col("variant").alias("exp_variant")
    ).agg(
        F.count("*").alias("user_count"),
        exact_mean(y).alias("mean_spend"),
        sample_variance(y).alias("spend_variance"),
        exact_mean(x).alias("mean_x"),
        F.var_pop(x).alias("variance_x"),
        F.covar_pop(x, y).alias("covariance"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    )
    experiment_window = Window.partitionBy("experiment_name")
    arm_size = F.col("user_count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(arm_size * value).over(experiment_window) / F.sum(arm_size).over(
            experiment_window
        )

    mean_x = F.col("mean_x")
    mean_y = F.col("mean_spend")
    theta = F.col("theta")
    shift_x = F.col("shift_x")
    variance_x = F.col("variance_x")
    covariance = F.col("covariance")
    slope = weighted_mean(covariance + shift_x * F.col("shift_y")) / weighted_mean(
        variance_x + shift_x**2
    )
    x_varies = F.min("min_x").over(experiment_window) < F.max("max_x").over(
        experiment_window
    )
    fitted = arms.withColumns(
        {
            "shift_x": mean_x - weighted_mean(mean_x),
            "shift_y": mean_y - weighted_mean(mean_y),
        }
    ).withColumn("theta", F.when(x_varies, slope).otherwise(0.0))
    explained_variance = (
        theta
        * (2 * covariance - theta * variance_x)
        * safe_divide(arm_size, arm_size - 1)
    )
    return fitted.select(
        "exp_variant",
        "user_count",
        "theta",
        "mean_spend",
        "spend_variance",
        (mean_y - theta * shift_x).alias("adjusted_mean"),
        (F.col("spend_variance") - F.least(explained_variance, "spend_variance")).alias(
            "adjusted_variance"
        ),
    )


def spend_rank_test(outcomes: DataFrame) -> DataFrame:
    """Compute the Mann-Whitney U and tie-corrected z-score for treatment against control spend.

    Avoids a cross join by using a running count of the control users below each spend value.
    Returns a single row.
    """
    variant = F.col("variant")
    histogram = (
        outcomes.where(variant.isin(TREATMENT, CONTROL))
        .groupBy("spend")
        .agg(*(F.count_if(variant == arm).alias(arm) for arm in (TREATMENT, CONTROL)))
    )
    ranked = (
        OrderedGroups.of(histogram, [], ["spend"])
        .scan(reached=running_sum(CONTROL))
        .rows
    )
    doubled_u_term = widen_decimal(TREATMENT) * (2 * F.col("reached") - F.col(CONTROL))
    tie_count = F.col(TREATMENT) + F.col(CONTROL)
    totals = ranked.agg(
        sum_or_zero(TREATMENT).alias("treatment_users"),
        sum_or_zero(CONTROL).alias("control_users"),
        safe_divide(sum_or_zero(doubled_u_term), F.lit(2)).alias("u_stat"),
        F.sum(_cubed(tie_count)).alias("tie_cubes"),
    )
    total_users = F.col("treatment_users") + F.col("control_users")
    pair_count = F.col("treatment_users").cast("double") * F.col("control_users")
    tie_corrected_factor = safe_divide(
        _cubed(total_users) - F.col("tie_cubes"),
        widen_decimal(total_users) * (total_users - 1),
    )
    z = F.try_divide(
        F.col("u_stat") - pair_count / 2, F.sqrt(pair_count / 12 * tie_corrected_factor)
    )
    return totals.withColumn("z", z).drop("tie_cubes")


def _cubed(count: Column) -> Column:
    return widen_decimal(count) * count * count
