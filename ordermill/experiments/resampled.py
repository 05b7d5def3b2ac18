"""Bootstrap confidence intervals and permutation tests for heavy-tailed spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import CONTROL, TREATMENT, exposed
from ordermill.functions.columns import all_not_null, sum_or_zero
from ordermill.functions.money import safe_divide, widen_decimal
from ordermill.operators.resampling import (
    resampled_totals,
    with_replacement,
    without_replacement,
)
from ordermill.scratch import materialize

BOOTSTRAP_RESAMPLES = 8_000
NUM_PERMUTATIONS = 2_000


def bootstrap_lift(
    user_metrics: DataFrame, resamples: int = BOOTSTRAP_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Estimate treatment's lift in spend per exposed buyer, with a 95% percentile interval.

    `user_metrics` is the output of `readout.aggregate_user_metrics`. Buyers are sampled with
    replacement within their arm. Returns a single row.
    """
    histogram = materialize(
        exposed(user_metrics)
        .where(F.col("exp_variant").isin(CONTROL, TREATMENT))
        .groupBy("exp_variant", _to_cents("total_spend").alias("value"))
        .agg(F.count("*").alias("units"), F.count("*").alias("draws"))
    )

    def sum_for_arm(arm: str, value: Column) -> Column:
        return sum_or_zero(F.when(F.col("exp_variant") == arm, value))

    def compute_spend_ratio(cents: Column) -> Column:
        return safe_divide(
            sum_for_arm(TREATMENT, cents), sum_for_arm(CONTROL, cents)
        ).alias("spend_ratio")

    ci_bounds = (
        resampled_totals(histogram, ["exp_variant"], with_replacement, resamples, seed)
        .groupBy("resample")
        .agg(compute_spend_ratio(F.col("total")))
        .agg(F.percentile("spend_ratio", [0.025, 0.975]))
    )
    observed = histogram.agg(
        sum_for_arm(CONTROL, F.col("units")).alias("control_users"),
        sum_for_arm(TREATMENT, F.col("units")).alias("treatment_users"),
        compute_spend_ratio(F.col("value") * F.col("units")),
    )

    def to_lift_pct(ratio_of_totals: Column) -> Column:
        ratio_of_means = ratio_of_totals * safe_divide(
            "control_users", "treatment_users"
        )
        return F.when(all_not_null("spend_ratio"), 100 * (ratio_of_means - 1))

    return observed.withColumn("ends", ci_bounds.scalar()).select(
        "control_users",
        "treatment_users",
        to_lift_pct(F.col("spend_ratio")).alias("lift_pct"),
        to_lift_pct(F.col("ends")[0]).alias("ci_low"),
        to_lift_pct(F.col("ends")[1]).alias("ci_high"),
    )


def permutation_test(
    outcomes: DataFrame,
    permutations: int = NUM_PERMUTATIONS,
    min_users: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Run a two-sided permutation test of each variant's spend per assigned user against control.

    Users from both arms are randomly reassigned to groups of the original sizes. The p-value is the
    fraction of permutations, including the observed assignment, with a difference in means at least
    as extreme as observed. A variant is tested only if it and control each have `min_users` or more.
    """
    arm_keys = ["experiment_name", "variant"]
    histogram = materialize(
        outcomes.groupBy(*arm_keys, _to_cents("spend").alias("value")).agg(
            F.count("*").alias("units")
        )
    )
    is_control = F.col("variant") == CONTROL
    arm_totals = histogram.groupBy(arm_keys).agg(
        F.sum("units").alias("users"),
        F.sum(F.col("value") * F.col("units")).alias("cents"),
    )
    control_totals = arm_totals.where(is_control).select(
        "experiment_name", F.struct("users", "cents").alias("control")
    )
    comparisons = materialize(
        arm_totals.where(~is_control)
        .join(control_totals, "experiment_name")
        .where(F.least("users", "control.users") >= min_users)
    )
    variant_histogram = histogram.join(comparisons, arm_keys, "left_semi").withColumn(
        "draws", F.col("units")
    )
    control_histogram = (
        histogram.where(is_control)
        .drop("variant")
        .join(comparisons.select(arm_keys), arm_keys[0])
    )
    pooled = materialize(
        variant_histogram.unionByName(control_histogram, allowMissingColumns=True)
    )

    def compute_test_statistic(variant_total_col: str) -> Column:
        """Return the absolute mean difference times both group sizes, given the variant's total."""
        control_cents = (
            F.col("cents") + F.col("control.cents") - F.col(variant_total_col)
        )
        return F.abs(
            widen_decimal(variant_total_col) * F.col("control.users")
            - widen_decimal(control_cents) * F.col("users")
        )

    mean_diff = (
        safe_divide("cents", "users") - safe_divide("control.cents", "control.users")
    ) / 100
    extreme_count = F.count_if(
        compute_test_statistic("total") >= compute_test_statistic("cents")
    )
    return (
        resampled_totals(pooled, arm_keys, without_replacement, permutations, seed)
        .join(comparisons, arm_keys)
        .groupBy(*arm_keys, mean_diff.alias("mean_diff"))
        .agg(((extreme_count + 1) / (permutations + 1)).alias("p_value"))
    )


def _to_cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("long")
