"""Experiment validity checks and guardrail metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import CONTROL, TREATMENT, exposed, control_value
from ordermill.functions.columns import zero_if_null, sum_or_zero
from ordermill.functions.orders import CANCELLED, REFUNDED, has_status, is_failed
from ordermill.functions.stats import exact_mean, sample_variance
from ordermill.plans.experiment_logs import PARTICIPANT_KEYS, filter_experiment_records

# Chi-square critical value for p = 0.001 with one degree of freedom.
SRM_CHI_SQUARE_THRESHOLD = 10.828

COVARIATES = ("prior_orders", "prior_spend", "prior_cancellations")


def check_sample_ratio(enrolments: DataFrame) -> DataFrame:
    """Test each variant for sample ratio mismatch (SRM) against control, assuming equal sizes."""
    arms = enrolments.groupBy("experiment_name", "variant").agg(
        F.count("*").alias("variant_users")
    )
    control_users = zero_if_null(
        control_value("variant_users", "experiment_name", variant="variant")
    )
    variant_size = F.col("variant_users")
    control_size = F.col("control_users")
    return (
        arms.withColumn("control_users", control_users)
        .where(F.col("variant") != CONTROL)
        .withColumn(
            "chi_square",
            (variant_size - control_size) ** 2 / (variant_size + control_size),
        )
        .withColumn("is_mismatch", F.col("chi_square") > SRM_CHI_SQUARE_THRESHOLD)
    )


def audit_logs(assignments: DataFrame, exposures: DataFrame) -> DataFrame:
    """Audit assignment and exposure logs, returning one row per experiment, user and issue."""
    grouped_assignments = filter_experiment_records(assignments).groupBy(
        PARTICIPANT_KEYS
    )
    grouped_exposures = filter_experiment_records(exposures).groupBy(PARTICIPANT_KEYS)
    users = grouped_assignments.agg(
        F.count("*").alias("assignment_count"),
        (F.min("variant") != F.max("variant")).alias("variants_differ"),
        F.bool_or(F.isnull("variant") | F.isnull("assigned_at")).alias("has_gaps"),
        F.min("assigned_at").alias("assigned_at"),
    ).join(
        grouped_exposures.agg(
            F.count("*").alias("exposure_count"),
            F.min("exposed_at").alias("exposed_at"),
        ),
        PARTICIPANT_KEYS,
        "full",
    )
    checks = {
        "repeated_assignment": F.col("assignment_count") >= 2,
        "conflicting_variants": F.col("variants_differ"),
        "incomplete_assignment": F.col("has_gaps"),
        "exposed_unassigned": F.isnull("assignment_count"),
        "exposed_early": F.col("exposed_at") < F.col("assigned_at"),
    }
    issues = F.array_compact(
        F.array([F.when(condition, name) for name, condition in checks.items()])
    )
    counts = [
        zero_if_null(name).alias(name)
        for name in ("assignment_count", "exposure_count")
    ]
    return users.select(*PARTICIPANT_KEYS, F.explode(issues).alias("issue"), *counts)


def covariate_balance(outcomes: DataFrame) -> DataFrame:
    """Compute control and treatment means and the standardized mean difference per covariate."""

    def compare_arms(covariate: str) -> Column:
        control, treatment = (
            F.when(F.col("variant") == arm, F.col(covariate))
            for arm in (CONTROL, TREATMENT)
        )
        pooled_std = F.sqrt((sample_variance(control) + sample_variance(treatment)) / 2)
        mean_diff = exact_mean(treatment) - exact_mean(control)
        return F.struct(
            F.lit(covariate).alias("covariate"),
            exact_mean(control).alias("control_mean"),
            exact_mean(treatment).alias("treatment_mean"),
            F.try_divide(mean_diff, pooled_std).alias("standardized_diff"),
        )

    comparisons = F.array([compare_arms(covariate) for covariate in COVARIATES])
    return outcomes.agg(comparisons.alias("comparisons")).select(
        F.inline("comparisons")
    )


def compute_experiment_overlap(enrolments: DataFrame) -> DataFrame:
    """Compute observed and expected shared users by variant for each pair of experiments.

    Expected counts assume independent assignment. A user's profile has at most one entry per
    experiment. Users are counted per profile first, so pairs are generated once per distinct
    profile rather than once per user.
    """
    entries = F.sort_array(F.collect_list(F.struct("experiment_name", "variant")))
    profiles = enrolments.groupBy("user_id").agg(entries.alias("profile"))
    later_entries = F.slice("profile", F.col("place") + 2, F.size("profile"))
    pair_counts = (
        profiles.groupBy("profile")
        .count()
        .select("*", F.posexplode("profile").alias("place", "a"))
        .withColumn("b", F.explode(later_entries))
        .groupBy(
            *(
                F.col(f"{side}.experiment_name").alias(f"experiment_{side}")
                for side in "ab"
            ),
            *(F.col(f"{side}.variant").alias(f"variant_{side}") for side in "ab"),
        )
        .agg(F.sum("count").alias("user_count"))
    )

    def count_shared_users(*variant_cols: str) -> Column:
        pair_window = Window.partitionBy("experiment_a", "experiment_b", *variant_cols)
        return F.sum("user_count").over(pair_window).cast("double")

    pair_counts = pair_counts.withColumn("all_shared", count_shared_users())
    expected = (
        count_shared_users("variant_a")
        * count_shared_users("variant_b")
        / F.col("all_shared")
    )
    return pair_counts.withColumn("expected_users", expected).drop("all_shared")


def compute_guardrail_metrics(orders: DataFrame) -> DataFrame:
    """Compare the failure rate of exposed orders with control's, per experiment and variant."""

    def compute_rate(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    orders_by_arm = exposed(orders).groupBy(
        "experiment_name", F.col("exp_variant").alias("variant")
    )
    rates = orders_by_arm.agg(
        F.count("*").alias("order_count"),
        compute_rate(has_status(CANCELLED)).alias("cancel_rate"),
        compute_rate(has_status(REFUNDED)).alias("refund_rate"),
        sum_or_zero(F.when(is_failed(), F.col("total"))).alias("lost_revenue"),
        compute_rate(is_failed()).alias("failure_rate"),
    )
    control_rate = control_value("failure_rate", "experiment_name", variant="variant")
    comparison = rates.withColumn(
        "failure_rate_diff", F.col("failure_rate") - control_rate
    )
    return comparison.drop("failure_rate")
