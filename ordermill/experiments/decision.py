"""Rule-based launch recommendations from an experiment's readout and health checks."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import control_value
from ordermill.experiments.health import compute_guardrail_metrics, check_sample_ratio
from ordermill.experiments.readout import compute_lift
from ordermill.experiments.significance import intent_to_treat, multi_item_ztest
from ordermill.scratch import materialize


def recommend_launch(
    user_metrics: DataFrame,
    enrolments: DataFrame,
    orders: DataFrame,
    outcomes: DataFrame,
    alpha: float = 0.05,
) -> DataFrame:
    """Return decision metrics and a recommendation for each enrolled variant of one experiment.

    `user_metrics` covers completed orders only, so a variant that loses buyers can look good there.
    The enrolled `orders` of any status and the `outcomes` of all assigned users guard against this
    bias. The first matching rule determines the recommendation:

    - 'investigate' if a sample ratio mismatch indicates broken randomisation;
    - 'stop' if the order failure rate is significantly higher, or spend per assigned user or the
      multi-item rate is significantly lower;
    - 'ship' if the multi-item rate is significantly higher, and spend is no lower per buyer or per
      assigned user;
    - 'keep_testing' otherwise.
    """
    user_metrics = materialize(user_metrics)
    revenue_lift = compute_lift(user_metrics).where(
        F.col("metric") == "avg_revenue_per_user"
    )
    spend_effect = intent_to_treat(outcomes).selectExpr(
        "variant AS exp_variant",
        "variant_mean - control_mean AS spend_diff",
        "std_error AS spend_std_error",
    )
    decision_metrics = check_sample_ratio(enrolments).selectExpr(
        "variant AS exp_variant", "is_mismatch"
    )
    for metric_df in (
        multi_item_ztest(user_metrics),
        revenue_lift.selectExpr("exp_variant", "lift_pct AS revenue_lift_pct"),
        spend_effect,
        _compare_failure_rates(orders),
    ):
        decision_metrics = decision_metrics.join(metric_df, "exp_variant", "left")

    z_critical = NormalDist().inv_cdf(1 - alpha / 2)
    is_significant = F.col("p_value") < alpha
    should_stop = (
        (F.col("failure_rate_diff") > z_critical * F.col("failure_std_error"))
        | (F.col("spend_diff") < -z_critical * F.col("spend_std_error"))
        | (is_significant & (F.col("z") < 0))
    )
    should_ship = is_significant & F.expr(
        "z > 0 AND revenue_lift_pct >= 0 AND spend_diff >= 0"
    )
    recommendation = F.when(F.col("is_mismatch"), "investigate").when(
        should_stop, "stop"
    )
    return decision_metrics.withColumn(
        "recommendation",
        recommendation.when(should_ship, "ship").otherwise("keep_testing"),
    )


def _compare_failure_rates(orders: DataFrame) -> DataFrame:
    arms = compute_guardrail_metrics(orders).withColumn(
        "rate", F.expr("least(cancel_rate + refund_rate, 1)")
    )
    rate_variance = F.expr("rate * (1 - rate) / order_count")
    return arms.select(
        F.col("variant").alias("exp_variant"),
        "failure_rate_diff",
        F.sqrt(rate_variance + control_value(rate_variance, variant="variant")).alias(
            "failure_std_error"
        ),
    )
