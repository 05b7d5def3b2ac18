"""Predict the treatment's uplift in each user's probability of a multi-item order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import CONTROL, TREATMENT
from ordermill.functions.columns import flag, zero_if_null
from ordermill.functions.times import TimestampLike, timestamp_ntz_literal
from ordermill.models.logistic import (
    smoothed_excess_rate,
    fit_logistic_regression,
    overall_rate,
    sum_outcome_counts,
    count_outcomes,
)
from ordermill.operators.concurrent import map_concurrently
from ordermill.operators.joins import null_safe_join, skew_join
from ordermill.scratch import materialize_table

ARMS = (CONTROL, TREATMENT)

# Platforms with their own feature; the most common platform is the reference category.
OTHER_PLATFORMS = ("ios", "web", "phone")

# Order count at which a user's or channel's observed rate has the same weight as the average.
_USER_SMOOTHING = 6
_CHANNEL_SMOOTHING = 100


def predict_uplift(
    users: DataFrame,
    order_summary: DataFrame,
    sales: DataFrame,
    train_cutoff: TimestampLike,
) -> DataFrame:
    """Predict each user's multi-item order probability under control and treatment, and the uplift.

    One model per arm (a T-learner) is fitted on that arm's `sales` (see `filter_two_arm_sales`),
    using the user's channel, platform shares and baseline multi-item rate. The baseline rate comes
    from the other orders in `order_summary`, to avoid target leakage. Only orders before
    `train_cutoff` are used.
    """
    is_before_cutoff = F.col("order_timestamp") < timestamp_ntz_literal(train_cutoff)
    examples = materialize_table(
        sales.where(is_before_cutoff).select(
            "order_id", "user_id", "exp_variant", "is_multi_item"
        )
    )
    order_arms = examples.select("order_id", "exp_variant")
    history = order_summary.where(is_before_cutoff).join(order_arms, "order_id", "left")
    user_features = materialize_table(_build_user_features(users, history))
    base_rates = user_features.select(
        [overall_rate(name).alias(name) for name in ("habit", *ARMS)]
    ).first()
    user_features = _with_channel_rates(user_features, base_rates.asDict())

    def fit_and_predict(arm: str) -> Column:
        features = {
            "own_habit": smoothed_excess_rate(
                "habit", base_rates.habit, _USER_SMOOTHING
            ),
            "channel": zero_if_null(f"channel_{arm}"),
            **{f"on_{name}": zero_if_null(name) for name in OTHER_PLATFORMS},
        }
        arm_orders = skew_join(
            examples.where(F.col("exp_variant") == arm), user_features, "user_id"
        )
        model = fit_logistic_regression(arm_orders, features, F.col("is_multi_item"))
        return model.probability(features).alias(f"p_{arm}")

    probabilities = map_concurrently(users.sparkSession, fit_and_predict, ARMS)
    uplift = F.col("p_treatment") - F.col("p_control")
    return user_features.select("user_id", *probabilities).withColumn("uplift", uplift)


def _build_user_features(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute per-user platform shares, and multi-item counts in each arm and in neither (`habit`)."""
    variant = F.col("exp_variant")
    is_multi_item = F.col("is_multi_item")
    activity = orders.groupBy("user_id").agg(
        count_outcomes(F.when(variant.isNull(), is_multi_item)).alias("habit"),
        *(
            count_outcomes(F.when(variant == arm, is_multi_item)).alias(arm)
            for arm in ARMS
        ),
        *(
            F.avg(flag(F.col("platform") == name)).alias(name)
            for name in OTHER_PLATFORMS
        ),
    )
    return users.select("user_id", "acquisition_channel").join(
        activity, "user_id", "left"
    )


def _with_channel_rates(
    user_features: DataFrame, arm_rates: dict[str, float]
) -> DataFrame:
    """For each arm, add the smoothed rate of the user's channel minus the arm's overall rate."""
    channel_rates = user_features.groupBy("acquisition_channel").agg(
        *(
            smoothed_excess_rate(
                sum_outcome_counts(arm), arm_rates[arm], _CHANNEL_SMOOTHING
            ).alias(f"channel_{arm}")
            for arm in ARMS
        )
    )
    return null_safe_join(
        user_features, materialize_table(channel_rates), ["acquisition_channel"]
    )
