"""Predict which buyers will place a repeat order within a given horizon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import flag
from ordermill.functions.times import (
    TimestampLike,
    days_interval,
    seconds_between,
    timestamp_ntz_literal,
)
from ordermill.models.logistic import fit_logistic_regression

LOOKBACK_DAYS = (14, 30, 90)

_FEATURES = [
    "days_idle",
    "days_known",
    "orders",
    *(f"orders_{days}d" for days in LOOKBACK_DAYS),
]


def predict_repeat_orders(
    users: DataFrame, purchases: DataFrame, as_of: TimestampLike, horizon_days: int = 30
) -> DataFrame:
    """Predict each existing buyer's probability of ordering within `horizon_days` after `as_of`.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known by
    `as_of`. The returned `ordered_again` is the observed outcome and is not used for prediction.
    """
    cutoff = timestamp_ntz_literal(as_of)
    horizon = days_interval(horizon_days)
    features = {f"log_{name}": F.log1p(name) for name in _FEATURES}
    train_snapshot = _build_buyer_snapshot(users, purchases, cutoff - horizon, horizon)
    model = fit_logistic_regression(train_snapshot, features, F.col("ordered_again"))
    return _build_buyer_snapshot(users, purchases, cutoff, horizon).select(
        "user_id", "ordered_again", model.probability(features).alias("probability")
    )


def _build_buyer_snapshot(
    users: DataFrame, purchases: DataFrame, cutoff: Column, horizon: Column
) -> DataFrame:
    """Build each buyer's features as of `cutoff` and label whether they reorder within `horizon`."""
    ordered_at = F.col("order_timestamp")
    is_before_cutoff = ordered_at < cutoff
    lookback_counts = [
        F.count_if(
            is_before_cutoff & (ordered_at >= cutoff - days_interval(days))
        ).alias(f"orders_{days}d")
        for days in LOOKBACK_DAYS
    ]
    buyers = (
        purchases.where(ordered_at < cutoff + horizon)
        .groupBy("user_id")
        .agg(
            F.min(ordered_at).alias("first_at"),
            F.max(F.when(is_before_cutoff, ordered_at)).alias("last_at"),
            F.count_if(is_before_cutoff).alias("orders"),
            *lookback_counts,
            F.max(flag(~is_before_cutoff)).alias("ordered_again"),
        )
        .where(F.col("orders") > 0)
    )

    def days_since(timestamp: Column) -> Column:
        return seconds_between(timestamp, cutoff).cast("double") / 86_400

    return buyers.join(
        users.select("user_id", "signup_date"), "user_id", "left"
    ).withColumns(
        {
            "days_idle": days_since(F.col("last_at")),
            "days_known": days_since(F.least("signup_date", "first_at")),
        }
    )
