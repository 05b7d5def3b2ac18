"""Experiment setup: variant assignment and sample size estimation."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.experiments.enrolment import CONTROL, TREATMENT
from ordermill.functions.columns import zero_if_null
from ordermill.functions.stats import exact_mean, sample_variance
from ordermill.functions.times import TimestampLike, timestamp_ntz_literal
from ordermill.metrics.sales import completed
from ordermill.sources.warehouse import MARTS, Warehouse

NUM_BUCKETS = 10_000
EVEN_SPLIT: Mapping[str, float] = {TREATMENT: 1, CONTROL: 1}

# The sum of the normal quantiles for a two-sided 5% significance level and for 80% power.
POWER_Z = 2.8016

_ASSIGNMENTS_TABLE = "variant_assignments"


def hash_bucket(salt: str, key: str) -> Column:
    """Hash '<salt>:<key>' to a bucket below `NUM_BUCKETS` with MD5, so any service can recompute it."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), F.col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % NUM_BUCKETS).cast(
        "int"
    )


def assign_variants(
    users: DataFrame,
    experiment: str,
    assigned_at: TimestampLike,
    weights: Mapping[str, float] = EVEN_SPLIT,
) -> DataFrame:
    """Assign each user a variant, using contiguous bucket ranges proportional to `weights`."""
    shares = [Fraction(str(weight)) for weight in weights.values()]
    if sum(shares) <= 0 or min(shares) < 0:
        raise ValueError(
            "Variant weights must not be negative, and one must be positive"
        )
    user_bucket = hash_bucket(experiment, "user_id")
    variant_cases = [
        F.when(
            user_bucket < _share_to_bucket_count(cumulative_share / sum(shares)),
            variant,
        )
        for variant, cumulative_share in zip(weights, accumulate(shares))
    ]
    return users.select(
        "user_id",
        F.lit(experiment).alias("experiment_name"),
        F.coalesce(*variant_cases).alias("variant"),
        timestamp_ntz_literal(assigned_at).alias("assigned_at"),
    )


def store_assignments(
    warehouse: Warehouse, assignments: DataFrame, experiment: str
) -> DataFrame:
    """Append assignments for users new to `experiment` and return all of its assignments.

    Existing users keep their variant, even if the weights have since changed.
    """

    def read_assignments() -> DataFrame:
        table = warehouse.read_or_empty(MARTS, _ASSIGNMENTS_TABLE, assignments.schema)
        return table.where(F.col("experiment_name") == experiment)

    warehouse.append(
        MARTS,
        _ASSIGNMENTS_TABLE,
        assignments.join(read_assignments(), "user_id", "left_anti"),
    )
    return read_assignments()


def sample_cohort(df: DataFrame, key: str, fraction: float, salt: str) -> DataFrame:
    """Sample the rows in the lowest `fraction` of hash buckets; a larger fraction only adds rows."""
    if not 0 <= fraction <= 1:
        raise ValueError("The fraction must lie between 0 and 1")
    bucketed = df.withColumn("bucket", hash_bucket(salt, key))
    return bucketed.where(
        F.col("bucket") < _share_to_bucket_count(Fraction(str(fraction)))
    )


def estimate_sample_sizes(
    users: DataFrame,
    orders: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    lifts_pct: Sequence[int],
) -> DataFrame:
    """Estimate the users per arm needed to detect each lift in spend, by acquisition channel.

    The baseline mean and variance use spend in [`start`, `end`) by users who signed up before
    `start`.
    """
    ordered_at = F.col("order_timestamp")
    baseline_orders = completed(orders).where(
        (ordered_at >= timestamp_ntz_literal(start))
        & (ordered_at < timestamp_ntz_literal(end))
    )
    spend = baseline_orders.groupBy("user_id").agg(F.sum("total").alias("spend"))
    channel_stats = (
        users.where(F.col("signup_date") < timestamp_ntz_literal(start))
        .join(spend, "user_id", "left")
        .groupBy("acquisition_channel")
        .agg(
            F.count("*").alias("user_count"),
            exact_mean(zero_if_null("spend")).alias("mean_spend"),
            sample_variance(zero_if_null("spend")).alias("spend_variance"),
        )
    )
    effect = F.col("mean_spend") * F.col("lift_pct") / 100
    sample_size = F.when(
        effect > 0, F.ceil(2 * POWER_Z**2 * F.col("spend_variance") / effect**2)
    )
    return channel_stats.withColumn(
        "lift_pct", F.explode(F.lit(list(lifts_pct)))
    ).select(
        "acquisition_channel",
        "lift_pct",
        "user_count",
        "mean_spend",
        "spend_variance",
        sample_size.alias("users_per_arm"),
    )


def _share_to_bucket_count(share: Fraction) -> int:
    return math.ceil(share * NUM_BUCKETS)
