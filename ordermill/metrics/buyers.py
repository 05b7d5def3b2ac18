"""Buyer activity, retention and value metrics. See `ordermill.metrics.sales` for `purchases`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import all_not_null, zero_if_null, sum_or_zero
from ordermill.functions.money import safe_divide
from ordermill.functions.times import (
    TimestampLike,
    calendar_months_between,
    days_interval,
    month_key,
    seconds_between,
    timestamp_ntz_literal,
)
from ordermill.operators.joins import null_safe_join, skew_join
from ordermill.operators.ordered import (
    OrderedGroups,
    contains_quantile,
    lag,
    row_number,
    running_sum,
    value_ranks,
)
from ordermill.scratch import materialize

RFM_SCORE_LEVELS = 5
ACTIVE_PERIODS = (1, 7, 28)


def summarise_users(lines: DataFrame) -> DataFrame:
    """Count distinct orders and products per user in the sold `lines`."""
    return lines.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("completed_orders"),
        F.count_distinct("product_id").alias("distinct_products_purchased"),
    )


def compute_rolling_activity(purchases: DataFrame) -> DataFrame:
    """Compute exact rolling buyer counts (1, 7, 28 days) and revenue (7, 28 days) per purchase date.

    Each buyer is counted on their last purchase date in a window, so a user-day only needs the
    gap to that user's next purchase date. User-days are pre-aggregated by date and gap before
    being exploded across the windows that contain them.
    """
    max_period = max(ACTIVE_PERIODS)
    user_days = purchases.groupBy(
        "user_id", F.to_date("order_timestamp").alias("day")
    ).agg(F.sum("total").alias("revenue"))
    # A user has at most one row per calendar day here.
    next_purchase_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    exploded = (
        user_days.withColumn(
            "gap", F.least(F.datediff(next_purchase_day, "day"), F.lit(max_period))
        )
        .groupBy("day", "gap")
        .agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
        .withColumn("age", F.explode(F.lit(list(range(max_period)))))
    )
    age_days = F.col("age")
    buyer_aggs = [
        F.sum(
            F.when((age_days < period) & (age_days < F.col("gap")), F.col("buyers"))
        ).alias(f"buyers_{period}d")
        for period in ACTIVE_PERIODS
    ]
    revenue_aggs = [
        sum_or_zero(F.when(age_days < period, F.col("revenue"))).alias(
            f"revenue_{period}d"
        )
        for period in ACTIVE_PERIODS[1:]
    ]
    activity = exploded.groupBy(F.date_add("day", "age").alias("order_date")).agg(
        *buyer_aggs, *revenue_aggs
    )
    return activity.where(F.col("buyers_1d") > 0)


def compute_cohort_retention(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute active users, retention and revenue by sign-up month and months since sign-up."""
    cohorts = users.withColumn("cohort_month", month_key("signup_date"))
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    cohort_activity = (
        purchases.groupBy(
            "user_id", F.trunc(F.to_date("order_timestamp"), "month").alias("month")
        )
        .agg(F.sum("total").alias("revenue"))
        .join(cohorts, "user_id")
        .withColumn("month_offset", calendar_months_between("signup_date", "month"))
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(
            F.count("*").alias("active_users"), sum_or_zero("revenue").alias("revenue")
        )
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_users",
        safe_divide("active_users", "cohort_size").alias("retention_rate"),
        "revenue",
    )


def compute_channel_value(
    users: DataFrame,
    purchases: DataFrame,
    signed_up_before: TimestampLike,
    first_days: int = 30,
) -> DataFrame:
    """Compute conversion, revenue per user and time to first purchase by acquisition channel.

    Only purchases within `first_days` days of the user's sign-up are included.
    """
    channel_col = "acquisition_channel"
    users = users.where(F.col("signup_date") < timestamp_ntz_literal(signed_up_before))
    signed_up_at = F.col("signup_date")
    ordered_at = F.col("order_timestamp")
    early_buyers = (
        skew_join(purchases, users, "user_id", "inner")
        .where(
            (ordered_at >= signed_up_at)
            & (ordered_at < signed_up_at + days_interval(first_days))
        )
        .groupBy(channel_col, "user_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total").alias("spend"),
            F.min(seconds_between(signed_up_at, ordered_at)).alias("wait"),
        )
        .transform(materialize)
    )
    conversion = early_buyers.groupBy(channel_col).agg(
        F.count("*").alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
        F.sum("spend").alias("spend"),
    )
    user_counts = users.groupBy(channel_col).agg(F.count("*").alias("user_count"))
    channels = null_safe_join(user_counts, conversion, [channel_col], "left")
    return null_safe_join(
        channels,
        _compute_group_medians(early_buyers, channel_col, "wait"),
        [channel_col],
        "left",
    ).select(
        channel_col,
        "user_count",
        zero_if_null("buyers").alias("buyers"),
        zero_if_null("repeat_buyers").alias("repeat_buyers"),
        safe_divide(zero_if_null("spend"), "user_count").alias("revenue_per_user"),
        (F.col("median") / 3600).alias("median_hours_to_first"),
    )


def compute_rfm_metrics(purchases: DataFrame) -> DataFrame:
    """Compute recency, order count and spend per buyer, as of the dataset's latest purchase date."""
    buyers = materialize(
        purchases.groupBy("user_id").agg(
            F.to_date(F.max("order_timestamp")).alias("last_day"),
            F.count("*").alias("order_count"),
            sum_or_zero("total").alias("spend"),
        )
    )
    as_of_date = F.lit(buyers.agg(F.max("last_day").cast("string")).first()[0]).cast(
        "date"
    )
    recency = F.datediff(as_of_date, "last_day").alias("recency_days")
    return buyers.select("user_id", recency, "order_count", "spend")


def compute_rfm_scores(purchases: DataFrame) -> DataFrame:
    """Assign each buyer quintile scores from 1 to 5 (best) for recency, frequency and spend.

    A buyer outranks k fifths of all buyers if and only if their value exceeds the k-th quintile
    boundary. Scoring therefore only needs twelve exact boundaries, four per metric.
    """
    buyers = compute_rfm_metrics(purchases)
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "spend_score": (F.col("spend") * 100).cast("long"),
    }
    unpivoted = buyers.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    quintiles = (
        value_ranks(unpivoted, ["score"], "merit")
        .withColumn("grade", F.explode(F.lit(list(range(1, RFM_SCORE_LEVELS)))))
        .where(contains_quantile(F.col("grade"), RFM_SCORE_LEVELS))
        .collect()
    )

    def compute_score(name: str) -> Column:
        exceeded_flags = [
            (score_inputs[name] > row.merit).cast("int")
            for row in quintiles
            if row.score == name
        ]
        return sum(exceeded_flags, F.lit(1))

    return buyers.withColumns({name: compute_score(name) for name in score_inputs})


def build_order_sequence(purchases: DataFrame) -> DataFrame:
    """Number each user's purchases and add the time since the previous one and cumulative spend.

    `is_new_restaurant` flags the user's first purchase at each restaurant.
    """
    orders = purchases.select(
        "order_id", "user_id", "restaurant_id", "order_timestamp", "total"
    )
    history = OrderedGroups.of(orders, ["user_id"], ["order_timestamp", "order_id"])
    first_visits = (
        orders.groupBy("user_id", "restaurant_id")
        .agg(F.min(F.struct("order_timestamp", "order_id")).alias("first"))
        .select("first.order_id", F.lit(True).alias("is_first_visit"))
    )
    numbered = history.scan(
        order_no=row_number(),
        previous_at=lag("order_timestamp"),
        running_spend=running_sum("total"),
    )
    gap_seconds = F.floor(seconds_between("previous_at", "order_timestamp")).cast(
        "long"
    )
    is_new_restaurant = F.when(
        all_not_null("restaurant_id"), all_not_null("is_first_visit")
    )
    return numbered.rows.join(first_visits, "order_id", "left").select(
        "order_id",
        "user_id",
        "order_no",
        gap_seconds.alias("seconds_since_previous"),
        "running_spend",
        is_new_restaurant.alias("is_new_restaurant"),
    )


def _compute_group_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact `median` per group, averaging the two middle values in even-sized groups."""
    group_size = F.col("group_size")
    is_middle = (2 * F.col("first_rank") <= group_size + 2) & (
        2 * F.col("last_rank") >= group_size
    )
    middle_values = value_ranks(df, [key_col], value_col).where(is_middle)
    return middle_values.groupBy(key_col).agg(
        safe_divide(F.min(value_col) + F.max(value_col), F.lit(2)).alias("median")
    )
