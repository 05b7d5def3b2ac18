"""Duplicate order detection and order status transition metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import all_not_null, sum_or_zero
from ordermill.functions.stats import exact_mean
from ordermill.functions.times import seconds_interval, seconds_between
from ordermill.operators.joins import semi_join, union_by_name
from ordermill.operators.ordered import OrderedGroups, last_non_null, lag, row_number

_DEDUP_KEYS = ["user_id", "restaurant_id", "total"]


def find_duplicate_orders(orders: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Return orders with the same user, restaurant and total as one placed shortly before.

    Matching orders form a run while each is within `max_gap_seconds` of the previous one. Each
    duplicate has the run's `first_order_id` and a `repeat_no` starting at 1.
    """
    placed_at = F.col("order_timestamp")
    candidates = orders.where(all_not_null(*_DEDUP_KEYS, "order_timestamp")).select(
        *_DEDUP_KEYS, placed_at, "order_id", "status"
    )
    is_duplicate = F.coalesce(
        placed_at <= F.col("previous_at") + seconds_interval(max_gap_seconds),
        F.lit(False),
    )
    runs = (
        OrderedGroups.of(candidates, _DEDUP_KEYS, [placed_at, "order_id"])
        .scan(previous_at=lag(placed_at), place=row_number())
        .scan(first=last_non_null(F.when(~is_duplicate, F.struct("order_id", "place"))))
    )
    return runs.rows.where(is_duplicate).select(
        "order_id",
        "user_id",
        "status",
        F.col("first.order_id").alias("first_order_id"),
        (F.col("place") - F.col("first.place")).cast("int").alias("repeat_no"),
    )


def status_transitions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return counts, amount and average time since ordering for each status transition.

    An order's history is its extract row followed by its changes in `change_id` order. Null is
    treated as a distinct status.
    """
    delay = seconds_between("order_timestamp", "changed_at").alias("delay")
    deduped_changes = changes.select(
        "order_id", "change_id", "status", "total", delay
    ).distinct()
    snapshot = semi_join(orders, changes, "order_id").select("order_id", "status")
    # The extract row has a null change_id, so it sorts first.
    history = OrderedGroups.of(
        union_by_name([snapshot, deduped_changes]), ["order_id"], ["change_id"]
    )
    transitions = history.scan(before=lag(F.struct("status"))).rows.where(
        all_not_null("before") & ~F.col("status").eqNullSafe(F.col("before.status"))
    )
    by_status_pair = transitions.groupBy(
        F.col("before.status").alias("from_status"), F.col("status").alias("to_status")
    )
    return by_status_pair.agg(
        F.count("*").alias("transition_count"),
        F.count_distinct("order_id").alias("order_count"),
        sum_or_zero("total").alias("amount"),
        exact_mean("delay").alias("avg_seconds_since_order"),
    )
