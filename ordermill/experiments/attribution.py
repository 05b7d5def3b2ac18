"""Attribution of purchases to preceding page views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import flag, all_not_null
from ordermill.functions.times import seconds_interval
from ordermill.operators.ordered import OrderedGroups, last_non_null, running_sum

# Event types, numbered so that a view on either boundary of the lookback window sorts inside it.
_PERIOD_OPENS, _VIEW, _PURCHASE = -1, 0, 1


def attribute_to_views(
    purchases: DataFrame, views: DataFrame, lookback_minutes: int = 60
) -> DataFrame:
    """Return the user's view count and latest view in the lookback window of each purchase.

    To avoid a range join, purchases and views are unioned into one timeline per user with a running
    view count. A purchase's view count is the value at the purchase minus that at the window start.
    """
    ordered_at = F.col("order_timestamp")
    event_type = F.col("kind")
    window_bounds = F.create_map(
        F.lit(_PERIOD_OPENS),
        ordered_at - seconds_interval(60 * lookback_minutes),
        F.lit(_PURCHASE),
        ordered_at,
    )
    boundary_events = purchases.select("user_id", F.explode(window_bounds), "order_id")
    view_events = views.where(all_not_null("exposed_at")).select(
        "user_id", F.lit(_VIEW), "exposed_at", "exposure_id"
    )
    events = boundary_events.union(view_events).toDF("user_id", "kind", "at", "id")
    timeline = OrderedGroups.of(events, ["user_id"], ["at", "kind", "id"]).scan(
        views_so_far=running_sum(flag(event_type == _VIEW)),
        exposure_id=last_non_null(F.when(event_type == _VIEW, F.col("id"))),
        exposed_at=last_non_null(F.when(event_type == _VIEW, F.col("at"))),
    )
    view_count = F.sum(event_type * F.col("views_so_far"))
    last_view = [
        F.when(view_count > 0, F.max_by(name, event_type)).alias(name)
        for name in ("exposure_id", "exposed_at")
    ]
    per_purchase = timeline.rows.where(event_type != _VIEW).groupBy(
        F.col("id").alias("order_id"), "user_id"
    )
    return per_purchase.agg(view_count.alias("view_count"), *last_view)
