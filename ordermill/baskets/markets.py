"""Markets: groups of restaurants that compete for the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import all_not_null
from ordermill.operators.components import connected_components
from ordermill.operators.joins import skew_join
from ordermill.operators.ordered import OrderedGroups, lag
from ordermill.scratch import materialize_table


def cluster_restaurant_markets(
    purchases: DataFrame, min_switches: int = 2, min_share_pct: int = 5
) -> DataFrame:
    """Return each restaurant's market id (the market's lowest restaurant id) and market size.

    A switch is a purchase at a different restaurant than the user's previous one. Two restaurants
    share an edge if they have at least `min_switches` switches, making up at least `min_share_pct`
    percent of each one's total. The share threshold stops a popular chain from merging all towns
    into one market. Markets are the connected components of this graph.
    """
    visits = purchases.where(all_not_null("restaurant_id")).select(
        "user_id", "order_timestamp", "order_id", "restaurant_id"
    )
    histories = OrderedGroups.of(visits, ["user_id"], ["order_timestamp", "order_id"])
    endpoints = "restaurant_id", "came_from"
    pairs = materialize_table(
        histories.scan(came_from=lag("restaurant_id"))
        .rows.where(F.col("came_from") != F.col("restaurant_id"))
        .groupBy(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .agg(F.count("*").alias("switches"))
    )
    totals = pairs.select(
        F.explode(F.array("a", "b")).alias("end"), "switches"
    ).groupBy("end")
    totals = totals.sum("switches")
    pairs = skew_join(pairs, totals.toDF("a", "of_a"), "a", "inner")
    pairs = skew_join(pairs, totals.toDF("b", "of_b"), "b", "inner")
    switches = F.col("switches")
    edges = pairs.where(
        (switches >= min_switches)
        & (switches * 100 >= F.greatest("of_a", "of_b") * min_share_pct)
    )
    components = connected_components(edges.select("a", "b")).toDF(
        "restaurant_id", "market_id"
    )
    sizes = components.groupBy("market_id").agg(F.count("*").alias("market_size"))
    restaurants = visits.select("restaurant_id").distinct()
    return restaurants.join(
        skew_join(components, sizes, "market_id"), "restaurant_id", "left"
    ).select(
        "restaurant_id",
        F.coalesce("market_id", "restaurant_id").alias("market_id"),
        F.coalesce("market_size", F.lit(1)).alias("market_size"),
    )
