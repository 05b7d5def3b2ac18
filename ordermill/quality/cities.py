"""Alias suggestions and city inference for users whose cleaned city is Unknown."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.cities import (
    CITY_ALIASES,
    UNKNOWN_CITY,
    normalise_city_spelling,
    clean_city,
)
from ordermill.functions.columns import all_not_null, zero_if_null
from ordermill.metrics.sales import completed
from ordermill.operators.joins import skew_join


def suggest_aliases(
    users: DataFrame, aliases: Mapping[str, str] = CITY_ALIASES, max_edits: int = 2
) -> DataFrame:
    """Return each unmapped spelling, its user count and the nearest alias within `max_edits`."""
    spelling = F.col("spelling")
    unmapped = (
        users.select(normalise_city_spelling().alias("spelling"))
        .where(~spelling.isin("", *aliases))
        .groupBy(spelling)
        .agg(F.count("*").alias("user_count"))
    )
    # The threshold lets levenshtein exit early on long addresses; it returns -1 when exceeded.
    distances = F.transform(
        F.lit(list(aliases)),
        lambda alias: F.struct(
            F.levenshtein(spelling, alias, max_edits).alias("edit_distance"),
            alias.alias("nearest_alias"),
        ),
    )
    nearest = F.array_min(
        F.filter(distances, lambda match: match["edit_distance"] >= 0)
    )
    return unmapped.withColumn("nearest", nearest).select(
        spelling, "user_count", "nearest.nearest_alias", "nearest.edit_distance"
    )


def infer_cities(
    users: DataFrame,
    orders: DataFrame,
    restaurants: DataFrame,
    aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Infer unknown user cities from the most frequent restaurant city of completed orders."""
    unknown_city_users = users.where(clean_city(aliases) == UNKNOWN_CITY).select(
        "user_id"
    )
    user_orders = skew_join(
        completed(orders), unknown_city_users, "user_id", "left_semi"
    )
    votes = (
        skew_join(
            user_orders,
            restaurants.where(all_not_null("city")),
            "restaurant_id",
            "inner",
        )
        .groupBy("user_id", "city")
        .agg(F.count("*").alias("votes"))
    )
    inferred_cities = votes.groupBy("user_id").agg(
        F.min_by("city", F.struct(-F.col("votes"), "city")).alias("inferred_city"),
        F.max("votes").alias("city_votes"),
        F.sum("votes").alias("total_votes"),
    )
    count_exprs = {name: zero_if_null(name) for name in ("city_votes", "total_votes")}
    return unknown_city_users.join(inferred_cities, "user_id", "left").withColumns(
        count_exprs
    )
