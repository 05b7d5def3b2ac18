"""Recommend the unpurchased products that each buyer is most likely to order next.

Users mostly reorder from restaurants they know, so a product's score is the user's recency-weighted
affinity for its restaurant times its share of that restaurant's buyers. Products are ranked once
per candidate pool (the `shelf` column): one pool per restaurant and one for the whole catalogue.
Each user's pools are read only to the depth needed to include their best unpurchased products.
This gives the same result as scoring every user against the whole catalogue, without a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import all_not_null
from ordermill.functions.times import (
    TimestampLike,
    seconds_between,
    timestamp_ntz_literal,
)
from ordermill.operators.joins import skew_join, union_by_name
from ordermill.operators.ordered import OrderedGroups, group_sum, row_number
from ordermill.scratch import materialize_table

HALF_LIFE_DAYS = 120

# Weight of the catalogue-wide pool. Each line item adds 1 to its restaurant's weight before decay.
CATALOGUE_WEIGHT = 0.1

_PAGE_SIZE = 1_000


def recommend_products(
    lines: DataFrame, train_cutoff: TimestampLike, top_k: int = 5
) -> DataFrame:
    """Recommend `top_k` products per buyer, using only lines sold before `train_cutoff`."""
    cutoff = timestamp_ntz_literal(train_cutoff)
    age_days = seconds_between("order_timestamp", cutoff).cast("double") / 86_400
    history = materialize_table(
        lines.where(all_not_null("user_id", "product_id"))
        .where(F.col("order_timestamp") < cutoff)
        .groupBy("user_id", "product_id", "restaurant_id")
        .agg(
            F.sum(F.pow(0.5, age_days / HALF_LIFE_DAYS).cast("decimal(8,6)")).alias(
                "weight"
            )
        )
    )
    popularity = materialize_table(_product_popularity(history))
    scored = (
        _candidate_rank_ranges(history, popularity, top_k)
        .join(_rank_products(popularity), ["shelf", "rank"])
        .join(history, ["user_id", "product_id"], "left_anti")
        .groupBy("user_id", "product_id")
        .agg(F.max(F.col("weight") * F.col("share")).alias("score"))
    )
    # Spark applies the rank filter in every task before the shuffle, so hot users cause no skew.
    window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    top_products = scored.withColumn("slot", F.row_number().over(window)).where(
        F.col("slot") <= top_k
    )
    return top_products.select("user_id", "slot", "product_id", "score")


def _product_popularity(history: DataFrame) -> DataFrame:
    """Count each product's buyers and assign it to its top restaurant's pool and the 'all' pool."""
    products = (
        history.groupBy("product_id", "restaurant_id")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("buyers"),
            F.max(F.struct("count", "restaurant_id"))["restaurant_id"]
            .cast("string")
            .alias("home"),
        )
    )
    pools = F.explode(F.array_compact(F.array("home", F.lit("all"))))
    return products.select("product_id", "buyers", pools.alias("shelf"))


def _rank_products(popularity: DataFrame) -> DataFrame:
    pools = OrderedGroups.of(popularity, ["shelf"], [F.desc("buyers"), "product_id"])
    ranked = pools.scan(rank=row_number(), shelf_buyers=group_sum("buyers")).rows
    share = F.col("buyers") / F.col("shelf_buyers")
    return ranked.select("shelf", "rank", "product_id", share.alias("share"))


def _candidate_rank_ranges(
    history: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Per user and pool, return the `weight` and enough ranks to cover `top_k` unpurchased products."""
    restaurant_weights = history.where(all_not_null("restaurant_id")).select(
        "user_id", F.col("restaurant_id").cast("string").alias("shelf"), "weight"
    )
    purchased = skew_join(
        history.select("user_id", "product_id"), popularity, "product_id", "inner"
    )
    weight = F.when(F.col("shelf") == "all", CATALOGUE_WEIGHT).otherwise(
        F.sum("weight")
    )
    user_pools = (
        union_by_name([restaurant_weights, purchased])
        .groupBy("user_id", "shelf")
        .agg(weight.alias("weight"), (F.count("product_id") + top_k).alias("depth"))
        .where(all_not_null("weight"))
    )
    # A shared account may have bought much of the catalogue, so page the ranks to bound array size.
    pages = user_pools.withColumn(
        "top", F.explode(F.sequence(F.lit(1), "depth", F.lit(_PAGE_SIZE)))
    )
    ranks = F.sequence("top", F.least(F.col("top") + _PAGE_SIZE - 1, "depth"))
    return pages.repartition("user_id", "shelf", "top").select(
        "user_id", "shelf", "weight", F.explode(ranks).alias("rank")
    )
