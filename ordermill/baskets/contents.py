"""Baskets: the set of products in an order, stored as one row per product regardless of size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import all_not_null
from ordermill.operators.joins import skew_join
from ordermill.scratch import materialize_table

# Target number of a basket's products per task in `join_within_baskets`.
TILE = 256


def deduplicate_baskets(order_lines: DataFrame) -> DataFrame:
    """Return the distinct baskets in `order_lines` as `(basket_id, product_id, size, copies)`.

    `copies` is the number of orders with exactly these `size` products. Baskets are compared by a
    128-bit fingerprint, the XOR of their product hashes, so none has to be collected in one task.
    """
    items = order_lines.select(F.col("order_id").alias("basket_id"), "product_id")
    items = materialize_table(items.where(all_not_null("product_id")).distinct())
    hashes = [F.bit_xor(F.xxhash64(F.lit(salt), "product_id")) for salt in (1, 2)]
    unique_baskets = (
        items.groupBy("basket_id")
        .agg(
            F.count("*").alias("size"), hashes[0].alias("low"), hashes[1].alias("high")
        )
        .groupBy("size", "low", "high")
        .agg(F.min("basket_id").alias("basket_id"), F.count("*").alias("copies"))
    )
    return materialize_table(
        skew_join(items, unique_baskets.drop("low", "high"), "basket_id", "inner")
    )


def join_within_baskets(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Join on `join_keys`, salting large baskets to distribute them across tasks.

    `join_keys` must include the basket and its size. Rows of `right` are hashed into tiles by the
    `salt_by` column, and each row of `left` is replicated to every tile of its basket.
    """
    num_tiles = F.ceil(F.col("size") / TILE)
    replicated = left.withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    salted = right.withColumn("tile", F.pmod(F.xxhash64(salt_by), num_tiles))
    # Force a sort-merge join: a broadcast join would leave a large basket in the task that reads it.
    return replicated.join(salted.hint("merge"), [*join_keys, "tile"]).drop("tile")
