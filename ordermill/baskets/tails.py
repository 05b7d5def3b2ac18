"""Exact nearest neighbour search on small product sets, without materializing candidate pairs.

Products are sorted from rarest to most popular. By prefix filtering, two similar lists must share
one of their first products (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search",
2007), and their whole intersection lies in the suffixes (`tail`) starting at the first shared one.
Only suffixes with the same first product (`lead`) are therefore compared. Suffixes that start
later underestimate a pair's similarity, so the maximum per buyer is exact.

Buyers with the same suffix and product count form one group (`kind`), which is compared once.
This limits skew on best sellers, since only more popular products can follow them in a suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import skew_join
from ordermill.operators.partitions import spread
from ordermill.scratch import materialize_table

# Groups with the same `lead` are hashed into tiles of about this size; each tile pair is a block.
TILE = 1024

_PRODUCTS_AT_ONCE = 4096
_BUYER_GROUP_KEYS = ["kind", "lead"]


def find_nearest_neighbours(
    user_products: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each buyer's nearest neighbour with a Jaccard index of at least `min_similarity`.

    `user_products` has one row per `user_id` and `product_id`, and the result has the columns
    `(user_id, neighbour_id, similarity)`. The cost per buyer is quadratic in their product count,
    which should be a few hundred at most.
    """
    suffixes = _build_suffixes(user_products, min_similarity)
    group_key_cols = {"kind": F.xxhash64("tail", "products"), "lead": F.col("tail")[0]}
    buyer_groups = suffixes.groupBy("tail", "products").agg(
        F.max("user_id").alias("last_user"), F.min("user_id").alias("first_user")
    )
    buyer_groups = materialize_table(buyer_groups.withColumns(group_key_cols))
    within_group = buyer_groups.where("first_user < last_user").selectExpr(
        *_BUYER_GROUP_KEYS,
        "last_user",
        "size(tail) / (2 * products - size(tail)) AS similarity",
    )
    is_similar = F.col("similarity") >= min_similarity
    across_groups = (
        _find_nearest_in_blocks(_build_comparison_blocks(buyer_groups))
        .where(is_similar)
        .groupBy(_BUYER_GROUP_KEYS)
        .agg(F.max(F.struct("similarity", "last_user")).alias("best"))
        .select(*_BUYER_GROUP_KEYS, "best.*")
    )
    group_matches = within_group.where(is_similar).unionByName(across_groups)
    both_directions = (
        "stack(2, user_id, last_user, last_user, user_id) AS (user_id, neighbour_id)"
    )
    user_matches = (
        skew_join(
            suffixes.withColumns(group_key_cols),
            group_matches,
            _BUYER_GROUP_KEYS,
            "inner",
        )
        .where("user_id != last_user")
        .selectExpr(both_directions, "similarity")
    )
    best = F.max(F.struct("similarity", "neighbour_id")).alias("best")
    per_user = user_matches.groupBy("user_id").agg(best)
    return per_user.select("user_id", "best.neighbour_id", "best.similarity")


def _build_suffixes(user_products: DataFrame, min_similarity: float) -> DataFrame:
    """Return the suffixes of each buyer's product list long enough to reach `min_similarity`."""
    popularity = user_products.groupBy("product_id").agg(F.count("*").alias("buyers"))
    rarest_first = F.sort_array(F.collect_list(F.struct("buyers", "product_id")))[
        "product_id"
    ]
    product_lists = (
        spread(
            skew_join(user_products, popularity, "product_id"),
            ["user_id"],
            user_products.count(),
        )
        .groupBy("user_id")
        .agg(rarest_first.alias("list"), F.count("*").cast("int").alias("products"))
    )
    starts = F.filter(
        F.sequence(F.lit(1), "products"),
        lambda start: (F.col("products") - start + 1) / F.col("products")
        >= min_similarity,
    )
    return product_lists.withColumn("start", F.explode(starts)).selectExpr(
        "user_id", "products", "slice(list, start, products) AS tail"
    )


def _build_comparison_blocks(buyer_groups: DataFrame) -> DataFrame:
    """Build bounded blocks of `members` so that any two groups with the same `lead` share a block."""
    tile_counts = buyer_groups.groupBy("lead").agg(
        F.ceil(F.count("*") / TILE).alias("tiles")
    )
    tile_counts = materialize_table(tile_counts.where("tiles > 1"))
    num_tiles = F.coalesce("tiles", F.lit(1))
    replicated = (
        skew_join(buyer_groups, tile_counts, "lead")
        .withColumn("own", F.pmod("kind", num_tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn(
            "block", F.least("own", "other") * num_tiles + F.greatest("own", "other")
        )
    )
    member = F.struct("last_user", "kind", "lead", "products", "tail")
    return (
        spread(replicated, ["lead", "block"], replicated.count())
        .groupBy("lead", "block")
        .agg(F.sort_array(F.collect_list(member), asc=False).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )


def _find_nearest_in_blocks(blocks: DataFrame) -> DataFrame:
    """Return the `last_user` and `similarity` of each member's nearest neighbour in its block."""

    def count_overlaps(products: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        unique_products, col_indices = np.unique(products, return_inverse=True)
        overlaps = np.zeros((len(lengths), len(lengths)), np.float32)
        for start in range(0, len(unique_products), _PRODUCTS_AT_ONCE):
            width = min(_PRODUCTS_AT_ONCE, len(unique_products) - start)
            in_chunk = (col_indices >= start) & (col_indices < start + width)
            incidence = np.zeros((len(lengths), width), np.float32)
            incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
            overlaps += incidence @ incidence.T.copy()
        return overlaps

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *scalar_cols, suffixes = batch["members"].flatten().flatten()
            users, group_ids, leads, sizes = (
                column.to_numpy() for column in scalar_cols
            )
            products = suffixes.flatten().to_numpy()
            lengths = suffixes.value_lengths().to_numpy()
            suffix_offsets = np.append(0, np.cumsum(lengths))
            block_offsets = np.append(
                0, np.cumsum(batch["members"].value_lengths().to_numpy())
            )
            nearest, nearest_overlap = np.zeros((2, len(users)), np.int64)
            for start, end in pairwise(block_offsets.tolist()):
                overlaps = count_overlaps(
                    products[suffix_offsets[start] : suffix_offsets[end]],
                    lengths[start:end],
                )
                np.fill_diagonal(overlaps, 0)
                member_sizes = sizes[start:end].astype(np.float32)
                best = (
                    overlaps / (member_sizes[:, None] + member_sizes - overlaps)
                ).argmax(axis=1)
                nearest[start:end] = start + best
                nearest_overlap[start:end] = overlaps[np.arange(end - start), best]
            similarity = nearest_overlap / (sizes + sizes[nearest] - nearest_overlap)
            yield pa.record_batch(
                [group_ids, leads, users[nearest], similarity],
                [*_BUYER_GROUP_KEYS, "last_user", "similarity"],
            )

    return blocks.mapInArrow(
        score_batches, "kind long, lead long, last_user long, similarity double"
    )
