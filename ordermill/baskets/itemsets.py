"""Frequent itemset mining. `baskets` arguments are the output of `deduplicate_baskets`.

As in Apriori, itemsets are extended one product at a time, and only if they are already frequent
(Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994). An itemset is stored
as its highest `product_id` plus a prefix, `stem`, of the lower ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.baskets.contents import join_within_baskets
from ordermill.operators.joins import skew_join, union_by_name
from ordermill.scratch import materialize_table

LARGE_BASKET_SIZE = 64

_BASKET_KEYS = ["basket_id", "size", "copies"]
_ITEMSET_KEYS = ["stem", "product_id"]


def compute_pair_affinity(
    baskets: DataFrame, min_orders: int = 3, large_basket: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Compute confidence and lift, in both directions, for pairs in at least `min_orders` orders."""
    supports = baskets.groupBy("product_id").agg(
        F.sum("copies").alias("product_orders")
    )
    total_orders = baskets.select(_BASKET_KEYS).distinct().agg(F.sum("copies")).scalar()
    occurrences = _extend_itemsets(
        _filter_frequent_products(baskets, min_orders), min_orders, large_basket
    )
    low, high = F.col("stem")[0], F.col("product_id")
    directions = F.explode(F.create_map(low, high, high, low)).alias(
        "product_id", "addon_id"
    )
    pairs = _count_frequent_itemsets(occurrences, min_orders).select(
        directions, F.col("order_count").alias("pair_orders")
    )
    pairs = skew_join(pairs, supports, "product_id", "inner")
    pairs = skew_join(
        pairs, supports.toDF("addon_id", "addon_orders"), "addon_id", "inner"
    )
    confidence = F.col("pair_orders") / F.col("product_orders")
    return pairs.select(
        "product_id",
        "addon_id",
        "pair_orders",
        confidence.alias("confidence"),
        (confidence / (F.col("addon_orders") / total_orders)).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: DataFrame,
    min_orders: int = 5,
    max_size: int = 4,
    large_basket: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return exact counts for all itemsets of size 2 to `max_size` in at least `min_orders` orders."""
    occurrences = _filter_frequent_products(baskets, min_orders)
    levels = []
    for size in range(2, max_size + 1):
        occurrences = _extend_itemsets(occurrences, min_orders, large_basket)
        frequent = _count_frequent_itemsets(occurrences, min_orders)
        if size < max_size:
            frequent = materialize_table(frequent)
            extendable = occurrences.where(F.col("size") > size)
            occurrences = materialize_table(
                extendable.join(frequent, _ITEMSET_KEYS, "left_semi")
            )
        levels.append(frequent)
    products = F.array_append("stem", F.col("product_id"))
    return union_by_name(levels).select(
        *(
            F.get(products, index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        F.size(products).alias("set_size"),
        "order_count",
    )


def _filter_frequent_products(baskets: DataFrame, min_orders: int) -> DataFrame:
    singletons = baskets.withColumn("stem", F.array().cast("array<bigint>"))
    frequent = _count_frequent_itemsets(singletons, min_orders).select("product_id")
    return skew_join(
        singletons.where(F.col("size") > 1), frequent, "product_id", "left_semi"
    )


def _count_frequent_itemsets(occurrences: DataFrame, min_orders: int) -> DataFrame:
    counts = occurrences.groupBy(_ITEMSET_KEYS).agg(
        F.sum("copies").alias("order_count")
    )
    return counts.where(F.col("order_count") >= min_orders)


def _extend_itemsets(
    occurrences: DataFrame, min_orders: int, large_basket: int
) -> DataFrame:
    """Extend per-basket occurrences of frequent k-itemsets to candidate (k + 1)-itemsets.

    Two itemsets with the same prefix form a candidate in each basket they share. A frequent
    candidate must also occur outside the largest `min_orders` - 1 orders of either itemset. Those
    orders are therefore deferred and only checked against candidates from other baskets, so a very
    large order, such as catering, is never expanded into pairs that cannot qualify. Counts remain
    exact for every frequent itemset.
    """
    deferred = _select_deferred_baskets(occurrences, min_orders, large_basket)
    if deferred.isEmpty():
        candidates = _generate_candidates(occurrences)
    else:
        deferred = materialize_table(deferred)
        candidates = materialize_table(
            _generate_candidates(
                occurrences.join(deferred, [*_BASKET_KEYS, *_ITEMSET_KEYS], "left_anti")
            )
        )
        candidates = candidates.unionByName(
            _match_deferred_baskets(deferred, candidates, occurrences)
        )
    prefix = F.array_append("stem", F.col("product_id"))
    return candidates.select(
        *_BASKET_KEYS, prefix.alias("stem"), F.col("addon_id").alias("product_id")
    )


def _select_deferred_baskets(
    occurrences: DataFrame, min_orders: int, large_basket: int
) -> DataFrame:
    """Select each itemset's largest baskets above `large_basket`, totalling under `min_orders` orders."""
    size_window = Window.partitionBy(_ITEMSET_KEYS).orderBy(F.desc("size"), "basket_id")
    # Spark applies the rank filter before the shuffle, so no task receives all of an itemset's rows.
    return (
        occurrences.where(F.col("size") > large_basket)
        .withColumn("rank", F.row_number().over(size_window))
        .where(F.col("rank") < min_orders)
        .withColumn("orders_so_far", F.sum("copies").over(size_window))
        .where(F.col("orders_so_far") < min_orders)
        .select(*_BASKET_KEYS, *_ITEMSET_KEYS)
    )


def _generate_candidates(occurrences: DataFrame) -> DataFrame:
    joined = join_within_baskets(
        occurrences, _as_addon(occurrences), [*_BASKET_KEYS, "stem"], "addon_id"
    )
    return joined.where(F.col("product_id") < F.col("addon_id"))


def _match_deferred_baskets(
    deferred: DataFrame, candidates: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Find occurrences of `candidates` in the baskets deferred for either parent itemset."""
    itemsets = candidates.select(*_ITEMSET_KEYS, "addon_id").distinct()
    lookups = itemsets.join(deferred, _ITEMSET_KEYS).unionByName(
        itemsets.join(_as_addon(deferred), ["stem", "addon_id"])
    )
    with_product = lookups.distinct().join(
        occurrences, [*_BASKET_KEYS, *_ITEMSET_KEYS], "left_semi"
    )
    return with_product.join(
        _as_addon(occurrences), [*_BASKET_KEYS, "stem", "addon_id"], "left_semi"
    )


def _as_addon(occurrences: DataFrame) -> DataFrame:
    return occurrences.withColumnRenamed("product_id", "addon_id")
