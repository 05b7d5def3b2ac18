"""PageRank on the product co-purchase graph."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.baskets.contents import join_within_baskets
from ordermill.functions.columns import zero_if_null, sum_or_zero
from ordermill.operators.joins import skew_join, union_by_name
from ordermill.operators.ordered import OrderedGroups, row_number
from ordermill.operators.partitions import spread
from ordermill.scratch import drop_materialized, materialize_table

# Products get consecutive indices, and product sets are stored as 64-bit masks: an index's high
# bits select the word, and its low six bits select the bit within it.
_WORD_BITS = 6
_ROWS_PER_SALT = 256
# Maximum size of a basket that is expanded into explicit edges.
_LINKED = 8


def product_centrality(
    baskets: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each co-purchased product, weighting edges by shared order count.

    A basket of n products implies n * (n - 1) edges, but propagating scores takes only 2n steps:
    contributions are summed per basket, and each product receives that sum minus its own share.
    Small baskets have many edges in common, so their edges are merged and feed one virtual basket
    per destination product.
    """
    members = baskets.where(F.col("size") > 1)
    is_large = F.col("size") > _LINKED
    totals = members.groupBy("product_id").agg(
        sum_or_zero(F.when(is_large, F.col("copies"))).alias("orders"),
        F.sum(F.col("copies") * (F.col("size") - 1)).alias("link_weight"),
        _salt_count(F.count("*")).alias("salts"),
    )
    products = (
        OrderedGroups.of(totals, [], ["product_id"]).scan(number=row_number()).rows
    )
    products = materialize_table(products)
    indexed = skew_join(
        members, products.select("product_id", "number", "salts"), "product_id"
    )
    members = materialize_table(indexed)
    uniform_score = 1 / max(products.count(), 1)
    scores = materialize_table(products.withColumn("score", F.lit(uniform_score)))
    score = (1 - damping) * uniform_score + damping * F.col("received")
    # A virtual basket has its product's id and size 1, so it cannot collide with any in `members`.
    virtual_baskets = products.selectExpr(
        "product_id AS basket_id", "product_id", "1L AS size"
    )
    edges = materialize_table(_build_neighbour_edges(members.where(~is_large)))
    senders = union_by_name([members.where(is_large), edges])
    receivers = union_by_name([members.where(is_large), virtual_baskets])
    with (
        _repartition_and_cache(senders, ["product_id"], F.col("salts")) as by_product,
        _repartition_and_cache(
            receivers, ["basket_id", "size"], _salt_count(F.col("size"))
        ) as by_basket,
    ):
        for _ in range(iterations):
            new_scores = _pass_on(scores, by_product, by_basket).withColumn(
                "score", score
            )
            previous_scores, scores = scores, materialize_table(new_scores)
            drop_materialized(previous_scores)
    return _count_neighbours(members).join(
        scores.select("product_id", "score"), "product_id"
    )


def _build_neighbour_edges(members: DataFrame) -> DataFrame:
    """Build edges from each product to its neighbours' virtual baskets, weighted by `copies`."""
    baskets = spread(members, ["basket_id"], members.count()).groupBy(
        "basket_id", "copies"
    )
    contents = baskets.agg(
        F.collect_list(F.struct("product_id", "salts")).alias("held")
    )
    pairs = contents.withColumn("basket_id", F.explode("held.product_id")).select(
        "*", F.inline("held")
    )
    edges = pairs.where("product_id != basket_id").groupBy(
        "basket_id", "product_id", "salts"
    )
    return edges.agg(F.sum("copies").alias("copies"), F.lit(1).alias("size"))


def _salt_count(rows: Column) -> Column:
    return F.ceil(rows / _ROWS_PER_SALT)


@contextmanager
def _repartition_and_cache(
    members: DataFrame, keys: list[str], salts: Column
) -> Iterator[DataFrame]:
    """Cache `members` partitioned by `keys` and `salt`, so joins on them shuffle only the other side.

    Caching preserves lineage, so Spark can recompute partitions if an executor is lost.
    """
    salt = F.pmod(F.xxhash64("basket_id", "product_id"), salts).alias("salt")
    salted = members.select("basket_id", "product_id", "size", "copies", salt)
    rows = (
        salted.repartition(*keys, "salt").sortWithinPartitions(*keys, "salt").persist()
    )
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _pass_on(
    scores: DataFrame, by_product: DataFrame, by_basket: DataFrame
) -> DataFrame:
    """Propagate scores once: `received` is a product's basket totals minus its own contributions."""

    def replicate_per_salt(rows: DataFrame, salts: Column) -> DataFrame:
        return rows.withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1)))

    shares = scores.withColumn("share", F.expr("score / link_weight"))
    contributions = by_product.join(
        replicate_per_salt(shares, F.col("salts")), ["product_id", "salt"]
    )
    basket_totals = contributions.groupBy("basket_id", "size").agg(
        F.expr("sum(share * copies) AS amount")
    )
    incoming = by_basket.join(
        replicate_per_salt(basket_totals, _salt_count(F.col("size"))),
        ["basket_id", "size", "salt"],
    )
    self_corrections = shares.withColumn("amount", F.expr("-share * orders"))
    passthrough_cols = [
        F.max(name).alias(name) for name in ("orders", "link_weight", "salts")
    ]
    per_product = union_by_name([incoming, self_corrections]).groupBy("product_id")
    return per_product.agg(*passthrough_cols, F.sum("amount").alias("received"))


def _count_neighbours(members: DataFrame) -> DataFrame:
    """Return the exact number of other products that each product shares a basket with.

    A product's largest basket is counted by its size and never expanded. Its other baskets are
    combined with a bitwise OR of their masks to count the products missing from the largest.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("number", 2**_WORD_BITS)
    )
    word = F.shiftright("number", _WORD_BITS).alias("word")
    basket_masks = members.groupBy("basket_id", "size", word).agg(
        F.bit_or(bit).alias("mask")
    )
    largest_baskets = (
        members.groupBy("product_id")
        .agg(F.max(F.struct("size", "basket_id")).alias("largest"))
        .transform(materialize_table)
    )
    other_baskets = skew_join(members, largest_baskets, "product_id", "inner").where(
        F.col("basket_id") != F.col("largest.basket_id")
    )
    neighbour_masks = (
        join_within_baskets(other_baskets, basket_masks, ["basket_id", "size"], "word")
        .groupBy("product_id", F.col("largest.basket_id").alias("basket_id"), "word")
        .agg(F.bit_or("mask").alias("reached"))
    )
    extra_count = F.bit_count(
        F.col("reached").bitwiseAND(F.bitwise_not(zero_if_null("mask")))
    )
    extra_neighbours = (
        neighbour_masks.join(basket_masks, ["basket_id", "word"], "left")
        .groupBy("product_id")
        .agg(F.sum(extra_count).alias("further"))
    )
    neighbour_count = F.col("largest.size") - 1 + zero_if_null("further")
    return largest_baskets.join(extra_neighbours, "product_id", "left").select(
        "product_id", neighbour_count.alias("neighbour_count")
    )
