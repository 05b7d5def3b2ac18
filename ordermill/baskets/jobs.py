"""Jobs that mine baskets and order histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.baskets import centrality, itemsets, markets, similarity
from ordermill.baskets.contents import deduplicate_baskets
from ordermill.job import job
from ordermill.metrics.sales import filter_purchases, get_sold_lines
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import ITEMS, ORDERS


@job
def product_pair_affinity(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Compute confidence and lift for co-purchased product pairs, to recommend add-ons."""
    return itemsets.compute_pair_affinity(
        deduplicate_baskets(_load_sold_lines(spark, source)), min_orders
    )


@job
def frequent_baskets(
    spark: SparkSession, source: str, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets, of two to four products by default, as candidate bundles."""
    baskets = deduplicate_baskets(_load_sold_lines(spark, source))
    return itemsets.find_frequent_itemsets(baskets, min_orders, max_size)


@job
def product_centrality(
    spark: SparkSession, source: str, iterations: int = 10
) -> DataFrame:
    """Score products by PageRank on the co-purchase graph, to select the carousel's anchor items."""
    return centrality.product_centrality(
        deduplicate_baskets(_load_sold_lines(spark, source)), iterations
    )


@job
def restaurant_markets(spark: SparkSession, source: str) -> DataFrame:
    """Cluster restaurants that users switch between, so experiments can randomize by market."""
    return markets.cluster_restaurant_markets(
        filter_purchases(Extracts(spark, source)[ORDERS])
    )


@job
def similar_buyers(
    spark: SparkSession, source: str, min_products: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Match each regular buyer to a lookalike by Jaccard similarity of purchased products."""
    return similarity.find_similar_buyers(
        _load_sold_lines(spark, source), min_products, min_similarity
    )


def _load_sold_lines(spark: SparkSession, source: str) -> DataFrame:
    tables = Extracts(spark, source)
    return get_sold_lines(tables[ORDERS], tables[ITEMS])
