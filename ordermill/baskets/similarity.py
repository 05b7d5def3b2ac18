"""Buyer similarity search on the sets of products they have purchased.

Identical sets are deduplicated. Sets of up to `MAX_LISTED_PRODUCTS` products are searched exactly
(see `tails`).

Larger sets use locality-sensitive hashing (LSH) and are never collected in one task. They, and all
sets large enough to match them, get a MinHash signature, and sets that agree on a band become
candidates (Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3). LSH does not
suit small sets, whose bands can be dominated by a few best sellers. Skewed buckets are split
across tasks, never truncated. The search starts with long bands and retries with shorter ones
only for buyers without a close neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.baskets.contents import join_within_baskets
from ordermill.baskets.tails import find_nearest_neighbours
from ordermill.functions.columns import all_not_null
from ordermill.operators.joins import anti_join, skew_join
from ordermill.scratch import materialize_table

NUM_HASHES = 96
MAX_LISTED_PRODUCTS = 256

_FINGERPRINT_COLUMNS = ["low", "high", "products"]

# Target probability that a pair exactly at the similarity threshold shares a band.
_TARGET_RECALL = 0.98
# Similarity threshold of the first pass, and how far a neighbour may fall below the best match.
_CLOSE, _GOOD_ENOUGH = 0.8, 0.05
# Four standard errors of the MinHash similarity estimate.
_ERROR_MARGIN = 2 / NUM_HASHES**0.5


def find_similar_buyers(
    order_lines: DataFrame, min_products: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Return the best match found for each buyer with at least `min_products` distinct products.

    The similarity is the pair's exact Jaccard index (intersection over union) and must be at least
    `min_similarity`.
    """
    user_products = order_lines.where(all_not_null("user_id", "product_id")).select(
        "user_id", "product_id"
    )
    user_products = materialize_table(user_products.distinct())
    buyers = materialize_table(
        _compute_fingerprints(user_products).where(F.col("products") >= min_products)
    )
    product_sets = materialize_table(
        buyers.groupBy(_FINGERPRINT_COLUMNS).agg(
            F.min("user_id").alias("user_id"), F.max("user_id").alias("last_user")
        )
    )

    def get_user_products(selected_buyers: DataFrame) -> DataFrame:
        users = materialize_table(selected_buyers.select("user_id"))
        return materialize_table(
            skew_join(user_products, users, "user_id", "left_semi")
        )

    small_sets = get_user_products(
        product_sets.where(F.col("products") <= MAX_LISTED_PRODUCTS)
    )
    nearest = materialize_table(find_nearest_neighbours(small_sets, min_similarity))
    matches = _match_identical_buyers(buyers, product_sets).union(nearest)
    if not product_sets.where(F.col("products") > MAX_LISTED_PRODUCTS).isEmpty():
        large_sets = get_user_products(
            product_sets.where(
                F.col("products") >= MAX_LISTED_PRODUCTS * min_similarity
            )
        )
        matches = _add_lsh_neighbours(matches, large_sets, min_similarity)
    best = F.max(F.struct("similarity", "neighbour_id")).alias("best")
    per_user = matches.groupBy("user_id").agg(best)
    return per_user.select("user_id", "best.neighbour_id", "best.similarity")


def _add_lsh_neighbours(
    matches: DataFrame, user_products: DataFrame, min_similarity: float
) -> DataFrame:
    """Extend `matches` with neighbours found by MinHash LSH among the buyers in `user_products`."""
    signatures = materialize_table(_compute_minhash_signatures(user_products))
    for threshold in sorted(
        {max(_CLOSE, min_similarity), min_similarity}, reverse=True
    ):
        close_matches = matches.where(F.col("similarity") >= _CLOSE - _GOOD_ENOUGH)
        pairs = _find_candidate_pairs(
            anti_join(signatures, close_matches, "user_id"), signatures, threshold
        )
        scored = _compute_exact_similarity(
            _prune_candidate_pairs(pairs, signatures, threshold), user_products
        )
        matches = matches.union(
            materialize_table(scored.where(f"similarity >= {min_similarity}D"))
        )
    return matches


def _compute_fingerprints(user_products: DataFrame) -> DataFrame:
    """Return each buyer's product count and both halves of a 128-bit hash of their product set."""
    low, high = (F.bit_xor(F.xxhash64(F.lit(salt), "product_id")) for salt in (1, 2))
    return user_products.groupBy("user_id").agg(
        F.count("*").alias("products"), low.alias("low"), high.alias("high")
    )


def _compute_minhash_signatures(user_products: DataFrame) -> DataFrame:
    """Return each buyer's product count and the MinHash `signature` of their product set."""
    min_hashes = ", ".join(
        f"min(hash({seed}, product_id))" for seed in range(NUM_HASHES)
    )
    return user_products.groupBy("user_id").agg(
        F.count("*").alias("products"),
        F.expr(f"array({min_hashes})").alias("signature"),
    )


def _match_identical_buyers(buyers: DataFrame, product_sets: DataFrame) -> DataFrame:
    """Return a neighbour with similarity 1 for each buyer whose product set equals another's."""
    duplicate_sets = product_sets.where("user_id < last_user").withColumnRenamed(
        "user_id", "first_user"
    )
    return skew_join(buyers, duplicate_sets, _FINGERPRINT_COLUMNS, "inner").selectExpr(
        "user_id",
        "if(user_id = first_user, last_user, first_user) neighbour_id",
        "1D similarity",
    )


def _find_candidate_pairs(
    query_signatures: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Find pairs that share a band, using the longest that meets `_TARGET_RECALL` at `threshold`."""
    valid_lengths = (
        n
        for n in range(1, NUM_HASHES)
        if (1 - threshold**n) ** (NUM_HASHES // n) <= 1 - _TARGET_RECALL
    )
    band_length = max(valid_lengths, default=1)

    def hash_bands(df: DataFrame) -> DataFrame:
        starts = F.explode(
            F.lit(list(range(1, NUM_HASHES - band_length + 2, band_length)))
        )
        bucket = F.xxhash64(F.slice("signature", F.col("start"), band_length)).alias(
            "bucket"
        )
        return df.withColumn("start", starts).select("user_id", bucket)

    bucket_sizes = (
        hash_bands(signatures)
        .groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where("size > 1")
    )
    queries = skew_join(hash_bands(query_signatures), bucket_sizes, "bucket", "inner")
    candidates = skew_join(hash_bands(signatures), bucket_sizes, "bucket", "inner")
    candidates = candidates.withColumnRenamed("user_id", "neighbour_id")
    pairs = join_within_baskets(queries, candidates, ["bucket", "size"], "neighbour_id")
    return (
        pairs.where("user_id != neighbour_id")
        .select("user_id", "neighbour_id")
        .distinct()
    )


def _prune_candidate_pairs(
    pairs: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Keep pairs that, within the error margin, could reach `threshold` and be the user's best."""
    user_signatures = signatures.select("user_id", "products", "signature")
    neighbour_signatures = user_signatures.toDF(
        "neighbour_id", "other_products", "other_signature"
    )
    estimates = skew_join(
        skew_join(pairs, user_signatures, "user_id"),
        neighbour_signatures,
        "neighbour_id",
    ).selectExpr(
        "user_id",
        "neighbour_id",
        "products + other_products AS both_sizes",
        f"size(array_intersect(signature, other_signature)) / {NUM_HASHES} AS estimate",
    )
    estimates = materialize_table(
        estimates.where(F.col("estimate") >= threshold - _ERROR_MARGIN)
    )
    max_estimates = estimates.groupBy("user_id").agg(F.max("estimate").alias("highest"))
    with_max = skew_join(estimates, max_estimates, "user_id")
    return with_max.where(F.col("estimate") >= F.col("highest") - _ERROR_MARGIN)


def _compute_exact_similarity(pairs: DataFrame, user_products: DataFrame) -> DataFrame:
    """Compute each pair's exact Jaccard `similarity` by counting their shared products."""
    neighbour_products = user_products.withColumnRenamed("user_id", "neighbour_id")
    shared = skew_join(user_products, pairs, "user_id", "inner").join(
        neighbour_products, ["neighbour_id", "product_id"], "left_semi"
    )
    similarity = F.count("*") / (F.max("both_sizes") - F.count("*"))
    return shared.groupBy("user_id", "neighbour_id").agg(similarity.alias("similarity"))
