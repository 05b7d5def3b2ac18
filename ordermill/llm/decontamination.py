"""Benchmark decontamination of training documents, using only built-in Spark functions.

A passage can only reach the similarity threshold if it contains an anchor, one of the item's
highest-weighted shingles (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Every passage around
an anchor is a candidate, verified by exact weighted Jaccard similarity. The corpus is joined to a
broadcast index and verified map-side, so only the matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.simhash import word_hashes
from ordermill.llm.tasks import sanitise_text
from ordermill.operators.joins import skew_join, union_by_name
from ordermill.operators.keys import KeySet
from ordermill.scratch import materialize_table

# Relaxes the overlap bounds so that rounding error never prunes a true match.
_TOLERANCE = 1e-9


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    shingle_size: int = 3,
    windows_per_pass: int = 20_000,
) -> DataFrame:
    """Return `(doc_id, item_id, start, similarity)` for the best match per document and item.

    Words are case-insensitive alphanumeric tokens, and `start` is a zero-based word offset.
    Similarity is the weighted Jaccard index of the item's and the passage's shingles. An item's
    shingle has weight 1 / (number of distinct items containing it), which downweights shared
    boilerplate. All other shingles have weight 1.

    A passage starts and ends with shingles of the item, so a partial quote is scored by how much of
    the item it covers, regardless of surrounding text. Passages are capped at `1 / min_similarity`
    times the item's shingle count, since one with more distinct shingles cannot match. Every
    passage that meets the threshold is detected.

    The benchmark is broadcast in blocks of about `windows_per_pass` shingles, each requiring one
    scan of `docs`. Texts that are null or contain no words never match. Rows with the same id,
    including null, count as one document or item, and ties go to the earliest passage. Columns
    other than the ids and `text` are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    tokenised = benchmark.select(
        "item_id", word_hashes(sanitise_text("text")).alias("words")
    )
    tokenised = tokenised.where("size(words) > 0").withColumn(
        "item", F.xxhash64("words")
    )
    items = tokenised.select("item", "words").distinct()
    benchmark_index = materialize_table(
        _build_benchmark_index(items, shingle_size, min_similarity)
    )
    counts_by_width = dict(
        benchmark_index.groupBy("width").agg(F.sum(F.size("weights"))).collect()
    )
    doc_shingles = _explode_shingles(docs, sorted(counts_by_width) or [shingle_size])
    n_passes = sum(counts_by_width.values()) // windows_per_pass + 1

    def run_pass(pass_number: int) -> DataFrame:
        index_block = benchmark_index.where(
            F.pmod("item", F.lit(n_passes)) == pass_number
        )
        passages = _find_candidate_passages(
            _extract_anchor_contexts(doc_shingles, index_block)
        )
        similarity = _evaluate_once(
            _best_prefix_similarity(F.col("passage"), F.col("weights"))
        ).alias("similarity")
        scored = passages.select("doc_id", "item", "start", similarity)
        return materialize_table(scored.where(F.col("similarity") >= min_similarity))

    matches = union_by_name(map(run_pass, range(n_passes)))
    return (
        skew_join(
            matches, tokenised.select("item", "item_id").distinct(), "item", "inner"
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"),
            F.max("similarity").alias("similarity"),
        )
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `(doc_id, contaminated, n_items, similarity)` for each row of `docs`.

    `matches` is the output of `find_benchmark_matches`.
    """
    doc_stats = matches.groupBy(F.xxhash64("doc_id").alias("key")).agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return skew_join(
        docs.select("doc_id", F.xxhash64("doc_id").alias("key")), doc_stats, "key"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents matched by `find_benchmark_matches`, preserving all columns."""
    join_key = F.xxhash64("doc_id").alias("key")
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    return (
        KeySet(materialize_table(matches.select(join_key)))
        .reject(keyed_docs)
        .select("row.*")
    )


def _build_benchmark_index(
    items: DataFrame, shingle_size: int, min_similarity: float
) -> DataFrame:
    """Return `(item, width, reach, weights, needed, anchors)` for each item.

    `width` is the shingle size in words, and `reach` is the maximum passage length in shingles.
    `needed` is the minimum overlap weight for a match, which non-anchor shingles alone cannot meet.
    """
    threshold = min_similarity * (1 - _TOLERANCE)
    with_width = items.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_size))
    )
    shingles = with_width.select(
        "item",
        "width",
        (F.expr("size(words) - width + 1") / threshold).cast("int").alias("reach"),
        F.posexplode(F.array_distinct(_shingles("words"))).alias("place", "shingle"),
    )
    weights = shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    item_window = Window.partitionBy("item")
    weighted_shingles = skew_join(shingles, weights, "shingle").select(
        "*",
        (F.sum("weight").over(item_window) * threshold).alias("needed"),
        F.sum("weight")
        .over(item_window.orderBy("weight", F.desc("place")))
        .alias("so_far"),
    )
    # Preserve shingle order so that a verbatim quote sums to exactly the same floating-point total.
    sorted_shingles = F.array_sort(
        F.collect_list(F.struct("place", "shingle", "weight"))
    )
    return weighted_shingles.groupBy("item", "width", "reach", "needed").agg(
        F.map_from_arrays(sorted_shingles["shingle"], sorted_shingles["weight"]).alias(
            "weights"
        ),
        F.collect_list(F.expr("if(so_far >= needed, shingle, NULL)")).alias("anchors"),
    )


def _explode_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return `(doc_id, words, place, shingle)` for every shingle width and word offset."""
    tokenised = docs.select("doc_id", word_hashes(sanitise_text("text")).alias("words"))
    with_width = tokenised.withColumn("run", F.explode(F.lit(widths)))
    positions = with_width.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("words")))
    )
    return positions.where("place + run <= size(words)").selectExpr(
        "doc_id", "words", "place", "xxhash64(slice(words, place + 1, run)) AS shingle"
    )


def _extract_anchor_contexts(doc_shingles: DataFrame, index: DataFrame) -> DataFrame:
    """Return each anchor occurrence with its item's columns and the surrounding `shingles`.

    The context starts at word offset `origin` and has `lead` shingles before the anchor.
    """
    anchors = index.select(
        "item", "width", "reach", F.explode("anchors").alias("shingle")
    )
    hits = doc_shingles.join(F.broadcast(anchors), "shingle")
    hits = hits.withColumn("lead", F.expr("least(place, reach - 1)"))
    context_words = _evaluate_once(
        F.expr("slice(words, place - lead + 1, lead + reach + width - 1)")
    ).alias("near")
    contexts = hits.select(
        "doc_id", "item", "lead", F.expr("place - lead AS origin"), context_words
    )
    return contexts.join(F.broadcast(index), "item").withColumn(
        "shingles", _evaluate_once(_shingles("near"))
    )


def _find_candidate_passages(contexts: DataFrame) -> DataFrame:
    """Return `(doc_id, item, weights, start, passage)` for the longest passage at each valid start.

    `passage` holds distinct shingles in text order and is emitted only for its first anchor.
    """
    shingles = F.col("shingles")
    weights = F.col("weights")
    anchor_offset = F.col("lead")
    overlap = F.array_intersect(shingles, F.map_keys(weights))
    has_min_overlap = _array_sum(
        F.transform(overlap, lambda shingle: weights[shingle])
    ) >= F.col("needed")
    preceding_anchors = F.filter(
        F.sequence(F.lit(0), anchor_offset),
        lambda i: (i < anchor_offset) & F.array_contains("anchors", shingles[i]),
    )
    starts = F.sequence(
        F.coalesce(F.array_max(preceding_anchors) + 1, F.lit(0)), anchor_offset
    )
    starts = F.filter(starts, lambda i: F.map_contains_key(weights, shingles[i]))
    candidates = contexts.where(has_min_overlap).withColumn("skip", F.explode(starts))
    return candidates.selectExpr(
        "doc_id",
        "item",
        "weights",
        "origin + skip AS start",
        "array_distinct(slice(shingles, skip + 1, reach)) AS passage",
    )


def _shingles(words_col: str) -> Column:
    """Hash every word n-gram in `words_col`, where n is the `width` column."""
    starts = F.sequence(F.lit(1), F.size(words_col) - F.col("width") + 1)
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(words_col, start, F.col("width")))
    )


def _best_prefix_similarity(passage: Column, weights: Column) -> Column:
    """Return the maximum weighted Jaccard similarity over all prefixes of `passage`."""

    def update_state(acc: Column, weight: Column) -> Column:
        overlap = acc["shared"] + F.coalesce(weight, F.lit(0.0))
        union = acc["either"] + weight.isNull().cast("double")
        return make_state(overlap, union, F.greatest(acc["best"], overlap / union))

    def make_state(overlap: Column, union: Column, best_score: Column) -> Column:
        return F.struct(
            overlap.alias("shared"), union.alias("either"), best_score.alias("best")
        )

    passage_weights = F.transform(passage, lambda shingle: weights[shingle])
    initial_state = make_state(
        F.lit(0.0), _array_sum(F.map_values(weights)), F.lit(0.0)
    )
    return F.aggregate(
        passage_weights, initial_state, update_state, lambda acc: acc["best"]
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _evaluate_once(column: Column) -> Column:
    """Wrap `column` in a generator so that Spark neither recomputes it nor pushes it into a join."""
    return F.explode(F.array(column))
