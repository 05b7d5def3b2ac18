from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from ordermill.baskets import itemsets, jobs, similarity
from ordermill.baskets.contents import deduplicate_baskets
from ordermill.metrics.sales import get_sold_lines
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import ITEMS, ORDERS
from ordermill.sql_definitions import definition
from tests.comparison import assert_matches_sql, assert_same_rows, sql_rows
from tests.made_up import tables_with_baskets, write_extracts


def read_sold_lines(spark, source: str):
    tables = Extracts(spark, source)
    return get_sold_lines(tables[ORDERS], tables[ITEMS])


def test_itemset_counts_are_exact_with_large_baskets(spark, tmp_path):
    rng = random.Random(0)
    baskets = [
        rng.choices([None, *range(-3, 14)], k=rng.randint(1, 14)) for _ in range(40)
    ]
    baskets += rng.choices(baskets, k=12)
    counts = Counter(
        products
        for basket in baskets
        for size in (2, 3, 4)
        for products in combinations(sorted(set(basket) - {None}), size)
    )
    lines_df = read_sold_lines(
        spark, write_extracts(tmp_path, tables_with_baskets(baskets))
    )
    assert_same_rows(
        itemsets.find_frequent_itemsets(
            deduplicate_baskets(lines_df), large_basket=4
        ).collect(),
        [
            (*products, *[None] * (4 - len(products)), len(products), count)
            for products, count in counts.items()
            if count >= 5
        ],
    )


def test_pair_affinity_does_not_explode_two_full_catalogue_orders(spark, tmp_path):
    baskets = [range(100_000), range(1, 100_000), [7, 99_999], [0, 7]]
    source = write_extracts(tmp_path, tables_with_baskets(baskets))
    pairs_df = jobs.product_pair_affinity(spark, source)
    assert_same_rows(
        pairs_df.collect(), [(7, 99_999, 3, 0.75, 1.0), (99_999, 7, 3, 1.0, 1.0)]
    )


def test_centrality_with_baskets_that_span_several_tasks(spark, tmp_path):
    baskets = [
        range(-300, 300),
        range(0, 1_200, 3),
        range(0, 1_200, 3),
        [5, 2**62],
        [-(2**62)],
    ]
    source = write_extracts(tmp_path, tables_with_baskets(baskets))
    result_df = jobs.product_centrality(spark, source)
    assert_matches_sql(result_df, source, definition("product_centrality"))


def test_centrality_of_large_baskets_with_sparse_ids(spark, tmp_path):
    ids = [n * 2**48 for n in range(-3_000, 3_000)]
    source = write_extracts(tmp_path, tables_with_baskets([ids[:4_000], ids[2_000:]]))
    rows = sorted(jobs.product_centrality(spark, source, iterations=2).collect())
    exclusive_degrees = [3_999] * 2_000
    shared_degrees = [5_999] * 2_000
    assert [
        row.neighbour_count for row in rows
    ] == exclusive_degrees + shared_degrees + exclusive_degrees
    assert sum(row.score for row in rows) == pytest.approx(1)


def exact_similarities(source: str) -> dict[tuple[int, int], float]:
    query = """
        WITH tastes AS (
            SELECT user_id, product_id, count(*) OVER (PARTITION BY user_id) AS size
            FROM ${sold_lines}
            WHERE user_id IS NOT NULL AND product_id IS NOT NULL
            GROUP BY user_id, product_id
            QUALIFY size >= 5
        )
        SELECT a.user_id, b.user_id, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM tastes a JOIN tastes b ON a.product_id = b.product_id AND a.user_id <> b.user_id
        GROUP BY a.user_id, b.user_id, a.size, b.size
        HAVING similarity >= 0.5
    """
    return {
        (user, neighbour): score for user, neighbour, score in sql_rows(source, query)
    }


def checked_neighbour_recall(
    rows, exact: dict[tuple[int, int], float], within: float
) -> float:
    """Validate each row against the exact similarities and return nearest-neighbour recall.

    A user counts as a hit if their returned score is at most `within` below their best exact score.
    """
    assert all(exact[user, neighbour] == score for user, neighbour, score in rows)
    actual = {user: score for user, _, score in rows}
    assert len(actual) == len(rows)
    best = {
        user: score
        for (user, _), score in sorted(exact.items(), key=lambda item: item[1])
    }
    return sum(
        actual.get(user, 0) >= score - within for user, score in best.items()
    ) / len(best)


def test_similar_buyers_has_full_recall_with_short_posting_lists(spark, awkward):
    rows = similarity.find_similar_buyers(read_sold_lines(spark, awkward)).collect()
    assert checked_neighbour_recall(rows, exact_similarities(awkward), within=0) == 1


def test_similar_buyers_has_high_recall_on_sample_data(spark, medium):
    rows = jobs.similar_buyers(spark, medium).collect()
    assert (
        checked_neighbour_recall(rows, exact_similarities(medium), within=0.1) >= 0.98
    )


def test_similar_buyers_has_high_recall_with_popular_products(spark, tmp_path):
    rng = random.Random(0)
    baskets = [rng.sample(range(22), rng.randint(4, 9)) for _ in range(1_400)]
    source = write_extracts(tmp_path, tables_with_baskets(baskets + [range(6)] * 700))
    rows = jobs.similar_buyers(spark, source).collect()
    assert (
        checked_neighbour_recall(rows, exact_similarities(source), within=0.1) >= 0.97
    )


def test_similar_buyers_matches_identical_large_product_sets(spark, tmp_path):
    baskets = [range(300)] * 150 + [range(100, 300), range(1_000, 1_300)]
    source = write_extracts(tmp_path, tables_with_baskets(baskets))
    rows = jobs.similar_buyers(spark, source).collect()
    assert checked_neighbour_recall(rows, exact_similarities(source), within=0) == 1


def test_similar_buyers_finds_nearest_neighbour_among_many_large_product_sets(
    spark, tmp_path
):
    rng = random.Random(0)
    baskets = [rng.sample(range(1_200), 260) for _ in range(200)]
    source = write_extracts(
        tmp_path, tables_with_baskets(baskets + [b[:250] for b in baskets])
    )
    rows = jobs.similar_buyers(spark, source).collect()
    assert_same_rows(
        rows, [(user, (user + 200) % 400, 250 / 260) for user in range(400)]
    )
