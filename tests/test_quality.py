from __future__ import annotations

import random

from ordermill.functions.cities import CITY_ALIASES
from ordermill.quality import jobs
from ordermill.sources.schemas import ORDERS, USERS
from ordermill.sql_definitions import definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import order, write_extracts


def test_duplicate_orders_are_grouped_until_gap_exceeds_threshold(spark, tmp_path):
    times = {
        5: "12:00:00",
        4: "12:02:00",
        6: "12:04:00",
        1: "12:06:00.000001",
        2: "12:06:30",
    }
    orders = [order(key, at=f"2024-05-01 {time}") for key, time in times.items()]
    orders.append(order(9, at="2024-05-01 12:00:01", total="10.01"))
    duplicates = jobs.duplicate_orders(
        spark, write_extracts(tmp_path, {ORDERS: orders})
    )
    assert_same_rows(
        duplicates.select("order_id", "first_order_id", "repeat_no").collect(),
        [(4, 5, 1), (6, 5, 2), (2, 1, 1)],
    )


def test_large_duplicate_group_is_numbered_across_partitions(
    spark, tmp_path, many_tasks
):
    source = write_extracts(tmp_path, {ORDERS: [order(key) for key in range(5_000)]})
    assert_same_rows(
        jobs.duplicate_orders(spark, source).collect(),
        [(key, 1, "completed", 0, key) for key in range(1, 5_000)],
    )


def test_edit_distance_counts_unicode_characters(spark, tmp_path):
    # The misspellings are synthetic.
    rng = random.Random(0)

    def add_typos(alias: str) -> str:
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(alias) + 1)
            noise = rng.choice(["", "a", "i", "é", "ق", "😀"])
            alias = alias[:position] + noise + alias[position + rng.randrange(2) :]
        return alias

    cities = map(add_typos, rng.choices(list(CITY_ALIASES), k=3_000))
    users = [(key, "2024-01-01", city, None) for key, city in enumerate(cities)]
    source = write_extracts(tmp_path, {USERS: users})
    suggestions = jobs.city_alias_suggestions(spark, source)
    assert_matches_sql(suggestions, source, definition("city_alias_suggestions"))
