"""Tests for product metrics against hand-computed values, and for sketch error bounds."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_ntz_literal
from ordermill.metrics import jobs, sketches
from ordermill.sources.schemas import ITEMS, ORDERS, PRODUCTS
from tests.comparison import assert_same_rows, sql_rows
from tests.made_up import order, write_extracts


@pytest.fixture(scope="module")
def by_hand(tmp_path_factory) -> str:
    orders = [
        order(1, at="2024-01-31 23:59:59"),
        order(2, at="2024-02-01 00:00"),
        order(3, at="2024-02-01 18:00"),
        order(4, at="2024-02-02"),
        order(5, at="2024-02-02", status="cancelled"),
        order(6, at="2024-02-03"),
    ]
    lines = [(1, 1, 1, 4), (2, 1, 2, 4), (2, 2, 1, 10.25), (3, 99, 1, 12), (4, 4, 1, 6)]
    lines += [(4, 4, 1, 6), (5, 2, 1, 10.25), (999, 1, 1, 4)]
    tables = {
        ORDERS: orders,
        ITEMS: [(item_id, *line) for item_id, line in enumerate(lines)],
        PRODUCTS: [(1, 1, "Fries", 4), (2, 1, "Burger", 11), (4, 2, "Fries", 6)],
    }
    return write_extracts(tmp_path_factory.mktemp("by_hand"), tables)


def test_daily_revenue_sorts_by_date_and_rounds_average_half_to_even(spark, by_hand):
    assert jobs.daily_revenue(spark, by_hand).collect() == [
        (date(2024, 1, 31), 1, 4.0, 4.0),
        (date(2024, 2, 1), 2, 30.25, 15.12),
        (date(2024, 2, 2), 1, 12.0, 12.0),
    ]


def test_top_products_breaks_ties_by_id_and_does_not_merge_duplicate_names(
    spark, by_hand
):
    rows = jobs.top_products(spark, by_hand, n=3).collect()
    assert rows == [(1, "Fries", 12.0), (4, "Fries", 12.0), (99, None, 12.0)]


@pytest.mark.parametrize(("min_products", "rate"), [(1, 100.0), (2, 25.0), (3, 0.0)])
def test_cross_sell_rate_counts_distinct_products(spark, by_hand, min_products, rate):
    assert jobs.cross_sell_rate(spark, by_hand, min_products).collect() == [(rate,)]


def test_anomaly_detection_includes_days_without_orders(spark, tmp_path):
    counts = {"05-01": 4, "05-08": 4, "05-15": 4, "05-22": 9, "05-29": 0, "06-05": 2}
    days = [day for day, count in counts.items() for _ in range(count)]
    orders = [order(key, at=f"2024-{day}") for key, day in enumerate(days)]
    assert_same_rows(
        jobs.daily_order_anomalies(
            spark, write_extracts(tmp_path, {ORDERS: orders})
        ).collect(),
        [
            (1, date(2024, 5, 22), 9, 4.0, "spike"),
            (1, date(2024, 5, 29), 0, 4.0, "drop"),
        ],
    )


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_buyers_are_within_three_percent(spark, source):
    query = """
        SELECT grain, if(grain = 'all', NULL, date_trunc(grain, order_date)::DATE),
               count(*), count(DISTINCT user_id)
        FROM ${purchases}, (VALUES ('day'), ('week'), ('month'), ('all')) grains(grain)
        GROUP BY ALL
    """
    exact = {row[:2]: row[2:] for row in sql_rows(source, query)}
    estimates = jobs.approx_active_buyers(spark, source).collect()
    assert len(estimates) == len(exact)
    for grain, period_start, order_count, buyer_count in estimates:
        assert order_count == exact[grain, period_start][0]
        assert buyer_count == pytest.approx(exact[grain, period_start][1], rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_error_bound(spark, source):
    query = """
        SELECT strftime(order_timestamp, '%Y%m')::INT, category, list(total::DOUBLE ORDER BY total)
        FROM food_orders LEFT JOIN restaurants USING (restaurant_id)
        WHERE status = 'completed' AND total IS NOT NULL AND order_timestamp IS NOT NULL
        GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in sql_rows(source, query)}
    estimates = jobs.approx_order_value_quantiles(spark, source).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        totals = groups[row[:2]]
        assert row.order_count == len(totals)
        for name, quantile in sketches.QUANTILES.items():
            ranks = [rank for rank, total in enumerate(totals, 1) if total == row[name]]
            rank_error = min(abs(rank - quantile * len(totals)) for rank in ranks)
            assert rank_error <= len(totals) / 500 + 1


def test_approx_best_sellers_has_no_false_negatives(spark, source):
    query = """
        SELECT order_month, product_id, count(*), sum(count(*)) OVER (PARTITION BY order_month)
        FROM ${sold_lines}
        WHERE order_month IS NOT NULL AND product_id IS NOT NULL
        GROUP BY order_month, product_id
    """
    exact = {row[:2]: row[2:] for row in sql_rows(source, query)}
    estimates = {
        row[:2]: row for row in jobs.approx_best_sellers(spark, source).collect()
    }
    assert {
        key for key, (count, total) in exact.items() if count * 200 >= total
    } <= set(estimates)
    for key, row in estimates.items():
        count, total = exact[key]
        assert row.month_lines == total and count >= 0.004 * total
        assert abs(row.lines_estimate - count) <= 0.001 * total


def test_finds_best_seller_when_product_cardinality_exceeds_sketch_size(spark):
    frequent_product = F.when(F.col("id") % 200 == 0, -1).when(
        F.col("id") % 300 == 1, -2
    )
    lines_df = spark.range(600_000).select(
        F.coalesce(frequent_product, "id").alias("product_id"),
        timestamp_ntz_literal("2024-05-01").alias("order_timestamp"),
    )
    assert sketches.estimate_best_sellers(lines_df).collect() == [
        (202405, -1, 600_000, pytest.approx(3_000, abs=210))
    ]
