"""Check that models recover known effects from small synthetic tables with edge-case rows."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from ordermill.models import jobs
from ordermill.sources.schemas import ASSIGNMENTS, EXPOSURES, ITEMS, ORDERS, USERS
from tests.made_up import order, write_extracts

EDGE_CASE_ORDERS = [
    (-1, *[None] * 7),
    order(-2, at=None),
    order(-3, user=None, restaurant=None, total=None),
    order(-4, status="Completed", at="2001-01-01", total=-1),
]


def make_orders(*rows: dict) -> list[tuple]:
    return [
        order(order_id, **row) for order_id, row in enumerate(rows)
    ] + EDGE_CASE_ORDERS


def date_range(start: str, count: int, step: int = 1) -> list[date]:
    return [date.fromisoformat(start) + timedelta(step * i) for i in range(count)]


def test_forecast_captures_weekly_seasonality_and_ignores_outage(spark, tmp_path):
    def expected_demand(restaurant: int, day: date) -> int:
        return restaurant * (3 if day.weekday() == 4 else 1)

    orders = [
        {"restaurant": restaurant, "at": day}
        for day in date_range("2024-04-01", 91)
        for restaurant in (1, 4)
        for _ in range(
            0 if day == date(2024, 6, 14) else expected_demand(restaurant, day)
        )
    ]
    source = write_extracts(tmp_path, {ORDERS: make_orders(*orders)})
    rows = jobs.demand_forecast(spark, source).collect()
    assert len(rows) == 28
    for restaurant, day, actual, forecast in rows:
        assert actual == expected_demand(restaurant, day) == pytest.approx(forecast)


def test_segmentation_recovers_five_buyer_profiles(spark, tmp_path):
    profiles = [(1, 1, -5), (6, 1, 3), (1, 12, 2), (6, 12, 9), (3, 2, 900)]
    orders = [
        {"user": 100 * segment + i, "at": date(2024, month, 1), "total": total + i % 2}
        for segment, (month, count, total) in enumerate(profiles)
        for i in range(10)
        for _ in range(count)
    ]
    source = write_extracts(tmp_path, {ORDERS: make_orders(*orders)})
    rows = jobs.buyer_segments(spark, source).collect()
    assert len(rows) == 50 and all(row.segment == row.user_id // 100 for row in rows)


def test_repeat_order_model_separates_regular_and_one_time_buyers(spark, tmp_path):
    weeks = date_range("2024-02-01", 22, step=7)
    orders = [{"user": user, "at": day} for user in range(10) for day in weeks[user:]]
    orders += [{"user": 10 + i, "at": day} for i, day in enumerate(weeks[:12])]
    source = write_extracts(tmp_path, {ORDERS: make_orders(*orders)})
    rows = jobs.repeat_order_model(spark, source).collect()
    assert len(rows) == 22
    for user, ordered_again, probability in rows:
        assert ordered_again == int(user < 10) == pytest.approx(probability, abs=0.2)


def test_failure_model_recovers_rates_and_scores_unseen_restaurant_in_between(
    spark, tmp_path
):
    orders = [
        {
            "user": user,
            "restaurant": 1,
            "status": "cancelled" if user % 2 else "completed",
        }
        for user in range(200)
    ]
    orders += [
        {
            "user": user,
            "restaurant": 2,
            "status": "completed" if user % 20 else "refunded",
        }
        for user in range(200, 400)
    ]
    orders += [
        {"user": 999, "restaurant": key, "at": "2024-06-01"} for key in (1, 2, 3)
    ]
    source = write_extracts(tmp_path, {ORDERS: make_orders(*orders)})
    rows = sorted(jobs.order_failure_model(spark, source).collect())
    p_unreliable, p_reliable, p_unseen = (row.probability for row in rows)
    assert (p_unreliable, p_reliable) == pytest.approx((0.5, 0.05), abs=0.05)
    assert p_reliable < p_unseen < p_unreliable


def test_uplift_is_predicted_only_for_responsive_channel(spark, tmp_path):
    users, start = range(80), "2024-01-01"
    orders = [{"user": user} for user in users for _ in range(5)]
    multi_item = [
        5 * user + n for user in users for n in range(4 if user % 4 == 3 else 1)
    ]
    arms = ("control", "treatment")
    tables = {
        USERS: [
            (user, start, None, "promo_code" if user % 4 >= 2 else None)
            for user in users
        ],
        ORDERS: make_orders(*orders),
        ITEMS: [
            (i, order_id, None, 1, 1)
            for i, order_id in enumerate([*range(-4, 400), *multi_item])
        ],
        ASSIGNMENTS: [
            (user, user, "exp_main", arms[user % 2], start) for user in users
        ],
        EXPOSURES: [(user, user, "exp_main", start) for user in users],
    }
    rows = jobs.carousel_uplift_model(spark, write_extracts(tmp_path, tables)).collect()
    expected = {user: 0.6 if user % 4 >= 2 else 0 for user in users}
    assert {row.user_id: row.uplift for row in rows} == pytest.approx(
        expected, abs=0.05
    )
