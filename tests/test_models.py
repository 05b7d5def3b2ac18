"""Evaluate models on holdout orders and check for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from ordermill.models import jobs
from ordermill.sources.schemas import ASSIGNMENTS, EXPOSURES, ITEMS, ORDERS, USERS
from tests.comparison import assert_same_rows, sql_rows
from tests.made_up import edge_case_tables, order, tables_with_baskets, write_extracts
from tests.side_by_side import run_cases_concurrently

JUNE = datetime(2024, 6, 1)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, medium
):
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    query = "FROM (SELECT user_id, product_id, order_timestamp FROM ${sold_lines})"
    for user, product, placed_at in sql_rows(
        medium, f"{query} WHERE COLUMNS(*) IS NOT NULL"
    ):
        (purchased if placed_at < JUNE else holdout)[user].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs = to_pandas(jobs.carousel_recommendations(spark, medium)).sort_values("slot")
    assert set(recs.user_id) == set(purchased) and set(recs.product_id) <= set(
        buyer_counts
    )
    hits = baseline_hits = 0
    for user, user_recs in recs.groupby("user_id"):
        assert (
            list(user_recs.slot) == [1, 2, 3, 4, 5]
            and user_recs.score.is_monotonic_decreasing
        )
        assert len(set(user_recs.product_id) - purchased[user]) == 5
        baseline_recs = (
            product for product in best_sellers if product not in purchased[user]
        )
        hits += not holdout[user].isdisjoint(user_recs.product_id)
        baseline_hits += not holdout[user].isdisjoint(islice(baseline_recs, 5))
    assert hits > 1.1 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, awkward):
    query = """
        WITH history AS (
            SELECT user_id, product_id, restaurant_id,
                   sum(pow(0.5, epoch(TIMESTAMP '2024-06-01' - order_timestamp) / 86400 / 120))
                       AS weight
            FROM ${sold_lines}
            WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_timestamp < '2024-06-01'
            GROUP BY ALL
        ), homes AS (
            SELECT product_id, restaurant_id, sum(count(*)) OVER (PARTITION BY product_id) AS buyers
            FROM history
            GROUP BY product_id, restaurant_id
            QUALIFY row_number() OVER (
                PARTITION BY product_id ORDER BY count(*) DESC, restaurant_id DESC
            ) = 1
        ), shares AS (
            SELECT *, buyers / sum(buyers) OVER (PARTITION BY restaurant_id) AS at_home,
                   buyers / sum(buyers) OVER () AS overall
            FROM homes
        ), visits AS (
            SELECT user_id, restaurant_id, sum(weight) AS weight FROM history GROUP BY ALL
        )
        SELECT (user_id, product_id), greatest(weight * at_home, 0.1 * overall) AS score
        FROM (SELECT DISTINCT user_id FROM history) CROSS JOIN shares
        LEFT JOIN visits USING (user_id, restaurant_id)
        ANTI JOIN history USING (user_id, product_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) <= 5
    """
    recs = jobs.carousel_recommendations(spark, awkward).collect()
    scores = {(rec.user_id, rec.product_id): rec.score for rec in recs}
    assert scores == pytest.approx(dict(sql_rows(awkward, query)), rel=1e-5)


def test_recommends_remaining_products_when_user_has_bought_almost_all(spark, tmp_path):
    source = write_extracts(
        tmp_path, tables_with_baskets([range(2_500), [0, 9_001, 9_002]])
    )
    recs = jobs.carousel_recommendations(spark, source).select("user_id", "product_id")
    assert_same_rows(
        recs.collect(), [(0, 9_001), (0, 9_002), *((1, p) for p in range(1, 6))]
    )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_odds_ratios_match_newtons_method(spark, request, tables):
    source = request.getfixturevalue(tables)
    query = """
        SELECT multi_item, 1, exp_variant = 'treatment', platform IS NOT DISTINCT FROM 'ios',
               platform IS NOT DISTINCT FROM 'web',
               dayname(order_timestamp) IN ('Friday', 'Saturday'),
               (SELECT ln(1 + count(*)) FROM food_orders o
                WHERE o.user_id = s.user_id AND o.order_timestamp < s.order_timestamp)
        FROM ${exposed_sales} s
        WHERE exp_variant IN ('control', 'treatment')
    """
    orders = np.array(sql_rows(source, query), dtype=float)
    labels, features, weights = orders[:, 0], orders[:, 1:], np.zeros(6)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))
    names = ["intercept", "treatment", "ios", "web", "weekend", "history"]
    assert_same_rows(
        jobs.multi_item_odds_model(spark, source).collect(),
        [(name, ratio, len(orders)) for name, ratio in zip(names, np.exp(weights))],
    )


def test_predicted_uplift_is_calibrated_and_separates_high_and_low_responders(
    spark, large
):
    query = """
        SELECT user_id, exp_variant, multi_item FROM ${exposed_sales}
        WHERE exp_variant IN ('control', 'treatment') AND order_timestamp >= '2024-06-01'
    """
    users = to_pandas(jobs.carousel_uplift_model(spark, large))
    assert [(len(users),)] == sql_rows(large, "SELECT count(*) FROM app_users")
    assert users.p_control.between(0, 1).all() and users.p_treatment.between(0, 1).all()
    holdout = pd.DataFrame(sql_rows(large, query), columns=["user_id", "arm", "label"])
    holdout = holdout.merge(users)

    def observed_uplift(orders: pd.DataFrame) -> float:
        rates = orders.groupby("arm").label.mean()
        return rates["treatment"] - rates["control"]

    is_high = holdout.uplift > holdout.uplift.median()
    assert holdout.uplift.mean() == pytest.approx(observed_uplift(holdout), abs=0.06)
    assert observed_uplift(holdout[is_high]) > observed_uplift(holdout[~is_high]) + 0.08


def test_repeat_order_model_beats_recency_baseline(spark, medium):
    query = """
        SELECT user_id, max(order_timestamp) FILTER (order_date < '2024-06-01') AS last_purchase,
               bool_or(order_date BETWEEN '2024-06-01' AND '2024-06-30')::INT
        FROM ${purchases} GROUP BY user_id HAVING last_purchase IS NOT NULL
    """
    actuals = pd.DataFrame(
        sql_rows(medium, query), columns=["user_id", "last_purchase", "label"]
    )
    users = to_pandas(jobs.repeat_order_model(spark, medium)).merge(
        actuals, how="outer"
    )
    assert (users.ordered_again == users.label).all()
    recency_auc = area_under_curve(users.label, users.last_purchase)
    assert area_under_curve(users.label, users.probability) > recency_auc
    assert users.probability.mean() == pytest.approx(users.label.mean(), abs=0.06)


def test_failure_model_beats_base_rate_and_saved_model_reproduces_scores(
    spark, warehouse, medium
):
    query = """
        SELECT avg((status <> 'completed')::INT) FILTER (order_timestamp < '2024-06-01'),
               count(*) FILTER (order_timestamp >= '2024-06-01')
        FROM food_orders WHERE status IN ('completed', 'cancelled', 'refunded')
    """
    ((base_rate, holdout_count),) = sql_rows(medium, query)
    orders = to_pandas(jobs.order_failure_model(spark, medium, warehouse.root))
    assert len(orders) == holdout_count
    assert area_under_curve(orders.failed, orders.probability) > 0.65
    assert log_loss(orders.failed, orders.probability) < log_loss(
        orders.failed, base_rate
    )
    rescored = jobs.order_failure_model(spark, medium, warehouse.root, retrain=False)
    assert_same_rows(rescored.collect(), orders.itertuples(index=False))


def test_buyer_segments_have_low_within_cluster_variance(spark, medium):
    buyers = to_pandas(jobs.buyer_segments(spark, medium))
    features = ["recency_days", "order_count", "spend"]
    expected = sql_rows(
        medium, f"SELECT user_id, {', '.join(features)} FROM ${{user_rfm_scores}}"
    )
    assert_same_rows(buyers[["user_id", *features]].itertuples(index=False), expected)
    log_features = np.log1p(buyers[features].clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(buyers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers.segment).mean() > 0.98
    assert (
        distances[buyers.index, buyers.segment].sum() < 0.25 * (scaled**2).sum().sum()
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium):
    query = """
        SELECT (restaurant_id, order_timestamp::DATE), count(*) FROM food_orders
        WHERE status = 'completed' AND restaurant_id IS NOT NULL AND order_timestamp IS NOT NULL
        GROUP BY ALL
    """
    counts = Counter(dict(sql_rows(medium, query)))
    start = datetime(2024, 6, 17).date()
    rows = jobs.demand_forecast(spark, medium).collect()
    assert len(rows) == 14 * len(
        {restaurant for restaurant, day in counts if day < start}
    )
    error = naive_error = 0
    for restaurant, day, actual, forecast in rows:
        assert actual == counts[restaurant, day] and forecast >= 0
        error += (forecast - actual) ** 2
        naive_error += (
            counts[restaurant, start + timedelta(day.weekday() - 7)] - actual
        ) ** 2
    assert error < 0.75 * naive_error


@pytest.fixture(scope="module")
def other_future(tmp_path_factory) -> str:
    """Write the edge-case tables with changed statuses and line items for the last day's orders."""
    tables = edge_case_tables(seed=1)
    flipped_status = {
        "completed": "refunded",
        "refunded": "completed",
        "cancelled": "completed",
    }
    holdout_ids = {
        row[0] for row in tables[ORDERS] if row[3] and str(row[3]) >= "2024-06-17"
    }
    tables[ORDERS] = [
        (
            (*row[:4], flipped_status.get(row[4]), *row[5:])
            if row[0] in holdout_ids
            else row
        )
        for row in tables[ORDERS]
    ]
    tables[ITEMS] += [(-order_id, order_id, 3, 1, 1) for order_id in holdout_ids]
    return write_extracts(tmp_path_factory.mktemp("other_future"), tables)


@pytest.fixture(scope="module")
def predictions_of_both_futures(spark, request, awkward, other_future):
    def predict(name: str):
        results = (
            getattr(jobs, name)(spark, source) for source in (awkward, other_future)
        )
        return [
            df.drop("ordered_again", "failed", "actual_orders").collect()
            for df in results
        ]

    return run_cases_concurrently(request, predict)


@pytest.mark.parametrize(
    "name",
    [
        "carousel_recommendations",
        "carousel_uplift_model",
        "repeat_order_model",
        "order_failure_model",
        "demand_forecast",
    ],
)
def test_holdout_orders_do_not_leak_into_predictions(predictions_of_both_futures, name):
    original, perturbed = predictions_of_both_futures[name].result()
    assert original and all(None not in row for row in original)
    assert_same_rows(original, perturbed)


@pytest.fixture(scope="module")
def results_on_three_orders(spark, request, tmp_path_factory):
    tables = {
        USERS: [(1, "2024-01-01", None, None)],
        ORDERS: [
            order(1),
            order(2, user=2, total=-5),
            order(3, at="2024-06-02", total=None),
        ],
        ITEMS: [(1, 1, None, None, None)],
        ASSIGNMENTS: [(1, 1, "exp_main", "treatment", None)],
        EXPOSURES: [(1, 1, "exp_main", "2024-01-01")],
    }
    source = write_extracts(tmp_path_factory.mktemp("three_orders"), tables)
    return run_cases_concurrently(
        request, lambda name: to_pandas(getattr(jobs, name)(spark, source))
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("multi_item_odds_model", 6),
        ("carousel_uplift_model", 1),
        ("repeat_order_model", 2),
        ("order_failure_model", 1),
        ("buyer_segments", 2),
        ("demand_forecast", 14),
    ],
)
def test_models_handle_minimal_training_data(results_on_three_orders, name, rows):
    result = results_on_three_orders[name].result()
    assert len(result) == rows and result.notna().all(axis=None)
    probabilities = result.filter(["probability", "p_control", "p_treatment"])
    assert ((probabilities > 0) & (probabilities < 1)).all(axis=None)
