from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import datetime
from math import comb

import numpy as np
import pytest

from ordermill.experiments import jobs
from ordermill.sources.schemas import ASSIGNMENTS, EXPOSURES, ITEMS, ORDERS, USERS
from tests.comparison import assert_same_rows, sql_rows
from tests.made_up import (
    append_extract_file,
    order,
    tables_with_baskets,
    write_extracts,
)


def expected_bucket(salt: str, user_id: int) -> int:
    return int(hashlib.md5(f"{salt}:{user_id}".encode()).hexdigest()[:8], 16) % 10_000


def make_experiment_tables(variants: list[str]) -> dict:
    """Build tables that assign user `i` to `variants[i]` and expose them before any order."""
    start = "2024-01-01"
    return {
        ASSIGNMENTS: [
            (user, user, "exp_main", name, start) for user, name in enumerate(variants)
        ],
        EXPOSURES: [(user, user, "exp_main", start) for user in range(len(variants))],
    }


@pytest.fixture(scope="module")
def user_ids(medium) -> list[int]:
    return [user_id for (user_id,) in sql_rows(medium, "SELECT user_id FROM app_users")]


def test_variants_are_assigned_by_user_hash(spark, medium, user_ids):
    def expected_variant(user: int) -> str:
        return "treatment" if expected_bucket("exp_next", user) < 5_000 else "control"

    assert_same_rows(
        jobs.assign_variants(spark, medium).collect(),
        [
            (user, "exp_next", expected_variant(user), datetime(2024, 7, 1))
            for user in user_ids
        ],
    )


def test_rerun_assigns_only_new_users(spark, warehouse, tmp_path):
    source = write_extracts(
        tmp_path / "extracts", {USERS: [(-1, "2024-01-01", None, None)]}
    )

    def assign(experiment: str, **weights) -> list[tuple]:
        df = jobs.assign_variants(
            spark, source, warehouse.root, experiment, weights=weights
        )
        return sorted((row.user_id, row.variant) for row in df.collect())

    assert assign("first", never=0, bold=0.1) == [(-1, "bold")]
    append_extract_file(source, USERS, [(2, "2024-01-02", None, None)])
    assert assign("first", gentle=1) == [(-1, "bold"), (2, "gentle")]
    assert assign("second", gentle=1) == [(-1, "gentle"), (2, "gentle")]
    with pytest.raises(ValueError, match="weights"):
        assign("third", gentle=2, bold=-1)


@pytest.mark.parametrize(
    ("fraction", "buckets"), [(0, 0), (0.07, 700), (0.6, 6_000), (1, 10_000)]
)
def test_sample_cohort_selects_lowest_buckets(
    spark, medium, user_ids, fraction, buckets
):
    user_buckets = [(user, expected_bucket("exposure", user)) for user in user_ids]
    cohort = jobs.sample_cohort(spark, medium, fraction).collect()
    assert_same_rows(cohort, [row for row in user_buckets if row[1] < buckets])


def test_readout_matches_hand_computed_values(spark, tmp_path):
    tables = make_experiment_tables(
        ["control", "treatment", "control", "treatment", "control", None]
    )
    tables[ASSIGNMENTS].append((9, 1, "exp_main", "control", "2024-01-02"))
    tables[EXPOSURES] = [
        (1, 1, "exp_main", "2024-02-01 12:00"),
        (2, 2, "exp_main", "2024-01-20"),
        (3, 2, "exp_main", "2024-01-25"),
        (4, 3, "exp_other", "2024-01-20"),
    ]
    tables[ORDERS] = [
        order(1, user=1, at="2024-02-01 11:59:59", total=4),
        order(2, user=1, at="2024-02-01 12:00", total=18.25),
        order(3, user=2, total=12),
        order(4, user=3, total=12),
        order(5, user=4, status="cancelled"),
        order(6, user=5),
        order(7, user=0),
    ]
    tables[ITEMS] = [
        (item_id, order_id, 1, 1, 4)
        for item_id, order_id in enumerate([1, 2, 2, 3, 4, 4, 5, 6])
    ]
    source = write_extracts(tmp_path, tables)
    assert_same_rows(
        jobs.assignment_split(spark, source).collect(),
        [("control", 2, 0.5), ("treatment", 2, 0.5)],
    )
    assert_same_rows(
        jobs.exposure_rate(spark, source).collect(),
        [("control", 2, 1, 50.0), ("treatment", 2, 1, 50.0)],
    )
    assert jobs.treatment_effect(spark, source).collect() == [
        ("control", 1, 1, 1.0, 0.0, 12.0),
        ("treatment", 0, 2, 1.0, 50.0, 8.0),
        ("treatment", 1, 1, 1.0, 100.0, 18.25),
    ]


def test_lift_is_relative_to_control_and_null_when_control_is_zero(spark, tmp_path):
    tables = {
        **make_experiment_tables(["control", "treatment"]),
        **tables_with_baskets([[1], [1, 1]]),
    }
    tables[ORDERS] = [order(0, user=0, total="64.17"), order(1, user=1, total="115.33")]
    assert_same_rows(
        jobs.experiment_lift(spark, write_extracts(tmp_path, tables)).collect(),
        [
            ("treatment", "avg_orders_per_user", 1.0, 1.0, 0.0, 0.0),
            ("treatment", "multi_item_order_pct", 0.0, 100.0, 100.0, None),
            ("treatment", "avg_revenue_per_user", 64.17, 115.33, 51.16, 79.73),
        ],
    )


def test_launch_recommendation_covers_all_outcomes(spark, tmp_path):
    arms = {
        "control": (50, 50),
        "better": (20, 80),
        "worse": (80, 20),
        "alike": (49, 51),
    }
    arms["rare"] = (0, 20)
    users = [
        (name, basket)
        for name, counts in arms.items()
        for basket, count in zip(([1], [1, 2]), counts)
        for _ in range(count)
    ]
    variants, baskets = zip(*users)
    source = write_extracts(
        tmp_path, {**make_experiment_tables(variants), **tables_with_baskets(baskets)}
    )
    result_df = jobs.launch_recommendation(spark, source).select(
        "exp_variant", "recommendation"
    )
    assert dict(result_df.collect()) == {
        "better": "ship",
        "worse": "stop",
        "alike": "keep_testing",
        "rare": "investigate",
    }


def test_high_cancellation_variants_are_reported_and_not_shipped(spark, tmp_path):
    variants = (
        ["control"] * 100
        + ["most_fail"] * 100
        + ["all_fail"] * 100
        + ["few_users"] * 20
    )
    tables = tables_with_baskets([[1]] * 100 + [[1, 2]] * 220)
    tables[ORDERS][110:] = [
        order(key, user=key, status="cancelled") for key in range(110, 320)
    ]
    source = write_extracts(tmp_path, {**make_experiment_tables(variants), **tables})
    result_df = jobs.launch_recommendation(spark, source).select(
        "exp_variant", "recommendation"
    )
    assert dict(result_df.collect()) == {
        "most_fail": "stop",
        "all_fail": "stop",
        "few_users": "investigate",
    }


def test_ztest_can_use_order_counts_as_sample_sizes(spark, small):
    orders = dict(
        sql_rows(small, "SELECT exp_variant, count(*) FROM ${exposed_sales} GROUP BY 1")
    )
    result_df = jobs.multi_item_ztest(spark, small, size="orders")
    row = result_df.where("exp_variant = 'treatment'").first()
    assert (row.control_orders, row.variant_orders) == (
        orders["control"],
        orders["treatment"],
    )


def test_bootstrap_interval_matches_numpy_reference(spark, medium):
    query = "SELECT exp_variant, total_spend FROM ${experiment_user_metrics}"
    buyers = sql_rows(medium, f"{query} WHERE is_exp_exposed = 1 ORDER BY ALL")
    control, treatment = (
        np.array([spend for variant, spend in buyers if variant == arm])
        for arm in ("control", "treatment")
    )
    rng = np.random.default_rng(0)
    means = [
        rng.choice(arm, (20_000, len(arm))).mean(axis=1) for arm in (treatment, control)
    ]
    low, high = np.percentile(100 * (means[0] / means[1] - 1), [2.5, 97.5])

    (row,) = jobs.bootstrap_lift_interval(spark, medium).collect()
    assert (row.control_users, row.treatment_users) == (len(control), len(treatment))
    assert row.lift_pct == pytest.approx(100 * (treatment.mean() / control.mean() - 1))
    assert (row.ci_low, row.ci_high) == pytest.approx(
        (low, high), abs=0.05 * (high - low)
    )


def test_lift_is_null_without_control_arm(spark, tmp_path):
    tables = {**make_experiment_tables(["treatment"]), **tables_with_baskets([[1]])}
    result_df = jobs.bootstrap_lift_interval(spark, write_extracts(tmp_path, tables))
    assert result_df.collect() == [(0, 1, None, None, None)]


def test_permutation_p_values_match_numpy_reference(spark, medium):
    arms = defaultdict(list)
    query = "SELECT experiment_name, variant, spend::DOUBLE FROM ${user_outcomes} ORDER BY ALL"
    for experiment, variant, spend in sql_rows(medium, query):
        arms[experiment, variant].append(spend)
    rows = jobs.permutation_spend_test(spark, medium).collect()
    eligible_arms = {arm for arm, spends in arms.items() if len(spends) >= 20}
    assert {row[:2] for row in rows} == {
        arm for arm in eligible_arms if arm[1] != "control"
    }
    for experiment, variant, mean_diff, p_value in rows:
        spends, control = arms[experiment, variant], arms[experiment, "control"]
        permutations = np.random.default_rng(0).permuted(
            np.tile(spends + control, (4_000, 1)), axis=1
        )
        differences = permutations[:, : len(spends)].mean(axis=1) - permutations[
            :, len(spends) :
        ].mean(axis=1)
        assert mean_diff == pytest.approx(np.mean(spends) - np.mean(control))
        assert p_value == pytest.approx(
            np.mean(abs(differences) >= abs(mean_diff)), abs=0.045
        )


@pytest.fixture(scope="module")
def two_amounts(tmp_path_factory) -> str:
    """Extracts with 60 buyers per arm: 30 in control and 38 in treatment spend 0.10, the rest 0."""
    variants = ["control"] * 60 + ["treatment"] * 60 + [None, ""]
    spenders = {*range(30), *range(60, 98), 120, 121}
    tables = {**make_experiment_tables(variants), **tables_with_baskets([[None]] * 123)}
    tables[ORDERS] = [
        order(user, user=user, total="0.10" if user in spenders else None)
        for user in range(122)
    ]
    tables[ORDERS].append(order(122, user=0, at=None, total=1_000))
    return write_extracts(tmp_path_factory.mktemp("two_amounts"), tables)


def test_permutation_p_value_matches_exact_distribution(spark, two_amounts):
    extreme_count = sum(
        comb(68, k) * comb(52, 60 - k) for k in range(61) if abs(k - 34) >= 4
    )
    (row,) = jobs.permutation_spend_test(spark, two_amounts).collect()
    assert row.p_value == pytest.approx(extreme_count / comb(120, 60), abs=0.03)


def test_bootstrap_interval_matches_exact_distribution(spark, two_amounts):
    def binomial_pmf(k: int, p: float) -> float:
        return comb(60, k) * p**k * (1 - p) ** (60 - k)

    outcomes = [
        (control, treatment) for control in range(1, 61) for treatment in range(61)
    ]
    low, high = np.percentile(
        [100 * (treatment / control - 1) for control, treatment in outcomes],
        [2.5, 97.5],
        weights=[
            binomial_pmf(control, 0.5) * binomial_pmf(treatment, 38 / 60)
            for control, treatment in outcomes
        ],
        method="inverted_cdf",
    )
    (row,) = jobs.bootstrap_lift_interval(spark, two_amounts).collect()
    assert (row.ci_low, row.ci_high) == pytest.approx(
        (low, high), abs=0.05 * (high - low)
    )


def test_tied_permutations_count_as_extreme(spark, tmp_path):
    variants = ["control", "treatment"] * 20 + ["too_few"] * 19
    tables = {
        **make_experiment_tables(variants),
        ORDERS: [order(1, user=1, total="0.10")],
    }
    result_df = jobs.permutation_spend_test(spark, write_extracts(tmp_path, tables))
    assert_same_rows(result_df.collect(), [("exp_main", "treatment", 0.005, 1.0)])
