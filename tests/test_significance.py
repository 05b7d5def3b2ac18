"""Check closed-form significance tests against hand-computed values for a few synthetic users."""

from __future__ import annotations

from decimal import Decimal
from math import hypot, sqrt

import pytest

from ordermill.experiments import significance
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def users(spark):
    """Return users whose exposed multi-item order rate is 1/4 in control and 3/4 in treatment."""
    return spark.createDataFrame(
        [
            ("control", 1, 2, 0, 10),
            ("control", 1, 2, 1, 10),
            ("treatment", 1, 1, 0, 10),
            ("treatment", 1, 3, 3, 10),
            ("treatment", 0, 5, 0, 10),
        ],
        "exp_variant string, is_exp_exposed int, completed_orders long, multi_item_orders long,"
        " total_spend long",
    )


def outcomes(spark, rows):
    return spark.createDataFrame(
        [
            ("exp_main", variant, Decimal(prior), Decimal(spend))
            for variant, prior, spend in rows
        ],
        "experiment_name string, variant string, prior_spend decimal(10,2), spend decimal(10,2)",
    )


@pytest.mark.parametrize(
    ("size", "arm", "z", "p_value"),
    [("users", 2, 1.0, 0.3173), ("orders", 4, sqrt(2), 0.1573)],
)
def test_ztest_uses_user_or_order_count_as_sample_size(users, size, arm, z, p_value):
    assert_same_rows(
        significance.multi_item_ztest(users, size).collect(),
        [("treatment", arm, arm, 0.25, 0.75, z, p_value)],
    )


def test_clustered_standard_error_uses_per_user_residuals(users):
    # Residuals are -1/2 and 1/2 under control, and -3/4 and 3/4 under treatment.
    assert_same_rows(
        significance.clustered_rate_test(users).collect(),
        [
            ("control", 2, 0.25, 0.25, None),
            ("treatment", 2, 0.75, 0.375, 0.5 / hypot(0.25, 0.375)),
        ],
    )


def test_cuped_uses_pooled_slope_across_arms(spark):
    # With a pooled slope of 14/8 and a mean prior spend of 2, adjusted spend is 3.5 and 4 under
    # control, and 5 and 3.5 under treatment.
    rows = [
        ("control", 0, 0),
        ("control", 2, 4),
        ("treatment", 2, 5),
        ("treatment", 4, 7),
    ]
    assert_same_rows(
        significance.compute_cuped_spend(outcomes(spark, rows)).collect(),
        [
            ("control", 2, 1.75, 2.0, 8.0, 3.75, 0.125),
            ("treatment", 2, 1.75, 6.0, 2.0, 4.25, 1.125),
        ],
    )


def test_rank_test_counts_ties_as_half_and_ignores_other_arms(spark):
    # Two tied groups of three users give a tie-corrected variance of 9/12 * (216 - 54) / 30.
    spends = {"treatment": [0, 5, 5], "control": [0, 0, 5], "bold": [1]}
    rows = [
        (variant, 0, spend) for variant, amounts in spends.items() for spend in amounts
    ]
    assert_same_rows(
        significance.spend_rank_test(outcomes(spark, rows)).collect(),
        [(3, 3, 6.0, 1.5 / sqrt(4.05))],
    )
