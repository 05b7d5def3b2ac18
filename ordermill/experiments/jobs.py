"""Jobs that set up, validate and analyse experiments from a directory of extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.experiments import (
    allocation,
    attribution,
    breakdowns,
    decision,
    enrolment,
    health,
    readout,
    resampled,
    significance,
)
from ordermill.functions.times import TimestampLike
from ordermill.job import job
from ordermill.metrics.sales import (
    filter_purchases,
    summarise_orders,
    with_category,
    with_channel,
)
from ordermill.plans.experiment_logs import (
    MAIN_EXPERIMENT,
    is_exposed,
    filter_experiment_records,
)
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import (
    ASSIGNMENTS,
    EXPOSURES,
    ITEMS,
    ORDERS,
    RESTAURANTS,
    USERS,
)
from ordermill.sources.warehouse import MARTS, Warehouse


@job
def assign_variants(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    experiment: str = "exp_next",
    assigned_at: TimestampLike = "2024-07-01",
    weights: Mapping[str, float] = allocation.EVEN_SPLIT,
) -> DataFrame:
    """Store a deterministic variant assignment for each user not yet assigned to the experiment."""
    users = Extracts(spark, source)[USERS]
    assignments = allocation.assign_variants(users, experiment, assigned_at, weights)
    return allocation.store_assignments(
        Warehouse(spark, warehouse), assignments, experiment
    )


@job
def sample_cohort(
    spark: SparkSession, source: str, fraction: float = 0.6, salt: str = "exposure"
) -> DataFrame:
    """Sample users deterministically for a rollout or holdout, regardless of variant."""
    users = Extracts(spark, source)[USERS].select("user_id")
    return allocation.sample_cohort(users, "user_id", fraction, salt)


@job
def experiment_sample_size(
    spark: SparkSession,
    source: str,
    start: TimestampLike = "2024-06-01",
    end: TimestampLike = "2024-07-01",
    lifts_pct: Sequence[int] = (2, 5, 10),
) -> DataFrame:
    """Estimate, by channel, the sample size per arm needed to detect a lift in a period's spend."""
    tables = Extracts(spark, source)
    return allocation.estimate_sample_sizes(
        tables[USERS], tables[ORDERS], start, end, lifts_pct
    )


@job
def assignment_split(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Report how users with orders are split across variants."""
    tables = Extracts(spark, source)
    users = enrolment.get_enrolments(tables[ASSIGNMENTS], experiment)
    return readout.compute_assignment_split(_build_latest_order_times(tables, users))


@job
def exposure_rate(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Report the share of each variant's ordering users who ordered after an exposure."""
    tables = Extracts(spark, source)
    orders = _build_latest_order_times(tables, _participants(tables, experiment))
    return readout.compute_exposure_rate(
        orders.withColumn("is_exp_exposed", is_exposed())
    )


@job
def experiment_order_summary(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """List enrolled users' completed orders with variant, exposure, line count, units and spend."""
    return readout.summarise_completed_orders(
        build_experiment_orders(Extracts(spark, source), experiment)
    )


@job
def experiment_user_metrics(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Sum orders, multi-item orders, units and spend per enrolled user, for ad hoc analysis."""
    return _build_user_metrics(Extracts(spark, source), experiment)


@job
def treatment_effect(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Report orders per user, multi-item share and revenue per user, by variant and exposure."""
    return readout.treatment_effect(
        _build_user_metrics(Extracts(spark, source), experiment)
    )


@job
def experiment_lift(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Report each variant's lift over control on the readout metrics, among exposed users."""
    return readout.compute_lift(
        _build_user_metrics(Extracts(spark, source), experiment)
    )


@job
def experiment_scorecard(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store the funnel from assignment to revenue for every experiment and variant."""
    tables = Extracts(spark, source)
    order_summary = summarise_orders(tables[ORDERS], tables[ITEMS])
    scorecard = readout.build_scorecard(order_summary, _participants(tables))
    return Warehouse(spark, warehouse).replace(MARTS, "experiment_scorecard", scorecard)


@job
def launch_recommendation(
    spark: SparkSession,
    source: str,
    experiment: str = MAIN_EXPERIMENT,
    level: float = 0.05,
) -> DataFrame:
    """Recommend whether to ship, stop, keep testing or investigate each variant."""
    tables = Extracts(spark, source)
    return decision.recommend_launch(
        _build_user_metrics(tables, experiment),
        enrolment.get_enrolments(tables[ASSIGNMENTS], experiment),
        enrolment.get_enrolled_orders(
            tables[ORDERS], _participants(tables, experiment)
        ),
        _build_user_outcomes(tables, experiment),
        level,
    )


@job
def sample_ratio_check(spark: SparkSession, source: str) -> DataFrame:
    """Flag variants with a sample ratio mismatch against control, across all experiments."""
    assignments = Extracts(spark, source)[ASSIGNMENTS]
    return health.check_sample_ratio(enrolment.get_enrolments(assignments))


@job
def experiment_log_audit(spark: SparkSession, source: str) -> DataFrame:
    """List users with duplicate, incomplete or out-of-order records in the experiment logs."""
    tables = Extracts(spark, source)
    return health.audit_logs(tables[ASSIGNMENTS], tables[EXPOSURES])


@job
def covariate_balance(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Compare pre-assignment ordering behaviour between treatment and control."""
    return health.covariate_balance(
        _build_user_outcomes(Extracts(spark, source), experiment)
    )


@job
def experiment_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Show whether experiments that share users assign them independently."""
    return health.compute_experiment_overlap(
        enrolment.get_enrolments(Extracts(spark, source)[ASSIGNMENTS])
    )


@job
def experiment_guardrails(spark: SparkSession, source: str) -> DataFrame:
    """Compare cancellations and refunds of exposed orders with control's, in every experiment."""
    tables = Extracts(spark, source)
    return health.compute_guardrail_metrics(
        enrolment.get_enrolled_orders(tables[ORDERS], _participants(tables))
    )


@job
def multi_item_ztest(
    spark: SparkSession,
    source: str,
    experiment: str = MAIN_EXPERIMENT,
    size: str = "users",
) -> DataFrame:
    """Test each variant's multi-item rate against control, with users or orders as sample size."""
    return significance.multi_item_ztest(
        _build_user_metrics(Extracts(spark, source), experiment), size
    )


@job
def multi_item_clustered_test(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Test the multi-item rate, accounting for correlation among each user's orders."""
    return significance.clustered_rate_test(
        _build_user_metrics(Extracts(spark, source), experiment)
    )


@job
def intent_to_treat_test(spark: SparkSession, source: str) -> DataFrame:
    """Test spend per assigned user in every experiment, unexposed users and non-buyers included."""
    return significance.intent_to_treat(_build_user_outcomes(Extracts(spark, source)))


@job
def variance_reduced_effect(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Compare spend between arms after CUPED adjustment for each user's pre-assignment spend."""
    return significance.compute_cuped_spend(
        _build_user_outcomes(Extracts(spark, source), experiment)
    )


@job
def spend_rank_test(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Compare treatment and control spend with an outlier-robust Mann-Whitney U test."""
    return significance.spend_rank_test(
        _build_user_outcomes(Extracts(spark, source), experiment)
    )


@job
def bootstrap_lift_interval(
    spark: SparkSession,
    source: str,
    experiment: str = MAIN_EXPERIMENT,
    resamples: int = resampled.BOOTSTRAP_RESAMPLES,
) -> DataFrame:
    """Estimate the lift in revenue per exposed buyer with a 95% bootstrap confidence interval."""
    return resampled.bootstrap_lift(
        _build_user_metrics(Extracts(spark, source), experiment), resamples
    )


@job
def permutation_spend_test(
    spark: SparkSession, source: str, permutations: int = resampled.NUM_PERMUTATIONS
) -> DataFrame:
    """Run a permutation test on spend per assigned user in every experiment."""
    return resampled.permutation_test(
        _build_user_outcomes(Extracts(spark, source)), permutations
    )


@job
def effect_by_segment(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Report the effect for each platform, acquisition channel and restaurant category."""
    tables = Extracts(spark, source)
    orders = with_channel(build_experiment_orders(tables, experiment), tables[USERS])
    return breakdowns.compare_by_segment(with_category(orders, tables[RESTAURANTS]))


@job
def cumulative_effect_by_day(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Report cumulative metrics for exposed orders by day."""
    return breakdowns.compute_cumulative_readout(
        build_experiment_orders(Extracts(spark, source), experiment)
    )


@job
def effect_by_exposure_week(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Report the effect by weeks since first exposure, to detect novelty effects."""
    return breakdowns.compare_by_exposure_week(
        build_experiment_orders(Extracts(spark, source), experiment)
    )


@job
def order_value_quantile_effects(
    spark: SparkSession, source: str, experiment: str = MAIN_EXPERIMENT
) -> DataFrame:
    """Compare exact percentiles of order value between the variants and control."""
    tables = Extracts(spark, source)
    orders = enrolment.get_enrolled_orders(
        tables[ORDERS], _participants(tables, experiment)
    )
    return breakdowns.compare_value_percentiles(orders)


@job
def exposure_attribution(
    spark: SparkSession,
    source: str,
    experiment: str = MAIN_EXPERIMENT,
    minutes: int = 60,
) -> DataFrame:
    """Attribute each purchase to the user's views of the tested page within a lookback window."""
    tables = Extracts(spark, source)
    views = filter_experiment_records(tables[EXPOSURES], experiment)
    return attribution.attribute_to_views(
        filter_purchases(tables[ORDERS]), views, minutes
    )


def build_experiment_orders(tables: Extracts, experiment: str) -> DataFrame:
    """Return enrolled users' orders that have line items, with totals, variant and exposure."""
    order_summary = summarise_orders(tables[ORDERS], tables[ITEMS])
    return enrolment.get_enrolled_orders(
        order_summary, _participants(tables, experiment)
    )


def _build_latest_order_times(tables: Extracts, users: DataFrame) -> DataFrame:
    return enrolment.get_latest_order_times(
        summarise_orders(tables[ORDERS], tables[ITEMS]), users
    )


def _participants(tables: Extracts, experiment: str | None = None) -> DataFrame:
    return enrolment.get_participants(
        tables[ASSIGNMENTS], tables[EXPOSURES], experiment
    )


def _build_user_metrics(tables: Extracts, experiment: str) -> DataFrame:
    return readout.aggregate_user_metrics(build_experiment_orders(tables, experiment))


def _build_user_outcomes(tables: Extracts, experiment: str | None = None) -> DataFrame:
    return enrolment.user_outcomes(tables[ORDERS], tables[ASSIGNMENTS], experiment)
