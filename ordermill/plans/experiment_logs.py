"""Deduplicate the assignment and exposure logs to one record per user and experiment.

Names are matched exactly, so a misspelling is treated as a separate experiment or variant.
Pass None as `experiment` to include all experiments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermill.functions.columns import flag, all_not_null
from ordermill.operators.joins import union_by_name

MAIN_EXPERIMENT = "exp_main"

PARTICIPANT_KEYS = ["experiment_name", "user_id"]


def filter_experiment_records(
    records: DataFrame, experiment: str | None = None
) -> DataFrame:
    """Return the assignments or exposures for `experiment` that have non-null participant keys."""
    valid_records = records.where(all_not_null(*PARTICIPANT_KEYS))
    return (
        valid_records
        if experiment is None
        else valid_records.where(F.col("experiment_name") == experiment)
    )


def first_assignments(
    assignments: DataFrame, experiment: str | None = None
) -> DataFrame:
    """Return the `variant` and `assigned_at` of each user's earliest assignment.

    Null timestamps sort last, and ties are broken by the lowest `assignment_id`.
    """
    participants = _group_by_participant(
        filter_experiment_records(assignments, experiment), experiment
    )
    participants = participants.agg(F.min(_assignment_sort_key()).alias("first"))
    return participants.select(*PARTICIPANT_KEYS, "first.variant", "first.assigned_at")


def first_exposures(exposures: DataFrame, experiment: str | None = None) -> DataFrame:
    """Return each user's earliest `exposed_at`, whether or not they have an assignment."""
    participants = _group_by_participant(
        filter_experiment_records(exposures, experiment), experiment
    )
    return participants.agg(F.min("exposed_at").alias("exposed_at"))


def first_assignments_and_exposures(
    assignments: DataFrame, exposures: DataFrame, experiment: str | None = None
) -> DataFrame:
    """Combine `first_assignments` and `first_exposures` for users with either, in one shuffle."""
    assigned = filter_experiment_records(assignments, experiment).select(
        *PARTICIPANT_KEYS, _assignment_sort_key().alias("first")
    )
    participants = _group_by_participant(
        union_by_name([assigned, filter_experiment_records(exposures, experiment)]),
        experiment,
    )
    earliest = participants.agg(
        F.min("first").alias("first"), F.min("exposed_at").alias("exposed_at")
    )
    return earliest.select(
        *PARTICIPANT_KEYS, "first.variant", "first.assigned_at", "exposed_at"
    )


def is_exposed() -> Column:
    """Return 1 for an order placed at or after its user's first exposure to any variant, else 0."""
    return flag(F.col("exposed_at") <= F.col("order_timestamp"))


def _group_by_participant(records: DataFrame, experiment: str | None) -> GroupedData:
    """Group records by experiment and user.

    A single experiment is shuffled by `user_id` alone, so later joins can reuse the partitioning.
    """
    experiment_name = (
        F.col("experiment_name") if experiment is None else F.lit(experiment)
    )
    return records.groupBy(experiment_name.alias("experiment_name"), "user_id")


def _assignment_sort_key() -> Column:
    return F.struct(F.isnull("assigned_at"), "assigned_at", "assignment_id", "variant")
