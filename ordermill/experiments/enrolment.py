"""Who is in which variant, and which of their orders came after seeing the page under test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import (
    ColumnOrName,
    as_column,
    all_not_null,
    zero_if_null,
)
from ordermill.functions.orders import CANCELLED, has_status, is_completed
from ordermill.operators.joins import skew_join
from ordermill.plans.experiment_logs import (
    PARTICIPANT_KEYS,
    first_assignments,
    first_assignments_and_exposures,
    is_exposed,
)

CONTROL = "control"
TREATMENT = "treatment"


def get_enrolments(assignments: DataFrame, experiment: str | None = None) -> DataFrame:
    """The users whose earliest assignment has a variant, in one experiment or in each."""
    return first_assignments(assignments, experiment).where(all_not_null("variant"))


def get_participants(
    assignments: DataFrame, exposures: DataFrame, experiment: str | None = None
) -> DataFrame:
    """Enrolled users with their first exposure, if they had one."""
    return first_assignments_and_exposures(assignments, exposures, experiment).where(
        all_not_null("variant")
    )


def get_enrolled_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """The orders of the participants `users`, once per experiment, with the fact's columns."""
    joined = skew_join(
        orders, users.withColumnRenamed("variant", "exp_variant"), "user_id", "inner"
    )
    return joined.withColumn("is_exp_exposed", is_exposed())


def get_latest_order_times(orders: DataFrame, users: DataFrame) -> DataFrame:
    """The enrolled `users` of one experiment who ordered, with the time of their latest order."""
    latest = orders.groupBy("user_id").agg(
        F.max("order_timestamp").alias("order_timestamp")
    )
    return latest.join(users.withColumnRenamed("variant", "exp_variant"), "user_id")


def filter_enrolled(fact: DataFrame) -> DataFrame:
    """The fact lines of enrolled users."""
    return fact.where(all_not_null("exp_variant"))


def exposed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("is_exp_exposed") == 1)


def filter_two_arm_sales(orders: DataFrame) -> DataFrame:
    """The completed `enrolled_orders` that control and treatment users placed after an exposure."""
    return exposed(orders).where(
        is_completed() & F.col("exp_variant").isin(CONTROL, TREATMENT)
    )


def user_outcomes(
    orders: DataFrame, assignments: DataFrame, experiment: str | None = None
) -> DataFrame:
    """What each enrolled user with a dated assignment did before it, and spent from then on.

    `spend`, `prior_spend`, `prior_orders` and `prior_cancellations` are 0 for users who did not
    order; exposures play no part.
    """
    users = get_enrolments(assignments, experiment).where(all_not_null("assigned_at"))
    is_prior = F.col("order_timestamp") < F.col("assigned_at")
    measures = {
        "spend": F.sum(F.when(~is_prior & is_completed(), F.col("total"))),
        "prior_spend": F.sum(F.when(is_prior & is_completed(), F.col("total"))),
        "prior_orders": F.count_if(is_prior & is_completed()),
        "prior_cancellations": F.count_if(is_prior & has_status(CANCELLED)),
    }
    # Orders stream past a hash table of their users, so that no task holds them for a sort.
    joined = skew_join(orders, users.hint("shuffle_hash"), "user_id", "inner")
    totals = joined.groupBy(PARTICIPANT_KEYS).agg(
        *(m.alias(name) for name, m in measures.items())
    )
    # An inner join can be split on a hot user's side, and a second one brings back the users
    # without orders. As the small side of a union, they would all be merged into one task.
    return users.join(totals, PARTICIPANT_KEYS, "left").select(
        *PARTICIPANT_KEYS,
        "variant",
        *(zero_if_null(name).alias(name) for name in measures),
    )


def control_value(
    value: ColumnOrName, *within: str, variant: str = "exp_variant"
) -> Column:
    """The control arm's `value`, on rows that are already summed to one per arm and `within`."""
    controls_value = F.when(F.col(variant) == CONTROL, as_column(value))
    return F.max(controls_value).over(Window.partitionBy(*within))
