"""User history as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.cities import CITY_ALIASES, clean_city
from ordermill.operators.joins import union_by_name
from ordermill.operators.ordered import OrderedGroups, lead, lag, row_number


def build_user_history(
    users: DataFrame, changes: DataFrame, aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """Build an initial SCD2 version per user, plus one for each change of city or channel.

    The extract row is valid from sign-up and each change from its commit time, in `change_id`
    order. Alternate city spellings, duplicate changes and no-op updates create no new version.
    """
    states = union_by_name(
        [
            users.withColumnRenamed("signup_date", "valid_from"),
            changes.withColumnRenamed("changed_at", "valid_from").distinct(),
        ]
    )
    tracked_attributes = F.struct(
        clean_city(aliases).alias("clean_city"), "acquisition_channel"
    )
    states = states.select(
        "user_id", "change_id", "valid_from", tracked_attributes.alias("tracked")
    )
    # The extract row has a null change_id, so it sorts first.
    versions = (
        OrderedGroups.of(states, ["user_id"], ["change_id"])
        .scan(tracked_before=lag("tracked"))
        .where(~F.col("tracked").eqNullSafe(F.col("tracked_before")))
        .scan(version_no=row_number(), valid_to=lead("valid_from"))
    )
    return versions.rows.select(
        "user_id",
        F.col("version_no").cast("int"),
        "tracked.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
