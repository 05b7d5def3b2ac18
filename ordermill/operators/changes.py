"""Change data capture operators: deduplication, log compaction, upserts and extract diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import anti_join


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values for each key; other columns break ties.

    Partial aggregation means each task shuffles one row per key, however often the key repeats.
    """
    value_columns = [name for name in df.columns if name not in {*keys, *order_by}]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(df.columns)


def compact_log(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key, with the number of distinct changes as `version_count`."""
    value_columns = [name for name in changes.columns if name != key]
    versions = changes.distinct().groupBy(key)
    latest = versions.agg(
        F.max_by(F.struct(*value_columns), "change_id").alias("_newest"),
        F.count("*").alias("version_count"),
    )
    return latest.select(key, "_newest.*", "version_count")


def apply_changes(extract: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert the latest change for each key into the extract, replacing the whole row.

    Only the change log is aggregated. The extract is anti-joined to the log's keys, which needs no
    shuffle as long as they are few enough to broadcast.
    """
    latest = latest_by_key(
        changes.select("change_id", *extract.columns), [key], ["change_id"]
    )
    return latest.drop("change_id").unionByName(anti_join(extract, changes, key))


def diff_extracts(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the inserts, updates and deletes from `old` to `new`; `key` must be unique in both.

    Values are compared null-safely. Each row holds the new values, or the old ones for a delete.
    Updates include a comma-separated list of `changed_columns`.
    """
    value_columns = [name for name in old.columns if name != key]
    before, after = F.col("_before"), F.col("_after")
    joined = old.select(key, F.struct(*value_columns).alias("_before")).join(
        new.select(key, F.struct(*value_columns).alias("_after")), key, "full"
    )
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_columns
    ]
    return joined.where(~before.eqNullSafe(after)).select(
        key,
        change_type.alias("change_type"),
        F.when(change_type == "update", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        *(F.coalesce(after, before)[name].alias(name) for name in value_columns),
    )
