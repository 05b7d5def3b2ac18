"""Join and union helpers shared across jobs."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `left` to `right` on a key that may be heavily skewed in `left`.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. An aggregate or another join
    on the same key would silently disable it. To prevent that, the first column of `on`, an integer
    id, is XORed on both sides with a constant derived from `right`'s column names. The same rows
    match, but the join gets its own partitioning, so the split still applies. Spark can still
    broadcast `right` if it is small.
    """
    first_key, *other_keys = keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_right_{key}" for key in keys}
    mask = zlib.crc32(" ".join(right.columns).encode())
    conditions = [f"{first_key} ^ {mask} = {aliases[first_key]} ^ {mask}"]
    conditions += [f"{key} = {aliases[key]}" for key in other_keys]
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark estimates `df` small enough to broadcast in a `skew_join`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return rows of `left` whose integer `key` is in `right`; both sides may be skewed."""
    return skew_join(left, right.select(key).distinct(), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return rows of `left` whose integer `key` is not in `right`; both sides may be skewed."""
    return skew_join(left, right.select(key).distinct(), key, "left_anti")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
