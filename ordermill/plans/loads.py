"""Incremental loads: apply change logs to a target table instead of reloading it in full."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.files import MarkerFileSet
from ordermill.functions.times import TimestampLike, timestamp_ntz_literal
from ordermill.sources.schemas import Table
from ordermill.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def open_tracked_table(spark: SparkSession, path: str, table: Table) -> VersionedTable:
    """Open a versioned `table` that tracks each row's last applied change in `last_change_id`."""
    return VersionedTable(
        spark, path, f"{table.schema}, last_change_id bigint", [table.key]
    )


def seed(target: VersionedTable, extract: DataFrame) -> None:
    """Initialize a tracked table from an extract, unless it is already initialized."""
    target.snapshot(extract.withColumn("last_change_id", F.lit(None)), version=0)


def arrival_periods(cutoffs: Sequence[TimestampLike]) -> dict[str, Column]:
    """Return a `received_at` filter for each period delimited by the ascending `cutoffs`."""
    period_filters = {}
    for start, end in pairwise([None, *cutoffs, None]):
        start_filter = (
            F.col("received_at") >= timestamp_ntz_literal(start)
            if start
            else F.lit(True)
        )
        end_filter = (
            F.col("received_at") < timestamp_ntz_literal(end) if end else F.lit(True)
        )
        period_filters[f"{start or 'start'} to {end or 'end'}"] = (
            start_filter & end_filter
        )
    return period_filters


def split_by_arrival(
    changes: DataFrame, cutoffs: Sequence[TimestampLike]
) -> dict[str, DataFrame]:
    """Split changes at ascending `received_at` cutoffs into loads keyed by period and checksum."""
    period_filters = arrival_periods(cutoffs)
    checksums = changes.select(
        [_content_checksum(condition) for condition in period_filters.values()]
    ).first()
    return {
        f"{name}, {checksum}": changes.where(condition)
        for (name, condition), checksum in zip(period_filters.items(), checksums)
    }


def content_fingerprint(changes: Mapping[Table, DataFrame]) -> str:
    """Return a fingerprint that identifies a load by its table names and content checksums."""
    return ", ".join(
        f"{table.name} {df.select(_content_checksum(F.lit(True))).first()[0]}"
        for table, df in changes.items()
    )


def apply_loads(target: VersionedTable, loads: Mapping[str, DataFrame]) -> list[str]:
    """Upsert the loads not yet marked as applied, in order, and return their names.

    Only changed rows are written. An older change never overwrites a newer one, so loads are
    idempotent and the result does not depend on how the changes are batched.
    """
    applied = MarkerFileSet(target.spark, f"{target.path}/_loads")
    pending = [name for name in loads if name not in applied]
    for name in pending:
        target.merge_changes(loads[name], target.next_version)
        applied.record(name)
        logger.info("Applied the load '%s' to %s", name, target.path)
    return pending


def _content_checksum(condition: Column) -> Column:
    """Build an order-independent checksum (count and hash sum) of the rows matching `condition`."""
    hashes = F.when(
        condition, F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    )
    return F.concat_ws("_", F.count(hashes), F.sum(hashes))
