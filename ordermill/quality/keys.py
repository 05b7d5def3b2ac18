"""Audit foreign keys, which the source declares but a Parquet warehouse cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import sum_or_zero
from ordermill.operators.joins import union_by_name
from ordermill.sources.schemas import FOREIGN_KEYS, Table


def audit_foreign_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the child table's total, null-key and orphaned rows for each foreign key."""
    return union_by_name(
        _audit_foreign_key(tables, child, parent) for child, parent in FOREIGN_KEYS
    )


def _audit_foreign_key(
    tables: Mapping[Table, DataFrame], child: Table, parent: Table
) -> DataFrame:
    key, row_count = F.col(parent.key), F.col("count")
    parent_keys = tables[parent].select(key, F.lit(True).alias("has_parent"))
    key_counts = (
        tables[child].groupBy(key).count().join(parent_keys, parent.key, "left")
    )
    is_orphan = key.isNotNull() & F.col("has_parent").isNull()
    return key_counts.select(
        F.lit(child.name).alias("child_table"),
        F.lit(parent.key).alias("child_column"),
        F.lit(parent.name).alias("parent_table"),
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(F.when(key.isNull(), row_count)).alias("null_rows"),
        sum_or_zero(F.when(is_orphan, row_count)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.min(F.when(is_orphan, key)).alias("min_orphan_key"),
    )
