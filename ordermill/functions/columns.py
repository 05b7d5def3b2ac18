"""Small helpers for building column expressions and SQL text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_not_null(*column_names: str) -> Column:
    """Build a not-null predicate for all given columns. Unlike `dropna`, it pushes down to Parquet."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(column: ColumnOrName) -> Column:
    return F.coalesce(column, F.lit(0))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(column))


def bit_mask(column: ColumnOrName) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the low six bits of `column`."""
    bit_index = as_column(column).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def sql_string_literal(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
