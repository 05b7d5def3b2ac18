"""Monetary arithmetic. Amounts are decimals, so sums do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermill.functions.columns import ColumnOrName, as_column


def widen_decimal(column: ColumnOrName) -> Column:
    """Cast an amount or count to a decimal wide enough for exact multiplication."""
    return as_column(column).cast("decimal(38,2)")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int = 2
) -> Column:
    """Divide amounts or counts with exact half-even rounding; return null on division by zero.

    Ties, such as an odd number of cents over two orders, are common, and floating-point division
    would round them unpredictably. Both operands are therefore scaled to integers and the even part
    of the quotient is split off. The remainder is below 2, where a double stores every tie exactly.
    """
    scale = 10**places
    dividend = widen_decimal(numerator) * (100 * scale)
    divisor = widen_decimal(denominator) * 100
    even_part = 2 * F.call_function("div", dividend, 2 * divisor)
    remainder = (dividend % (2 * divisor)).cast("double") / divisor
    return F.when(divisor != 0, (even_part + F.rint(remainder)) / scale)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded half to even to two decimal places."""
    return rounded_ratio(widen_decimal(part) * 100, total)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
