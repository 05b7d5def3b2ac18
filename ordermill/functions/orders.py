"""Order status predicates. Matching is exact, so 'Completed' does not count as completed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"
CANCELLED = "cancelled"
REFUNDED = "refunded"


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def is_completed() -> Column:
    return has_status(COMPLETED)


def is_failed() -> Column:
    return has_status(CANCELLED, REFUNDED)
