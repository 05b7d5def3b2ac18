"""Partition sizing by row count, for stages that hold their rows in memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition `rows` by `keys` into enough partitions for a stage holding `row_count` rows.

    Spark sizes partitions by compressed bytes, which is a poor estimate of memory use for a
    stage that explodes its rows or aggregates on high-cardinality keys.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *keys
    )
