"""Base class and aggregation helpers for live tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.columns import sum_or_zero
from ordermill.operators.joins import union_by_name
from ordermill.sources.versioned import VersionedTable
from ordermill.sources.warehouse import LIVE, Warehouse


class LiveTable(ABC):
    """A materialized result that is updated after every micro-batch of a stream.

    Rows can arrive days late and must not be dropped, so a watermark could never evict state.
    State is therefore stored in versioned tables alongside the result, not on the executors. Each
    batch reads the state prior to its own version and writes each table once, so an interrupted
    batch can be safely replayed.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name

    @abstractmethod
    def update(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch to the stored tables. Versions start at 1; 0 holds the seed data."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query with `trigger` options such as `processingTime="1 minute"`."""
        return (
            stream.writeStream.foreachBatch(
                lambda batch, batch_id: self.update(batch, batch_id + 1)
            )
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def path(self, subfolder: str) -> str:
        return self.warehouse.path(LIVE, f"{self.name}/{subfolder}")

    def table(self, subfolder: str, schema: str, keys: Sequence[str]) -> VersionedTable:
        return VersionedTable(self.warehouse.spark, self.path(subfolder), schema, keys)


def sum_by_key(table: VersionedTable, *dfs: DataFrame) -> DataFrame:
    """Union `dfs` and sum measures by the keys of `table`, treating missing or null values as 0."""
    sums = [sum_or_zero(name).alias(name) for name in _measure_columns(table)]
    return union_by_name(dfs).groupBy(table.keys).agg(*sums)


def revised(
    totals: VersionedTable, version: int, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the `totals` from before `version`, with `old_df` retracted and `new_df` added."""
    retractions = old_df.withColumns(
        {name: -F.col(name) for name in _measure_columns(totals)}
    )
    return sum_by_key(totals, totals.read(before=version), retractions, new_df)


def _measure_columns(table: VersionedTable) -> list[str]:
    return [name for name in table.schema.names if name not in table.keys]
