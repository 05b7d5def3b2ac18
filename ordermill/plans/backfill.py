"""Resumable, batched backfill of the fact table."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.files import MarkerFileSet
from ordermill.functions.cities import CITY_ALIASES
from ordermill.functions.columns import sum_or_zero
from ordermill.operators.joins import semi_join
from ordermill.plans import marts
from ordermill.plans.experiment_logs import MAIN_EXPERIMENT
from ordermill.plans.marts import FACT, MONTH_COLUMN, Month
from ordermill.scratch import materialize_table
from ordermill.sources.schemas import ITEMS, ORDERS, Table
from ordermill.sources.warehouse import MARTS, Warehouse

logger = logging.getLogger(__name__)

MONTHS_PER_STEP = 6


class FactBackfill:
    """Writes the fact table's month partitions oldest first, marking each one complete.

    Order lines have no timestamp, so all missing months are joined once and materialized,
    partitioned by month. Each batch then copies its partitions without a shuffle, so
    `months_per_step` only limits how much work an interruption can lose. The table stays
    unpublished until its last month is written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Mapping[Table, DataFrame],
        experiment: str = MAIN_EXPERIMENT,
        aliases: Mapping[str, str] = CITY_ALIASES,
        months_per_step: int = MONTHS_PER_STEP,
    ):
        self._warehouse = warehouse
        self._tables = tables
        self._experiment = experiment
        self._aliases = aliases
        self._months_per_step = months_per_step
        # Store the markers in the table directory so that a full rebuild clears them with the data.
        self._ledger = MarkerFileSet(
            warehouse.spark, warehouse.path(MARTS, f"{FACT.name}/_backfill")
        )

    @cached_property
    def months(self) -> list[Month]:
        """All months that have order lines, oldest first, with the null month last."""
        orders_with_lines = semi_join(
            self._tables[ORDERS], self._tables[ITEMS], "order_id"
        )
        order_months = marts.collect_months(marts.with_month(orders_with_lines))
        return sorted(order_months, key=lambda month: (month is None, month))

    def finished(self) -> dict[Month, int]:
        """Map each completed month to the number of the run that wrote it."""
        return dict(map(json.loads, self._ledger.names()))

    def run(self, run_no: int | None = None, until: int | None = None) -> None:
        """Write the missing months, considering only the oldest `until` months if given.

        A month whose write was interrupted has no completion marker and is overwritten.
        """
        completed = self.finished()
        run_no = run_no or max(completed.values(), default=0) + 1
        pending_months = [
            month for month in self.months[:until] if month not in completed
        ]
        if set(self.months) - set(completed):
            marts.unpublish_fact(self._warehouse, marts.BACKFILL)
        for start in range(0, len(pending_months), self._months_per_step):
            batch = pending_months[start : start + self._months_per_step]
            marts.replace_months(
                self._warehouse, self._lines.where(marts.in_month_partitions(batch))
            )
            for month in batch:
                self._ledger.record(json.dumps([month, run_no]))
            logger.info("Run %d finished the months %s", run_no, batch)
        if set(self.months) <= {*completed, *pending_months}:
            marts.publish_fact(self._warehouse, marts.BACKFILL, marts.BUILD)

    @cached_property
    def _lines(self) -> DataFrame:
        pending_months = set(self.months) - set(self.finished())
        pending_orders = self._tables[ORDERS].where(
            marts.ordered_in_months(pending_months)
        )
        lines = marts.build_fact(
            {**self._tables, ORDERS: pending_orders}, self._experiment, self._aliases
        )
        return materialize_table(
            marts.in_storage_order(lines), partition_by=MONTH_COLUMN
        )

    def report(self) -> DataFrame:
        """Return each stored month's run number, revenue, and line, order and user counts."""
        run_cases = [
            F.when(F.col(MONTH_COLUMN).eqNullSafe(m), run)
            for m, run in self.finished().items()
        ]
        orders = (
            marts.read_fact_unchecked(self._warehouse)
            .groupBy(MONTH_COLUMN, "user_id", "order_id")
            .agg(
                F.count("*").alias("lines"), F.sum("item_revenue").alias("item_revenue")
            )
        )
        return orders.groupBy(MONTH_COLUMN).agg(
            F.coalesce(*run_cases, F.lit(None).cast("int")).alias("written_in_run"),
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("user_count"),
            sum_or_zero("item_revenue").alias("item_revenue"),
        )
