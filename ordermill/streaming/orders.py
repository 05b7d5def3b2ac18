"""Streaming order metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import flag, all_not_null
from ordermill.functions.money import rounded_ratio
from ordermill.functions.orders import CANCELLED, has_status, is_completed
from ordermill.metrics.sales import completed
from ordermill.operators.joins import union_by_name
from ordermill.operators.partitions import spread
from ordermill.plans.loads import seed, open_tracked_table
from ordermill.sources.schemas import ORDERS
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.live import LiveTable, revised, sum_by_key


class DailyRevenue(LiveTable):
    """Daily completed orders and revenue, seeded from an extract and updated from order changes.

    Each change retracts the order's previous contribution and adds its current one, so refunds,
    corrections and date changes do not require a full recomputation.
    """

    _STATE = ORDERS.only("order_id", "order_timestamp", "status", "total")

    def __init__(self, warehouse: Warehouse, orders: DataFrame):
        super().__init__(warehouse, "daily_revenue")
        self._orders = open_tracked_table(
            warehouse.spark, self.path("orders"), self._STATE
        )
        schema = "order_date date, completed_orders bigint, total_revenue decimal(28,2)"
        self._days = self.table("days", schema, ["order_date"])
        seed(self._orders, orders)
        self._days.replace(
            sum_by_key(self._days, _revenue_contributions(self._orders.read())),
            version=0,
        )

    def update(self, batch: DataFrame, version: int) -> None:
        new_df = self._orders.merge_changes(batch, version)
        old_df = self._orders.matching(new_df.select("order_id"), before=version)
        daily_totals = revised(
            self._days,
            version,
            _revenue_contributions(old_df),
            _revenue_contributions(new_df),
        )
        self._days.replace(daily_totals.where(F.col("completed_orders") > 0), version)

    def read(self) -> DataFrame:
        avg_order_value = rounded_ratio("total_revenue", "completed_orders")
        return self._days.read().withColumn("avg_order_value", avg_order_value)


class RestaurantDemand(LiveTable):
    """Demand spikes: sliding windows in which a restaurant has at least `min_orders` orders.

    Windows use the order's wall-clock time. Counts are stored for all windows because a late order
    can push any of them to the threshold. Each batch upserts only the windows containing its orders.
    """

    _SCHEMA = (
        "restaurant_id bigint, window_start timestamp_ntz, order_count bigint, "
        "cancelled_orders bigint, revenue decimal(28,2)"
    )
    # Time is the leading key so snapshots are sorted by it and a batch scans only its time range.
    _KEYS = ["window_start", "restaurant_id"]

    def __init__(
        self,
        warehouse: Warehouse,
        min_orders: int = 3,
        length: str = "60 minutes",
        step: str = "15 minutes",
    ):
        super().__init__(warehouse, "restaurant_demand")
        self._min_orders = min_orders
        self._length = length
        self._step = step
        self._windows = self.table("windows", self._SCHEMA, self._KEYS)
        self._rushes = self.table("rushes", self._SCHEMA, self._KEYS)

    def update(self, batch: DataFrame, version: int) -> None:
        orders = batch.where(all_not_null("restaurant_id", "order_timestamp")).select(
            "restaurant_id",
            F.window("order_timestamp", self._length, self._step)["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("order_count"),
            flag(has_status(CANCELLED)).alias("cancelled_orders"),
            F.when(is_completed(), F.col("total")).alias("revenue"),
        )
        affected_keys = orders.select("restaurant_id", "window_start")
        existing_df = self._windows.matching(affected_keys, before=version)
        # Most windows contain one order, so map-side aggregation would only waste memory.
        repartitioned_df = spread(
            union_by_name([existing_df, orders]), self._KEYS, orders.count()
        )
        window_totals = self._windows.upsert(
            sum_by_key(self._windows, repartitioned_df), version
        )
        self._rushes.upsert(
            window_totals.where(F.col("order_count") >= self._min_orders), version
        )

    def read(self) -> DataFrame:
        return self._rushes.read()


def _revenue_contributions(orders: DataFrame) -> DataFrame:
    return completed(orders).select(
        F.to_date("order_timestamp").alias("order_date"),
        F.lit(1).alias("completed_orders"),
        F.col("total").alias("total_revenue"),
    )
