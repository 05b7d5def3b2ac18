"""Live copies of warehouse tables, maintained from change data capture (CDC) feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.cities import CITY_ALIASES, clean_city
from ordermill.functions.columns import all_not_null
from ordermill.operators.joins import skew_join, union_by_name
from ordermill.plans.loads import seed, open_tracked_table
from ordermill.plans.marts import DIM_USERS, FACT
from ordermill.plans.staging import stg_order_items, stg_users
from ordermill.sources.schemas import ITEMS, ORDERS, Table
from ordermill.sources.warehouse import LIVE, Warehouse
from ordermill.streaming.live import LiveTable


class ChangeLog(LiveTable):
    """An append-only, deduplicated log of changes from an at-least-once feed.

    Duplicates share a commit date, so each batch is checked only against the date partitions it
    touches, however late it arrives. The log itself is the deduplication state, which makes
    replaying a batch idempotent.
    """

    def __init__(self, warehouse: Warehouse, feed: Table):
        super().__init__(warehouse, feed.name)
        feed_columns = {
            name: dtype for name, dtype in feed.columns.items() if name != "received_at"
        }
        columns = {"change_id": "bigint", "change_date": "date", **feed_columns}
        self._log = Table(f"{feed.name}/log", columns)

    def update(self, batch: DataFrame, version: int) -> None:
        changes_df = batch.withColumn("change_date", F.to_date("changed_at")).select(
            *self._log.columns
        )
        change_dates = [
            row.change_date
            for row in changes_df.select("change_date").distinct().collect()
        ]
        existing_df = self.read().where(F.col("change_date").isin(change_dates))
        new_df = changes_df.distinct().join(existing_df, "change_id", "left_anti")
        rebalanced_df = new_df.hint("rebalance", "change_date")
        self.warehouse.append(
            LIVE, self._log.name, rebalanced_df, partition_by="change_date"
        )

    def read(self) -> DataFrame:
        log_df = self.warehouse.read_or_empty(LIVE, self._log.name, self._log.schema)
        return log_df.select(*self._log.columns)


class UserDimension(LiveTable):
    """An SCD Type 1 user dimension, seeded from an extract and updated with the latest changes."""

    def __init__(
        self,
        warehouse: Warehouse,
        users: DataFrame,
        aliases: Mapping[str, str] = CITY_ALIASES,
    ):
        super().__init__(warehouse, DIM_USERS.name)
        self._aliases = aliases
        self._users = open_tracked_table(warehouse.spark, self.path("users"), DIM_USERS)
        seed(self._users, stg_users(users, aliases))

    def update(self, batch: DataFrame, version: int) -> None:
        cleaned_df = batch.withColumn("clean_city", clean_city(self._aliases))
        self._users.merge_changes(cleaned_df, version)

    def read(self) -> DataFrame:
        return self._users.read()


class FactLines(LiveTable):
    """A fact table that joins the order and line item feeds, regardless of arrival order.

    Stores the latest state of every order and line item. Each batch upserts fact rows for changed
    items and for all items of changed orders. Orphaned items are excluded until their order arrives.
    """

    _HEADER = ORDERS.only("order_id", "user_id", "order_timestamp", "status")
    _ROW = FACT.only(
        "item_id",
        "order_id",
        "product_id",
        "product_name",
        "user_id",
        "order_timestamp",
        "status",
        "item_revenue",
    )

    def __init__(self, warehouse: Warehouse, products: DataFrame):
        super().__init__(warehouse, "fact_lines")
        self._names = products.select("product_id", F.col("name").alias("product_name"))
        self._orders = open_tracked_table(
            warehouse.spark, self.path("orders"), self._HEADER
        )
        self._lines = open_tracked_table(warehouse.spark, self.path("lines"), ITEMS)
        self._facts = self.table("facts", self._ROW.schema, [self._ROW.key])

    @staticmethod
    def feed(order_changes: DataFrame, item_changes: DataFrame) -> DataFrame:
        """Union both feeds so they share a checkpoint. Line items have a non-null `item_id`."""
        return union_by_name([order_changes, item_changes])

    def update(self, batch: DataFrame, version: int) -> None:
        is_line_item = all_not_null("item_id")
        changed_orders = self._orders.merge_changes(batch.where(~is_line_item), version)
        changed_items = self._lines.merge_changes(batch.where(is_line_item), version)
        existing_items = self._lines.matching(
            changed_orders.select("order_id"), before=version
        )
        affected_items = changed_items.unionByName(
            existing_items.join(changed_items, "item_id", "left_anti")
        )
        order_ids = union_by_name([changed_orders, changed_items]).select("order_id")
        order_headers = self._orders.matching(order_ids, before=version + 1)
        enriched_items = skew_join(
            stg_order_items(affected_items), self._names, "product_id"
        )
        facts = skew_join(
            enriched_items,
            order_headers.withColumn("has_order", F.lit(True)),
            "order_id",
        )
        self._facts.upsert(facts, version, removed=F.isnull("has_order"))

    def read(self) -> DataFrame:
        return self._facts.read()
