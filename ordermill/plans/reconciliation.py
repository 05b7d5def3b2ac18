"""Totals for reconciling warehouse layers, computed from their registered tables and views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import sum_or_zero
from ordermill.functions.orders import is_completed
from ordermill.operators.joins import semi_join, skew_join, union_by_name
from ordermill.operators.partitions import spread
from ordermill.plans.blueprint import WarehouseConfig
from ordermill.plans.marts import DIM_USERS, FACT, MONTH_COLUMN, with_month
from ordermill.sources.schemas import (
    ITEMS,
    OPERATIONAL_TABLES,
    ORDERS,
    operational_table,
)
from ordermill.sources.warehouse import MARTS, RAW, STAGING, Warehouse

_RELATIONS = {
    RAW: [table.name for table in OPERATIONAL_TABLES],
    STAGING: ["stg_users", "stg_orders", "stg_order_items"],
    MARTS: [DIM_USERS.name, FACT.name],
}
_REVENUE_EXPRESSIONS = {
    ORDERS.name: "total",
    ITEMS.name: "quantity * price",
    "stg_orders": "order_revenue",
    "stg_order_items": "item_revenue",
    FACT.name: "item_revenue",
}


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, the total revenue of each relation."""
    return union_by_name(
        _read_relation(warehouse, layer, name).select(
            F.lit(name).alias("relation_name"),
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            *(
                [sum_or_zero(F.expr(_REVENUE_EXPRESSIONS[name])).alias("revenue")]
                if name in _REVENUE_EXPRESSIONS
                else []
            ),
        )
        for layer, names in _RELATIONS.items()
        for name in names
    )


def monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return monthly order, line and revenue totals per layer. Orphan lines have a null month."""
    orders = with_month(_read_relation(warehouse, RAW, ORDERS.name))
    lines = warehouse.table(STAGING, "stg_order_items")
    fact = warehouse.table(MARTS, FACT.name)
    line_count = lines.count()
    staged_totals = _aggregate_by_order(spread(lines, ["order_id"], line_count))
    fact_orders = spread(
        fact.select(MONTH_COLUMN, "order_id"), ["order_id"], line_count
    ).distinct()
    buyers = fact.select(MONTH_COLUMN, "user_id").distinct()
    return _combine_totals(
        MONTH_COLUMN,
        (orders, {"raw_orders": F.lit(1), "raw_revenue": F.col("total")}),
        (
            # Both sides have one row per order, so the join can reuse the aggregation's shuffle.
            staged_totals.join(orders, "order_id", "left"),
            {"staged_lines": F.col("lines"), "staged_revenue": F.col("revenue")},
        ),
        (fact, {"fact_lines": F.lit(1), "fact_revenue": F.col("item_revenue")}),
        (fact_orders, {"fact_orders": F.lit(1)}),
        (
            semi_join(buyers, warehouse.table(MARTS, DIM_USERS.name), "user_id"),
            {"known_users": F.lit(1)},
        ),
    )


def channel_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate users, completed staging orders and completed fact lines by acquisition channel."""
    users = warehouse.table(MARTS, DIM_USERS.name)
    completed_orders = warehouse.table(STAGING, "stg_orders").where(is_completed())
    return _combine_totals(
        "acquisition_channel",
        (users, {"user_count": F.lit(1)}),
        (
            skew_join(completed_orders, users, "user_id"),
            {"order_count": F.lit(1), "order_revenue": F.col("order_revenue")},
        ),
        (
            warehouse.table(MARTS, FACT.name).where(is_completed()),
            {"line_count": F.lit(1), "item_revenue": F.col("item_revenue")},
        ),
    )


def _read_relation(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    df = warehouse.table(layer, name)
    if layer != RAW:
        return df
    return df.selectExpr(
        WarehouseConfig.of(warehouse).restored(operational_table(name))
    )


def _aggregate_by_order(lines: DataFrame) -> DataFrame:
    totals = F.count("*").alias("lines"), F.sum("item_revenue").alias("revenue")
    return lines.groupBy("order_id").agg(*totals)


def _combine_totals(
    group_key: str, *inputs: tuple[DataFrame, dict[str, Column]]
) -> DataFrame:
    """Sum each input's measures by `group_key`, using 0 where an input has no rows."""
    measures_df = union_by_name(
        df.withColumns(measures).select(group_key, *measures) for df, measures in inputs
    )
    return measures_df.groupBy(group_key).agg(
        *(sum_or_zero(name).alias(name) for name in measures_df.columns[1:])
    )
