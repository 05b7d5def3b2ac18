"""The staging layer, where all cleaning and renaming of raw columns happens.

Each relation is defined as a select list, shared by its DataFrame transformation and its view.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordermill.functions.cities import CITY_ALIASES, clean_city_sql
from ordermill.plans.blueprint import WarehouseConfig
from ordermill.sources.schemas import ITEMS, ORDERS, USERS, Table
from ordermill.sources.warehouse import RAW, STAGING, Warehouse

ITEM_REVENUE = "quantity * price AS item_revenue"

_ORDER_COLUMNS = [
    "total AS order_revenue" if name == "total" else name for name in ORDERS.columns
]
_ITEM_COLUMNS = [*ITEMS.columns, ITEM_REVENUE]

# Pre-aggregate lines per order and orders per user to avoid joining on skewed keys.
CITY_STATUS_TOTALS = """
WITH order_lines AS (
    SELECT order_id, count(*) AS line_count, sum(item_revenue) AS item_revenue
    FROM stg_order_items
    GROUP BY order_id
), user_totals AS (
    SELECT user_id, status, count(*) AS order_count, sum(order_revenue) AS order_revenue,
           sum(line_count) AS line_count, sum(item_revenue) AS item_revenue
    FROM stg_orders LEFT JOIN order_lines USING (order_id)
    GROUP BY user_id, status
)
SELECT clean_city, status,
       sum(order_count) AS order_count,
       coalesce(sum(order_revenue), 0) AS order_revenue,
       coalesce(sum(line_count), 0) AS line_count,
       coalesce(sum(item_revenue), 0) AS item_revenue
FROM user_totals LEFT JOIN stg_users USING (user_id)
GROUP BY clean_city, status
"""


def stg_users(users: DataFrame, aliases: Mapping[str, str] = CITY_ALIASES) -> DataFrame:
    """Return users with the free-text `city` replaced by `clean_city`."""
    return users.selectExpr(_user_columns(aliases))


def stg_orders(orders: DataFrame) -> DataFrame:
    """Return orders of every status, with `total` renamed to `order_revenue`."""
    return orders.selectExpr(_ORDER_COLUMNS)


def stg_order_items(items: DataFrame) -> DataFrame:
    """Return order lines with `item_revenue` (quantity * price, null if either is null)."""
    return items.selectExpr(_ITEM_COLUMNS)


def register_session_views(
    tables: Mapping[Table, DataFrame], aliases: Mapping[str, str] = CITY_ALIASES
) -> None:
    """Create or replace the three staging views over `tables` as session-scoped temp views."""
    for name, (table, columns) in _view_definitions(aliases).items():
        tables[table].selectExpr(columns).createOrReplaceTempView(name)


def create_warehouse_views(warehouse: Warehouse, config: WarehouseConfig) -> None:
    """Create or replace the `staging.stg_*` views over the raw tables, for any source layout."""
    for name, (table, columns) in _view_definitions(config.aliases).items():
        added_columns = list(config.layout(table).added)
        select_list = ", ".join(config.restored(table) + added_columns)
        raw_query = f"SELECT {select_list} FROM {warehouse.sql_name(RAW, table.name)}"
        query = f"SELECT {', '.join(columns + added_columns)} FROM ({raw_query})"
        warehouse.register_view(STAGING, name, query)


def _view_definitions(aliases: Mapping[str, str]) -> dict[str, tuple[Table, list[str]]]:
    return {
        "stg_users": (USERS, _user_columns(aliases)),
        "stg_orders": (ORDERS, _ORDER_COLUMNS),
        "stg_order_items": (ITEMS, _ITEM_COLUMNS),
    }


def _user_columns(aliases: Mapping[str, str]) -> list[str]:
    clean_city_expr = f"{clean_city_sql(aliases)} AS clean_city"
    return [clean_city_expr if name == "city" else name for name in USERS.columns]
