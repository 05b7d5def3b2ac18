"""The declared name, schema and primary key of every source table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

ID = "bigint"
MONEY = "decimal(10,2)"
TIME = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns and types, primary key first. Only `optional` ones may be null on load."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def only(self, *names: str) -> Table:
        """Return the table projected to the columns `names`, with the first as its key."""
        return Table(
            self.name, {name: self.columns[name] for name in names}, self.optional
        )


USERS = Table(
    "app_users",
    {
        "user_id": ID,
        "signup_date": TIME,
        "city": "string",
        "acquisition_channel": "string",
    },
    optional=("city",),
)
RESTAURANTS = Table(
    "restaurants",
    {"restaurant_id": ID, "name": "string", "city": "string", "category": "string"},
)
PRODUCTS = Table(
    "products",
    {"product_id": ID, "restaurant_id": ID, "name": "string", "price": MONEY},
)
ORDERS = Table(
    "food_orders",
    {
        "order_id": ID,
        "user_id": ID,
        "restaurant_id": ID,
        "order_timestamp": TIME,
        "status": "string",
        "total": MONEY,
        "platform": "string",
        "basket_size": "int",
    },
)
ITEMS = Table(
    "order_items",
    {
        "item_id": ID,
        "order_id": ID,
        "product_id": ID,
        "quantity": "int",
        "price": MONEY,
    },
)
ASSIGNMENTS = Table(
    "experiment_assignments",
    {
        "assignment_id": ID,
        "user_id": ID,
        "experiment_name": "string",
        "variant": "string",
        "assigned_at": TIME,
    },
)
EXPOSURES = Table(
    "experiment_exposures",
    {"exposure_id": ID, "user_id": ID, "experiment_name": "string", "exposed_at": TIME},
)

OPERATIONAL_TABLES = (
    USERS,
    RESTAURANTS,
    PRODUCTS,
    ORDERS,
    ITEMS,
    ASSIGNMENTS,
    EXPOSURES,
)
PERSONAL_TABLES = (USERS, ASSIGNMENTS, EXPOSURES)


def operational_table(name: str) -> Table:
    tables = {table.name: table for table in OPERATIONAL_TABLES}
    if name not in tables:
        raise ValueError(f"The operational tables are {', '.join(tables)}")
    return tables[name]


def _change_log_table(name: str, table: Table) -> Table:
    """Define a change log of inserts and updates. Per key, a higher `change_id` is a newer row."""
    return Table(
        name,
        {"change_id": ID, "changed_at": TIME, "received_at": TIME, **table.columns},
    )


ORDER_CHANGES = _change_log_table("order_changes", ORDERS)
ITEM_CHANGES = _change_log_table("order_item_changes", ITEMS)
USER_CHANGES = _change_log_table("user_changes", USERS)
CHANGE_LOGS = {ORDERS: ORDER_CHANGES, ITEMS: ITEM_CHANGES, USERS: USER_CHANGES}

ORDER_EXPORT = Table("order_export", {"line_id": ID, "payload": "string"})

# (child, parent) pairs. Each foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (PRODUCTS, RESTAURANTS),
    (ORDERS, USERS),
    (ORDERS, RESTAURANTS),
    (ITEMS, ORDERS),
    (ITEMS, PRODUCTS),
    (ASSIGNMENTS, USERS),
    (EXPOSURES, USERS),
)
