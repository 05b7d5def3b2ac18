"""Synthetic source extracts for tests. No row describes a real person or order."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.sources.schemas import (
    ASSIGNMENTS,
    CHANGE_LOGS,
    EXPOSURES,
    ID,
    ITEM_CHANGES,
    ITEMS,
    MONEY,
    OPERATIONAL_TABLES,
    ORDER_CHANGES,
    ORDER_EXPORT,
    ORDERS,
    PRODUCTS,
    RESTAURANTS,
    TIME,
    USER_CHANGES,
    USERS,
    Table,
)

Rows = Sequence[tuple]

_ARROW_TYPES = {
    ID: pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    MONEY: pa.decimal128(10, 2),
    TIME: pa.timestamp("us"),
}
_TEXT_PARSERS = {MONEY: Decimal, TIME: datetime.fromisoformat}


def write_extracts(folder: Path, tables: Mapping[Table, Rows]) -> str:
    """Write a Parquet extract for every source table; omitted tables are written empty."""
    for table in (*OPERATIONAL_TABLES, *CHANGE_LOGS.values(), ORDER_EXPORT):
        append_extract_file(folder, table, tables.get(table, []))
    return str(folder)


def append_extract_file(folder: Path | str, table: Table, rows: Rows) -> None:
    """Append one Parquet file to a table. Amounts and timestamps may be passed as strings."""
    columns = {}
    for index, (name, dtype) in enumerate(table.columns.items()):
        values = [row[index] for row in rows]
        if dtype in _TEXT_PARSERS:
            values = [
                None if value is None else _TEXT_PARSERS[dtype](str(value))
                for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    path = Path(folder) / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.table(columns), path / "_arriving")
    (path / "_arriving").rename(path / f"part-{len(list(path.iterdir()))}.parquet")


def order(
    order_id, user=1, at="2024-02-01", status="completed", total=10, restaurant=1
) -> tuple:
    return (order_id, user, restaurant, at, status, total, "web", 1)


def make_change(change_id: int, row: tuple, received_at: str = "2024-07-02") -> tuple:
    return (change_id, "2024-07-01", received_at, *row)


def tables_with_baskets(baskets: Sequence[Sequence[int | None]]) -> dict[Table, Rows]:
    """Build order and item rows with one user and one completed order per basket."""
    lines = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    return {
        ORDERS: [order(order_id, user=order_id) for order_id in range(len(baskets))],
        ITEMS: [(item_id, *line, 1, 5) for item_id, line in enumerate(lines)],
    }


def edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    """Generate small tables with many nulls, ties, duplicates, orphaned rows and skewed keys."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.05 else rng.choice(values)

    def skewed_id(count: int):
        return (
            choice_or_null(1)
            if rng.random() < 0.35
            else choice_or_null(*range(-2, count + 3), 2**62)
        )

    def random_timestamp():
        days = (
            "03-15",
            "04-12",
            "04-19",
            "04-26",
            "04-26",
            "05-03",
            "05-10",
            "06-01",
            "06-17",
        )
        seconds = (0, 0, -1, 0.5, 120, 120.5, 240, 1800, 3600, 3600.5, 5401, 43_200)
        day = datetime.fromisoformat(f"2024-{rng.choice(days)}")
        return day + timedelta(seconds=rng.choice(seconds))

    def random_amount():
        return choice_or_null(
            "0.00", "-3.10", "10.25", "10.25", "10.25", "4.00", "17.01", "99999999.99"
        )

    def make_user(user_id):
        cities = (
            " CAIRO ",
            "Cairo\t",
            "North Sinai",
            "north  sinai",
            "GİZA",
            "giz😀",
            "",
            "alex",
        )
        signed_up_at = random_timestamp() - timedelta(days=rng.choice((0, 30, 90)))
        return (
            user_id,
            signed_up_at,
            choice_or_null(*cities),
            choice_or_null("direct", "Direct", "", "promo_code"),
        )

    def make_restaurant(key):
        name = choice_or_null("Chain", "Café")
        city = choice_or_null("Cairo", "Giza", "Éden")
        return key, name, city, choice_or_null("Grill", "grill")

    def make_order(order_id):
        other_statuses = ["cancelled", "refunded", "Completed", "completed ", "pending"]
        statuses = ["completed"] * 8 + other_statuses
        platform = choice_or_null("ios", "web", "android", "iOS")
        header = (
            skewed_id(60),
            skewed_id(8),
            choice_or_null(random_timestamp()),
            choice_or_null(*statuses),
        )
        return order_id, *header, random_amount(), platform, choice_or_null(0, 1, 2, 3)

    def make_item(item_id):
        return (
            item_id,
            skewed_id(930),
            skewed_id(25),
            choice_or_null(1, 1, 2, 0, -1),
            random_amount(),
        )

    def random_experiment():
        return choice_or_null(
            "exp_main", "exp_main", "exp_main", "exp_other", "EXP_MAIN"
        )

    def make_change_log(make_row, num_keys: int, count: int):
        received_dates = ("2024-07-02", "2024-07-04", "2024-07-09")
        rows = [
            (
                change_id,
                random_timestamp(),
                rng.choice(received_dates),
                *make_row(skewed_id(num_keys) or 1),
            )
            for change_id in rng.sample(range(-5, 10 * count), count)
        ]
        return rng.sample(rows + rows[: count // 5], count + count // 5)

    variants = ["control", "treatment"] * 4 + ["Treatment", ""]
    return {
        USERS: [make_user(user_id) for user_id in range(60)],
        RESTAURANTS: [make_restaurant(key) for key in range(8)],
        PRODUCTS: [
            (key, skewed_id(8), choice_or_null("Fries", "فول"), random_amount())
            for key in range(25)
        ],
        ORDERS: [order(1, at="2024-05-03"), *map(make_order, range(2, 900))],
        ITEMS: [make_item(item_id) for item_id in range(2_600)],
        ASSIGNMENTS: [
            (
                key,
                skewed_id(60),
                random_experiment(),
                choice_or_null(*variants),
                choice_or_null(random_timestamp()),
            )
            for key in rng.sample(range(1_000), 500)
        ],
        EXPOSURES: [
            (
                key,
                skewed_id(60),
                random_experiment(),
                choice_or_null(random_timestamp()),
            )
            for key in rng.sample(range(1_000), 500)
        ],
        ORDER_CHANGES: make_change_log(make_order, 930, 400),
        ITEM_CHANGES: make_change_log(make_item, 400, 500),
        USER_CHANGES: make_change_log(make_user, 60, 120),
    }
