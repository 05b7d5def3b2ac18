"""Marts: the user dimension and the denormalized, month-partitioned order-line fact table."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.files import COMPRESSION
from ordermill.functions.cities import CITY_ALIASES
from ordermill.functions.times import TimestampLike, month_key, timestamp_ntz_literal
from ordermill.operators.joins import is_broadcastable, skew_join
from ordermill.plans.experiment_logs import (
    MAIN_EXPERIMENT,
    first_assignments_and_exposures,
    is_exposed,
)
from ordermill.plans.staging import ITEM_REVENUE, stg_order_items, stg_orders, stg_users
from ordermill.sources.schemas import (
    ASSIGNMENTS,
    EXPOSURES,
    ID,
    ITEMS,
    MONEY,
    ORDERS,
    PRODUCTS,
    RESTAURANTS,
    TIME,
    USERS,
    Table,
)
from ordermill.sources.warehouse import MARTS, Warehouse, empty_dataframe

DIM_USERS = Table(
    "dim_users",
    {
        "user_id": ID,
        "signup_date": TIME,
        "clean_city": "string",
        "acquisition_channel": "string",
    },
)
FACT = Table(
    "fct_order_items",
    {
        "item_id": ID,
        "order_id": ID,
        "product_id": ID,
        "product_name": "string",
        "restaurant_category": "string",
        "user_id": ID,
        "user_city": "string",
        "acquisition_channel": "string",
        "restaurant_id": ID,
        "order_timestamp": TIME,
        "status": "string",
        "platform": "string",
        "quantity": "int",
        "unit_price": MONEY,
        "item_revenue": "decimal(21,2)",
        "order_revenue": MONEY,
        "exp_variant": "string",
        "assigned_at": TIME,
        "exposed_at": TIME,
        "is_exp_exposed": "int",
    },
)
USER_HISTORY = "dim_users_history"
MONTH_COLUMN = "order_month"
STORED_FACT_SCHEMA = f"{FACT.schema}, {MONTH_COLUMN} int"
_STORAGE_ORDER = (
    MONTH_COLUMN,
    "status",
    "order_timestamp",
    "user_id",
    "order_id",
    "item_id",
)

# Operations during which the fact table is incomplete.
BUILD = "build of the fact"
BACKFILL = "backfill of the fact"
LOAD = "load into the fact"

# A month key such as 202403, or None for lines whose order has no timestamp.
Month = int | None


def build_fact(
    tables: Mapping[Table, DataFrame],
    experiment: str = MAIN_EXPERIMENT,
    aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Build the denormalized fact: one row per order line with a matching order of any status.

    Lookups are left joins, so unmatched lines are kept with nulls. Only a user's earliest
    assignment and exposure are used, so duplicates cause no fan-out. `order_revenue` repeats on
    each line of an order: sum `item_revenue`, or take `order_revenue` once per order.

    User attributes are combined first and joined once, to orders rather than lines. Broadcast
    joins are applied last so that their columns are never shuffled.
    """
    broadcast_lookups = {}

    def join_or_defer_lookup(rows: DataFrame, table: Table, column: str) -> DataFrame:
        lookup_df = tables[table].select(table.key, column)
        if not is_broadcastable(lookup_df):
            return skew_join(rows, lookup_df, table.key)
        broadcast_lookups[table.key] = lookup_df
        return rows

    lines = join_or_defer_lookup(tables[ITEMS].select(*ITEMS.columns), PRODUCTS, "name")
    orders = join_or_defer_lookup(stg_orders(tables[ORDERS]), RESTAURANTS, "category")
    orders = skew_join(
        orders, build_user_profiles(tables, experiment, aliases), "user_id"
    )
    lines = skew_join(lines, orders, "order_id", "inner")
    for join_key, lookup_df in broadcast_lookups.items():
        lines = skew_join(lines, lookup_df, join_key)
    return select_fact_columns(lines.selectExpr("*", ITEM_REVENUE))


def build_user_profiles(
    tables: Mapping[Table, DataFrame], experiment: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Return one row for each user who has an account, an assignment or an exposure."""
    experiment_records = first_assignments_and_exposures(
        tables[ASSIGNMENTS], tables[EXPOSURES], experiment
    )
    users = stg_users(tables[USERS], aliases)
    return users.join(experiment_records.drop("experiment_name"), "user_id", "full")


def select_fact_columns(joined_df: DataFrame) -> DataFrame:
    """Project order lines, already joined to their orders and all lookups, to the fact schema."""
    column_renames = {
        "name": "product_name",
        "category": "restaurant_category",
        "clean_city": "user_city",
        "price": "unit_price",
        "variant": "exp_variant",
    }
    flagged_df = joined_df.withColumn("is_exp_exposed", is_exposed())
    return flagged_df.withColumnsRenamed(column_renames).select(*FACT.columns)


def write_dim_users(
    warehouse: Warehouse, users: DataFrame, aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """Overwrite the user dimension, even if `users` is empty, and read it back."""
    dim_users = warehouse.replace(MARTS, DIM_USERS.name, stg_users(users, aliases))
    warehouse.register(MARTS, DIM_USERS.name, DIM_USERS.schema)
    return dim_users


def write_fact(warehouse: Warehouse, fact: DataFrame) -> None:
    """Overwrite the entire fact table, dropping month partitions that are absent from `fact`."""
    lines = in_storage_order(fact)
    with changing_fact(warehouse, BUILD):
        warehouse.replace_partitions(MARTS, FACT.name, lines, MONTH_COLUMN)
        warehouse.progress.end(BACKFILL, LOAD)


@contextmanager
def changing_fact(warehouse: Warehouse, work: str) -> Iterator[None]:
    """Unpublish the fact table while `work` runs. It stays unpublished on failure."""
    unpublish_fact(warehouse, work)
    yield
    publish_fact(warehouse, work)


def unpublish_fact(warehouse: Warehouse, work: str) -> None:
    warehouse.unregister(MARTS, FACT.name)
    warehouse.progress.begin(work)


def publish_fact(warehouse: Warehouse, *completed_operations: str) -> None:
    warehouse.progress.end(*completed_operations)
    is_complete = warehouse.progress.unfinished().isdisjoint((BUILD, BACKFILL, LOAD))
    if is_complete and warehouse.exists(MARTS, FACT.name):
        _register_fact(warehouse)


def register(warehouse: Warehouse) -> None:
    warehouse.register(MARTS, DIM_USERS.name, DIM_USERS.schema)
    _register_fact(warehouse)


def write_order_lines(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Write order lines without lookups, partitioned and sorted like the fact; read them back."""
    lines = skew_join(stg_order_items(items), stg_orders(orders), "order_id", "inner")
    lines = lines.select([name for name in FACT.columns if name in lines.columns])
    return warehouse.replace_partitions(
        MARTS, "order_lines", in_storage_order(lines), MONTH_COLUMN
    )


def replace_months(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite only the fact table's month partitions that are present in `lines`."""
    sorted_lines = lines.sortWithinPartitions(*_STORAGE_ORDER)
    sorted_lines.write.option("partitionOverwriteMode", "dynamic").parquet(
        warehouse.path(MARTS, FACT.name),
        "overwrite",
        partitionBy=MONTH_COLUMN,
        compression=COMPRESSION,
    )


def clear_month(warehouse: Warehouse, month: Month) -> None:
    """Remove a month from the fact table by overwriting its partition, leaving no data files."""
    partition_path = f"{FACT.name}/{MONTH_COLUMN}={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"
    warehouse.replace_partitions(
        MARTS,
        partition_path,
        empty_dataframe(warehouse.spark, STORED_FACT_SCHEMA),
        MONTH_COLUMN,
    )


def has_fact(warehouse: Warehouse) -> bool:
    """Return whether the fact table exists. Raise `UnfinishedError` if it is incomplete."""
    warehouse.require_finished(BUILD, BACKFILL, LOAD)
    return warehouse.exists(MARTS, FACT.name)


def read_fact_unchecked(warehouse: Warehouse) -> DataFrame:
    """Read the fact table without a completeness check, for jobs that are still writing it."""
    return warehouse.read_or_empty(MARTS, FACT.name, STORED_FACT_SCHEMA)


def read_fact(
    warehouse: Warehouse,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Read the fact table and apply `filter_time_range`. Fail if the table is incomplete."""
    warehouse.require_finished(BUILD, BACKFILL, LOAD)
    return filter_time_range(read_fact_unchecked(warehouse), start, end)


def filter_time_range(
    lines: DataFrame, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    """Filter `lines` from `start` (inclusive) to `end` (exclusive); either bound may be None.

    Partition pruning limits the scan to the months that overlap the range.
    """
    order_ts = F.col("order_timestamp")
    month = F.col(MONTH_COLUMN)
    if start:
        lower_bound = timestamp_ntz_literal(start)
        lines = lines.where(
            (order_ts >= lower_bound) & (month >= month_key(lower_bound))
        )
    if end:
        upper_bound = timestamp_ntz_literal(end) - F.expr("INTERVAL 1 MICROSECOND")
        lines = lines.where(
            (order_ts <= upper_bound) & (month <= month_key(upper_bound))
        )
    return lines


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH_COLUMN, month_key("order_timestamp"))


def ordered_in_months(months: Collection[Month]) -> Column:
    """Build a filter for orders in `months`, as timestamp ranges for Parquet predicate pushdown."""
    order_ts = F.col("order_timestamp")
    condition = F.lit(False)
    for month in months:
        if month is None:
            condition |= order_ts.isNull()
        else:
            start = timestamp_ntz_literal(date(*divmod(month, 100), 1))
            condition |= (order_ts >= start) & (
                order_ts < start + F.expr("INTERVAL 1 MONTH")
            )
    return condition


def in_month_partitions(months: Collection[Month]) -> Column:
    """Build a partition filter that matches any of `months`."""
    in_months = F.col(MONTH_COLUMN).isin(
        [month for month in months if month is not None]
    )
    return in_months | F.isnull(MONTH_COLUMN) if None in months else in_months


def collect_months(rows: DataFrame) -> set[Month]:
    return {row[MONTH_COLUMN] for row in rows.select(MONTH_COLUMN).distinct().collect()}


def in_storage_order(lines: DataFrame) -> DataFrame:
    """Add the month column and sort within partitions to enable data skipping by status and time.

    Each task sorts its own rows and writes one file per month. Repartitioning by month first would
    produce fewer files, but shuffle more bytes than all the joins combined.
    """
    return with_month(lines).sortWithinPartitions(*_STORAGE_ORDER)


def _register_fact(warehouse: Warehouse) -> None:
    warehouse.register(MARTS, FACT.name, STORED_FACT_SCHEMA, partition_by=MONTH_COLUMN)
