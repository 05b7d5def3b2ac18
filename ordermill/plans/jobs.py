"""Jobs that build and maintain the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.cities import CITY_ALIASES
from ordermill.functions.orders import is_completed
from ordermill.functions.times import TimestampLike
from ordermill.job import job
from ordermill.operators.changes import compact_log
from ordermill.operators.joins import union_by_name
from ordermill.plans import (
    loads,
    marts,
    raw,
    reconciliation,
    refresh,
    sql_models,
    staging,
    upkeep,
)
from ordermill.plans.backfill import MONTHS_PER_STEP, FactBackfill
from ordermill.plans.blueprint import WarehouseConfig
from ordermill.plans.experiment_logs import MAIN_EXPERIMENT
from ordermill.plans.history import build_user_history
from ordermill.plans.incremental import IncrementalFact
from ordermill.scratch import materialize_table
from ordermill.sources.extracts import Extracts
from ordermill.sources.jdbc import READERS
from ordermill.sources.layouts import Layout
from ordermill.sources.schemas import (
    CHANGE_LOGS,
    ITEMS,
    OPERATIONAL_TABLES,
    ORDER_CHANGES,
    ORDERS,
    USER_CHANGES,
    USERS,
    operational_table,
)
from ordermill.sources.warehouse import MARTS, RAW, Warehouse


@job
def warehouse_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    experiment: str | None = None,
    aliases: Mapping[str, str] | None = None,
    readers: int = READERS,
    prefix: str = "",
) -> DataFrame:
    """Rebuild raw tables, staging views and marts, and report their row counts and revenue.

    `source` is a directory of extracts, or a JDBC URL read over `readers` connections. `experiment`
    and `aliases` default to the values used in the last refresh.
    """
    store = Warehouse(spark, warehouse, prefix)
    refresh.refresh(store, source, experiment, aliases, readers)
    return reconciliation.control_totals(store)


@job
def warehouse_reopen(
    spark: SparkSession,
    source: str | None = None,
    warehouse: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Register an existing warehouse's tables and views, and reconcile its layers by month.

    Fails if the warehouse is missing or incomplete. `source` is only used to populate a trial
    warehouse when `warehouse` is not given.
    """
    store = Warehouse(spark, warehouse, prefix)
    if not warehouse:
        refresh.refresh(Warehouse(spark, store.root, f"{store.prefix}earlier_"), source)
    refresh.reopen(store)
    return reconciliation.monthly_totals(store)


@job
def warehouse_incremental_update(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    cutoffs: Sequence[TimestampLike] = ("2024-07-03", "2024-07-06"),
    prefix: str = "",
) -> DataFrame:
    """Apply the change logs to every layer, and report sales by channel after each load.

    The logs are split into loads at the arrival time `cutoffs`. Load 0 is the initial state. Full
    extracts are read only if the warehouse was never refreshed or its last refresh is incomplete.
    """
    tables = Extracts(spark, source)
    store = Warehouse(spark, warehouse, prefix)
    if (
        not refresh.was_refreshed(store)
        or refresh.REFRESH in store.progress.unfinished()
    ):
        refresh.refresh(store, source)
    else:
        upkeep.resume_delivery(store)
        refresh.reopen(store)
    change_logs = {
        table: tables.as_delivered(log) for table, log in CHANGE_LOGS.items()
    }
    totals = [materialize_table(reconciliation.channel_totals(store))]
    for period_filter in loads.arrival_periods(cutoffs).values():
        upkeep.apply_delivery(
            store,
            {table: log.where(period_filter) for table, log in change_logs.items()},
        )
        totals.append(materialize_table(reconciliation.channel_totals(store)))
    return union_by_name(
        df.select(F.lit(load_no).alias("load_no"), "*")
        for load_no, df in enumerate(totals)
    )


@job
def warehouse_migration(
    spark: SparkSession,
    source: str,
    warehouse: str,
    table: str = ORDERS.name,
    renamed: Mapping[str, str] | None = None,
    retyped: Mapping[str, Sequence[str]] | None = None,
    added: Mapping[str, str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Handle a source table's schema changes in staging, preserving the mart schemas.

    `renamed` maps old column names to new ones, `retyped` maps old names to the new type and a SQL
    expression for the old value, and `added` maps new names to types. Later refreshes expect the
    new schema.
    """
    store = Warehouse(spark, warehouse, prefix)
    declared_table = operational_table(table)
    layout = Layout(renamed or {}, retyped or {}, added or {})
    [extract] = refresh.read_source(
        store, source, [layout.delivered(declared_table)]
    ).values()
    refresh.migrate(store, declared_table, layout, extract)
    return reconciliation.control_totals(store)


@job
def erase_users(
    spark: SparkSession, source: str, warehouse: str, prefix: str = ""
) -> DataFrame:
    """Erase users' profiles and experiment records from every layer, and keep their orders.

    `source` is a Parquet table with the `user_id` of each erasure request.
    """
    return upkeep.erase_and_report(
        Warehouse(spark, warehouse, prefix), spark.read.parquet(source)
    )


@job
def raw_full_load(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    readers: int = READERS,
    prefix: str = "",
) -> DataFrame:
    """Load the seven operational tables into the raw layer; count loaded and quarantined rows."""
    store = Warehouse(spark, warehouse, prefix)
    refresh.load_raw_layer(store, source, readers)
    return raw.count_load_outcomes(store, OPERATIONAL_TABLES)


@job
def stg_users(
    spark: SparkSession, source: str, aliases: Mapping[str, str] = CITY_ALIASES
) -> DataFrame:
    """Stage users: normalize free-text city names to their canonical form."""
    return staging.stg_users(Extracts(spark, source)[USERS], aliases)


@job
def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Stage orders: keep all statuses and rename the order total to `order_revenue`."""
    return staging.stg_orders(Extracts(spark, source)[ORDERS])


@job
def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Stage order lines: add `item_revenue`."""
    return staging.stg_order_items(Extracts(spark, source)[ITEMS])


@job
def staging_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the staging views, and query them for order and line totals by city and status."""
    tables = Extracts(spark, source)
    staging.register_session_views(
        {table: tables[table] for table in (USERS, ORDERS, ITEMS)}
    )
    return spark.sql(staging.CITY_STATUS_TOTALS)


@job
def dim_users(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    aliases: Mapping[str, str] = CITY_ALIASES,
    prefix: str = "",
) -> DataFrame:
    """Rebuild the user dimension with normalized city names."""
    users = Extracts(spark, source)[USERS]
    return marts.write_dim_users(Warehouse(spark, warehouse, prefix), users, aliases)


@job
def dim_users_history(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    aliases: Mapping[str, str] = CITY_ALIASES,
) -> DataFrame:
    """Rebuild the SCD Type 2 user dimension, with one version per city or channel change."""
    tables = Extracts(spark, source)
    history = build_user_history(tables[USERS], tables[USER_CHANGES], aliases)
    return Warehouse(spark, warehouse).replace(MARTS, marts.USER_HISTORY, history)


@job
def fct_order_items(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    experiment: str = MAIN_EXPERIMENT,
    aliases: Mapping[str, str] = CITY_ALIASES,
    prefix: str = "",
) -> DataFrame:
    """Rebuild the denormalized order-line fact table, partitioned by month."""
    tables = Extracts(spark, source)
    store = Warehouse(spark, warehouse, prefix)
    marts.write_fact(store, marts.build_fact(tables.operational(), experiment, aliases))
    return marts.read_fact(store).drop(marts.MONTH_COLUMN)


@job
def fact_range_scan(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    start: TimestampLike | None = "2024-03-15 00:00",
    end: TimestampLike | None = "2024-05-10 12:00",
) -> DataFrame:
    """Read completed order lines in a time range from the fact table, using partition pruning.

    If there is no fact table, the order lines in `source` are first written to monthly partitions,
    without lookup columns. Fails if the fact table is incomplete.
    """
    tables = Extracts(spark, source)
    store = Warehouse(spark, warehouse)
    if marts.has_fact(store):
        lines = marts.read_fact(store)
    else:
        lines = marts.write_order_lines(store, tables[ORDERS], tables[ITEMS])
    completed_lines = marts.filter_time_range(lines, start, end).where(is_completed())
    return completed_lines.select(
        "item_id",
        "order_id",
        "product_id",
        "user_id",
        "order_timestamp",
        "item_revenue",
    )


@job
def fact_backfill(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    experiment: str = MAIN_EXPERIMENT,
    aliases: Mapping[str, str] = CITY_ALIASES,
    runs: int = 2,
    months_per_step: int = MONTHS_PER_STEP,
    prefix: str = "",
) -> DataFrame:
    """Backfill the fact table, oldest month first, skipping completed months.

    The months are split across `runs` runs. Each run stops after its share and the next resumes
    from the stored checkpoint, as it would after a failure.
    """
    tables = Extracts(spark, source)
    store = Warehouse(spark, warehouse, prefix)
    backfill = FactBackfill(
        store, tables.operational(), experiment, aliases, months_per_step
    )
    for run_no in range(1, runs + 1):
        backfill.run(run_no, until=len(backfill.months) * run_no // runs)
    return backfill.report()


@job
def fact_incremental_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    experiment: str = MAIN_EXPERIMENT,
    aliases: Mapping[str, str] = CITY_ALIASES,
    prefix: str = "",
) -> DataFrame:
    """Update the fact table from the order and line change logs, then from the user change log.

    A refreshed warehouse reuses its fact table, experiment and aliases, and validates changes the
    same way as extracts. Otherwise, the first run builds the fact table from the extracts as is,
    and later runs expect the same extracts. Rebuild the fact table when new extracts arrive.
    """
    tables = Extracts(spark, source)
    store = Warehouse(spark, warehouse, prefix)
    for changed_tables in ((ORDERS, ITEMS), (USERS,)):
        if refresh.was_refreshed(store):
            upkeep.apply_delivery(
                store, {t: tables.as_delivered(CHANGE_LOGS[t]) for t in changed_tables}
            )
        else:
            changes = {table: tables[CHANGE_LOGS[table]] for table in changed_tables}
            fact = IncrementalFact(
                store, tables.operational(), WarehouseConfig(experiment, aliases)
            )
            fact.apply(loads.content_fingerprint(changes), changes)
    return marts.read_fact(store).select(
        "item_id",
        "order_id",
        "product_id",
        "user_id",
        marts.MONTH_COLUMN,
        "status",
        "acquisition_channel",
        "item_revenue",
        "order_revenue",
    )


@job
def orders_latest_by_key(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Compact the order change log into a table with the latest record for each order."""
    versions = Extracts(spark, source)[ORDER_CHANGES].select(
        *ORDERS.columns, "change_id"
    )
    return Warehouse(spark, warehouse).replace(
        RAW, "latest_order_changes", compact_log(versions, ORDERS.key)
    )


@job
def orders_apply_changes(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    cutoffs: Sequence[TimestampLike] = ("2024-07-04",),
) -> DataFrame:
    """Upsert order changes into the target table, in loads split at the arrival time `cutoffs`."""
    tables = Extracts(spark, source)
    path = Warehouse(spark, warehouse).path(RAW, "current_orders")
    target = loads.open_tracked_table(spark, path, ORDERS)
    loads.seed(target, tables[ORDERS])
    loads.apply_loads(target, loads.split_by_arrival(tables[ORDER_CHANGES], cutoffs))
    return target.read()


@job
def custom_model_run(
    spark: SparkSession,
    source: str | None = None,
    warehouse: str | None = None,
    models: str | Path = sql_models.EXAMPLE_MODELS,
    prefix: str = "",
) -> DataFrame:
    """Run a directory of SQL models against all three layers, and count rows downstream of raw.

    The warehouse is first refreshed from `source` if given; otherwise it is reopened as is.
    """
    store = Warehouse(spark, warehouse, prefix)
    if source:
        refresh.refresh(store, source)
    else:
        refresh.reopen(store)
    sql_models.apply_models(store, models)
    return sql_models.count_model_rows(store)
