"""Run a full refresh of the warehouse, or reopen a previously refreshed one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ordermill.plans import marts, raw
from ordermill.plans.blueprint import WarehouseConfig
from ordermill.plans.staging import create_warehouse_views
from ordermill.sources.extracts import Extracts
from ordermill.sources.jdbc import READERS, Database
from ordermill.sources.layouts import Layout
from ordermill.sources.schemas import OPERATIONAL_TABLES, USERS, Table
from ordermill.sources.warehouse import MARTS, RAW, STAGING, Warehouse

REFRESH = "refresh"
DELIVERY = "delivery of changes"
ERASURE = "erasure of users"
MIGRATION = "migration"


def read_source(
    warehouse: Warehouse,
    source: str,
    tables: list[Table],
    readers: int = READERS,
) -> dict[Table, DataFrame]:
    """Read `tables` as is from `source`, a directory of extracts or a JDBC URL."""
    if str(source).startswith("jdbc:"):
        database = Database.from_environment(warehouse.spark, source, readers)
        extracts = database.copy_to(warehouse, *tables)
    else:
        extracts = Extracts(warehouse.spark, source)
    return {table: extracts.as_delivered(table) for table in tables}


def load_raw_layer(warehouse: Warehouse, source: str, readers: int = READERS) -> None:
    """Load all operational tables from `source`, using the configured source schemas."""
    tables = list(map(WarehouseConfig.of(warehouse).delivered, OPERATIONAL_TABLES))
    raw.land_tables(warehouse, read_source(warehouse, source, tables, readers))


def refresh(
    warehouse: Warehouse,
    source: str,
    experiment: str | None = None,
    aliases: Mapping[str, str] | None = None,
    readers: int = READERS,
) -> None:
    """Rebuild raw tables, staging views and marts, in that order.

    `experiment` and `aliases` default to the values used in the last refresh. The first failing
    step aborts the run with its error. Every step overwrites its output, so a rerun completes the
    warehouse regardless of where the previous run stopped.
    """
    config = WarehouseConfig.of(warehouse).revised(
        experiment=experiment, aliases=aliases
    )
    warehouse.claim_names(RAW, STAGING, MARTS)
    tables = list(map(config.delivered, OPERATIONAL_TABLES))
    _rebuild(
        warehouse, config, read_source(warehouse, source, tables, readers), REFRESH
    )
    warehouse.progress.end(DELIVERY, ERASURE, MIGRATION)


def migrate(
    warehouse: Warehouse, table: Table, layout: Layout, extract: DataFrame
) -> None:
    """Migrate a refreshed warehouse to the new source schema of `table`, described by `layout`.

    The raw table is reloaded from `extract` with the new column names and types. Its staging view
    keeps the old columns and gains the added ones, so the marts are rebuilt with the same schemas.
    An extract with missing columns or no valid rows is rejected before anything is modified. An
    empty extract is accepted only if the raw table is also empty.
    """
    config = load_refreshed_config(warehouse, resuming=MIGRATION)
    config = config.revised(layouts={**config.layouts, table.name: layout})
    source_table = config.delivered(table)
    valid_df, _ = raw.validate(extract, source_table)
    if valid_df.isEmpty() and not (
        extract.isEmpty() and warehouse.read(RAW, table.name).isEmpty()
    ):
        raise ValueError(f"No row of the extract of {table.name} fits the new layout")
    _rebuild(warehouse, config, {source_table: extract}, MIGRATION)


def reopen(warehouse: Warehouse) -> None:
    """Register all tables and views of a refreshed warehouse without modifying any data."""
    config = load_refreshed_config(warehouse)
    warehouse.require_finished()
    register_layers(warehouse, config)


def was_refreshed(warehouse: Warehouse) -> bool:
    return warehouse.progress.was_begun(REFRESH)


def load_refreshed_config(
    warehouse: Warehouse, resuming: str | None = None
) -> WarehouseConfig:
    """Load the warehouse config. Fail if no refresh has run or the last one is incomplete."""
    if not was_refreshed(warehouse):
        raise FileNotFoundError(f"No warehouse has been refreshed at {warehouse.root}")
    warehouse.require_finished(*{REFRESH, MIGRATION} - {resuming})
    warehouse.claim_names(RAW, STAGING, MARTS)
    return WarehouseConfig.of(warehouse)


def register_layers(warehouse: Warehouse, config: WarehouseConfig) -> None:
    for table in OPERATIONAL_TABLES:
        raw.register(warehouse, config.delivered(table))
    create_warehouse_views(warehouse, config)
    marts.register(warehouse)


def read_with_declared_schema(
    warehouse: Warehouse, config: WarehouseConfig, table: Table
) -> DataFrame:
    """Read the current raw rows of `table`, mapped from the source schema to the declared one."""
    df = raw.read_raw(warehouse, config.delivered(table))
    return df.selectExpr(config.restored(table))


def _rebuild(
    warehouse: Warehouse,
    config: WarehouseConfig,
    extracts: Mapping[Table, DataFrame],
    operation: str,
) -> None:
    for table, extract in extracts.items():
        raw.require_columns(extract, table)
    with warehouse.progress.during(operation):
        config.save(warehouse)
        raw.land_tables(warehouse, extracts)
        for table in map(config.delivered, OPERATIONAL_TABLES):
            if all(table.name != loaded_table.name for loaded_table in extracts):
                raw.register(warehouse, table)
        create_warehouse_views(warehouse, config)
        tables = {
            table: read_with_declared_schema(warehouse, config, table)
            for table in OPERATIONAL_TABLES
        }
        marts.write_dim_users(warehouse, tables[USERS], config.aliases)
        fact = marts.build_fact(tables, config.experiment, config.aliases)
        marts.write_fact(warehouse, fact)
