"""Incrementally update the fact table by rewriting only the affected month partitions."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.files import MarkerFileSet
from ordermill.operators.joins import union_by_name
from ordermill.operators.keys import KeySet
from ordermill.plans import marts, raw
from ordermill.plans.blueprint import WarehouseConfig
from ordermill.plans.marts import FACT, MONTH_COLUMN, Month
from ordermill.scratch import drop_materialized, materialize_table
from ordermill.sources.logged import LoggedTable
from ordermill.sources.schemas import (
    ASSIGNMENTS,
    CHANGE_LOGS,
    EXPOSURES,
    ITEMS,
    OPERATIONAL_TABLES,
    ORDERS,
    USERS,
    Table,
)
from ordermill.sources.warehouse import MARTS, Warehouse

logger = logging.getLogger(__name__)

Tables = Mapping[Table, DataFrame]

_INITIAL_BUILD = "initial build"


class IncrementalFact:
    """A fact table built from `extracts` and updated by loads of order, line and user changes.

    Each load rebuilds only the affected orders from current source rows, so the table always
    matches a full rebuild. It scans the fact table's key columns once and reads full rows only
    from those orders' month partitions. Change logs and progress markers are stored in the table
    directory, so a full refresh from newer extracts clears them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        extracts: Tables,
        config: WarehouseConfig | None = None,
    ):
        self._warehouse = warehouse
        self._extracts = extracts
        self._blueprint = config or WarehouseConfig()
        self._applied = self._ledger("_loads")

    def build(self) -> None:
        """Build the fact table from the extracts, unless the initial build has already completed."""
        if _INITIAL_BUILD not in self._applied:
            marts.write_fact(self._warehouse, self._build_fact(self._extracts))
            self._applied.record(_INITIAL_BUILD)

    def has_applied(self, load_name: str) -> bool:
        return (
            load_name in self._applied
            and marts.LOAD not in self._warehouse.progress.unfinished()
        )

    def apply(
        self, load_name: str, changes: Tables, unlogged_users: DataFrame | None = None
    ) -> set[Month]:
        """Idempotently apply a load of per-table change rows and return the rewritten months.

        Also rebuilds the order lines of `unlogged_users`, whose rows changed outside the change log.

        Changes and months are recorded before the fact table is modified. If a load is interrupted,
        the next one picks up its changes and fully rebuilds its months, regardless of their state.
        """
        self.build()
        if self.has_applied(load_name):
            return set()
        load_no = len(self._applied.names())
        with marts.changing_fact(self._warehouse, marts.LOAD):
            for table, df in changes.items():
                self._logged(table).append(df, load_no)
            month_markers = self._ledger(f"_months/{load_no}")
            interrupted_months = set(map(json.loads, month_markers.names()))

            fact = marts.read_fact_unchecked(self._warehouse)
            affected_orders = materialize_table(
                self._touched(fact, load_no, interrupted_months, unlogged_users)
            )
            order_keys = KeySet(affected_orders.select("order_id"))
            rebuilt_lines = materialize_table(self._current_lines(order_keys))
            candidate_lines = fact.where(
                marts.in_month_partitions(
                    marts.collect_months(affected_orders.where("is_stored"))
                )
            )
            old_hashes = order_keys.select(_hash_lines(candidate_lines))
            months = interrupted_months | _find_changed_months(
                old_hashes, _hash_lines(rebuilt_lines)
            )
            for month in months:
                month_markers.record(json.dumps(month))
            if months:
                self._rewrite(months, order_keys.reject(fact), rebuilt_lines)
            self._applied.record(
                load_name
                if load_name not in self._applied
                else f"{load_name}, load {load_no}"
            )
        drop_materialized(affected_orders, rebuilt_lines)
        logger.info("Load '%s' rewrote %d months", load_name, len(months))
        return months

    def _touched(
        self,
        fact: DataFrame,
        load_no: int,
        months: set[Month],
        unlogged_users: DataFrame | None,
    ) -> DataFrame:
        """Return the orders a load may affect, plus all orders in `months`, with their stored month."""
        changes_by_key = {
            table.key: self._logged(table).log().where(F.col("load_no") == load_no)
            for table in CHANGE_LOGS
        }
        order_id_sources = [changes_by_key["order_id"], changes_by_key["item_id"]]
        if months:
            all_orders = self._declared(ORDERS, self._logged(ORDERS).current())
            order_id_sources.append(all_orders.where(marts.ordered_in_months(months)))
        changes_by_key["order_id"] = union_by_name(
            df.select("order_id") for df in order_id_sources
        )
        if unlogged_users is not None:
            changes_by_key["user_id"] = union_by_name(
                [changes_by_key["user_id"], unlogged_users]
            )
        fact_keys = fact.select(*changes_by_key, MONTH_COLUMN)
        for key, df in changes_by_key.items():
            fact_keys = KeySet(df.select(key)).mark(fact_keys, f"by_{key}")
        flagged_orders = fact_keys.select(
            "order_id",
            MONTH_COLUMN,
            F.coalesce(*(f"by_{key}" for key in changes_by_key)).alias("is_stored"),
        )
        return union_by_name(
            [flagged_orders.where("is_stored"), changes_by_key["order_id"]]
        ).distinct()

    def _current_lines(self, order_keys: KeySet) -> DataFrame:
        """Rebuild the fact rows of the given orders from current source data."""
        tables = dict(self._extracts)
        tables[ORDERS] = materialize_table(self._logged(ORDERS).current_of(order_keys))
        tables[ITEMS] = self._logged(ITEMS).current_of(order_keys)
        user_keys = KeySet(tables[ORDERS].select("user_id"))
        tables[USERS] = self._logged(USERS).current_of(user_keys)
        for log_table in (ASSIGNMENTS, EXPOSURES):
            tables[log_table] = user_keys.select(tables[log_table])
        return marts.with_month(self._build_fact(tables))

    def _rewrite(
        self, months: set[Month], unchanged_lines: DataFrame, rebuilt_lines: DataFrame
    ) -> None:
        """Overwrite the partitions for `months`, copying unchanged lines without a shuffle."""
        unchanged_lines, rebuilt_lines = (
            lines.where(marts.in_month_partitions(months))
            for lines in (unchanged_lines, rebuilt_lines)
        )
        empty_months = months - marts.collect_months(rebuilt_lines)
        empty_months -= marts.collect_months(
            unchanged_lines.where(marts.in_month_partitions(empty_months))
        )
        marts.replace_months(
            self._warehouse,
            unchanged_lines.unionByName(marts.in_storage_order(rebuilt_lines)),
        )
        for month in empty_months:
            marts.clear_month(self._warehouse, month)

    def _build_fact(self, tables: Tables) -> DataFrame:
        conformed_tables = {
            table: self._declared(table, df) for table, df in tables.items()
        }
        return marts.build_fact(
            conformed_tables, self._blueprint.experiment, self._blueprint.aliases
        )

    def _declared(self, table: Table, df: DataFrame) -> DataFrame:
        return df.selectExpr(self._blueprint.restored(table))

    def _logged(self, table: Table) -> LoggedTable:
        log_name = f"{FACT.name}/_changes/{table.name}"
        return LoggedTable(
            table, self._extracts[table], self._warehouse, MARTS, log_name
        )

    def _ledger(self, folder: str) -> MarkerFileSet:
        return MarkerFileSet(
            self._warehouse.spark, self._warehouse.path(MARTS, f"{FACT.name}/{folder}")
        )


class RefreshedFact(IncrementalFact):
    """A fact table built by a refresh. Reads from the raw tables and appends changes to them."""

    def __init__(self, warehouse: Warehouse, config: WarehouseConfig):
        raw_tables = {
            table: raw.open_raw_table(warehouse, config.delivered(table)).loaded
            for table in OPERATIONAL_TABLES
        }
        super().__init__(warehouse, raw_tables, config)

    def build(self) -> None:
        self._warehouse.require_finished(marts.BUILD, marts.BACKFILL)

    def _logged(self, table: Table) -> LoggedTable:
        return raw.open_raw_table(self._warehouse, self._blueprint.delivered(table))


def _hash_lines(lines: DataFrame) -> DataFrame:
    """Return each line's order id, month and row `hash`.

    xxhash64 skips nulls, so a null flag for each column is hashed too.
    """
    columns = [F.col(name).cast(dtype) for name, dtype in FACT.columns.items()]
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return lines.select("order_id", MONTH_COLUMN, row_hash.alias("hash"))


def _find_changed_months(old_hashes: DataFrame, new_hashes: DataFrame) -> set[Month]:
    """Return the months whose row count or hash sum differs between two `_hash_lines` results."""
    checksum = F.struct(F.count("*"), F.sum(F.col("hash").cast("decimal(38,0)")))
    before, after = (
        dict(df.groupBy(MONTH_COLUMN).agg(checksum).collect())
        for df in (old_hashes, new_hashes)
    )
    return {month for month in before | after if before.get(month) != after.get(month)}
