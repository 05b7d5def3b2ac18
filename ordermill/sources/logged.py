"""A merge-on-read table, stored as its last full load plus a log of subsequent changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.changes import apply_changes
from ordermill.operators.joins import semi_join, anti_join, union_by_name
from ordermill.operators.keys import KeySet
from ordermill.scratch import materialize_table
from ordermill.sources.schemas import Table
from ordermill.sources.warehouse import Warehouse, empty_dataframe


@dataclass(frozen=True)
class LoggedTable:
    """A snapshot (`loaded`) overridden per key by the change with the highest `change_id`.

    An upsert only appends to the change log (table `log_name` in `layer`), so its cost does not
    depend on the size of the table. The next full load truncates the log.
    """

    table: Table
    loaded: DataFrame
    warehouse: Warehouse
    layer: str
    log_name: str

    @property
    def log_schema(self) -> str:
        return f"load_no int, change_id bigint, {self.table.schema}"

    def log(self) -> DataFrame:
        return self.warehouse.read_or_empty(self.layer, self.log_name, self.log_schema)

    def has_changes(self) -> bool:
        return (
            self.warehouse.exists(self.layer, self.log_name)
            and not self.log().isEmpty()
        )

    def append(self, changes: DataFrame, load_no: int) -> None:
        """Append the changes whose `change_id` is not already in the log."""
        new_changes = anti_join(changes, self.log(), "change_id")
        log_rows = new_changes.select(
            F.lit(load_no).alias("load_no"), "change_id", *self.table.columns
        )
        self.warehouse.append(self.layer, self.log_name, log_rows)

    def forget_changes(self) -> None:
        if self.has_changes():
            empty_log = empty_dataframe(self.warehouse.spark, self.log_schema)
            self.warehouse.replace(self.layer, self.log_name, empty_log)

    def current(self) -> DataFrame:
        if not self.has_changes():
            return self.loaded
        return apply_changes(self.loaded, self.log(), self.table.key)

    def current_of(self, key_set: KeySet) -> DataFrame:
        """Return the current rows matching `key_set`, merging only the changes to those rows."""
        key, log = self.table.key, self.log()
        snapshot = key_set.select(self.loaded)
        changes = key_set.select(log)
        if key_set.columns != [key]:
            # A later change may have updated the filter columns so that the row no longer matches.
            snapshot = materialize_table(snapshot)
            changes = semi_join(log, union_by_name([snapshot, changes]), key)
        return key_set.select(apply_changes(snapshot, changes, key))
