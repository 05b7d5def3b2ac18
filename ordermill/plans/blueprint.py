"""Build configuration, persisted in the warehouse for later refreshes and other sessions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from ordermill import files
from ordermill.functions.cities import CITY_ALIASES
from ordermill.plans.experiment_logs import MAIN_EXPERIMENT
from ordermill.sources.layouts import Layout
from ordermill.sources.schemas import Table
from ordermill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class WarehouseConfig:
    """The fact table's experiment, the city aliases, and source layouts keyed by table name."""

    experiment: str = MAIN_EXPERIMENT
    aliases: Mapping[str, str] = field(default_factory=lambda: dict(CITY_ALIASES))
    layouts: Mapping[str, Layout] = field(default_factory=dict)

    @classmethod
    def of(cls, warehouse: Warehouse) -> WarehouseConfig:
        """Load the latest saved config, or return the defaults if none exists."""
        versions = _config_ledger(warehouse).names()
        if not versions:
            return cls()
        settings = json.loads(
            files.read_text(warehouse.spark, f"{_folder(warehouse)}/{versions[-1]}")
        )
        layouts = {
            name: Layout(**layout) for name, layout in settings.pop("layouts").items()
        }
        return cls(**settings, layouts=layouts)

    def save(self, warehouse: Warehouse) -> None:
        filename = f"{len(_config_ledger(warehouse).names()):09d}.json"
        layouts = {table: vars(layout) for table, layout in self.layouts.items()}
        config_json = json.dumps({**vars(self), "layouts": layouts}, default=dict)
        files.write_bytes(
            warehouse.spark, f"{_folder(warehouse)}/{filename}", config_json.encode()
        )
        _config_ledger(warehouse).record(filename)

    def revised(self, **overrides) -> WarehouseConfig:
        """Return a copy with `overrides` applied, ignoring any that are None."""
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    def delivered(self, table: Table) -> Table:
        return self.layout(table).delivered(table)

    def restored(self, table: Table) -> list[str]:
        return self.layout(table).restored(table)

    def layout(self, table: Table) -> Layout:
        return self.layouts.get(table.name, Layout())


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_blueprints"


def _config_ledger(warehouse: Warehouse) -> files.MarkerFileSet:
    return files.MarkerFileSet(warehouse.spark, _folder(warehouse))
