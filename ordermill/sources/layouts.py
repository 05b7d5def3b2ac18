"""Schema evolution: how a newer source release differs from a table's declared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from ordermill.sources.schemas import ID, Table


@dataclass(frozen=True)
class Layout:
    """A table's source layout, stored as is in raw and mapped to the declared schema in staging.

    `renamed` maps a declared column to its new name. `retyped` maps a declared column to its new
    type and a SQL expression for the original value, such as `("bigint", "total_cents * 0.01")`.
    `added` maps a new nullable column to its type. ID columns cannot be renamed or retyped,
    because change records are matched on them.
    """

    renamed: Mapping[str, str] = field(default_factory=dict)
    retyped: Mapping[str, Sequence[str]] = field(default_factory=dict)
    added: Mapping[str, str] = field(default_factory=dict)

    def delivered(self, table: Table) -> Table:
        """Return `table` with the source's column names and types."""
        non_id_columns = {name for name, dtype in table.columns.items() if dtype != ID}
        if invalid := {*self.renamed, *self.retyped} - non_id_columns:
            raise ValueError(
                f"{table.name} has no {', '.join(sorted(invalid))} that may change"
            )
        columns = {
            self.renamed.get(name, name): (
                self.retyped[name][0] if name in self.retyped else dtype
            )
            for name, dtype in table.columns.items()
        }
        optional = (
            *(self.renamed.get(name, name) for name in table.optional),
            *self.added,
        )
        return Table(table.name, {**columns, **self.added}, optional)

    def restored(self, table: Table) -> list[str]:
        """Return a select list that maps the delivered table back to its declared schema."""
        exprs = {name: self.renamed.get(name, name) for name in table.columns}
        for name, (_, restore_expr) in self.retyped.items():
            exprs[name] = f"CAST({restore_expr} AS {table.columns[name]})"
        return [f"{expr} AS {name}" for name, expr in exprs.items()]
