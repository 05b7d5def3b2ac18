"""Running totals, ranks and neighbouring rows for groups too large for one task.

A window sends each group to a single task, which fails when a guest account places a third of
all orders or when the whole table is one group. Here the sorted rows are cut into slices of about
equal size. Windows run inside each slice, and the few groups that cross a cut are corrected from
a summary of their other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions.columns import ColumnOrName, as_column, zero_if_null
from ordermill.operators.joins import null_safe_join
from ordermill.scratch import materialize

_POSITION, _SLICE = "_position", "_slice"

# monotonically_increasing_id numbers the rows of a partition in its lowest 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class WindowScan:
    """A window function in four parts, so that it can be evaluated slice by slice."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    from_other_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowScan:
    """The sum over this and all earlier rows of the group, null as 0."""
    return WindowScan(
        lambda rows: F.sum(value).over(_frame_up_to(rows, 0)),
        F.sum(value),
        lambda summary, slices: F.sum(summary).over(_frame_up_to(slices, -1)),
        _null_safe_add,
    )


def row_number() -> WindowScan:
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> WindowScan:
    """The sum over the whole group, null as 0."""
    return WindowScan(
        lambda rows: F.sum(value).over(_unbounded_frame(rows)),
        F.sum(value),
        lambda summary, slices: F.sum(summary).over(_unbounded_frame(slices))
        - zero_if_null(summary),
        _null_safe_add,
    )


def lag(value: ColumnOrName) -> WindowScan:
    """The value in the row before, null in the group's first row."""
    return _offset_scan(value, F.lag, F.max_by)


def lead(value: ColumnOrName) -> WindowScan:
    """The value in the row after, null in the group's last row."""
    return _offset_scan(value, F.lead, F.min_by)


def last_non_null(value: ColumnOrName) -> WindowScan:
    """The last value that is not null, up to and including this row."""
    return WindowScan(
        lambda rows: F.last(value, ignorenulls=True).over(_frame_up_to(rows, 0)),
        F.max_by(value, F.when(as_column(value).isNotNull(), F.col(_POSITION))),
        lambda summary, slices: F.last(summary, ignorenulls=True).over(
            _frame_up_to(slices, -1)
        ),
        F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups and cut into slices. Create it with `OrderedGroups.of`."""

    _keys: tuple[str, ...]
    _rows: DataFrame
    # The same rows, but only of the groups that may cross a cut.
    _rows_at_cuts: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Group by `keys`, which may be empty or null, and sort each group by `order_by`.

        Rows that tie stay in one slice, so `order_by` should tell a group's rows apart. The cuts
        come from a sample; the checkpoint fixes them for every later use and retry.
        """
        ordering = [*keys, *order_by]
        numbered = materialize(
            rows.repartitionByRange(*ordering)
            .sortWithinPartitions(*ordering)
            .withColumn(_POSITION, F.monotonically_increasing_id())
        )
        sliced = numbered.withColumn(
            _SLICE, F.shiftright(_POSITION, _ROW_BITS).cast("int")
        )
        # Each slice moves as one sorted block to a task of its own; hashing would mix them again.
        apart = sliced.repartitionById(max(numbered.rdd.getNumPartitions(), 1), _SLICE)
        if not keys:
            return cls((), apart, sliced)
        # A group that crosses a cut opens some slice, so there is at most one for each slice.
        openers = sliced.where(
            F.col(_POSITION).bitwiseAND(2**_ROW_BITS - 1) == 0
        ).select(*keys)
        at_cuts = null_safe_join(sliced, F.broadcast(openers), keys, "left_semi")
        return cls(tuple(keys), apart, at_cuts)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_POSITION, _SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return self._transform(lambda rows: rows.where(condition))

    def scan(self, **scans: WindowScan) -> OrderedGroups:
        """Add one column for each scan."""
        part = [_SLICE, *self._keys]
        in_slice = Window.partitionBy(part).orderBy(_POSITION)
        local = {name: scan.within_slice(in_slice) for name, scan in scans.items()}
        whole = {
            name: scan.combine(F.col(name), F.col(_carry_column_name(name)))
            for name, scan in scans.items()
        }
        # At most two rows per slice: those of its first and its last group.
        carried = F.broadcast(self._carried(scans))

        def add_columns(rows: DataFrame) -> DataFrame:
            joined = null_safe_join(rows.withColumns(local), carried, part, "left")
            return joined.withColumns(whole).drop(*map(_carry_column_name, scans))

        return self._transform(add_columns)

    def _carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        """What the other slices contribute to each slice of a group that may cross a cut."""
        summaries = self._rows_at_cuts.groupBy(_SLICE, *self._keys).agg(
            *(
                scan.slice_summary.alias(_carry_column_name(name))
                for name, scan in scans.items()
            )
        )
        slices = Window.partitionBy(*self._keys).orderBy(_SLICE)
        return summaries.withColumns(
            {
                _carry_column_name(name): scan.from_other_slices(
                    F.col(_carry_column_name(name)), slices
                )
                for name, scan in scans.items()
            }
        )

    def _transform(self, step: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        return OrderedGroups(self._keys, step(self._rows), step(self._rows_at_cuts))


def value_ranks(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact distribution of a non-null `value` in each group: one row per distinct value.

    Sorted ascending and counted from 1, the value fills the places `first_rank` to `last_rank`
    among the `group_size` rows of its group. Any quantile is a filter on this table.
    """
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("_copies"))
    ranked = OrderedGroups.of(counts, keys, [value]).scan(
        last_rank=running_sum("_copies"), group_size=group_sum("_copies")
    )
    first_rank = F.col("last_rank") - F.col("_copies") + 1
    return ranked.rows.withColumn("first_rank", first_rank).drop("_copies")


def contains_quantile(part: Column | int, whole: int) -> Column:
    """Whether a row of `value_ranks` fills the place ceiling(group_size * part / whole)."""
    scaled_place = F.col("group_size") * part
    return scaled_place.between(
        (F.col("first_rank") - 1) * whole + 1, F.col("last_rank") * whole
    )


def _offset_scan(value: ColumnOrName, shift: Callable, at_edge: Callable) -> WindowScan:
    # The struct tells a neighbour whose value is null from a missing neighbour.
    boxed = F.struct(as_column(value).alias("value"))
    return WindowScan(
        lambda rows: shift(boxed).over(rows),
        at_edge(boxed, _POSITION),
        lambda summary, slices: shift(summary).over(slices),
        lambda local, carried: F.coalesce(local, carried)["value"],
    )


def _frame_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _frame_up_to(window, Window.unboundedFollowing)


def _null_safe_add(local: Column, carried: Column) -> Column:
    return zero_if_null(local) + zero_if_null(carried)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
