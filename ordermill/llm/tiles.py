"""Pairwise comparison within groups of any size, partitioned into bounded-size tiles.

A *probe* member must be compared with every other member of its group; two non-probe members need
no comparison. Both kinds are hash-partitioned into blocks, and a tile is either a single block or a
pair of blocks. Each required pair belongs to exactly one tile, and pairs are materialized only
inside the task that processes that tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm import arrays
from ordermill.llm.tasks import Batches, map_batches

_TILE_KEYS = ("group", "left", "right")
PLACEMENT_COLUMNS = (*_TILE_KEYS, "is_right")


class TileBatch(NamedTuple):
    """Complete tiles. Row `i` is compared with `partners[i]` rows starting at `first_partner[i]`."""

    rows: pa.RecordBatch
    offsets: np.ndarray
    first_partner: np.ndarray
    partners: np.ndarray


def assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each `(group, node, probes, ...)` row to its tiles, with `PLACEMENT_COLUMNS`.

    The `probing` and `resting` columns give the group's number of probe and non-probe blocks.
    """
    block_pairs = members.selectExpr(
        "*",
        "if(probes, 0, probing) + pmod(hash(node), if(probes, probing, resting)) AS block",
        "explode(sequence(0, probing + if(probes, resting, 0) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "* EXCEPT (probes, probing, resting, block, other)",
        "least(block, other) AS left",
        "greatest(block, other) AS right",
        "block > other AS is_right",
    )


def map_tiles(
    tiled: DataFrame, func: Callable[[TileBatch], Batches], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete tiles; one batch may hold many small tiles."""

    def process_partition(batches: Batches) -> Batches:
        for rows, offsets in _iter_complete_tiles(batches):
            yield from func(_build_tile_batch(rows, offsets))

    return map_batches(
        tiled.repartition(*_TILE_KEYS).sortWithinPartitions(*PLACEMENT_COLUMNS),
        process_partition,
        schema,
    )


def _iter_complete_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.column_stack([rows[name].to_numpy() for name in _TILE_KEYS])
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _build_tile_batch(rows: pa.RecordBatch, offsets: np.ndarray) -> TileBatch:
    tile_idx = arrays.offsets_to_row_indices(offsets)
    is_right = rows["is_right"].to_numpy(zero_copy_only=False)
    tile_end = offsets[tile_idx + 1]
    right_start = (
        tile_end - arrays.row_sums(is_right.astype(np.int64), offsets)[tile_idx]
    )
    is_single_block = rows["left"].to_numpy() == rows["right"].to_numpy()
    first_partner = np.select(
        [is_single_block, is_right], [np.arange(len(rows)) + 1, tile_end], right_start
    )
    return TileBatch(rows, offsets, first_partner, tile_end - first_partner)
