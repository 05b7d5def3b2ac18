"""Exact cosine similarity join, with matches grouped into connected components.

For unit vectors, a minimum cosine is equivalent to a maximum Euclidean distance, which is a metric.
Each vector is assigned to the Voronoi cell of its nearest pivot and replicated to every
lower-numbered cell that the triangle inequality cannot prune. Each similar pair is thus compared in
exactly one cell, and cells are joined independently. Pivots affect only cost, never the result.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays
from ordermill.llm.tasks import Batches, map_batches
from ordermill.llm.tiles import TileBatch, assign_tiles, map_tiles
from ordermill.operators.components import connected_components
from ordermill.operators.joins import skew_join
from ordermill.scratch import materialize_table

_ROUNDING_TOLERANCE = 1e-6
_CANDIDATES_PER_PIVOT = 4
_ELEMENTS_PER_BATCH = 1 << 22


def group_similar_vectors(
    vectors: DataFrame, min_cosine: float, cell_rows: int = 2048, max_pivots: int = 1024
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding, label)` row.

    Two rows share an edge if their labels are equal and their double-precision cosine similarity
    is at least `min_cosine`. `n_links` is the row's degree, `component_id` is the minimum id in its
    connected component, and `kept` marks the row with that id. Each label gets one cell per
    `cell_rows` distinct vectors, up to `max_pivots`. Oversized cells are split into tiles.

    A row has no edges if its label is null, or its embedding is null, empty, all zeros, or has a
    null or non-finite element. Embeddings of different dimensions never match. Duplicate rows match
    each other and get identical results. `component_id` is null only if every id in the component
    is null. Extra columns are ignored.
    """
    embedding = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(embedding, lambda x: F.abs(x) < float("inf"))
        & F.exists(embedding, lambda x: x != 0)
    )
    df = vectors.select("vec_id", "label", embedding)
    df = df.withColumn("key", F.when(is_valid, F.xxhash64("label", embedding)))
    points = materialize_table(
        df.where("key IS NOT NULL")
        .groupBy("key", "label", embedding)
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("scope", F.xxhash64("label", F.size(embedding)))
        .withColumn("node", F.monotonically_increasing_id())
    )
    cells = _assign_cells(points, min_cosine, cell_rows, max_pivots)
    join_tiles = partial(_join, min_cosine)
    matches = map_tiles(
        assign_tiles(cells), join_tiles, "node long, root long, links long"
    )
    matches = materialize_table(matches)
    labelled = _label_components(points, matches.select("node", "root"))
    labelled = skew_join(
        labelled, matches.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(df, labelled, ["key", "label", "embedding"]).select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_cells(
    points: DataFrame, min_cosine: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Assign each point to its primary cell as a probe and replicate it to other candidate cells."""
    n_cells = F.least(F.ceil(F.count("*") / cell_rows), F.lit(max_pivots))
    cell_counts = materialize_table(points.groupBy("scope").agg(n_cells.alias("cells")))
    pivots = _choose_pivots(points, cell_counts.agg(F.max("cells")).first()[0] or 0)
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)
    radius = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + _ROUNDING_TOLERANCE

    def assign_batches(batches: Batches) -> Batches:
        pivots = broadcast_pivots.value
        pivot_distances = _unit_vector_distances(pivots, pivots)
        for input_batch in batches:
            row_costs = input_batch["cells"].to_numpy() * pivots.shape[1] + len(pivots)
            for row_slice in arrays.iter_bounded_slices(row_costs, _ELEMENTS_PER_BATCH):
                batch = input_batch[row_slice]
                distances = _unit_vector_distances(
                    _to_unit_vectors(batch["embedding"]), pivots
                )
                distances[
                    np.arange(len(pivots)) >= batch["cells"].to_numpy()[:, None]
                ] = np.inf
                primary_cells, is_candidate = _find_candidate_cells(
                    distances, pivot_distances, radius
                )
                point_idx, cell_idx = np.nonzero(is_candidate)
                assigned = batch.drop_columns("cells").take(point_idx)
                assigned = assigned.append_column("cell", pa.array(cell_idx))
                yield assigned.append_column(
                    "probes", pa.array(cell_idx == primary_cells[point_idx])
                )

    projected = points.select("scope", "node", "copies", "embedding")
    schema = f"{projected.schema.toDDL()}, cell long, probes boolean"
    members = map_batches(
        skew_join(projected, cell_counts, "scope", "inner"), assign_batches, schema
    )
    members = members.withColumn("group", F.xxhash64("scope", "cell")).drop(
        "scope", "cell"
    )
    members = materialize_table(members)
    block_counts = members.groupBy("group").agg(
        F.ceil(F.count_if("probes") / cell_rows).alias("probing"),
        F.ceil(F.count_if(~F.col("probes")) / cell_rows).alias("resting"),
    )
    return skew_join(members, block_counts.where("probing > 0"), "group", "inner")


def _label_components(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to `points`: the minimum `first_id` in each node's connected component."""
    components = connected_components(edges)
    members = skew_join(components, points.select("node", "first_id"), "node")
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("name"))
    labelled = skew_join(
        points, skew_join(components, min_ids, "component").drop("component"), "node"
    )
    return labelled.withColumn("component_id", F.coalesce("name", "first_id"))


def _find_candidate_cells(
    distances: np.ndarray, pivot_distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's primary cell and a mask of its candidate cells.

    Candidates are the primary cell and any lower-numbered cell that may contain a neighbour.
    By the triangle inequality, a neighbour's pivot is at most twice the radius farther away than
    the point's own, and the boundary between the two cells is within the radius.
    """
    primary_cells = distances.argmin(axis=1)
    min_distance = distances.min(axis=1, keepdims=True)
    mask = np.arange(len(pivot_distances)) <= primary_cells[:, None]
    mask &= distances <= min_distance + 2 * radius
    mask &= (
        distances**2 - min_distance**2
        <= 2 * radius * pivot_distances[primary_cells] + _ROUNDING_TOLERANCE
    )
    return primary_cells, mask


def _choose_pivots(points: DataFrame, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of a sample, so a dense cluster gets only one."""
    if not n_pivots:
        return np.zeros((1, 1))
    sample_size = _CANDIDATES_PER_PIVOT * n_pivots
    downsampled = points.where(
        F.col("key") % (points.count() // (8 * sample_size) + 1) == 0
    )
    sample = (
        downsampled.union(points.limit(1))
        .orderBy("key")
        .limit(sample_size)
        .select("embedding")
    )
    candidates = _to_unit_vectors(sample.toArrow()["embedding"].combine_chunks())
    selected = []
    min_distance = np.full(len(candidates), np.inf)
    for _ in range(n_pivots):
        selected.append(min_distance.argmax())
        min_distance = np.minimum(
            min_distance,
            _unit_vector_distances(candidates, candidates[selected[-1:]])[:, 0],
        )
    return candidates[selected]


def _join(min_cosine: float, tiles: TileBatch) -> Batches:
    """Yield each matched point's degree and component root within each tile."""
    for start, end in pairwise(tiles.offsets):
        tile = tiles.rows[start:end]
        first_partner = tiles.first_partner[start:end] - start
        left, right, is_match = _find_similar_pairs(
            _to_padded_matrix(tile["embedding"]), first_partner, min_cosine
        )
        copies = tile["copies"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        degrees[left] += is_match @ copies[right]
        degrees[right] += copies[left] @ is_match
        roots = tile["node"].take(
            _find_component_roots(left, right, is_match, len(tile))
        )
        result = pa.record_batch(
            {"node": tile["node"], "root": roots, "links": degrees}
        )
        yield result.filter(degrees > 0)


def _find_similar_pairs(
    matrix: np.ndarray, first_partner: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matched row indices on each side of a tile and their adjacency matrix."""
    left = np.flatnonzero(first_partner < len(matrix))
    right = np.arange(first_partner[0], len(matrix))
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix[left] @ matrix[right].T
    cosines /= np.outer(norms[left], norms[right])
    is_match = (cosines >= min_cosine) & (right >= first_partner[left, None])
    left_mask = is_match.any(axis=1)
    right_mask = is_match.any(axis=0)
    return left[left_mask], right[right_mask], is_match[left_mask][:, right_mask]


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, is_match: np.ndarray, n_nodes: int
) -> np.ndarray:
    roots = np.arange(n_nodes, dtype=np.int32)
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for nodes, neighbours, adjacency in (
            (left, right, is_match),
            (right, left, is_match.T),
        ):
            min_roots = np.where(adjacency, roots[neighbours], n_nodes).min(
                axis=1, initial=n_nodes
            )
            np.minimum.at(roots, roots[nodes], min_roots)
        roots = roots[roots]
    return roots


def _to_padded_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Stack embeddings as zero-padded rows, each scaled by a power of two to avoid overflow."""
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = embeddings.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    matrix = _to_padded_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _unit_vector_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances of unit vectors, treating shorter ones as zero-padded."""
    n_dims = min(left.shape[1], right.shape[1])
    return np.sqrt(np.maximum(2 - 2 * left[:, :n_dims] @ right[:, :n_dims].T, 0))
