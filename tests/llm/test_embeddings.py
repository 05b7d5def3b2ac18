from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from ordermill.llm.embeddings import group_similar_vectors
from tests.comparison import assert_same_rows
from tests.llm.made_up import expected_components, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(("dimensions", "spread"), [(3, 0.1), (24, 0.14)])
def test_random_vectors_and_dense_cluster_match_brute_force(
    spark, many_tasks, dimensions, spread
):
    rng = np.random.default_rng(dimensions)
    cluster = 1 + rng.normal(0, spread, (200, dimensions))
    vectors = np.vstack(
        [rng.normal(size=(400, dimensions)), cluster, cluster[[0] * 30]]
    )
    labels = np.append(rng.integers(0, 3, 400), np.zeros(230, int))
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(630, dtype=bool)
    )
    component_ids = expected_components(range(630), np.argwhere(adjacency).tolist())
    vectors_df = table(
        spark, zip(range(630), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    assert_same_rows(
        group_similar_vectors(vectors_df, 0.98, cell_rows=12).collect(),
        [
            (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
            for n in range(630)
        ],
    )


def test_handles_edge_case_vectors_duplicates_and_similarity_at_threshold(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    singletons = [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], 2),
        (9, [1.0], 1),
    ]
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [3.0, 4.0], 1),
        (3, [0.0, 1e300], 1),
        (3, [0.0, 1e300], 1),
    ]
    rows.append((None, [1e-300, -1e-301], 1))
    expected = [
        (1, 2, 1, True),
        (2, 3, 1, False),
        *[(3, 2, 1, False)] * 2,
        (None, 1, 1, False),
    ]
    assert_same_rows(
        group_similar_vectors(
            table(spark, rows + singletons, VECTORS_SCHEMA), 0.6, cell_rows=2
        ).collect(),
        expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(table(spark, [], VECTORS_SCHEMA), 0.98).collect() == []
