from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from ordermill.llm import arrays, jobs, setsketch
from ordermill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_words, expected_components, words


def brute_force_duplicates(rows, shingle_size: int, threshold_pct: int):
    def shingles(text):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        return {tuple(tokens[start : start + shingle_size]) for start in starts}

    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}

    def is_near_duplicate(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    component_ids = expected_components(
        shingle_sets,
        (pair for pair in combinations(shingle_sets, 2) if is_near_duplicate(*pair)),
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def sketches(*sets: range) -> np.ndarray:
    elements = np.array([element for members in sets for element in members], np.uint64)
    return setsketch.build_sketches(
        arrays.mix64(elements), arrays.sizes_to_offsets(list(map(len, sets)))
    )


def test_merged_sketches_equal_sketch_of_union():
    empty, singleton, rest, union = sketches(
        range(0), range(1), range(1, 90_000), range(90_000)
    )
    assert not empty.any() and singleton.all()
    assert (setsketch.merge(singleton, rest) == union).all()
    assert (
        setsketch.merge(*sketches(range(3), range(2, 9))) == sketches(range(9))
    ).all()


@pytest.mark.parametrize(
    ("size", "shift", "other_size"), [(90, 10, 90), (8, 0, 10), (3000, 900, 2500)]
)
def test_joint_jaccard_estimate_is_accurate_with_low_false_negative_rate(
    size, shift, other_size
):
    starts = range(0, 3_000_000, 10_000)
    left = sketches(*(range(n, n + size) for n in starts))
    right = sketches(*(range(n + shift, n + shift + other_size) for n in starts))
    true_jaccard = (size - shift) / (shift + other_size)
    comparison = setsketch.SketchComparison(
        left, right, np.full(300, size), np.full(300, other_size)
    )
    assert comparison.estimate().mean() == pytest.approx(true_jaccard, abs=0.01)
    assert comparison.estimate().std() < 0.035
    assert comparison.may_reach(true_jaccard, 1e-5).all()
    assert not comparison.may_reach(true_jaccard + 0.19, 1e-5).any()


def test_large_sparse_component_across_many_tiles_matches_brute_force(
    documents, many_tasks
):
    base, rng = words(120, seed=1), random.Random(0)
    texts = [replace_words(base, rng.randint(0, 6), seed) for seed in range(150)]
    for seed in range(150, 260):
        texts.append(
            replace_words(texts[-1] if seed % 10 else rng.choice(texts), 2, seed)
        )
    texts += [base[:80] + words(40, seed) for seed in range(260, 290)]
    rows = list(
        zip(rng.sample(range(-(10**15), 10**15), len(texts)), map(" ".join, texts))
    )
    groups_df = group_near_duplicates(documents(rows), 3, 0.85, block_rows=16)
    assert_same_rows(groups_df.collect(), brute_force_duplicates(rows, 3, 85))


def test_handles_edge_cases_long_texts_duplicates_and_similarity_at_threshold(
    documents,
):
    long_doc = words(450_000, seed=2)
    short_doc = words(14, seed=3)
    texts = [
        long_doc,
        replace_words(long_doc, 3, 1),
        short_doc,
        short_doc[:12],
        short_doc[3:],
    ]
    variants = ["two\nwords", "ONE", "ünïcode"]
    rows = list(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS * 2, *variants]))
    rows += rows[2:7]
    groups = group_near_duplicates(documents(rows)).collect()
    assert_same_rows(groups, brute_force_duplicates(rows, 5, 80))
    assert {(row.doc_id, row.component_id) for row in groups} >= {
        (1, 0),
        (3, 2),
        (4, 4),
    }


def test_deduplication_keeps_one_row_per_group_with_all_columns(documents):
    rows = [(2, "a b"), (1, "A  b"), (1, "A  b"), (None, "c"), (3, None), (4, None)]
    docs_df = documents(rows)
    deduplicated_df = drop_near_duplicates(docs_df, group_near_duplicates(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), rows[2:])


def test_sample_documents_match_brute_force(spark, medium):
    docs = pq.read_table(f"{medium}/documents.parquet").to_pydict()
    expected = brute_force_duplicates(list(zip(docs["doc_id"], docs["text"])), 3, 85)
    assert_same_rows(jobs.duplicate_documents(spark, medium).collect(), expected)
