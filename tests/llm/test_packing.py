from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import jobs
from ordermill.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from ordermill.llm.packing_plan import plan_sequences
from ordermill.llm.tokens import Vocabulary
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text, table
from tests.llm.test_tokens import WORDS, reference_token_ids

PIECES_SCHEMA = "doc_id long, piece int, length long"


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(WORDS, text), 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_valid_sequences(chunks, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40) | st.integers(1, 10**11)),
    st.integers(1, 30),
    st.sampled_from([0.1, 1 / 3]),
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
def test_plan_assigns_every_chunk_exactly_once(histogram, groups, small_share):
    assigned_counts = Counter()
    for run in plan_sequences(histogram, 60, groups, small_share):
        assert (
            0
            < sum(length * count for length, count in run.contents)
            == 60 - run.free
            <= 60
        )
        for length, count in run.contents:
            assigned_counts[length] += count * run.sequences
    assert assigned_counts == histogram


def test_configuration_packing_is_optimal_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(run.sequences for run in plan_sequences(histogram, 100, 5, 0.2)) == 900


def test_packing_preserves_tokens_of_edge_case_long_and_duplicate_rows(
    documents, many_tasks
):
    texts = [*EDGE_CASE_TEXTS, random_text(20_000, 0), "a " * 31, "a " * 32]
    rows = [*enumerate(texts), *[(50, "the same row")] * 300, (None, "no id")]
    packed_df = pack_chunks(
        chunk_documents(documents(rows), Vocabulary.load(WORDS), 32, end_id=0), 32
    )
    chunks = packed_df.collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected_pieces(rows, 32))
    count_valid_sequences(chunks, 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for chunk in chunks:
        assert sequences[chunk.sequence_id].startswith(chunk.ids, 4 * chunk.offset)


def test_preserves_extra_columns(spark):
    [row] = pack_chunks(table(spark, [(1, 0, 5)], PIECES_SCHEMA), 8).collect()
    assert (row.row, row.sequence_id, row.offset) == ("extra", 0, 0)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(table(spark, [(1, 0, length)], PIECES_SCHEMA), 8)


def test_empty_input_returns_no_chunks(documents):
    assert jobs.build_packing_manifest(documents([])).collect() == []


def test_packs_sample_documents_with_near_minimal_padding(spark, small):
    docs = pq.read_table(f"{small}/documents.parquet").to_pydict()
    chunks = jobs.packed_sequences(spark, small).collect()
    expected = expected_pieces(zip(docs["doc_id"], docs["text"]), 2048)
    assert_same_rows(
        [chunk[:5] for chunk in chunks], [(*r[:4], zlib.crc32(r[4])) for r in expected]
    )
    min_sequences = math.ceil(sum(chunk.length for chunk in chunks) / 2048)
    assert count_valid_sequences(chunks, 2048) <= min_sequences + 1
