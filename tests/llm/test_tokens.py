from __future__ import annotations

import json
import os
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import jobs, tokens
from ordermill.llm.tokens import Vocabulary, count_tokens
from tests.comparison import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *"aZ9 \n\t\r\x0b\x1c.,;:/!?'<|>é\u0301\xa0\x85 \u3000\u180e漢Σ\x00",
    "'s",
    "'ll",
    "  ",
]
EDGE_CASE_TEXT_STRATEGY = (
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join)
    | st.text()
)


@cache
def library(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def reference_token_ids(file: str, text: str | None) -> list[int]:
    return library(file).encode(text or "", add_special_tokens=False).ids


def expected_counts(rows, limit):
    counts = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(BYTES, text)))
        for doc_id, text in rows
    ]
    return [(*row, row[-1] > limit) for row in counts]


@pytest.mark.parametrize("file", [BYTES, WORDS])
def test_fragment_encoding_matches_reference_tokenizer(file):
    vocabulary = Vocabulary.load(file)

    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1))
    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    def check(texts):
        token_ids, offsets = vocabulary.encode(pa.array(texts))
        actual = [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == [reference_token_ids(file, text) for text in texts]

    check()


def test_encoding_stays_correct_when_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 16)
    monkeypatch.setattr(tokens, "_CACHE_IDS", 50)
    vocabulary = Vocabulary.load(BYTES)
    for num_words in (5, 9, 5, 200, 9, 200):
        text = random_text(num_words, seed=1)
        assert vocabulary.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            BYTES, text
        )


def test_rejects_tokenizer_incompatible_with_fragment_encoding(tmp_path):
    config = json.loads(library(BYTES).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across words"):
        Vocabulary.load("prefixed.json", str(tmp_path)).count(pa.array(["text"]))


def test_counts_tokens_in_edge_case_long_and_duplicate_rows(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        random_text(1000, 1) * 500,
        "x" * 20_000,
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    counts_df = count_tokens(documents(rows), Vocabulary.load(BYTES), limit=4)
    assert_same_rows(counts_df.collect(), expected_counts(rows, 4))


def test_empty_input_returns_no_counts(documents):
    assert count_tokens(documents([]), Vocabulary.load(BYTES), 4).collect() == []


def test_counts_sample_document_tokens_without_shuffle(spark, small):
    docs = pq.read_table(f"{small}/documents.parquet").to_pydict()
    counts_df = jobs.token_counts(spark, small)
    assert "Exchange" not in counts_df._jdf.queryExecution().simpleString()
    assert_same_rows(
        counts_df.collect(), expected_counts(zip(docs["doc_id"], docs["text"]), 1024)
    )
