from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import jobs
from ordermill.llm.language_model import fit_language_model
from ordermill.llm.maxent import NUM_OUTCOMES, Events
from ordermill.sql_definitions import definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text

SMALL_MODEL_OPTIONS = {"buckets": 1 << 12, "ranked_words": 40, "broadcast_words": 60}


def bracketed(seed: int, matching: bool = True) -> str:
    """Generate synthetic text where each opening word determines the word two positions later."""
    rng = random.Random(seed)
    bracket_types = rng.choices(range(4), k=60)
    shift = 0 if matching else 1
    return " ".join(
        f"open{n} any{rng.randrange(9)} close{(n + shift) % 4}" for n in bracket_types
    )


TRAINING_TEXTS = [
    *map(bracketed, range(200)),
    random_text(400, 1),
    random_text(100, 1),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(
        documents(enumerate(TRAINING_TEXTS)), **SMALL_MODEL_OPTIONS
    )


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def test_counts_and_base_scores_for_edge_case_long_and_duplicate_rows(model, documents):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def expected_stats(text):
        frequencies = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((n + 1) / smoothed_total) for n in frequencies
        )
        return (
            len(frequencies),
            np.count_nonzero(frequencies),
            counts.total(),
            base_score,
        )

    texts = [*EDGE_CASE_TEXTS, random_text(450_000, 1), "OPEN1 unseen"]
    rows = [*enumerate(texts), (4, "one"), (None, "x")]
    actual = model.score(documents(rows)).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(doc_id, *expected_stats(text)) for doc_id, text in rows],
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_probabilities_sum_to_one_for_any_context(model):
    predictor = model.predictor
    events = predictor.events(np.arange(20), np.array([0, 20]))
    for position in (0, 1, 19):
        outcome_events = Events(
            events.rows[:, [position] * NUM_OUTCOMES], np.arange(NUM_OUTCOMES)
        )
        probs = np.exp(predictor.maxent.log_probabilities(outcome_events))
        assert probs[predictor.mass > 0].sum() == pytest.approx(1, abs=1e-5)
    assert predictor.mass.sum() == model.tokens + model.distinct + 1


def test_skip_gram_features_capture_non_adjacent_dependencies(model, documents):
    texts = [(1, bracketed(999)), (2, bracketed(999, matching=False))]
    matched, mismatched = sorted(model.score(documents(texts)).collect())
    assert matched.base_score == pytest.approx(mismatched.base_score, abs=1)
    assert (
        matched.score > mismatched.score + 20
        and matched.score > matched.base_score + 60
    )


@pytest.fixture(scope="module")
def paired(documents):
    """Fit a model on synthetic text where each of 600 words determines the next word."""
    pairs = [f"ask{n} reply{n}" for n in range(600)]
    texts = [
        " ".join(random.Random(seed).sample(pairs, len(pairs))) for seed in range(40)
    ]
    return fit_language_model(documents(enumerate(texts)))


def test_context_disambiguates_hundreds_of_equally_frequent_words(paired, documents):
    prompt_ids = range(0, 600, 60)
    rows = [
        (prompt_id * 600 + n, f"ask{prompt_id} reply{n}")
        for prompt_id in prompt_ids
        for n in range(600)
    ]
    scores = [row.score for row in sorted(paired.score(documents(rows)).collect())]
    assert np.reshape(scores, (-1, 600)).argmax(axis=1).tolist() == list(prompt_ids)


def test_ranked_words_have_unique_outcomes_and_probabilities_sum_to_one(paired):
    predictor = paired.predictor
    outcomes = paired.predictor.outcomes
    assert len(set(outcomes)) == paired.distinct + 1
    events = predictor.events(np.arange(20), np.array([0, 20]))
    for position in (0, 1, 19):
        word_events = Events(events.rows[:, [position] * len(outcomes)], outcomes)
        probs = np.exp(predictor.maxent.log_probabilities(word_events))
        assert probs.sum() == pytest.approx(1, abs=1e-5)


def test_zero_training_steps_yields_unigram_model(documents):
    docs_df = documents(enumerate(TRAINING_TEXTS[-12:]))
    for row in (
        fit_language_model(docs_df, steps=0, **SMALL_MODEL_OPTIONS)
        .score(docs_df)
        .collect()
    ):
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_model_fit_on_empty_corpus_treats_all_words_as_unknown(documents):
    empty_model = fit_language_model(documents([]), **SMALL_MODEL_OPTIONS)
    [row] = empty_model.score(documents([(1, "a b")])).collect()
    assert row == (1, 3, 0, 0, 0, pytest.approx(0, abs=1e-5))
    assert empty_model.score(documents([])).collect() == []


def test_sample_document_base_scores_match_reference_sql(spark, small):
    docs_df = jobs.read_table(spark, small, "documents")
    scores_df = (
        fit_language_model(docs_df, steps=0, **SMALL_MODEL_OPTIONS)
        .score(docs_df)
        .drop("score")
    )
    rounded_df = scores_df.withColumn("base_score", F.round("base_score", 4))
    assert_matches_sql(rounded_df, small, definition("unigram_scores"))


def test_outperforms_unigram_baseline_on_held_out_sample_documents(spark, medium):
    held_out_df = jobs.language_model_scores(spark, medium).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.25
    )
