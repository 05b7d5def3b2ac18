"""Tests for the toxicity classifier. All insults and group names are invented words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import jobs
from ordermill.llm.sampling import fit_on_sample
from ordermill.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.made_up import EDGE_CASE_TEXTS, table, words

LABELS_SCHEMA = "doc_id long, toxic int"
FILLER = words(300, seed=0)


def text_with_terms(terms: list[str], seed: int, num_filler_words: int = 12) -> str:
    return " ".join([*random.Random(seed).choices(FILLER, k=num_filler_words), *terms])


def fit_model(spark, documents, examples, **options) -> ToxicityModel:
    docs_df = documents((n, text) for n, (text, _) in enumerate(examples))
    labels_df = table(
        spark, ((n, toxic) for n, (_, toxic) in enumerate(examples)), LABELS_SCHEMA
    )
    return fit_toxicity(docs_df, labels_df, buckets=1 << 16, **options)


def score_texts(model: ToxicityModel, documents, texts) -> list[float]:
    rows = documents(enumerate(texts)).select("doc_id", model.score("text")).collect()
    return [score for _, score in sorted(rows)]


def test_logit_matches_explicit_sum_of_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = ToxicityModel(0.3, rng.normal(size=9), rng.normal(size=(3, 9)))
    terms = np.array([1, 4, 4, 8])
    interaction_sum = np.triu(
        model.factors[:, terms].T @ model.factors[:, terms], 1
    ).sum()
    logits, _ = model.forward(terms, np.array([0, 0, 4]))
    assert logits == pytest.approx(
        [0.3, 0.3 + model.weights[terms].sum() + interaction_sum / 2]
    )


def test_learns_term_interactions_that_linear_model_misses(spark, documents):
    cases = [
        ("zorg", "quux", 1),
        ("wug", "yex", 1),
        ("zorg", "yex", 0),
        ("wug", "quux", 0),
    ]
    examples = [
        (text_with_terms(pair, n), toxic)
        for n, (*pair, toxic) in enumerate(cases * 350)
    ]
    texts, labels = zip(*examples[1200:])

    def accuracy(rank: int) -> float:
        model = fit_model(spark, documents, examples[:1200], rank=rank)
        return np.mean(
            (np.array(score_texts(model, documents, texts)) >= 0.5) == labels
        )

    assert accuracy(rank=4) > 0.95
    assert accuracy(rank=0) < 0.75


def test_scores_edge_cases_as_non_toxic_and_detects_toxicity_at_end_of_long_text(
    spark, documents
):
    examples = [
        (text_with_terms(["Zorg!"] * (n % 2), n, 5 + n % 90), n % 2) for n in range(300)
    ]
    examples += [(text, 0) for text in EDGE_CASE_TEXTS] + [
        ("unlabelled", None),
        *examples[:9],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        text_with_terms([], 1, 500_000),
        text_with_terms(["zorg", "zorg"], 1, 500_000),
    ]
    *non_toxic_scores, toxic_score = score_texts(
        fit_model(spark, documents, examples), documents, texts
    )
    assert 0 < min(non_toxic_scores) <= max(non_toxic_scores) < 0.5 < toxic_score


@pytest.mark.parametrize(
    "examples", [[], [("", 0)], [("fine", 0), ("unlabelled", None)]]
)
def test_predicts_non_toxic_when_trained_without_positive_examples(
    spark, documents, examples
):
    model = fit_model(spark, documents, examples)
    assert max(score_texts(model, documents, EDGE_CASE_TEXTS)) < 0.5
    assert score_texts(model, documents, []) == []


def test_training_sample_is_bounded_balanced_and_deduplicated(spark, documents):
    docs_df = documents(
        [*((n, f"text {n:04}") for n in range(1000)), *[(0, "text 0000")] * 50]
    )
    labels_df = table(
        spark, [(n, int(n < 50)) for n in range(1000)], "doc_id long, label int"
    )

    def to_examples(sample) -> list[tuple[str, int]]:
        return list(
            zip(pa.concat_arrays(list(sample.batches)).to_pylist(), sample.labels)
        )

    row_limited, byte_limited = (
        fit_on_sample(docs_df, labels_df, 60, max_bytes, to_examples)
        for max_bytes in (9999, 90)
    )
    assert len(dict(row_limited)) == 60 and 20 <= sum(dict(row_limited).values()) <= 40
    assert all(label == (text < "text 0050") for text, label in row_limited)
    assert byte_limited == row_limited[:10]


def test_recall_and_false_positive_rate_on_held_out_sample_documents(spark, large):
    scored_df = jobs.toxicity_scores(spark, large).where("held_out")
    rows = scored_df.join(jobs.read_table(spark, large, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.88
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
