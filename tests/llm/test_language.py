from __future__ import annotations

import numpy as np
import pytest

from ordermill.llm import jobs
from ordermill.llm.language import LanguageIdentifier, generate_codewords, fit_languages
from tests.llm.made_up import random_text, table

ALPHABETS = {
    "aa": "abcdef",
    "bb": "defghi",
    "cc": "ghijka",
    "el": "αβγδεζ",
    "zh": "漢字文語言",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    languages = list(ALPHABETS) * 30
    rows = [
        (n, random_text(40, n, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, "abc", "xx"),
        (900, None, "aa"),
        (901, "", "bb"),
        (902, "abc", None),
    ]
    return fit_languages(table(spark, rows, LABELLED_SCHEMA), buckets=1 << 14)


def predict_languages(identifier, documents, texts):
    rows = (
        documents(enumerate(texts))
        .select("doc_id", identifier.predict("text"))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


@pytest.mark.parametrize(
    ("languages", "bits", "distance"), [(2, 1, 1), (4, 7, 4), (40, 63, 21)]
)
def test_codewords_meet_minimum_hamming_distance(languages, bits, distance):
    codewords = generate_codewords(languages, 63)
    assert codewords.shape == (languages, bits)
    assert (
        min((a != b).sum() for n, a in enumerate(codewords) for b in codewords[:n])
        >= distance
    )


def test_decoding_corrects_bit_errors_and_leaves_ties_ambiguous(identifier):
    margins = np.where(identifier.code, 4.0, -4.0).T
    tie_probs = identifier.chances(margins[:, :2].mean(axis=1, keepdims=True))[:, 0]
    assert abs(tie_probs[0] - tie_probs[1]) < identifier.min_lead
    margins[:3] *= -1
    assert identifier.chances(margins).argmax(axis=0).tolist() == [0, 1, 2, 3, 4]


def test_identifies_unseen_texts_in_any_script(identifier, documents):
    texts = [random_text(15, 999, alphabet).upper() for alphabet in ALPHABETS.values()]
    predictions = predict_languages(identifier, documents, texts)
    assert [pred.lang for pred in predictions] == list(ALPHABETS)
    assert all(0.6 < pred.score <= 1 and not pred.ambiguous for pred in predictions)


def test_predicts_dominant_language_of_long_text(identifier, documents):
    text = (
        random_text(20_000, 1, ALPHABETS["aa"])
        + f" {random_text(5000, 2, ALPHABETS['el'])}" * 80
    )
    assert predict_languages(identifier, documents, [text])[0].lang == "el"


def test_texts_without_letters_are_undetermined(identifier, documents):
    texts = [None, "", " \n", "12 ?!", "\u0301 \U0001f600"]
    assert set(predict_languages(identifier, documents, texts)) == {("und", 0.0, True)}
    assert predict_languages(identifier, documents, []) == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([(1, "abc", "aa")], ("aa", 1.0, False))],
)
def test_fits_with_fewer_than_two_languages(spark, documents, rows, expected):
    identifier = fit_languages(table(spark, rows, LABELLED_SCHEMA))
    assert predict_languages(identifier, documents, ["words"]) == [expected]


def test_accuracy_on_held_out_sample_documents(spark, medium):
    predictions_df = jobs.document_languages(spark, medium).where("held_out")
    rows = predictions_df.join(
        jobs.read_table(spark, medium, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
