"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, with one binary classifier over character n-grams per bit. A text is
assigned the language whose codeword has the lowest loss. Decoding is loss-weighted (Escalera,
Pujol and Radeva, 2010): each bit is weighted by its classifier's accuracy on that language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from ordermill.llm import arrays
from ordermill.llm.sampling import Sample, fit_on_sample
from ordermill.llm.tasks import map_texts
from ordermill.llm.words import tokenize_letter_runs

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NUM_CANDIDATE_CODES = 50
_TRAINING_STEPS = 100
_BYTES_PER_STEP = 80_000
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class _NgramBatch:
    """Hashed n-grams for a batch, stored as words per text and n-grams per distinct word."""

    codes: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> _NgramBatch:
        words = tokenize_letter_runs(texts)
        padded = pc.binary_join_element_wise(
            " ", words.vocabulary.cast(pa.string()), " ", ""
        )
        data, _ = arrays.from_binary(padded, np.uint8)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = arrays.sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        # An n-gram starts at every character and is truncated at the word boundary.
        next_chars = chars.copy()
        hashes = np.zeros(len(chars), np.uint32)
        buckets = []
        for _ in range(_MAX_NGRAM_LENGTH):
            hashes = ((hashes ^ (hashes >> 15)) + next_chars) * np.uint32(
                arrays.GOLDEN_GAMMA >> 32
            )
            buckets.append((hashes >> 8) % num_buckets)
            next_chars[:-1], next_chars[offsets[1:] - 1] = next_chars[1:], 0
        return cls(words.codes, words.offsets, np.array(buckets, np.int32), offsets)

    @property
    def scale(self) -> np.ndarray:
        """Per-text factor that makes margins grow with sqrt(word count), like a mean's z-score."""
        return np.maximum(np.diff(self.text_offsets), 1) ** -0.5 / _MAX_NGRAM_LENGTH**2

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each classifier's margin on each text."""
        margins = np.zeros((len(weights), len(self.text_offsets) - 1))
        buckets = self.buckets.astype(np.intp)
        for margin, classifier in zip(margins, weights):
            word_scores = arrays.row_sums(
                classifier.take(buckets).sum(axis=0), self.word_offsets
            )
            margin[:] = arrays.row_sums(word_scores.take(self.codes), self.text_offsets)
        return margins * self.scale

    def gradient(self, errors: np.ndarray, num_buckets: int) -> np.ndarray:
        num_words = len(self.word_offsets) - 1
        word_errors = arrays.column_sums(
            self.codes, self.text_offsets, errors * self.scale, num_words
        )
        ngrams = self.buckets.T.ravel()
        return arrays.column_sums(
            ngrams, self.word_offsets * _MAX_NGRAM_LENGTH, word_errors, num_buckets
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC model with one `code` and `reliability` row per language, one `weights` row per bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    min_lead: float

    def predict(self, text: Column | str) -> Column:
        """Predict the language of the whole `text` as a `(lang, score, ambiguous)` struct.

        `score` is the language's probability. `ambiguous` is true if it leads the runner-up by
        less than `min_lead`; ties are broken alphabetically. The result is `und`, with score 0 and
        `ambiguous` set, if the text is null or has no letters, or if the model has no languages.
        """
        return map_texts(
            text, self.decode, "lang string, score double, ambiguous boolean"
        )

    def decode(self, texts: pa.Array) -> pa.StructArray:
        ngrams = _NgramBatch.of(texts, self.weights.shape[1])
        probs = self.chances(ngrams.margins(self.weights)) * (
            np.diff(ngrams.text_offsets) > 0
        )
        # Prepend two zero rows as placeholders for an undetermined language and a missing runner-up.
        probs = np.vstack([np.zeros((2, len(texts))), probs])
        second_best, best = np.sort(probs, axis=0)[-2:]
        names = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        columns = [
            names.take(probs.argmax(axis=0)),
            best,
            best - second_best < self.min_lead,
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "ambiguous"])

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted log loss of its codeword."""
        losses = (self.reliability * self.code) @ np.logaddexp(0, -margins)
        losses += (self.reliability * ~self.code) @ np.logaddexp(0, margins)
        likelihoods = np.exp(losses.min(axis=0, initial=np.inf) - losses)
        return likelihoods / likelihoods.sum(axis=0)


def fit_languages(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 8 << 20,
    buckets: int = 1 << 17,
    max_bits: int = 63,
    min_lead: float = 0.1,
) -> LanguageIdentifier:
    """Train a language identifier on the `text` column of `docs`, using `lang` as the label.

    The classifiers are fitted on a sample of at most `max_rows` distinct texts and `max_bytes`,
    balanced across languages as far as the data allows. Rows with a null `lang` or `doc_id` are
    excluded from training, and other columns are ignored.
    """
    fit = partial(_fit, buckets, max_bits, min_lead)
    return fit_on_sample(
        docs, docs.selectExpr("doc_id", "lang label"), max_rows, max_bytes, fit
    )


def _fit(
    buckets: int, max_bits: int, min_lead: float, sample: Sample
) -> LanguageIdentifier:
    languages, labels = np.unique(np.array(sample.labels, object), return_inverse=True)
    code = generate_codewords(len(languages), max_bits)
    weights = np.zeros((code.shape[1], buckets), "f4")
    reliability = np.ones(code.shape)
    if code.size:
        texts = pa.concat_arrays(list(sample.batches))
        slices = arrays.iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_STEP
        )
        batches = [
            (_NgramBatch.of(texts[rows], buckets), labels[rows]) for rows in slices
        ]
        _fit_adagrad(weights, [(ngrams, code[labels].T) for ngrams, labels in batches])
        for ngrams, labels in batches:
            np.add.at(
                reliability, labels, (ngrams.margins(weights).T > 0) == code[labels]
            )
        reliability /= reliability.mean(axis=1, keepdims=True)
    return LanguageIdentifier(tuple(languages), code, reliability, weights, min_lead)


def generate_codewords(num_languages: int, max_bits: int) -> np.ndarray:
    """Generate a code matrix with one row of bits per language.

    Picks the random candidate with the largest minimum Hamming distance between rows. Each column
    is a distinct binary split of the languages. If fewer than `max_bits` splits exist, all are used.
    """
    if num_languages < 2:
        return np.zeros((num_languages, 0), bool)
    rng = np.random.default_rng(0)

    def sample_code() -> np.ndarray:
        splits = rng.random((20 * max_bits, num_languages)) < 0.5
        splits = np.unique(splits ^ splits[:, :1], axis=0)
        return rng.permutation(splits[splits.any(axis=1)])[:max_bits].T

    def min_hamming_distance(code: np.ndarray) -> int:
        return (
            (code[:, None] != code).sum(axis=2)[np.triu_indices(num_languages, 1)].min()
        )

    return max(
        (sample_code() for _ in range(_NUM_CANDIDATE_CODES)), key=min_hamming_distance
    )


def _fit_adagrad(
    weights: np.ndarray, batches: list[tuple[_NgramBatch, np.ndarray]]
) -> None:
    """Fit one logistic regression per bit with AdaGrad, updating `weights` in place."""
    squared_grad_sum = np.full(weights.shape, 1e-3, "f4")
    for step in range(max(_TRAINING_STEPS, len(batches))):
        ngrams, targets = batches[step % len(batches)]
        errors = (arrays.sigmoid(ngrams.margins(weights)) - targets) / targets.shape[1]
        gradients = ngrams.gradient(errors, weights.shape[1]).astype("f4")
        squared_grad_sum += gradients**2
        weights -= _LEARNING_RATE * gradients / np.sqrt(squared_grad_sum)
