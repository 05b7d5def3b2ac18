"""Toxicity scores from a factorization machine over hashed terms (Rendle, 2010).

A text's logit is the sum of a bias, a weight per term, and the dot product of the factors of each
pair of terms. These pairwise interactions capture what a linear model cannot, such as a word that
is an insult only when a group is also mentioned. They are divided by the square root of the term
count, because co-occurrence in a long text is weak evidence that two terms are related.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from ordermill.llm import arrays
from ordermill.llm.sampling import Sample, fit_on_sample
from ordermill.llm.tasks import map_texts
from ordermill.llm.words import hash_words, tokenize_letter_runs

# Word prefixes are also used as terms, so the model generalises to other forms of a word.
_STEM_LENGTHS = (3, 5, 7)
# Cap the term frequency per text so that common words do not dominate.
_MAX_TERM_REPEATS = 3

_SMOOTHING = 20
_TRAINING_STEPS = 200
_TERMS_PER_STEP = 100_000
_WEIGHT_RATE, _FACTOR_RATE = 0.1, 0.05
_SPARSITY, _FACTOR_DECAY = 5e-4, 2e-3


@dataclass
class ToxicityModel:
    """A factorization machine with a bias, plus a weight and latent factors per hash bucket."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full `text` is toxic.

        Text that is null, empty or has no letters is scored using only the bias.
        """
        return map_texts(text, self.probabilities, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        logits, _ = self.forward(*_hash_terms(texts, len(self.weights)))
        return pa.array(arrays.sigmoid(logits))

    def forward(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each text's logit and factor sums in time linear in its number of terms."""
        scale = _interaction_scale(offsets)
        factors = self.factors.take(terms, axis=1)
        factor_sums = arrays.row_sums(factors, offsets)
        sum_of_squares = arrays.row_sums(
            np.einsum("kt,kt->t", factors, factors), offsets
        )
        interactions = ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        return (
            self.bias
            + arrays.row_sums(self.weights[terms], offsets)
            + scale * interactions,
            factor_sums,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
    buckets: int = 1 << 20,
    rank: int = 4,
) -> ToxicityModel:
    """Train on the `text` of `docs` and the 0/1 `toxic` column of `labels`, joined on `doc_id`.

    The model is fitted on a sample of at most `max_rows` distinct texts and `max_bytes` in total,
    with classes balanced as far as the available texts allow. Rows with a null id or label are
    skipped, and other columns are ignored. Without toxic examples, every text scores below 0.5.
    """
    labels = labels.selectExpr("doc_id", "toxic AS label")
    return fit_on_sample(
        docs, labels, max_rows, max_bytes, partial(_fit, buckets, rank)
    )


def _fit(buckets: int, rank: int, sample: Sample) -> ToxicityModel:
    model = ToxicityModel(
        -1.0, np.zeros(buckets, "f4"), np.zeros((rank, buckets), "f4")
    )
    if sample.labels:
        seen, terms, offsets = _index_terms(sample.batches, buckets)
        fitted = _fit_adagrad(
            terms, offsets, np.equal(sample.labels, 1), seen.sum(), rank
        )
        model.bias = fitted.bias
        model.weights[seen], model.factors[:, seen] = fitted.weights, fitted.factors
    return model


def _index_terms(batches: Iterable[pa.Array], buckets: int) -> tuple[np.ndarray, ...]:
    """Return a mask of seen buckets, the terms reindexed over those buckets, and text offsets."""
    hashed_batches = [_hash_terms(texts, buckets) for texts in batches]
    seen = np.zeros(buckets, bool)
    for terms, _ in hashed_batches:
        seen[terms] = True
    bucket_to_feature = np.cumsum(seen, dtype=np.int32) - 1
    for terms, _ in hashed_batches:
        terms[:] = bucket_to_feature[terms]
    return seen, *arrays.concatenate_rows(hashed_batches)


def _hash_terms(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's words and stems into buckets."""
    words = tokenize_letter_runs(texts)
    term_hashes = [hash_words(words.vocabulary)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length).dictionary_encode()
        term_hashes.append(
            arrays.mix64(hash_words(stems.dictionary) + length)[
                stems.indices.to_numpy()
            ]
        )
    buckets_by_word = (np.column_stack(term_hashes) % buckets).astype(np.int32)
    terms = buckets_by_word.take(words.codes, axis=0).ravel()
    return arrays.sort_and_deduplicate_rows(
        terms, words.offsets * len(term_hashes), _MAX_TERM_REPEATS
    )


def _interaction_scale(offsets: np.ndarray) -> np.ndarray:
    return np.maximum(np.diff(offsets), 1) ** -0.5


def _fit_adagrad(
    terms: np.ndarray,
    offsets: np.ndarray,
    is_toxic: np.ndarray,
    num_features: int,
    rank: int,
) -> ToxicityModel:
    """Minimise the log loss with mini-batch AdaGrad.

    Weights are updated by regularised dual averaging (Xiao, 2010), with a higher penalty for terms
    that are similarly frequent in both classes. This keeps the weights of neutral terms at exactly
    zero; otherwise their small errors would accumulate over a long text.
    """
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        -1.0,
        np.zeros(num_features),
        rng.normal(0, 0.01, (rank, num_features)).astype("f4"),
    )
    grad_sum = np.zeros(num_features)
    grad_sq_sum = np.full(num_features, 1e-4)
    factor_grad_sq_sum = np.full(num_features, 1e-4)
    batch_size = min(
        len(is_toxic), max(64, _TERMS_PER_STEP * len(is_toxic) // (len(terms) + 1))
    )
    abs_log_ratio = _abs_log_count_ratio(terms, offsets, is_toxic, num_features)
    for step in range(1, _TRAINING_STEPS + 1):
        row_idx = rng.choice(len(is_toxic), batch_size, replace=False)
        batch_terms, batch_offsets = arrays.take_rows(terms, offsets, row_idx)
        logits, factor_sums = model.forward(batch_terms, batch_offsets)
        errors = (arrays.sigmoid(logits) - is_toxic[row_idx]) / batch_size
        interaction_errors = errors * _interaction_scale(batch_offsets)
        grads_by_text = np.vstack(
            [errors, interaction_errors, interaction_errors * factor_sums]
        )
        weight_grad, self_interaction, *interaction_grads = arrays.column_sums(
            batch_terms, batch_offsets, grads_by_text, num_features
        )

        model.bias -= _WEIGHT_RATE * errors.sum()
        grad_sum += abs_log_ratio * weight_grad
        grad_sq_sum += weight_grad**2
        soft_thresholded = grad_sum - np.clip(
            grad_sum, -_SPARSITY * step, _SPARSITY * step
        )
        model.weights = -_WEIGHT_RATE * soft_thresholded / np.sqrt(grad_sq_sum)

        factor_grad = (
            np.array(interaction_grads, "f4").reshape(rank, num_features)
            - self_interaction.astype("f4") * model.factors
        )
        factor_grad_sq_sum += np.einsum("kt,kt->t", factor_grad, factor_grad)
        learning_rates = (_FACTOR_RATE / np.sqrt(factor_grad_sq_sum)).astype("f4")
        model.factors = (model.factors - learning_rates * factor_grad) / (
            1 + learning_rates * _FACTOR_DECAY
        )
    return model


def _abs_log_count_ratio(
    terms: np.ndarray, offsets: np.ndarray, is_toxic: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each term's absolute smoothed log-count ratio between the two classes."""
    term_counts = np.zeros((2, num_features))
    for start, end, toxic in zip(offsets, offsets[1:], is_toxic):
        np.add.at(term_counts[0 if toxic else 1], terms[start:end], 1.0)
    class_fractions = (term_counts.sum(axis=1, keepdims=True) + 1) / (
        term_counts.sum() + 2
    )
    toxic, non_toxic = np.log(term_counts / class_fractions + _SMOOTHING)
    return np.abs(toxic - non_toxic)
