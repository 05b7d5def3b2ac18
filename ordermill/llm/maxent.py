"""A hashed maximum-entropy model for next-word prediction, with a class-factored softmax.

One softmax selects the word's class and a second selects a child of that class (Goodman, 2001).
A child is either a word or a nested group with its own softmax, so each class is a Huffman tree
with one outcome per word. Each context feature is hashed to one weight row per softmax (Mikolov
et al., 2011), so scoring a token reads four short rows for each level on its path.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from ordermill.llm import arrays

BRANCHING_FACTOR = 16
# Number of outcomes directly under the classes (the first groups). Nested groups' outcomes follow.
NUM_OUTCOMES = BRANCHING_FACTOR * BRANCHING_FACTOR
# The only outcome of the last class, shared by all words that are too rare to be clustered.
OOV_OUTCOME = NUM_OUTCOMES - 1

# Context word lags for each feature: a bigram, a trigram and a skip bigram.
_WORD_FEATURES = ((1,), (1, 2), (2,))
_CLASS_FEATURE = (1, 2, 3)
NUM_FEATURES = len(_WORD_FEATURES) + 1

_BATCH_SIZE = 4096
_RATE, _CAUTION = 2.0, 16.0
_CLUSTERING_PASSES = 15


class Events(NamedTuple):
    """Each token's weight row index per feature, and its outcome `group * BRANCHING_FACTOR + slot`."""

    rows: np.ndarray
    outcomes: np.ndarray


class _Decisions(NamedTuple):
    events: np.ndarray
    rows: np.ndarray
    softmaxes: np.ndarray
    choices: np.ndarray


@dataclass
class MaxEnt:
    """A maximum-entropy model with a hierarchical softmax.

    `priors` holds the class logits, followed by the logits of each group's children. `parents`
    holds the outcome that leads to each group; the classes are children of the root, group -1.
    """

    parents: np.ndarray
    priors: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, parents: np.ndarray, mass: np.ndarray, buckets: int) -> MaxEnt:
        """Create a model that predicts outcomes in proportion to `mass`, regardless of context."""
        group_mass = np.maximum(mass, 1e-9).reshape(-1, BRANCHING_FACTOR)
        for group in range(BRANCHING_FACTOR, len(parents)):
            group_mass.flat[parents[group]] = group_mass[group].sum()
        priors = np.vstack([group_mass[:BRANCHING_FACTOR].sum(axis=1), group_mass])
        priors = np.log(priors / priors.sum(axis=1, keepdims=True)).astype("f4")
        num_rows = NUM_FEATURES * buckets
        return cls(
            parents,
            priors,
            np.zeros((num_rows, BRANCHING_FACTOR), "f4"),
            np.zeros(num_rows),
        )

    @cached_property
    def _classes(self) -> np.ndarray:
        """The top-level class of each group."""
        groups = np.arange(len(self.parents))
        while groups.max() >= BRANCHING_FACTOR:
            groups = np.where(
                groups < BRANCHING_FACTOR,
                groups,
                self.parents[groups] // BRANCHING_FACTOR,
            )
        return groups.astype(np.int8)

    def events(
        self, word_ids: np.ndarray, outcomes: np.ndarray, offsets: np.ndarray
    ) -> Events:
        """Build events with hashed context features from each token's word id and outcome."""
        positions = arrays.concatenate_ranges(
            np.zeros(len(offsets) - 1, int), np.diff(offsets)
        )
        features = [(word_ids, lags) for lags in _WORD_FEATURES]
        features.append((self._classes[outcomes // BRANCHING_FACTOR], _CLASS_FEATURE))
        buckets = len(self.weights) // NUM_FEATURES
        rows = []
        for feature_id, (symbols, lags) in enumerate(features):
            key = np.zeros(len(word_ids), np.uint64)
            for lag in lags:
                key += np.where(positions >= lag, np.roll(symbols, lag) + 1, 0).astype(
                    np.uint64
                )
                key *= arrays.GOLDEN_GAMMA
            # The group softmaxes use the rows that follow a feature's base row.
            rows.append(
                ((key >> 32) * (buckets - BRANCHING_FACTOR) >> 32).astype(np.int32)
                + feature_id * buckets
            )
        return Events(np.array(rows), outcomes)

    def log_probabilities(self, events: Events) -> np.ndarray:
        """Return the natural log probability of each event's outcome."""
        decisions = self._decisions(events)
        probs = np.empty(len(decisions.events), "f4")
        for start in range(0, len(probs), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            exp_logits, totals = self._odds(
                decisions.rows[:, batch], decisions.softmaxes[batch]
            )
            probs[batch] = (
                exp_logits[np.arange(len(exp_logits)), decisions.choices[batch]]
                / totals
            )
        return np.bincount(decisions.events, np.log(probs, dtype=float))

    def learn(self, events: Events) -> None:
        """Run one gradient descent pass, decaying each row's learning rate with its update count."""
        decisions = self._decisions(events)
        steps = -(-len(decisions.events) // _BATCH_SIZE)
        update_counts = np.bincount(decisions.rows.ravel(), minlength=len(self.visits))
        rates = _RATE / (
            _CAUTION + np.sqrt(self.visits + update_counts / 2) + update_counts / steps
        )
        rates = rates.astype(np.complex64)
        self.visits += update_counts
        # View each pair of weights as one complex number to halve the number of scatter-adds.
        columns = self.weights.view(np.complex64).T
        for step in range(steps):
            batch = slice(step, None, steps)
            rows = decisions.rows[:, batch].astype(np.intp)
            residuals, totals = self._odds(rows, decisions.softmaxes[batch])
            residuals /= -totals[:, None]
            residuals[np.arange(len(residuals)), decisions.choices[batch]] += 1
            residuals = np.ascontiguousarray(residuals.view(np.complex64).T)
            for feature_rows in rows:
                for column, updates in zip(
                    columns, residuals * rates.take(feature_rows)
                ):
                    np.add.at(column, feature_rows, updates)

    def _odds(
        self, rows: np.ndarray, softmaxes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exponentiated logits and softmax denominator for each decision."""
        scores = self.priors.take(softmaxes, axis=0)
        for feature_rows in rows:
            scores += self.weights.take(feature_rows, axis=0)
        np.exp(scores, out=scores)
        return scores, scores @ np.ones(BRANCHING_FACTOR, "f4")

    def _decisions(self, events: Events) -> _Decisions:
        """Expand each event into the decisions on its tree path. `OOV_OUTCOME` stops at its class."""
        event_ids = np.arange(len(events.outcomes), dtype=np.int32)
        outcomes = np.where(
            events.outcomes == OOV_OUTCOME,
            self.parents[BRANCHING_FACTOR - 1],
            events.outcomes,
        )
        levels = [(event_ids, outcomes)]
        while len(non_root := np.flatnonzero(outcomes >= 0)):
            event_ids = event_ids[non_root]
            outcomes = self.parents[outcomes[non_root] // BRANCHING_FACTOR]
            levels.append((event_ids, outcomes))
        event_ids, outcomes = map(np.concatenate, zip(*levels))
        softmaxes = outcomes // BRANCHING_FACTOR + 1
        rows = events.rows.take(event_ids, axis=1)
        rows += softmaxes
        rows %= len(self.weights)
        return _Decisions(
            event_ids, rows, softmaxes, (outcomes % BRANCHING_FACTOR).astype(np.int8)
        )


def assign_outcomes(
    contexts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a unique outcome for each word and the parent outcome of each group.

    Words must be sorted by descending frequency. Below the class level, each group is numbered
    before its parent.
    """
    classes = _cluster_words(contexts)
    # Word outcomes come first, followed by group outcomes.
    outcomes = [0] * len(classes) + list(range(-BRANCHING_FACTOR, 0))

    def assign_children(group: int, children: list[tuple[int, int]]) -> None:
        for slot, (_, child) in enumerate(children):
            outcomes[child] = group * BRANCHING_FACTOR + slot

    for class_id in range(BRANCHING_FACTOR - 1):
        word_ids = np.flatnonzero(classes == class_id)
        heap = sorted(zip(counts[word_ids].tolist(), word_ids.tolist()))
        while len(heap) > BRANCHING_FACTOR:
            # Only the group of the rarest words has empty slots.
            rarest = [
                heapq.heappop(heap)
                for _ in range((len(heap) - 2) % (BRANCHING_FACTOR - 1) + 2)
            ]
            assign_children(len(outcomes) - len(classes), rarest)
            heapq.heappush(heap, (sum(count for count, _ in rarest), len(outcomes)))
            outcomes.append(0)
        assign_children(class_id, heap)
    return tuple(np.split(np.array(outcomes, np.int32), [len(classes)]))


def _cluster_words(contexts: np.ndarray) -> np.ndarray:
    """Assign each word a class by context likelihood, reserving the last for `OOV_OUTCOME`."""
    if not len(contexts):
        return np.zeros(0, int)
    totals = contexts[
        np.geomspace(1, len(contexts), BRANCHING_FACTOR - 1).astype(int) - 1
    ]
    for _ in range(_CLUSTERING_PASSES):
        context_probs = (totals + 0.1) / (totals + 0.1).sum(axis=1, keepdims=True)
        classes = (contexts @ np.log(context_probs).T).argmax(axis=1)
        is_member = classes == np.arange(BRANCHING_FACTOR - 1)[:, None]
        totals = is_member.astype(contexts.dtype) @ contexts
    return classes
