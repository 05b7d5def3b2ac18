"""Train a maximum-entropy language model on a full corpus and score texts with it.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. A token's
probability is that of its outcome given the history (see `maxent`). Each ranked word has its own
outcome; rarer words share one, in proportion to their add-one smoothed counts. All word counts are
stored in a table. Only frequent words are broadcast; the rest are looked up with a join.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). Each step broadcasts the
weights, runs gradient descent on each task's partition of new documents, and averages the updates.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays
from ordermill.llm.maxent import (
    NUM_OUTCOMES,
    OOV_OUTCOME,
    BRANCHING_FACTOR,
    Events,
    MaxEnt,
    assign_outcomes,
)
from ordermill.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    map_texts,
    sanitise_text,
)
from ordermill.llm.words import hash_words, tokenize_on_whitespace
from ordermill.operators.joins import skew_join
from ordermill.scratch import materialize_table

_END_TOKEN = 0
_NUM_CONTEXT_WORDS = 32
_BATCHES_PER_COUNT = 16
_TOKENS_PER_WORKER = 3_000_000
_SUM_BLOCK_SIZE = 1 << 14


@dataclass(frozen=True)
class _Lexicon:
    """Frequent words sorted by hash, with their counts and frequency ranks.

    Only the top `ranked` words have a unique rank; all others share the rank `ranked`.
    """

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    ranked: int

    @classmethod
    def of(cls, counts: DataFrame, min_count: int, max_ranked: int) -> _Lexicon:
        table = counts.where(F.col("count") >= min_count).toArrow().sort_by("word")
        # Append a sentinel entry for all words outside the lexicon.
        words = np.append(table["word"], 2**63 - 1)
        counts = np.append(table["count"], 0)
        num_ranked = min(len(table), max_ranked)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        return cls(
            words, counts, np.minimum(ranks, num_ranked).astype(np.int32), num_ranked
        )

    def entries(self, words: np.ndarray) -> np.ndarray:
        order = np.argsort(words)
        indices = np.empty(len(words), int)
        indices[order] = np.searchsorted(self.words, words[order])
        return np.where(self.words[indices] == words, indices, len(self.words) - 1)


@dataclass(frozen=True)
class _Predictor:
    """The fixed-size part of the model sent to tasks. `outcomes` is indexed by word rank."""

    SCORED = "n_tokens long, n_known long, log_counts double, log_rest double, rare array<long>"

    lexicon: _Lexicon
    outcomes: np.ndarray
    mass: np.ndarray
    maxent: MaxEnt

    def events(self, entries: np.ndarray, offsets: np.ndarray) -> Events:
        ranks = self.lexicon.ranks[entries]
        return self.maxent.events(ranks, self.outcomes[ranks], offsets)

    def descend(self, texts: Iterable[pa.Array]) -> np.ndarray:
        """Train a local copy and return `[delta * update count, update count]` per weight row."""
        local_model = copy.deepcopy(self.maxent)
        for batch in texts:
            words, codes, offsets = _tokenize(batch)
            local_model.learn(self.events(self.lexicon.entries(words)[codes], offsets))
        update_counts = (local_model.visits - self.maxent.visits).astype("f4")[:, None]
        return np.hstack(
            [(local_model.weights - self.maxent.weights) * update_counts, update_counts]
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's partial score, excluding the count terms of its `rare` tokens."""
        words, codes, offsets = _tokenize(texts)
        entries = self.lexicon.entries(words)
        counts = self.lexicon.counts[entries][codes]
        events = self.events(entries[codes], offsets)
        log_ratios = self.maxent.log_probabilities(events) - np.log(
            self.mass[events.outcomes]
        )
        rare_indices = np.flatnonzero(counts == 0)
        rare_offsets = np.searchsorted(rare_indices, offsets)
        columns = {
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets - rare_offsets),
            "log_counts": arrays.row_sums(np.log10(counts + 1), offsets),
            "log_rest": arrays.row_sums(log_ratios, offsets) / math.log(10),
            "rare": pa.ListArray.from_arrays(rare_offsets, words[codes[rare_indices]]),
        }
        return pa.record_batch(columns).to_struct_array()


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on `tokens` tokens. `counts` has `(word, count)` for all `distinct` words."""

    counts: DataFrame
    tokens: int
    distinct: int
    predictor: _Predictor

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, n_tokens, n_known, train_tokens, base_score, score)` for each row.

        `score` is the log10 probability of the whole text; `base_score` is the same under an
        add-one smoothed unigram model. Both map all unseen words to one unknown token. Null or
        empty text is scored as just the end token. Duplicate rows and null ids are scored
        normally, and columns other than `doc_id` and `text` are ignored.
        """
        partial_score = map_texts("text", self.predictor.score, _Predictor.SCORED)
        scored = docs.select("doc_id", partial_score.alias("part")).select(
            "doc_id", "part.*"
        )
        scored = materialize_table(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
        rare_tokens = scored.select("row", F.explode("rare").alias("word"))
        rare_stats = (
            skew_join(rare_tokens, self.counts, "word", "inner")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        log_counts = F.expr("log_counts + coalesce(logs, 0)")
        log_total = math.log10(self.tokens + self.distinct + 1)
        return skew_join(scored.drop("rare"), rare_stats, "row").select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + coalesce(known, 0)").alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_rest")).alias("score"),
        )


def fit_language_model(
    docs: DataFrame,
    steps: int = 3,
    buckets: int = 1 << 16,
    ranked_words: int = 1 << 17,
    broadcast_words: int = 1 << 20,
) -> LanguageModel:
    """Train for one epoch on the `text` of `docs`, with `steps` rounds of parameter mixing.

    Each feature has `buckets` weight rows. At most `broadcast_words` words are broadcast to tasks.
    The top `ranked_words` of those are clustered and modelled individually, both as context and as
    prediction targets. Null text is treated as empty, duplicate rows count each time, and empty
    input produces a model with an empty vocabulary.
    """
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    partial_counts = map_batches(
        texts.select("text"), _count_words, "word long, count long"
    )
    counts = materialize_table(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens yield fewer than sqrt(2N) distinct counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    num_tokens = sum(count * n for count, n in histogram)
    vocab_size = sum(n for _, n in histogram)
    cumulative = zip(histogram, accumulate(n for _, n in histogram))
    min_count = next(
        (count + 1 for (count, _), n in cumulative if n > broadcast_words), 1
    )
    lexicon = _Lexicon.of(counts, min_count, ranked_words)

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    contexts = _sum_over_tasks(texts, parallelism, partial(_count_contexts, lexicon))
    contexts = contexts.reshape(-1, _NUM_CONTEXT_WORDS)[: lexicon.ranked]
    outcomes, parents = assign_outcomes(contexts, np.sort(lexicon.counts)[::-1])
    outcomes = np.append(outcomes, np.int32(OOV_OUTCOME))
    mass = np.bincount(
        outcomes[lexicon.ranks], lexicon.counts + 1, len(parents) * BRANCHING_FACTOR
    )
    mass[OOV_OUTCOME] += num_tokens + vocab_size + 1 - mass.sum()

    predictor = _Predictor(
        lexicon, outcomes, mass, MaxEnt.untrained(parents, mass, buckets)
    )
    for step in range(steps):
        num_tasks = min(num_tokens // (steps * _TOKENS_PER_WORKER) + 1, 2 * parallelism)
        shard = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step)
        updates = _sum_over_tasks(shard, num_tasks, predictor.descend).reshape(
            -1, BRANCHING_FACTOR + 1
        )
        if len(updates):
            predictor.maxent.weights += updates[:, :-1] / np.maximum(updates[:, -1:], 1)
            predictor.maxent.visits += updates[:, -1] / num_tasks
    return LanguageModel(counts, num_tokens, vocab_size, predictor)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's index into them, and per-text token offsets."""
    words = tokenize_on_whitespace(texts)
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    offsets = words.offsets + np.arange(len(words.offsets))
    return (
        np.append(hash_words(words.vocabulary).view(np.int64), _END_TOKEN),
        codes,
        offsets,
    )


def _count_words(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, codes, _ = _tokenize(batch["text"])
        counts = np.bincount(codes)
        return pa.record_batch({"word": words, "count": counts}).filter(counts > 0)

    for partial_counts in batched(
        map(count_batch, rebatch_by_bytes(batches)), _BATCHES_PER_COUNT
    ):
        grouped = pa.Table.from_batches(partial_counts).group_by(
            "word", use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from totals.select(["word", "count"]).to_batches()


def _count_contexts(lexicon: _Lexicon, texts: Iterable[pa.Array]) -> np.ndarray:
    """Count co-occurrences of each ranked word with the nearest preceding high-frequency word."""
    counts = np.zeros((lexicon.ranked + 1) * _NUM_CONTEXT_WORDS)
    for batch in texts:
        words, codes, _ = _tokenize(batch)
        ranks = lexicon.ranks[lexicon.entries(words)][codes]
        context_indices = np.flatnonzero(ranks < _NUM_CONTEXT_WORDS)
        contexts = np.repeat(
            ranks[context_indices], np.diff(context_indices, append=len(ranks) - 1)
        )
        np.add.at(
            counts,
            ranks[len(ranks) - len(contexts) :] * _NUM_CONTEXT_WORDS + contexts,
            1.0,
        )
    return counts


def _sum_over_tasks(
    texts: DataFrame,
    num_tasks: int,
    partition_fn: Callable[[Iterable[pa.Array]], np.ndarray],
) -> np.ndarray:
    """Apply `partition_fn` to each partition and return the flattened element-wise sum.

    The results must all have the same size. They are reduced block by block in a shuffle, so only
    the total is collected to the driver.
    """
    broadcast_fn = texts.sparkSession.sparkContext.broadcast(partition_fn)

    def compute_blocks(batches: Batches) -> Batches:
        values = (
            broadcast_fn.value(batch["text"] for batch in rebatch_by_bytes(batches))
            .astype("f4")
            .ravel()
        )
        offsets = np.append(np.arange(0, len(values), _SUM_BLOCK_SIZE), len(values))
        yield pa.record_batch(
            {"start": offsets[:-1], "block": arrays.to_binary(values, offsets)}
        )

    def sum_blocks(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                values = np.frombuffer(block.as_buffer(), "f4").astype(float)
                totals[start] = totals.get(start, 0) + values
        for start, total in totals.items():
            yield pa.record_batch(
                {"start": [start], "block": [total.astype("f4").tobytes()]}
            )

    schema = "start long, block binary"
    partials = map_batches(
        texts.select("text").coalesce(num_tasks), compute_blocks, schema
    )
    blocks = (
        map_batches(partials.repartition("start"), sum_blocks, schema)
        .toArrow()
        .sort_by("start")
    )
    broadcast_fn.destroy()
    return np.frombuffer(b"".join(blocks["block"].to_pylist()), "f4")
