"""Pack documents into fixed-capacity training sequences with little padding.

Only a histogram of chunk lengths is collected to the driver. The resulting plan assigns a slot to
the n-th chunk of each length, so chunks are ranked within their length and joined to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concatenate_ranges,
    to_binary,
)
from ordermill.llm.packing_plan import Run, plan_sequences
from ordermill.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    sanitise_text,
    create_integer_table,
)
from ordermill.llm.tokens import Vocabulary
from ordermill.scratch import materialize_table

_SLOT_COLUMNS = "length first_rank end_rank first_sequence copies first_offset".split()
_ROWS_PER_SHARD = 128


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into chunks of at most `capacity` tokens.

    Returns `(doc_id, piece, start, length, ids)`, where `ids` holds little-endian uint32 values.
    Only documents exceeding `capacity` are split, and only the last chunk may be short. Null or
    empty text produces one chunk containing just `end_id`. Duplicate rows and null ids are
    processed like any other row, and extra columns are ignored.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            ids, offsets = broadcast_vocabulary.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            doc_idx = offsets_to_row_indices(sizes_to_offsets(chunk_counts))
            chunk_idx = concatenate_ranges(np.zeros_like(chunk_counts), chunk_counts)
            chunk_lengths = np.minimum(
                capacity, doc_lengths[doc_idx] - chunk_idx * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * capacity,
                    "length": chunk_lengths,
                    "ids": to_binary(ids, sizes_to_offsets(chunk_lengths)),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int,
    num_groups: int = 512,
    small_chunk_ratio: float = 1 / 3,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, replacing existing columns of those names.

    `chunks` requires `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises
    `ValueError`. Sequences are numbered from 0 and filled without gaps. Ties are broken by `doc_id`
    and `piece`, duplicate rows each get a slot, and empty input returns no rows. A higher
    `num_groups` reduces rounding and packs more tightly; see `plan_sequences` for details.
    """
    chunks = chunks.drop("sequence_id", "offset")
    materialized = materialize_table(
        chunks.select("length", F.struct("*").alias("row"))
    )
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    runs = plan_sequences(histogram, capacity, num_groups, small_chunk_ratio)
    slots = create_integer_table(chunks.sparkSession, _slots(runs), _SLOT_COLUMNS)
    joined = _rank_within_length(materialized, histogram).join(
        F.broadcast(slots), "length"
    )
    return joined.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into `(sequence_id, ids, doc_ids, offsets)` rows."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _slots(runs: list[Run]) -> Iterator[tuple[int, ...]]:
    """Yield rows mapping each rank range within a length to its sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for run in runs:
        offset = 0
        for length, copies in run.contents:
            first_rank = next_rank[length]
            next_rank[length] += copies * run.sequences
            yield length, first_rank, next_rank[length], first_sequence, copies, offset
            offset += length * copies
        first_sequence += run.sequences


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 0, sharding frequent lengths to avoid skew."""
    spark = chunks.sparkSession
    max_shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_counts = (
        (length, min(max_shards, -(-n // _ROWS_PER_SHARD)))
        for length, n in histogram.items()
    )
    sharded = chunks.join(
        F.broadcast(create_integer_table(spark, shard_counts, ["length", "shards"])),
        "length",
    )
    sharded = sharded.selectExpr(
        "length", "row", "pmod(xxhash64(row.doc_id, row.piece), shards) AS shard"
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("earlier", preceding_count)
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("row.doc_id", "row.piece")
    )
    ranked = sharded.withColumn("place", rank_in_shard).join(
        shard_offsets, ["length", "shard"]
    )
    return ranked.selectExpr("length", "row", "earlier + place - 1 AS rank")
