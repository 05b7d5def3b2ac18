"""Folds for held-out evaluation, and bounded samples for fitting classifiers."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable
from functools import partial
from itertools import accumulate
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    map_batches,
    sanitise_text,
    create_integer_table,
)
from ordermill.scratch import materialize_table

Model = TypeVar("Model")


class Sample(NamedTuple):
    """Texts in batches of bounded size, to be read once, and the label of each text."""

    batches: Iterable[pa.Array]
    labels: list


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of `doc_id` as text leaves the remainder `fold`; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    fit: Callable[[Sample], Model],
) -> Model:
    """What `fit` makes of at most `max_rows` whole texts of `max_bytes`, with `(doc_id, label)`.

    It runs as a task, so that only the fitted model comes back to this process.

    Null labels and ids are skipped. Copies of a text with one label count once, so that a large
    group of copies cannot crowd out the rest, and labels get equal shares as far as they have
    texts. The choice depends on the texts alone, not on how the rows are partitioned.
    """
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    sizes = texts.select("doc_id", "digest", F.octet_length("text").alias("bytes"))
    labelled = sizes.join(
        labels.select("doc_id", "label").dropna().distinct(), "doc_id"
    )
    distinct = materialize_table(
        labelled.where(F.col("bytes") <= max_bytes)
        .groupBy("digest", "bytes", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    # A random place among the texts of a label. Those far down are dropped before the sort.
    place = (
        F.pmod(F.xxhash64("digest", "label"), F.lit(1 << 50))
        / (1 << 50)
        * F.col("count")
    )
    counted = distinct.join(distinct.groupBy("label").count(), "label")
    first = counted.where(place < 2 * max_rows).orderBy(place, "digest").take(max_rows)
    totals = accumulate(row.bytes for row in first)
    chosen = [row for row, total in zip(first, totals) if total <= max_bytes]
    if not chosen:
        return fit(Sample([], []))
    keys = ((row.doc_id, row.digest, number) for number, row in enumerate(chosen))
    wanted = create_integer_table(
        docs.sparkSession, keys, ["doc_id", "digest", "number"]
    )
    fetched = texts.join(F.broadcast(wanted), ["doc_id", "digest"]).select(
        "number", "text"
    )
    in_order = fetched.distinct().repartition(1).sortWithinPartitions("number")
    task = partial(_fit_in_task, fit, [row.label for row in chosen])
    [fitted] = map_batches(in_order, task, "model binary").collect()
    return pickle.loads(zlib.decompress(fitted.model))


def _fit_in_task(
    fit: Callable[[Sample], Model], labels: list, batches: Batches
) -> Batches:
    model = fit(Sample((batch["text"] for batch in rebatch_by_bytes(batches)), labels))
    yield pa.record_batch({"model": [zlib.compress(pickle.dumps(model), 1)]})
