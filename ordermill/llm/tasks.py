"""Helpers for running NumPy and Arrow code on bounded-size batches in Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.files import write_bytes
from ordermill.llm.arrays import iter_bounded_slices
from ordermill.scratch import new_scratch_path

BATCH_BYTES = 2 << 20

# Slightly under 2 * BATCH_BYTES, because Spark only closes an Arrow batch after a row hits the limit.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 3_900_000

Batches = Iterator[pa.RecordBatch]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, including those that start later."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark)}/{package_dir.name}-modules.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `TRANSFER_BYTES`, unless the session sets a limit.

    Executors build each batch off-heap and let it grow to 64 MB by default.
    """
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def create_integer_table(
    spark: SparkSession, rows: Iterable[Sequence[int]], column_names: Sequence[str]
) -> DataFrame:
    """Create an int64 DataFrame that executors can read without starting a Python worker."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), names=column_names))


def sanitise_text(text: Column | str) -> Column:
    """Replace null `text` with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """Split batches so that each holds up to about `BATCH_BYTES` of `column`."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(batch[column]).to_numpy(), BATCH_BYTES
        ):
            yield batch[row_slice]
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` after shipping this package and limiting the batch size."""
    ship_package(df.sparkSession)
    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, treating null as empty.

    `func` receives batches of about `BATCH_BYTES`. It is broadcast, so any state it holds, such as
    model weights, must have a fixed size.
    """
    spark = SparkSession.active()
    ship_package(spark)
    _limit_arrow_batch_bytes(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [broadcast_func.value(batch["text"]) for batch in batches]
        )

    return F.arrow_udf(apply_in_batches, return_type)(sanitise_text(text))
