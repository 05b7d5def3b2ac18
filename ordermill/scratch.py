"""Scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from contextlib import suppress
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from ordermill.files import COMPRESSION, resolve_hadoop_path, qualify_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folder_lock = threading.Lock()
_cleanup_folders = []
_folders_by_table = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A cluster must name one. Only a local session falls back on a temporary folder, which it
    removes when the process ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            sc.setCheckpointDir(_local_temp_folder(sc.master))
        return sc.getCheckpointDir()


def _local_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="ordermill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder and register it for cleanup at process exit."""
    path = f"{get_shared_folder(spark)}/ordermill-{uuid.uuid4().hex}"
    _cleanup_folders.append(resolve_hadoop_path(spark, path))
    return path


@atexit.register
def _remove_scratch_folders() -> None:
    with suppress(Py4JError, ConnectionError):
        for file_system, folder in _cleanup_folders:
            file_system.delete(folder, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared folder.

    A checkpoint inherits the size estimate of its plan, and that estimate compounds across loop
    iterations. A Parquet table reports its actual size and supports column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=partition_by, compression=COMPRESSION)
    table = spark.read.schema(rows.schema).parquet(path)
    _folders_by_table[table] = resolve_hadoop_path(spark, path)
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files backing `materialize_table` results. They must not be read afterwards."""
    for table in tables:
        file_system, folder = _folders_by_table.pop(table)
        file_system.delete(folder, True)
