"""Path utilities and persistent progress tracking for any Hadoop-compatible file system."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Parquet files are much smaller with this codec than with Snappy, the default.
COMPRESSION = "zstd"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of any data file in `directory`, or None if there are none."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if file_system.exists(hadoop_path):
        statuses = file_system.listStatus(hadoop_path)
        for path in (status.getPath() for status in statuses):
            if not path.getName().startswith(("_", ".")):
                return path.toString()
    return None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class MarkerFileSet:
    """A persistent set of names, stored as empty marker files so that each write is atomic."""

    _PREFIX = "entry-"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __contains__(self, name: str) -> bool:
        return exists(self._spark, self._path(name))

    def record(self, name: str) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._path(name))
        file_system.createNewFile(hadoop_path)

    def names(self) -> list[str]:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        if not file_system.exists(hadoop_path):
            return []
        files = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        markers = (file for file in files if file.startswith(self._PREFIX))
        return sorted(unquote(marker.removeprefix(self._PREFIX)) for marker in markers)

    def _path(self, name: str) -> str:
        return f"{self._folder}/{self._PREFIX}{quote(name, safe='')}"


class ProgressTracker:
    """Track which operations have started but not finished, across processes."""

    def __init__(self, spark: SparkSession, folder: str):
        # Markers are numbered per operation: even numbers record a start, odd ones a completion.
        self._marks = MarkerFileSet(spark, folder)

    def unfinished(self) -> set[str]:
        return {
            operation
            for operation, marker_count in self._counts().items()
            if marker_count % 2
        }

    def was_begun(self, operation: str) -> bool:
        return f"{operation} 0" in self._marks

    def begin(self, operation: str) -> None:
        self._marks.record(f"{operation} {self._counts()[operation] // 2 * 2}")

    def end(self, *operations: str) -> None:
        for operation, marker_count in self._counts().items():
            if operation in operations and marker_count % 2:
                self._marks.record(f"{operation} {marker_count}")

    @contextmanager
    def during(self, operation: str) -> Iterator[None]:
        """Track `operation` around a block, leaving it unfinished if the block raises."""
        self.begin(operation)
        yield
        self.end(operation)

    def _counts(self) -> Counter:
        return Counter(name.rpartition(" ")[0] for name in self._marks.names())
