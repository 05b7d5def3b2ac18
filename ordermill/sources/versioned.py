"""A versioned Parquet table that supports merge-on-read upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.files import MarkerFileSet
from ordermill.functions.columns import all_not_null
from ordermill.operators.changes import latest_by_key
from ordermill.operators.keys import KeySet
from ordermill.sources.warehouse import empty_dataframe

# Compaction rewrites the snapshot once the deltas reach this fraction of its row count.
REWRITE_THRESHOLD = 0.25

_KINDS = _CHANGES, _MERGED, _SNAPSHOT = "changes", "merged", "snapshot"


class VersionedTable:
    """A table stored as a snapshot folder plus one delta folder per subsequent version.

    A folder is visible only once it is recorded in the commit log, so an interrupted write leaves
    the previous version readable. Rewriting a committed version is a no-op, and `before` reads the
    state prior to a version; together they make replaying a load or micro-batch idempotent.
    Versions must be consecutive, upserted keys must be non-null, and concurrent writers are not
    supported.

    Recent deltas are compacted every `compact_every` versions, and every `compact_every` compacted
    folders are compacted in turn. The snapshot is rewritten only when the deltas reach
    `REWRITE_THRESHOLD`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._changes_schema = f"{schema}, _version bigint, _removed boolean"
        self._compact_every = compact_every
        self._ledger = MarkerFileSet(spark, f"{path}/_versions")
        self._names: list[str] = []

    @property
    def next_version(self) -> int:
        return max(map(_parse_version, self._recorded()), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`."""
        return self._merged(*self._parts(before))

    def matching(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match a row of `lookup_df` on all of its columns.

        The first lookup column must be an integer ID. Snapshots are sorted by key, so a small
        batch can skip data that does not contain its keys.
        """
        if not any(self._folders(before)):
            return empty_dataframe(self.spark, self.schema)
        key_set, (snapshot_df, delta_df) = KeySet(lookup_df), self._parts(before)
        if not set(lookup_df.columns) <= set(self.keys):
            # An update to a non-key column can change whether a row matches, so filter after merging.
            return key_set.select(self._merged(key_set.select(snapshot_df), delta_df))
        return self._merged(
            key_set.select(snapshot_df), delta_df and key_set.select(delta_df)
        )

    def snapshot(self, rows: DataFrame, version: int) -> None:
        """Write a key-sorted snapshot, for tables too large to scan fully in every batch."""
        self.replace(self._by_key(rows), version)

    def replace(self, rows: DataFrame, version: int) -> None:
        self._store(rows.select(self._typed_columns()), version, _SNAPSHOT)

    def upsert(
        self, rows: DataFrame, version: int, removed: Column | None = None
    ) -> DataFrame:
        """Upsert one row per key, delete those flagged `removed`, and return the rest as stored."""
        delta_df = rows.select(
            *self._typed_columns(),
            F.lit(version).cast("bigint").alias("_version"),
            (F.lit(False) if removed is None else removed).alias("_removed"),
        )
        folder = self._store(delta_df, version, _CHANGES)
        if version and version % self._compact_every == 0:
            self._compact(version)
        return self._present(self._load([folder], self._changes_schema))

    def merge_changes(self, changes: DataFrame, version: int) -> DataFrame:
        """Upsert the latest change per key, unless the stored `last_change_id` is equal or newer."""
        existing_df = self.matching(changes.select(self.keys), version).where(
            all_not_null("last_change_id")
        )
        applied_ids_df = existing_df.select(
            *self.keys, F.col("last_change_id").alias("seen")
        )
        incoming_df = changes.withColumnRenamed("change_id", "last_change_id").select(
            self.schema.names
        )
        latest_df = latest_by_key(incoming_df, self.keys, ["last_change_id"])
        is_new = F.col("seen").isNull() | (F.col("seen") < F.col("last_change_id"))
        return self.upsert(
            latest_df.join(applied_ids_df, self.keys, "left").where(is_new), version
        )

    def superseded_folders(self) -> list[str]:
        """List the folders no longer needed to read the table or replay its latest version."""
        latest_version = self.next_version - 1
        snapshot, deltas = self._folders(latest_version)
        older_folders = (
            name for name in self._recorded() if _parse_version(name) < latest_version
        )
        return [
            f"{self.path}/{name}"
            for name in older_folders
            if name not in (snapshot, *deltas)
        ]

    def _parts(self, before: int | None) -> tuple[DataFrame, DataFrame | None]:
        """Load the latest snapshot and its subsequent deltas (None if there are no deltas)."""
        snapshot, deltas = self._folders(before)
        snapshot_df = (
            self._load([snapshot], self.schema)
            if snapshot
            else empty_dataframe(self.spark, self.schema)
        )
        return snapshot_df, self._load(deltas, self._changes_schema) if deltas else None

    def _merged(self, rows: DataFrame, delta_df: DataFrame | None) -> DataFrame:
        if delta_df is None:
            return rows
        latest_df = latest_by_key(delta_df, self.keys, ["_version"])
        return self._present(latest_df).unionByName(
            rows.join(delta_df, self.keys, "left_anti")
        )

    def _compact(self, version: int) -> None:
        snapshot, deltas = self._folders(version + 1)
        if deltas[-1:] != [_folder(version, _CHANGES)]:
            return
        snapshot_row_count = (
            self._load([snapshot], self.schema).count() if snapshot else 0
        )
        if (
            self._load(deltas, self._changes_schema).count()
            >= REWRITE_THRESHOLD * snapshot_row_count
        ):
            self.snapshot(self.read(version + 1), version)
        else:
            folders_to_compact = [
                name for name in deltas if self._is_merged_by(version, name)
            ]
            delta_df = self._load(folders_to_compact, self._changes_schema)
            latest_df = latest_by_key(delta_df, self.keys, ["_version"])
            self._store(self._by_key(latest_df), version, _MERGED)

    def _is_merged_by(self, version: int, folder: str) -> bool:
        """Check whether the compaction at `version` covers `folder`.

        The number of versions covered is the highest power of `compact_every` dividing `version`.
        """
        span = self._compact_every
        while span > 1 and version % (span * self._compact_every) == 0:
            span *= self._compact_every
        return _parse_version(folder) > version - span

    def _by_key(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)

    def _recorded(self) -> list[str]:
        """Return committed folders in order, listing the log once and then probing for new entries."""
        names = list(self._names) or self._ledger.names()
        while names:
            version = _parse_version(names[-1])
            candidates = [
                _folder(version + offset, kind) for offset in (0, 1) for kind in _KINDS
            ]
            new_commits = [
                name for name in candidates if name > names[-1] and name in self._ledger
            ]
            if not new_commits:
                break
            names.append(new_commits[0])
        self._names = names
        return names

    def _folders(self, before: int | None) -> tuple[str | None, list[str]]:
        """Return the folder names of the latest snapshot and its subsequent deltas."""
        snapshot, deltas = None, []
        for name in self._recorded():
            if before is not None and _parse_version(name) >= before:
                break
            if name.endswith(_SNAPSHOT):
                snapshot, deltas = name, []
                continue
            if name.endswith(_MERGED):
                deltas = [
                    delta
                    for delta in deltas
                    if not self._is_merged_by(_parse_version(name), delta)
                ]
            deltas.append(name)
        return snapshot, deltas

    def _store(self, rows: DataFrame, version: int, kind: str) -> str:
        name = _folder(version, kind)
        if name not in self._ledger:
            rows.write.parquet(f"{self.path}/{name}", mode="overwrite")
            self._ledger.record(name)
        return name

    def _load(self, names: list[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def _present(self, delta_df: DataFrame) -> DataFrame:
        return delta_df.where(~F.col("_removed")).select(self.schema.names)

    def _typed_columns(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self.schema]


def _folder(version: int, kind: str) -> str:
    return f"{version:012d}-{kind}"


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
