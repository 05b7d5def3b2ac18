"""Read a folder of extracts containing one `<table>.parquet` file or directory per table."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.schemas import OPERATIONAL_TABLES, Table

BYTES_PER_BATCH = 64 * 2**30

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class Extracts:
    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def __getitem__(self, table: Table) -> DataFrame:
        """Read the table with its declared schema, avoiding schema inference."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def operational(self) -> dict[Table, DataFrame]:
        return {table: self[table] for table in OPERATIONAL_TABLES}

    def as_delivered(self, table: Table) -> DataFrame:
        """Read the table with the schema inferred from its files, for validation."""
        return self.spark.read.parquet(self.path(table))

    def stream(self, table: Table, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream the table's existing and new files in size-limited micro-batches."""
        # The file source requires a directory or a glob; a glob also matches a single file.
        escaped_folder = _GLOB_CHARACTERS.sub(r"\\\g<0>", str(self.folder))
        return (
            self.spark.readStream.schema(table.schema)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(f"{escaped_folder}/{{{table.name}}}.parquet")
        )
