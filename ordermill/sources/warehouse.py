"""Warehouse storage: Parquet tables at `<root>/<layer>/<name>` and a catalog database per layer."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill import files
from ordermill.functions.columns import sql_string_literal
from ordermill.scratch import new_scratch_path

EXTRACTS = "extracts"
RAW = "raw"
QUARANTINE = "quarantine"
STAGING = "staging"
MARTS = "marts"
MODELS = "models"
LIVE = "live"

_CURRENT_PARTITION = "edition=current"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).where(F.lit(False)).select(null_columns)


class UnfinishedError(RuntimeError):
    """A warehouse operation was interrupted or is still running, so tables may be inconsistent."""


class Warehouse:
    """Manages warehouse tables, replacing each without touching anything else under `root`.

    `prefix` is prepended to database names so that several warehouses can share a catalog.
    If `root` is omitted, a scratch warehouse with a unique prefix is created in a new folder
    under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, root or new_scratch_path(spark))
        self.prefix = prefix if root else f"trial_{uuid.uuid4().hex[:12]}_"
        self.progress = files.ProgressTracker(spark, f"{self.root}/_progress")

    def require_finished(self, *operations: str) -> None:
        """Raise `UnfinishedError` if any of `operations` is unfinished. Checks all by default."""
        unfinished = [
            op
            for op in self.progress.unfinished()
            if op in operations or not operations
        ]
        if unfinished:
            raise UnfinishedError(
                f"{self.root} has an unfinished {unfinished[0]}; run it again"
            )

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        """Check whether the table has ever been written successfully."""
        path = self.path(layer, name)
        has_data_file = files.find_data_file(self.spark, path) is not None
        return has_data_file or files.exists(self.spark, f"{path}/_SUCCESS")

    def read(
        self, layer: str, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._location(layer, name))

    def read_or_empty(
        self, layer: str, name: str, schema: StructType | str
    ) -> DataFrame:
        if self.exists(layer, name):
            return self.read(layer, name, schema)
        return empty_dataframe(self.spark, schema)

    def replace(self, layer: str, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. Existing data is preserved if computing `rows` fails.

        The table is a single partition, which Spark stages and then swaps in on commit.
        """
        path = self.path(layer, name)
        old_file = files.find_data_file(self.spark, f"{path}/{_CURRENT_PARTITION}")
        column, value = _CURRENT_PARTITION.split("=")
        rows.withColumn(column, F.lit(value)).write.option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(
            path, mode="overwrite", partitionBy=column, compression=files.COMPRESSION
        )
        if files.find_data_file(self.spark, f"{path}/{_CURRENT_PARTITION}") == old_file:
            # Dynamic overwrite skips partitions with no incoming rows, so clear this one explicitly.
            empty_dataframe(self.spark, rows.schema).write.parquet(
                f"{path}/{_CURRENT_PARTITION}", mode="overwrite"
            )
        return self.read(layer, name, rows.schema)

    def replace_partitions(
        self, layer: str, name: str, rows: DataFrame, column: str
    ) -> DataFrame:
        """Overwrite a table partitioned by `column`, dropping partitions absent from `rows`.

        The overwrite is not atomic, so the caller must record its completion.
        """
        rows.write.option("partitionOverwriteMode", "static").parquet(
            self.path(layer, name),
            "overwrite",
            partitionBy=column,
            compression=files.COMPRESSION,
        )
        return self.read(layer, name, rows.schema)

    def append(
        self, layer: str, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        path = self.path(
            layer, name if partition_by else f"{name}/{_CURRENT_PARTITION}"
        )
        rows.write.parquet(
            path, "append", partitionBy=partition_by, compression=files.COMPRESSION
        )

    def database(self, layer: str) -> str:
        return self.prefix + layer

    def sql_name(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(layer, name))

    def claim_names(self, *layers: str) -> None:
        """Create each layer's database, raising `ValueError` if it exists at another location."""
        for layer in layers:
            database = self.database(layer)
            location = f"{self.root}/{layer}"
            if not self.spark.catalog.databaseExists(database):
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(location)}"
                )
            actual_location = unquote(
                self.spark.catalog.getDatabase(database).locationUri
            )
            if files.qualify_path(self.spark, actual_location) != location:
                raise ValueError(
                    f"The name {database} belongs to {actual_location}; choose a prefix"
                )

    def register(
        self, layer: str, name: str, schema: str, partition_by: str | None = None
    ) -> None:
        """Register the currently stored data in the catalog as external table `<layer>.<name>`."""
        self.unregister(layer, name)
        table = self.sql_name(layer, name)
        location = sql_string_literal(self._location(layer, name))
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    def register_view(self, layer: str, name: str, query: str) -> None:
        self.unregister(layer, name)
        self.spark.sql(f"CREATE VIEW {self.sql_name(layer, name)} AS {query}")

    def unregister(self, layer: str, name: str) -> None:
        """Drop a view or external table from the catalog without deleting its files."""
        catalog = self.spark.catalog
        relation = self.sql_name(layer, name)
        self.claim_names(layer)
        if catalog.tableExists(relation):
            kind = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
                catalog.getTable(relation).tableType
            )
            if not kind:
                raise ValueError(
                    f"{relation} already exists and is not a table of this warehouse"
                )
            self.spark.sql(f"DROP {kind} {relation}")

    def files_in_sql(self, layer: str, name: str) -> str:
        """Return a path-based SQL reference for querying a table without registering it."""
        return f"parquet.`{self._location(layer, name).replace('`', '``')}`"

    def _location(self, layer: str, name: str) -> str:
        partition_path = self.path(layer, f"{name}/{_CURRENT_PARTITION}")
        return (
            partition_path
            if files.exists(self.spark, partition_path)
            else self.path(layer, name)
        )
