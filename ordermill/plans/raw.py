"""The raw layer: a typed copy of each operational table, with one row per key."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from ordermill.functions.columns import bit_mask, all_not_null
from ordermill.operators.changes import latest_by_key
from ordermill.operators.concurrent import map_concurrently
from ordermill.operators.joins import anti_join, union_by_name
from ordermill.sources.logged import LoggedTable
from ordermill.sources.schemas import ID, MONEY, PERSONAL_TABLES, Table
from ordermill.sources.warehouse import QUARANTINE, RAW, Warehouse

logger = logging.getLogger(__name__)

REPLACED, SKIPPED = "replaced", "skipped"
LOADED, REPEATED_KEY = "loaded", "repeated_key"
REJECT_REASON_COLUMN = "rejected_for"
ERASED_USERS = "erased_users"

_EXACT_DECIMAL_TYPE = "decimal(38,18)"


def require_columns(extract: DataFrame, table: Table) -> None:
    missing = [name for name in table.columns if name not in extract.columns]
    if missing:
        raise ValueError(f"The extract of {table.name} lacks {', '.join(missing)}")


def validate(extract: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Validate an extract against the declared schema and return the valid and rejected rows.

    Columns are matched by name. The rejection reason is the first column that is required but
    null, or that cannot be cast losslessly to its type. Both DataFrames keep the original source
    values.
    """
    require_columns(extract, table)
    violations = {}
    for name, cast_value in _cast_expressions(table).items():
        violations[name] = (
            cast_value.isNull() & all_not_null(name)
            if name in table.optional
            else cast_value.isNull()
        )
        if _may_be_rounded(extract.schema[name].dataType, table.columns[name]):
            exact_value = F.col(name).cast("string").try_cast(_EXACT_DECIMAL_TYPE)
            violations[name] |= ~exact_value.eqNullSafe(
                cast_value.cast(_EXACT_DECIMAL_TYPE)
            )
    is_invalid = reduce(or_, violations.values())
    reason = F.coalesce(
        *(F.when(violation, name) for name, violation in violations.items())
    )
    return extract.where(~is_invalid), extract.where(is_invalid).withColumn(
        REJECT_REASON_COLUMN, reason
    )


def validate_changes(changes: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Return valid changes cast to the types of `table`, and rejected changes left uncast."""
    log_table = Table(table.name, {"change_id": ID, **table.columns}, table.optional)
    valid_df, rejected_df = validate(changes, log_table)
    return conform_to_schema(valid_df, log_table), rejected_df


def quarantine_changes(
    warehouse: Warehouse, table: Table, rejected_df: DataFrame
) -> None:
    """Quarantine each distinct rejected change as a full JSON record, as schemas vary by batch."""
    rows = rejected_df.select(
        F.col(table.key).try_cast(ID).alias(table.key),
        F.to_json(F.struct(rejected_df.drop(REJECT_REASON_COLUMN).columns)).alias(
            "change"
        ),
        REJECT_REASON_COLUMN,
    )
    existing_df = warehouse.read_or_empty(QUARANTINE, log_name(table), rows.schema)
    warehouse.append(QUARANTINE, log_name(table), rows.subtract(existing_df))


def drop_erased_users(warehouse: Warehouse, table: Table, rows: DataFrame) -> DataFrame:
    """Filter out incoming `rows` that would reintroduce the personal data of erased users."""
    has_personal_data = table.name in (
        personal_table.name for personal_table in PERSONAL_TABLES
    )
    if not (has_personal_data and warehouse.exists(RAW, ERASED_USERS)):
        return rows
    erased_ids = warehouse.read(RAW, ERASED_USERS).toDF("_erased")
    keyed_df = rows.withColumn("_erased", F.col("user_id").try_cast(ID))
    return anti_join(keyed_df, erased_ids, "_erased").drop("_erased")


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns from validated rows and cast them to the declared types."""
    return rows.select(
        [
            cast_value.alias(name)
            for name, cast_value in _cast_expressions(table).items()
        ]
    )


def land_tables(
    warehouse: Warehouse, extracts: Mapping[Table, DataFrame]
) -> dict[Table, str]:
    """Overwrite raw and quarantine tables from full extracts, and return the action per table.

    All extracts are checked for missing columns before any table is modified. An empty extract
    usually means a failed export rather than a truncated table, so it is skipped: existing rows are
    preserved, and a missing table is created empty. A failed load also preserves existing rows.
    The tables are then registered as `raw.<table>`.
    """
    warehouse.claim_names(RAW)
    validated = {table: validate(extract, table) for table, extract in extracts.items()}

    def land_table(table: Table) -> str:
        is_empty, has_duplicate_keys = _check_empty_and_duplicates(
            extracts[table], table
        )
        if is_empty and warehouse.exists(RAW, table.name):
            logger.warning(
                "The extract of %s is empty; its stored rows are kept", table.name
            )
            return SKIPPED
        valid_df, rejected_df = (
            drop_erased_users(warehouse, table, df) for df in validated[table]
        )
        if has_duplicate_keys:
            valid_df, duplicates_df = _deduplicate_by_key(valid_df, table)
            rejected_df = rejected_df.unionByName(duplicates_df)
        warehouse.replace(QUARANTINE, table.name, rejected_df)
        warehouse.replace(RAW, table.name, conform_to_schema(valid_df, table))
        open_raw_table(warehouse, table).forget_changes()
        return SKIPPED if is_empty else REPLACED

    actions = map_concurrently(warehouse.spark, land_table, validated)
    for table in validated:
        register(warehouse, table)
    return dict(zip(validated, actions))


def log_name(table: Table) -> str:
    return f"{table.name}_changes"


def open_raw_table(warehouse: Warehouse, table: Table) -> LoggedTable:
    snapshot_df = warehouse.read(RAW, table.name, table.schema)
    return LoggedTable(table, snapshot_df, warehouse, RAW, log_name(table))


def read_raw(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the last full load with all subsequent changes applied."""
    return open_raw_table(warehouse, table).current()


def register(warehouse: Warehouse, table: Table) -> None:
    """Register `raw.<table>` as a table, or as a merge-on-read view if it has logged changes."""
    if not open_raw_table(warehouse, table).has_changes():
        warehouse.register(RAW, table.name, table.schema)
        return
    snapshot, change_log = (
        warehouse.files_in_sql(RAW, name) for name in (table.name, log_name(table))
    )
    columns = ", ".join(table.columns)
    latest_sql = f"SELECT max_by(struct({columns}), change_id) newest FROM {change_log} GROUP BY {table.key}"
    unchanged_sql = (
        f"SELECT {columns} FROM {snapshot} ANTI JOIN {change_log} USING ({table.key})"
    )
    query = f"SELECT newest.* FROM ({latest_sql}) UNION ALL {unchanged_sql}"
    warehouse.register_view(RAW, table.name, query)


def count_load_outcomes(warehouse: Warehouse, tables: tuple[Table, ...]) -> DataFrame:
    """Count each table's loaded rows, and its quarantined rows by rejection reason."""
    outcome_dfs = []
    for table in tables:
        name = F.lit(table.name)
        key = F.col(table.key).try_cast("bigint")
        outcome_dfs.append(read_raw(warehouse, table).select(name, F.lit(LOADED), key))
        outcome_dfs.append(
            warehouse.read(QUARANTINE, table.name).select(
                name, REJECT_REASON_COLUMN, key
            )
        )
    combined_df = union_by_name(
        df.toDF("table_name", "outcome", "key") for df in outcome_dfs
    )
    return combined_df.groupBy("table_name", "outcome").agg(*_key_stats("key"))


def build_load_report(warehouse: Warehouse, actions: Mapping[Table, str]) -> DataFrame:
    """Report each raw table's load action, with its row count and key range at evaluation time."""
    return union_by_name(
        read_raw(warehouse, table).select(
            F.lit(table.name).alias("table_name"),
            F.lit(action).alias("load_action"),
            *_key_stats(table.key),
        )
        for table, action in actions.items()
    )


def _check_empty_and_duplicates(extract: DataFrame, table: Table) -> tuple[bool, bool]:
    """Return whether the extract is empty and whether it has duplicate keys.

    This reads only the key column and usually avoids shuffling full rows. Up to 64 adjacent keys
    are shuffled as one bitmask; fewer set bits than keys indicates a duplicate.
    """
    key = _cast_expressions(table)[table.key]
    duplicate_count = F.count(key) - F.bit_count(F.bit_or(bit_mask(key)))
    buckets = extract.groupBy(F.shiftright(key, 6)).agg(
        duplicate_count.alias("surplus")
    )
    bucket_count, max_duplicates = buckets.agg(F.count("*"), F.max("surplus")).first()
    return not bucket_count, bool(max_duplicates)


def _deduplicate_by_key(rows: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by key deterministically; return the retained rows and rejected duplicates."""
    keyed_df = rows.withColumn("_key", _cast_expressions(table)[table.key])
    deduplicated_df = latest_by_key(keyed_df, ["_key"], order_by=[]).drop("_key")
    return deduplicated_df, rows.exceptAll(deduplicated_df).withColumn(
        REJECT_REASON_COLUMN, F.lit(REPEATED_KEY)
    )


def _may_be_rounded(source_type: DataType, target_type: str) -> bool:
    needs_cast = source_type.simpleString() != target_type
    is_integral = isinstance(source_type, IntegralType)
    return target_type in (ID, "int", MONEY) and needs_cast and not is_integral


def _cast_expressions(table: Table) -> dict[str, Column]:
    return {
        name: F.expr(f"try_cast({name} AS {data_type})")
        for name, data_type in table.columns.items()
    }


def _key_stats(key: str) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    ]
