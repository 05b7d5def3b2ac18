"""In-place updates to a refreshed warehouse: applying change deliveries and erasing users.

Neither operation reads the source's full extracts. Afterwards, staging and both marts match a
rebuild from the raw tables. The warehouse cannot be opened while an operation is incomplete;
rerun the operation to complete it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.concurrent import map_concurrently
from ordermill.operators.joins import union_by_name
from ordermill.operators.keys import KeySet
from ordermill.plans import marts, raw, refresh
from ordermill.plans.incremental import RefreshedFact
from ordermill.plans.loads import content_fingerprint
from ordermill.scratch import materialize_table
from ordermill.sources.schemas import (
    CHANGE_LOGS,
    OPERATIONAL_TABLES,
    PERSONAL_TABLES,
    USERS,
    Table,
)
from ordermill.sources.warehouse import EXTRACTS, MARTS, QUARANTINE, RAW, Warehouse

_PERSONAL_MARTS = (marts.DIM_USERS.name, marts.USER_HISTORY)
_PROFILE_COLUMNS = (
    "user_city",
    "acquisition_channel",
    "exp_variant",
    "assigned_at",
    "exposed_at",
)


def apply_delivery(warehouse: Warehouse, delivery: Mapping[Table, DataFrame]) -> None:
    """Validate changes to users, orders or lines, upsert the valid ones and update the marts.

    Rejected changes are quarantined. Reapplying a delivery is a no-op.
    """
    config = refresh.load_refreshed_config(warehouse)
    fact = RefreshedFact(warehouse, config)
    fingerprint = content_fingerprint(delivery)
    is_resumed = refresh.DELIVERY in warehouse.progress.unfinished()
    if fact.has_applied(fingerprint) and not is_resumed:
        return
    validated = {
        table: raw.validate_changes(
            raw.drop_erased_users(warehouse, table, changes), config.delivered(table)
        )
        for table, changes in delivery.items()
    }
    with warehouse.progress.during(refresh.DELIVERY):
        for table, (_, rejected) in validated.items():
            raw.quarantine_changes(warehouse, table, rejected)
        fact.apply(
            fingerprint, {table: accepted for table, (accepted, _) in validated.items()}
        )
        if is_resumed or (USERS in delivery and not delivery[USERS].isEmpty()):
            users = refresh.read_with_declared_schema(warehouse, config, USERS)
            marts.write_dim_users(warehouse, users, config.aliases)
        for table in CHANGE_LOGS:
            raw.register(warehouse, config.delivered(table))


def resume_delivery(warehouse: Warehouse) -> None:
    """If a delivery was interrupted, sync the marts with the changes it had already written."""
    if refresh.DELIVERY in warehouse.progress.unfinished():
        apply_delivery(warehouse, {})


def erase_users(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete the profile, assignments and exposures of each `user_id` in `requests`.

    Rows are deleted from the copied extracts, the raw tables and their change logs, the quarantine,
    and the user dimension and its history. Orders and lines are retained, with the user's
    attributes cleared from their fact rows. Unaffected tables and monthly partitions are not
    rewritten. The erased IDs are recorded so that later loads cannot restore the data. Live tables
    are not covered.
    """
    config = refresh.load_refreshed_config(warehouse)
    users = materialize_table(
        requests.select(F.col("user_id").cast("bigint")).dropna().distinct()
    )
    erased_keys = KeySet(users.toDF("_erased"))

    def erase_from_table(target: tuple[str, str]) -> None:
        df = warehouse.read(*target).withColumn(
            "_erased", F.col("user_id").try_cast("bigint")
        )
        if erased_keys.select(df).isEmpty():
            return
        retained = erased_keys.reject(df).drop("_erased")
        if target[0] == EXTRACTS:
            materialize_table(retained).write.parquet(
                warehouse.path(*target), mode="overwrite"
            )
        else:
            warehouse.replace(*target, retained)

    targets = [(MARTS, name) for name in _PERSONAL_MARTS]
    for table in PERSONAL_TABLES:
        table_names = table.name, raw.log_name(table)
        targets += [
            (layer, name) for layer in (RAW, QUARANTINE) for name in table_names
        ]
        targets.append((EXTRACTS, f"{table.name}.parquet"))
    with warehouse.progress.during(refresh.ERASURE):
        new_ids = users.subtract(
            warehouse.read_or_empty(RAW, raw.ERASED_USERS, users.schema)
        )
        if not new_ids.isEmpty():
            warehouse.append(RAW, raw.ERASED_USERS, new_ids)
        map_concurrently(
            warehouse.spark,
            erase_from_table,
            [t for t in targets if warehouse.exists(*t)],
        )
        RefreshedFact(warehouse, config).apply(f"erasure {uuid.uuid4().hex}", {}, users)
    refresh.register_layers(warehouse, config)


def count_personal_rows(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Count the `stored_rows` of each relation that holds personal data.

    `blanked_rows` counts the requested users' fact rows whose profile columns are cleared.
    """
    relations = [
        (t.name, raw.read_raw(warehouse, t.only(t.key))) for t in PERSONAL_TABLES
    ]
    relations += [
        (QUARANTINE, warehouse.read(QUARANTINE, t.name)) for t in OPERATIONAL_TABLES
    ]
    relations.append(
        (marts.DIM_USERS.name, warehouse.read(MARTS, marts.DIM_USERS.name))
    )
    tagged_dfs = [
        df.select(F.lit(name).alias("relation_name")) for name, df in relations
    ]
    fact = KeySet(requests.select("user_id")).mark(
        marts.read_fact_unchecked(warehouse), "is_requested"
    )
    is_blank = " AND ".join(f"{name} IS NULL" for name in _PROFILE_COLUMNS)
    tagged_dfs.append(
        fact.select(
            F.lit(marts.FACT.name).alias("relation_name"),
            F.expr(f"is_requested AND is_exp_exposed = 0 AND {is_blank}").alias(
                "is_blanked"
            ),
        )
    )
    count_exprs = F.count("*").alias("stored_rows"), F.count_if("is_blanked").alias(
        "blanked_rows"
    )
    names = F.lit([*dict(relations), marts.FACT.name])
    all_relations = warehouse.spark.range(1).select(
        F.explode(names).alias("relation_name")
    )
    row_counts = union_by_name(tagged_dfs).groupBy("relation_name").agg(*count_exprs)
    return materialize_table(
        all_relations.join(row_counts, "relation_name", "left").fillna(0)
    )


def erase_and_report(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase users and return each affected relation's row counts before and after."""
    refresh.load_refreshed_config(warehouse)
    before = count_personal_rows(warehouse, requests)
    erase_users(warehouse, requests)
    after = count_personal_rows(warehouse, requests).withColumnRenamed(
        "stored_rows", "rows_after"
    )
    return before.selectExpr("relation_name", "stored_rows AS rows_before").join(
        after, "relation_name"
    )
