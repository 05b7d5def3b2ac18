"""Tests for warehouse maintenance: reopening, incremental updates, migration and user erasure."""

from __future__ import annotations

import shutil
import uuid
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ordermill.plans import jobs, marts, raw, refresh, upkeep
from ordermill.plans.reconciliation import control_totals
from ordermill.sources.extracts import Extracts
from ordermill.sources.layouts import Layout
from ordermill.sources.schemas import (
    ASSIGNMENTS,
    CHANGE_LOGS,
    EXPOSURES,
    ITEMS,
    OPERATIONAL_TABLES,
    ORDER_CHANGES,
    ORDERS,
    USERS,
)
from ordermill.sources.warehouse import (
    MARTS,
    QUARANTINE,
    RAW,
    STAGING,
    UnfinishedError,
    Warehouse,
)
from tests.comparison import assert_same_rows
from tests.made_up import make_change, append_extract_file, order, write_extracts
from tests.test_incremental import files_by_month

ALIASES = {"secretville": "Secret City"}
EXTRACTS = {
    USERS: [
        (1, "2023-12-01", "Secretville", "direct"),
        (2, "2023-12-01", None, "direct"),
    ],
    ORDERS: [
        order(1, at="2024-01-05"),
        order(2, user=2, at="2024-02-05"),
        order(3, total=None),
    ],
    ITEMS: [(key, key, 1, 1, 10) for key in (1, 2, 3)],
    ASSIGNMENTS: [
        (1, 1, "exp_main", "secret_arm", "2024-01-01"),
        (2, 1, None, "secret_arm", None),
    ],
    EXPOSURES: [(1, 1, "exp_main", "2024-01-02"), (2, None, "exp_main", "2024-01-02")],
}
CENTS_LAYOUT = Layout(
    renamed={"status": "state", "total": "cents"},
    retyped={"total": ("bigint", "cents * 0.01")},
    added={"courier": "string"},
)


def open_warehouse(spark, root) -> Warehouse:
    return Warehouse(spark, str(root), prefix=f"test_{uuid.uuid4().hex[:8]}_")


@pytest.fixture(scope="module")
def left_by_a_refresh(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("refreshed")
    source = write_extracts(base_dir / "extracts", EXTRACTS)
    refresh.refresh(
        open_warehouse(spark, base_dir / "warehouse"), source, aliases=ALIASES
    )
    return base_dir / "warehouse"


@pytest.fixture
def refreshed(spark, left_by_a_refresh, tmp_path) -> Warehouse:
    """Return a copy of the refreshed warehouse with no catalog entries, as in a new process."""
    return open_warehouse(
        spark, shutil.copytree(left_by_a_refresh, tmp_path / "ware house")
    )


@pytest.fixture
def delivery(spark, tmp_path_factory):
    def make_delivery(changes: dict) -> dict:
        change_logs = {CHANGE_LOGS[table]: rows for table, rows in changes.items()}
        extracts = Extracts(
            spark, write_extracts(tmp_path_factory.mktemp("delivery"), change_logs)
        )
        return {table: extracts[CHANGE_LOGS[table]] for table in changes}

    return make_delivery


def data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(urlparse(warehouse.root).path).rglob("*.parquet"))


def assert_marts_match_rebuild(warehouse: Warehouse) -> None:
    tables = {table: warehouse.table(RAW, table.name) for table in OPERATIONAL_TABLES}
    fact_df = warehouse.table(MARTS, marts.FACT.name).drop(marts.MONTH_COLUMN)
    assert_same_rows(
        fact_df.collect(), marts.build_fact(tables, aliases=ALIASES).collect()
    )
    users_df = warehouse.table(MARTS, marts.DIM_USERS.name)
    assert_same_rows(
        users_df.collect(), warehouse.table(STAGING, "stg_users").collect()
    )


def stop(*_):
    raise InterruptedError


def test_reopen_registers_all_layers_without_writing_data(spark, refreshed, tmp_path):
    files = data_files(refreshed)
    (tmp_path / "1.sql").write_text(
        "CREATE VIEW ${marts}.cities AS SELECT order_id, clean_city "
        "FROM ${staging}.stg_orders JOIN ${marts}.dim_users USING (user_id)"
    )
    jobs.custom_model_run(spark, None, refreshed.root, tmp_path, refreshed.prefix)
    assert dict(refreshed.table(MARTS, "cities").collect()) == {
        1: "Secret City",
        2: "Unknown",
    }
    assert control_totals(refreshed).count() == 12
    assert_marts_match_rebuild(refreshed)
    assert data_files(refreshed) == files


def test_reopen_rejects_missing_or_incomplete_warehouse(
    spark, refreshed, empty, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        jobs.warehouse_reopen(spark, empty, f"{refreshed.root}-elsewhere")
    monkeypatch.setattr(raw, "land_tables", stop)
    with pytest.raises(InterruptedError):
        refresh.refresh(refreshed, empty)
    with pytest.raises(UnfinishedError, match="refresh"):
        refresh.reopen(refreshed)


def test_second_warehouse_cannot_reuse_catalog_prefix(
    spark, refreshed, small, tmp_path
):
    refresh.reopen(refreshed)
    with pytest.raises(ValueError, match="choose a prefix"):
        jobs.dim_users(spark, small, str(tmp_path / "second"), prefix=refreshed.prefix)
    assert refreshed.table(MARTS, "dim_users").count() == 2


def test_incremental_refresh_does_not_restore_quarantined_rows(
    spark, refreshed, tmp_path
):
    changes = [
        make_change(1, order(1, at="2024-03-05")),
        make_change(2, order(2, status=None)),
    ]
    source = write_extracts(tmp_path / "extracts", {**EXTRACTS, ORDER_CHANGES: changes})
    february_files = files_by_month(refreshed)["202402"]
    fact_df = jobs.fact_incremental_refresh(
        spark, source, refreshed.root, prefix=refreshed.prefix
    )
    assert sorted(fact_df.select("order_id", marts.MONTH_COLUMN).collect()) == [
        (1, 202403),
        (2, 202402),
    ]
    assert files_by_month(refreshed)["202402"] == february_files
    rejected_df = refreshed.read(QUARANTINE, raw.log_name(ORDERS))
    assert rejected_df.select("order_id", raw.REJECT_REASON_COLUMN).collect() == [
        (2, "status")
    ]


def test_interrupted_delivery_completes_on_retry_and_replay_is_idempotent(
    refreshed, delivery, monkeypatch
):
    changes = {
        ITEMS: [make_change(5, (1, 2, 1, 3, 10)), make_change(4, (1, 1, 1, 9, 10))],
        USERS: [make_change(1, (2, "2023-12-01", None, "flyer"))],
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(marts, "write_dim_users", stop)
        upkeep.apply_delivery(refreshed, delivery(changes))
    with pytest.raises(UnfinishedError, match="delivery"):
        refresh.reopen(refreshed)
    upkeep.apply_delivery(refreshed, delivery(changes))
    files = data_files(refreshed)
    upkeep.apply_delivery(refreshed, delivery(changes))
    refresh.reopen(refreshed)
    assert data_files(refreshed) == files
    assert_marts_match_rebuild(refreshed)
    fact_df = marts.read_fact(refreshed)[
        "item_id", "order_id", "quantity", "acquisition_channel"
    ]
    assert sorted(fact_df.collect()) == [(1, 2, 3, "flyer"), (2, 2, 1, "flyer")]


def test_erasure_removes_personal_data_from_all_files(
    spark, refreshed, delivery, monkeypatch
):
    changes = [
        make_change(seq, (1, "2023-12-01", "Secret Town", channel))
        for seq, channel in enumerate(["ad", None])
    ]
    upkeep.apply_delivery(refreshed, delivery({USERS: changes}))
    requests_df = spark.range(1, 2).toDF("user_id")
    february_files = files_by_month(refreshed)["202402"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(marts, "replace_months", stop)
        upkeep.erase_users(refreshed, requests_df)
    upkeep.erase_users(refreshed, requests_df)
    upkeep.apply_delivery(refreshed, delivery({USERS: changes * 2}))
    files = data_files(refreshed)
    assert not any(
        "secret" in str(pq.read_table(file).to_pylist()).lower() for file in files
    )
    assert files_by_month(refreshed)["202402"] == february_files
    assert refreshed.read(QUARANTINE, EXPOSURES.name).count() == 1
    assert_marts_match_rebuild(refreshed)
    upkeep.erase_users(refreshed, requests_df)
    assert data_files(refreshed) == files


def test_source_schema_migration_persists_and_leaves_fact_unchanged(
    spark, refreshed, tmp_path
):
    source = tmp_path / "release"
    for table in set(OPERATIONAL_TABLES) - {ORDERS}:
        append_extract_file(source, table, EXTRACTS.get(table, []))
    orders_in_cents = [
        (*row[:5], row[5] and 100 * row[5], *row[6:], None) for row in EXTRACTS[ORDERS]
    ]
    append_extract_file(source, CENTS_LAYOUT.delivered(ORDERS), orders_in_cents)
    extract_df = Extracts(spark, str(source)).as_delivered(ORDERS)
    fact_rows = marts.read_fact(refreshed).collect()
    files = data_files(refreshed)
    for invalid_df in (
        extract_df.drop("cents"),
        extract_df.withColumn("cents", extract_df.state),
    ):
        with pytest.raises(ValueError, match="lacks cents|fits the new layout"):
            refresh.migrate(refreshed, ORDERS, CENTS_LAYOUT, invalid_df)
    assert data_files(refreshed) == files

    refresh.migrate(refreshed, ORDERS, CENTS_LAYOUT, extract_df)
    reopened = open_warehouse(spark, refreshed.root)
    refresh.refresh(reopened, str(source))
    assert reopened.table(RAW, ORDERS.name).first().cents == 1000
    staged_df = reopened.table(STAGING, "stg_orders").select(
        "status", "order_revenue", "courier"
    )
    assert staged_df.first() == ("completed", Decimal("10.00"), None)
    assert_same_rows(marts.read_fact(reopened).collect(), fact_rows)
