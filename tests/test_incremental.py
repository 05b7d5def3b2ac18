"""Tests that backfills and incremental loads skip unchanged data and recover from interruptions."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ordermill.operators.changes import apply_changes
from ordermill.plans import incremental, jobs, loads, marts
from ordermill.plans.backfill import FactBackfill
from ordermill.reports.jobs import fact_report
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import (
    ITEM_CHANGES,
    ITEMS,
    ORDER_CHANGES,
    ORDERS,
    USER_CHANGES,
    USERS,
)
from ordermill.sources.warehouse import MARTS, UnfinishedError
from ordermill.sql_definitions import definition
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.made_up import make_change, append_extract_file, order, write_extracts

FIRST_USER = (1, "2023-12-01", "Cario", "direct")
JANUARY_ORDER = order(1, user=1, at="2024-01-05")


@pytest.fixture
def tables(spark, tmp_path) -> Extracts:
    """Extracts with five single-line orders (four months, one undated) and an orphaned line."""
    timestamps = {2: "2024-02-05", 3: "2024-03-05", 4: "2024-04-05", 5: None}
    rows = {
        USERS: [FIRST_USER, (3, "2023-12-01", "Giza", "direct")],
        ORDERS: [
            JANUARY_ORDER,
            *(order(key, user=key, at=ts) for key, ts in timestamps.items()),
        ],
        ITEMS: [(key, key, 1, 1, 10) for key in range(1, 7)],
        ORDER_CHANGES: [
            make_change(1, order(1, user=1, at="2024-01-05", status="refunded")),
            make_change(2, JANUARY_ORDER),
            make_change(3, order(2, user=2, at="2024-07-05")),
            make_change(4, order(5, user=5, at="2024-07-05")),
            make_change(5, order(6, user=6, at="2024-08-05")),
            make_change(6, order(7, user=7, at="2024-03-05")),
        ],
        ITEM_CHANGES: [make_change(1, (4, 4, 1, 3, 10))],
        USER_CHANGES: [
            make_change(1, (1, "2023-12-01", " CAIRO", "direct")),
            make_change(2, (3, "2023-12-01", "Giza", None)),
        ],
    }
    return Extracts(spark, write_extracts(tmp_path / "extracts", rows))


def files_by_month(warehouse) -> dict[str, set[str]]:
    files = defaultdict(set)
    for file in marts.read_fact_unchecked(warehouse).inputFiles():
        files[re.search("order_month=([^/]+)", file)[1]].add(file)
    return files


def assert_equals_full_rebuild(warehouse, sources) -> None:
    actual_df = warehouse.spark.table(warehouse.sql_name(MARTS, marts.FACT.name))
    assert_same_rows(
        actual_df.drop(marts.MONTH_COLUMN).collect(),
        marts.build_fact(sources).collect(),
    )


def assert_fact_unavailable(warehouse, tables: Extracts) -> None:
    for reader in (jobs.fact_range_scan, fact_report):
        with pytest.raises(UnfinishedError):
            reader(warehouse.spark, tables.folder, warehouse.root)
    assert not warehouse.spark.catalog.tableExists(
        warehouse.sql_name(MARTS, marts.FACT.name)
    )


def with_changes(tables: Extracts, changes) -> dict:
    sources = tables.operational()
    for table, changes_df in changes.items():
        sources[table] = apply_changes(sources[table], changes_df, table.key)
    return sources


def test_backfill_keeps_completed_partitions_and_overwrites_partial_one(
    warehouse, tables
):
    sources = tables.operational()
    FactBackfill(warehouse, sources, months_per_step=1).run(until=2)
    assert_fact_unavailable(warehouse, tables)
    completed_files = files_by_month(warehouse)
    march_df = marts.with_month(marts.build_fact(sources)).where(
        marts.in_month_partitions([202403])
    )
    marts.replace_months(warehouse, march_df.union(march_df))

    resumed = FactBackfill(warehouse, sources)
    resumed.run()
    assert resumed.finished() == {202401: 1, 202402: 1, 202403: 2, 202404: 2, None: 2}
    assert completed_files.items() <= files_by_month(warehouse).items()
    assert_equals_full_rebuild(warehouse, sources)


def test_load_rewrites_only_changed_partitions(warehouse, tables):
    fact = incremental.IncrementalFact(warehouse, tables.operational())
    fact.build()
    initial_files = files_by_month(warehouse)
    sales_changes = {ORDERS: tables[ORDER_CHANGES], ITEMS: tables[ITEM_CHANGES]}
    user_changes = {USERS: tables[USER_CHANGES]}

    assert fact.apply("sales", sales_changes) == {202402, 202404, 202407, 202408, None}
    assert set(files_by_month(warehouse)) == {
        "202401",
        "202403",
        "202404",
        "202407",
        "202408",
    }
    assert files_by_month(warehouse)["202403"] == initial_files["202403"]
    assert fact.apply("users", user_changes) == {202403}
    assert (
        fact.apply("users", user_changes)
        == fact.apply("sales sent again", sales_changes)
        == set()
    )
    assert files_by_month(warehouse)["202401"] == initial_files["202401"]
    assert_equals_full_rebuild(
        warehouse, with_changes(tables, {**sales_changes, **user_changes})
    )


def test_next_load_recovers_interrupted_partition_overwrite(
    warehouse, tables, monkeypatch
):
    def drop_february_and_fail(*_):
        marts.clear_month(warehouse, 202402)
        raise InterruptedError

    append_extract_file(tables.folder, ORDERS, [order(8, user=8, at="2024-02-20")])
    append_extract_file(tables.folder, ITEMS, [(8, 8, 1, 1, 10)])
    order_changes = {ORDERS: tables[ORDER_CHANGES]}
    user_changes = {USERS: tables[USER_CHANGES]}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(marts, "replace_months", drop_february_and_fail)
        incremental.IncrementalFact(warehouse, tables.operational()).apply(
            "orders", order_changes
        )
    assert_fact_unavailable(warehouse, tables)
    incremental.IncrementalFact(warehouse, tables.operational()).apply(
        "users", user_changes
    )
    assert_equals_full_rebuild(
        warehouse, with_changes(tables, {**order_changes, **user_changes})
    )


def test_restart_applies_only_new_loads(spark, tables, tmp_path):
    target = loads.open_tracked_table(spark, str(tmp_path / "orders"), ORDERS)

    def run_loads() -> int:
        loads.seed(target, tables[ORDERS])
        batches = loads.split_by_arrival(tables[ORDER_CHANGES], ["2024-07-04"])
        return len(loads.apply_loads(target, batches))

    assert (run_loads(), run_loads()) == (2, 0)
    late_changes = [
        make_change(0, order(2, total=1), "2024-07-09"),
        make_change(9, order(3, total=2), "2024-07-09"),
    ]
    append_extract_file(tables.folder, ORDER_CHANGES, late_changes)
    assert run_loads() == 1
    df = (
        target.read()
        .where("order_id IN (2, 3)")
        .select("order_id", "total", "last_change_id")
    )
    assert_same_rows(df.collect(), [(2, 10, 3), (3, 2, 9)])


@pytest.mark.parametrize("cutoffs", [[], ["2024-07-03", "2024-07-05"]])
def test_result_is_independent_of_load_cutoffs(spark, awkward, cutoffs):
    result_df = jobs.orders_apply_changes(spark, awkward, cutoffs=cutoffs)
    assert_matches_sql(result_df, awkward, definition("orders_apply_changes"))


def test_later_backfill_steps_do_not_reread_source_items(warehouse, tables):
    backfill = FactBackfill(warehouse, tables.operational(), months_per_step=2)
    backfill.run(until=1)
    for file in Path(tables.path(ITEMS)).iterdir():
        file.write_text("made unreadable for the test")
    backfill.run()
    assert marts.read_fact(warehouse).count() == 5


def test_load_reads_only_key_columns_of_unaffected_partitions(warehouse, tables):
    fact = incremental.IncrementalFact(warehouse, tables.operational())
    fact.build()
    for file in (
        Path(urlparse(file).path) for file in files_by_month(warehouse)["202403"]
    ):
        # Corrupt the status column chunk so that any attempt to read it fails.
        row_group = pq.read_metadata(file).row_group(0)
        status_chunk = row_group.column(list(marts.FACT.columns).index("status"))
        with file.open("r+b") as stream:
            stream.seek(
                status_chunk.dictionary_page_offset or status_chunk.data_page_offset
            )
            stream.write(b"\xff" * status_chunk.total_compressed_size)
        file.with_name(f".{file.name}.crc").unlink()
    assert fact.apply(
        "refund", {ORDERS: tables[ORDER_CHANGES].where("change_id = 1")}
    ) == {202401}


@pytest.mark.parametrize("name", ["orders_apply_changes", "fact_incremental_refresh"])
def test_applies_equal_sized_batches_and_skips_replay(spark, warehouse, tmp_path, name):
    extracts = {
        ORDERS: [order(1), order(2)],
        ITEMS: [(1, 1, 1, 1, 10), (2, 2, 1, 1, 10)],
    }
    options = {"prefix": warehouse.prefix} if name.startswith("fact") else {}

    def run_job(folder: str, key: int, status: str) -> dict[int, str]:
        changes = {ORDER_CHANGES: [make_change(key, order(key, status=status))]}
        source = write_extracts(tmp_path / folder, {**extracts, **changes})
        result_df = getattr(jobs, name)(spark, source, warehouse.root, **options)
        return dict(result_df.select("order_id", "status").collect())

    assert run_job("monday", 1, "refunded") == {1: "refunded", 2: "completed"}
    assert run_job("tuesday", 2, "cancelled") == {1: "refunded", 2: "cancelled"}
    files_before_replay = set((tmp_path / "warehouse").rglob("*"))
    assert run_job("monday again", 1, "refunded") == {1: "refunded", 2: "cancelled"}
    assert set((tmp_path / "warehouse").rglob("*")) == files_before_replay
