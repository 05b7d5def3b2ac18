"""Streaming jobs produce the same tables regardless of input batching or interruptions."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.files import MarkerFileSet
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import (
    EXPOSURES,
    ITEM_CHANGES,
    ORDER_CHANGES,
    ORDERS,
    USER_CHANGES,
)
from ordermill.sources.warehouse import Warehouse
from ordermill.sql_definitions import definition
from ordermill.streaming import jobs
from ordermill.streaming.experiments import ExposureVisits
from tests.comparison import assert_matches_sql
from tests.made_up import (
    edge_case_tables,
    make_change,
    append_extract_file,
    order,
    write_extracts,
)
from tests.side_by_side import run_cases_concurrently

FEEDS = {
    "stream_change_landing": [ITEM_CHANGES],
    "stream_dim_users_upsert": [USER_CHANGES],
    "stream_fact_lines": [ORDER_CHANGES, ITEM_CHANGES],
    "stream_daily_revenue": [ORDER_CHANGES],
    "stream_restaurant_demand": [ORDERS],
    "stream_exposure_monitor": [EXPOSURES],
    "stream_treatment_effect": [ORDERS],
    "stream_exposure_sessions": [EXPOSURES],
}


@pytest.fixture(scope="module")
def stopping_warehouses():
    """Yield a mutable set of warehouse roots whose runs are interrupted after a table write."""
    roots = set()

    def interrupt_after(write):
        def write_and_interrupt(target, *args, **kwargs):
            write(target, *args, **kwargs)
            if any(root in str(vars(target)) for root in list(roots)):
                raise InterruptedError("stopped for the test")

        return write_and_interrupt

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(MarkerFileSet, "record", interrupt_after(MarkerFileSet.record))
        patch.setattr(Warehouse, "append", interrupt_after(Warehouse.append))
        yield roots


@pytest.fixture(scope="module")
def resumed_runs(spark, request, tmp_path_factory, stopping_warehouses):
    """Return each job's source and result after three shuffled batches, the second interrupted."""

    def run_in_three_batches(name: str):
        job = getattr(jobs, name)
        base_dir = tmp_path_factory.mktemp(name)
        rows_by_table = edge_case_tables(seed=2)
        feeds = {table: rows_by_table.pop(table) for table in FEEDS[name]}
        source = write_extracts(base_dir / "extracts", rows_by_table)
        root = str(base_dir / "warehouse")
        for feed in feeds.values():
            random.Random(0).shuffle(feed)

        def append_and_run(batch_index: int):
            for table, feed in feeds.items():
                append_extract_file(source, table, feed[batch_index::3])
            return job(spark, source, root)

        append_and_run(0)
        stopping_warehouses.add(root)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            append_and_run(1)
        stopping_warehouses.remove(root)
        return source, append_and_run(2)

    return run_cases_concurrently(request, run_in_three_batches)


@pytest.mark.parametrize("name", FEEDS)
def test_result_is_unaffected_by_batching_and_interruption(resumed_runs, name):
    source, result = resumed_runs[name].result()
    assert_matches_sql(result, source, definition(name))


def test_fact_line_exists_only_while_it_matches_an_order(spark, tmp_path):
    source = write_extracts(
        tmp_path / "extracts", {ITEM_CHANGES: [make_change(1, (1, 7, 1, 2, 5))]}
    )

    def run_and_get_revenues() -> list[float]:
        fact_df = jobs.stream_fact_lines(spark, source, str(tmp_path / "warehouse"))
        return [row.item_revenue for row in fact_df.collect()]

    assert run_and_get_revenues() == []
    append_extract_file(source, ORDER_CHANGES, [make_change(1, order(7))])
    assert run_and_get_revenues() == [10]
    append_extract_file(source, ITEM_CHANGES, [make_change(2, (1, 8, 1, 2, 5))])
    assert run_and_get_revenues() == []


def test_late_exposure_merges_two_sessions_in_running_stream(
    spark, warehouse, tmp_path
):
    def make_exposure(exposure_id: int, time: str) -> tuple:
        return exposure_id, 1, "exp_main", f"2024-05-01 {time}"

    exposures = [
        make_exposure(1, "10:00"),
        make_exposure(2, "11:00"),
        make_exposure(3, "11:30:00.000001"),
    ]
    source = write_extracts(tmp_path / "extracts", {EXPOSURES: exposures})
    visits = ExposureVisits(warehouse)
    query = visits.start(
        Extracts(spark, source).stream(EXPOSURES), processingTime="0 seconds"
    )

    def get_view_counts() -> list[int]:
        query.processAllAvailable()
        return [visit.view_count for visit in sorted(visits.read().collect())]

    try:
        assert get_view_counts() == [1, 1, 1]
        append_extract_file(source, EXPOSURES, [make_exposure(4, "10:30")])
        assert get_view_counts() == [3, 1]
    finally:
        query.stop()
