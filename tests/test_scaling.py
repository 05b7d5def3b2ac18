"""Test the optimizations that limit shuffle size and task memory as tables grow."""

from __future__ import annotations

import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.baskets import centrality
from ordermill.baskets import jobs as baskets
from ordermill.baskets import tails
from ordermill.experiments import jobs as experiments
from ordermill.metrics import jobs as metrics
from ordermill.models.logistic import fit_logistic_regression
from ordermill.operators import keys as key_sets
from ordermill.operators import partitions
from ordermill.plans import incremental, marts
from ordermill.plans import jobs as warehouse_jobs
from ordermill.plans.backfill import FactBackfill
from ordermill.plans.raw import land_tables
from ordermill.plans.refresh import refresh
from ordermill.plans.upkeep import erase_users
from ordermill.reports.jobs import fact_report
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import ITEMS, ORDER_CHANGES, ORDERS
from ordermill.sources.warehouse import RAW, STAGING
from ordermill.sql_definitions import definition
from ordermill.streaming import jobs as streaming
from tests import plans
from tests.comparison import assert_matches_sql
from tests.made_up import order, tables_with_baskets, write_extracts
from tests.test_baskets import exact_similarities, checked_neighbour_recall


def test_similarity_search_is_exact_when_many_buyers_share_products(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tails, "TILE", 16)
    monkeypatch.setattr(tails, "_PRODUCTS_AT_ONCE", 7)
    rng = random.Random(0)
    user_products = [rng.sample(range(-4, 26), rng.randint(5, 9)) for _ in range(1_200)]
    source = write_extracts(
        tmp_path, tables_with_baskets(user_products + user_products[:50])
    )
    rows = baskets.similar_buyers(spark, source).collect()
    assert checked_neighbour_recall(rows, exact_similarities(source), within=0) == 1


def test_incremental_load_detects_null_swap_without_fact_shuffle(
    warehouse, tmp_path, monkeypatch
):
    key, _, _, placed_at, _, total, _, size = order(1)
    old, new = (
        (key, 1, 1, placed_at, a, total, b, size) for a, b in (("x", None), (None, "x"))
    )
    change = (1, "2024-07-02", "2024-07-02", *new)
    rows = {ORDERS: [old], ITEMS: [(1, 1, 1, 1, 10)], ORDER_CHANGES: [change]}
    tables = Extracts(warehouse.spark, write_extracts(tmp_path / "extracts", rows))
    write_plans = plans.capture_write_plans(monkeypatch)
    fact = incremental.IncrementalFact(warehouse, tables.operational())
    fact.apply("swap", {ORDERS: tables[ORDER_CHANGES]})
    assert marts.read_fact(warehouse).select("status", "platform").collect() == [
        (None, "x")
    ]
    assert not plans.shuffled_columns(*write_plans) & {
        "item_revenue",
        "name",
        "product_name",
    }


def test_revenue_cube_uses_bounded_partitions(spark, awkward, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 40)
    write_plans = plans.capture_write_plans(monkeypatch)
    assert_matches_sql(
        metrics.revenue_cube(spark, awkward), awkward, definition("revenue_cube")
    )
    assert plans.max_shuffle_partitions(*write_plans) >= 20


@pytest.mark.parametrize("repeated", [[], [-1], [63], [2**63 - 1]])
def test_raw_tables_are_deduplicated_and_zstd_compressed(warehouse, tmp_path, repeated):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    source = write_extracts(
        tmp_path / "extracts", {ORDERS: [*map(order, ids + repeated)]}
    )
    land_tables(warehouse, {ORDERS: Extracts(warehouse.spark, source)[ORDERS]})
    stored = warehouse.read(RAW, ORDERS.name)
    assert stored.agg(F.sort_array(F.collect_list("order_id"))).first()[0] == ids
    for file in stored.inputFiles():
        assert (
            pq.read_metadata(urlparse(file).path).row_group(0).column(0).compression
            == "ZSTD"
        )


def test_training_examples_are_aggregated_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 20)
    task_counts = []
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        task_counts.append(plans.max_shuffle_partitions(plans.explain_plan(df)))
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    model = fit_logistic_regression(
        spark.range(400), {"x": F.expr("id div 4")}, F.expr("id % 4 = 0")
    )
    assert (task_counts, model.rows_fitted) == (
        [max(20, spark.sparkContext.defaultParallelism)],
        400,
    )
    assert model.intercept == pytest.approx(-1.0986, abs=1e-3)


@pytest.mark.parametrize("words", [1, 1_024])
def test_large_key_set_prefilters_before_shuffle_with_exact_results(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_sets, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(key_sets, "_FILTER_WORDS", words)
    keys = list(range(-500, 500, 25))
    key_set = key_sets.KeySet(
        spark.createDataFrame([(k,) for k in [None, *keys * 2]], "key int")
    )
    df = spark.range(-500, 501).selectExpr("nullif(id, 500) AS key")
    assert sorted(row.key for row in key_set.select(df).collect()) == keys
    assert key_set.reject(df).count() == 1_001 - len(keys)
    marked = key_set.mark(df, "found").collect()
    assert (len(marked), sorted(row.key for row in marked if row.found)) == (
        1_001,
        keys,
    )
    assert "_bits" in plans.explain_plan(key_set.reject(df))


@pytest.fixture
def lean_outcomes(monkeypatch, settings):
    """Assert that the user outcomes plan has no union and uses a shuffled hash join.

    The small side of a union would run in a single task, and the hash join avoids sorting orders.
    """
    captured_plans = []
    user_outcomes = experiments.enrolment.user_outcomes

    def user_outcomes_spy(*args):
        with settings(plans.NO_BROADCASTS):
            captured_plans.append(plans.explain_plan(user_outcomes(*args)))
        return user_outcomes(*args)

    monkeypatch.setattr(experiments.enrolment, "user_outcomes", user_outcomes_spy)
    yield
    [plan] = captured_plans
    assert "Union" not in plan and "ShuffledHashJoin Inner" in plan


def test_cuped_avoids_single_task_bottleneck(spark, awkward, lean_outcomes):
    result = experiments.variance_reduced_effect(spark, awkward)
    assert_matches_sql(result, awkward, definition("variance_reduced_effect"))


def test_covariate_balance_avoids_single_task_bottleneck(spark, awkward, lean_outcomes):
    result = experiments.covariate_balance(spark, awkward)
    assert_matches_sql(result, awkward, definition("covariate_balance"))


def test_backfill_does_not_shuffle_after_first_step(warehouse, awkward, monkeypatch):
    backfill = FactBackfill(warehouse, Extracts(warehouse.spark, awkward).operational())
    backfill.run(until=1)
    write_plans = plans.capture_write_plans(monkeypatch)
    backfill.run()
    assert write_plans and not plans.shuffled_columns(*write_plans)


def test_spend_rank_test_avoids_single_task_bottleneck(spark, awkward, lean_outcomes):
    result = experiments.spend_rank_test(spark, awkward)
    assert_matches_sql(result, awkward, definition("spend_rank_test"))


def test_intent_to_treat_avoids_single_task_bottleneck(spark, awkward, lean_outcomes):
    result = experiments.intent_to_treat_test(spark, awkward)
    assert_matches_sql(result, awkward, definition("intent_to_treat_test"))


@pytest.fixture
def lean_fact(monkeypatch):
    """Assert that fully built fact rows are not shuffled before being written."""
    captured_plans = []
    in_storage_order = marts.in_storage_order

    def storage_order_spy(lines):
        captured_plans.append(plans.explain_plan(in_storage_order(lines)))
        return in_storage_order(lines)

    monkeypatch.setattr(marts, "in_storage_order", storage_order_spy)
    yield
    shuffled = plans.shuffled_columns(*captured_plans)
    assert "user_id" in shuffled and not shuffled & {"item_revenue", "product_name"}


def test_custom_model_run_does_not_shuffle_fact_rows(spark, awkward, lean_fact):
    counts = warehouse_jobs.custom_model_run(spark, awkward).select(
        "relation_name", "row_count"
    )
    assert dict(counts.collect())[marts.FACT.name] > 0


def test_permutation_test_avoids_single_task_bottleneck(spark, awkward, lean_outcomes):
    rows = experiments.permutation_spend_test(spark, awkward).collect()
    assert all(0 < row.p_value <= 1 for row in rows)


def test_warehouse_reopen_does_not_shuffle_fact_rows_on_build(
    spark, awkward, lean_fact
):
    result = warehouse_jobs.warehouse_reopen(spark, awkward)
    assert_matches_sql(result, awkward, definition("warehouse_reopen"))


def test_centrality_uses_aggregated_edges_for_small_baskets(
    spark, tmp_path, monkeypatch
):
    edge_counts = []
    propagate_scores = centrality._pass_on
    rng = random.Random(0)

    def propagate_scores_spy(scores, source_edges, target_edges):
        edge_counts.append((source_edges.count(), target_edges.count()))
        return propagate_scores(scores, source_edges, target_edges)

    monkeypatch.setattr(centrality, "_pass_on", propagate_scores_spy)
    basket_products = [range(20), *(rng.sample(range(8), 4) for _ in range(200))]
    source = write_extracts(tmp_path, tables_with_baskets(basket_products))
    result = baskets.product_centrality(spark, source)
    assert_matches_sql(result, source, definition("product_centrality"))
    assert set(edge_counts) == {(20 + 8 * 7, 20 + 20)}


def test_user_erasure_does_not_shuffle_fact_rows(warehouse, awkward, lean_fact):
    refresh(warehouse, awkward)
    erase_users(warehouse, warehouse.spark.range(1, 30).toDF("user_id"))
    lines = marts.read_fact(warehouse).where("user_id BETWEEN 1 AND 29")
    assert lines.select("user_city", "exp_variant").distinct().collect() == [
        (None, None)
    ]


def test_demand_aggregation_uses_bounded_partitions(spark, awkward, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    write_plans = plans.capture_write_plans(monkeypatch)
    result = streaming.stream_restaurant_demand(spark, awkward)
    assert_matches_sql(result, awkward, definition("stream_restaurant_demand"))
    assert plans.max_shuffle_partitions(*write_plans) >= 20


def test_first_report_does_not_shuffle_fact_rows_on_write(spark, awkward, lean_fact):
    assert_matches_sql(fact_report(spark, awkward), awkward, definition("fact_report"))


def test_similar_buyers_breaks_ties_by_highest_id(spark, tmp_path):
    user_products = [[*range(5), 100 + user] for user in range(4)]
    source = write_extracts(tmp_path, tables_with_baskets(user_products))
    rows = (
        baskets.similar_buyers(spark, source)
        .select("user_id", "neighbour_id")
        .collect()
    )
    assert dict(rows) == {0: 3, 1: 3, 2: 3, 3: 2}


def test_example_view_shuffles_each_table_once(spark, warehouse, awkward, settings):
    warehouse_jobs.custom_model_run(
        spark, awkward, warehouse.root, prefix=warehouse.prefix
    )
    with settings(plans.NO_BROADCASTS):
        plan = plans.explain_plan(warehouse.table(STAGING, "priced_lines"))
    assert plan.count(") Exchange") == 2
    assert plans.max_shuffle_partitions(plan) >= 64


def test_layer_reconciliation_does_not_shuffle_order_aggregates(
    spark, awkward, settings, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 40)
    totals = warehouse_jobs.warehouse_reopen(spark, awkward)
    with settings(plans.NO_BROADCASTS):
        plan = plans.explain_plan(totals)
        assert_matches_sql(totals, awkward, definition("warehouse_reopen"))
    assert not plans.shuffled_columns(plan) & {"lines", "revenue"}
    assert plans.max_shuffle_partitions(plan) >= 20


@pytest.mark.parametrize(
    "report", ["daily_revenue", "cross_sell_rate", "treatment_effect"]
)
def test_report_prunes_unused_columns_before_shuffle(spark, awkward, report):
    shuffled = plans.shuffled_columns(
        plans.explain_plan(fact_report(spark, awkward, report=report))
    )
    assert "order_id" in shuffled and not shuffled & {
        "user_city",
        "platform",
        "assigned_at",
    }


def test_report_counts_distinct_orders_with_same_id_separately(spark, tmp_path):
    key, _, _, *rest = order(1)
    rows = {
        ORDERS: [(key, 1, None, *rest), (key, None, 1, *rest)],
        ITEMS: [(1, 1, 1, 1, 10)],
    }
    days = fact_report(
        spark, write_extracts(tmp_path, rows), report="daily_revenue"
    ).collect()
    assert [(day.completed_orders, day.total_revenue) for day in days] == [(2, 20)]
