"""Tests for loading and rebuilding the warehouse."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.functions.money import cast_decimals_to_double
from ordermill.plans import marts, raw, reconciliation, refresh
from ordermill.plans.jobs import custom_model_run
from ordermill.plans.sql_models import (
    EXAMPLE_MODELS,
    ModelError,
    apply_models,
    count_model_rows,
)
from ordermill.reports.standard import FACT_REPORTS
from ordermill.sources.extracts import Extracts
from ordermill.sources.schemas import ITEMS, ORDERS, PRODUCTS, USERS
from ordermill.sources.warehouse import (
    MARTS,
    QUARANTINE,
    RAW,
    Warehouse,
    empty_dataframe,
)
from ordermill.sql_definitions import definition
from tests.comparison import assert_matches_sql, assert_same_rows, sql_rows


@pytest.fixture(scope="module")
def with_fact(spark, awkward) -> Warehouse:
    warehouse = Warehouse(spark)
    marts.write_fact(
        warehouse, marts.build_fact(Extracts(spark, awkward).operational())
    )
    return warehouse


def make_products_extract(spark, *rows):
    """Build a products extract with reordered columns, string prices and one extra column."""
    schema = "name string, price string, restaurant_id int, product_id int, note string"
    return spark.createDataFrame([(*row, "extra") for row in rows], schema)


def test_invalid_and_duplicate_rows_are_quarantined_with_all_columns(spark, warehouse):
    valid_row = ("Fries", "4.00", 1, 1)
    edge_case_rows = [("", "-1", 9, 2), (None, "x", 1, 3), ("Tea", "x", 1, 4)]
    extract_df = make_products_extract(spark, valid_row, valid_row, *edge_case_rows)
    for _ in range(2):
        assert raw.land_tables(warehouse, {PRODUCTS: extract_df}) == {
            PRODUCTS: "replaced"
        }
    assert warehouse.read(RAW, PRODUCTS.name).dtypes == list(PRODUCTS.columns.items())
    assert_same_rows(
        raw.read_raw(warehouse, PRODUCTS).collect(),
        [(1, 1, "Fries", 4), (2, 9, "", -1)],
    )
    assert_same_rows(
        warehouse.read(QUARANTINE, PRODUCTS.name).collect(),
        [
            (*valid_row, "extra", "repeated_key"),
            (None, "x", 1, 3, "extra", "name"),
            ("Tea", "x", 1, 4, "extra", "price"),
        ],
    )


def test_load_is_skipped_only_for_empty_extract(spark, warehouse):
    loads = [
        (make_products_extract(spark), "skipped", 0),
        (make_products_extract(spark, ("Fries", "4", 1, 1)), "replaced", 1),
        (make_products_extract(spark), "skipped", 1),
        (make_products_extract(spark, (None, "4", 1, 1)), "replaced", 0),
    ]
    for extract_df, expected_action, expected_count in loads:
        assert raw.land_tables(warehouse, {PRODUCTS: extract_df}) == {
            PRODUCTS: expected_action
        }
        assert warehouse.read(RAW, PRODUCTS.name).count() == expected_count


def test_failed_load_preserves_existing_rows(spark, warehouse):
    raw.land_tables(
        warehouse, {PRODUCTS: make_products_extract(spark, ("Fries", "4", 1, 1))}
    )
    failing_df = raw.read_raw(warehouse, PRODUCTS).select(
        F.expr("string(raise_error(name))")
    )
    with pytest.raises(Exception, match="Fries"):
        warehouse.replace(RAW, PRODUCTS.name, failing_df)
    raw.land_tables(warehouse, {PRODUCTS: make_products_extract(spark)})
    assert warehouse.table(RAW, PRODUCTS.name).collect() == [(1, 1, "Fries", 4)]


def test_validation_rejects_lossy_casts(spark):
    rows = [(1, "1", 1, 2.0, 12.35), (2, "1", 1, 1.7, 1.0), (3, "1", 1, 1.0, 12.345)]
    rows += [
        (4, "1", 1, 1.0, float("nan")),
        (5, "1.5", 1, 1.0, 1.0),
        (6, "1", 1, 3e9, 1.0),
    ]
    schema = (
        "item_id int, order_id string, product_id long, quantity double, price float"
    )
    accepted_df, rejected_df = raw.validate(spark.createDataFrame(rows, schema), ITEMS)
    assert raw.conform_to_schema(accepted_df, ITEMS).collect() == [
        (1, 1, 1, 2, Decimal("12.35"))
    ]
    reasons = dict(rejected_df.select("item_id", raw.REJECT_REASON_COLUMN).collect())
    assert reasons == {
        2: "quantity",
        3: "price",
        4: "price",
        5: "order_id",
        6: "quantity",
    }


def test_missing_column_fails_load_before_any_write(spark, warehouse, awkward):
    extracts = Extracts(spark, awkward)
    with pytest.raises(ValueError, match="food_orders lacks total"):
        raw.land_tables(
            warehouse, {USERS: extracts[USERS], ORDERS: extracts[ORDERS].drop("total")}
        )
    assert not warehouse.exists(RAW, USERS.name)


def test_refresh_recovers_from_interrupted_run(
    spark, warehouse, small, awkward, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(marts, "write_fact", interrupt)
        refresh.refresh(warehouse, small)
    refresh.refresh(warehouse, awkward)
    totals_df = cast_decimals_to_double(reconciliation.control_totals(warehouse))
    assert_matches_sql(totals_df, awkward, definition("warehouse_refresh"))


def test_register_does_not_drop_existing_managed_table(spark, warehouse):
    warehouse.claim_names(RAW)
    spark.range(3).write.saveAsTable(warehouse.sql_name(RAW, "theirs"))
    with pytest.raises(ValueError, match="already exists"):
        warehouse.register(RAW, "theirs", "id bigint")
    assert spark.table(warehouse.sql_name(RAW, "theirs")).count() == 3


def test_marts_are_fully_overwritten(spark, warehouse, with_fact, awkward, settings):
    fact_df = marts.read_fact(with_fact)
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for df in (fact_df, fact_df.where("order_month = 202404")):
            marts.write_fact(warehouse, df)
    stored_df = spark.table(warehouse.sql_name(MARTS, "fct_order_items"))
    assert stored_df.select("order_month").distinct().collect() == [(202404,)]
    assert (
        marts.write_dim_users(warehouse, Extracts(spark, awkward)[USERS]).count() == 60
    )
    assert (
        marts.write_dim_users(warehouse, empty_dataframe(spark, USERS.schema)).count()
        == 0
    )


def test_fact_files_are_sorted(with_fact):
    sort_columns = ["status", "order_timestamp", "user_id", "order_id"]
    for file in marts.read_fact(with_fact).inputFiles():
        arrow_table = pq.read_table(
            urlparse(file).path, columns=sort_columns, partitioning=None
        )
        sort_keys = [(name, "ascending") for name in sort_columns]
        assert arrow_table.equals(
            arrow_table.sort_by(sort_keys, null_placement="at_start")
        )


def test_fact_uses_specified_experiment(spark, awkward):
    fact_df = marts.build_fact(Extracts(spark, awkward).operational(), "exp_other")
    expected_sql = definition("fct_order_items").replace("exp_main", "exp_other")
    assert_matches_sql(cast_decimals_to_double(fact_df), awkward, expected_sql)


def test_adjacent_time_ranges_have_no_overlaps_or_gaps(with_fact):
    bounds = [None, "2024-04-26 00:30", "2024-06-01", None]
    counts = [
        marts.read_fact(with_fact, *period).count()
        for period in zip(bounds, bounds[1:])
    ]
    timestamped_df = marts.read_fact(with_fact).where(
        F.col("order_timestamp").isNotNull()
    )
    assert min(counts) > 0 and sum(counts) == timestamped_df.count()


def test_range_scan_prunes_other_month_partitions(warehouse, with_fact):
    marts.write_fact(warehouse, marts.read_fact(with_fact))
    for file in marts.read_fact(warehouse).inputFiles():
        if "order_month=202405" not in file:
            Path(urlparse(file).path).write_text("made unreadable for the test")
    expected_df = marts.read_fact(with_fact).where("order_month = 202405")
    actual_df = marts.read_fact(warehouse, "2024-05-01", "2024-06-01")
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("name", FACT_REPORTS)
def test_fact_reports_match_sql_on_source_tables(with_fact, awkward, name):
    report_df = FACT_REPORTS[name](marts.read_fact(with_fact))
    assert_matches_sql(cast_decimals_to_double(report_df), awkward, definition(name))


def test_example_models_can_be_reapplied(spark, tmp_path, awkward):
    relations = custom_model_run(spark, awkward, str(tmp_path)).collect()
    assert {row.relation_name for row in relations} >= {
        "priced_lines",
        "monthly_discounts",
    }
    apply_models(Warehouse(spark, str(tmp_path)), EXAMPLE_MODELS)
    expected_sql = """
        SELECT p.restaurant_id, date_trunc('month', order_timestamp)::DATE,
               sum(quantity * i.price), sum(quantity * (p.price - i.price))
        FROM (FROM order_items WHERE COLUMNS(*) IS NOT NULL) i
        JOIN (FROM food_orders WHERE COLUMNS(*) IS NOT NULL) USING (order_id)
        JOIN (FROM products WHERE COLUMNS(*) IS NOT NULL) p USING (product_id)
        WHERE status = 'completed'
        GROUP BY ALL
    """
    assert_same_rows(
        spark.table("marts.monthly_discounts").collect(),
        sql_rows(awkward, expected_sql),
    )


def test_models_run_in_filename_order_until_first_error(spark, warehouse, tmp_path):
    files = {
        "4_never.sql": "CREATE VIEW ${marts}.never AS SELECT 1 AS one;",
        "3_broken.sql": "CREATE VIEW ${marts}.broken AS SELECT * FROM ${raw}.missing;",
        "2_copy.sql": "CREATE TABLE ${marts}.copy AS SELECT * FROM ${staging}.b -- no semicolon",
        "1_views.sql": "-- one; two\nCREATE VIEW ${staging}.a AS SELECT ';--' AS text;\n"
        "CREATE VIEW ${staging}.b AS SELECT * FROM ${staging}.a;",
        "0_empty.sql": "-- nothing yet",
        "0_notes.txt": "not a model",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(ModelError, match="3_broken.sql"):
        apply_models(warehouse, tmp_path)
    assert spark.table(warehouse.sql_name(MARTS, "copy")).collect() == [(";--",)]
    assert_same_rows(
        count_model_rows(warehouse).collect(),
        [
            ("staging", "a", "view", 1),
            ("staging", "b", "view", 1),
            ("marts", "copy", "table", 1),
        ],
    )


@pytest.mark.parametrize(
    "query",
    ["SELECT 1", "WITH a AS (SELECT 1) FROM a", "IF true THEN VALUES (1); END IF"],
)
def test_model_with_bare_query_is_rejected_before_execution(
    spark, warehouse, tmp_path, query
):
    (tmp_path / "1.sql").write_text(
        f"CREATE VIEW ${{marts}}.first AS SELECT 1 AS one; {query};"
    )
    with pytest.raises(ModelError, match="stores nothing"):
        apply_models(warehouse, tmp_path)
    assert not spark.catalog.tableExists(warehouse.sql_name(MARTS, "first"))
