from __future__ import annotations

import random
from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators import ordered
from ordermill.operators.changes import apply_changes, diff_extracts, latest_by_key
from ordermill.operators.components import connected_components
from ordermill.operators.joins import skew_join
from ordermill.operators.resampling import (
    resampled_totals,
    with_replacement,
    without_replacement,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with many null values, where half the keys are 1 and a quarter null."""
    key = F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 4 == 1, F.col("id") % 97)
    value = F.when(
        (F.col("id") % 3 != 0) & ~F.col("id").between(500, 1_500), F.hash("id") % 50
    )
    return spark.range(2_000).select(key.alias("key"), "id", value.alias("value"))


@pytest.mark.parametrize("keys", [["key"], []])
def test_partitioned_scans_match_window_functions(skewed, many_tasks, keys):
    scanned = ordered.OrderedGroups.of(skewed, keys, [F.desc("id")]).scan(
        number=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        overall=ordered.group_sum("value"),
        before=ordered.lag("value"),
        after=ordered.lead("value"),
        seen=ordered.last_non_null("value"),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(F.desc("id"))
    amount = F.coalesce("value", F.lit(0))
    expected = skewed.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum(amount).over(ordered_window),
        F.sum(amount).over(group_window),
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
        F.last("value", ignorenulls=True).over(ordered_window),
    )
    assert_same_rows(scanned.rows.collect(), expected.collect())


def test_scan_handles_slices_emptied_by_filter(skewed, many_tasks):
    predicate = ~F.col("id").between(100, 1_900)
    groups = ordered.OrderedGroups.of(skewed, ["key"], ["id"]).where(predicate)
    expected = skewed.where(predicate).select(
        "*", F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        groups.scan(before=ordered.lag("id")).rows.collect(), expected.collect()
    )


def test_scan_spreads_hot_key_across_balanced_partitions(skewed, many_tasks):
    df = (
        ordered.OrderedGroups.of(skewed, ["key"], ["id"])
        .scan(n=ordered.row_number())
        .rows
    )
    rows = df.select("key", "n", F.spark_partition_id().alias("task")).collect()
    assert len({row.task for row in rows if row.key == 1}) >= 4
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def test_scan_is_deterministic_after_shuffle_output_loss(spark, skewed, many_tasks):
    df = (
        ordered.OrderedGroups.of(skewed, ["key"], ["id"])
        .scan(n=ordered.row_number())
        .rows
    )
    expected = df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(df.collect(), expected)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, settings):
    key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    left = spark.range(0, 60_000, numPartitions=8).select(
        key.alias("key"), F.rand(1).alias("x")
    )
    right = (
        spark.range(60_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.sum("id").alias("y"))
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(large_table_conf):
        per_key = (
            skew_join(left, right, "key")
            .groupBy("key")
            .agg(F.max(F.expr("x + y")).alias("z"))
        )
        result = per_key.agg(F.count("z"))
        assert result.collect()[0][0] == 40_000
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_latest_by_key_keeps_entire_row_including_nulls(spark):
    versions = [
        (1, 1, "old"),
        (1, 2, None),
        (2, 5, "a"),
        (2, 5, "b"),
        (None, None, "only"),
    ]
    df = spark.createDataFrame(versions, "key int, version int, value string")
    latest = latest_by_key(df, ["key"], ["version"])
    assert_same_rows(
        latest.collect(), [(1, 2, None), (2, 5, "b"), (None, None, "only")]
    )


def test_applying_diff_to_old_extract_reproduces_new_extract(spark):
    schema = "key int, a int, b string"
    old_rows = [
        (1, 1, "x"),
        (2, None, None),
        (3, None, "x"),
        (4, 4, "x"),
        (6, None, None),
    ]
    new_rows = [(1, 1, "x"), (2, None, None), (3, 3, None), (5, None, None)]
    old, new = (spark.createDataFrame(rows, schema) for rows in (old_rows, new_rows))
    diff = diff_extracts(old, new, "key")
    assert_same_rows(
        diff.collect(),
        [
            (3, "update", "a,b", 3, None),
            (4, "delete", None, 4, "x"),
            (5, "insert", None, None, None),
            (6, "delete", None, None, None),
        ],
    )
    is_delete = F.col("change_type") == "delete"
    updated = apply_changes(
        old, diff.where(~is_delete).withColumn("change_id", F.lit(1)), "key"
    )
    assert_same_rows(
        updated.join(diff.where(is_delete), "key", "left_anti").collect(), new_rows
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    star = [(2_000, leaf) for leaf in range(1_000, 1_050)]
    edges = [*zip(chain, chain[1:]), *star, *star, (7_000, 7_000)]
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = [(node, -100) for node in chain]
    expected += [(node, 1_000) for node in (*range(1_000, 1_050), 2_000)]
    assert_same_rows(components.collect(), expected)


@pytest.mark.parametrize("split", [with_replacement, without_replacement])
def test_resampled_totals_match_theoretical_moments(spark, split):
    values = 1_000_000 + np.arange(900)
    units = 3
    draws = 900
    histogram = spark.range(1_000_000, 1_000_900).select(
        F.lit("only").alias("group"),
        F.col("id").alias("value"),
        F.lit(units).cast("long").alias("units"),
        F.lit(1).alias("draws"),
    )
    runs = [
        sorted(resampled_totals(df, ["group"], split, 2_000, seed=3).collect())
        for df in (histogram, histogram.repartition(5))
    ]
    assert runs[0] == runs[1]
    # The values are far from 0, so an off-by-one sample size would shift the totals noticeably.
    totals = np.array([row.total for row in runs[0]])
    population = units * len(values)
    correction = (
        (population - draws) / (population - 1) if split is without_replacement else 1
    )
    expected_std = np.sqrt(draws * values.var() * correction)
    assert totals.mean() == pytest.approx(draws * values.mean(), abs=0.1 * expected_std)
    assert totals.std() == pytest.approx(expected_std, rel=0.06)


def test_sampling_without_replacement_scales_to_billions_of_units():
    draws = np.full(20_000, 2 * 10**9)
    samples = without_replacement(np.random.default_rng(0), 3 * 10**9, 10**9, draws)
    assert samples.mean() == pytest.approx(1.5e9, abs=500)
    assert samples.var() == pytest.approx(2e9 * 0.75 * 0.25 * 0.5, rel=0.05)


def test_sampling_without_replacement_matches_hypergeometric_distribution():
    samples = without_replacement(np.random.default_rng(0), 4, 7, np.full(200_000, 5))
    expected_pmf = [comb(4, n) * comb(7, 5 - n) / comb(11, 5) for n in range(5)]
    assert np.bincount(samples) / len(samples) == pytest.approx(expected_pmf, abs=0.004)
