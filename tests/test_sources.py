from __future__ import annotations

import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordermill import scratch
from ordermill.files import MarkerFileSet
from ordermill.operators import keys as key_sets
from ordermill.plans.raw import count_load_outcomes
from ordermill.plans.refresh import load_raw_layer
from ordermill.sources.schemas import OPERATIONAL_TABLES, ORDERS
from ordermill.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows


@pytest.fixture
def database(spark):
    """Yield the JDBC URL and execute function of an embedded database with an empty orders table."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    execute = connection.createStatement().execute
    execute(
        "CREATE TABLE food_orders (note INT, order_id BIGINT PRIMARY KEY, user_id INT, "
        "restaurant_id INT, order_timestamp TIMESTAMP, status VARCHAR(20), total DECIMAL(10, 2), "
        "platform VARCHAR(20), basket_size INT)"
    )
    yield SimpleNamespace(url=url, execute=execute)
    connection.close()


def test_raw_layer_loads_from_jdbc_source(database, warehouse):
    for table in set(OPERATIONAL_TABLES) - {ORDERS}:
        columns = table.schema.replace("string", "varchar(50)").replace("_ntz", "")
        database.execute(f"CREATE TABLE {table.name} ({columns})")
    database.execute(
        "INSERT INTO app_users VALUES "
        "(1, '2024-01-01 00:00:00', NULL, 'direct'), (2, '2024-01-01 00:00:00', 'Giza', NULL)"
    )
    load_raw_layer(warehouse, database.url)
    assert_same_rows(
        count_load_outcomes(warehouse, OPERATIONAL_TABLES).collect(),
        [
            ("app_users", "loaded", 1, 1, 1),
            ("app_users", "acquisition_channel", 1, 2, 2),
        ],
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    files = scratch.materialize_table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), "key bigint, value int", ["key"], compact_every=3
    )


def make_rows(spark, keys: range, value):
    return (
        spark.range(keys.start, keys.stop, 1, 1)
        .toDF("key")
        .withColumn("value", F.lit(value))
    )


def test_upserts_and_deletes_are_preserved_across_snapshots(spark, table):
    table.replace(make_rows(spark, range(5), 0), version=0)
    expected_states = [dict.fromkeys(range(5), 0)]
    for version in range(1, 6):
        keys = range(version, version + 3)
        table.upsert(
            make_rows(spark, keys, version), version, removed=F.col("key") == keys[1]
        )
        expected_states.append({**expected_states[-1], **dict.fromkeys(keys, version)})
        del expected_states[-1][keys[1]]
    for version, state in enumerate(expected_states):
        assert_same_rows(table.read(before=version + 1).collect(), state.items())
    assert [Path(folder).name[-11:] for folder in table.superseded_folders()] == [
        "00-snapshot",
        "001-changes",
        "002-changes",
        "003-changes",
    ]


@pytest.mark.parametrize("most_keys", [0, 100])
def test_key_lookup_works_with_and_without_broadcast(
    spark, table, monkeypatch, most_keys
):
    monkeypatch.setattr(key_sets, "BROADCAST_KEYS", most_keys)
    table.replace(make_rows(spark, range(9), 0), version=0)
    table.upsert(make_rows(spark, range(4, 9), 1), version=1)
    lookup_keys = spark.range(2, 20, 5).toDF("key")
    assert sorted(table.matching(lookup_keys.union(lookup_keys)).collect()) == [
        (2, 0),
        (7, 1),
    ]
    assert sorted(table.matching(lookup_keys, before=1).collect()) == [(2, 0), (7, 0)]


def test_upsert_is_atomic_and_idempotent(spark, table):
    table.replace(make_rows(spark, range(2), 0), version=0)
    with pytest.raises(Exception, match="lost"):
        table.upsert(make_rows(spark, range(2), F.raise_error("lost")), version=1)
    assert (table.next_version, dict(table.read().collect())) == (1, {0: 0, 1: 0})
    for value in (1, 2):
        stored = table.upsert(make_rows(spark, range(1), value), version=1)
        assert dict(stored.collect()) == {0: 1}
    assert dict(table.read().collect()) == {0: 1, 1: 0}


def test_min_and_max_key_lookup_avoids_full_scan(spark, table, settings):
    with settings({"spark.sql.adaptive.enabled": "false"}):
        table.snapshot(make_rows(spark, range(80_000), 0), version=0)
        matched = table.matching(spark.range(0, 80_000, 79_999).toDF("key"))
        assert sorted(matched.collect()) == [(0, 0), (79_999, 0)]
    scan = matched._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 30_000


def test_small_batches_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, value int", ["key"], compact_every=2
    )
    table.snapshot(make_rows(spark, range(100), 0), version=0)
    for version in range(1, 8):
        batch = make_rows(spark, range(version, version + 2), version)
        table.upsert(batch, version, removed=F.col("key") == 1)
    updates = {**{key: key for key in range(2, 8)}, 8: 7}
    assert dict(table.read().collect()) == {
        **dict.fromkeys([0, *range(9, 100)], 0),
        **updates,
    }
    active_folders = {
        Path(file).parent.name.lstrip("0") for file in table.read().inputFiles()
    }
    assert active_folders == {"-snapshot", "4-merged", "6-merged", "7-changes"}
