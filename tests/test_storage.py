"""Tests for table publishing and warehouse catalog registration."""

from __future__ import annotations

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from stratamart.operators.frames import run_in_parallel, create_local_df
from stratamart.operators.upsert import MergeConflict
from stratamart.schemas import LONG, TEXT, schema
from stratamart.storage.scratch import scratch_folder
from stratamart.storage.snapshots import SnapshotTable
from stratamart.storage.warehouse import SALES_MART, Partitioned, Snapshotted, Warehouse
from tests.support import data_files

TABLE_SCHEMA = schema(key=LONG, run_id=TEXT)
PARTITIONED_TABLE = Partitioned("by_run", TABLE_SCHEMA)
SNAPSHOT_TABLE = Snapshotted("by_key", TABLE_SCHEMA)


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(
        spark, [dict(zip(TABLE_SCHEMA.names, row)) for row in rows], TABLE_SCHEMA
    )


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_replace_overwrites_or_clears_only_listed_partitions(spark, warehouse, frame):
    table = warehouse.table(PARTITIONED_TABLE)
    table.write(frame((1, "kept"), (2, "replaced"), (3, "cleared")))
    untouched_files = data_files(table.folders()["kept"])
    table.replace(
        frame((4, "replaced"), (5, "added"), (6, "kept")),
        ["replaced", "cleared", "added", "absent"],
    )
    assert (
        content(table.read())
        == content(spark.table(table.name))
        == [(1, "kept"), (4, "replaced"), (5, "added")]
    )
    assert table.partitions() == ["added", "kept", "replaced"]
    assert data_files(table.folders()["kept"]) == untouched_files


def test_partition_values_round_trip_as_strings(spark, warehouse, frame):
    run_ids = ["007", "2024-01-01", "a/../b", "it's 50% \\ = [*] é", "1e3"]
    table = warehouse.table(PARTITIONED_TABLE)
    table.write(frame(*enumerate(run_ids)))
    assert (
        content(table.read())
        == content(spark.table(table.name))
        == list(enumerate(run_ids))
    )
    table.replace(frame(), run_ids[2:4])
    warehouse.drop()
    table = warehouse.table(PARTITIONED_TABLE)
    assert (
        content(table.read())
        == content(spark.table(table.name))
        == [(0, "007"), (1, "2024-01-01"), (4, "1e3")]
    )


def test_staged_rows_are_invisible_until_published_and_readers_are_isolated(
    spark, warehouse, frame
):
    table = warehouse.table(PARTITIONED_TABLE)
    table.write(frame((1, "run")))
    previous_df = table.read()
    previous_folder = table.folders()["run"]
    staged_write = table.stage(frame((2, "run"), (3, "refused")))
    assert content(table.read()) == content(spark.table(table.name)) == [(1, "run")]
    table.publish(staged_write, ["run"])
    assert content(table.read()) == content(spark.table(table.name)) == [(2, "run")]
    assert content(previous_df) == [(1, "run")]
    assert set(table.superseded()) == {
        previous_folder,
        staged_write.folder / "run_id=refused",
    }


def test_failed_replace_leaves_partition_unchanged(spark, warehouse, frame):
    table = warehouse.table(PARTITIONED_TABLE)
    table.write(frame((1, "run")))
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('lost')) AS key", "'run' AS run_id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, ["run"])
    assert content(table.read()) == [(1, "run")]


def test_write_rejects_missing_column_or_empty_partition_value(warehouse, frame):
    for table in (PARTITIONED_TABLE, SNAPSHOT_TABLE):
        with pytest.raises(ValueError, match="lacks the declared columns key"):
            warehouse.table(table).write(frame((1, "run")).drop("key"))
    with pytest.raises(ValueError, match="null or empty run_id"):
        warehouse.table(PARTITIONED_TABLE).write(frame((1, "run"), (2, "")))
    assert warehouse.table(PARTITIONED_TABLE).partitions() == []


def test_merge_updates_all_matches_and_inserts_unmatched_and_null_keys(
    warehouse, frame
):
    table = warehouse.table(SNAPSHOT_TABLE)
    table.write(frame((1, "old"), (1, "older"), (2, "old"), (None, "old")))
    source_df = frame(
        (1, None), (3, "a"), (3, "b"), (None, "new"), (None, "new")
    ).withColumn("extra", lit(0))
    assert content(table.merge(source_df, ["key"])) == [
        *[(1, None), (1, None), (2, "old"), (3, "a"), (3, "b")],
        *[(None, "new"), (None, "new"), (None, "old")],
    ]


def test_merge_rejects_multiple_source_rows_for_one_target_row(warehouse, frame):
    table = warehouse.table(SNAPSHOT_TABLE)
    table.write(frame((1, "old")))
    with pytest.raises(MergeConflict, match="'key': 1"):
        table.merge(frame((1, "new"), (1, "new"), (2, "new")), ["key"])
    assert content(table.read()) == [(1, "old")]


def test_merge_publishes_after_audit_with_snapshot_isolation(spark, warehouse, frame):
    table = warehouse.table(SNAPSHOT_TABLE)
    table.write(frame((1, "old")), "first")
    previous_df = spark.table(table.name)

    def audit(staged_df):
        assert content(staged_df) == [(1, "new")]
        assert content(spark.table(table.name)) == content(table.read()) == [(1, "old")]

    table.merge(frame((1, "new")), ["key"], "second/2", audit)
    assert content(spark.table(table.name)) == [(1, "new")]
    assert (
        content(previous_df)
        == content(table.read(table.before(["second/2"])))
        == [(1, "old")]
    )
    assert [snapshot.label for snapshot in table.history()] == ["first", "second/2"]
    assert [content(folder.read(TABLE_SCHEMA)) for folder in table.superseded()] == [
        [(1, "old")]
    ]


def test_merge_retries_after_commit_conflict(folder, frame):
    slow_writer = SnapshotTable(folder, TABLE_SCHEMA)
    fast_writer = SnapshotTable(folder, TABLE_SCHEMA)

    def inject_conflict_once(_):
        if not fast_writer.history():
            fast_writer.merge(frame((1, "fast")), ["key"])

    slow_writer.merge(frame((2, "slow")), ["key"], audit=inject_conflict_once)
    assert content(fast_writer.read()) == [(1, "fast"), (2, "slow")]


def test_concurrent_writers_do_not_lose_updates(spark, warehouse, frame):
    table = warehouse.table(SNAPSHOT_TABLE)
    run_in_parallel(
        spark, [partial(table.update, frame((key, "run")).union) for key in range(6)]
    )
    assert content(spark.table(table.name)) == [(key, "run") for key in range(6)]


def test_view_returns_latest_run_with_partition_pruning(spark, warehouse):
    def publish(run_id, num_orders):
        row = {"state_id": "AA", "num_orders": num_orders, "run_id": run_id}
        warehouse.table(SALES_MART).write(
            create_local_df(spark, [row], SALES_MART.schema)
        )
        return spark.table(warehouse.view_name)

    assert warehouse.create_view().collect() == []
    assert publish("r2", 2).collect() == publish("r1", 1).collect() == [("AA", None, 2)]
    latest_df = publish("r3", 3)
    assert latest_df.collect() == [("AA", None, 3)]
    assert (
        "PartitionFilters: [isnotnull(run_id"
        in latest_df._jdf.queryExecution().executedPlan().toString()
    )


def test_create_and_drop_are_idempotent_and_preserve_data(spark, tmp_path, frame):
    warehouse = Warehouse(
        spark, str(tmp_path / "shop's data"), "Twice", "twice_reports"
    )
    warehouse.drop()
    warehouse.create()
    warehouse.create()
    warehouse.adopt(
        {PARTITIONED_TABLE: frame((1, "run")), SNAPSHOT_TABLE: frame((2, "run"))}
    )
    warehouse.drop()
    warehouse.drop()
    assert not spark.catalog.databaseExists(
        "twice"
    ) and not spark.catalog.databaseExists("twice_reports")
    assert content(spark.table(warehouse.table(PARTITIONED_TABLE).name)) == [(1, "run")]
    assert content(spark.table(warehouse.table(SNAPSHOT_TABLE).name)) == [(2, "run")]


def test_drop_preserves_unrelated_tables_in_shared_database(spark, tmp_path, frame):
    spark.sql(f"CREATE DATABASE shared LOCATION '{tmp_path}'")
    spark.sql("CREATE TABLE shared.theirs USING parquet AS SELECT 1 AS one")
    warehouse = Warehouse(spark, str(tmp_path), "shared")
    warehouse.adopt({PARTITIONED_TABLE: frame((1, "run"))})
    warehouse.drop()
    assert [table.name for table in spark.catalog.listTables("shared")] == ["theirs"]
    assert (
        spark.table("shared.theirs").count()
        == warehouse.table(PARTITIONED_TABLE).read().count()
        == 1
    )


def test_create_rejects_table_registered_at_another_location(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "clash").create()
    with pytest.raises(ValueError, match="already"):
        Warehouse(spark, str(tmp_path / "other"), "clash").create()


def test_scratch_folder_is_under_checkpoint_dir(spark):
    path = scratch_folder(spark, "test").path
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "test")
