"""Tests that erasure, compaction and keyed upserts rewrite only affected data and delete only files they own."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet
from pyspark.sql import functions as F

from stratamart.facts.reloads import ORDERS_BY_KEY, upsert_orders
from stratamart.operators.frames import create_local_df
from stratamart.plans.catch_up import QUARANTINED_CUSTOMERS
from stratamart.plans.compaction import (
    bronze_compaction,
    compact,
    count_files_per_partition,
)
from stratamart.plans.erasure import erase_names
from stratamart.schemas import LONG, ORDER_FEED, TEXT, schema
from stratamart.storage.partitioned import PartitionedTable
from stratamart.storage.warehouse import CUSTOMER, DIM_CUSTOMER, Warehouse
from tests.scenarios import customer, order, stored
from tests.support import assert_same_rows, data_files, read_records, runs

TABLE_SCHEMA = schema(key=LONG, run_id=TEXT)
ZERO_RETENTION = timedelta(0)


def set_up_same_name_customers(warehouse):
    """Load customers 1 and 2 with the same synthetic name and return an erasure request for customer 1."""
    feed_rows = [
        customer("r1", 1, 1),
        customer("r1", 2, 1),
        customer("r2", 2, 2),
        customer("r3", 1, 3),
    ]
    versions = [stored(1, 1, is_current=False), stored(1, 3), stored(2, 1)]
    for table, rows in {
        CUSTOMER: feed_rows,
        QUARANTINED_CUSTOMERS: feed_rows,
        DIM_CUSTOMER: versions,
    }.items():
        named_rows = [row | {"first_name": "Ann", "last_name": "Lee"} for row in rows]
        warehouse.adopt(
            {table: create_local_df(warehouse.spark, named_rows, table.schema)}
        )
    return warehouse.spark.sql(
        "SELECT * FROM VALUES 1L, 1L, NULL, 99L AS requests(customer_id)"
    )


def scan_files_for_ids_with_names(warehouse):
    rows = (
        row
        for file, _ in data_files(warehouse.root)
        for row in pyarrow.parquet.read_table(file).to_pylist()
    )
    return {row["id"] for row in rows if row["first_name"] or row["last_name"]}


def test_erasure_removes_names_from_all_files_and_skips_unaffected_partitions(
    spark, warehouse
):
    requests_df = set_up_same_name_customers(warehouse)
    untouched_files = data_files(warehouse.table(CUSTOMER).folders()["r2"])
    assert erase_names(warehouse, requests_df) == []
    assert scan_files_for_ids_with_names(warehouse) == {2}
    assert spark.table(warehouse.table(DIM_CUSTOMER).name).count() == 3
    files = data_files(warehouse.root)
    assert untouched_files < files
    assert (
        erase_names(warehouse, requests_df) == []
        and data_files(warehouse.root) == files
    )


def test_erasure_reports_stale_copies_from_earlier_runs_without_deleting_them(
    spark, warehouse
):
    requests_df = set_up_same_name_customers(warehouse)
    files_before = data_files(warehouse.root)
    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    stale_folders = erase_names(reopened_warehouse, requests_df)
    assert files_before < data_files(warehouse.root)
    stale_files = set().union(*map(data_files, stale_folders))
    for file, _ in data_files(warehouse.root) - stale_files:
        assert not any(
            row["first_name"]
            for row in pyarrow.parquet.read_table(file).to_pylist()
            if row["id"] == 1
        )


def test_partitions_are_invisible_until_publish_commits(spark, folder, monkeypatch):
    table = PartitionedTable(folder, TABLE_SCHEMA)
    original_create = type(folder).create
    visible_partitions = []
    staged_write = table.stage(
        spark.range(3).selectExpr("id AS key", "string(id) AS run_id")
    )

    def spy_on_create(marker):
        if marker.path.startswith(folder.path):
            visible_partitions.append(table.partitions())
        return original_create(marker)

    monkeypatch.setattr(type(folder), "create", spy_on_create)
    table.publish(staged_write)
    assert visible_partitions == [[]] * 4 and table.partitions() == ["0", "1", "2"]


@runs(bronze_compaction)
def test_compaction_preserves_rows_and_writes_one_file_per_run(result, data_dir):
    file_counts = {
        (row["run_id"], row.pop("files_before"), row.pop("files_after"))
        for row in result
    }
    assert_same_rows(result, read_records(data_dir, "order_feed"))
    assert len(file_counts) == len({row["run_id"] for row in result})
    assert all(before > 1 and after == 1 for _, before, after in file_counts)


def test_compaction_respects_target_size_and_retention_and_skips_compact_partitions(
    spark, folder
):
    def make_df(run_id, num_rows, num_files):
        return spark.range(num_rows, numPartitions=num_files).selectExpr(
            "xxhash64(id) AS key", f"'{run_id}' AS run_id"
        )

    table = PartitionedTable(folder, TABLE_SCHEMA)
    for df in (
        make_df("compact", 10, 1),
        make_df("small", 10, 2),
        make_df("small", 10, 2),
        make_df("large", 30_000, 12),
    ):
        table.append(df)
    previous_df = table.read()
    untouched_files = data_files(table.folders()["compact"])
    assert compact(table, timedelta(hours=1), target_bytes=100_000) == []
    assert count_files_per_partition(table) == {"compact": 1, "small": 1, "large": 3}
    assert_same_rows(table.read(), previous_df)

    active_files = set().union(*map(data_files, table.folders().values()))
    assert (
        set(compact(PartitionedTable(folder, TABLE_SCHEMA), ZERO_RETENTION, 100_000))
        == set(table.superseded())
        != set()
    )
    assert compact(table, ZERO_RETENTION, 100_000) == []
    assert untouched_files < active_files == data_files(folder)


def test_upsert_does_not_rewrite_partitions_without_matching_orders(spark, warehouse):
    table = warehouse.table(ORDERS_BY_KEY)
    initial_orders = [order("r1", "a", 1), order("r2", "b", 1), order("r2", "c", 1)]
    upsert_orders(table, create_local_df(spark, initial_orders, ORDER_FEED))
    previous_df = spark.table(table.name)
    untouched_files = {file for file in table.read().inputFiles() if "r1/" in file}
    merged_df = upsert_orders(
        table,
        create_local_df(spark, [order("r3", "b", 2), order("r3", "d", 2)], ORDER_FEED),
    )
    expected_actions = {"a": "kept", "b": "updated", "c": "kept", "d": "inserted"}
    assert (
        dict(merged_df.select("order_id", "merge_action").collect()) == expected_actions
    )
    assert untouched_files and untouched_files == set(previous_df.inputFiles()) & set(
        spark.table(table.name).inputFiles()
    )
    assert [
        df.agg(F.sum("customer_id")).first()[0]
        for df in (previous_df, spark.table(table.name))
    ] == [3, 6]
