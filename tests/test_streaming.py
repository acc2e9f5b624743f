"""Tests that streaming results are independent of micro-batch boundaries and of batch replay after a restart."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from stratamart.operators.frames import create_local_df
from stratamart.plans.sales_mart import SalesMartJob
from stratamart.queries import get_sql_statement
from stratamart.schemas import CUSTOMER_FEED, LONG, ORDER_FEED, schema
from stratamart.sources.extracts import read_input
from stratamart.sources.landing import TableReplay, read_landing
from stratamart.storage import scratch
from stratamart.storage.warehouse import Warehouse
from stratamart.streaming.customers import (
    LiveDimension,
    OrdersAfterChange,
    stream_orders_after_change,
    stream_scd2_dimension,
)
from stratamart.streaming.job import STATE_SETTINGS
from stratamart.streaming.monitors import (
    MessageQuality,
    OverdueOrders,
    stream_message_quality,
    stream_overdue_orders,
)
from stratamart.streaming.orders import (
    DELIVERY,
    BronzeIngest,
    DeliveryDedup,
    LiveSalesMart,
    OrderUpsert,
    stream_bronze_ingest,
    stream_delivery_dedup,
    stream_order_upsert,
    stream_sales_mart,
)
from stratamart.streaming.sessions import (
    ORDER_EVENT,
    LiveSessions,
    sessionize,
    stream_order_sessions,
)
from stratamart.streaming.sinks import KeyedTable
from tests.brute_force import aggregate_message_windows
from tests.scenarios import customer
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    read_records,
    runs,
    count_shuffled_rows,
)

FEEDS = ["order_feed", "customer_feed"]


def replay_with_crashes(job, data_dir, *table_names):
    """Stream tables in two batches, simulating a crash between each batch's sink writes and its checkpoint commit."""
    replays = [
        TableReplay(
            read_input(job.spark, data_dir, name), job.folder / name, deliveries=2
        )
        for name in table_names
    ]
    streams = job.streams_from(*(replay.landing.path for replay in replays))
    for batch_id in range(2):
        for replay in replays:
            replay.deliver(batch_id)
        job.catch_up(*streams)
        commits_dir = Path(job.folder.path, "progress", "commits")
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)
        job.catch_up(*streams)
    return job.read().toArrow()


def assert_deliveries_exactly_once(deliveries, data_dir):
    source_rows = {
        tuple(row[name] for name in DELIVERY.names)
        for row in read_records(data_dir, "order_feed")
    }
    actual_rows = [tuple(row.values()) for row in deliveries.to_pylist()]
    assert sorted(row[:2] for row in actual_rows) == sorted(
        {row[:2] for row in source_rows if None not in row[:2]}
    )
    assert set(actual_rows) <= source_rows


def assert_rows_exactly_once(bronze, data_dir):
    assert bronze["etl_inserted"].null_count == 0
    assert_same_rows(
        bronze.drop_columns("etl_inserted").to_pylist(),
        read_records(data_dir, "order_feed"),
    )


@runs(stream_bronze_ingest)
def test_bronze_ingest_writes_each_row_exactly_once(result_table, data_dir):
    assert_rows_exactly_once(result_table, data_dir)


@runs(stream_delivery_dedup)
def test_delivery_dedup_emits_each_delivery_exactly_once(result_table, data_dir):
    assert_deliveries_exactly_once(result_table, data_dir)


@runs(stream_message_quality)
def test_message_windows_count_malformed_text_and_missing_ids(result, data_dir):
    assert_same_rows(
        result, aggregate_message_windows(read_records(data_dir, "order_messages"))
    )


def test_batch_replay_does_not_duplicate_bronze_rows(folder, messy_dir):
    assert_rows_exactly_once(
        replay_with_crashes(BronzeIngest(folder), messy_dir, "order_feed"), messy_dir
    )


def test_batch_replay_does_not_duplicate_deliveries(folder, messy_dir):
    assert_deliveries_exactly_once(
        replay_with_crashes(DeliveryDedup(folder), messy_dir, "order_feed"), messy_dir
    )


def test_batch_replay_does_not_double_count_messages(spark, folder, messy_dir):
    windows = replay_with_crashes(MessageQuality(folder), messy_dir, "order_messages")
    assert_same_rows(
        windows.to_pylist(),
        aggregate_message_windows(read_records(messy_dir, "order_messages")),
    )
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


@pytest.mark.parametrize(
    ("query", "kind", "fixed", "streamed"),
    [
        (stream_sales_mart, LiveSalesMart, ["stored_dim_customer"], ["order_feed"]),
        (stream_order_upsert, OrderUpsert, [], ["order_feed"]),
        (stream_order_sessions, LiveSessions, [], ["order_feed"]),
        (stream_overdue_orders, OverdueOrders, ["etl_runs"], ["order_feed"]),
        (stream_orders_after_change, OrdersAfterChange, [], FEEDS),
    ],
)
def test_batch_replay_is_idempotent(
    spark, folder, messy_dir, query, kind, fixed, streamed
):
    job = kind(folder, *(read_input(spark, messy_dir, name) for name in fixed))
    assert_matches_sql(
        replay_with_crashes(job, messy_dir, *streamed),
        messy_dir,
        get_sql_statement(query),
    )


def test_batch_replay_is_idempotent_for_dimension_and_quarantine(folder, messy_dir):
    job = LiveDimension(folder)
    dimension = replay_with_crashes(job, messy_dir, "customer_feed")
    assert_matches_sql(dimension, messy_dir, get_sql_statement(stream_scd2_dimension))
    invalid_rows = [
        row
        for row in read_records(messy_dir, "customer_feed")
        if None in (row["id"], row["datetime_updated"])
    ]
    assert_same_rows(job.quarantine.read().drop("batch_id"), invalid_rows)


def test_restart_reuses_salt_buckets_for_newly_skewed_customer(spark, folder):
    order_landing = (folder / "orders").create()
    customer_landing = (folder / "customers").create()
    noon = "TIMESTAMP_NTZ '2024-05-01 12:00:00'"
    update_df = spark.sql(f"SELECT 7L AS id, {noon} AS datetime_updated")
    skewed_df = spark.range(2000).selectExpr(
        "string(id) AS order_id", "7L customer_id", f"{noon} datetime_order_placed"
    )
    for df, landing, num_salt_buckets in [
        (update_df, customer_landing, 32),
        (skewed_df, order_landing, 1),
    ]:
        (landing / "all").write(df)
        job = OrdersAfterChange(folder / "job", num_salt_buckets)
        job.catch_up(
            *job.streams_from(order_landing.path, customer_landing.path),
            state_partitions=4,
        )
    matches_per_task = [
        row["count"] for row in job.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(matches_per_task) == 2000 and max(matches_per_task) < 1000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_order_recomputes_only_affected_sessions(spark, folder, monkeypatch):
    def create_order_events(*times):
        rows = [
            {"customer_id": 1, "order_id": time[-5:], "datetime_order_placed": at(time)}
            for time in times
        ]
        return create_local_df(spark, rows, ORDER_EVENT)

    history_df = create_order_events(
        *(
            f"2024-05-{day:02} {time}"
            for day in range(1, 9)
            for time in ("00:20", "12:00", "23:40")
        )
    )
    late_df = create_order_events("2024-05-04 00:00")
    job = LiveSessions(folder)
    scanned_files = []
    job.add(history_df, 0)
    fetch = job.placings_of
    monkeypatch.setattr(
        job,
        "placings_of",
        lambda df: scanned_files.extend(fetch(df).inputFiles()) or fetch(df),
    )
    job.add(late_df, 1)
    assert {Path(file).parent.name for file in scanned_files if "day=" in file} == {
        "day=2024-05-03",
        "day=2024-05-04",
    }
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        (folder / "sessions/batches/data").path
    )
    assert sorted(row.num_orders for row in written_df.collect()) == [0, 3]
    assert_same_rows(job.read(), sessionize(history_df.union(late_df)))


def test_key_lookup_without_broadcast_shuffles_only_matching_rows(
    spark, folder, as_if_large
):
    table = KeyedTable(folder, schema(key=LONG, value=LONG), ["key"])
    table.merge(spark.range(100_000).selectExpr("id AS key", "id AS value"), 0)
    assert (
        count_shuffled_rows(table.read(only=spark.range(0, 100_000, 1000).toDF("key")))
        < 1000
    )


def test_batches_and_merges_do_not_leak_scratch_files(spark, folder, monkeypatch):
    shared_dir = (folder / "shared").create()
    session = spark.newSession()
    original = scratch.shared_folder
    monkeypatch.setattr(
        scratch, "shared_folder", lambda s: shared_dir if s is session else original(s)
    )
    warehouse = Warehouse(session, (folder / "warehouse").path)
    job = LiveDimension(warehouse.root / "live")
    for batch_id in range(20):
        job.merge(
            create_local_df(
                session, [customer("r1", batch_id % 3, batch_id + 1)], CUSTOMER_FEED
            ),
            batch_id,
        )
    customers_df = create_local_df(
        session, [customer("r1", 1, 1), customer("r2", 1, 2)], CUSTOMER_FEED
    )
    SalesMartJob(warehouse, customers_df, create_local_df(session, [], ORDER_FEED)).run(
        "r1", "r2"
    )
    assert job.read().count() == 20 and shared_dir.names() == []


def test_running_job_ingests_files_of_any_age_in_size_limited_batches(
    spark, folder, messy_dir
):
    landing = (folder / "landing").create()
    job = OrderUpsert(folder / "job")
    read_input(spark, messy_dir, "order_feed").repartition(3).write.parquet(
        (folder / "extracts").path
    )
    first_file, *late_files = Path(folder.path, "extracts").glob("*.parquet")
    query = job.start(read_landing(spark, landing.path, ORDER_FEED, max_batch_bytes=1))
    try:
        first_file.rename(Path(landing.path, first_file.name))
        query.processAllAvailable()
        for file in late_files:
            os.utime(file, (1e9, 1e9))
            file.rename(Path(landing.path, file.name))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert_matches_sql(
        job.read().toArrow(), messy_dir, get_sql_statement(stream_order_upsert)
    )


def test_keyed_table_replaces_all_rows_per_key_across_snapshots(spark, folder):
    table_schema = schema(key=LONG, value=LONG)
    table, expected = (
        KeyedTable(folder, table_schema, ["key"], batches_per_snapshot=2),
        {},
    )
    for batch_id, batch in enumerate(
        [{1: [1, 2], 2: [1]}, {1: [3]}, {}, {3: [4, 4], 2: [5]}, {3: [8]}, {1: [6, 7]}]
    ):
        df = create_local_df(
            spark,
            [{"key": key, "value": value} for key in batch for value in batch[key]],
            table_schema,
        )
        table.merge(df, batch_id)
        table.merge(df, batch_id)
        expected |= batch
        assert sorted(table.read().collect()) == [
            (key, value) for key in sorted(expected) for value in expected[key]
        ]
    assert sorted(table.read(only=spark.range(1, 3).toDF("key")).collect()) == [
        (1, 6),
        (1, 7),
        (2, 5),
    ]
    assert (
        sum(
            "batch_id=" in file
            for file in {str(Path(file).parent) for file in table.read().inputFiles()}
        )
        == 1
    )
