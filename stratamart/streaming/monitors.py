"""Streaming monitors for malformed messages and overdue orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from stratamart.functions.json_members import as_text, get_member, with_json_members
from stratamart.operators.frames import union_all
from stratamart.operators.sizes import repartition_for_parallelism
from stratamart.schemas import BOOLEAN, LONG, ORDER_MESSAGE, TEXT, TIME, schema
from stratamart.sources.extracts import read_input, read_inputs
from stratamart.storage.folders import Folder
from stratamart.storage.scratch import scratch_folder
from stratamart.storage.snapshots import SnapshotTable
from stratamart.streaming.job import StreamJob
from stratamart.streaming.sinks import KeyedTable, apply_batch_once

WINDOW_QUALITY = schema(
    window_start=TIME,
    message_count=LONG,
    malformed_count=LONG,
    missing_id_count=LONG,
    success=BOOLEAN,
)
OVERDUE_ORDER = schema(order_id=TEXT, placed_at=TIME, hours_waiting=LONG)

OVERDUE_THRESHOLD = timedelta(hours=72)

_ORDER_STATUS = schema(
    order_id=TEXT, placed_at=TIME, is_delivered=BOOLEAN, reported_at=TIME
)


class MessageQuality(StreamJob):
    """Computes data quality metrics for order messages over 24-hour windows that slide every six hours.

    A window passes if all its messages are JSON objects with a string `order_id`.
    """

    inputs = (ORDER_MESSAGE,)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.windows = KeyedTable(folder / "windows", WINDOW_QUALITY, ["window_start"])

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        quality_flags = with_json_members(messages, "payload", "members").select(
            "received_at",
            isnull("members").alias("is_malformed"),
            as_text(get_member("members", "order_id")).isNull().alias("lacks_id"),
        )
        window_metrics = (
            quality_flags.groupBy(window("received_at", "24 hours", "6 hours"))
            .agg(
                count("*").alias("message_count"),
                count_if("is_malformed").alias("malformed_count"),
                expr("count_if(lacks_id AND NOT is_malformed) AS missing_id_count"),
            )
            .selectExpr(
                "window.start AS window_start",
                "*",
                "malformed_count + missing_id_count = 0 AS success",
            )
        )
        return window_metrics.writeStream.outputMode("update").foreachBatch(
            self.windows.merge
        )

    def read(self) -> DataFrame:
        return self.windows.read()


class OverdueOrders(StreamJob):
    """Maintains a table of orders that have been undelivered for longer than `overdue_threshold`.

    The as-of time is the start of the latest run in `runs` that has sent rows. The state store tracks every order, so
    a stale record cannot reopen a delivered one. Each micro-batch rewrites only the orders that are still pending.
    """

    inputs = (
        schema(
            order_id=TEXT, delivered_on=TIME, datetime_order_placed=TIME, run_id=TEXT
        ),
    )

    def __init__(
        self,
        folder: Folder,
        runs: DataFrame,
        overdue_threshold: timedelta = OVERDUE_THRESHOLD,
    ):
        super().__init__(folder)
        self.runs = runs.select("run_id", "started_at")
        self.patience = overdue_threshold
        self.waiting = SnapshotTable(folder / "waiting", _ORDER_STATUS)
        self.overdue = SnapshotTable(folder / "overdue", OVERDUE_ORDER)

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        # Rows with a null order id are kept as their own group because they still advance the as-of time.
        statuses = (
            orders.join(self.runs, "run_id", "left")
            .groupBy("order_id")
            .agg(
                F.min("datetime_order_placed").alias("placed_at"),
                bool_or(isnotnull("delivered_on")).alias("is_delivered"),
                F.max("started_at").alias("reported_at"),
            )
        )
        return statuses.writeStream.outputMode("update").foreachBatch(self.update)

    def update(self, statuses: DataFrame, batch_id: int) -> None:
        # Spark only commits state when the batch is consumed, so force evaluation even for a retried batch.
        statuses.persist().count()
        try:
            pending = apply_batch_once(
                self.waiting, batch_id, lambda df: _update_pending_orders(df, statuses)
            )
        finally:
            statuses.unpersist()
        as_of_time = pending.filter("order_id IS NULL").select("reported_at").scalar()
        overdue = (
            pending.withColumn("waited", as_of_time - col("placed_at"))
            .filter(col("waited") > self.patience)
            .withColumn("hours_waiting", expr("waited div INTERVAL 1 HOUR"))
        )
        apply_batch_once(self.overdue, batch_id, lambda _: overdue)

    def read(self) -> DataFrame:
        return self.overdue.read()


def _update_pending_orders(pending: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` and return the undelivered orders, plus a null-id sentinel row that stores the as-of time."""
    orders = union_all([pending.join(updates, "order_id", "anti"), updates])
    as_of_df = union_all([pending, updates]).agg(
        F.max("reported_at").alias("reported_at")
    )
    return union_all(
        [orders.filter("order_id IS NOT NULL AND NOT is_delivered"), as_of_df]
    )


def stream_message_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order messages, and return per-window counts of malformed payloads and missing order ids."""
    messages = repartition_for_parallelism(
        read_input(spark, data_dir, "order_messages"), "message_id"
    )
    return MessageQuality(scratch_folder(spark, "windows")).replay(messages)


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order feed, and return the orders still undelivered more than three days after being placed."""
    orders, runs = read_inputs(spark, data_dir, "order_feed", "etl_runs")
    return OverdueOrders(scratch_folder(spark, "overdue"), runs).replay(orders)
