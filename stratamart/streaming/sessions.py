"""Sessionization of customer orders, based on an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sequence,
    transform,
)
from pyspark.sql.streaming import DataStreamWriter

from stratamart.functions.times import date_of, epoch_micros
from stratamart.operators.bloom import bloom_semi_join
from stratamart.operators.frames import collect_control_rows, create_local_df, union_all
from stratamart.operators.latest import get_max_row_per_key
from stratamart.operators.skew import lookup
from stratamart.schemas import LONG, TEXT, TIME, schema
from stratamart.sources.extracts import read_input
from stratamart.storage.folders import Folder
from stratamart.storage.scratch import scratch_folder, staging
from stratamart.streaming.job import StreamJob
from stratamart.streaming.sinks import KeyedTable

SESSION_GAP = timedelta(minutes=30)

ORDER_EVENT = schema(customer_id=LONG, order_id=TEXT, datetime_order_placed=TIME)
SESSION = schema(
    customer_id=LONG, session_start=TIME, session_end=TIME, num_orders=LONG
)

_SESSION_KEY = ["customer_id", "session_start"]


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each customer's sessions with distinct order counts. Inactivity longer than `gap` starts a new session.

    Events are bucketed into time slots of length `gap`. A customer's events in one slot always share a session, so the
    window that detects session boundaries runs over slots, whose number is bounded by the time range, instead of
    orders. An order with multiple timestamps is counted in a slot only if its previous slot is not in the same session.
    """
    micros = epoch_micros("datetime_order_placed")
    slot = micros - pmod(micros, lit(gap // timedelta(microseconds=1)))
    time_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    slots = (
        events.withColumns(
            {
                "first": col("datetime_order_placed"),
                "last": col("datetime_order_placed"),
            }
        )
        .groupBy("customer_id", "order_id", slot.alias("slot"))
        .agg(*time_bounds)
        .withColumn(
            "slot_before",
            lag("slot").over(
                Window.partitionBy("customer_id", "order_id").orderBy("slot")
            ),
        )
        .groupBy("customer_id", "slot", "slot_before")
        .agg(*time_bounds, count("*").alias("orders"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first")
    idle_time = col("first") - F.max("last").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slots.withColumn("continues", idle_time <= gap)
        .withColumn(
            "first_slot", F.max(expr("if(continues, NULL, slot)")).over(customer_window)
        )
        .groupBy("customer_id", "first_slot")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            expr("sum(if(slot_before >= first_slot, 0, orders)) AS num_orders"),
        )
        .drop("first_slot")
    )


class LiveSessions(StreamJob):
    """Incrementally maintains a sessions table from a stream of orders.

    A late order can merge two sessions of any age, and a redelivered order must not be counted twice. Spark's session
    windows support neither, so order events are stored, partitioned by day. Each micro-batch recomputes only the
    sessions within the session gap of its events, and reads only the partitions that those sessions cover.
    """

    inputs = (ORDER_EVENT,)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.placings = folder / "placings"
        self.sessions = KeyedTable(folder / "sessions", SESSION, _SESSION_KEY)

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        return (
            orders.select(*ORDER_EVENT.names)
            .dropna()
            .writeStream.foreachBatch(self.add)
        )

    def add(self, events: DataFrame, batch_id: int) -> None:
        if self.sessions.has_merged(batch_id):
            return
        # Sessionization deduplicates events, so it is safe to append rows that a failed attempt already wrote.
        events_by_day = events.withColumn("day", date_of("datetime_order_placed"))
        events_by_day.hint("rebalance", "day").write.mode("append").partitionBy(
            "day"
        ).parquet(self.placings.path)
        with staging(self.spark, "sessions") as stage:
            affected_sessions = stage(
                _find_affected_sessions(self.sessions.read(only=events), events)
            )
            recomputed = sessionize(
                union_all([self.placings_of(affected_sessions), events])
            )
            # If a session now starts earlier, its old key remains as a tombstone with zero orders.
            tombstones = affected_sessions.withColumn("num_orders", lit(0))
            self.sessions.merge(
                get_max_row_per_key(
                    union_all([recomputed, tombstones]), _SESSION_KEY, ["num_orders"]
                ),
                batch_id,
            )

    def placings_of(self, sessions: DataFrame) -> DataFrame:
        """Read the stored order events that belong to the given sessions."""
        sessions_by_day = sessions.withColumn(
            "day", _explode_date_range("session_start", "session_end")
        )
        days = collect_control_rows(
            sessions_by_day.select(col("day").cast("string")).distinct()
        )
        if not days:
            return create_local_df(self.spark, [], ORDER_EVENT)
        events = self.spark.read.schema(ORDER_EVENT).parquet(
            *((self.placings / f"day={row.day}").path for row in days)
        )
        candidates = bloom_semi_join(events, sessions, "customer_id").withColumn(
            "day", date_of("datetime_order_placed")
        )
        in_session = expr("datetime_order_placed BETWEEN session_start AND session_end")
        return lookup(
            candidates,
            sessions_by_day,
            ["customer_id", "day"],
            "semi",
            condition=in_session,
        ).drop("day")

    def read(self) -> DataFrame:
        return self.sessions.read().filter("num_orders > 0")


def _find_affected_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the sessions within `SESSION_GAP` of the time range covered by the customer's events on any one day."""
    event_time = col("datetime_order_placed")
    padded_ranges = events.groupBy(
        "customer_id", date_of("datetime_order_placed").alias("day")
    ).agg(
        (F.min(event_time) - SESSION_GAP).alias("reach_start"),
        (F.max(event_time) + SESSION_GAP).alias("reach_end"),
    )
    ranges_by_day = padded_ranges.withColumn(
        "day", _explode_date_range("reach_start", "reach_end")
    )
    sessions_by_day = sessions.withColumn(
        "day", _explode_date_range("session_start", "session_end")
    )
    overlap = "session_start <= reach_end AND session_end >= reach_start"
    return (
        sessions_by_day.join(ranges_by_day, ["customer_id", "day"])
        .filter(overlap)
        .select(*SESSION.names)
        .distinct()
    )


def _explode_date_range(start_col: str, end_col: str) -> Column:
    start_date = date_of(start_col)
    return explode(
        transform(
            sequence(lit(0), datediff(date_of(end_col), start_date)),
            lambda days: start_date + days,
        )
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's streamed orders into shopping sessions that end after 30 minutes of inactivity."""
    return LiveSessions(scratch_folder(spark, "sessions")).replay(
        read_input(spark, data_dir, "order_feed")
    )
