"""Streaming jobs that process customer changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from stratamart.dimension.history import HISTORY_COLUMNS, rebuild_history
from stratamart.dimension.versions import filter_versionable_customers
from stratamart.functions.times import date_of
from stratamart.operators.skew import merge_group
from stratamart.schemas import CUSTOMER_FEED, DIM_CUSTOMER, LONG, TEXT, TIME, schema
from stratamart.sources.extracts import read_input, read_inputs
from stratamart.storage.folders import Folder
from stratamart.storage.scratch import scratch_folder, staging
from stratamart.streaming.job import StreamJob
from stratamart.streaming.sinks import BatchLog, KeyedTable

PLACED_ORDER = schema(order_id=TEXT, customer_id=LONG, datetime_order_placed=TIME)
MATCH = schema(PLACED_ORDER, datetime_updated=TIME)

_LANES_FILE = "lanes"


class LiveDimension(StreamJob):
    """Maintains the SCD Type 2 dimension from a stream of customer records that may arrive out of order.

    Each micro-batch rebuilds the history of its customers. Rows with a null id or update time go to `quarantine`.
    """

    inputs = (CUSTOMER_FEED,)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.dimension = KeyedTable(folder / "dimension", DIM_CUSTOMER, ["id"])
        self.quarantine = BatchLog(folder / "quarantine", CUSTOMER_FEED)

    def writer(self, customers: DataFrame) -> DataStreamWriter:
        return customers.writeStream.foreachBatch(self.merge)

    def merge(self, customers: DataFrame, batch_id: int) -> None:
        self.quarantine.append(
            customers.filter("id IS NULL OR datetime_updated IS NULL"), batch_id
        )
        with staging(self.spark, "histories") as stage:
            existing_history = stage(
                self.dimension.read(only=filter_versionable_customers(customers))
            )
            self.dimension.merge(
                rebuild_history(existing_history, customers, ["run_id"]), batch_id
            )

    def read(self) -> DataFrame:
        return self.dimension.read().select(*HISTORY_COLUMNS)


class OrdersAfterChange(StreamJob):
    """Appends each order placed within 24 hours after an update to its customer, once per matching update.

    This is a stream-stream join of orders and customers; either side may arrive first. The join key includes the day,
    so an order is only compared with updates from the same or previous day. Any customer can become a hot key, so the
    join is salted: orders are hashed into `num_salt_buckets` buckets (`lanes`) and each update is replicated to all
    of them. The state store layout depends on the bucket count, so the initial value is saved and reused on restart.
    """

    inputs = (PLACED_ORDER, schema(id=LONG, datetime_updated=TIME))

    def __init__(self, folder: Folder, num_salt_buckets: int = 16):
        super().__init__(folder)
        self.matches = (folder / "matches").create()
        if not (folder / _LANES_FILE).exists():
            folder.write_lines(_LANES_FILE, [str(num_salt_buckets)])
        self.lanes = int(*folder.read_lines(_LANES_FILE))

    def writer(self, orders: DataFrame, customers: DataFrame) -> DataStreamWriter:
        salt = pmod(
            xxhash64("order_id", "datetime_order_placed"), lit(self.lanes)
        ).cast("int")
        placed_orders = _deduplicate(orders.select(*PLACED_ORDER.names).dropna())
        placed_orders = placed_orders.withColumns(
            {"day": date_of("datetime_order_placed"), "lane": salt}
        )
        customer_updates = (
            _deduplicate(
                customers.selectExpr("id AS customer_id", "datetime_updated").dropna()
            )
            .withColumn(
                "day",
                explode(
                    array(date_of("datetime_updated"), date_of("datetime_updated") + 1)
                ),
            )
            .withColumn("lane", explode(sequence(lit(0), lit(self.lanes - 1))))
        )
        matches = placed_orders.join(
            customer_updates, ["customer_id", "day", "lane"]
        ).filter(
            "datetime_order_placed >= datetime_updated AND datetime_order_placed < datetime_updated + INTERVAL 24 HOURS"
        )
        return (
            matches.select(*MATCH.names)
            .writeStream.format("parquet")
            .option("path", self.matches.path)
        )

    def read(self) -> DataFrame:
        return self.matches.read(MATCH)


def _deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate in salted groups, then globally, to limit skew: streams don't drop duplicates before the shuffle."""
    return (
        df.withColumn("merge_group", merge_group())
        .distinct()
        .drop("merge_group")
        .distinct()
    )


def stream_scd2_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension from a possibly out-of-order stream, and return its history."""
    return LiveDimension(scratch_folder(spark, "dimension")).replay(
        read_input(spark, data_dir, "customer_feed")
    )


def stream_orders_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order and customer feeds, and return the orders placed within 24 hours after a customer update."""
    feeds = read_inputs(spark, data_dir, "order_feed", "customer_feed")
    return OrdersAfterChange(scratch_folder(spark, "matches")).replay(*feeds)
