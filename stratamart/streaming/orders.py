"""Streaming jobs that ingest, deduplicate, upsert and aggregate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter

from stratamart.dimension.versions import get_current_states
from stratamart.facts.orders import get_latest_orders
from stratamart.functions.times import as_utc
from stratamart.marts.sales import MART_GRAIN, count_by_customer_state
from stratamart.operators.frames import union_all
from stratamart.schemas import LONG, ORDER_FEED, SALES, TEXT, TIME, schema
from stratamart.sources.extracts import read_input, read_inputs
from stratamart.storage.folders import Folder
from stratamart.storage.scratch import materialize_if_large, scratch_folder
from stratamart.storage.snapshots import SnapshotTable
from stratamart.storage.warehouse import ORDERS
from stratamart.streaming.job import StreamJob
from stratamart.streaming.sinks import BatchLog, KeyedTable, apply_batch_once

DELIVERY = schema(order_id=TEXT, delivered_on=TIME, customer_id=LONG, item_id=TEXT)


class BronzeIngest(StreamJob):
    """Appends unvalidated rows to a bronze table partitioned by run. The file sink log ensures exactly-once writes."""

    inputs = (ORDER_FEED,)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = (folder / ORDERS.name).create()

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        bronze_df = orders.withColumn("etl_inserted", as_utc(current_timestamp()))
        return (
            bronze_df.writeStream.format("parquet")
            .partitionBy("run_id")
            .option("path", self.table.path)
        )

    def read(self) -> DataFrame:
        return self.table.read(ORDERS.schema)


class LiveSalesMart(StreamJob):
    """Incrementally counts orders by delivery date and customer state, using the current rows of a static dimension.

    The mart is the job's only streaming state. It has one row per date and customer state, so it is cheap to rewrite.
    """

    inputs = (schema(customer_id=LONG, delivered_on=TIME),)

    def __init__(self, folder: Folder, dimension: DataFrame):
        super().__init__(folder)
        self.states = materialize_if_large(get_current_states(dimension), "states")
        self.mart = SnapshotTable(folder / "mart", SALES)

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        return orders.writeStream.foreachBatch(self.add)

    def add(self, orders: DataFrame, batch_id: int) -> None:
        def add_batch_counts(mart_df: DataFrame) -> DataFrame:
            combined_df = union_all(
                [mart_df, count_by_customer_state(orders, self.states)]
            )
            return combined_df.groupBy(*MART_GRAIN).agg(
                F.sum("num_orders").alias("num_orders")
            )

        apply_batch_once(self.mart, batch_id, add_batch_counts)

    def read(self) -> DataFrame:
        return self.mart.read()


class DeliveryDedup(StreamJob):
    """Deduplicates on order id and delivery time, appending each delivery in the micro-batch where it first appears.

    Uses an aggregation instead of `dropDuplicates` so that duplicates are combined map-side. Otherwise a heavily
    repeated placeholder row would be shuffled to a single task and cause skew.
    """

    inputs = (DELIVERY,)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.deliveries = BatchLog(folder / "deliveries", DELIVERY)

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        # `current_timestamp` returns the micro-batch timestamp, which stays the same if the batch is retried.
        deduped_df = (
            orders.filter("order_id IS NOT NULL AND delivered_on IS NOT NULL")
            .withColumn("batch_time", current_timestamp())
            .groupBy("order_id", "delivered_on")
            .agg(
                F.min(struct("batch_time", "customer_id", "item_id")).alias("first"),
                F.max("batch_time").alias("last_time"),
            )
        )
        new_deliveries = deduped_df.filter("first.batch_time = last_time").select(
            "order_id", "delivered_on", "first.*"
        )
        return new_deliveries.writeStream.outputMode("update").foreachBatch(
            self.deliveries.append
        )

    def read(self) -> DataFrame:
        return self.deliveries.read().to(DELIVERY)


class OrderUpsert(StreamJob):
    """Maintains a table of each order's record from its latest run. Late-arriving rows from older runs are ignored.

    The state store holds the latest record per order, so a micro-batch upserts its orders without looking them up.
    """

    inputs = (ORDER_FEED,)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.orders = KeyedTable(folder / "orders", ORDER_FEED, ["order_id"])

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        return (
            get_latest_orders(orders)
            .writeStream.outputMode("update")
            .foreachBatch(self.orders.merge)
        )

    def read(self) -> DataFrame:
        return self.orders.read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files into the bronze table as they arrive, exactly once across restarts, and return the table."""
    return BronzeIngest(scratch_folder(spark, "bronze")).replay(
        read_input(spark, data_dir, "order_feed"), deliveries=3
    )


def stream_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts by delivery date and customer state between batch runs, using the stored dimension."""
    orders, dimension = read_inputs(
        spark, data_dir, "order_feed", "stored_dim_customer"
    )
    return LiveSalesMart(scratch_folder(spark, "sales"), dimension).replay(orders)


def stream_delivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed deliveries, regardless of how often or how late duplicates arrive."""
    return DeliveryDedup(scratch_folder(spark, "deliveries")).replay(
        read_input(spark, data_dir, "order_feed")
    )


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each order from the stream, ignoring stale records, and return the table."""
    return OrderUpsert(scratch_folder(spark, "orders")).replay(
        read_input(spark, data_dir, "order_feed")
    )
