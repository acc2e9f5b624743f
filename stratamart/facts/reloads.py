"""Strategies for reloading orders: partition overwrite, upsert by key, or an accumulating snapshot per order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from stratamart.dimension.versions import open_versions
from stratamart.facts.orders import get_latest_orders
from stratamart.functions.times import date_of, timestamp_literal, utc_now
from stratamart.operators.frames import union_all
from stratamart.operators.skew import lookup
from stratamart.schemas import ORDER, ORDER_FEED, TEXT, TIME, schema
from stratamart.sources.extracts import read_inputs, collect_run_ids
from stratamart.storage.folders import Folder
from stratamart.storage.partitioned import PartitionedTable
from stratamart.storage.scratch import scratch_folder
from stratamart.storage.snapshots import SnapshotTable
from stratamart.storage.warehouse import FCT_ORDERS, Snapshotted, Warehouse

# Resends usually affect recent orders, so a merge does not need to rewrite the files of most runs.
ORDERS_BY_KEY = Snapshotted(
    "orders_by_key",
    schema(ORDER_FEED, merged_at=TIME, merge_action=TEXT),
    parted_by="run_id",
)


def reload_runs(
    facts: PartitionedTable,
    orders: DataFrame,
    dimension: DataFrame,
    run_ids: Sequence[str],
) -> None:
    """Overwrite the given runs' partitions with one fact per extracted order. A run with no orders ends up empty."""
    current_keys = (
        open_versions(dimension)
        .groupBy(col("id").alias("customer_id"))
        .agg(F.max("customer_sur_id"))
    )
    extracted = orders.filter(col("run_id").isin(list(run_ids)))
    keyed_orders = lookup(
        extracted, current_keys.toDF("customer_id", "customer_sur_id"), ["customer_id"]
    )
    facts.replace(
        keyed_orders.withColumn("etl_inserted", timestamp_literal(utc_now())), run_ids
    )


def upsert_orders(table: SnapshotTable, orders: DataFrame) -> DataFrame:
    """Upsert each order's latest record into an `ORDERS_BY_KEY` table. Rows with a null order id are always inserted.

    Returns the table, with `merge_action` indicating what this merge did to each row.
    """
    now = timestamp_literal(utc_now())
    source = union_all(
        [get_latest_orders(orders), orders.filter("order_id IS NULL")]
    ).withColumn("merged_at", now)
    merged = table.merge(source, ["order_id"], action_column="merge_action")
    action = when(col("merged_at") == now, col("merge_action")).otherwise("kept")
    return merged.withColumn("merge_action", action).drop("merged_at")


def build_order_lifecycles(orders: DataFrame) -> DataFrame:
    """Return one row per order with its record count, first and last run, and each column's last non-null value."""

    def last_non_null(name: str) -> Column:
        return expr(
            f"max(if({name} IS NULL, NULL, struct(run_id, {name}))).{name} AS {name}"
        )

    value_columns = [name for name in ORDER.names if name != "order_id"]
    return (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *map(last_non_null, value_columns),
            count("*").alias("times_sent"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
        .withColumn("deliver_date", date_of("delivered_on"))
        .select(
            *ORDER.names, "deliver_date", "times_sent", "first_run_id", "last_run_id"
        )
    )


def write_by_delivery_date(orders: DataFrame, folder: Folder) -> DataFrame:
    """Write a new table partitioned by `deliver_date`, including undelivered orders, and read it back."""
    # Rebalancing keeps the file count per day low while still splitting large partitions across several tasks.
    folder.write(
        orders.hint("rebalance", "deliver_date"), partition_by=["deliver_date"]
    )
    return folder.read(orders.schema.toNullable())


def fact_partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload pending runs into the stored fact table, overwriting any output of failed loads, and return the table."""
    input_names = ("stored_fct_orders", "order_feed", "stored_dim_customer", "etl_runs")
    facts, orders, dimension, runs = read_inputs(spark, data_dir, *input_names)
    table = Warehouse.scratch(spark).table(FCT_ORDERS)
    table.write(facts)
    reload_runs(table, orders, dimension, collect_run_ids(runs.filter("is_pending")))
    return table.read()


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into the stored orders by key, so that a resend updates the existing order.

    Returns the table, with `merge_action` indicating what happened to each row.
    """
    facts, orders = read_inputs(spark, data_dir, "stored_fct_orders", "order_feed")
    table = Warehouse.scratch(spark).table(ORDERS_BY_KEY)
    table.write(
        facts.withColumns(
            {"merged_at": col("etl_inserted"), "merge_action": lit("inserted")}
        )
    )
    return upsert_orders(table, orders)


def order_lifecycle_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed and the facts of completed runs to one row per order, partitioned by delivery date."""
    facts, orders, runs = read_inputs(
        spark, data_dir, "stored_fct_orders", "order_feed", "etl_runs"
    )
    completed_run_facts = lookup(
        facts.to(ORDER_FEED), runs.filter("NOT is_pending"), ["run_id"], "semi"
    )
    lifecycles = build_order_lifecycles(union_all([completed_run_facts, orders]))
    return write_by_delivery_date(
        lifecycles, scratch_folder(spark, "lifecycle") / "orders"
    )
