"""Inferred dimension members for orders that arrive before their customer record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stratamart.operators.frames import union_all
from stratamart.schemas import LONG, TEXT, TIME, schema
from stratamart.sources.extracts import read_inputs
from stratamart.storage.warehouse import Snapshotted, Warehouse

INFERRED_MEMBERS = Snapshotted(
    "inferred_customers",
    schema(
        id=LONG,
        early_rows=LONG,
        first_seen_run_id=TEXT,
        valid_from=TIME,
        resolved_run_id=TEXT,
    ),
)


def find_early_arriving_orders(
    orders: DataFrame, customers: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return the row count and earliest order time of early-arriving orders per `customer_id` and `run_id`.

    An order is early if its customer is neither in the dimension nor extracted in the same or an earlier run.
    `customer_run_id` is the first run that extracts the customer, if any.
    """
    customer_records = union_all(
        [
            customers.select("id", "run_id"),
            dimension.selectExpr("id", "true AS is_stored"),
        ]
    )
    first_seen = customer_records.groupBy(col("id").alias("customer_id")).agg(
        F.min("run_id").alias("customer_run_id"), F.max("is_stored").alias("is_stored")
    )
    # Aggregate before the join so that even a hot customer key has only one row per run.
    return (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "run_id")
        .agg(
            count("*").alias("early_rows"),
            F.min("datetime_order_placed").alias("first_placed"),
        )
        .join(first_seen, "customer_id", "left")
        .filter("(is_stored OR customer_run_id <= run_id) IS NOT TRUE")
        .drop("is_stored")
    )


def build_inferred_members(
    orders: DataFrame, customers: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Build one inferred member per customer with early-arriving orders, with the run that resolves it, if any."""
    return (
        find_early_arriving_orders(orders, customers, dimension)
        .groupBy(col("customer_id").alias("id"))
        .agg(
            F.sum("early_rows").alias("early_rows"),
            F.min("run_id").alias("first_seen_run_id"),
            F.min("first_placed").alias("valid_from"),
            F.min("customer_run_id").alias("resolved_run_id"),
        )
    )


def dim_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish inferred members for late-arriving customers so that their orders aren't orphaned."""
    members = build_inferred_members(
        *read_inputs(
            spark, data_dir, "order_feed", "customer_feed", "stored_dim_customer"
        )
    )
    return Warehouse.scratch(spark).table(INFERRED_MEMBERS).write(members)
