"""Erasure of customer names on request. Keys, states, timestamps and counts are preserved."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when, zeroifnull

from stratamart.dimension.extract_log import CUSTOMER_VERSIONS
from stratamart.functions.times import timestamp_literal, utc_now
from stratamart.operators.frames import union_all
from stratamart.operators.skew import lookup
from stratamart.plans.catch_up import CUSTOMER_BACKLOG, QUARANTINED_CUSTOMERS
from stratamart.sources.extracts import read_inputs, collect_run_ids
from stratamart.storage.folders import Folder
from stratamart.storage.partitioned import PartitionedTable
from stratamart.storage.warehouse import CUSTOMER, DIM_CUSTOMER, Warehouse

NAME_COLUMNS = ("first_name", "last_name")
TABLES_WITH_NAMES = (
    CUSTOMER,
    DIM_CUSTOMER,
    CUSTOMER_BACKLOG,
    QUARANTINED_CUSTOMERS,
    CUSTOMER_VERSIONS,
)


def erase_names(warehouse: Warehouse, requests: DataFrame) -> list[Folder]:
    """Null out the names of every `customer_id` in `requests` in all tables that store names. Run this between loads.

    Only partitions and parts that still contain those names are rewritten, and each table is updated atomically. The
    source system is unaware of the requests, so reapply all of them after later loads.

    Superseded copies also contain names. Those written through this `warehouse` instance are deleted. Those from
    earlier runs are returned instead: the erasure is not complete until the caller deletes them.
    """
    requested_ids = requests.selectExpr(
        "customer_id AS id", "true AS has_asked"
    ).distinct()

    def find_rows_to_erase(df: DataFrame) -> DataFrame:
        return lookup(
            df.dropna(how="all", subset=NAME_COLUMNS), requested_ids, ["id"], "semi"
        )

    def nullify_names(df: DataFrame) -> DataFrame:
        redacted_columns = {
            name: when(isnull("has_asked"), col(name)) for name in NAME_COLUMNS
        }
        return lookup(df, requested_ids, ["id"]).withColumns(redacted_columns)

    folders_to_delete = []
    for table in map(warehouse.table, filter(warehouse.has, TABLES_WITH_NAMES)):
        if isinstance(table, PartitionedTable):
            if run_ids := collect_run_ids(find_rows_to_erase(table.read())):
                table.write(nullify_names(table.read(run_ids)))
        elif not find_rows_to_erase(table.read()).isEmpty():
            table.update_parts(
                find_rows_to_erase, lambda df, _: nullify_names(df), "erasure"
            )
        folders_to_delete += table.free_superseded(timedelta(0))
    return folders_to_delete


def find_resent_names(
    requests: DataFrame, customers: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the runs and rows that resent each customer's name after their request, and report the last such run.

    Each of these runs partially reverts the erasure, so the affected customers should be reported to the source system.
    """
    first_requests = _get_earliest_requests(requests)
    name_counts = (
        customers.dropna(how="all", subset=NAME_COLUMNS).groupBy("id", "run_id").count()
    )
    per_run = lookup(
        name_counts, runs.select("run_id", "started_at"), ["run_id"], "inner"
    )
    resends = first_requests.join(
        per_run,
        [first_requests["id"] == per_run["id"], expr("started_at > requested_at")],
        "left",
    )
    return resends.groupBy(first_requests["id"], "requested_at").agg(
        count("run_id").alias("named_runs"),
        zeroifnull(F.sum("count")).alias("named_rows"),
        F.max("run_id").alias("last_run_id"),
    )


def _get_earliest_requests(requests: DataFrame) -> DataFrame:
    valid_requests = requests.filter("customer_id IS NOT NULL")
    return valid_requests.groupBy(col("customer_id").alias("id")).agg(
        F.min("requested_at").alias("requested_at")
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests to the bronze customer table and the dimension, and return the stored rows of both.

    `requested_at` is the time of the customer's earliest request.
    """
    input_names = ("erasure_requests", "customer_feed", "stored_dim_customer")
    requests, customers, dimension = read_inputs(spark, data_dir, *input_names)
    contents = {
        CUSTOMER: customers.withColumn("etl_inserted", timestamp_literal(utc_now())),
        DIM_CUSTOMER: dimension,
    }
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(contents)
    erase_names(warehouse, requests)

    combined = union_all(
        warehouse.table(table).read().withColumn("table_name", lit(table.name))
        for table in contents
    )
    return lookup(
        combined.select("table_name", *DIM_CUSTOMER.schema.names),
        _get_earliest_requests(requests),
        ["id"],
    )


def erasure_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each customer's name was resent by runs that started after their erasure request."""
    return find_resent_names(
        *read_inputs(spark, data_dir, "erasure_requests", "customer_feed", "etl_runs")
    )
