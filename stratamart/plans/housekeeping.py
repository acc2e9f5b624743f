"""Housekeeping tasks: warehouse setup and teardown, input readiness checks and row counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    grouping,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from stratamart.functions.text import concat_matching_labels
from stratamart.functions.times import timestamp_literal, utc_now
from stratamart.operators.frames import union_all
from stratamart.quality.rules import WHOLE_TABLE
from stratamart.sources.extracts import read_inputs
from stratamart.storage.scratch import scratch_database, scratch_folder
from stratamart.storage.warehouse import (
    CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    LAYER_TABLES,
    ORDERS,
    Warehouse,
)

_RUN_TABLES = (
    "customer_feed",
    "order_feed",
    "stored_dim_customer",
    "stored_fct_orders",
)


def set_up(
    spark: SparkSession,
    storage_path: str,
    database: str,
    business_database: str | None = None,
) -> Warehouse:
    """Create both databases and the five layer tables if they don't exist, then the view. This is idempotent."""
    warehouse = Warehouse(spark, storage_path, database, business_database)
    warehouse.create()
    return warehouse


def tear_down(
    spark: SparkSession,
    storage_path: str,
    database: str,
    business_database: str | None = None,
) -> None:
    """Drop the view, the tables and both databases if they exist. Data files are kept for `set_up` to reuse."""
    Warehouse(spark, storage_path, database, business_database).drop()


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the column count, partitioning flag and row count of each layer table and the view in the catalog."""
    spark = warehouse.spark
    objects = {table.name: warehouse.table(table).name for table in LAYER_TABLES}
    objects["sales_mart_view"] = warehouse.view_name

    def describe_object(label: str, name: str) -> DataFrame:
        df = spark.table(name)
        description = spark.sql(f"DESCRIBE {name}").collect()
        return df.agg(
            lit(label).alias("object_name"),
            lit(len(df.columns)).alias("column_count"),
            lit(
                any(row.col_name == "# Partition Information" for row in description)
            ).alias("is_partitioned"),
            count("*").alias("row_count"),
        )

    return union_all(describe_object(label, name) for label, name in objects.items())


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table and run, with each table's total row and run counts under the run ID 'all'."""
    combined = union_all(
        df.select(lit(name).alias("table_name"), "run_id")
        for name, df in tables.items()
    )
    per_run = combined.groupBy("table_name", "run_id").agg(count("*").alias("rows"))
    # An empty table has no runs but still needs a total row.
    table_names = combined.sparkSession.range(1).select(
        explode(lit(list(tables))).alias("table_name")
    )
    return (
        union_all([per_run, table_names])
        .groupingSets(
            [["table_name", "run_id"], ["table_name"]], "table_name", "run_id"
        )
        .agg(
            grouping("run_id").cast("boolean").alias("is_total"),
            zeroifnull(F.sum("rows")).alias("row_count"),
            count("rows").alias("run_count"),
        )
        .filter("is_total OR run_count > 0")
        .withColumn(
            "run_id", when(col("is_total"), WHOLE_TABLE).otherwise(col("run_id"))
        )
        .drop("is_total")
    )


def check_run_readiness(
    runs: DataFrame, customers: DataFrame, orders: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report each pending run's extract row counts, missing inputs and number of stored facts it would overwrite."""
    counted_tables = {
        "customer_rows": customers,
        "order_rows": orders,
        "stored_fact_rows": facts,
    }
    sources = {"pending": runs.filter("is_pending"), **counted_tables}
    combined = union_all(
        df.select("run_id", lit(1).alias(name)) for name, df in sources.items()
    )
    missing_inputs = concat_matching_labels(
        {"customer": expr("customer_rows = 0"), "orders": expr("order_rows = 0")}
    )
    return (
        combined.groupBy("run_id")
        .agg(*(count(name).alias(name) for name in sources))
        .filter("pending > 0")
        .select(
            "run_id",
            *counted_tables,
            nullif(missing_inputs, lit("")).alias("missing_inputs"),
        )
        .withColumn("is_ready", isnull("missing_inputs"))
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, populate, drop and recreate a warehouse, and return an inventory showing that no rows were lost."""
    customers, orders, dimension, facts = read_inputs(spark, data_dir, *_RUN_TABLES)
    audit_columns = {"etl_inserted": timestamp_literal(utc_now())}
    warehouse_args = (
        scratch_folder(spark, "warehouse").path,
        scratch_database(),
        scratch_database(),
    )
    warehouse = set_up(spark, *warehouse_args)
    warehouse.adopt(
        {
            CUSTOMER: customers.withColumns(audit_columns),
            ORDERS: orders.withColumns(audit_columns),
            DIM_CUSTOMER: dimension,
            FCT_ORDERS: facts,
        }
    )
    tear_down(spark, *warehouse_args)
    return build_inventory(set_up(spark, *warehouse_args))


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run and total row counts for both feeds and both stored tables, as a post-load sanity check."""
    return row_counts(
        dict(zip(_RUN_TABLES, read_inputs(spark, data_dir, *_RUN_TABLES)))
    )


def run_input_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report to the scheduler which pending runs have both extracts and which would overwrite stored facts."""
    return check_run_readiness(
        *read_inputs(
            spark,
            data_dir,
            "etl_runs",
            "customer_feed",
            "order_feed",
            "stored_fct_orders",
        )
    )
