"""Standalone loads for the main job's bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stratamart.dimension.merges import merge_into, merge_newest
from stratamart.facts.keys import add_current_customer_key
from stratamart.facts.orders import get_latest_orders
from stratamart.marts.sales import count_by_version_state
from stratamart.plans.load import Dataset, Layer, Load, with_run_id, require_tables
from stratamart.plans.sales_mart import SalesMartJob
from stratamart.quality.gate import QualityGate
from stratamart.schemas import AUDIT
from stratamart.sources.extracts import (
    read_feeds,
    read_inputs,
    make_run_id,
    collect_run_ids,
)
from stratamart.storage.scratch import materialize
from stratamart.storage.warehouse import (
    CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    ORDERS,
    SALES_MART,
    Warehouse,
)


def load_bronze(job: SalesMartJob, run_ids: Sequence[str]) -> Load:
    """Publish each run to both bronze tables, or to neither if either extract fails validation."""
    with QualityGate(job.warehouse, job.rules) as gate:
        load = Load(gate, run_ids)
        load.admit(job.build_bronze(load))
    return load


def load_silver(warehouse: Warehouse, bronze: Layer, run_id: str) -> None:
    """Load any number of extracts as a single run, keeping the latest record for each customer and order.

    Raises `InvalidData` if the dimension or fact table fails validation.
    """
    customers, orders = require_tables(bronze, CUSTOMER, ORDERS)
    with QualityGate(warehouse) as gate:
        audit = gate.audit(DIM_CUSTOMER.name, run_id)
        dimension = merge_into(
            warehouse.table(DIM_CUSTOMER), merge_newest, customers, run_id, audit
        )
        facts = add_current_customer_key(
            get_latest_orders(orders), dimension, skewed_like=orders
        )
        load = Load(gate, [run_id])
        load.promote([Dataset(FCT_ORDERS, with_run_id(facts, run_id))])
    if load.failures:
        raise load.failures[run_id]


def load_gold(warehouse: Warehouse, silver: Layer) -> DataFrame:
    """Aggregate every run's facts against the same dimension and publish the runs that pass mart validation.

    Returns the counts for all runs, with a `published` flag.
    """
    dimension, facts = require_tables(silver, DIM_CUSTOMER, FCT_ORDERS)
    sales = materialize(count_by_version_state(facts, dimension), "sales")
    with QualityGate(warehouse) as gate:
        load = Load(gate, collect_run_ids(sales))
        load.admit([Dataset(SALES_MART, sales)])
    return sales.withColumn("published", col("run_id").isin(load.live_runs))


def bronze_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the runs whose extracts both pass validation and return the bronze orders table."""
    job = SalesMartJob(Warehouse.scratch(spark), *read_feeds(spark, data_dir))
    load_bronze(job, job.extracted_runs())
    return job.warehouse.table(ORDERS).read()


def silver_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial silver load: one version per customer, then one fact row per order referencing that version."""
    warehouse = Warehouse.scratch(spark)
    customers, orders = read_feeds(spark, data_dir)
    load_silver(
        warehouse, {CUSTOMER.name: customers, ORDERS.name: orders}, make_run_id()
    )
    return warehouse.table(FCT_ORDERS).read().drop(*AUDIT.names)


def gold_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the stored silver tables, flagging whether each row's run was published."""
    dimension, facts = read_inputs(
        spark, data_dir, "stored_dim_customer", "stored_fct_orders"
    )
    return load_gold(
        Warehouse.scratch(spark), {DIM_CUSTOMER.name: dimension, FCT_ORDERS.name: facts}
    )
