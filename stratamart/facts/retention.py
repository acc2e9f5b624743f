"""Retention policy for the order fact table: archive the totals of old runs, then delete their partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from stratamart.dimension.versions import get_states_by_surrogate_key
from stratamart.functions.times import date_of
from stratamart.operators.skew import lookup
from stratamart.schemas import DATE, LONG, TEXT, schema
from stratamart.sources.extracts import read_inputs, collect_run_ids
from stratamart.storage.warehouse import FCT_ORDERS, Partitioned, Warehouse

ORDER_ARCHIVE = Partitioned(
    "order_archive",
    schema(
        deliver_date=DATE, state_id=TEXT, num_orders=LONG, buyer_count=LONG, run_id=TEXT
    ),
)

RETAINED_RUNS = 2


def expire_runs(
    warehouse: Warehouse,
    dimension: DataFrame,
    runs: DataFrame,
    runs_kept: int = RETAINED_RUNS,
) -> list[str]:
    """Delete all but the latest `runs_kept` completed runs from the fact table and return the expired run ids.

    Their order and buyer counts per delivery date and state, as loaded, are archived first, so an interrupted job
    loses no data and is safe to retry. Runs that `runs` does not list as completed are retained.
    """
    facts = warehouse.table(FCT_ORDERS)
    completed_run_ids = set(collect_run_ids(runs.filter("NOT is_pending")))
    expired_run_ids = sorted(
        completed_run_ids.intersection(facts.partitions()), reverse=True
    )[runs_kept:]
    if not expired_run_ids:
        return []
    expired_facts = facts.read(expired_run_ids).select(
        "run_id",
        "customer_id",
        "customer_sur_id",
        date_of("delivered_on").alias("deliver_date"),
    )
    totals = (
        lookup(
            expired_facts, get_states_by_surrogate_key(dimension), ["customer_sur_id"]
        )
        .groupBy("run_id", "deliver_date", "state_id")
        .agg(
            count("*").alias("num_orders"),
            count_distinct("customer_id").alias("buyer_count"),
        )
    )
    warehouse.table(ORDER_ARCHIVE).replace(totals, expired_run_ids)
    facts.clear(expired_run_ids)
    return sorted(expired_run_ids)


def fact_retention_archive(
    spark: SparkSession, data_dir: str, runs_kept: int = RETAINED_RUNS
) -> DataFrame:
    """Expire all but the latest `runs_kept` completed runs from the stored facts and return their archived totals."""
    facts, dimension, runs = read_inputs(
        spark, data_dir, "stored_fct_orders", "stored_dim_customer", "etl_runs"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt({FCT_ORDERS: facts})
    expire_runs(warehouse, dimension, runs, runs_kept)
    return warehouse.table(ORDER_ARCHIVE).read()
