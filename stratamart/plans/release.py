"""Handling of late-arriving customers: their orders are quarantined and retried on every later run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stratamart.dimension.merges import (
    get_latest_versions_with_state,
    merge_current,
    merge_into,
)
from stratamart.marts.sales import count_by_day_and_state
from stratamart.operators.frames import union_all
from stratamart.operators.skew import find_hot_keys_per_column, lookup
from stratamart.plans.load import Dataset, Layer, Load, filter_by_runs, require_tables
from stratamart.plans.sales_mart import SalesMartJob, create_job_with_stored_dimension
from stratamart.schemas import AUDIT, ORDER, TEXT, schema
from stratamart.storage.scratch import materialize
from stratamart.storage.snapshots import Audit, SnapshotTable
from stratamart.storage.warehouse import (
    CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    ORDERS,
    SALES_MART,
    Partitioned,
    Warehouse,
)

# A delayed order is written once to each table, under the run that quarantined it and the run that released it.
HELD_ORDERS = Partitioned("held_orders", schema(ORDER, AUDIT))
RELEASED_ORDERS = Partitioned(
    "released_orders", schema(ORDER, schema(held_run_id=TEXT, state_id=TEXT), AUDIT)
)

_RUN_CUSTOMER_KEY = ["run_id", "customer_id"]


class ReleasingJob(SalesMartJob):
    """Loads runs in ascending order without quality gates, publishing each order once its customer has a state.

    A customer's state is their latest non-null one, so it never reverts to null. All of a customer's quarantined
    orders are therefore released together.
    """

    rules = ()

    def build_silver(self, load: Load, bronze: Layer) -> list[Dataset]:
        customers, orders = require_tables(bronze, CUSTOMER, ORDERS)

        def merge_run(table: SnapshotTable, run_id: str, audit: Audit) -> DataFrame:
            batch = filter_by_runs(customers, run_id).filter("state_id IS NOT NULL")
            return merge_into(table, merge_current, batch, run_id, audit)

        # Aggregate all runs together. With a union of per-run aggregations, a task would read a partition of each.
        snapshots = load.advance(
            DIM_CUSTOMER,
            merge_run,
            view=lambda df: df.selectExpr("struct(*) AS version"),
        ).rows
        latest = get_latest_versions_with_state(
            snapshots.selectExpr("run_id AS as_of", "version.*"), within=["as_of"]
        )
        latest = latest.selectExpr(
            "as_of AS run_id", "id AS customer_id", "state_id", "customer_sur_id"
        )
        versions = materialize(latest, "versions")
        held_orders = get_held_orders(self.warehouse, before=load.run_ids[0])
        candidates = union_all([held_orders, orders]).withColumnRenamed(
            "run_id", "held_run_id"
        )
        hot_keys = find_hot_keys_per_column(candidates, "customer_id")

        first_seen = versions.groupBy("customer_id").agg(
            F.min("run_id").alias("known_since")
        )
        publish_run_id = expr(
            "if(known_since IS NULL, NULL, greatest(known_since, held_run_id))"
        )
        scheduled = lookup(
            candidates, first_seen, ["customer_id"], hot=hot_keys
        ).withColumn("run_id", publish_run_id)
        enriched_orders = materialize(
            lookup(scheduled, versions, _RUN_CUSTOMER_KEY, hot=hot_keys), "tried-orders"
        )
        delayed_orders = enriched_orders.filter("run_id IS DISTINCT FROM held_run_id")
        return [
            Dataset(DIM_CUSTOMER, versions, published=True),
            Dataset(FCT_ORDERS, enriched_orders),
            Dataset(
                HELD_ORDERS, delayed_orders.withColumn("run_id", col("held_run_id"))
            ),
            Dataset(RELEASED_ORDERS, delayed_orders),
        ]

    def build_gold(self, load: Load, silver: Layer) -> list[Dataset]:
        versions, facts = require_tables(silver, DIM_CUSTOMER, FCT_ORDERS)
        facts_with_state = lookup(
            facts.select(*_RUN_CUSTOMER_KEY, "delivered_on"),
            versions,
            _RUN_CUSTOMER_KEY,
        )
        return [
            Dataset(
                SALES_MART, count_by_day_and_state(facts_with_state, per=["run_id"])
            )
        ]


def get_held_orders(warehouse: Warehouse, before: str | None = None) -> DataFrame:
    """Return the orders in quarantine now, or as of the start of run `before`, with their original run IDs."""
    held, released = (
        warehouse.table(table).read() for table in (HELD_ORDERS, RELEASED_ORDERS)
    )
    if before is not None:
        held, released = (df.filter(col("run_id") < before) for df in (held, released))
    return lookup(held, released, ["customer_id"], "anti")


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extracted run, holding orders back until their customer has a state, and list those that had to wait.

    `released_run_id` and `state_id` tell when and under which state one was published. They are null if it still waits.
    """
    job, run_ids = create_job_with_stored_dimension(spark, data_dir, ReleasingJob)
    job.backfill(run_ids)
    released = job.warehouse.table(RELEASED_ORDERS).read()
    released = released.selectExpr(
        *ORDER.names, "held_run_id AS run_id", "run_id AS released_run_id", "state_id"
    )
    return union_all([released, get_held_orders(job.warehouse).drop("etl_inserted")])
