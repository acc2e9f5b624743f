"""Rollback of a run's changes to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from stratamart.operators.frames import create_local_df, union_all
from stratamart.plans.history import get_merged_spans
from stratamart.plans.load import PUBLISHED, RUN_LOG
from stratamart.plans.release import HELD_ORDERS, RELEASED_ORDERS
from stratamart.plans.sales_mart import SalesMartJob, create_job_with_stored_dimension
from stratamart.schemas import TEXT, schema
from stratamart.sources.extracts import read_input
from stratamart.storage.warehouse import (
    CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    ORDERS,
    SALES_MART,
    Warehouse,
)

ROLLED_BACK = "rolled_back"

# Maps run log outcomes to reported outcomes for runs that were published or failed before changing the dimension.
_OUTCOMES_WITHOUT_ROLLBACK = {
    PUBLISHED: PUBLISHED,
    CUSTOMER.name: "rejected",
    ORDERS.name: "rejected",
    "merge": "conflict",
}


def roll_back(warehouse: Warehouse, run_id: str) -> None:
    """Remove a run from all layers and the run log, so that the next backfill reloads it. No rows are copied.

    A run that fails the fact or mart quality gate has already changed the dimension, so that is reverted too.
    Raises `ValueError` without changing anything if a later change depends on the run or it was in a history merge.
    """
    dimension = warehouse.table(DIM_CUSTOMER)
    if any(run_id in span for span in get_merged_spans(dimension)):
        raise ValueError(
            f"The versions of run {run_id} are woven in with others, and cannot be undone on their own"
        )
    dimension.undo(run_id)
    for table_spec in (
        SALES_MART,
        FCT_ORDERS,
        RELEASED_ORDERS,
        HELD_ORDERS,
        ORDERS,
        CUSTOMER,
        RUN_LOG,
    ):
        if warehouse.has(table_spec):
            warehouse.table(table_spec).clear([run_id])


def load_or_roll_back(job: SalesMartJob, run_id: str) -> str:
    """Load a run and roll it back immediately if it fails after its merge, so that bad data doesn't affect later runs.

    Returns 'published', 'rejected' (by a bronze quality gate), 'conflict' (in the merge) or 'rolled_back'.
    """
    outcome = _OUTCOMES_WITHOUT_ROLLBACK.get(
        job.load([run_id]).outcome(run_id), ROLLED_BACK
    )
    if outcome == ROLLED_BACK:
        roll_back(job.warehouse, run_id)
    return outcome


def etl_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extracted run, undoing each that stops after its merge, and count what is left of each run.

    Runs that only the stored dimension knows have the `outcome` 'stored'.
    """
    job, run_ids = create_job_with_stored_dimension(spark, data_dir, SalesMartJob)
    outcomes = [
        {"run_id": run_id, "outcome": load_or_roll_back(job, run_id)}
        for run_id in run_ids
    ]
    orders, facts, dimension = (
        job.warehouse.table(table).read()
        for table in (ORDERS, FCT_ORDERS, DIM_CUSTOMER)
    )
    combined = union_all(
        [
            create_local_df(spark, outcomes, schema(run_id=TEXT, outcome=TEXT)),
            read_input(spark, data_dir, "stored_dim_customer").select("run_id"),
            orders.selectExpr("run_id", "true AS bronze_orders"),
            facts.selectExpr("run_id", "true AS fact_rows"),
            dimension.selectExpr(
                "run_id", "true AS dim_rows", "is_current AS open_rows"
            ),
        ]
    )
    counts = (count_if(name).alias(name) for name in combined.columns[2:])
    return combined.groupBy("run_id").agg(
        expr("coalesce(max(outcome), 'stored') AS outcome"), *counts
    )
