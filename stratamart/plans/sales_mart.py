"""Main ETL job: load customer and order extracts through validated layers into order counts by day and state."""

from __future__ import annotations

from contextlib import suppress
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stratamart.dimension.changes import change_set, check_merge_conflicts
from stratamart.dimension.merges import publish_merge_ignoring_late
from stratamart.dimension.versions import open_versions
from stratamart.facts.keys import add_current_customer_key
from stratamart.functions.keys import build_surrogate_key
from stratamart.marts.sales import count_by_version_state
from stratamart.operators.frames import conform_to_schema, run_in_parallel
from stratamart.operators.skew import HotKeys, find_hot_keys_per_column, lookup
from stratamart.operators.upsert import MergeConflict
from stratamart.plans.load import (
    RUN_LOG,
    Dataset,
    Layer,
    Load,
    filter_by_runs,
    require_tables,
)
from stratamart.plans.template import LayeredJob
from stratamart.quality.gate import LAYER_RULES, InvalidData
from stratamart.quality.results import DQ_RESULTS, summarize_suite_results
from stratamart.quality.rules import WEIGHT_COLUMN
from stratamart.schemas import CUSTOMER_FEED, ORDER_FEED, SALES
from stratamart.sources.extracts import read_feeds, read_inputs, collect_run_ids
from stratamart.storage.scratch import scratch_database
from stratamart.storage.snapshots import Audit, SnapshotTable
from stratamart.storage.warehouse import (
    CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    LAYER_TABLES,
    ORDERS,
    SALES_MART,
    Warehouse,
)

Job = TypeVar("Job", bound="SalesMartJob")


class SalesMartJob(LayeredJob):
    """Loads customer and order extracts whose rows are tagged with a run ID.

    Each customer row is inserted as an open SCD2 version and closes older open versions. A late-arriving row therefore
    leaves a customer with two open versions, which duplicates their orders and fails the fact table's quality gate.
    """

    rules = LAYER_RULES

    def __init__(self, warehouse: Warehouse, customers: DataFrame, orders: DataFrame):
        super().__init__(warehouse)
        self.customers = conform_to_schema(customers, CUSTOMER_FEED)
        self.orders = conform_to_schema(orders, ORDER_FEED)

    def extracted_runs(self) -> list[str]:
        """Return the run IDs present in either extract."""
        return collect_run_ids(self.customers, self.orders)

    def build_bronze(self, load: Load) -> list[Dataset]:
        return [Dataset(CUSTOMER, self.customers), Dataset(ORDERS, self.orders)]

    def build_silver(self, load: Load, bronze: Layer) -> list[Dataset]:
        customers, orders = require_tables(bronze, CUSTOMER, ORDERS)
        # Detect hot keys once and reuse them in the joins for every run.
        incoming_keys = customers.select(
            "id", build_surrogate_key("id", "datetime_updated").alias("customer_sur_id")
        )
        stored_keys = (
            self.warehouse.table(DIM_CUSTOMER).read().select(*incoming_keys.columns)
        )
        dim_hot_keys = find_hot_keys_per_column(
            incoming_keys.union(stored_keys), *incoming_keys.columns
        )
        order_hot_keys = find_hot_keys_per_column(orders, "customer_id")

        dimension = self.build_dimension(load, customers, dim_hot_keys)
        facts = add_current_customer_key(
            orders,
            dimension.rows,
            ["run_id"],
            hot=order_hot_keys,
            hot_in_table=dim_hot_keys,
        )
        return [
            dimension,
            Dataset(
                FCT_ORDERS,
                facts,
                checked_as=_build_weighted_facts(
                    orders, dimension.rows, order_hot_keys
                ),
            ),
        ]

    def build_dimension(
        self, load: Load, customers: DataFrame, hot: HotKeys
    ) -> Dataset:
        """Merge each run's change set into the dimension and return the versions for its surrogate key lookup."""
        runs_with_duplicates = collect_run_ids(
            customers.groupBy("run_id", "id").count().filter("count > 1")
        )

        def merge_run(table: SnapshotTable, run_id: str, audit: Audit) -> DataFrame:
            batch = filter_by_runs(customers, run_id)
            if run_id in runs_with_duplicates:
                check_merge_conflicts(batch, table.read(), hot)
            return table.merge(
                partial(change_set, batch, hot=hot),
                ["customer_sur_id"],
                run_id,
                audit,
                hot=hot,
            )

        return load.advance(DIM_CUSTOMER, merge_run)

    def build_gold(self, load: Load, silver: Layer) -> list[Dataset]:
        dimension, facts = require_tables(silver, DIM_CUSTOMER, FCT_ORDERS)
        return [
            Dataset(
                SALES_MART, count_by_version_state(facts, dimension, within=["run_id"])
            )
        ]


class ForwardOnlyJob(SalesMartJob):
    """Variant of `SalesMartJob` for sources that resend old rows or send several versions of a customer per batch.

    Only rows newer than the stored history become versions, each closing the previous one. This prevents merge
    conflicts and multiple open versions per customer. The quality gates are unchanged.
    """

    def build_dimension(
        self, load: Load, customers: DataFrame, hot: HotKeys
    ) -> Dataset:
        def merge_run(table: SnapshotTable, run_id: str, audit: Audit) -> DataFrame:
            return publish_merge_ignoring_late(
                table, filter_by_runs(customers, run_id), run_id, audit, hot
            )

        return load.advance(DIM_CUSTOMER, merge_run)


def _build_weighted_facts(
    orders: DataFrame, dimension: DataFrame, hot: HotKeys
) -> DataFrame:
    """Weight each order row by the number of fact rows that joining it to open customer versions would produce."""
    grouped_versions = open_versions(dimension).groupBy(
        "run_id", col("id").alias("customer_id")
    )
    version_counts = grouped_versions.agg(
        count("*").alias(WEIGHT_COLUMN),
        F.max("customer_sur_id").alias("customer_sur_id"),
    )
    return lookup(orders, version_counts, ["run_id", "customer_id"], hot=hot).fillna(
        1, [WEIGHT_COLUMN]
    )


def load_run(
    spark: SparkSession,
    data_dir: str,
    storage_path: str,
    database: str,
    run_id: str,
    *extra_run_ids: str,
) -> None:
    """Scheduler entry point: load `run_id` and any backlog in `extra_run_ids` from `data_dir` into a warehouse.

    If a run fails a quality gate or the merge, raises `InvalidData` or `MergeConflict` after loading the other runs.
    """
    job = SalesMartJob(
        Warehouse(spark, storage_path, database), *read_feeds(spark, data_dir)
    )
    # Register the tables in the catalog while the first quality gate runs.
    registration_tasks = [
        partial(job.warehouse.table, table_spec)
        for table_spec in (*LAYER_TABLES, DQ_RESULTS, RUN_LOG)
    ]
    run_in_parallel(
        spark, [partial(job.run, run_id, *extra_run_ids), *registration_tasks]
    )


def read_published_sales(warehouse: Warehouse) -> DataFrame:
    """Read the sales mart for all published runs."""
    return warehouse.table(SALES_MART).read().select("run_id", *SALES.names)


def read_run_outcomes(warehouse: Warehouse) -> DataFrame:
    """Read each run's outcome, extract row counts and resulting dimension row count from the run log."""
    tables_by_alias = {
        "customer_rows": CUSTOMER,
        "order_rows": ORDERS,
        "dim_rows": DIM_CUSTOMER,
    }
    count_columns = [
        col("row_counts")[table.name].alias(name)
        for name, table in tables_by_alias.items()
    ]
    return warehouse.table(RUN_LOG).read().select("run_id", "outcome", *count_columns)


def create_job_with_stored_dimension(
    spark: SparkSession, data_dir: str, job_class: type[Job]
) -> tuple[Job, list[str]]:
    """Create a job in a scratch warehouse seeded with the stored dimension. Return it with the extracted run IDs."""
    dimension, *feeds = read_inputs(
        spark, data_dir, "stored_dim_customer", "customer_feed", "order_feed"
    )
    job = job_class(Warehouse.scratch(spark), *feeds)
    _, run_ids = run_in_parallel(
        spark,
        [partial(job.warehouse.adopt, {DIM_CUSTOMER: dimension}), job.extracted_runs],
    )
    return job, run_ids


def _build_backfilled_warehouse(
    spark: SparkSession, data_dir: str, job_class: type[SalesMartJob]
) -> Warehouse:
    job, run_ids = create_job_with_stored_dimension(spark, data_dir, job_class)
    job.backfill(run_ids)
    return job.warehouse


def sales_mart_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: load every extracted run through the gated layers, on top of the stored dimension.

    Runs count in ascending order, and a failure ends only its own. Returns the orders per delivery day and state of
    each run that got through.
    """
    job, run_ids = create_job_with_stored_dimension(spark, data_dir, SalesMartJob)
    if run_ids:
        # Failures are already logged and recorded in the warehouse.
        with suppress(InvalidData, MergeConflict):
            load_run(
                spark, data_dir, job.warehouse.root.path, scratch_database(), *run_ids
            )
    return read_published_sales(job.warehouse)


def etl_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extracted run, and report from the run log where each stopped, to see what needs mending.

    `outcome` is 'published', 'merge' or the name of the dataset that failed its gate. `dim_rows` is the size of the
    dimension after the run.
    """
    return read_run_outcomes(_build_backfilled_warehouse(spark, data_dir, SalesMartJob))


def etl_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every extracted run, and read from the stored results why a run failed and how each suite last did."""
    return summarize_suite_results(
        _build_backfilled_warehouse(spark, data_dir, SalesMartJob)
        .table(DQ_RESULTS)
        .read()
    )


def sales_mart_etl_ignore_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with the same quality gates, ignoring late-arriving customer rows so they cannot fail a run."""
    return read_published_sales(
        _build_backfilled_warehouse(spark, data_dir, ForwardOnlyJob)
    )
