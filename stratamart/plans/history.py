"""Historical loads that skip quality gates and are resumable, idempotent and safe to run concurrently."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, zeroifnull

from stratamart.dimension.history import publish_history_merge
from stratamart.dimension.versions import filter_versionable_customers
from stratamart.facts.keys import add_current_customer_key
from stratamart.functions.keys import build_surrogate_key
from stratamart.operators.frames import run_in_parallel, union_all
from stratamart.operators.skew import find_hot_keys
from stratamart.plans.load import Dataset, Layer, Load, require_tables
from stratamart.plans.sales_mart import SalesMartJob, read_published_sales
from stratamart.sources.extracts import read_feeds, read_inputs, collect_run_ids
from stratamart.storage.scratch import materialize
from stratamart.storage.snapshots import Snapshot, SnapshotTable
from stratamart.storage.warehouse import (
    CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    ORDERS,
    SALES_MART,
    Warehouse,
)

_HISTORY_LABEL_PATTERN = re.compile("history from (.*) to (.*)")


@dataclass(frozen=True)
class RunSpan:
    """The inclusive range of run IDs in one load, as recorded in the dimension's snapshot label."""

    first: str
    last: str

    @property
    def label(self) -> str:
        return f"history from {self.first} to {self.last}"

    def __contains__(self, run_id: str) -> bool:
        return self.first <= run_id <= self.last


class StopRequested(Exception):
    """Raised when the job is asked to stop. The next backfill resumes its unfinished runs."""


class HistoryJob(SalesMartJob):
    """Loads every row, merging customer rows into the dimension history in event-time order.

    Each order produces exactly one fact, keyed to its customer's latest version as of its run. The dimension and the
    facts are the same regardless of the order in which runs are loaded or how often they are reloaded.

    `should_stop` is checked after the dimension is published and before the facts, which take the longest to load.
    """

    rules = ()

    def __init__(
        self,
        warehouse: Warehouse,
        customers: DataFrame,
        orders: DataFrame,
        should_stop: Callable[[], bool] = lambda: False,
    ):
        super().__init__(warehouse, customers, orders)
        self.should_stop = should_stop

    def build_silver(self, load: Load, bronze: Layer) -> list[Dataset]:
        """Merge the customers from all runs into the dimension in one write, then add surrogate keys to the orders."""
        customers, _ = require_tables(bronze, CUSTOMER, ORDERS)
        label = RunSpan(load.run_ids[0], load.run_ids[-1]).label
        publish_history_merge(
            self.warehouse.table(DIM_CUSTOMER), customers, ["run_id", "state_id"], label
        )
        if self.should_stop():
            raise StopRequested(
                f"Stopped before the facts of runs {', '.join(load.run_ids)}"
            )
        return self._keyed_orders(load.run_ids)

    def finish(self, load: Load) -> None:
        """Rekey the facts of runs that were merged out of order, by this load or a concurrent one.

        Each load rechecks after every publish, so the last load to publish a run has seen all of its versions.
        """
        processed_spans = None
        while processed_spans != (spans := self._woven_since(load.run_ids[0])[1]):
            processed_spans = spans
            stale_runs = [
                run
                for run in self._runs_in(spans)
                if run >= load.run_ids[0] and _was_merged_out_of_order(run, spans)
            ]
            if stale_runs:
                rekey_load = Load(load.gate, stale_runs)
                rekey_load.promote(
                    self.build_gold(
                        rekey_load, rekey_load.promote(self._keyed_orders(stale_runs))
                    )
                )

    def _keyed_orders(self, run_ids: Sequence[str]) -> list[Dataset]:
        baseline, spans = self._woven_since(run_ids[0])
        dimension = self.warehouse.table(DIM_CUSTOMER).read(baseline)
        orders = self.warehouse.table(ORDERS).read(run_ids)
        customers = self.warehouse.table(CUSTOMER).read(self._runs_in(spans))
        versions = materialize(
            get_latest_versions_per_run(dimension, customers, orders), "newest-versions"
        )
        facts = add_current_customer_key(orders, versions, ["run_id"], hot_in_table={})
        return [
            Dataset(DIM_CUSTOMER, versions, published=True),
            Dataset(FCT_ORDERS, facts),
        ]

    def _woven_since(self, run_id: str) -> tuple[Snapshot, list[RunSpan]]:
        """Return the last dimension snapshot without this run or later ones, and the spans merged since, in order."""
        table = self.warehouse.table(DIM_CUSTOMER)
        spans = list(
            dropwhile(lambda span: span.last < run_id, get_merged_spans(table))
        )
        return table.before([spans[0].label]), spans

    def _runs_in(self, spans: Sequence[RunSpan]) -> list[str]:
        loaded_runs = {
            run_id
            for table in (CUSTOMER, ORDERS)
            for run_id in self.warehouse.table(table).partitions()
        }
        return sorted(
            run_id for run_id in loaded_runs if any(run_id in span for span in spans)
        )


def get_merged_spans(dimension: SnapshotTable) -> list[RunSpan]:
    """Return the run spans merged into the dimension history, in merge order."""
    matches = (
        _HISTORY_LABEL_PATTERN.fullmatch(snapshot.label)
        for snapshot in dimension.history()
    )
    return [RunSpan(*match.groups()) for match in matches if match]


def _was_merged_out_of_order(run_id: str, spans: Sequence[RunSpan]) -> bool:
    """Return whether another load merged an earlier run after this run was merged."""
    run_span, *later_spans = dropwhile(lambda span: run_id not in span, spans)
    return any(span.first < run_id for span in later_spans if span != run_span)


def get_latest_versions_per_run(
    dimension: DataFrame, customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """For each run, return the latest version of each customer with orders in it, as if runs were merged in order."""
    stored = dimension.filter("valid_from IS NOT NULL").selectExpr(
        "id",
        "struct(valid_from, run_id, state_id) AS version",
        "struct(valid_from, customer_sur_id) AS stored",
    )
    extracted = filter_versionable_customers(customers).selectExpr(
        "id",
        "run_id",
        "struct(datetime_updated AS valid_from, run_id, state_id) AS version",
    )
    buyers = orders.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id AS id", "run_id", "true AS ordered"
    )
    combined = union_all([stored, extracted, buyers.distinct()])
    # Unless a hot key is too large for one task, repartition by ID so the aggregation and window share one shuffle.
    partitioned = (
        combined
        if find_hot_keys(union_all([stored, extracted]), ["id"])
        else combined.repartition("id")
    )
    # After grouping there is one row per customer and run. Stored versions have a null run ID and sort first.
    running_window = Window.partitionBy("id").orderBy("run_id")
    stored_key = expr(
        "if(stored.valid_from = version.valid_from, stored.customer_sur_id, NULL)"
    )
    return (
        partitioned.groupBy("id", "run_id")
        .agg(*(F.max(name).alias(name) for name in ("version", "stored", "ordered")))
        .withColumns(
            {name: F.max(name).over(running_window) for name in ("version", "stored")}
        )
        .filter("ordered AND version IS NOT NULL")
        .withColumn(
            "customer_sur_id",
            coalesce(stored_key, build_surrogate_key("id", "version.valid_from")),
        )
        .selectExpr(
            "run_id", "id", "customer_sur_id", "version.state_id", "true AS is_current"
        )
    )


def load_side_by_side(job: HistoryJob, *run_groups: Sequence[str]) -> None:
    """Backfill several groups of runs concurrently, as separate applications would.

    The loads overwrite different partitions. If they conflict on the dimension, the later one retries its merge on top.
    """
    run_in_parallel(
        job.warehouse.spark, [partial(job.backfill, run_ids) for run_ids in run_groups]
    )


def compute_completeness(job: SalesMartJob, run_ids: Sequence[str]) -> DataFrame:
    """Reconcile each run's extracted customer version and order counts with the counts in the warehouse.

    `key_checksum` sums a hash of each fact's surrogate key, and `mart_rows` counts the date/state pairs in the mart.
    """
    source = (
        filter_versionable_customers(job.customers)
        .selectExpr("run_id", "id", "datetime_updated AS valid_from")
        .distinct()
    )
    stored = (
        job.warehouse.table(DIM_CUSTOMER)
        .read()
        .selectExpr("id", "valid_from", "1 AS versions_stored")
        .distinct()
    )
    key_hash = (
        "cast(conv(left(md5(customer_sur_id), 6), 16, 10) AS long) AS key_checksum"
    )
    metrics = [
        source.join(stored, ["id", "valid_from"], "left").selectExpr(
            "run_id", "1 AS versions_sent", "versions_stored"
        ),
        job.orders.selectExpr("run_id", "1 AS orders_sent"),
        job.warehouse.table(FCT_ORDERS)
        .read(run_ids)
        .selectExpr("run_id", "1 AS facts_stored", key_hash),
        job.warehouse.table(SALES_MART)
        .read(run_ids)
        .selectExpr("run_id", "1 AS mart_rows"),
    ]
    combined = union_all(metrics)
    return combined.groupBy("run_id").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:])
    )


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: backfill all runs, stop partway through the last, and resume from persisted state only.

    Returns the mart for all runs, which counts every extracted order row once, as an uninterrupted backfill would.
    """
    feeds = read_feeds(spark, data_dir)
    run_ids = collect_run_ids(*feeds)
    warehouse = Warehouse.scratch(spark)
    HistoryJob(warehouse, *feeds).backfill(run_ids[:-1])
    with suppress(StopRequested):
        HistoryJob(warehouse, *feeds, should_stop=lambda: True).backfill(run_ids)

    # Use a new Warehouse instance so that only the files carry over to the restart.
    restarted = Warehouse(spark, warehouse.root.path)
    HistoryJob(restarted, *feeds).backfill(run_ids)
    return read_published_sales(restarted)


def overlapping_runs_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the older runs while loading the latest, and show that neither load loses data.

    Returns the `compute_completeness` metrics for each run, which do not depend on which load publishes first.
    """
    input_names = (
        "stored_dim_customer",
        "stored_fct_orders",
        "customer_feed",
        "order_feed",
    )
    dimension, facts, customers, orders = read_inputs(spark, data_dir, *input_names)
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt({DIM_CUSTOMER: dimension, FCT_ORDERS: facts})
    job = HistoryJob(warehouse, customers, orders)
    run_ids = job.extracted_runs()
    load_side_by_side(job, run_ids[:-1], run_ids[-1:])
    return compute_completeness(job, run_ids)
