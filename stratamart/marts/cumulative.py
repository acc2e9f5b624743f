"""Incremental sales mart across all runs. A resent order moves from its old (date, state) cell to its new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, struct

from stratamart.dimension.versions import get_extracted_states
from stratamart.functions.times import date_of
from stratamart.marts.sales import MART_GRAIN
from stratamart.operators.frames import union_all
from stratamart.operators.latest import get_max_row_per_key
from stratamart.operators.skew import lookup
from stratamart.schemas import DATE, LONG, ORDER_FEED, SALES, TEXT, schema
from stratamart.sources.extracts import read_inputs, collect_run_ids
from stratamart.storage.warehouse import Partitioned, Snapshotted, Warehouse

ORDER_CELLS = Partitioned(
    "order_cells", schema(order_id=TEXT, deliver_date=DATE, state_id=TEXT, run_id=TEXT)
)
SALES_DELTAS = Partitioned(
    "sales_deltas", schema(deliver_date=DATE, state_id=TEXT, delta=LONG, run_id=TEXT)
)
CUMULATIVE_SALES = Snapshotted("cumulative_sales", SALES)


class CumulativeMart:
    """Maintains each order's cell per run, each run's net delta per cell, and the mart that sums those deltas."""

    def __init__(self, warehouse: Warehouse):
        self.cells = warehouse.table(ORDER_CELLS)
        self.deltas = warehouse.table(SALES_DELTAS)
        self.mart = warehouse.table(CUMULATIVE_SALES)

    def apply(self, orders: DataFrame, customer_states: DataFrame) -> None:
        """Apply the runs in `orders`, using `customer_states` to map `customer_id` to `state_id`.

        Each run overwrites its own partitions, so reapplying it is idempotent. If a run arrives out of order, the
        deltas of all later runs are recomputed.
        """
        run_ids = collect_run_ids(orders)
        if not run_ids:
            return
        deduped = get_max_row_per_key(
            orders.to(ORDER_FEED).filter("order_id IS NOT NULL"), ["order_id", "run_id"]
        )
        order_dates = deduped.select(
            "order_id",
            "customer_id",
            date_of("delivered_on").alias("deliver_date"),
            "run_id",
        )
        self.cells.replace(
            lookup(order_dates, customer_states, ["customer_id"], skewed_like=orders),
            run_ids,
        )

        stored_run_ids = self.cells.partitions()
        earlier_run_ids = [run_id for run_id in stored_run_ids if run_id < run_ids[0]]
        affected_run_ids = sorted(
            {*run_ids, *stored_run_ids}.difference(earlier_run_ids)
        )
        self.deltas.replace(
            self._net_changes(affected_run_ids, earlier_run_ids), affected_run_ids
        )
        totals = (
            self.deltas.read()
            .groupBy(*MART_GRAIN)
            .agg(F.sum("delta").alias("num_orders"))
        )
        self.mart.write(totals.filter("num_orders > 0"), run_ids[-1])

    def changes(self) -> DataFrame:
        """Return each run's net delta per cell, with the cell's `num_orders` after that run."""
        running_total = F.sum("delta").over(
            Window.partitionBy(*MART_GRAIN).orderBy("run_id")
        )
        return self.deltas.read().select(
            "run_id", *MART_GRAIN, "delta", running_total.alias("num_orders")
        )

    def _net_changes(self, run_ids: list[str], earlier_run_ids: list[str]) -> DataFrame:
        cells = self.cells.read(run_ids)
        if earlier_run_ids:
            cells = union_all(
                [
                    cells,
                    self.cells.read(earlier_run_ids).join(cells, "order_id", "semi"),
                ]
            )
        # Each order has at most one row per run, so all window partitions are small.
        previous_cell = lag(struct(*MART_GRAIN)).over(
            Window.partitionBy("order_id").orderBy("run_id")
        )
        return (
            cells.select(
                "run_id",
                struct(*MART_GRAIN).alias("now"),
                previous_cell.alias("before"),
            )
            .selectExpr("run_id", "stack(2, now, 1, before, -1) AS (cell, change)")
            .filter("cell IS NOT NULL")
            .groupBy("run_id", "cell.deliver_date", "cell.state_id")
            .agg(F.sum("change").alias("delta"))
            .filter("delta != 0")
        )


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart incrementally, counting each order once even if resent, and return each run's deltas."""
    orders, customers = read_inputs(spark, data_dir, "order_feed", "customer_feed")
    mart = CumulativeMart(Warehouse.scratch(spark))
    mart.apply(orders, get_extracted_states(customers))
    return mart.changes()
