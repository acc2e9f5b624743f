"""Catch-up job that loads a backlog of extracts at once and quarantines invalid rows instead of failing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from stratamart import schemas
from stratamart.dimension.merges import (
    get_latest_versions_with_state,
    merge_current,
    merge_into,
)
from stratamart.facts.orders import get_latest_orders
from stratamart.functions.text import concat_matching_labels
from stratamart.marts.sales import count_by_customer_state
from stratamart.operators.frames import conform_to_schema, union_all
from stratamart.operators.skew import lookup
from stratamart.plans.load import Dataset, Layer, Load, with_run_id, require_tables
from stratamart.plans.template import LayeredJob
from stratamart.quality.gate import LAYER_RULES
from stratamart.schemas import AUDIT, TEXT, schema
from stratamart.sources.extracts import read_inputs
from stratamart.storage.scratch import materialize_if_large
from stratamart.storage.warehouse import (
    DIM_CUSTOMER,
    FCT_ORDERS,
    SALES_MART,
    Partitioned,
    Warehouse,
)

# A single load covers extracts from many runs, so raw rows keep their original run ID.
_RAW = schema(extract_run_id=TEXT)
_REJECTED = schema(_RAW, reason=TEXT)

CUSTOMER_BACKLOG = Partitioned(
    "customer_backlog", schema(schemas.CUSTOMER, _RAW, AUDIT)
)
ORDER_BACKLOG = Partitioned("order_backlog", schema(schemas.ORDER, _RAW, AUDIT))
QUARANTINED_CUSTOMERS = Partitioned(
    "quarantined_customers", schema(schemas.CUSTOMER, _REJECTED, AUDIT)
)
QUARANTINED_ORDERS = Partitioned(
    "quarantined_orders", schema(schemas.ORDER, _REJECTED, AUDIT)
)

_REQUIRED_CUSTOMER_COLUMNS = ["id", "state_id", "datetime_updated"]


class CatchUpJob(LayeredJob):
    """Loads all given extracts as one run, counting each order once under its customer's latest known state.

    Customer rows missing an ID, state or timestamp, and orders missing an ID or a customer with a state, are
    quarantined with a reason. The remaining rows pass the quality gates, so the mart is always published.
    """

    rules = LAYER_RULES

    def __init__(self, warehouse: Warehouse, customers: DataFrame, orders: DataFrame):
        super().__init__(warehouse)
        self.customers = conform_to_schema(customers, schemas.CUSTOMER_FEED)
        self.orders = conform_to_schema(orders, schemas.ORDER_FEED)

    def build_bronze(self, load: Load) -> list[Dataset]:
        return [
            Dataset(CUSTOMER_BACKLOG, _to_load_rows(self.customers, load)),
            Dataset(ORDER_BACKLOG, _to_load_rows(self.orders, load)),
        ]

    def build_silver(self, load: Load, bronze: Layer) -> list[Dataset]:
        customers, orders = map(
            _to_extract_rows, require_tables(bronze, CUSTOMER_BACKLOG, ORDER_BACKLOG)
        )
        null_reasons = concat_matching_labels(
            {f"null_{name}": isnull(name) for name in _REQUIRED_CUSTOMER_COLUMNS}
        )
        invalid_customers = customers.withColumn("reason", null_reasons).filter(
            "reason != ''"
        )
        dimension = merge_into(
            self.warehouse.table(DIM_CUSTOMER),
            merge_current,
            customers.dropna(subset=_REQUIRED_CUSTOMER_COLUMNS),
            load.only_run,
            load.gate.audit(DIM_CUSTOMER.name, load.only_run),
        )
        versions = materialize_if_large(
            get_latest_versions_with_state(dimension), "versions"
        )

        customer_keys = versions.selectExpr(
            "id AS customer_id", "customer_sur_id", "state_id"
        )
        enriched_orders = lookup(
            get_latest_orders(orders),
            customer_keys,
            ["customer_id"],
            skewed_like=orders,
        )
        reason = (
            when(isnull("order_id"), "null_order_id")
            .when(isnull("customer_id"), "null_customer_id")
            .when(isnull("state_id"), "customer_without_state")
        )
        classified_orders = union_all(
            [enriched_orders, orders.filter("order_id IS NULL")]
        ).withColumn("reason", reason)
        return [
            Dataset(DIM_CUSTOMER, versions, published=True),
            Dataset(
                FCT_ORDERS,
                _to_load_rows(classified_orders, load),
                quarantine=QUARANTINED_ORDERS,
            ),
            Dataset(QUARANTINED_CUSTOMERS, _to_load_rows(invalid_customers, load)),
        ]

    def build_gold(self, load: Load, silver: Layer) -> list[Dataset]:
        versions, facts = require_tables(silver, DIM_CUSTOMER, FCT_ORDERS)
        # Stored versions may have null or duplicate surrogate keys, so look up the state by customer ID.
        sales = count_by_customer_state(
            facts, versions.selectExpr("id AS customer_id", "state_id")
        )
        return [Dataset(SALES_MART, with_run_id(sales, load.only_run))]


def _to_load_rows(rows: DataFrame, load: Load) -> DataFrame:
    return with_run_id(
        rows.withColumnRenamed("run_id", "extract_run_id"), load.only_run
    )


def _to_extract_rows(rows: DataFrame) -> DataFrame:
    return rows.drop(*AUDIT.names).withColumnRenamed("extract_run_id", "run_id")


def sales_mart_etl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all extracts in one load, quarantining invalid rows so that the mart is always published.

    Returns the published order counts by delivery date and state.
    """
    dimension, customers, orders = read_inputs(
        spark, data_dir, "stored_dim_customer", "customer_feed", "order_feed"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt({DIM_CUSTOMER: dimension})
    CatchUpJob(warehouse, customers, orders).run()
    return warehouse.table(SALES_MART).read().to(schemas.SALES)
