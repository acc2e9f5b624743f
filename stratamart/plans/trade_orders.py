"""Layered job for a second source: a trade system with customers, nations, orders and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from stratamart.marts.sales import count_by_day_and_state
from stratamart.operators.skew import lookup
from stratamart.plans.load import Dataset, Layer, Load, with_run_id, require_tables
from stratamart.plans.template import LayeredJob
from stratamart.quality.rules import NOT_NULL, UNIQUE, Rule
from stratamart.schemas import AUDIT, LONG, SALES, TEXT, TIME, schema
from stratamart.sources.extracts import INPUTS, read_inputs
from stratamart.storage.warehouse import Partitioned, Snapshotted, Warehouse

_SOURCES = ("customer", "nation", "orders", "lineitem")
_CUSTOMER = schema(customer_id=LONG, name=TEXT, state_id=TEXT)
_ORDER = schema(
    order_id=LONG, customer_id=LONG, datetime_order_placed=TIME, delivered_on=TIME
)

RAW_TABLES = [
    Partitioned(f"trade_{name}", schema(INPUTS[name], AUDIT)) for name in _SOURCES
]
DIM_TRADE_CUSTOMER = Snapshotted("dim_trade_customer", schema(_CUSTOMER, AUDIT))
FCT_TRADE_ORDERS = Partitioned(
    "fct_trade_orders", schema(_ORDER, schema(state_id=TEXT), AUDIT)
)
QUARANTINED_TRADE_ORDERS = Partitioned(
    "quarantined_trade_orders", schema(_ORDER, schema(reason=TEXT), AUDIT)
)
TRADE_MART = Partitioned("trade_mart", schema(SALES, AUDIT))


class TradeOrdersJob(LayeredJob):
    """Loads a full extract of the trade system as one run and counts orders by delivery day and nation.

    An order is considered delivered when its last line item ships. Customers are upserted by key with no history
    (SCD Type 1). Orders with no matching nation are quarantined.
    """

    rules = (
        Rule(201, "trade_customer", NOT_NULL, "c_custkey"),
        Rule(202, "trade_nation", UNIQUE, "n_nationkey"),
        Rule(203, "trade_orders", NOT_NULL, "o_orderkey"),
        Rule(204, "trade_lineitem", NOT_NULL, "l_orderkey"),
        Rule(205, DIM_TRADE_CUSTOMER.name, UNIQUE, "customer_id"),
        Rule(206, FCT_TRADE_ORDERS.name, UNIQUE, "order_id"),
        Rule(207, TRADE_MART.name, NOT_NULL, "state_id"),
    )

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse)
        self.data_dir = data_dir

    def build_bronze(self, load: Load) -> list[Dataset]:
        extracts = read_inputs(self.warehouse.spark, self.data_dir, *_SOURCES)
        return [
            Dataset(table, with_run_id(df, load.only_run))
            for table, df in zip(RAW_TABLES, extracts)
        ]

    def build_silver(self, load: Load, bronze: Layer) -> list[Dataset]:
        customers, nations, orders, line_items = require_tables(bronze, *RAW_TABLES)
        nation_names = nations.selectExpr("n_nationkey AS c_nationkey", "n_name")
        dimension = lookup(customers, nation_names, ["c_nationkey"]).selectExpr(
            "c_custkey AS customer_id", "c_name AS name", "n_name AS state_id", "run_id"
        )
        deliveries = line_items.groupBy(col("l_orderkey").alias("order_id")).agg(
            F.max("l_shipdate").alias("delivered_on")
        )
        order_headers = orders.selectExpr(
            "o_orderkey AS order_id",
            "o_custkey AS customer_id",
            "o_orderdate AS datetime_order_placed",
            "run_id",
        )
        orders_with_delivery = order_headers.join(deliveries, "order_id", "left")
        facts = lookup(
            orders_with_delivery,
            dimension.select("customer_id", "state_id"),
            ["customer_id"],
            skewed_like=order_headers,
        )
        flagged_facts = facts.withColumn(
            "reason", when(isnull("state_id"), "no_nation")
        )
        return [
            Dataset(DIM_TRADE_CUSTOMER, dimension, merge_keys=["customer_id"]),
            Dataset(
                FCT_TRADE_ORDERS, flagged_facts, quarantine=QUARANTINED_TRADE_ORDERS
            ),
        ]

    def build_gold(self, load: Load, silver: Layer) -> list[Dataset]:
        (facts,) = require_tables(silver, FCT_TRADE_ORDERS)
        return [Dataset(TRADE_MART, count_by_day_and_state(facts, per=["run_id"]))]


def second_source_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trade system using the shared job template and return order counts by day and nation."""
    warehouse = Warehouse.scratch(spark)
    TradeOrdersJob(warehouse, data_dir).run()
    return warehouse.table(TRADE_MART).read().to(SALES)
