"""Item dimension, derived from orders because the source system provides no item extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stratamart.functions.text import normalize_text
from stratamart.operators.frames import union_all
from stratamart.schemas import LONG, TEXT, TIME, schema
from stratamart.sources.extracts import read_inputs
from stratamart.storage.warehouse import Snapshotted, Warehouse

DIM_ITEM = Snapshotted(
    "dim_item",
    schema(
        item_id=TEXT,
        item_name=TEXT,
        name_count=LONG,
        order_rows=LONG,
        first_placed=TIME,
        last_placed=TIME,
    ),
)


def build_item_catalog(orders: DataFrame) -> DataFrame:
    """Return each item's most frequent name, distinct name count, order row count, and first and last order times.

    Names are compared ignoring case and surrounding whitespace. Ties go to the name that sorts first.
    """
    name_stats = (
        orders.filter("item_id IS NOT NULL")
        .groupBy("item_id", normalize_text("item_name").alias("name"))
        .agg(
            count("*").alias("rows"),
            F.min("datetime_order_placed").alias("first"),
            F.max("datetime_order_placed").alias("last"),
        )
    )
    return name_stats.groupBy("item_id").agg(
        expr(
            "min_by(name, struct(-rows, name)) FILTER (WHERE name IS NOT NULL) AS item_name"
        ),
        count("name").alias("name_count"),
        F.sum("rows").alias("order_rows"),
        F.min("first").alias("first_placed"),
        F.max("last").alias("last_placed"),
    )


def dim_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an item dimension with one canonical name per item, built from the order feed and stored fact table."""
    orders = union_all(read_inputs(spark, data_dir, "order_feed", "stored_fct_orders"))
    return Warehouse.scratch(spark).table(DIM_ITEM).write(build_item_catalog(orders))
