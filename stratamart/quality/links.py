"""Referential integrity checks: find foreign keys with no matching row in the referenced table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from stratamart.operators.frames import union_all
from stratamart.sources.extracts import read_inputs


def count_orphans_per_run(
    df: DataFrame, column: str, reference_df: DataFrame
) -> DataFrame:
    """Count total rows, nulls, orphan rows and distinct orphan values of `column` per run.

    An orphan is a non-null value missing from the single-column `reference_df`. Rows are pre-aggregated by run and
    value, so even a hot key contributes only one row per run to the join.
    """
    key_counts = df.groupBy("run_id", col(column).alias("value")).agg(
        count("*").alias("rows")
    )
    reference_keys = (
        reference_df.toDF("value").distinct().withColumn("is_known", lit(True))
    )
    return (
        key_counts.join(reference_keys, "value", "left")
        .withColumn("is_orphan", expr("value IS NOT NULL AND is_known IS NULL"))
        .groupBy("run_id")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
            expr("sum(if(is_orphan, rows, 0)) AS orphan_rows"),
            expr("count_if(is_orphan) AS orphan_values"),
        )
        .withColumn("success", col("orphan_rows") == 0)
    )


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan customer IDs, surrogate keys and state codes per run in the feeds and stored tables."""
    table_names = (
        "customer_feed",
        "order_feed",
        "stored_dim_customer",
        "stored_fct_orders",
        "state_codes",
    )
    tables = dict(zip(table_names, read_inputs(spark, data_dir, *table_names)))
    dimension = tables["stored_dim_customer"]
    state_codes = tables["state_codes"].select("state_id")
    foreign_keys = {
        ("order_feed", "customer_id"): dimension.select("id").union(
            tables["customer_feed"].select("id")
        ),
        ("stored_fct_orders", "customer_id"): dimension.select("id"),
        ("stored_fct_orders", "customer_sur_id"): dimension.select("customer_sur_id"),
        ("customer_feed", "state_id"): state_codes,
        ("stored_dim_customer", "state_id"): state_codes,
    }
    return union_all(
        count_orphans_per_run(tables[table], column, reference_df).select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for (table, column), reference_df in foreign_keys.items()
    )
