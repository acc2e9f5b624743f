"""Tests for how fact reloads, key repairs and cumulative mart refreshes affect the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stratamart.dimension.versions import get_extracted_states
from stratamart.facts.keys import repair_keys
from stratamart.facts.orders import get_orders_with_state
from stratamart.facts.reloads import fact_partition_replace
from stratamart.facts.retention import ORDER_ARCHIVE, expire_runs
from stratamart.marts.cumulative import CumulativeMart, mart_incremental_refresh
from stratamart.marts.sales import count_by_day_and_state
from stratamart.operators.frames import create_local_df
from stratamart.sources.extracts import read_inputs, collect_run_ids
from stratamart.storage.warehouse import DIM_CUSTOMER, FCT_ORDERS
from tests.brute_force import group_by
from tests.support import assert_same_rows, at, data_files, read_records, runs


@runs(fact_partition_replace)
def test_partition_replace_overwrites_only_pending_runs(result, data_dir):
    pending_run_ids = {
        run["run_id"] for run in read_records(data_dir, "etl_runs") if run["is_pending"]
    }
    current_versions = group_by(
        (
            row
            for row in read_records(data_dir, "stored_dim_customer")
            if row["is_current"]
        ),
        "id",
    )
    reloaded_facts = [
        order
        | {
            "customer_sur_id": max(
                group_by(current_versions[order["customer_id"]], "customer_sur_id"),
                default=None,
            )
        }
        for order in read_records(data_dir, "order_feed")
        if order["run_id"] in pending_run_ids
    ]
    unchanged_facts = [
        fact
        for fact in read_records(data_dir, "stored_fct_orders")
        if fact["run_id"] not in pending_run_ids
    ]

    assert all(
        [
            fact.pop("etl_inserted")
            for fact in result
            if fact["run_id"] in pending_run_ids
        ]
    )
    assert_same_rows(result, unchanged_facts + reloaded_facts)


def test_repair_rewrites_only_partitions_with_repairable_facts(spark, warehouse):
    def build_fact(run_id, customer_id, surrogate_key):
        values = {
            "run_id": run_id,
            "customer_id": customer_id,
            "customer_sur_id": surrogate_key,
        }
        return (
            dict.fromkeys(FCT_ORDERS.schema.names)
            | values
            | {"etl_inserted": at("2024-02-01")}
        )

    valid_from_by_key = {
        "old": at("2024-01-01"),
        "at load": at("2024-02-01"),
        "too new": at("2024-02-02"),
    }
    versions = [
        {"id": 1, "customer_sur_id": key, "valid_from": valid_from}
        for key, valid_from in valid_from_by_key.items()
    ]
    unchanged_facts = [
        build_fact("r1", 1, "old"),
        build_fact("r1", 2, "lost"),
        build_fact("r2", 2, None),
        build_fact("r2", 1, "too new"),
    ]
    table = warehouse.table(FCT_ORDERS)
    table.write(
        create_local_df(
            spark,
            [*unchanged_facts, build_fact("r1", 1, None), build_fact("r1", 1, "lost")],
            FCT_ORDERS.schema,
        )
    )
    r2_files_before = data_files(table.folders()["r2"])

    assert (
        repair_keys(
            table, create_local_df(spark, versions, DIM_CUSTOMER.schema)
        ).count()
        == 4
    )
    assert_same_rows(
        table.read(), unchanged_facts + [build_fact("r1", 1, "at load")] * 2
    )
    assert data_files(table.folders()["r2"]) == r2_files_before


def test_expire_runs_archives_old_facts_and_preserves_total_order_count(
    spark, warehouse, messy_dir
):
    facts_df, dim_df, runs_df = read_inputs(
        spark, messy_dir, "stored_fct_orders", "stored_dim_customer", "etl_runs"
    )
    warehouse.adopt({FCT_ORDERS: facts_df})
    # Three of the stored runs are complete, including the two oldest.
    oldest_run, second_oldest_run, *retained_runs = collect_run_ids(facts_df)
    assert expire_runs(warehouse, dim_df, runs_df, runs_kept=1) == [
        oldest_run,
        second_oldest_run,
    ]
    assert expire_runs(warehouse, dim_df, runs_df, runs_kept=1) == []
    assert (
        collect_run_ids(spark.table(warehouse.table(FCT_ORDERS).name)) == retained_runs
    )
    archived_count = (
        warehouse.table(ORDER_ARCHIVE).read().agg(F.sum("num_orders")).first()[0]
    )
    assert (
        archived_count + warehouse.table(FCT_ORDERS).read().count() == facts_df.count()
    )


def test_cumulative_mart_refresh_is_order_independent_and_idempotent(
    spark, warehouse, messy_dir
):
    orders_df, customers_df = read_inputs(
        spark, messy_dir, "order_feed", "customer_feed"
    )
    run_ids = collect_run_ids(orders_df)
    mart = CumulativeMart(warehouse)
    for batch_run_ids in (run_ids[:2], run_ids[3:], run_ids[2:3], run_ids[-1:]):
        mart.apply(
            orders_df.filter(col("run_id").isin(batch_run_ids)),
            get_extracted_states(customers_df),
        )
    assert_same_rows(mart.changes(), mart_incremental_refresh(spark, messy_dir))
    assert_same_rows(
        mart.mart.read(),
        count_by_day_and_state(
            get_orders_with_state(orders_df, customers_df, "delivered_on")
        ),
    )
