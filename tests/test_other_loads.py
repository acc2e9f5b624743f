"""Tests for the warehouse state after single-layer, history, catch-up and trade loads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import input_file_name, lit

from stratamart.dimension.history import HISTORY_COLUMNS, rebuild_history
from stratamart.operators.frames import create_local_df
from stratamart.plans.catch_up import (
    QUARANTINED_CUSTOMERS,
    QUARANTINED_ORDERS,
    CatchUpJob,
)
from stratamart.plans.history import HistoryJob, StopRequested, load_side_by_side
from stratamart.plans.load import RUN_LOG
from stratamart.plans.release import ReleasingJob, get_held_orders
from stratamart.plans.sales_mart import SalesMartJob, read_published_sales
from stratamart.plans.single_layers import (
    bronze_layer_load,
    load_bronze,
    load_gold,
    load_silver,
)
from stratamart.plans.trade_orders import (
    DIM_TRADE_CUSTOMER,
    FCT_TRADE_ORDERS,
    QUARANTINED_TRADE_ORDERS,
    TradeOrdersJob,
)
from stratamart.quality.orders import (
    ACCEPTED_ORDERS,
    REJECTED_ORDERS,
    quarantine,
    with_rejection_reasons,
)
from stratamart.quality.results import DQ_RESULTS
from stratamart.schemas import CUSTOMER_FEED, ORDER_FEED
from stratamart.session import temporary_settings
from stratamart.sources.extracts import read_feeds, read_inputs
from stratamart.storage.warehouse import (
    CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    ORDERS,
    SALES_MART,
    Warehouse,
)
from tests.brute_force import ReferenceJob, group_by, version_key
from tests.scenarios import customer, order, stored
from tests.support import assert_same_rows, data_files, read_records, runs


def create_job(job_class, warehouse, customers, orders):
    spark = warehouse.spark
    return job_class(
        warehouse,
        create_local_df(spark, customers, CUSTOMER_FEED),
        create_local_df(spark, orders, ORDER_FEED),
    )


def get_run_ids_passing_bronze(data_dir):
    run_log = ReferenceJob(
        [],
        read_records(data_dir, "customer_feed"),
        read_records(data_dir, "order_feed"),
    ).log
    return {
        row["run_id"] for row in run_log if row["outcome"] not in ("customer", "orders")
    }


@runs(bronze_layer_load)
def test_bronze_load_returns_orders_from_passing_runs(result, data_dir):
    passing_run_ids = get_run_ids_passing_bronze(data_dir)
    load_times = {row.pop("etl_inserted") for row in result}
    assert len(load_times) <= 1 and None not in load_times
    assert_same_rows(
        result,
        [
            order
            for order in read_records(data_dir, "order_feed")
            if order["run_id"] in passing_run_ids
        ],
    )


def test_bronze_reload_changes_only_load_time(spark, warehouse, small_dir):
    job = SalesMartJob(warehouse, *read_feeds(spark, small_dir))
    passing_run_ids = get_run_ids_passing_bronze(small_dir)
    load_times = []
    for _ in range(2):
        load_bronze(job, job.extracted_runs())
        expected = [
            row
            for row in read_records(small_dir, "customer_feed")
            if row["run_id"] in passing_run_ids
        ]
        assert_same_rows(
            warehouse.table(CUSTOMER).read().drop("etl_inserted"), expected
        )
        load_times.append(warehouse.table(ORDERS).read().first().etl_inserted)
    assert load_times[0] < load_times[1]
    assert warehouse.table(DQ_RESULTS).read().count() == 2 * 2 * len(
        job.extracted_runs()
    )


def test_silver_load_writes_one_dimension_snapshot_and_one_fact_partition(
    spark, warehouse, messy_dir
):
    customers, orders = read_feeds(spark, messy_dir)
    with pytest.raises(ValueError, match="missing: customer"):
        load_silver(warehouse, {"orders": orders}, "first")
    load_silver(warehouse, {"customer": customers, "orders": orders}, "first")
    assert [snapshot.label for snapshot in warehouse.table(DIM_CUSTOMER).history()] == [
        "first"
    ]
    assert warehouse.table(FCT_ORDERS).partitions() == ["first"]
    assert {row.suite for row in warehouse.table(DQ_RESULTS).read().collect()} == {
        "dim_customer",
        "fct_orders",
    }


def test_gold_load_publishes_only_runs_without_a_null_state(spark, warehouse):
    dimension = spark.sql(
        "SELECT 'k' AS customer_sur_id, 'AA' AS state_id, true AS is_current"
    )
    facts = spark.sql(
        "SELECT *, CAST(NULL AS TIMESTAMP_NTZ) AS delivered_on "
        "FROM VALUES ('good', 'k'), ('bad', 'k'), ('bad', NULL) AS t(run_id, customer_sur_id)"
    )
    with pytest.raises(ValueError, match="missing: dim_customer"):
        load_gold(warehouse, {"fct_orders": facts})
    sales = load_gold(warehouse, {"dim_customer": dimension, "fct_orders": facts})
    assert sorted(sales.select("run_id", "published").collect()) == [
        ("bad", False),
        ("bad", False),
        ("good", True),
    ]
    assert read_published_sales(warehouse).collect() == [("good", None, "AA", 1)]


def test_restart_retries_interrupted_runs_and_skips_completed_runs(
    spark, warehouse, messy_dir
):
    feeds = read_feeds(spark, messy_dir)
    baseline_job = HistoryJob(Warehouse.scratch(spark), *feeds)
    run_ids = baseline_job.extracted_runs()
    baseline_job.backfill(run_ids)

    HistoryJob(warehouse, *feeds).backfill(run_ids[:3])
    completed_run_files = data_files(warehouse.root / FCT_ORDERS.name)
    with pytest.raises(StopRequested):
        HistoryJob(warehouse, *feeds, should_stop=lambda: True).backfill(run_ids)
    assert warehouse.table(RUN_LOG).partitions() == run_ids[:3]
    assert data_files(warehouse.root / FCT_ORDERS.name) == completed_run_files

    warehouse.drop()
    restarted = Warehouse(spark, warehouse.root.path, warehouse.database)
    assert list(HistoryJob(restarted, *feeds).backfill(run_ids)) == run_ids[3:]
    assert completed_run_files < data_files(restarted.root / FCT_ORDERS.name)
    for table in (DIM_CUSTOMER, FCT_ORDERS, SALES_MART):
        assert_same_rows(
            *(
                wh.table(table).read().drop("etl_inserted")
                for wh in (restarted, baseline_job.warehouse)
            )
        )


def test_concurrent_loads_lose_no_rows_and_commit_atomically(
    spark, warehouse, small_dir
):
    warehouse.create()
    job = HistoryJob(warehouse, *read_feeds(spark, small_dir))
    run_ids = job.extracted_runs()
    empty_dimension = warehouse.table(DIM_CUSTOMER).read()
    expected_counts = set(job.orders.groupBy("run_id").count().collect())
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            load_side_by_side, job, run_ids[:4], run_ids[4:8], run_ids[8:]
        )
        while not future.done():
            violations_sql = f"SELECT id FROM {warehouse.database}.dim_customer GROUP BY id HAVING count_if(is_current) != 1"
            assert spark.sql(violations_sql).collect() == []
            facts = spark.table(f"{warehouse.database}.fct_orders")
            assert set(facts.groupBy("run_id").count().collect()) <= expected_counts
    future.result()

    expected_history = rebuild_history(
        empty_dimension, job.customers, ["run_id", "state_id"]
    ).select(*HISTORY_COLUMNS)
    assert_same_rows(
        spark.table(f"{warehouse.database}.dim_customer").select(*HISTORY_COLUMNS),
        expected_history,
    )
    assert (
        set(warehouse.table(FCT_ORDERS).read().groupBy("run_id").count().collect())
        == expected_counts
    )


@pytest.mark.parametrize(
    "loads", [(["r1", "r2"], ["r3"]), (["r3"], ["r1", "r2"]), (["r2"], ["r3"], ["r1"])]
)
def test_facts_are_independent_of_load_order(warehouse, loads):
    customers = [
        customer("r1", 1, 1, "AA"),
        customer("r3", 1, 3, "CC"),
        customer("r2", 2, 2, "BB"),
    ]
    orders = [
        order(run_id, f"{run_id}/{key}", key)
        for run_id in ("r1", "r2", "r3")
        for key in (1, 2)
    ]
    for run_ids in loads:
        create_job(HistoryJob, warehouse, customers, orders).backfill(run_ids)
    r1_key, r3_key, r2_key = (
        version_key(row["id"], row["datetime_updated"]) for row in customers
    )
    surrogate_keys = dict(
        warehouse.table(FCT_ORDERS)
        .read()
        .select("order_id", "customer_sur_id")
        .collect()
    )
    assert surrogate_keys == {
        "r1/1": r1_key,
        "r1/2": None,
        "r2/1": r1_key,
        "r2/2": r2_key,
        "r3/1": r3_key,
        "r3/2": r2_key,
    }
    run_states = set(
        read_published_sales(warehouse).select("run_id", "state_id").collect()
    )
    assert run_states == {
        ("r1", "AA"),
        ("r1", None),
        ("r2", "AA"),
        ("r2", "BB"),
        ("r3", "CC"),
        ("r3", "BB"),
    }


def test_load_recomputes_surrogate_keys_when_concurrent_load_publishes_first(
    warehouse, monkeypatch
):
    extracts = [customer("r1", 1, 1), customer("r2", 2, 2)], [order("r2", "a", 1)]
    job = create_job(HistoryJob, warehouse, *extracts)

    def build_gold_after_backfill(load, silver):
        create_job(HistoryJob, warehouse, *extracts).backfill(["r1"])
        return HistoryJob.build_gold(job, load, silver)

    monkeypatch.setattr(job, "build_gold", build_gold_after_backfill)
    job.backfill(["r2"])
    assert read_published_sales(warehouse).select("run_id", "state_id").collect() == [
        ("r2", "AA")
    ]


def test_held_orders_are_published_exactly_once_when_customer_state_arrives(warehouse):
    def get_published_and_held_orders():
        facts = (
            warehouse.table(FCT_ORDERS).read().select("order_id", "run_id").collect()
        )
        return sorted(facts), sorted(
            row.order_id for row in get_held_orders(warehouse).collect()
        )

    customers = [
        customer("r1", 2, 5, None),
        customer("r2", 2, 1, "BB"),
        customer("r3", 3, 1, "CC"),
    ]
    orders = [
        order("r1", "a", 1),
        order("r1", "b", 2),
        order("r1", "c", None),
        *[order("r1", "d", 3)] * 2,
    ]
    warehouse.adopt(
        {
            DIM_CUSTOMER: create_local_df(
                warehouse.spark, [stored(1, 1)], DIM_CUSTOMER.schema
            )
        }
    )
    job = create_job(ReleasingJob, warehouse, customers, orders)
    job.run("r1", "r2")
    assert get_published_and_held_orders() == (
        [("a", "r1"), ("b", "r2")],
        ["c", "d", "d"],
    )
    for _ in range(2):
        job.run("r3")
        assert get_published_and_held_orders() == (
            [("a", "r1"), ("b", "r2"), ("d", "r3"), ("d", "r3")],
            ["c"],
        )
        sales = read_published_sales(warehouse).drop("deliver_date")
        assert sorted(sales.collect()) == [
            ("r1", "AA", 1),
            ("r2", "BB", 1),
            ("r3", "CC", 2),
        ]


def test_customer_state_lookup_is_distributed_across_tasks(
    spark, warehouse, monkeypatch
):
    run_ids = ["r1", "r2", "r3", "r4"]
    dimension = [stored(key, 1) for key in range(2000)]
    warehouse.adopt(
        {DIM_CUSTOMER: create_local_df(spark, dimension, DIM_CUSTOMER.schema)}
    )
    job = create_job(
        ReleasingJob, warehouse, [customer(run_id, 1, 2) for run_id in run_ids], []
    )
    rows_per_task = []

    def build_gold_spy(load, silver):
        rows_per_task.extend(
            n
            for _, n in silver[DIM_CUSTOMER.name]
            .groupBy(input_file_name())
            .count()
            .collect()
        )
        return ReleasingJob.build_gold(job, load, silver)

    monkeypatch.setattr(job, "build_gold", build_gold_spy)
    one_run_per_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "160k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with temporary_settings(spark, one_run_per_partition_conf):
        job.run(*run_ids)
    assert sum(rows_per_task) == len(run_ids) * len(dimension)
    assert max(rows_per_task) <= 2 * len(dimension)


def test_catch_up_breaks_ties_by_state_not_name(warehouse):
    tied_customers = [
        customer("r1", 1, 1, "AA") | {"first_name": "Zoe"},
        customer("r1", 1, 1, "ZZ") | {"first_name": "Ann"},
    ]
    create_job(CatchUpJob, warehouse, tied_customers, [order("r1", "a", 1)]).run(
        "catch-up"
    )
    assert [row.state_id for row in read_published_sales(warehouse).collect()] == ["ZZ"]


def test_catch_up_reconciles_order_counts_and_records_quarantine_reasons(
    spark, warehouse, messy_dir
):
    CatchUpJob(warehouse, *read_feeds(spark, messy_dir)).run("catch-up")
    orders = read_records(messy_dir, "order_feed")
    reason_counts = dict(
        warehouse.table(QUARANTINED_ORDERS).read().groupBy("reason").count().collect()
    )
    assert reason_counts.pop("null_order_id") == sum(
        order["order_id"] is None for order in orders
    )
    assert set(reason_counts) == {"null_customer_id", "customer_without_state"}
    assert warehouse.table(FCT_ORDERS).read().count() + sum(
        reason_counts.values()
    ) == len(group_by(orders, "order_id"))

    expected_reasons = (
        ",".join(
            f"null_{name}"
            for name in ("id", "state_id", "datetime_updated")
            if row[name] is None
        )
        for row in read_records(messy_dir, "customer_feed")
    )
    quarantined = warehouse.table(QUARANTINED_CUSTOMERS).read().select("reason")
    assert_same_rows(
        quarantined, [{"reason": reason} for reason in expected_reasons if reason]
    )


def test_accepted_and_rejected_orders_reconcile_with_feed_after_each_load(
    spark, warehouse, messy_dir
):
    orders, *customer_dfs = read_inputs(
        spark, messy_dir, "order_feed", "customer_feed", "stored_dim_customer"
    )
    for validated_orders in (
        with_rejection_reasons(orders, *customer_dfs),
        orders.withColumn("reasons", lit("")),
    ):
        quarantine(warehouse, validated_orders)
        accepted, rejected = (
            spark.table(warehouse.table(table).name)
            for table in (ACCEPTED_ORDERS, REJECTED_ORDERS)
        )
        assert_same_rows(accepted.unionByName(rejected.drop("reasons")), orders)


def test_trade_job_quarantines_rejected_orders_and_keeps_one_row_per_customer(
    warehouse, messy_dir
):
    job = TradeOrdersJob(warehouse, messy_dir)
    job.run("first")
    job.run("second")
    loaded = warehouse.table(FCT_TRADE_ORDERS).read(["second"])
    quarantined = warehouse.table(QUARANTINED_TRADE_ORDERS).read(["second"])
    assert (
        0
        < quarantined.count()
        == len(read_records(messy_dir, "orders")) - loaded.count()
    )
    customer_counts = (
        warehouse.table(DIM_TRADE_CUSTOMER).read().groupBy("run_id").count()
    )
    assert customer_counts.collect() == [
        ("second", len(read_records(messy_dir, "customer")))
    ]
    with pytest.raises(ValueError, match="one run at a time"):
        job.load(["third", "fourth"])
