"""Tests for the sales mart job and its base class."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from stratamart.operators import skew
from stratamart.operators.frames import create_local_df
from stratamart.operators.upsert import MergeConflict
from stratamart.plans.history import HistoryJob
from stratamart.plans.load import RUN_LOG, require_tables
from stratamart.plans.rollback import etl_run_rollback, roll_back
from stratamart.plans.sales_mart import (
    ForwardOnlyJob,
    SalesMartJob,
    etl_run_outcomes,
    etl_validation_results,
    load_run,
    read_published_sales,
    sales_mart_etl,
    sales_mart_etl_ignore_late,
)
from stratamart.quality.gate import InvalidData
from stratamart.quality.results import DQ_RESULTS, get_latest_results
from stratamart.schemas import CUSTOMER_FEED, ORDER_FEED
from stratamart.sources.extracts import read_feeds, read_input, make_run_id
from stratamart.sources.synthetic import generate_customers, generate_orders
from stratamart.storage.warehouse import (
    CUSTOMER,
    DIM_CUSTOMER,
    FCT_ORDERS,
    LAYER_TABLES,
    ORDERS,
    SALES_MART,
    Warehouse,
)
from tests.brute_force import ReferenceJob, merge_forward
from tests.scenarios import customer, order, stored
from tests.support import assert_same_rows, at, read_records, runs


def create_job(warehouse, customers, orders):
    spark = warehouse.spark
    return SalesMartJob(
        warehouse,
        create_local_df(spark, customers, CUSTOMER_FEED),
        create_local_df(spark, orders, ORDER_FEED),
    )


def load_shop(data_dir, **options):
    table_names = ("stored_dim_customer", "customer_feed", "order_feed")
    return ReferenceJob(
        *(read_records(data_dir, name) for name in table_names), **options
    )


def sizes(warehouse):
    return [warehouse.table(table).read().count() for table in LAYER_TABLES]


@runs(sales_mart_etl)
def test_mart_matches_reference(result, data_dir):
    assert_same_rows(result, load_shop(data_dir).mart)


@runs(etl_run_outcomes)
def test_run_outcomes_match_reference(result, data_dir):
    assert_same_rows(result, load_shop(data_dir).log)


@runs(sales_mart_etl_ignore_late, on=("sample", "every_outcome", "empty"))
def test_mart_ignoring_late_rows_matches_reference(result, data_dir):
    assert_same_rows(result, load_shop(data_dir, merge=merge_forward).mart)


@runs(etl_validation_results, on=("sample", "every_outcome", "messy", "empty"))
def test_validation_results_match_reference(result, data_dir):
    expected = load_shop(data_dir).results
    latest_run_by_suite = {row["suite"]: row["run_id"] for row in expected}
    assert_same_rows(
        result,
        [
            row | {"is_latest": row["run_id"] == latest_run_by_suite[row["suite"]]}
            for row in expected
        ],
    )


@runs(etl_run_rollback, on=("sample", "every_outcome", "empty"))
def test_rollback_matches_reference(result, data_dir):
    reference = load_shop(data_dir, rolls_back=True)
    outcome_labels = {
        "published": "published",
        "customer": "rejected",
        "orders": "rejected",
        "merge": "conflict",
    }
    outcomes = {
        row["run_id"]: "stored" for row in read_records(data_dir, "stored_dim_customer")
    }
    outcomes |= {
        row["run_id"]: outcome_labels.get(row["outcome"], "rolled_back")
        for row in reference.log
    }
    element_counts = {
        (row["run_id"], row["suite"]): row["element_count"] for row in reference.results
    }
    expected = [
        {
            "run_id": run_id,
            "outcome": outcome,
            "bronze_orders": (
                element_counts[run_id, "orders"]
                if outcome in ("published", "conflict")
                else 0
            ),
            "fact_rows": (
                element_counts[run_id, "fct_orders"] if outcome == "published" else 0
            ),
            "dim_rows": sum(row["run_id"] == run_id for row in reference.dimension),
            "open_rows": sum(
                row["run_id"] == run_id and row["is_current"]
                for row in reference.dimension
            ),
        }
        for run_id, outcome in outcomes.items()
    ]
    assert_same_rows(result, expected)


def test_skewed_runs_publish_without_broadcasts_and_sample_each_input_once(
    warehouse, as_if_large, monkeypatch
):
    sampled_dfs = []
    original_sizing_sample = skew.sizing_sample
    monkeypatch.setattr(
        skew,
        "sizing_sample",
        lambda df: sampled_dfs.append(df) or original_sizing_sample(df),
    )
    dimension = [stored(key, 1) for key in range(20)] + [
        stored(0, day, is_current=False) for day in range(-60, 0)
    ]
    customers = [
        customer(f"r{day}", key, day, "AB"[key % 2] * 2)
        for day in (2, 3, 4)
        for key in range(0, 20, day)
    ]
    orders = [
        order(f"r{day}", f"{day}/{n}", n % 20 if n % 3 else 0)
        for day in (2, 3, 4)
        for n in range(150)
    ]
    warehouse.adopt(
        {DIM_CUSTOMER: create_local_df(warehouse.spark, dimension, DIM_CUSTOMER.schema)}
    )
    create_job(warehouse, customers, orders).run("r2", "r3", "r4")
    expected_mart = ReferenceJob(dimension, customers, orders).mart
    assert sum(row["num_orders"] for row in expected_mart) == len(orders)
    assert_same_rows(read_published_sales(warehouse), expected_mart)
    sampled_columns = [
        df.columns for df in sampled_dfs if df.sparkSession is warehouse.spark
    ]
    assert sampled_columns == [
        ["id", "customer_sur_id"],
        ["customer_id"],
        ["run_id", "customer_sur_id"],
    ]


@pytest.mark.parametrize("open_versions", [1, 4, 5, 100_000])
def test_each_rule_has_one_result_regardless_of_open_version_count(
    spark, warehouse, open_versions
):
    copy_index = explode(
        sequence(lit(1), when(col("id") == 2, open_versions).otherwise(1))
    )
    dimension = create_local_df(
        spark, [stored(1, 1), stored(2, 1)], DIM_CUSTOMER.schema
    ).withColumn("copy", copy_index)
    warehouse.adopt({DIM_CUSTOMER: dimension})
    create_job(warehouse, [], [order("r1", "a", 1)]).run("r1")
    assert sorted(
        row.rule_id for row in warehouse.table(DQ_RESULTS).read().collect()
    ) == [101, 102, 103, 104, 105]


@pytest.mark.parametrize("kind", [SalesMartJob, ForwardOnlyJob])
def test_closed_version_files_are_preserved_unless_version_is_replayed(
    spark, warehouse, kind
):
    def get_closed_files():
        return {
            file
            for file in warehouse.table(DIM_CUSTOMER).read().inputFiles()
            if "closed" in file
        }

    customers = [
        customer(run_id, 1, day)
        for run_id, day in [("r1", 1), ("r2", 2), ("r3", 3), ("r4", 2)]
    ]
    job = kind(
        warehouse,
        create_local_df(spark, customers, CUSTOMER_FEED),
        create_local_df(spark, [], ORDER_FEED),
    )
    job.run("r1", "r2")
    files_after_r2 = get_closed_files()
    job.run("r3")
    files_after_r3 = get_closed_files()
    assert files_after_r2 and files_after_r2 < files_after_r3
    job.run("r4")
    assert get_closed_files() == (
        files_after_r2 if kind is SalesMartJob else files_after_r3
    )
    expected = ReferenceJob(
        [], customers, [], **({} if kind is SalesMartJob else {"merge": merge_forward})
    ).dimension
    assert_same_rows(spark.table(warehouse.table(DIM_CUSTOMER).name), expected)


def test_rollback_rejects_run_loaded_by_history_job(spark, warehouse):
    source_job = create_job(
        warehouse, [customer("r1", 1, 1), customer("r2", 1, 2)], [order("r2", "a", 1)]
    )
    HistoryJob(warehouse, source_job.customers, source_job.orders).run("r1", "r2")
    with pytest.raises(ValueError, match="woven"):
        roll_back(warehouse, "r2")
    assert sizes(warehouse) == [2, 1, 2, 1, 1]


@runs(etl_run_outcomes, on=["every_outcome"])
def test_each_failure_type_stops_only_its_own_run(result, data_dir):
    run_log = sorted(result, key=lambda row: row["run_id"])
    assert [row["outcome"] for row in run_log] == [
        *["published", "customer", "orders", "merge", "merge"],
        *["fct_orders", "sales_mart", "fct_orders", "published", "published"],
    ]
    assert run_log == load_shop(data_dir).log


def test_backfill_resumed_after_crash_matches_uninterrupted_backfill(
    spark, warehouse, every_outcome_dir, as_if_large
):
    class CrashingJob(SalesMartJob):
        def build_gold(self, load, silver):
            if "r07" in load.run_ids:
                raise RuntimeError("The cluster went away")
            return super().build_gold(load, silver)

    warehouse.adopt(
        {DIM_CUSTOMER: read_input(spark, every_outcome_dir, "stored_dim_customer")}
    )
    crashing_job = CrashingJob(warehouse, *read_feeds(spark, every_outcome_dir))
    with pytest.raises(RuntimeError):
        crashing_job.backfill(crashing_job.extracted_runs(), runs_per_load=5)

    job = SalesMartJob(warehouse, *read_feeds(spark, every_outcome_dir))
    reference = load_shop(every_outcome_dir)
    assert job.backfill(job.extracted_runs()) == {
        row["run_id"]: row["outcome"] for row in reference.log[5:]
    }
    assert_same_rows(warehouse.table(DIM_CUSTOMER).read(), reference.dimension)
    assert_same_rows(read_published_sales(warehouse), reference.mart)
    assert job.backfill(job.extracted_runs()) == {}


def test_resumed_backfill_does_not_merge_conflicting_run_after_later_runs(
    warehouse, monkeypatch
):
    customers = [
        customer("r1", 1, 6),
        customer("r1", 1, 7),
        customer("r2", None, 8),
        customer("r3", 1, 9),
    ]
    warehouse.adopt(
        {
            DIM_CUSTOMER: create_local_df(
                warehouse.spark, [stored(1, 5)], DIM_CUSTOMER.schema
            )
        }
    )
    job = create_job(warehouse, customers, [])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job, "build_gold", lambda *_: 1 / 0)
        job.backfill(job.extracted_runs())

    job.backfill(job.extracted_runs())
    assert_same_rows(
        warehouse.table(DIM_CUSTOMER).read(),
        ReferenceJob([stored(1, 5)], customers, []).dimension,
    )
    run_log = warehouse.table(RUN_LOG).read().orderBy("run_id").collect()
    outcomes = [(row.outcome, row.row_counts[DIM_CUSTOMER.name]) for row in run_log]
    assert outcomes == [("merge", 1), ("customer", 1), ("published", 2)]


def test_synthetic_runs_produce_expected_row_counts(spark, warehouse):
    warehouse.create()
    for num_runs, start in enumerate(
        [at("2024-05-01 08:00"), at("2024-05-02 08:00")], start=1
    ):
        SalesMartJob(
            warehouse, generate_customers(spark, start), generate_orders(spark, start)
        ).run(make_run_id(start))
        assert sizes(warehouse) == [
            1_000 * num_runs,
            10_000 * num_runs,
            1_000 * num_runs,
            10_000 * num_runs,
            59 * num_runs,
        ]
        assert (
            spark.table(f"{warehouse.database}.dim_customer")
            .filter("is_current")
            .count()
            == 1_000
        )
        daily_totals = (
            spark.table(warehouse.view_name)
            .groupBy("delivery_date")
            .agg(count("*"), F.sum("num_orders"))
        )
        assert daily_totals.collect() == [(start.date(), 59, 10_000)]


def test_reloading_run_overwrites_its_rows(warehouse):
    customers = [customer("r1", 1, 1), customer("r1", 2, 1, "BB")]
    create_job(warehouse, customers, [order("r1", "a", 1), order("r1", "b", 2)]).run(
        "r1"
    )
    create_job(warehouse, customers, [order("r1", "b", 2)]).run("r1")
    assert sizes(warehouse) == [2, 1, 2, 1, 1]
    create_job(warehouse, customers, []).run("r1")
    assert sizes(warehouse) == [2, 0, 2, 0, 0]
    assert warehouse.table(DQ_RESULTS).read().count() == 3 * 5


def test_failed_bronze_validation_runs_both_suites_and_publishes_nothing(warehouse):
    orders = [order("r1", "a", 1), order("r1", "a", 1), order("r1", None, 1)]
    job = create_job(warehouse, [customer("r1", None, 1)], orders)
    with pytest.raises(InvalidData, match="Dataset customer of run r1"):
        job.run("r1")
    assert sizes(warehouse) == [0, 0, 0, 0, 0]
    count_columns = ["element_count", "missing_count", "unexpected_count"]
    results = get_latest_results(warehouse, 5).select(
        "suite", *count_columns, "success"
    )
    assert results.collect() == [
        ("customer", 1, 1, 1, False),
        ("orders", 3, 1, 2, False),
    ]


def test_ambiguous_merge_raises_and_keeps_bronze_rows(warehouse):
    job = create_job(
        warehouse,
        [customer("r1", 1, 1), customer("r2", 1, 2), customer("r2", 1, 3)],
        [],
    )
    job.run("r1")
    with pytest.raises(MergeConflict):
        job.run("r2")
    assert sizes(warehouse) == [3, 0, 1, 0, 0]


def test_invalid_dimension_is_not_published(warehouse):
    warehouse.adopt(
        {
            DIM_CUSTOMER: create_local_df(
                warehouse.spark, [stored(None, 1)], DIM_CUSTOMER.schema
            )
        }
    )
    with pytest.raises(InvalidData, match="dim_customer"):
        create_job(warehouse, [customer("r1", 1, 2)], [order("r1", "a", 1)]).run("r1")
    assert sizes(warehouse) == [1, 1, 1, 0, 0]
    assert sorted(
        row.rule_id for row in warehouse.table(DQ_RESULTS).read().collect()
    ) == [101, 102, 103, 104]


def test_invalid_facts_do_not_overwrite_published_facts(spark, warehouse):
    create_job(warehouse, [customer("r1", 1, 2)], [order("r1", "a", 1)]).run("r1")
    with pytest.raises(InvalidData, match="fct_orders"):
        create_job(warehouse, [customer("r1", 1, 1)], [order("r1", "b", 1)]).run("r1")
    assert [
        row.order_id for row in spark.table(warehouse.table(FCT_ORDERS).name).collect()
    ] == ["a"]


def test_rollback_removes_run_data_and_allows_reload(spark, warehouse):
    initial_customer = customer("r1", 1, 2)
    orders = [order("r1", "a", 1), order("r2", "b", 1)]
    late_row_job = create_job(
        warehouse, [initial_customer, customer("r2", 1, 1)], orders
    )
    assert late_row_job.backfill(["r1", "r2"]) == {
        "r1": "published",
        "r2": "fct_orders",
    }
    with pytest.raises(ValueError, match="build on r1"):
        roll_back(warehouse, "r1")
    roll_back(warehouse, "r2")
    roll_back(warehouse, "r2")
    assert sizes(warehouse) == [1, 1, 1, 1, 1]

    corrected = [initial_customer, customer("r2", 1, 3, "BB")]
    assert create_job(warehouse, corrected, orders).backfill(["r1", "r2"]) == {
        "r2": "published"
    }
    assert_same_rows(
        spark.table(warehouse.table(DIM_CUSTOMER).name),
        ReferenceJob([], corrected, orders).dimension,
    )
    roll_back(warehouse, "r2")
    roll_back(warehouse, "r1")
    assert [
        spark.table(warehouse.table(table).name).count() for table in LAYER_TABLES
    ] == [0, 0, 0, 0, 0]


def test_heavily_duplicated_keys_fail_runs_without_join_explosion(spark, warehouse):
    def replicate_rows(rows, schema):
        copy_index = explode(sequence(lit(1), lit(100_000))).alias("copy")
        return create_local_df(spark, rows, schema).select("*", copy_index)

    customers = replicate_rows(
        [customer("r1", 1, 1), customer("r2", 1, 1)], CUSTOMER_FEED
    )
    orders = replicate_rows([order("r1", None, 1)], ORDER_FEED).withColumn(
        "order_id", col("copy").cast("string")
    )
    assert SalesMartJob(warehouse, customers, orders).backfill(["r1", "r2"]) == {
        "r1": "fct_orders",
        "r2": "merge",
    }
    assert get_latest_results(warehouse).select(
        "suite", "unexpected_count"
    ).collect() == [("fct_orders", 10**10)]


def test_load_run_needs_only_path_database_and_run_id(
    spark, tmp_path, every_outcome_dir
):
    with pytest.raises(InvalidData, match="sales_mart"):
        load_run(spark, every_outcome_dir, str(tmp_path), "one_run", "r01")
    warehouse = Warehouse(spark, str(tmp_path), "one_run")
    partitions = [
        warehouse.table(table).partitions()
        for table in (CUSTOMER, ORDERS, FCT_ORDERS, SALES_MART)
    ]
    assert partitions == [["r01"], ["r01"], ["r01"], []]


def test_require_tables_raises_on_missing_input(spark):
    with pytest.raises(ValueError, match="missing: orders; given: customer"):
        require_tables({"customer": spark.range(1)}, CUSTOMER, ORDERS)


def test_job_rejects_extract_with_missing_column(spark, warehouse, small_dir):
    customers, orders = read_feeds(spark, small_dir)
    with pytest.raises(ValueError, match="item_name"):
        SalesMartJob(warehouse, customers, orders.drop("item_name"))
