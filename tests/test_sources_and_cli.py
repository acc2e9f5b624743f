"""Tests for source schema enforcement, synthetic data generation and the warehouse CLI."""

from __future__ import annotations

from uuid import UUID

import pytest
from pyspark.errors import AnalysisException

from stratamart.cli import main
from stratamart.operators.frames import conform_to_schema
from stratamart.schemas import CUSTOMER_FEED, LONG, ORDER_FEED, TIME, schema
from stratamart.sources.synthetic import (
    ITEM_NAMES,
    STATE_CODES,
    generate_customers,
    generate_orders,
)
from tests.scenarios import customer, order, stored
from tests.support import assert_same_rows, at, collect_records, write_inputs

DECLARED_SCHEMA = schema(id=LONG, time=TIME)


def test_conform_reorders_and_upcasts_columns_and_converts_timestamps_to_utc(spark):
    df = spark.sql(
        "SELECT 'extra' AS note, TIMESTAMP '2024-03-10 02:30:00.25Z' AS time, 7 AS id"
    )
    assert conform_to_schema(df, DECLARED_SCHEMA).dtypes == [
        ("id", "bigint"),
        ("time", "timestamp_ntz"),
    ]
    assert conform_to_schema(df, DECLARED_SCHEMA).collect() == [
        (7, at("2024-03-10 02:30:00.25"))
    ]


def test_conform_rejects_missing_columns_and_string_timestamps(spark):
    with pytest.raises(ValueError, match="lacks the declared columns time"):
        conform_to_schema(spark.range(1), DECLARED_SCHEMA)
    with pytest.raises(AnalysisException):
        conform_to_schema(
            spark.sql("SELECT 7 AS id, '2024-03-10' AS time"), DECLARED_SCHEMA
        )


def test_synthetic_extracts_match_schemas_and_are_deterministic(spark):
    start = at("2024-05-01 08:00")
    customers = generate_customers(spark, start)
    orders = generate_orders(spark, start, count=500, customers=20)
    assert (customers.schema.toNullable(), orders.schema.toNullable()) == (
        CUSTOMER_FEED,
        ORDER_FEED,
    )
    assert {row["state_id"] for row in collect_records(customers)} == set(STATE_CODES)
    rows = collect_records(orders)
    assert len({UUID(row["order_id"]) for row in rows}) == 500
    assert {row["customer_id"] for row in rows} == set(range(20))
    assert {row["item_name"] for row in rows} == set(ITEM_NAMES)
    assert_same_rows(generate_orders(spark, start, count=500, customers=20), rows)


def test_warehouse_lifecycle_from_setup_to_teardown(spark, tmp_path, capsys):
    warehouse_args = ["--storage-path", str(tmp_path), "--database", "from_cli"]
    assert main(["setup", *warehouse_args]) == 0
    assert main(["demo", *warehouse_args, "--customers", "5", "--orders", "4321"]) == 0
    assert main(["status", *warehouse_args]) == 0
    assert "published" in capsys.readouterr().out
    assert main(["teardown", *warehouse_args]) == 0
    assert not spark.catalog.databaseExists("from_cli")
    assert (
        main(
            [
                "sql",
                *warehouse_args,
                "SELECT sum(num_orders) FROM from_cli_business.sales_mart",
            ]
        )
        == 0
    )
    assert "4321" in capsys.readouterr().out
    assert (
        main(["sql", *warehouse_args, "SELECT * FROM from_cli.dq_results LIMIT 1"]) == 0
    )
    assert "true" in capsys.readouterr().out


def test_exit_code_reports_validation_failure(spark, tmp_path, messy_dir):
    def build_args(database):
        return [
            "--storage-path",
            str(tmp_path / database),
            "--database",
            database,
            "--data-dir",
            messy_dir,
        ]

    assert main(["run", *build_args("gated"), "--run-id", "2024-03-13-14-20"]) == 1
    assert (
        main(["rollback", *build_args("gated")[:4], "--run-id", "2024-03-13-14-20"])
        == 0
    )
    assert spark.table("gated.run_log").isEmpty()
    assert main(["backfill", *build_args("gated")]) == 1
    assert main(["backfill", *build_args("ungated"), "--late-rows", "weave"]) == 0
    assert main(["catch-up", *build_args("quarantining")]) == 0


def test_run_blocked_by_corrupt_dimension_succeeds_after_repair(tmp_path, capsys):
    tables = {
        "stored_dim_customer": [stored(1, 5), stored(1, 4)],
        "customer_feed": [customer("r1", 2, 6)],
        "order_feed": [order("r1", "a", 1)],
        "etl_runs": [{"run_id": "r1", "is_pending": False}],
    }
    warehouse_args = [
        "--storage-path",
        str(tmp_path / "tables"),
        "--database",
        "repaired",
    ]
    input_args = ["--data-dir", write_inputs(tmp_path, tables)]
    assert main(["adopt", *warehouse_args, *input_args]) == 0
    assert main(["run", *warehouse_args, *input_args, "--run-id", "r1"]) == 1
    assert main(["repair", *warehouse_args]) == 0
    assert main(["run", *warehouse_args, *input_args, "--run-id", "r1"]) == 0
    assert main(["expire", *warehouse_args, *input_args, "--runs-kept", "0"]) == 0
    assert main(["superseded", *warehouse_args]) == 0
    # Only the expired facts are listed as superseded, because the facts that failed validation were never written.
    assert capsys.readouterr().out.count("fct_orders/data") == 1


def test_erasure_reports_superseded_data_still_containing_names(
    spark, tmp_path, capsys
):
    tables = {
        "customer_feed": [customer("r1", 1, 1) | {"last_name": "Lee"}],
        "order_feed": [order("r1", "a", 1), order("r1", "b", 2)],
        "erasure_requests": [{"customer_id": 1}],
    }
    warehouse_args = [
        "--storage-path",
        str(tmp_path / "tables"),
        "--database",
        "erased",
    ]
    input_args = ["--data-dir", write_inputs(tmp_path, tables)]
    assert (
        main(["release", *warehouse_args, *input_args])
        == main(["compact-bronze", *warehouse_args, "--retention-hours", "0"])
        == 0
    )
    assert capsys.readouterr().out == "Orders still waiting: 1\n"
    assert main(["erase", *warehouse_args, *input_args]) == 1
    assert capsys.readouterr().out.count("customer/data") == 2
    assert [
        spark.table(f"erased.{name}").first().last_name
        for name in ("customer", "dim_customer")
    ] == [None, None]


def test_stream_processes_existing_files_in_landing_directory(spark, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    generate_orders(
        spark, at("2024-05-01 08:00"), count=4321, customers=1
    ).write.parquet(landing_dir)
    assert (
        main(
            [
                "stream",
                "sessions",
                "--folder",
                str(tmp_path / "job"),
                "--landing",
                landing_dir,
            ]
        )
        == 0
    )
    assert "4321" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="needs --data-dir"):
        main(
            [
                "stream",
                "overdue",
                "--folder",
                str(tmp_path / "other"),
                "--landing",
                landing_dir,
            ]
        )


def test_queries_are_listed_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert (
        "sales_mart_etl: The main job: load every extracted run"
        in capsys.readouterr().out
    )


def test_query_writes_full_result(spark, tmp_path, small_dir):
    output_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "layer_reconciliation",
                "--data-dir",
                small_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert "in_step" in spark.read.parquet(output_dir).columns
