"""Tests for storing and summarizing data quality results."""

from __future__ import annotations

from stratamart.quality.results import (
    DQ_RESULTS,
    append_results_per_run,
    dq_checkpoint,
    summarize_rule_history,
    summarize_suite_results,
)
from stratamart.quality.rules import NOT_NULL, Rule, evaluate
from tests.support import write_inputs


def test_empty_dimension_passes_all_rules(spark, tmp_path):
    rules = [
        (1, "stored_dim_customer", "not_null", "id"),
        (2, "stored_dim_customer", "unique", "customer_sur_id"),
    ]
    rule_records = [
        dict(zip(["rule_id", "suite", "rule_kind", "checked_column"], rule))
        for rule in rules
    ]
    results = dq_checkpoint(
        spark, write_inputs(tmp_path, {"quality_rules": rule_records})
    )
    assert sorted(results.collect()) == [
        (rule_id, "all", *rest, 0, 0, 0, True) for rule_id, *rest in rules
    ]


def test_history_keeps_earlier_results_and_counts_revalidated_run_once(
    spark, warehouse
):
    def validate_and_summarize(values_sql):
        batches = {
            "feed": spark.sql(f"SELECT * FROM VALUES {values_sql} AS feed(run_id, id)")
        }
        append_results_per_run(
            warehouse, evaluate(spark, [Rule(1, "feed", NOT_NULL, "id")], batches)
        )
        return summarize_rule_history(results_table.read()).collect()

    results_table = warehouse.table(DQ_RESULTS)
    assert validate_and_summarize("('r1', NULL), ('r2', 7), ('r3', NULL)") == [
        (1, 3, 2, "r3", False, "r3", 1)
    ]
    assert validate_and_summarize("('r2', NULL), ('r4', 7)") == [
        (1, 4, 3, "r4", True, "r3", 3)
    ]
    assert len(results_table.partitions()) == results_table.read().count() == 5
    summary = summarize_suite_results(results_table.read()).select(
        "run_id", "unexpected_count", "is_latest"
    )
    assert sorted(summary.collect()) == [
        ("r1", 1, False),
        ("r2", 1, False),
        ("r3", 1, False),
        ("r4", 0, True),
    ]
