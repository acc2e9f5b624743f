"""Pre-publish quality gate: run validation suites, store the results and report failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stratamart.operators.frames import create_local_df
from stratamart.quality.results import DQ_RESULTS, append_results
from stratamart.quality.rules import NOT_NULL, RESULT, UNIQUE, Rule, evaluate
from stratamart.storage.snapshots import Audit
from stratamart.storage.warehouse import Warehouse

# Rules that the five layer tables must pass before they are published.
LAYER_RULES = (
    Rule(101, "customer", NOT_NULL, "id"),
    Rule(102, "orders", UNIQUE, "order_id"),
    Rule(103, "dim_customer", NOT_NULL, "id"),
    Rule(104, "fct_orders", UNIQUE, "order_id"),
    Rule(105, "sales_mart", NOT_NULL, "state_id"),
)

_EMPTY_BATCH_RESULT = {
    "element_count": 0,
    "missing_count": 0,
    "unexpected_count": 0,
    "success": True,
}


class InvalidData(Exception):
    """Raised when a dataset fails a quality rule and is not published."""

    def __init__(self, dataset: str, run_id: str):
        super().__init__(
            f"Dataset {dataset} of run {run_id} broke a quality rule; see table {DQ_RESULTS.name}"
        )
        self.dataset = dataset
        self.run_id = run_id


class QualityGate:
    """Context manager that validates datasets against `rules` and stores all results on exit, even after an error."""

    def __init__(self, warehouse: Warehouse, rules: Sequence[Rule] = LAYER_RULES):
        self.warehouse = warehouse
        self.rules = rules
        self.results: list[dict[str, Any]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self.results:
            append_results(
                self.warehouse,
                create_local_df(self.warehouse.spark, self.results, RESULT).coalesce(1),
            )

    def guards(self, dataset: str) -> bool:
        """Return whether any rule applies to the dataset."""
        return any(rule.suite == dataset for rule in self.rules)

    def row_counts(self, run_id: str) -> dict[str, int]:
        """Return the row count of each dataset validated for a run."""
        return {
            result["suite"]: result["element_count"]
            for result in self.results
            if result["run_id"] == run_id
        }

    def check(
        self, datasets: Mapping[str, DataFrame], run_ids: Sequence[str]
    ) -> dict[str, InvalidData]:
        """Validate the datasets per run. For each failed run, return an error naming its first failing dataset."""
        rules = [rule for name in datasets for rule in self.rules if rule.suite == name]
        if not rules or not run_ids:
            return {}
        batches = {
            name: df.filter(col("run_id").isin(*run_ids))
            for name, df in datasets.items()
        }
        # Safe to collect: at most one row per rule and run.
        rule_results = {
            (row.rule_id, row.run_id): row
            for row in evaluate(self.warehouse.spark, rules, batches).collect()
        }
        failures: dict[str, InvalidData] = {}
        for run_id in run_ids:
            for rule in rules:
                row = rule_results.get((rule.rule_id, run_id))
                self.results.append(
                    row.asDict()
                    if row
                    else {**asdict(rule), "run_id": run_id, **_EMPTY_BATCH_RESULT}
                )
                if row and not row.success:
                    failures.setdefault(run_id, InvalidData(rule.suite, run_id))
        return failures

    def audit(self, dataset: str, run_id: str) -> Audit:
        """Return a callback that validates an entire staged table for one run and raises `InvalidData` on failure."""

        def validate_staged(df: DataFrame) -> None:
            failures = self.check(
                {dataset: df.withColumn("run_id", lit(run_id))}, [run_id]
            )
            if failures:
                raise failures[run_id]

        return validate_staged
