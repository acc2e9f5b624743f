"""Tools for maintaining data quality rules: failure diagnostics and suggestions for rules to add or review."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    when,
)

from stratamart.operators.frames import create_local_df, union_all
from stratamart.quality.profiles import column_profile
from stratamart.quality.results import CHECKED_INPUTS, CHECKED_WHOLE, read_suites
from stratamart.quality.rules import (
    NOT_NULL,
    UNIQUE,
    Rule,
    batch_id_column,
    value_counts,
)
from stratamart.schemas import LONG, TEXT, schema
from stratamart.sources.extracts import read_input

_REPEATED_VALUE_SCHEMA = schema(
    rule_id=LONG, run_id=TEXT, repeated_value=TEXT, row_count=LONG
)


def find_top_duplicates(
    spark: SparkSession,
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    full_table_suites: Collection[str] = (),
    top_n: int = 20,
) -> DataFrame:
    """Return the `top_n` most frequent duplicate values, as strings, for each uniqueness rule and failing batch."""
    duplicate_dfs = [
        value_counts(
            tables[rule.suite],
            batch_id_column(rule.suite, full_table_suites),
            rule.checked_column,
        )
        .filter("value IS NOT NULL AND copies > 1")
        .selectExpr("run_id", "string(value) AS repeated_value", "copies AS row_count")
        .withColumn("rule_id", lit(rule.rule_id))
        for rule in rules
        if rule.rule_kind == UNIQUE
    ]
    # Filtering on row_number lets Spark keep only each task's top N rows per batch before the shuffle.
    rank = row_number().over(
        Window.partitionBy("rule_id", "run_id").orderBy(
            desc("row_count"), "repeated_value"
        )
    )
    return (
        union_all([create_local_df(spark, [], _REPEATED_VALUE_SCHEMA), *duplicate_dfs])
        .select(
            "rule_id", "run_id", rank.alias("value_rank"), "repeated_value", "row_count"
        )
        .filter(col("value_rank") <= top_n)
    )


def suggest_rules(profiles: DataFrame, rule_config: DataFrame) -> DataFrame:
    """Evaluate every candidate rule against the `column_profile` output and recommend an action.

    `advice` is 'add' for an unconfigured rule that passed in every run, 'review' for a configured rule that never
    passed, and 'keep' for the other configured rules. All remaining candidates are omitted.
    """
    checks_expr = f"stack(2, '{NOT_NULL}', null_count = 0, '{UNIQUE}', top_count <= 1) AS (rule_kind, holds)"
    rule_keys = ["suite", "rule_kind", "checked_column"]
    configured_rules = (
        rule_config.select(*rule_keys).distinct().withColumn("is_configured", lit(True))
    )
    advice = when(
        col("is_configured"), expr("if(runs_passed = 0, 'review', 'keep')")
    ).when(expr("runs_passed = runs_checked"), "add")
    return (
        profiles.selectExpr(
            "table_name AS suite", "column_name AS checked_column", checks_expr
        )
        .groupBy(*rule_keys)
        .agg(count("*").alias("runs_checked"), count_if("holds").alias("runs_passed"))
        .join(configured_rules, rule_keys, "left")
        .select(*rule_keys, "runs_checked", "runs_passed", advice.alias("advice"))
        .filter("advice IS NOT NULL")
    )


def dq_repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent duplicate values for each failure of a configured uniqueness rule."""
    return find_top_duplicates(
        spark, *read_suites(spark, data_dir, *CHECKED_INPUTS), CHECKED_WHOLE
    )


def dq_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest adding feed rules that always passed and reviewing configured rules that never passed."""
    return suggest_rules(
        column_profile(spark, data_dir), read_input(spark, data_dir, "quality_rules")
    )
