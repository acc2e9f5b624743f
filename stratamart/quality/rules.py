"""Not-null and uniqueness rules, evaluated for all batches of all tables in one Spark query."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnull, lit, struct, when

from stratamart.functions.quoting import quote_identifier
from stratamart.operators.frames import collect_control_rows, create_local_df, union_all
from stratamart.schemas import BOOLEAN, LONG, TEXT, schema

NOT_NULL = "not_null"
UNIQUE = "unique"

RESULT = schema(
    rule_id=LONG,
    run_id=TEXT,
    suite=TEXT,
    rule_kind=TEXT,
    checked_column=TEXT,
    element_count=LONG,
    missing_count=LONG,
    unexpected_count=LONG,
    success=BOOLEAN,
)

# Sentinel run id reported for full-table validations.
WHOLE_TABLE = "all"

# Optional column holding the number of identical rows that each row represents.
WEIGHT_COLUMN = "_copies"


@dataclass(frozen=True)
class Rule:
    """A data quality check on one column of the table named by `suite`.

    Every null violates `not_null`. Every row whose non-null value is duplicated within the batch violates `unique`,
    including the first occurrence. An empty batch passes both.
    """

    rule_id: int
    suite: str
    rule_kind: str
    checked_column: str

    def __post_init__(self) -> None:
        if self.rule_kind not in (NOT_NULL, UNIQUE):
            raise ValueError(
                f"Rule {self.rule_id} has the unknown kind {self.rule_kind!r}"
            )


def parse_rules(config_df: DataFrame, tables: Mapping[str, DataFrame]) -> list[Rule]:
    """Parse rules from a config table, skipping those with an unknown kind or a column not found in `tables`."""
    rules_df = config_df.filter(col("rule_kind").isin(NOT_NULL, UNIQUE))
    rules = (
        Rule(row.rule_id, row.suite, row.rule_kind, row.checked_column)
        for row in collect_control_rows(rules_df)
    )
    return [
        rule
        for rule in rules
        if rule.suite in tables and rule.checked_column in tables[rule.suite].columns
    ]


def evaluate(
    spark: SparkSession,
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame],
    full_table_suites: Collection[str] = (),
) -> DataFrame:
    """Evaluate the rules and return one `RESULT` row per rule and batch. A failed rule doesn't stop the others.

    Rows are batched by run_id. Each table in `full_table_suites` forms a single batch, even if it is empty.
    """
    if not rules:
        return create_local_df(spark, [], RESULT)
    result_dfs = []
    for suite in dict.fromkeys(rule.suite for rule in rules):
        suite_rules = [rule for rule in rules if rule.suite == suite]
        df = (
            _with_placeholder_row(tables[suite])
            if suite in full_table_suites
            else tables[suite]
        )
        result_dfs += _evaluate_suite(
            df, batch_id_column(suite, full_table_suites), suite_rules
        )
    return (
        union_all(result_dfs)
        .withColumn("success", expr("unexpected_count = 0"))
        .to(RESULT)
    )


def batch_id_column(suite: str, full_table_suites: Collection[str]) -> Column:
    """Return the `run_id` expression that assigns the table's rows to validation batches."""
    return (lit(WHOLE_TABLE) if suite in full_table_suites else col("run_id")).alias(
        "run_id"
    )


def value_counts(df: DataFrame, batch_id: Column, column: str) -> DataFrame:
    """Count the occurrences (`copies`) of each `value` in a column per batch, including nulls."""
    return df.groupBy(batch_id, col(quote_identifier(column)).alias("value")).agg(
        F.sum(_weight(df)).alias("copies")
    )


def _evaluate_suite(
    df: DataFrame, batch_id: Column, rules: Sequence[Rule]
) -> Iterator[DataFrame]:
    """Evaluate a suite using one pass per column with a uniqueness rule and one pass for all remaining columns."""
    unique_columns = dict.fromkeys(
        rule.checked_column for rule in rules if rule.rule_kind == UNIQUE
    )
    for column in unique_columns:
        missing = expr("sum(if(value IS NULL, copies, 0))")
        unexpected = {
            NOT_NULL: missing,
            UNIQUE: expr("sum(if(value IS NOT NULL AND copies > 1, copies, 0))"),
        }
        column_rules = [rule for rule in rules if rule.checked_column == column]
        results = [
            _result_struct(rule, missing, unexpected[rule.rule_kind])
            for rule in column_rules
        ]
        yield _aggregate_batch_results(
            value_counts(df, batch_id, column).groupBy("run_id"),
            F.sum("copies"),
            results,
        )

    other_rules = [rule for rule in rules if rule.checked_column not in unique_columns]
    if other_rules:
        weight = _weight(df)
        null_counts = [
            F.sum(
                when(isnull(quote_identifier(rule.checked_column)), weight).otherwise(0)
            )
            for rule in other_rules
        ]
        results = [
            _result_struct(rule, missing, missing)
            for rule, missing in zip(other_rules, null_counts)
        ]
        yield _aggregate_batch_results(df.groupBy(batch_id), F.sum(weight), results)


def _with_placeholder_row(df: DataFrame) -> DataFrame:
    """Add a zero-weight placeholder row so that an empty table still produces a group."""
    return union_all(
        [
            df.withColumn(WEIGHT_COLUMN, _weight(df)),
            df.sparkSession.sql(f"SELECT 0 AS {WEIGHT_COLUMN}"),
        ]
    )


def _weight(df: DataFrame) -> Column:
    return col(WEIGHT_COLUMN) if WEIGHT_COLUMN in df.columns else lit(1)


def _result_struct(
    rule: Rule, missing_count: Column, unexpected_count: Column
) -> Column:
    rule_fields = [lit(value).alias(name) for name, value in asdict(rule).items()]
    return struct(
        *rule_fields,
        missing_count.alias("missing_count"),
        unexpected_count.alias("unexpected_count"),
    )


def _aggregate_batch_results(
    batches: GroupedData, element_count: Column, results: Sequence[Column]
) -> DataFrame:
    """Aggregate each batch and explode its results into one row per batch and rule."""
    aggregated_df = batches.agg(
        element_count.alias("element_count"), array(*results).alias("results")
    )
    return aggregated_df.selectExpr("run_id", "element_count", "inline(results)")
