"""Customer population over time: counts per state, moves between states, and a projection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    struct,
    try_divide,
    when,
)

from stratamart.dimension.versions import union_versions
from stratamart.functions.times import epoch_micros, timestamp_literal
from stratamart.operators.frames import union_all
from stratamart.operators.latest import get_max_row_per_key
from stratamart.operators.skew import lookup
from stratamart.operators.timeline import Timeline
from stratamart.sources.extracts import read_inputs
from stratamart.sources.schedule import Schedule
from stratamart.storage.scratch import materialize

# The last full quarter in the stored dimension.
QUARTER_START = date(2023, 10, 1)
QUARTER_END = date(2024, 1, 1)


def count_customers_at_runs(dimension: DataFrame, runs: DataFrame) -> DataFrame:
    """Count customers per state as of the start of each run, using the latest version where versions overlap.

    Versions are mapped to run ranges, and customers are aggregated per range before the ranges are exploded. The cost
    therefore scales with the number of versions rather than with versions times runs.
    """
    schedule = Schedule.of(runs)
    run_ranges = dimension.filter("valid_from IS NOT NULL").select(
        "id",
        "valid_from",
        "state_id",
        schedule.runs_before(epoch_micros("valid_from")).alias("first_run"),
        schedule.runs_before(epoch_micros("valid_to")).alias("end_run"),
    )
    # Deduplicate to one entry per run range, regardless of how many versions the customer has.
    customers = (
        get_max_row_per_key(
            run_ranges.filter("first_run < end_run"), ["id", "first_run", "end_run"]
        )
        .groupBy("id")
        .agg(
            expr(
                "collect_list(struct(valid_from, state_id, first_run, end_run)) AS versions"
            )
        )
    )
    # The set of effective versions is constant between two consecutive range boundaries.
    intervals = (
        customers.selectExpr(
            "versions",
            "sort_array(array_union(versions.first_run, versions.end_run)) AS borders",
        )
        .selectExpr("*", "posexplode(borders) AS (place, border)")
        .selectExpr(
            "border",
            "get(borders, place + 1) AS next_border",
            "array_max(filter(versions, v -> v.first_run <= border AND border < v.end_run)) AS newest",
        )
        .filter("newest IS NOT NULL")
    )
    return (
        intervals.groupBy("border", "next_border", "newest.state_id")
        .count()
        .withColumn(
            "run_id",
            explode(schedule.run_ids_between(col("border"), col("next_border"))),
        )
        .groupBy("run_id", "state_id")
        .agg(F.sum("count").alias("customer_count"))
    )


def count_state_moves(
    dimension: DataFrame, customers: DataFrame, states: DataFrame
) -> DataFrame:
    """Return the move count, distinct customer count and latest move time for each pair of states.

    State codes are trimmed and uppercased. Versions without a valid code are skipped.
    """
    normalized = union_versions(dimension, customers).selectExpr(
        "id", "valid_from", "upper(trim(state_id)) AS state_id"
    )
    versions = get_max_row_per_key(
        _filter_known_states(normalized, states), ["id", "valid_from"]
    )
    return (
        Timeline.of(normalized, ["id"], "valid_from")
        .with_previous(versions, "from_state", col("state_id"))
        .filter("from_state != state_id")
        .groupBy("from_state", col("state_id").alias("to_state"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("id").alias("customer_count"),
            F.max("valid_from").alias("last_moved"),
        )
    )


def project_population(
    dimension: DataFrame, states: DataFrame, start: date, end: date, quarters: int = 8
) -> DataFrame:
    """Project customers per state, assuming the transition rates from `start` to `end` hold in every quarter.

    The dimension is aggregated once to a count per pair of states. Each quarter then joins the small rate table and
    adds a column. A state that had no customers at `start` gets a retention rate of 100%.
    """
    transitions = materialize(
        _count_state_transitions(dimension, states, start, end), "flows"
    )
    is_same_state = col("origin") == col("destination")
    share = try_divide(
        "customers", F.sum("customers").over(Window.partitionBy("origin"))
    )
    rates = transitions.select(
        "origin",
        "destination",
        coalesce(share, is_same_state.cast("double")).alias("rate"),
    )

    quarter_columns = [str(quarter) for quarter in range(quarters + 1)]
    state = col("destination").alias("state_id")
    population = transitions.groupBy(state).agg(
        F.sum("customers").cast("double").alias(quarter_columns[0])
    )
    for quarter in range(1, quarters + 1):
        prior_totals = [
            F.sum(when(is_same_state, col(name))).alias(name)
            for name in quarter_columns[:quarter]
        ]
        next_total = F.sum(col(quarter_columns[quarter - 1]) * col("rate")).alias(
            quarter_columns[quarter]
        )
        population = (
            population.join(rates, expr("state_id = origin"))
            .groupBy(state)
            .agg(*prior_totals, next_total)
        )
    by_quarter = population.unpivot(
        "state_id", quarter_columns, "quarters_ahead", "expected_customers"
    )
    return by_quarter.withColumn("quarters_ahead", col("quarters_ahead").cast("int"))


def _count_state_transitions(
    dimension: DataFrame, states: DataFrame, start: date, end: date
) -> DataFrame:
    """Count customers by their state at `start` (null if none) and at `end`. Every state gets a self-transition row."""

    def get_state_before(cutoff: date) -> Column:
        prior_version = when(
            col("valid_from") < timestamp_literal(cutoff),
            struct("valid_from", "state_id"),
        )
        return F.max(prior_version)["state_id"]

    customers = (
        _filter_known_states(dimension.select("id", "valid_from", "state_id"), states)
        .groupBy("id")
        .agg(
            get_state_before(start).alias("origin"),
            get_state_before(end).alias("destination"),
        )
        .filter("destination IS NOT NULL")
    )
    self_transitions = states.selectExpr(
        "state_id AS origin", "state_id AS destination"
    )
    return (
        union_all([customers, self_transitions])
        .groupBy("origin", "destination")
        .agg(count("id").alias("customers"))
    )


def _filter_known_states(df: DataFrame, states: DataFrame) -> DataFrame:
    return lookup(df, states, ["state_id"], "semi")


def customers_by_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per state in the stored dimension as of the start of each scheduled run."""
    return count_customers_at_runs(
        *read_inputs(spark, data_dir, "stored_dim_customer", "etl_runs")
    )


def customer_state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves between states across all stored and extracted versions."""
    return count_state_moves(
        *read_inputs(
            spark, data_dir, "stored_dim_customer", "customer_feed", "state_codes"
        )
    )


def state_population_projection(
    spark: SparkSession,
    data_dir: str,
    start: date = QUARTER_START,
    end: date = QUARTER_END,
) -> DataFrame:
    """Project customers per state for the next eight quarters using the last quarter's transition rates."""
    return project_population(
        *read_inputs(spark, data_dir, "stored_dim_customer", "state_codes"), start, end
    )
