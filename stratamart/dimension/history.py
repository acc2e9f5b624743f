"""Build complete SCD2 customer histories from versions that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from stratamart import schemas
from stratamart.dimension.versions import (
    ATTRIBUTES,
    OPEN_END_TIMESTAMP,
    as_open_versions,
    close_versions_where,
    union_versions,
    filter_versionable_customers,
)
from stratamart.functions.keys import build_surrogate_key
from stratamart.functions.times import timestamp_literal
from stratamart.operators.frames import union_all
from stratamart.operators.latest import get_max_row_per_key
from stratamart.operators.skew import lookup
from stratamart.operators.timeline import Timeline
from stratamart.sources.extracts import read_input, read_inputs
from stratamart.storage.snapshots import ORIGIN, SnapshotTable
from stratamart.storage.warehouse import DIM_CUSTOMER, Warehouse

# Output columns for history queries.
HISTORY_COLUMNS = (
    "id",
    "valid_from",
    "valid_to",
    "is_current",
    "customer_sur_id",
    *ATTRIBUTES,
)


def rebuild_history(
    dimension: DataFrame, customers: DataFrame, precedence: Sequence[str]
) -> DataFrame:
    """Rebuild the dimension from all stored and extracted versions.

    The result has no gaps, no overlaps and one open version per customer. Each version is valid until the customer's
    next one, so a late-arriving row splits the interval it falls in. Rows with the same id and timestamp are
    deduplicated to the highest by `precedence` (columns of `union_versions`), which keeps its own run id.
    Surrogate keys are regenerated. Rows with a null id or timestamp can't be placed in a history and are dropped.
    """
    all_versions = union_versions(dimension, customers).withColumn(
        "stored_key", lit(None).cast("string")
    )
    return _chain(
        all_versions, precedence, Timeline.of(all_versions, ["id"], "valid_from")
    )


def weave(
    dimension: DataFrame,
    customers: DataFrame,
    precedence: Sequence[str],
    *,
    senders_only: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Merge a batch into the dimension by rebuilding its customers' histories. Other customers are unchanged.

    To preserve referential integrity with stored facts, existing versions keep their surrogate keys, and those with a
    null `valid_from` are retained as closed. They also keep their `carried` columns, taking the maximum when
    duplicates are merged. Set `senders_only` if `dimension` contains only the batch's customers, to skip the joins
    that separate them from the rest.
    """
    if senders_only:
        affected = dimension
        unaffected = dimension.limit(0)
    else:
        affected, unaffected = (
            lookup(dimension, filter_versionable_customers(customers), ["id"], how)
            for how in ("semi", "anti")
        )
    undated_versions = affected.filter("valid_from IS NULL").withColumn(
        "is_current", lit(False)
    )
    timeline = Timeline.of(union_versions(dimension, customers), ["id"], "valid_from")
    rebuilt = _chain(
        union_versions(affected, customers, *carried), precedence, timeline, *carried
    )
    return union_all([unaffected, undated_versions, rebuilt])


def publish_history_merge(
    table: SnapshotTable, customers: DataFrame, precedence: Sequence[str], label: str
) -> DataFrame:
    """Merge a batch with `weave` and publish the result.

    Files of closed versions are rewritten only if the merge splits, replaces or repairs a closed version.
    """
    merge_fn = partial(
        weave,
        customers=customers,
        precedence=precedence,
        senders_only=True,
        carried=[ORIGIN],
    )
    return table.revise(
        filter_versionable_customers(customers).select("id"), merge_fn, label
    )


def _chain(
    all_versions: DataFrame,
    precedence: Sequence[str],
    timeline: Timeline,
    *carried: str,
) -> DataFrame:
    """Deduplicate `union_versions` output by id and `valid_from`, closing each version at the start of the next."""
    ranking_columns = dict.fromkeys(
        [*precedence, *ATTRIBUTES, "datetime_created", "run_id"]
    )
    preserved_columns = ["stored_key", *carried]
    # Unless a customer has too many rows for one task, the aggregation and the window can share a single shuffle.
    partitioned = all_versions if timeline.cuts else all_versions.repartition("id")
    versions = (
        partitioned.groupBy("id", "valid_from")
        .agg(
            F.max(struct(*ranking_columns)).alias("kept"),
            *(F.max(name).alias(name) for name in preserved_columns),
        )
        .select("id", "valid_from", "kept.*", *preserved_columns)
    )
    scd2_columns = {
        "customer_sur_id": coalesce(
            "stored_key", build_surrogate_key("id", "valid_from")
        ),
        "datetime_updated": coalesce("next_time", "valid_from"),
        "is_current": isnull("next_time"),
        "valid_to": coalesce("next_time", timestamp_literal(OPEN_END_TIMESTAMP)),
    }
    output_schema = schemas.schema(
        schemas.DIM_CUSTOMER,
        **{name: all_versions.schema[name].dataType for name in carried},
    )
    return (
        timeline.with_next(versions, "next_time", col("valid_from"))
        .withColumns(scd2_columns)
        .to(output_schema)
    )


def replay(customers: DataFrame) -> DataFrame:
    """Build the same dimension as applying `merge_newest` to each run in order, without iterating over runs.

    A version's final state depends on only two runs: the last run that contained it, which left it open, and the first
    subsequent run with a newer timestamp, which closed it. The closing run is the customer's next run unless that run
    delivered a late-arriving row. Later runs are searched only in that case.
    """
    latest_per_run = get_max_row_per_key(
        filter_versionable_customers(customers),
        ["id", "run_id"],
        by=["datetime_updated"],
    )
    # Each customer now has one row per run, regardless of how many the source sent.
    run_desc_window = Window.partitionBy("id").orderBy(desc("run_id"))
    run_and_timestamp = struct("run_id", "datetime_updated")
    updates = latest_per_run.withColumns(
        {
            "next": lag(run_and_timestamp).over(run_desc_window),
            "is_closed": F.max("datetime_updated").over(run_desc_window)
            > col("datetime_updated"),
            "is_step_forward": lead("datetime_updated").over(run_desc_window)
            < col("datetime_updated"),
        }
    ).withColumn(
        "last_run", F.max("run_id").over(Window.partitionBy("id", "datetime_updated"))
    )
    versions = updates.filter("run_id = last_run")

    followed_by_late_row = versions.filter(
        "is_closed AND next.datetime_updated < datetime_updated"
    )
    successor_candidates = updates.filter("is_step_forward").select(
        "id", run_and_timestamp.alias("later")
    )
    closing_updates = (
        followed_by_late_row.join(successor_candidates, "id")
        .filter("later.run_id > run_id AND later.datetime_updated > datetime_updated")
        .groupBy("id", "run_id")
        .agg(F.min("later").alias("closer"))
    )
    with_successors = versions.join(
        closing_updates, ["id", "run_id"], "left"
    ).withColumn("successor", when(col("is_closed"), coalesce("closer", "next")))
    return close_versions_where(
        as_open_versions(with_successors, "successor"), isnotnull("successor")
    )


def compact_unchanged_versions(dimension: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive versions with identical attributes, counting them in `versions_folded`."""
    dated_versions = dimension.filter("valid_from IS NOT NULL").select(
        "id", "valid_from", "valid_to", *ATTRIBUTES
    )
    timeline = Timeline.of(dated_versions, ["id"], "valid_from")
    attributes = struct(*ATTRIBUTES)
    versions = timeline.with_previous(
        get_max_row_per_key(dated_versions, ["id", "valid_from"]), "before", attributes
    )
    changed_at = when(~attributes.eqNullSafe(col("before")), col("valid_from"))
    return (
        timeline.with_running_max(versions, "stretch_start", changed_at)
        .groupBy("id", "stretch_start", *ATTRIBUTES)
        .agg(
            max_by("valid_to", "valid_from").alias("valid_to"),
            count("*").alias("versions_folded"),
        )
        .selectExpr(
            "id",
            "stretch_start AS valid_from",
            "valid_to",
            *ATTRIBUTES,
            "versions_folded",
        )
    )


def scd2_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full history from stored and extracted versions, closing gaps and inserting late-arriving rows.

    The feed takes precedence on timestamp ties. Returns the published dimension.
    """
    rebuilt = rebuild_history(
        *read_inputs(spark, data_dir, "stored_dim_customer", "customer_feed"),
        ["from_feed", "run_id"],
    )
    return (
        Warehouse.scratch(spark)
        .table(DIM_CUSTOMER)
        .write(rebuilt)
        .select(*HISTORY_COLUMNS)
    )


def dim_customer_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the dimension from the extracts alone, with the same result as merging each run in order."""
    return (
        Warehouse.scratch(spark)
        .table(DIM_CUSTOMER)
        .write(replay(read_input(spark, data_dir, "customer_feed")))
    )


def scd2_compact_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored dimension by merging unchanged versions into their predecessors."""
    return compact_unchanged_versions(
        read_input(spark, data_dir, "stored_dim_customer")
    )
