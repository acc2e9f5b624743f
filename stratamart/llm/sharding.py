"""Balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents are first distributed evenly. Each round moves some of them to the shard that holds most of their
neighbours, subject to a quota per pair of shards. Unlinked documents are assigned last and fill the remaining capacity.
Only aggregates per shard and per pair of shards are collected to the driver.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from stratamart.functions.arrays import long_array
from stratamart.llm.corpus import text_digest
from stratamart.llm.groups import aggregate_by_key, with_preceding_total
from stratamart.operators.sizes import limit_output_partitions
from stratamart.storage.scratch import Stage, materialize, staging, with_partition_limit


def build_exact_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) from each duplicate to the lowest id with the same text. Null text counts as empty."""
    digests = materialize(
        docs.select("doc_id", text_digest().alias("digest")), "digests"
    )
    canonical_ids = aggregate_by_key(
        digests, "digest", F.min("doc_id").alias("b")
    ).filter("members > 1")
    return (
        digests.join(canonical_ids, "digest")
        .selectExpr("doc_id AS a", "b")
        .filter("a != b")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    weight: Column | None = None,
    max_rounds: int = 10,
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous 0-based index within the shard, while cutting few of the links (`a`, `b`).

    Shard row counts differ by at most one. If `weight` is given, such as the size in bytes, total shard weights differ
    by at most the weight of a few rows instead. Balance takes priority, so a group larger than a shard is split. Ties
    are broken by a hash of the id. Rows with a null or duplicate id are treated as unlinked, and a weight that is null
    or below 1 counts as 1. Existing `shard` and `slot` columns are replaced; all other columns are preserved.
    """
    weight = lit(1) if weight is None else greatest(weight, lit(1))
    rows = docs.select(
        "doc_id", weight.cast("long").alias("weight"), struct("*").alias("row")
    )
    capacities = _compute_shard_sizes(rows, num_shards)

    with staging(docs.sparkSession, "sharding") as write:
        stage = with_partition_limit(write)
        symmetric_links = links.filter("a != b").selectExpr(
            "stack(2, a, b, b, a) AS (doc_id, neighbour)"
        )
        edges = stage(symmetric_links.distinct())
        id_stats = rows.groupBy("doc_id").agg(
            F.sum("weight").alias("weight"), count("*").alias("repeats")
        )
        linked_ids = edges.select("doc_id").distinct()
        nodes = stage(
            id_stats.filter("repeats = 1")
            .join(linked_ids, "doc_id")
            .select("doc_id", "weight")
        )
        assignments = stage(
            _distribute_by_weight(nodes, _compute_shard_sizes(nodes, num_shards))
        )
        for round_index in range(max_rounds):
            if (
                refined := _run_refinement_round(
                    assignments,
                    edges,
                    _get_remaining_capacity(assignments, capacities),
                    round_index,
                    stage,
                )
            ) is None:
                break
            assignments = refined
        assignments = materialize(assignments, "shards")

    linked = rows.join(assignments.drop("weight"), "doc_id")
    unlinked = _distribute_by_weight(
        rows.join(assignments, "doc_id", "anti"),
        _get_remaining_capacity(assignments, capacities),
    )
    sharded = materialize(
        limit_output_partitions(linked.unionByName(unlinked)), "sharded"
    )
    with_slots = with_preceding_total(
        sharded, "slot", lit(1), ["shard"], ["doc_id", "weight"]
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return limit_output_partitions(
        with_slots.select(output_row.alias("row")).select("row.*")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_shard_sizes(df: DataFrame, num_shards: int) -> list[int]:
    base_size, remainder = divmod(df.agg(F.sum("weight")).first()[0] or 0, num_shards)
    return [base_size + (shard < remainder) for shard in range(num_shards)]


def _get_remaining_capacity(
    assignments: DataFrame, capacities: Sequence[int]
) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("weight").collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _distribute_by_weight(df: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Assign `shard` by ordering rows pseudo-randomly and splitting their cumulative weight by shard capacity."""
    bounds = long_array(
        list(itertools.accumulate(max(capacity, 0) for capacity in capacities))
    )
    with_offsets = with_preceding_total(
        df, "before", col("weight"), [], ["doc_id", "weight"]
    )
    shard_index = size(
        F.filter(bounds, lambda bound: bound <= expr("before + weight div 2"))
    )
    return with_offsets.withColumn(
        "shard", least(shard_index, lit(len(capacities) - 1))
    ).drop("before")


def _run_refinement_round(
    assignments: DataFrame,
    edges: DataFrame,
    free_capacity: Sequence[int],
    round_index: int,
    stage: Stage,
) -> DataFrame | None:
    """Run one round of label propagation and return the new assignments, or None if no document can move."""
    proposals = stage(_propose_moves(assignments, edges, free_capacity, round_index))
    if proposals.isEmpty():
        return None
    # Neighbours that move simultaneously could just swap shards. Only move a document if no neighbour has a
    # higher-priority proposal, so that every applied move reduces the edge cut.
    neighbour_priorities = proposals.selectExpr(
        "doc_id AS neighbour", "urgency AS rival"
    )
    max_priorities = (
        edges.join(neighbour_priorities, "neighbour")
        .groupBy("doc_id")
        .agg(F.max("rival").alias("rival"))
    )
    moves = stage(
        proposals.join(max_priorities, "doc_id", "left")
        .filter("rival IS NULL OR urgency > rival")
        .drop("rival")
    )

    flows = moves.groupBy("shard", "target").sum("weight").collect()
    demand = {(source, target): total for source, target, total in flows}
    quotas = _compute_move_quotas(demand, free_capacity)
    if not any(quotas.values()):
        return None
    if quotas != demand:
        quota_lookup = long_array(
            [
                quotas.get(pair, 0)
                for pair in itertools.product(range(len(free_capacity)), repeat=2)
            ]
        )
        ranked = moves.withColumn("loss", -col("urgency.gain"))
        ranked = with_preceding_total(
            ranked,
            "ahead",
            col("weight"),
            ["shard", "target"],
            ["doc_id"],
            rank=["loss"],
        )
        quota = get(quota_lookup, col("shard") * len(free_capacity) + col("target"))
        moves = ranked.filter(col("ahead") + col("weight") <= quota)
    with_targets = assignments.join(moves.select("doc_id", "target"), "doc_id", "left")
    return stage(
        with_targets.select(
            "doc_id", "weight", coalesce("target", "shard").alias("shard")
        )
    )


def _propose_moves(
    assignments: DataFrame,
    edges: DataFrame,
    free_capacity: Sequence[int],
    round_index: int,
) -> DataFrame:
    """Return documents with more neighbours in a `target` shard than in their own, prioritising moves that fit."""
    votes = edges.join(
        assignments.selectExpr("doc_id AS neighbour", "shard AS target"), "neighbour"
    )
    votes = (
        votes.groupBy("doc_id", "target")
        .agg(count("*").alias("votes"))
        .join(assignments, "doc_id")
    )
    has_capacity = (
        get(long_array(free_capacity), col("target")) >= col("weight")
    ).alias("has_room")
    vote_summary = votes.groupBy("doc_id", "weight", "shard").agg(
        F.max(
            struct(
                "votes",
                has_capacity,
                F.hash("doc_id", "target").alias("draw"),
                "target",
            )
        ).alias("best"),
        F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0)).alias(
            "at_home"
        ),
    )
    gain = col("best.votes") - col("at_home")
    priority = struct(
        "best.has_room",
        gain.alias("gain"),
        xxhash64("doc_id", lit(round_index)).alias("draw"),
    )
    return vote_summary.filter(gain > 0).select(
        "doc_id", "weight", "shard", "best.target", priority.alias("urgency")
    )


def _compute_move_quotas(
    demand: Mapping[tuple[int, int], int], free_capacity: Sequence[int]
) -> dict[tuple[int, int], int]:
    """Return the weight allowed to move per (source, target) pair: balanced swaps first, then any free capacity.

    Moving weight out of a shard frees capacity for further moves, so allocation runs as many passes as there are shards.
    """
    quotas = Counter(
        {
            pair: min(requested, demand.get(pair[::-1], 0))
            for pair, requested in demand.items()
        }
    )
    free_capacity = list(free_capacity)
    for _ in free_capacity:
        for source, target in sorted(demand):
            granted = min(
                demand[source, target] - quotas[source, target],
                max(free_capacity[target], 0),
            )
            quotas[source, target] += granted
            free_capacity[target] -= granted
            free_capacity[source] += granted
    return dict(quotas)
