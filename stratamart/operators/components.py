"""Connected components by contraction (Bögeholz, Brand and Todor, "In-database connected component analysis")."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from stratamart.operators.sizes import limit_output_partitions
from stratamart.operators.skew import lookup
from stratamart.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with its connected `component`.

    Each iteration labels every node with the lowest-ranked of itself and its neighbours, then contracts each group.
    The graph shrinks by a constant factor on average, so even a long chain takes a logarithmic number of iterations.
    Each iteration is materialized to shared scratch storage, so losing an executor doesn't recompute earlier ones.
    """
    assignments: list[DataFrame] = []
    while not assignments or not edges.isEmpty():
        groups = materialize(
            limit_output_partitions(_assign_groups(edges, len(assignments))), "groups"
        )
        edges = materialize(
            limit_output_partitions(_contract_edges(edges, groups)), "edges"
        )
        assignments.append(groups)

    # Propagate each group's final label back to its nodes, in reverse iteration order.
    labels = assignments.pop()
    while assignments:
        joined = lookup(
            assignments.pop(), labels.toDF("component", "later"), ["component"]
        )
        labels = materialize(
            limit_output_partitions(
                joined.selectExpr("node", "nvl(later, component) AS component")
            ),
            "labels",
        )
    return labels


def _assign_groups(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-ranked of itself and its neighbours.

    Even iterations rank by node ID, which collapses a star around the smallest node in one step. Odd iterations rank
    by hash, which breaks up chains.
    """

    def rank_node(node_col: str) -> Column:
        rank = xxhash64(node_col, lit(iteration)) if iteration % 2 else col(node_col)
        return struct(rank.alias("rank"), col(node_col).alias("label"))

    min_endpoint = least(rank_node("a"), rank_node("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(
        min_by("first.label", "first.rank").alias("component")
    )


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    with_group_a = lookup(edges, groups.toDF("a", "group_a"), ["a"], "inner")
    with_both_groups = lookup(
        with_group_a, groups.toDF("b", "group_b"), ["b"], "inner", skewed_like=edges
    )
    cross_group_edges = with_both_groups.filter("group_a != group_b")
    return cross_group_edges.selectExpr(
        "least(group_a, group_b) AS a", "greatest(group_a, group_b) AS b"
    ).distinct()
