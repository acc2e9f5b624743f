"""Identity resolution: find customer ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stratamart.dimension.versions import ATTRIBUTES
from stratamart.functions.text import normalize_text
from stratamart.operators.components import connected_components
from stratamart.operators.frames import union_all
from stratamart.operators.skew import lookup
from stratamart.sources.extracts import read_inputs
from stratamart.storage.scratch import materialize


def build_identity_clusters(*dfs: DataFrame) -> DataFrame:
    """Return each `id` with its `cluster_id` (the lowest id in the cluster) and `cluster_size`.

    Two ids match if they ever had the same name and state, ignoring case and surrounding whitespace. Clusters are the
    connected components of the match graph. Each id gets an edge only to the lowest id in its match group, so a widely
    shared placeholder name produces one edge per id instead of one per pair.
    """
    normalized_columns = [normalize_text(name).alias(name) for name in ATTRIBUTES]
    records = union_all(df.select("id", *normalized_columns) for df in dfs).filter(
        "id IS NOT NULL"
    )
    complete_records = records.dropna()
    match_groups = (
        complete_records.groupBy(*ATTRIBUTES)
        .agg(F.min("id").alias("a"), F.max("id").alias("last"))
        .filter("a < last")
    )
    edges = (
        lookup(complete_records, match_groups, ATTRIBUTES, "inner")
        .filter("a < id")
        .selectExpr("a", "id AS b")
        .distinct()
    )

    components = connected_components(materialize(edges, "links")).toDF(
        "id", "component"
    )
    clusters = components.groupBy("component").agg(
        F.min("id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    cluster_members = lookup(components, clusters, ["component"], "inner")
    return (
        records.select("id")
        .distinct()
        .join(cluster_members, "id", "left")
        .selectExpr(
            "id",
            "coalesce(cluster_id, id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that likely belong to the same person, matching on current or historical name and state."""
    return build_identity_clusters(
        *read_inputs(spark, data_dir, "customer_feed", "stored_dim_customer")
    )
