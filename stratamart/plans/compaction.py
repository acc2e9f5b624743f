"""Compaction of the small files that repeated loads leave in a partition."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from stratamart.functions.times import timestamp_literal, utc_now
from stratamart.operators.frames import create_local_df, union_all
from stratamart.operators.skew import lookup
from stratamart.schemas import INT, TEXT, schema
from stratamart.session import temporary_settings
from stratamart.sources.extracts import read_input
from stratamart.storage.folders import Folder
from stratamart.storage.partitioned import PartitionedTable
from stratamart.storage.warehouse import ORDERS, Warehouse

TARGET_FILE_BYTES = 256 * 2**20

# Prevent Spark from running a union of single-partition DataFrames as a single task.
_UNION_PARTITIONING_OFF = {"spark.sql.unionOutputPartitioning": "false"}
_LOADS = 3
_FILE_COUNTS = schema(run_id=TEXT, files_before=INT, files_after=INT)


def compact(
    table: PartitionedTable, retention: timedelta, target_bytes: int = TARGET_FILE_BYTES
) -> list[Folder]:
    """Compact each partition that has at least twice its target file count. Run this between loads.

    Compaction preserves all values, needs no shuffle and leaves other partitions untouched. Copies superseded at least
    `retention` ago are deleted if this `table` instance wrote them; those from earlier runs are returned for the
    caller to delete. `retention` should exceed the duration of the longest query.
    """
    # Compacted files are smaller than their inputs combined, so another pass may find more to compact.
    while fragmented := _find_fragmented_partitions(table, target_bytes):
        with temporary_settings(table.spark, _UNION_PARTITIONING_OFF):
            table.write(
                union_all(
                    table.read([value]).coalesce(count)
                    for value, count in fragmented.items()
                )
            )
    return table.free_superseded(retention)


def _find_fragmented_partitions(
    table: PartitionedTable, target_bytes: int
) -> dict[str, int]:
    """Return the target file count for each partition that has at least twice that many files."""
    file_sizes = {
        value: folder.file_sizes() for value, folder in table.folders().items()
    }
    target_counts = {
        value: math.ceil(sum(sizes) / target_bytes)
        for value, sizes in file_sizes.items()
    }
    return {
        value: count
        for value, count in target_counts.items()
        if len(file_sizes[value]) >= 2 * count > 0
    }


def count_files_per_partition(table: PartitionedTable) -> dict[str, int]:
    """Count the data files in each published partition by listing the file system."""
    return {
        value: len(folder.file_sizes()) for value, folder in table.folders().items()
    }


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order feed to a bronze table in batches, compact it, and return its rows with file counts."""
    orders = read_input(spark, data_dir, "order_feed")
    table = Warehouse.scratch(spark).table(ORDERS)
    for batch_index in range(_LOADS):
        batch = orders.filter(
            pmod(xxhash64(*orders.columns), lit(_LOADS)) == batch_index
        )
        table.append(batch.withColumn("etl_inserted", timestamp_literal(utc_now())))
    before = count_files_per_partition(table)
    compact(table, retention=timedelta(0))
    after = count_files_per_partition(table)

    counts = [
        {"run_id": run_id, "files_before": before[run_id], "files_after": after[run_id]}
        for run_id in after
    ]
    return lookup(
        table.read().select(*orders.columns),
        create_local_df(spark, counts, _FILE_COUNTS),
        ["run_id"],
    )
