"""DataFrame size estimates and partition sizing based on optimizer statistics. These don't trigger Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Below this input size, task startup overhead outweighs the gain from parallelism.
_MIN_TASK_BYTES = 2**19
_MIN_FILE_BYTES = 2**20
_MAX_PARTITIONS = 2**31 - 1


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_threshold(rows.sparkSession)
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the estimated total size in bytes of the query plan's inputs."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def has_small_input(rows: DataFrame) -> bool:
    """Return whether the input is small enough that skew and recomputation costs are negligible."""
    return input_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def repartition_for_parallelism(rows: DataFrame, unique_col: str) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too small to use all cores.

    Parquet files split only at row group boundaries. Input with at least one full split per core is left unchanged.
    """
    spark, size = rows.sparkSession, input_bytes(rows)
    cores = spark.sparkContext.defaultParallelism
    num_tasks = min(cores, size // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_tasks, unique_col)
        if num_tasks > 1 and size < cores * _split_bytes(spark)
        else rows
    )


def limit_output_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce shuffle output to at most one partition per core or two per input split, whichever is greater.

    Otherwise, a job with shuffle partitions tuned for its largest table would write small tables as many tiny files.
    """
    spark = rows.sparkSession
    size_based_partitions = min(
        2 * input_bytes(rows) // _split_bytes(spark), _MAX_PARTITIONS
    )
    return rows.coalesce(
        max(size_based_partitions, spark.sparkContext.defaultParallelism)
    )


def coalesce_small_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce partitions to avoid small files, assuming the output is about the same size as the input.

    Otherwise, each merge would write one file per input file, plus more for the inserted rows.
    """
    return rows.coalesce(min(input_bytes(rows) // _MIN_FILE_BYTES + 1, _MAX_PARTITIONS))


def _split_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _broadcast_threshold(spark: SparkSession) -> int:
    return max(
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(), 0
    )
