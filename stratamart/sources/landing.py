"""Landing folders that receive Parquet files for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stratamart.storage.folders import Folder

# Limits how much data is reprocessed after a restart. A backlog is split across multiple micro-batches.
MAX_BATCH_BYTES = 64 * 2**30


def read_landing(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from a folder using the given schema.

    Files are picked up regardless of modification time, since extracts are often moved in long after being written.
    """
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_batch_bytes,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


class TableReplay:
    """Replays a table unchanged into a landing folder in multiple deliveries, to backfill or test a streaming job.

    Rows are hash-partitioned across deliveries, so each delivery contains a mix of early and late records.
    """

    def __init__(self, rows: DataFrame, folder: Folder, deliveries: int):
        self.landing = (folder / "landing").create()
        self._held = folder / "held"
        delivery_index = pmod(xxhash64(*rows.columns), lit(deliveries))
        self._held.write(
            rows.withColumn("delivery", delivery_index), partition_by=["delivery"]
        )

    def deliver(self, index: int) -> None:
        """Move the files of the delivery with the given zero-based index into the landing folder."""
        delivery_folder = self._held / f"delivery={index}"
        if delivery_folder.exists():
            delivery_folder.move_to(self.landing / f"delivery-{index}")
