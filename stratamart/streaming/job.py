"""Base class and shared settings for streaming jobs.

No job uses a watermark: sources resend and correct rows weeks later, and late data must not be dropped. State
therefore grows with the number of distinct keys and is stored on disk, in RocksDB or in tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from stratamart.operators.frames import conform_to_schema, run_in_parallel
from stratamart.operators.sizes import input_bytes
from stratamart.session import temporary_settings
from stratamart.sources.landing import TableReplay, read_landing
from stratamart.storage.folders import Folder
from stratamart.storage.scratch import shared_folder

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Input bytes per state partition in a replay. The count is at least one per core, capped at the shuffle partitions.
_INPUT_PER_STATE_PARTITION = 32 * 2**20
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in `folder` and can be restarted at any point.

    Spark reprocesses an interrupted micro-batch on restart, so every job's writes are idempotent.
    `inputs` declares the required schema of each input stream.
    """

    inputs: Sequence[StructType]

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self.progress = folder / "progress"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output table as of the last completed micro-batch."""

    def streams_from(self, *landing_paths: str) -> list[DataFrame]:
        """Create the job's input streams, one per Parquet landing directory."""
        sources = zip(landing_paths, self.inputs, strict=True)
        return [read_landing(self.spark, path, schema) for path, schema in sources]

    def start(
        self, *streams: DataFrame, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start, or resume from the checkpoint. `trigger` takes Spark's options, e.g. `processingTime="1 minute"`.

        `state_partitions` defaults to the session's shuffle partitions and cannot be changed after the first start.
        """
        settings = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if self.spark.conf.get(key, None) is None
        }
        if state_partitions:
            settings[_SHUFFLE_PARTITIONS_SETTING] = str(state_partitions)
        writer = self.writer(*streams).option("checkpointLocation", self.progress.path)
        # A query copies the session config on start, so the overrides can be temporary.
        with temporary_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(
            *streams, state_partitions=state_partitions, availableNow=True
        ).awaitTermination()

    def replay(self, *tables: DataFrame, deliveries: int = 2) -> DataFrame:
        """Replay static tables through the job in `deliveries` increments, restarting the query for each one."""
        partitions_by_size = sum(map(input_bytes, tables)) // _INPUT_PER_STATE_PARTITION
        num_partitions = min(
            max(partitions_by_size, self.spark.sparkContext.defaultParallelism),
            int(self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        )
        with shared_folder(self.spark).temporary_child("landing") as landing:
            staging_tasks = [
                partial(
                    TableReplay,
                    conform_to_schema(df, schema),
                    landing / f"table-{index}",
                    deliveries,
                )
                for index, (df, schema) in enumerate(
                    zip(tables, self.inputs, strict=True)
                )
            ]
            replays = run_in_parallel(self.spark, staging_tasks)
            streams = self.streams_from(*(replay.landing.path for replay in replays))
            for delivery_index in range(deliveries):
                for replay in replays:
                    replay.deliver(delivery_index)
                self.catch_up(*streams, state_partitions=num_partitions)
        return self.read()
