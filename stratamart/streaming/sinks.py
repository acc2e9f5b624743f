"""Idempotent micro-batch sinks. Each batch is applied exactly once, even if Spark retries it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from stratamart.operators.bloom import bloom_semi_join
from stratamart.operators.frames import union_all
from stratamart.operators.skew import lookup
from stratamart.schemas import LONG, schema
from stratamart.storage.folders import Folder
from stratamart.storage.partitioned import PartitionedTable
from stratamart.storage.snapshots import Change, Snapshot, SnapshotTable

BATCHES_PER_SNAPSHOT = 16


def apply_batch_once(table: SnapshotTable, batch_id: int, change: Change) -> DataFrame:
    """Apply a batch's change idempotently and return the table's rows. The table must be small enough to rewrite."""
    return (
        table.read()
        if _get_batch_id(table.latest()) >= batch_id
        else table.update(change, str(batch_id))
    )


def _get_batch_id(snapshot: Snapshot) -> int:
    return int(snapshot.label or -1)


class BatchLog:
    """An append-only table partitioned by batch ID. A retried batch overwrites its own partition."""

    def __init__(self, folder: Folder, table_schema: StructType):
        self._table = PartitionedTable(folder, schema(table_schema, batch_id=LONG))

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._table.write(df.withColumn("batch_id", lit(batch_id)))

    def batch_ids(self) -> list[int]:
        """Return the IDs of non-empty batches in ascending order."""
        return sorted(map(int, self._table.partitions()))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch_id` column."""
        return self._table.read(None if batch_ids is None else set(map(str, batch_ids)))


class KeyedTable:
    """A large merge-on-read table that upserts each batch by key.

    A batch writes only its own rows, and reads merge the recent batches with the latest snapshot. These are compacted
    into a new snapshot once there are as many recent batches as the latest snapshot covers, and at least
    `batches_per_snapshot`. Total compaction cost is thus about twice the ingested data, however long the stream runs.
    """

    def __init__(
        self,
        folder: Folder,
        table_schema: StructType,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.keys = keys
        self.batches_per_snapshot = batches_per_snapshot
        self._base = SnapshotTable(folder / "base", table_schema)
        self._recent = BatchLog(folder / "batches", table_schema)

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, replacing all existing rows with matching keys. Keys must not be null."""
        if batch_id == 0:
            self._base.write(df, str(batch_id))
            return
        self._recent.append(df, batch_id)
        snapshot_batch_id = _get_batch_id(self._base.latest())
        if batch_id - snapshot_batch_id >= max(
            self.batches_per_snapshot, snapshot_batch_id
        ):
            self._base.write(self.read(), str(batch_id))

    def has_merged(self, batch_id: int) -> bool:
        """Return whether the table already contains rows from this batch or a later one."""
        return (
            max([_get_batch_id(self._base.latest()), *self._recent.batch_ids()])
            >= batch_id
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered before any shuffle to those whose first key appears in `only`."""
        snapshot = self._base.latest()
        batch_ids = [
            batch_id
            for batch_id in self._recent.batch_ids()
            if batch_id > _get_batch_id(snapshot)
        ]
        base_df, recent_df = self._base.read(snapshot), self._recent.read(batch_ids)
        if only is not None:
            base_df, recent_df = (
                bloom_semi_join(df, only, self.keys[0]) for df in (base_df, recent_df)
            )
        if not batch_ids:
            return base_df

        # Rows from the latest batch cannot have been superseded, so they bypass the anti join.
        is_latest = col("batch_id") == batch_ids[-1]
        earlier_df = union_all(
            [
                base_df.withColumn("batch_id", lit(_get_batch_id(snapshot))),
                recent_df.filter(~is_latest),
            ]
        )
        latest_batch_per_key = recent_df.groupBy(*self.keys).agg(
            F.max("batch_id").alias("replaced_in")
        )
        current_df = lookup(
            earlier_df,
            latest_batch_per_key,
            self.keys,
            "anti",
            condition=expr("batch_id < replaced_in"),
        )
        return union_all([current_df, recent_df.filter(is_latest)]).drop("batch_id")
