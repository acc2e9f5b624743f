"""Tables that are published by overwriting whole partitions (write-audit-publish).

Rows are first staged as immutable files in a new folder under `data/`, where they can be validated.
Publishing a partition adds an empty marker under `published/` and points the catalog at the folder. Readers see either
a partition's old rows or its new ones, and a load that crashes or fails validation leaves the table unchanged.
Partition markers only take effect once a final commit marker is written, so each publish is atomic for `read`.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import timedelta
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stratamart.functions.quoting import quote_identifier, quote_literal
from stratamart.operators.frames import conform_to_schema, create_local_df
from stratamart.schemas import BOOLEAN, TEXT, schema
from stratamart.storage.folders import Folder, FolderTracker

# Tombstone that replaces the write id in the marker of a cleared partition.
_CLEARED = "cleared"
# Spark's placeholder for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StagedWrite:
    """A single write to a table, invisible to readers until it is published."""

    table: PartitionedTable
    write_id: str = field(default_factory=lambda: uuid4().hex)

    @property
    def folder(self) -> Folder:
        return self.table.data / f"write_id={self.write_id}"

    def read(self) -> DataFrame:
        return self.folder.read(self.table.schema)

    def partitions(self) -> list[str]:
        """Return the partition values present in this write."""
        return [_parse_partition_value(name) for name in self.folder.names()]


class PartitionedTable:
    """A Parquet table partitioned by its last column and registered in the catalog if it has a `name`.

    Jobs that overwrite different partitions can run concurrently.
    """

    def __init__(
        self, location: Folder, table_schema: StructType, name: str | None = None
    ):
        self.spark = location.spark
        self.location = location
        self.schema = table_schema
        self.name = name
        self.partition_column = table_schema.names[-1]
        self.data = location / "data"
        self._markers = location / "published"
        self._own = FolderTracker()

    def register(self) -> None:
        """Register the table and its published partitions in the catalog."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({quote_identifier(self.partition_column)}) LOCATION {quote_literal(self.data.create().path)}"
        )
        self._update_catalog()

    def folders(self) -> dict[str, Folder]:
        """Return the published folder for each partition value."""
        return {
            _parse_partition_value(partition): StagedWrite(self, write_id).folder
            / partition
            for partition, (_, write_id) in _get_latest_publishes(
                self._markers.names()
            ).items()
            if write_id != _CLEARED
        }

    def partitions(self) -> list[str]:
        """Return the published partition values in lexicographic order, without reading any data."""
        return sorted(self.folders())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the published table or the given partitions. Later changes don't affect the DataFrame."""
        paths = [
            folder.path
            for value, folder in self.folders().items()
            if partitions is None or value in partitions
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(schema(self.schema, write_id=TEXT)).option(
            "basePath", self.data.path
        )
        return reader.parquet(*paths).to(self.schema)

    def new_draft(self) -> StagedWrite:
        staged = StagedWrite(self)
        self._own.add(staged.folder)
        return staged

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write rows without publishing them."""
        staged = self.new_draft()
        staged.folder.write(
            conform_to_schema(rows, self.schema), [self.partition_column]
        )
        return staged

    def publish(
        self, staged: StagedWrite, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions (default: all staged partitions), clearing any that have no staged rows."""
        markers = self._markers.names()
        writes = dict.fromkeys(staged.folder.names(), staged.write_id)
        if _NULL_PARTITION_VALUE in map(_parse_partition_value, writes):
            raise ValueError(
                f"Rows for {self.location.path} have a null or empty {self.partition_column}"
            )
        if partitions is not None:
            tombstones = dict.fromkeys(_get_latest_publishes(markers), _CLEARED)
            writes = {
                name: write_id
                for name, write_id in (tombstones | writes).items()
                if _parse_partition_value(name) in partitions
            }
        commit_id = f"{len(markers):010d}.{staged.write_id[:8]}"
        for partition, write_id in writes.items():
            (self._markers / f"{commit_id}-{write_id}-{partition}").create()
        if writes:
            (self._markers / commit_id).create()
        if self.name:
            self._update_catalog(
                replaced={_parse_partition_value(partition) for partition in writes}
            )

    def write(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self.publish(self.stage(rows))

    def replace(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite exactly the given partitions, clearing those without rows. Rows in other partitions are ignored."""
        self.publish(
            self.stage(rows.filter(col(self.partition_column).isin(*partitions))),
            partitions,
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions as new files. Each file appears atomically, but the whole append does not."""
        staged = self.stage(rows)
        published = self.folders()
        self.publish(staged, set(staged.partitions()) - published.keys())
        for name in staged.folder.names():
            for file in (
                (staged.folder / name).names()
                if _parse_partition_value(name) in published
                else ()
            ):
                (staged.folder / name / file).move_to(
                    published[_parse_partition_value(name)] / file
                )

    def clear(self, partitions: Collection[str]) -> None:
        """Remove partitions from the table without deleting their files."""
        self.publish(StagedWrite(self), partitions)

    def superseded(self, retention: timedelta = timedelta(0)) -> list[Folder]:
        """Return the partition folders that were overwritten, cleared or left unpublished at least `retention` ago."""
        written = [
            (self.data / write, name)
            for write in self.data.names()
            for name in (self.data / write).names()
        ]
        published = set(self.folders().values())
        commits = {
            name: self._markers / commit_id
            for name, (commit_id, _) in _get_latest_publishes(
                self._markers.names()
            ).items()
        }
        return [
            write / name
            for write, name in written
            if write / name not in published
            and min((write / name).age(), commits.get(name, write).age()) >= retention
        ]

    def free_superseded(self, retention: timedelta) -> list[Folder]:
        """Delete the `superseded` folders written by this instance. Return the others, which are left in place."""
        return self._own.remove(self.superseded(retention))

    def _update_catalog(self, replaced: Collection[str] = ()) -> None:
        # Query the catalog first, so a partition published concurrently by another job isn't mistaken for a stale one.
        existing = {
            _parse_partition_value(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        locations = {
            value: f"LOCATION {quote_literal(folder.path)}"
            for value, folder in self.folders().items()
        }

        def format_spec(value: str) -> str:
            return f"PARTITION ({quote_identifier(self.partition_column)} = {quote_literal(value)})"

        added = [
            f"{format_spec(value)} {locations[value]}"
            for value in locations.keys() - existing
        ]
        clauses = [f"ADD IF NOT EXISTS {' '.join(added)}"] if added else []
        clauses += [
            f"{format_spec(value)} SET {locations[value]}"
            for value in existing.intersection(replaced, locations)
        ]
        clauses += [
            f"DROP IF EXISTS {format_spec(value)}"
            for value in existing - locations.keys()
        ]
        for clause in clauses:
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def stage_split_writes(
    rows: DataFrame,
    is_rejected: Column,
    accepted: PartitionedTable,
    rejected: PartitionedTable,
) -> list[StagedWrite]:
    """Split rows between two tables with the same partition column in a single pass, and return both staged writes."""
    extra_fields = StructType(
        [
            column
            for column in rejected.schema
            if column.name not in accepted.schema.names
        ]
    )
    flagged_df = conform_to_schema(
        rows.withColumn("is_rejected", is_rejected),
        schema(accepted.schema, extra_fields, is_rejected=BOOLEAN),
    )
    staged_writes = {
        "is_rejected=false": accepted.new_draft(),
        "is_rejected=true": rejected.new_draft(),
    }
    with accepted.location.temporary_child("_staging") as staging_folder:
        output_folder = staging_folder / "rows"
        output_folder.write(
            flagged_df.fillna(False, ["is_rejected"]),
            ["is_rejected", accepted.partition_column],
        )
        for name in output_folder.names():
            staged_writes[name].table.data.create()
            (output_folder / name).move_to(staged_writes[name].folder)
    # Create the staged folder even for a table that received no rows.
    for staged in staged_writes.values():
        staged.folder.create()
    return list(staged_writes.values())


def _get_latest_publishes(markers: list[str]) -> dict[str, tuple[str, str]]:
    """Return the latest committed (commit id, write id) per partition name. Markers sort in publish order."""
    marker_names = set(markers)
    entries = (marker.split("-", 2) for marker in markers if "-" in marker)
    return {
        partition: (commit_id, write_id)
        for commit_id, write_id, partition in entries
        if commit_id in marker_names
    }


def _parse_partition_value(partition: str) -> str:
    """Extract the value from a `column=value` partition name, decoding the special characters that Spark escapes."""
    return unquote(partition.partition("=")[2])
