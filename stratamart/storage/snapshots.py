"""Mutable tables with snapshot isolation. Each change creates a new snapshot, so readers never see partial writes.

Commits use optimistic concurrency: snapshot n is published by renaming a marker to `published/n`. Only one writer can
succeed; the others retry their change on top of the new snapshot. Like Spark's own commits, this requires an atomic
directory rename. On file systems without one, use a single writer.

Large tables are split into parts, which are plain Parquet folders. Merges are copy-on-write: only parts containing a
source key are rewritten, and the new snapshot references the unchanged parts alongside the new ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from itertools import takewhile
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct, when
from pyspark.sql.types import StructType

from stratamart.functions.quoting import quote_literal
from stratamart.operators.frames import (
    conform_to_schema,
    run_in_parallel,
    create_local_df,
)
from stratamart.operators.sizes import coalesce_small_partitions
from stratamart.operators.skew import HotKeys, lookup
from stratamart.operators.upsert import refuse_conflicts, repeated_keys, upsert
from stratamart.storage.folders import Folder, FolderTracker
from stratamart.storage.scratch import staging

logger = logging.getLogger(__name__)

Change = Callable[[DataFrame], DataFrame]
Audit = Callable[[DataFrame], None]

# Column that `revise` uses to track a row's original part and values.
ORIGIN = "_origin"

_PART = "part"
_PART_LIST = "_parts"


@dataclass(frozen=True)
class Snapshot:
    """A published version of a table. `label` identifies the run or batch that created it."""

    version: int
    write_id: str
    label: str = ""


# Initial table state, before the first write.
_EMPTY_SNAPSHOT = Snapshot(0, "empty")


class SnapshotTable:
    """A versioned, unpartitioned Parquet table, registered in the catalog if it has a `name`.

    If `parted_by` is set to a low-cardinality SQL expression, each write creates one part per distinct value.
    """

    def __init__(
        self,
        location: Folder,
        schema: StructType,
        name: str | None = None,
        parted_by: str | None = None,
    ):
        self.spark = location.spark
        self.location = location
        self.schema = schema
        self.name = name
        self.parted_by = parted_by
        self.data = location / "data"
        self._markers = location / "published"
        self._own = FolderTracker()
        self._part_lists = {_EMPTY_SNAPSHOT.write_id: []}

    def register(self) -> None:
        """Register the table in the catalog and point it at the latest snapshot."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet "
            f"LOCATION {quote_literal((self.data / _EMPTY_SNAPSHOT.write_id).create().path)}"
        )
        self._update_catalog()

    def history(self) -> list[Snapshot]:
        """Return the lineage of the latest snapshot, oldest first, excluding rolled-back snapshots."""
        lineage = [_EMPTY_SNAPSHOT]
        write_ids = [_EMPTY_SNAPSHOT.write_id]
        for snapshot in map(self._snapshot, self._markers.names()):
            index = (
                write_ids.index(snapshot.write_id)
                if snapshot.write_id in write_ids
                else len(lineage)
            )
            lineage[index:], write_ids[index:] = [snapshot], [snapshot.write_id]
        return lineage[1:]

    def latest(self) -> Snapshot:
        versions = self._markers.names()
        return self._snapshot(versions[-1]) if versions else _EMPTY_SNAPSHOT

    def before(self, labels: Collection[str]) -> Snapshot:
        """Return the snapshot preceding the first commit with any of `labels`, or the latest if none matches."""
        return [
            _EMPTY_SNAPSHOT,
            *takewhile(lambda snapshot: snapshot.label not in labels, self.history()),
        ][-1]

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Later commits don't affect the returned DataFrame."""
        return self._read(self._parts(snapshot or self.latest()))

    def write(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot's contents."""
        return self._commit(lambda _: (rows, []), label)

    def update(
        self, transform: Change, label: str = "", audit: Audit | None = None
    ) -> DataFrame:
        """Overwrite the table with `transform(current rows)` and return the new snapshot's contents.

        `audit` receives the written rows before they are visible to readers, and can abort the commit by raising.
        """
        return self._commit(
            lambda parts: (transform(self._read(parts)), []), label, audit
        )

    def update_parts(
        self,
        row_filter: Change,
        transform: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
        audit: Audit | None = None,
    ) -> DataFrame:
        """Like `update`, but rewrite only the parts containing rows selected by `row_filter`.

        Those parts are replaced with `transform(rows of affected parts, rows of all other parts)`.
        """

        def plan_update(parts: list[str]) -> tuple[DataFrame, list[str]]:
            matched_parts = (
                _collect_parts(row_filter(self._read(parts, with_part=True)))
                if parts
                else []
            )
            affected_parts, retained_parts = self._divided(parts, matched_parts)
            return (
                transform(self._read(affected_parts), self._read(retained_parts)),
                retained_parts,
            )

        return self._commit(plan_update, label, audit)

    def revise(
        self, keys_df: DataFrame, transform: Change, label: str = ""
    ) -> DataFrame:
        """Replace the rows matching `keys_df` with `transform(matched rows)` and return the updated table.

        Suited to transforms that leave most rows unchanged, since only parts with a changed row are rewritten.
        Each input row has an `ORIGIN` column, which `transform` must pass to its replacement row and to no other.
        This allows old and new rows to be compared without a join. Inserted rows have a null `ORIGIN`.
        """
        row = struct(*self.schema.names)
        origin = col(ORIGIN)

        def plan_revision(parts: list[str]) -> tuple[DataFrame, list[str]]:
            old_df = lookup(
                self._read(parts, with_part=True),
                distinct_keys_df,
                keys_df.columns,
                "semi",
            )
            new_df = transform(
                old_df.withColumn(ORIGIN, struct(_PART, row.alias("row"))).drop(_PART)
            )
            if not parts:
                return new_df, []
            # Only unchanged rows keep their part value, so a part whose row count drops has been modified.
            new_df = stage(
                new_df.select(
                    *self.schema.names,
                    when(row == origin["row"], origin[_PART]).alias(_PART),
                )
            )
            changed_parts_df = (
                old_df.groupBy(_PART).count().subtract(new_df.groupBy(_PART).count())
            )
            affected_parts, retained_parts = self._divided(
                parts, _collect_parts(changed_parts_df)
            )
            unmatched_df = lookup(
                self._read(affected_parts), distinct_keys_df, keys_df.columns, "anti"
            )
            rewritten_df = new_df.filter(
                isnull(_PART) | col(_PART).isin(*affected_parts)
            ).drop(_PART)
            return (
                coalesce_small_partitions(unmatched_df.union(rewritten_df)),
                retained_parts,
            )

        with staging(self.spark, "revision") as stage:
            # Staging gives Spark accurate size statistics, so it broadcasts a small key set and avoids a table shuffle.
            distinct_keys_df = stage(keys_df.distinct())
            return self._commit(plan_revision, label)

    def merge(
        self,
        source: DataFrame | Change,
        keys: Sequence[str],
        label: str = "",
        audit: Audit | None = None,
        action_column: str | None = None,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Upsert `source`, a DataFrame or a function of the current rows. Raises `MergeConflict` on ambiguous matches.

        `hot` gives the hot (skewed) keys of the table and the source, if known.
        """

        def plan_merge(parts: list[str]) -> tuple[DataFrame, list[str]]:
            target_df = self._read(parts, with_part=True)
            source_df = source(target_df.drop(_PART)) if callable(source) else source
            if not parts:
                return upsert(target_df.drop(_PART), source_df, keys, action_column), []
            # Staging gives Spark accurate size statistics, so it broadcasts a small source and avoids a table shuffle.
            source_df = stage(source_df)
            matched_parts, has_dups = _matches(target_df, source_df, keys, hot)
            affected_parts, retained_parts = self._divided(parts, matched_parts)
            merged = upsert(
                self._read(affected_parts),
                source_df,
                keys,
                action_column,
                has_repeats=has_dups,
                hot=hot,
            )
            return coalesce_small_partitions(merged), retained_parts

        with staging(self.spark, "merge-source") as stage:
            return self._commit(plan_merge, label, audit)

    def undo(self, label: str) -> None:
        """Roll back to the snapshot preceding the commits with `label`, if there are any. No data is copied.

        Raises `ValueError` if a commit with a different label has been made since.
        """
        latest = self.latest()
        target = self.before([label])
        later_labels = {
            snapshot.label
            for snapshot in self.history()
            if snapshot.version > target.version
        }
        if not later_labels:
            return
        if not all((self.data / part).exists() for part in self._parts(target)):
            raise FileNotFoundError(
                f"The snapshot before {label} is gone from {self.location.path}"
            )
        if later_labels != {label} or not self._publish(
            replace(target, version=latest.version + 1)
        ):
            raise ValueError(f"Later changes to {self.location.path} build on {label}")
        self._update_catalog()

    def superseded(self, retention: timedelta = timedelta(0)) -> list[Folder]:
        """List expired folders of old snapshots and uncommitted writes, if nothing was published within `retention`."""
        all_parts = [
            part
            for write_id in self.data.names()
            if write_id != _EMPTY_SNAPSHOT.write_id
            for part in self._parts_in(write_id)
        ]
        latest = self.latest()
        if (
            latest.version
            and (self._markers / f"{latest.version:010d}").age() < retention
        ):
            return []
        unreferenced = [
            self.data / part for part in all_parts if part not in self._parts(latest)
        ]
        return [folder for folder in unreferenced if folder.age() >= retention]

    def free_superseded(self, retention: timedelta) -> list[Folder]:
        """Delete the `superseded` folders written by this instance. Those from earlier runs are kept and returned."""
        return self._own.remove(self.superseded(retention))

    def _commit(
        self,
        plan: Callable[[list[str]], tuple[DataFrame, list[str]]],
        label: str,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Commit a snapshot, retrying on conflict. `plan` maps the current parts to (rows to write, parts to keep)."""
        while True:
            base = self.latest()
            pending = Snapshot(base.version + 1, uuid4().hex[:16], label)
            df, retained_parts = plan(self._parts(base))
            df = conform_to_schema(df, self.schema)
            folder = self._own.add(self.data / pending.write_id)
            if self.parted_by:
                part_name = expr(
                    f"regexp_replace(concat_ws('', '_', {self.parted_by}), '[^A-Za-z0-9-]', '_')"
                )
                folder.write(df.withColumn(_PART, part_name), partition_by=[_PART])
                folder.write_lines(
                    _PART_LIST, [*retained_parts, *self._parts_in(pending.write_id)]
                )
            else:
                folder.write(df)
            staged_df = self.read(pending)
            if audit:
                audit(staged_df)
            if self._publish(pending):
                self._update_catalog()
                return staged_df
            logger.info(
                "Another job has changed %s meanwhile; applying the change again",
                self.location.path,
            )

    def _divided(
        self, parts: list[str], affected_parts: list[str]
    ) -> tuple[list[str], list[str]]:
        """Split `parts` into those to rewrite and those to keep. Without `parted_by`, the whole table is rewritten."""
        retained_parts = [
            part for part in parts if self.parted_by and part not in affected_parts
        ]
        return [part for part in parts if part not in retained_parts], retained_parts

    def _parts_in(self, write_id: str) -> list[str]:
        """List the part folders created by a write, relative to `data`."""
        return (
            [f"{write_id}/{name}" for name in (self.data / write_id).names()]
            if self.parted_by
            else [write_id]
        )

    def _parts(self, snapshot: Snapshot) -> list[str]:
        write_id = snapshot.write_id
        if write_id not in self._part_lists:
            self._part_lists[write_id] = (
                (self.data / write_id).read_lines(_PART_LIST)
                if self.parted_by
                else [write_id]
            )
        return self._part_lists[write_id]

    def _read(self, parts: Sequence[str], with_part: bool = False) -> DataFrame:
        if not parts:
            df = create_local_df(self.spark, [], self.schema)
            part_expr = "''"
        else:
            df = self.spark.read.schema(self.schema).parquet(
                *((self.data / part).path for part in parts)
            )
            depth = parts[0].count("/") + 1
            part_expr = f"substring_index(substring_index(_metadata.file_path, '/', {-depth - 1}), '/', {depth})"
        return df.selectExpr("*", f"{part_expr} AS {_PART}") if with_part else df

    def _snapshot(self, version: str) -> Snapshot:
        (marker,) = (self._markers / version).names()
        write_id, _, label = marker.partition("-")
        return Snapshot(int(version), write_id, unquote(label))

    def _publish(self, snapshot: Snapshot) -> bool:
        """Try to publish `snapshot` as the next version. Return False if another writer claimed that version first."""
        # On conflict, the marker is moved inside the existing version folder, where its underscore prefix hides it.
        temp_marker = self._markers / f"_{snapshot.write_id}"
        version = f"{snapshot.version:010d}"
        (temp_marker / f"{snapshot.write_id}-{quote(snapshot.label, safe='')}").create()
        temp_marker.move_to(self._markers / version)
        return self._snapshot(version) == snapshot

    def _update_catalog(self) -> None:
        """Point the catalog at the latest snapshot, retrying after concurrent commits so it is never left stale."""
        registered = _EMPTY_SNAPSHOT
        while self.name and (latest := self.latest()) != registered:
            # Spark treats the location as a glob pattern, so a single ALTER TABLE switches all parts at once.
            parts = self._parts(latest) or [_EMPTY_SNAPSHOT.write_id]
            location = self.data / (
                parts[0] if len(parts) == 1 else f"{{{','.join(parts)}}}"
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {quote_literal(location.path)}"
            )
            registered = latest


def _matches(
    target: DataFrame, source: DataFrame, keys: Sequence[str], hot: HotKeys | None
) -> tuple[list[str], bool]:
    """Return the target parts containing a source key, and whether the source has duplicate keys.

    Raises `MergeConflict` if a duplicate key also exists in the target. Only key columns are read.
    """
    matched = lookup(target.select(*keys, _PART), source, keys, "semi", hot=hot)
    dup_keys = repeated_keys(source, keys)
    parts, is_unique = run_in_parallel(
        target.sparkSession, [partial(_collect_parts, matched), dup_keys.isEmpty]
    )
    if not is_unique:
        refuse_conflicts(target, dup_keys, hot)
    return parts, not is_unique


def _collect_parts(rows: DataFrame) -> list[str]:
    return [row[0] for row in rows.select(_PART).distinct().collect()]
