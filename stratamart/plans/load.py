"""Orchestration of a batch of runs through the layers: validation, publishing and failure tracking.

A load processes any number of runs at once. Rows carry their `run_id`, so a layer takes one validation query and one
write for all runs, and failed runs are excluded. Only tables that are updated in place are processed run by run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import MapType

from stratamart.functions.times import timestamp_literal, utc_now
from stratamart.operators.frames import run_in_parallel, create_local_df, union_all
from stratamart.operators.upsert import MergeConflict
from stratamart.quality.gate import QualityGate, InvalidData
from stratamart.schemas import AUDIT, LONG, TEXT, schema
from stratamart.storage.partitioned import StagedWrite, stage_split_writes
from stratamart.storage.snapshots import Audit, Change, SnapshotTable
from stratamart.storage.warehouse import Partitioned, Snapshotted, Warehouse

logger = logging.getLogger(__name__)

PUBLISHED = "published"
RUN_LOG = Partitioned(
    "run_log", schema(schema(outcome=TEXT, row_counts=MapType(TEXT, LONG)), AUDIT)
)

# A layer's DataFrames, keyed by table name.
Layer = Mapping[str, DataFrame]
# Takes a table, a run ID and an audit callback, publishes that run's change, and returns the updated table contents.
Step = Callable[[SnapshotTable, str, Audit], DataFrame]


@dataclass(frozen=True)
class Dataset:
    """Rows to write to a target table, each tagged with its `run_id`.

    For a partitioned table, the runs' partitions are overwritten. If `quarantine` is set, rows with a `reason` are
    routed there instead. A snapshotted table is upserted on `merge_keys`. A dataset the job has already `published` is
    only passed to the next layer. For a potentially very large dataset, `checked_as` provides aggregated rows to
    validate instead, and the full rows are written only for the runs that pass.
    """

    table: Partitioned | Snapshotted
    rows: DataFrame
    quarantine: Partitioned | None = None
    merge_keys: Sequence[str] = ()
    published: bool = False
    checked_as: DataFrame | None = None


def require_tables(layer: Layer, *tables: Partitioned | Snapshotted) -> list[DataFrame]:
    """Return the layer's DataFrames for the given tables. Raises `ValueError` if any is missing."""
    missing = [table.name for table in tables if table.name not in layer]
    if missing:
        raise ValueError(
            f"Required datasets are missing: {', '.join(missing)}; given: {', '.join(layer) or 'none'}"
        )
    return [layer[table.name] for table in tables]


def filter_by_runs(df: DataFrame, *run_ids: str) -> DataFrame:
    """Return the rows that belong to any of the given runs."""
    return df.filter(col("run_id").isin(*run_ids))


def with_run_id(df: DataFrame, run_id: str) -> DataFrame:
    """Set the `run_id` column to the given value on every row."""
    return df.withColumn("run_id", lit(run_id))


class Load:
    """Validates and publishes a batch of runs, tracking which are still active and why the others failed.

    If `resuming` is set, changes published by an earlier, interrupted attempt at these runs are reused.
    """

    def __init__(
        self, gate: QualityGate, run_ids: Iterable[str], resuming: bool = False
    ):
        self.gate = gate
        self.warehouse: Warehouse = gate.warehouse
        self.run_ids = sorted(set(run_ids))
        self.resuming = resuming
        self.failures: dict[str, InvalidData | MergeConflict] = {}
        # Runs that failed an audit in the current layer and still need its other validation suites run.
        self._refused: list[str] = []
        self._loaded_at = timestamp_literal(utc_now())
        self._table_sizes: dict[str, dict[str, int]] = {
            run_id: {} for run_id in self.run_ids
        }

    @property
    def live_runs(self) -> list[str]:
        return [run_id for run_id in self.run_ids if run_id not in self.failures]

    @property
    def only_run(self) -> str:
        """The run ID, for jobs that load their entire source as a single run."""
        if len(self.run_ids) != 1:
            raise ValueError(
                f"This job loads one run at a time, not {len(self.run_ids)}"
            )
        return self.run_ids[0]

    def outcome(self, run_id: str) -> str:
        """Return 'published', 'merge' for a merge conflict, or the name of the dataset that failed validation."""
        failure = self.failures.get(run_id)
        if failure is None:
            return PUBLISHED
        return failure.dataset if isinstance(failure, InvalidData) else "merge"

    def check(self, layer: Layer) -> None:
        """Run every dataset's validation suite for each active run, and record the runs that fail any of them."""
        self.failures = (
            self.gate.check(layer, sorted([*self.live_runs, *self._refused]))
            | self.failures
        )
        self._refused = []

    def admit(self, datasets: Sequence[Dataset]) -> Layer:
        """Validate stored source rows in place, then copy the runs that pass all suites. Returns the copied rows."""
        self._validate(datasets, drafts={})
        return self._publish(datasets, self._stage(datasets))

    def promote(self, datasets: Sequence[Dataset]) -> Layer:
        """Stage a derived layer, validate it, publish the runs that pass all suites, and read it back.

        This write-audit-publish pattern computes the layer once and publishes exactly the rows that were validated.
        """
        drafts = self._stage(
            [dataset for dataset in datasets if dataset.checked_as is None]
        )
        self._validate(datasets, drafts)
        drafts |= self._stage(
            [dataset for dataset in datasets if dataset.checked_as is not None]
        )
        return self._publish(datasets, drafts)

    def advance(
        self, table_spec: Snapshotted, step: Step, view: Change = lambda df: df
    ) -> Dataset:
        """Apply `step` for each active run in order, and return a `view` of the table after each, tagged by run ID.

        Later runs depend on earlier ones, so no run may be applied twice after a restart: a published change is
        reused, and a rejected one is logged immediately.
        """
        table = self.warehouse.table(table_spec)
        applied_snapshots = (
            {snapshot.label: snapshot for snapshot in table.history()}
            if self.resuming
            else {}
        )

        def apply_run(run_id: str) -> DataFrame:
            def audit(staged_df: DataFrame) -> None:
                try:
                    self.gate.audit(table_spec.name, run_id)(staged_df)
                except InvalidData:
                    self._refused.append(run_id)
                    run_views.append(with_run_id(view(staged_df), run_id))
                    raise

            if run_id not in applied_snapshots:
                return step(table, run_id, audit)
            # Audit again, since the interrupted attempt may not have saved its validation results.
            published_df = table.read(applied_snapshots[run_id])
            audit(published_df)
            return published_df

        current_df = table.read(table.before(self.run_ids) if self.resuming else None)
        run_views = [view(current_df).limit(0)]
        row_count = None
        for run_id in self.run_ids:
            was_active = run_id not in self.failures
            if was_active:
                try:
                    current_df = apply_run(run_id)
                except (InvalidData, MergeConflict) as failure:
                    self.failures[run_id] = failure
                else:
                    run_views.append(with_run_id(view(current_df), run_id))
                    row_count = self.gate.row_counts(run_id).get(table_spec.name)
            row_count = current_df.count() if row_count is None else row_count
            self._table_sizes[run_id][table_spec.name] = row_count
            if was_active and run_id in self.failures:
                self.log_outcomes([run_id])
        return Dataset(table_spec, union_all(run_views), published=True)

    def log_outcomes(self, run_ids: Sequence[str]) -> None:
        """Mark the runs as finished in the run log, with their outcomes and dataset row counts."""
        entries = [
            {
                "run_id": run_id,
                "outcome": self.outcome(run_id),
                "row_counts": self.gate.row_counts(run_id) | self._table_sizes[run_id],
            }
            for run_id in run_ids
        ]
        self.warehouse.table(RUN_LOG).write(
            self._stamped(
                create_local_df(self.warehouse.spark, entries, RUN_LOG.schema)
            )
        )

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("etl_inserted", self._loaded_at)

    def _stage(self, datasets: Sequence[Dataset]) -> dict[str, StagedWrite]:
        """Stage the active runs' rows for all partitioned tables in parallel."""

        def stage_dataset(dataset: Dataset) -> dict[str, StagedWrite]:
            table = self.warehouse.table(dataset.table)
            df = self._stamped(filter_by_runs(dataset.rows, *self.live_runs))
            if not dataset.quarantine:
                return {dataset.table.name: table.stage(df)}
            quarantine = self.warehouse.table(dataset.quarantine)
            accepted, rejected = stage_split_writes(
                df, isnotnull("reason"), table, quarantine
            )
            return {dataset.table.name: accepted, dataset.quarantine.name: rejected}

        pending = [
            dataset
            for dataset in datasets
            if isinstance(dataset.table, Partitioned) and not dataset.published
        ]
        staged = run_in_parallel(
            self.warehouse.spark,
            [partial(stage_dataset, dataset) for dataset in pending if self.live_runs],
        )
        return {name: draft for drafts in staged for name, draft in drafts.items()}

    def _validate(
        self, datasets: Sequence[Dataset], drafts: Mapping[str, StagedWrite]
    ) -> None:
        pending = {
            dataset.table.name: dataset.rows
            for dataset in datasets
            if not dataset.published
        }
        staged = {
            name: draft.read()
            for name, draft in drafts.items()
            if self.gate.guards(name)
        }
        aggregated = {
            dataset.table.name: dataset.checked_as
            for dataset in datasets
            if dataset.checked_as is not None
        }
        self.check(pending | staged | aggregated)

    def _publish(
        self, datasets: Sequence[Dataset], drafts: Mapping[str, StagedWrite]
    ) -> Layer:
        layer = {
            dataset.table.name: dataset.rows
            for dataset in datasets
            if dataset.published
        }
        pending = [dataset for dataset in datasets if not dataset.published]
        # Merge first, so that a conflict fails the run before any of its partitions are overwritten.
        for dataset in pending:
            if isinstance(dataset.table, Snapshotted):
                layer[dataset.table.name] = self._merge(dataset)
        publish_tasks = [
            partial(draft.table.publish, draft, self.live_runs)
            for draft in drafts.values()
        ]
        run_in_parallel(self.warehouse.spark, publish_tasks)
        for dataset in pending:
            if isinstance(dataset.table, Partitioned):
                layer[dataset.table.name] = self.warehouse.table(dataset.table).read(
                    self.live_runs
                )
        logger.info("Published %s for runs %s", ", ".join(layer), self.live_runs)
        return layer

    def _merge(self, dataset: Dataset) -> DataFrame:
        def merge_run(table: SnapshotTable, run_id: str, _: Audit) -> DataFrame:
            return table.merge(
                self._stamped(filter_by_runs(dataset.rows, run_id)),
                dataset.merge_keys,
                run_id,
            )

        return self.advance(dataset.table, merge_run).rows
