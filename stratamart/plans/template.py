"""Base template for load jobs: build, validate and publish each layer in turn."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from stratamart.plans.load import RUN_LOG, Dataset, Layer, Load
from stratamart.quality.gate import QualityGate
from stratamart.quality.rules import Rule
from stratamart.sources.extracts import make_run_id
from stratamart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Backfill batch size. Limits both query plan size and the work repeated after a crash.
RUNS_PER_LOAD = 32


class LayeredJob(ABC):
    """Base class that orchestrates a medallion load. Subclasses define the three layers and their quality rules."""

    rules: Sequence[Rule] = ()

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @abstractmethod
    def build_bronze(self, load: Load) -> list[Dataset]:
        """Build raw copies of the sources."""

    @abstractmethod
    def build_silver(self, load: Load, bronze: Layer) -> list[Dataset]:
        """Build the dimension and fact datasets."""

    @abstractmethod
    def build_gold(self, load: Load, silver: Layer) -> list[Dataset]:
        """Build the data marts."""

    def finish(self, load: Load) -> None:
        """Optional hook called before runs are marked as finished. Does nothing by default."""

    def run(self, *run_ids: str) -> None:
        """Load the given runs, overwriting their previous output. Defaults to a run ID for the current minute.

        A failed run does not stop the others. Once all are processed, the earliest failed run's error is raised:
        `InvalidData`, which names the first dataset that failed, or `MergeConflict`.
        """
        failures = {}
        for batch in _batch_run_ids(run_ids or [make_run_id()], RUNS_PER_LOAD):
            failures.update(self.load(batch).failures)
        if failures:
            raise failures[min(failures)]

    def backfill(
        self, run_ids: Iterable[str], runs_per_load: int = RUNS_PER_LOAD
    ) -> dict[str, str]:
        """Load the runs missing from the run log in ascending order and return their outcomes.

        After a crash, calling this again resumes from the persisted state.
        """
        outcomes = {}
        for batch in _batch_run_ids(
            set(run_ids).difference(self.warehouse.table(RUN_LOG).partitions()),
            runs_per_load,
        ):
            load = self.load(batch, resuming=True)
            outcomes.update({run_id: load.outcome(run_id) for run_id in batch})
        return outcomes

    def load(self, run_ids: Iterable[str], resuming: bool = False) -> Load:
        """Load runs through all layers as if sequentially. A failure stops only that run, with no rollback."""
        with QualityGate(self.warehouse, self.rules) as gate:
            load = Load(gate, run_ids, resuming)
            bronze = load.admit(self.build_bronze(load))
            silver = load.promote(self.build_silver(load, bronze))
            load.promote(self.build_gold(load, silver))
            self.finish(load)
        load.log_outcomes(load.run_ids)
        for run_id, failure in sorted(load.failures.items()):
            logger.warning("Run %s stopped: %s", run_id, failure)
        return load


def _batch_run_ids(run_ids: Iterable[str], batch_size: int) -> list[list[str]]:
    sorted_ids = sorted(set(run_ids))
    return [
        sorted_ids[start : start + batch_size]
        for start in range(0, len(sorted_ids), batch_size)
    ]
