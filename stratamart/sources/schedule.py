"""The ETL run schedule. It grows with time rather than data volume, so it is embedded in queries as literals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stratamart.functions.arrays import count_below, long_array
from stratamart.functions.times import epoch_micros
from stratamart.operators.frames import collect_control_rows


@dataclass(frozen=True)
class Schedule:
    """Run ids and their start times in epoch microseconds, both sorted by start time."""

    run_ids: list[str]
    starts: list[int]

    @classmethod
    def of(cls, runs_df: DataFrame) -> Schedule:
        sorted_runs = sorted(
            collect_control_rows(runs_df.select(epoch_micros("started_at"), "run_id"))
        )
        return cls(
            [run_id for _, run_id in sorted_runs], [start for start, _ in sorted_runs]
        )

    def runs_before(self, timestamp_micros: Column) -> Column:
        """Count the runs that started strictly before the given timestamp."""
        return count_below(long_array(self.starts), timestamp_micros, len(self.starts))

    def run_ids_between(self, start: Column, end: Column) -> Column:
        """Return the run ids in the zero-based index range [`start`, `end`)."""
        return F.slice(lit(self.run_ids).cast("array<string>"), start + 1, end - start)
