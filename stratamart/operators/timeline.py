"""Skew-tolerant, time-ordered window functions that don't require all of a key's rows in one task.

A hot key's history is split into time slices. The window runs within each slice, and values from other slices are
carried over through one summary row per slice. Without hot keys, every method uses a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    size,
    struct,
    when,
    zeroifnull,
)

from stratamart.functions.arrays import count_below, long_array
from stratamart.functions.times import epoch_micros
from stratamart.operators.frames import union_all
from stratamart.operators.skew import (
    HotKeys,
    find_hot_keys,
    key_hash,
    lookup_by_hot_key,
    row_salt,
    sizing_sample,
)


@dataclass(frozen=True)
class Timeline:
    """A window definition partitioned by `keys` and ordered by `time`, then by the tiebreaker columns `ties`.

    Timestamps must not be null. Rows with the same key and timestamp share a slice, so collapse duplicates first.
    `cuts` maps each hot key's hash to its ascending slice boundaries (inclusive ends, in epoch microseconds).
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()
    cuts: Mapping[int, list[int]] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        ties: Sequence[str] = (),
        hot: HotKeys | None = None,
    ) -> Timeline:
        """Build a timeline that splits hot keys into roughly equal slices, detecting them unless `hot` is given."""
        timestamped = df.filter(isnotnull(time_col))
        hot = find_hot_keys(timestamped, keys) if hot is None else hot
        if not hot:
            return cls(keys, time_col, ties)
        max_slices = max(hot.values())
        probabilities = [index / max_slices for index in range(1, max_slices)]
        sample, _ = sizing_sample(timestamped.select(*keys, time_col))
        quantiles = (
            sample.filter(key_hash(keys).isin(*hot))
            .groupBy(key_hash(keys))
            .agg(percentile_approx(epoch_micros(time_col), probabilities))
        )
        boundaries = {
            key: sorted(set(times[:: max_slices // hot[key]]))
            for key, times in quantiles.collect()
        }
        return cls(keys, time_col, ties, boundaries)

    @property
    def is_hot(self) -> Column:
        """Whether the row's key is split into slices."""
        return key_hash(self.keys).isin(*self.cuts)

    @property
    def own_cuts(self) -> Column:
        """The slice boundaries for the row's key, or null if the key isn't hot."""
        return lookup_by_hot_key(
            self.keys, self.cuts, array(*map(long_array, self.cuts.values()))
        )

    @property
    def slice_number(self) -> Column:
        """The row's slice index: the number of its key's boundaries strictly before its timestamp."""
        max_boundaries = max(len(times) for times in self.cuts.values())
        return when(
            self.is_hot,
            count_below(self.own_cuts, epoch_micros(self.time), max_boundaries),
        ).otherwise(0)

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the lag of `value`, null on a key's first row. Requires unique times per key and non-null values."""
        return self._add(
            df,
            output_col,
            inside=lag(value).over(self._inside_slice),
            summary=max_by(value, self.time),
            outside=lag("_summary").over(self._across_slices),
            combine=coalesce,
        )

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the lead of `value`, null on a key's last row. Requires unique times per key and non-null values."""
        return self._add(
            df,
            output_col,
            inside=lead(value).over(self._inside_slice),
            summary=min_by(value, self.time),
            outside=lead("_summary").over(self._across_slices),
            combine=coalesce,
        )

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column, *, own_row: bool = True
    ) -> DataFrame:
        """Add the running maximum of `value` per key, ignoring nulls. Includes the current row if `own_row` is true."""
        return self._add(
            df,
            output_col,
            inside=F.max(value).over(_cumulative_window(self._inside_slice, own_row)),
            summary=F.max(value),
            outside=F.max("_summary").over(
                _cumulative_window(self._across_slices, own_row=False)
            ),
            combine=greatest,
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of `value` per key, including the current row. `value` must not be null."""
        return self._add(
            df,
            output_col,
            inside=F.sum(value).over(
                _cumulative_window(self._inside_slice, own_row=True)
            ),
            summary=F.sum(value),
            outside=F.sum("_summary").over(
                _cumulative_window(self._across_slices, own_row=False)
            ),
            combine=lambda inside, outside: inside + zeroifnull(outside),
        )

    @property
    def _inside_slice(self) -> WindowSpec:
        slice_cols = ["_slice"] if self.cuts else []
        return Window.partitionBy(*self.keys, *slice_cols).orderBy(
            self.time, *self.ties
        )

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy("_key").orderBy("_slice")

    def _add(
        self,
        df: DataFrame,
        output_col: str,
        *,
        inside: Column,
        summary: Column,
        outside: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if not self.cuts:
            return df.withColumn(output_col, inside)
        sliced = df.withColumns(
            {"_key": struct(*self.keys), "_slice": self.slice_number}
        )
        # One row per slice of a hot key, so the number of boundaries limits the broadcast size.
        cross_slice_values = (
            sliced.filter(self.is_hot)
            .groupBy("_key", "_slice")
            .agg(summary.alias("_summary"))
            .select("_key", "_slice", outside.alias("_outside"))
        )
        return (
            sliced.withColumn("_inside", inside)
            .join(broadcast(cross_slice_values), ["_key", "_slice"], "left")
            .select(
                *df.columns, combine(col("_inside"), col("_outside")).alias(output_col)
            )
        )


def _cumulative_window(window: WindowSpec, own_row: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if own_row else -1
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Left-join each event to the latest version of its key at or before the event time.

    Among versions with the same timestamp, the maximum by the remaining columns is used. Both sides are unioned and
    sorted by time, so the cost grows with the sum of a key's events and versions rather than their product, and no
    event is dropped or duplicated.
    """
    value_cols = [name for name in versions.columns if name not in (key, version_time)]
    changes = versions.filter(isnotnull(key) & isnotnull(version_time)).select(
        key,
        col(version_time).alias(event_time),
        struct(version_time, *value_cols).alias("_version"),
    )
    combined = union_all([events, changes])
    timeline = Timeline.of(combined.filter(isnotnull(key)), [key], event_time)

    # Salt rows that don't depend on others in the window. Slicing can't split rows with the same timestamp, but a very
    # frequent timestamp becomes a boundary, and events on a boundary get their version from slices ending by then.
    can_salt = isnull(key) | isnull(event_time)
    if timeline.cuts:
        on_boundary = get(timeline.own_cuts, col("_slice")).eqNullSafe(
            epoch_micros(event_time)
        )
        sliced = (
            combined.withColumn("_slice", timeline.slice_number)
            .withColumns(
                {
                    "_is_alone": can_salt | on_boundary,
                    "_slice": col("_slice") + on_boundary.cast("int"),
                }
            )
            .join(
                broadcast(_get_versions_at_boundaries(changes, timeline)),
                [key, "_slice"],
                "left",
            )
        )
    else:
        sliced = combined.withColumns(
            {"_is_alone": can_salt, "_slice": lit(0), "_carried": lit(None)}
        )

    window = Window.partitionBy(key, "_slice", "_salt").orderBy(
        event_time, isnull("_version")
    )
    return (
        sliced.withColumn("_salt", when(col("_is_alone"), row_salt(combined)))
        .withColumn(
            "_match",
            greatest(
                F.max("_version").over(_cumulative_window(window, own_row=True)),
                "_carried",
            ),
        )
        .filter("_version IS NULL")
        .select(*events.columns, "_match.*")
    )


def _get_versions_at_boundaries(changes: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the version in effect at the start of each slice of a hot key, with at most one row per boundary."""
    next_change_slice = lead("_slice").over(
        Window.partitionBy(*timeline.keys).orderBy("_slice")
    )
    return (
        changes.filter(timeline.is_hot)
        .withColumn("_slice", timeline.slice_number)
        .groupBy(*timeline.keys, "_slice")
        .agg(F.max("_version").alias("_carried"))
        .withColumn("_until", coalesce(next_change_slice, size(timeline.own_cuts)))
        .filter("_slice < _until")
        .selectExpr(
            *timeline.keys,
            "explode(sequence(_slice + 1, _until)) AS _slice",
            "_carried",
        )
    )
