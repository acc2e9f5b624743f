"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

Several built-in functions convert these to the session time zone first, which shifts timestamps that fall into a
daylight saving gap. The expressions here use subtraction to avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    to_date,
    trunc,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date) -> Column:
    """Return a `timestamp_ntz` literal. A plain date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return timestamp_literal(_EPOCH) + expr(_MICROSECOND) * unix_micros(timestamp)


def date_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return to_date(timestamp_col)


def week_of(timestamp_col: str) -> Column:
    """Return the Monday on or before a timestamp."""
    return trunc(date_of(timestamp_col), "week")


def epoch_micros(timestamp_col: str) -> Column:
    """Return the exact number of microseconds since the Unix epoch."""
    return call_function(
        "div", col(timestamp_col) - timestamp_literal(_EPOCH), expr(_MICROSECOND)
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from `start_col` to `end_col`, truncating any fraction."""
    return (col(end_col) - col(start_col)).cast("long")
