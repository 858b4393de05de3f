"""Column expressions for snapshot times and trailing windows.

A row with event time ``t`` is in window ``w`` of snapshot ``T`` when
``T - w <= t < T``.  With a literal snapshot the bounds fold to constants that
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from lakeshelf.config import TimeWindow, to_datetime


def time_literal(value: datetime | date | str, like: DataType | None = None) -> Column:
    """A typed time literal matching the event-time column's type.

    Zone-less timestamps (the default) are built from text, so the session time
    zone never shifts them.
    """
    moment = to_datetime(value)
    text = moment.isoformat(sep=" ")
    if isinstance(like, TimestampType):
        return F.lit(text).cast(TimestampType())
    if isinstance(like, DateType):
        return F.lit(text).cast(TimestampNTZType())
    return F.lit(text).cast(TimestampNTZType())


def shift(column: Column, by: timedelta) -> Column:
    """Move a time column by a duration (negative is earlier)."""
    if by == timedelta(0):
        return column
    return column + F.lit(by)


def window_column(window: TimeWindow) -> str:
    """Name of the boolean column marking membership of ``window``."""
    return f"in_{window.label}"


def widest(windows) -> TimeWindow:
    return max(windows, key=lambda w: w.length)


def snapshot_bounds(snapshot: datetime, windows) -> tuple[datetime, datetime]:
    """Earliest and latest-exclusive event times any window of ``snapshot`` needs."""
    return snapshot - widest(windows).length, snapshot
