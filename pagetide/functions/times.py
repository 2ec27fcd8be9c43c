"""Date and duration helpers. Timestamps are timezone-naive, and results don't depend on the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bround,
    col,
    concat,
    floor,
    inline,
    lit,
    lpad,
    make_dt_interval,
    month,
    pmod,
    struct,
    trunc,
    year,
)

EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range. It is empty if `start` is after `end`."""

    start: date
    end: date

    @property
    def days(self) -> list[date]:
        """All dates in the range, in ascending order."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def covers(self, column: str = "event_date") -> Column:
        """Return a date range filter that supports predicate pushdown."""
        return col(column).between(self.start, self.end)


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def week_start(column: str = "event_date") -> Column:
    """Truncate a date to the Monday of its week, aliased as `week_start`."""
    return trunc(column, "week").alias("week_start")


def year_month(column: str = "event_date") -> Column:
    """Format a date as yyyyMM, aliased as `year_month`."""
    return lpad((year(column) * 100 + month(column)).cast("string"), 6, "0").alias(
        "year_month"
    )


def explode_periods(**period_starts: Column) -> Column:
    """Explode each row into one row per named period, with `period` and `period_start` columns."""
    periods = (
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    )
    return inline(array(*periods))


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to a Spark day-time interval, truncated to whole seconds."""
    return make_dt_interval(secs=lit(int(duration.total_seconds())))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamps as a decimal."""
    return (end - start).cast("decimal(18,6)")


def time_slot(timestamp: Column, window_size: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor(
        floor(seconds_between(start_of_day(EPOCH), timestamp))
        / window_size.total_seconds()
    )


def slot_start(timestamp: Column, window_size: timedelta) -> Column:
    """Return the start of the timestamp's `time_slot` window."""
    return start_of_day(EPOCH) + time_slot(timestamp, window_size) * interval(
        window_size
    )


def minutes_and_seconds(seconds: Column) -> Column:
    """Format seconds as `m:ss`. Seconds are rounded half to even with no carry into minutes, so 59.6 gives `0:60`."""
    remainder = bround(pmod(seconds, lit(60))).cast("int").cast("string")
    return concat(floor(seconds / 60).cast("string"), lit(":"), lpad(remainder, 2, "0"))
