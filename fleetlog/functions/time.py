"""Time helpers: the report instant, trailing windows and buckets.

Every time filter in the reports is relative to an ``as_of`` instant. Passing
it explicitly keeps a report reproducible; ``None`` means the session's current
local time, as a live dashboard would use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_literal(as_of: str | _dt.datetime | None) -> Column:
    """``as_of`` as a ``timestamp_ntz`` literal.

    ``F.lit(datetime)`` would produce a zoned timestamp, so the value goes
    through a string cast instead.
    """
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp_ntz")


def trailing(ts: Column, as_of: str | _dt.datetime | None, hours: int) -> Column:
    """``as_of - hours < ts <= as_of``: strict lower bound, inclusive upper."""
    end = as_of_literal(as_of)
    return (ts > end - F.make_dt_interval(F.lit(0), F.lit(hours))) & (ts <= end)


def trailing_dates(date: Column, as_of: str | _dt.datetime | None, hours: int) -> Column:
    """The dates a trailing window can touch, for pruning date partitions.

    Catalyst does not derive a partition filter from a filter on the
    timestamp, so tables partitioned by event date get this one as well.
    """
    end = as_of_literal(as_of)
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    return (date >= F.to_date(start)) & (date <= F.to_date(end))


# Truncation is done on the wall-clock fields: ``date_trunc`` would go through
# a zoned timestamp in the session time zone and move wall times that fall
# into a daylight-saving gap (02:30 on a spring-forward day becomes 03:30).

def hour_of(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, whatever the session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def minute_of(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the minute."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.minute(ts), F.lit(0))


def second_of(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the second."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.minute(ts), F.second(ts))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_instant(ts: Column) -> Column:
    """The zoned timestamp whose UTC wall clock equals the ``timestamp_ntz``
    value, for APIs that need a zoned time (watermarks, event-time windows)."""
    return F.timestamp_micros(epoch_micros(ts))


def wall_clock(instant: Column) -> Column:
    """Inverse of :func:`as_instant`."""
    return _epoch() + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (F.unix_micros(instant) / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def next_midnight(day: Column) -> Column:
    """Start of the day after ``day``, as ``timestamp_ntz``."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` wall clock.

    Built from the date and clock fields, so no session time zone takes part
    (``timestamp_diff`` and casts to ``timestamp`` go through the session zone
    and shift wall times inside a daylight-saving gap).
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(ts).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint")
    )


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return ((epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000)).cast("bigint")
