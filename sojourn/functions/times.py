"""Parsing, rounding, arithmetic and formatting for wall-clock timestamps.

All timestamps are ``timestamp_ntz``. Several Spark date functions convert these through the session
time zone, which shifts values that fall in a daylight-saving gap; this module avoids those functions.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DAY_SECONDS = 24 * 3600

# The epoch here is 0001-01-01, not the Unix epoch. It is a Monday, and no timestamp precedes it.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_ORIGIN_TO_1970 = (date(1970, 1, 1) - date.min).days * DAY_SECONDS

# Matches timestamps such as 2023-04-03T10:15:30.250+0300. Fractional seconds and the UTC offset are optional.
_TIME_TEXT = r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:[+-]\d{4})?\z"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day``."""
    return F.lit(day).cast("timestamp_ntz")


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse a timestamp string as local time. The UTC offset is discarded, not applied; invalid input gives null."""
    return F.regexp_extract(text, _TIME_TEXT, 1).try_cast("timestamp_ntz")


def interval_since_origin(moment: ColumnOrName) -> Column:
    """Return the exact interval since 0001-01-01, which unlike a timestamp can be negated."""
    return as_column(moment) - F.expr(_ORIGIN)


def to_epoch_seconds(moment: ColumnOrName) -> Column:
    """Convert a whole-second timestamp to seconds since 0001-01-01."""
    return F.unix_timestamp(moment) + _ORIGIN_TO_1970


def to_rounded_epoch_seconds(moment: ColumnOrName) -> Column:
    """Return rounded seconds since 0001-01-01. The offset is added first because Spark truncates towards 1970."""
    return F.unix_timestamp(
        as_column(moment)
        + interval(timedelta(seconds=_ORIGIN_TO_1970, milliseconds=500))
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. Inverse of :func:`to_epoch_seconds`."""
    return F.expr(_ORIGIN) + seconds.cast("interval second")


def to_epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return (interval_since_origin(moment).cast("decimal(18, 6)") * 1_000_000).cast(
        "long"
    )


def from_epoch_micros(micros: int | None) -> Column:
    """Convert a constant number of microseconds to a timestamp. Inverse of :func:`to_epoch_micros`."""
    if micros is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.expr(_ORIGIN) + interval(timedelta(microseconds=micros))


def as_interval(seconds: ColumnOrName) -> Column:
    """Convert whole seconds to a day-to-second interval."""
    return as_column(seconds).cast("interval second").cast("interval day to second")


def round_to_second(moment: ColumnOrName) -> Column:
    """Round a timestamp half up to the nearest second, which may roll over to the next day."""
    return from_epoch_seconds(to_rounded_epoch_seconds(moment))


def elapsed_seconds(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Return whole wall-clock seconds from ``start`` to ``stop``; negative if reversed, null if either is null."""
    return F.unix_timestamp(stop) - F.unix_timestamp(start)


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def month_of(moment: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(moment), "month")


def week_of(moment: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(F.to_date(moment), "week")


def month_before(moment: ColumnOrName) -> Column:
    """Return the first day of the previous month."""
    return F.add_months(month_of(moment), -1)


def day_series(start: ColumnOrName, stop: ColumnOrName) -> Column:
    """Return all dates from ``start`` to ``stop``, inclusive; empty if either is null or the dates are reversed."""
    start_date = F.to_date(start)
    stop_date = F.to_date(stop)
    return F.when(start_date <= stop_date, F.sequence(start_date, stop_date)).otherwise(
        F.array()
    )


def format_timestamp(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(as_column(moment).cast("string"), ".", 1)


def format_month(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring_index(F.to_date(moment).cast("string"), "-", 2)


def format_duration(seconds: ColumnOrName) -> Column:
    """Format seconds as ``HH:MM:SS``, with a leading minus if negative. Hours can exceed 24, as in ``118:30:00``."""
    abs_seconds = F.abs(seconds)
    return F.concat(
        F.when(as_column(seconds) < 0, "-").otherwise(""),
        F.when(abs_seconds < 10 * 3600, "0").otherwise(""),
        F.floor(abs_seconds / 3600).cast("string"),
        F.lit(":"),
        F.lpad((F.floor(abs_seconds / 60) % 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((abs_seconds % 60).cast("string"), 2, "0"),
    )
