"""Working-time calculations using only column arithmetic.

Each timestamp maps to the cumulative working seconds since 0001-01-01. The working time in a period is the
difference of two such values, so its cost is independent of the period's length and it needs neither a join
nor a row per day. The cumulative value depends on the number of working days before a date: a formula covers
the regular week, and a small constant array of prefix sums adds the net effect of the overrides up to that date.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.config import Schedule
from sojourn.functions.times import (
    DAY_SECONDS,
    ColumnOrName,
    to_epoch_seconds,
    from_epoch_seconds,
)

_LONG_GAP_DAYS = 1_000


def read_overrides(table: DataFrame) -> dict[date, bool]:
    """Collect overrides from a table of ``cal_date`` and ``is_working``. Duplicate dates raise ``ValueError``.

    A valid table has at most one row per date, so the number of possible dates bounds the rows collected.
    """
    overrides: dict[date, bool | None] = {}
    dated_df = table.filter("cal_date IS NOT NULL").select("cal_date", "is_working")
    for day, is_working in dated_df.take(date.max.toordinal() + 1):
        if day in overrides:
            raise ValueError(f"The calendar overrides name {day} more than once")
        overrides[day] = is_working
    return {
        day: is_working
        for day, is_working in overrides.items()
        if is_working is not None
    }


def _element_or_null(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]``, or null if out of bounds. The list is passed to Spark as a single literal."""
    return F.get(
        F.expr(f"from_json('{json.dumps(list(values))}', 'array<int>')"),
        index.cast("int"),
    )


def _day_number(day: ColumnOrName) -> Column:
    return F.datediff(day, F.expr("DATE '0001-01-01'"))


def _covering_ranges(days: Iterable[int]) -> list[range]:
    """Group ``days`` into ranges, splitting at long gaps so an outlier in year 9999 does not inflate the arrays."""
    ranges: list[range] = []
    for day in sorted(days):
        start = (
            ranges.pop().start
            if ranges and day - ranges[-1].stop < _LONG_GAP_DAYS
            else day
        )
        ranges.append(range(start, day + 1))
    return ranges


@dataclass(frozen=True)
class _OverrideSegment:
    """A range of day numbers that contains overrides of the regular working week.

    ``gained`` holds the cumulative net working days added by these overrides before each day and after the last.
    """

    days: range
    working_days: list[int]
    working_days_before: int
    gained: list[int]


class WorkCalendar:
    """A weekly schedule with per-date overrides. Its methods expect whole-second timestamps."""

    def __init__(
        self, overrides: Mapping[date, bool], schedule: Schedule = Schedule()
    ) -> None:
        self.overrides = dict(overrides)
        self.schedule = schedule

        weekmask = [weekday not in schedule.weekend for weekday in range(1, 8)]
        self._weekdays = [offset for offset in range(7) if weekmask[offset]]
        self._weekdays_before = list(accumulate(weekmask[:-1], initial=0))

        deltas = {
            day.toordinal() - 1: is_working - weekmask[day.weekday()]
            for day, is_working in overrides.items()
        }
        self._stretches: list[_OverrideSegment] = []
        for days in _covering_ranges(day for day, delta in deltas.items() if delta):
            weeks, remainder = divmod(days.start, 7)
            prior_delta = sum(segment.gained[-1] for segment in self._stretches)
            self._stretches.append(
                _OverrideSegment(
                    days,
                    working_days=[
                        day for day in days if weekmask[day % 7] + deltas.get(day, 0)
                    ],
                    working_days_before=weeks * len(self._weekdays)
                    + self._weekdays_before[remainder]
                    + prior_delta,
                    gained=list(
                        accumulate((deltas.get(day, 0) for day in days), initial=0)
                    ),
                )
            )

    def with_schedule(self, schedule: Schedule) -> WorkCalendar:
        return WorkCalendar(self.overrides, schedule)

    def is_working(self, day: ColumnOrName) -> Column:
        """Check whether the date is a working day. Overrides take precedence over the weekly schedule."""
        day_number = _day_number(day)
        return self._days_before(day_number + 1) > self._days_before(day_number)

    def working_days_before(self, day: ColumnOrName) -> Column:
        """Return the cumulative working days before ``day``. Only differences between two dates are meaningful."""
        return self._days_before(_day_number(day))

    def working_date(self, days_before: Column) -> Column:
        """Return the working date whose :meth:`working_days_before` is ``days_before``."""
        return F.date_add(
            F.expr("DATE '0001-01-01'"), self._working_day(days_before).cast("int")
        )

    def seconds_since_opening(self, timestamp: ColumnOrName) -> Column:
        """Return the seconds since opening time, clamped to office hours, regardless of the date."""
        elapsed = (
            to_epoch_seconds(timestamp) % DAY_SECONDS - self.schedule.opening_second
        )
        return F.least(F.greatest(elapsed, F.lit(0)), F.lit(self.schedule.day_seconds))

    def work_seconds(self, start: ColumnOrName, stop: ColumnOrName) -> Column:
        """Return the working seconds in a report period.

        The result is negative if the period is reversed within one date, and 0 if it is reversed across dates or
        either endpoint is null.
        """
        start_seconds = to_epoch_seconds(start)
        stop_seconds = to_epoch_seconds(stop)
        dates_in_order = (
            F.floor(start_seconds / DAY_SECONDS) <= F.floor(stop_seconds / DAY_SECONDS)
        ).cast("long")
        return F.coalesce(
            (self._reading(stop_seconds) - self._reading(start_seconds))
            * dates_in_order,
            F.lit(0),
        )

    def between(self, start: ColumnOrName, stop: ColumnOrName) -> Column:
        """Return the working seconds from ``start`` to ``stop``; null if either is null or they are reversed."""
        return self.between_clock_seconds(
            to_epoch_seconds(start), to_epoch_seconds(stop)
        )

    def between_clock_seconds(
        self, start_seconds: Column, stop_seconds: Column
    ) -> Column:
        """Compute :meth:`between` for timestamps already converted to seconds since 0001-01-01."""
        # Multiplying keeps both terms out of a conditional branch, where Spark would skip subexpression elimination.
        return (self._reading(stop_seconds) - self._reading(start_seconds)) * F.when(
            start_seconds <= stop_seconds, 1
        )

    def add(self, start: ColumnOrName, seconds: Column | int) -> Column:
        """Return the earliest timestamp at which a positive number of working seconds has elapsed since ``start``.

        A duration that ends exactly with a working day therefore gives closing time, not the next opening time.
        """
        workday_seconds = self.schedule.day_seconds
        last_second = self._reading(to_epoch_seconds(start)) + seconds - 1
        day = self._working_day(F.floor(last_second / workday_seconds))
        return from_epoch_seconds(
            day * DAY_SECONDS
            + last_second % workday_seconds
            + (self.schedule.opening_second + 1)
        )

    def _days_before(self, day: Column) -> Column:
        count = F.floor(day / 7) * len(self._weekdays) + _element_or_null(
            self._weekdays_before, day % 7
        )
        for segment in self._stretches:
            index = F.least(
                F.greatest(day - segment.days.start, F.lit(0)), F.lit(len(segment.days))
            )
            count += _element_or_null(segment.gained, index)
        return count

    def _reading(self, seconds: Column) -> Column:
        """Return cumulative working seconds, capped at the next day's initial value to handle evenings and days off."""
        workday_seconds = self.schedule.day_seconds
        day = F.floor(seconds / DAY_SECONDS)
        since_opening = F.greatest(
            seconds % DAY_SECONDS - self.schedule.opening_second, F.lit(0)
        )
        return F.least(
            self._days_before(day) * workday_seconds + since_opening,
            self._days_before(day + 1) * workday_seconds,
        )

    def _working_day(self, days_before: Column) -> Column:
        """Invert ``_days_before``, using a lookup within override segments and weekly arithmetic elsewhere."""
        lookups = []
        regular_days = days_before
        per_week = len(self._weekdays)
        for segment in self._stretches:
            index = days_before - segment.working_days_before
            lookups.append(_element_or_null(segment.working_days, index))
            regular_days -= F.when(index < 0, 0).otherwise(segment.gained[-1])
        return F.coalesce(
            *lookups,
            F.floor(regular_days / per_week) * 7
            + _element_or_null(self._weekdays, regular_days % per_week),
        )
