from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sojourn.config import Schedule
from sojourn.functions.holidays import builtin_overrides
from sojourn.functions.worktime import WorkCalendar, read_overrides
from sojourn.operators.workdays import explain_working_time, explode_working_days
from sojourn.schemas import CALENDAR_OVERRIDES
from tests.builders import at, make_df, collect_tuples

PERIODS_SCHEMA = "name STRING, start_time TIMESTAMP_NTZ, stop_time TIMESTAMP_NTZ"

# Expected values assume the built-in holiday calendar. 2023-04-03 is a Monday.
KNOWN_CASES = [
    ("inside one day", "2023-04-03 10:00:00", "2023-04-03 12:30:15", 9015),
    ("covers the day", "2023-04-03 07:00", "2023-04-03 20:00", 32400),
    ("before opening", "2023-04-03 06:00", "2023-04-03 08:00", 0),
    ("after closing", "2023-04-03 19:00", "2023-04-03 21:00", 0),
    ("closing to opening", "2023-04-03 18:00", "2023-04-04 09:00", 0),
    ("overnight", "2023-04-03 17:00", "2023-04-04 10:00", 7200),
    ("over a weekend", "2023-04-07 17:00", "2023-04-10 10:00", 7200),
    ("weekend only", "2023-04-08 10:00", "2023-04-09 15:00", 0),
    ("starts on a day off", "2023-04-08 12:00", "2023-04-10 11:00", 7200),
    ("ends on a day off", "2023-04-07 15:00", "2023-04-09 12:00", 10800),
    ("working Saturday", "2022-03-05 10:00", "2022-03-05 12:00", 7200),
    ("New Year break", "2022-12-30 17:00", "2023-01-09 10:00", 7200),
    ("holiday missing from the list", "2020-11-04 09:00", "2020-11-04 18:00", 32400),
    ("before the first override", "2019-01-01 09:00", "2019-01-01 18:00", 32400),
    ("after the last override", "2024-01-01 09:00", "2024-01-01 18:00", 32400),
    ("reversed within a date", "2023-04-03 15:00", "2023-04-03 12:00", -10800),
    ("reversed across dates", "2023-04-04 15:00", "2023-04-03 12:00", 0),
    ("no start", None, "2023-04-03 12:00", 0),
    ("no stop", "2023-04-03 12:00", None, 0),
]


def test_all_three_working_time_methods_match_known_cases(spark):
    calendar = WorkCalendar(builtin_overrides())
    periods_df = make_df(
        spark,
        [(name, at(start), at(stop)) for name, start, stop, _ in KNOWN_CASES],
        PERIODS_SCHEMA,
    )
    expected = {name: seconds for name, _, _, seconds in KNOWN_CASES}

    assert (
        dict(
            periods_df.select(
                "name", calendar.work_seconds("start_time", "stop_time")
            ).collect()
        )
        == expected
    )
    assert (
        dict(
            collect_tuples(
                explain_working_time(periods_df, calendar), "name", "work_seconds"
            )
        )
        == expected
    )
    totals_df = (
        explode_working_days(periods_df, calendar).groupBy("name").sum("day_seconds")
    )
    assert dict(totals_df.collect()) == {
        name: max(seconds, 0) for name, seconds in expected.items()
    }


def iter_working_intervals(start: datetime, calendar: WorkCalendar):
    """Yield each working day's business hours from ``start`` onward, clipping the first interval to ``start``."""
    schedule = calendar.schedule
    for day in (start.date() + timedelta(offset) for offset in count()):
        if calendar.overrides.get(day, day.isoweekday() not in schedule.weekend):
            opening_time = datetime.combine(day, time()) + timedelta(
                seconds=schedule.opening_second
            )
            closing_time = opening_time + timedelta(seconds=schedule.day_seconds)
            if closing_time > start:
                yield max(opening_time, start), closing_time


def compute_reference_working_seconds(
    start: datetime, stop: datetime, calendar: WorkCalendar
) -> float:
    total = timedelta()
    for interval_start, interval_end in iter_working_intervals(start, calendar):
        if interval_start >= stop:
            return total.total_seconds()
        total += min(interval_end, stop) - interval_start


def compute_reference_deadline(
    start: datetime, seconds: int, calendar: WorkCalendar
) -> datetime:
    remaining = timedelta(seconds=seconds)
    for interval_start, interval_end in iter_working_intervals(start, calendar):
        if remaining <= interval_end - interval_start:
            return interval_start + remaining
        remaining -= interval_end - interval_start


extreme_dates = st.sampled_from(
    [date.min, date(1900, 1, 6), date(2019, 1, 1), date.max]
)
calendars = st.builds(
    WorkCalendar,
    st.dictionaries(
        st.dates(date(2023, 1, 1), date(2023, 2, 15)) | extreme_dates,
        st.booleans(),
        max_size=30,
    ),
    st.builds(
        Schedule,
        st.sampled_from(["00:00", "07:30", "09:00"]),
        st.sampled_from(["09:30", "18:00", "24:00"]),
        st.sets(st.integers(1, 7), max_size=6).map(tuple),
    ),
)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(calendar=calendars, seed=st.integers(0, 1000))
def test_arbitrary_calendar_matches_reference_implementation(spark, calendar, seed):
    rng = random.Random(seed)

    def draw_timestamp():
        return at("2022-12-15") + timedelta(
            minutes=30 * rng.randrange(48 * 80), seconds=rng.choice([0, 0, -1, 1])
        )

    cases = [
        (
            *sorted([draw_timestamp(), draw_timestamp()]),
            rng.choice([1, 1800, 3 * calendar.schedule.day_seconds]),
        )
        for _ in range(300)
    ]
    df = make_df(
        spark, cases, "start TIMESTAMP_NTZ, stop TIMESTAMP_NTZ, allowance BIGINT"
    )
    actual = collect_tuples(
        df.select(
            calendar.between("start", "stop"), calendar.add("start", F.col("allowance"))
        )
    )
    assert actual == [
        (
            compute_reference_working_seconds(start, stop, calendar),
            compute_reference_deadline(start, allowance, calendar),
        )
        for start, stop, allowance in cases
    ]


def test_builtin_overrides_are_days_off_except_one_working_saturday():
    overrides = builtin_overrides()
    assert len(overrides) == 67
    assert [day for day, is_working in overrides.items() if is_working] == [
        date(2022, 3, 5)
    ]


def test_read_overrides_rejects_duplicate_dates(spark):
    duplicates_df = make_df(
        spark, [(date(2023, 1, 2), None), (date(2023, 1, 2), False)], CALENDAR_OVERRIDES
    )
    with pytest.raises(ValueError, match="2023-01-02"):
        read_overrides(duplicates_df)


@pytest.mark.parametrize(
    "arguments",
    [
        ("18:00", "09:00"),
        ("09:00", "25:00"),
        ("09:00", "18:00", (0,)),
        ("09:00", "18:00", tuple(range(1, 8))),
    ],
)
def test_schedule_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Schedule(*arguments)
