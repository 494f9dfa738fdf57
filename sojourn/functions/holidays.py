"""The built-in holiday calendar, used when a helpdesk does not provide its own."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

# Russian public holidays and transferred days off: the last day of each New Year break, then the
# other days off as MM-DD. 2020-10-04 is a Sunday and has no effect; earlier reports were computed with it.
_NEW_YEAR_BREAK_ENDS = {2020: 8, 2021: 8, 2022: 9, 2023: 8}
_DAYS_OFF = {
    2020: "02-24 03-09 05-01 05-04 05-05 05-08 05-11 06-12 10-04",
    2021: "02-23 03-08 05-01 05-07 06-12 11-04",
    2022: "02-23 03-07 03-08 05-01 05-02 05-03 05-09 05-10 06-13 11-04",
    2023: "02-23 02-24 03-08 05-01 05-08 05-09 06-12 11-06",
}
_WORKING_SATURDAYS = (date(2022, 3, 5),)


def builtin_overrides() -> dict[date, bool]:
    """Map each built-in override date to whether it is a working day. Covers 2020 to 2023 only."""
    new_year = [
        date(year, 1, day)
        for year, last in _NEW_YEAR_BREAK_ENDS.items()
        for day in range(1, last + 1)
    ]
    other_holidays = [
        date.fromisoformat(f"{year}-{day}")
        for year, days in _DAYS_OFF.items()
        for day in days.split()
    ]
    return dict.fromkeys(new_year + other_holidays, False) | dict.fromkeys(
        _WORKING_SATURDAYS, True
    )


def builtin_overrides_table(spark: SparkSession) -> DataFrame:
    """Return the built-in overrides as an inline table of ``cal_date`` and ``is_working``."""
    rows = ", ".join(
        f"(DATE '{day}', {is_working})"
        for day, is_working in builtin_overrides().items()
    )
    return spark.sql(f"VALUES {rows} AS overrides(cal_date, is_working)")
