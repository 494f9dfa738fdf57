"""Day-level breakdowns that show how a period's working time is calculated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.times import day_series, iso_weekday
from sojourn.functions.worktime import WorkCalendar


def explain_working_time(periods: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Add each period's working-day range and partial-day deductions, without exploding it into dates.

    ``n_days`` counts the working days from ``first_day`` to ``last_day``. ``first_cut`` is the working time on
    the first day before ``start_time``, and ``last_cut`` is the working time on the last day after ``stop_time``.
    ``work_seconds`` is the total for the full days minus both deductions.
    """
    day_seconds = calendar.schedule.day_seconds
    start_date = F.to_date("start_time")
    stop_date = F.to_date("stop_time")
    has_working_days = F.col("n_days") > 0
    day_counts = {
        "_days_before": calendar.working_days_before(start_date),
        "_days_through": calendar.working_days_before(F.date_add(stop_date, 1)),
    }
    boundary_days = {
        "first_day": F.when(
            has_working_days, calendar.working_date(F.col("_days_before"))
        ),
        "last_day": F.when(
            has_working_days, calendar.working_date(F.col("_days_through") - 1)
        ),
    }
    seconds_before_start = calendar.seconds_since_opening("start_time")
    seconds_after_stop = day_seconds - calendar.seconds_since_opening("stop_time")
    deductions = {
        "first_cut": F.when(
            F.col("first_day") == start_date, seconds_before_start
        ).otherwise(0),
        "last_cut": F.when(
            F.col("last_day") == stop_date, seconds_after_stop
        ).otherwise(0),
    }
    return (
        periods.withColumns(day_counts)
        .withColumn("n_days", F.expr("greatest(_days_through - _days_before, 0)"))
        .withColumns(boundary_days)
        .withColumns(deductions)
        .withColumn(
            "work_seconds", F.expr(f"n_days * {day_seconds} - first_cut - last_cut")
        )
        .drop(*day_counts)
    )


def explode_working_days(periods: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Return one row per period and working day (``work_date``), with that day's working time in ``day_seconds``.

    A period with no working days produces a single row with a null date.
    """
    bounds = {
        "_first": calendar.working_days_before(F.to_date("start_time")),
        "_last": calendar.working_days_before(F.date_add(F.to_date("stop_time"), 1))
        - 1,
        "_from": calendar.seconds_since_opening("start_time"),
        "_until": calendar.seconds_since_opening("stop_time"),
    }
    work_date = F.col("work_date")
    start_offset = F.when(
        work_date == F.to_date("start_time"), F.col("_from")
    ).otherwise(0)
    end_offset = F.when(work_date == F.to_date("stop_time"), F.col("_until")).when(
        work_date.isNotNull(), calendar.schedule.day_seconds
    )
    return (
        periods.withColumns(bounds)
        .withColumn(
            "_number",
            F.explode_outer(
                F.expr("if(_first <= _last, sequence(_first, _last), NULL)")
            ),
        )
        .withColumn("work_date", calendar.working_date(F.col("_number")))
        .withColumns(
            {
                "iso_weekday": iso_weekday(work_date),
                "day_seconds": F.greatest(end_offset - start_offset, F.lit(0)),
            }
        )
        .drop("_number", *bounds)
    )


def date_range(dates: DataFrame) -> DataFrame:
    """Generate every ``cal_date`` from the earliest to the latest in ``dates``, with the earliest as ``first_date``."""
    bounds = dates.agg(
        F.min("cal_date").alias("first_date"), F.max("cal_date").alias("last_date")
    )
    return bounds.select(
        F.explode(day_series("first_date", "last_date")).alias("cal_date"), "first_date"
    )
