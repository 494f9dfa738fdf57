"""Jobs that expose the status periods and working calendar used to build the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.holidays import builtin_overrides
from sojourn.functions.times import elapsed_seconds, iso_weekday
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators.periods import build_numbered_periods
from sojourn.operators.workdays import (
    date_range,
    explain_working_time,
    explode_working_days,
)
from sojourn.runtime import filter_without_pushdown
from sojourn.sources.workspace import Workspace


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered period ending at each status change, including unclassified ones that the report drops."""
    desk = Helpdesk(spark, data_dir)
    periods = build_numbered_periods(desk.log, desk.creations, desk.workflow)
    columns = [
        "seq",
        "id",
        "issue_key",
        "from_status",
        "to_status",
        "start_rule",
        "start_time",
        "stop_time",
    ]
    return periods.select(
        *columns, elapsed_seconds("start_time", "stop_time").alias("elapsed_seconds")
    )


def period_working_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each period's working time into its working days and the first- and last-day deductions."""
    desk = Helpdesk(spark, data_dir)
    return explain_working_time(
        desk.periods().select("seq", "start_time", "stop_time"), desk.calendar
    )


def expand_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each period into one row per working day, with that day's working time."""
    desk = Helpdesk(spark, data_dir)
    working_days = explode_working_days(desk.periods(), desk.calendar)
    return working_days.select(
        "seq", "issue_key", "from_status", "work_date", "iso_weekday", "day_seconds"
    )


def build_calendar_table(dates: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Build a date dimension spanning the earliest to the latest ``cal_date`` in ``dates``."""
    is_working = calendar.is_working("cal_date")
    is_weekend = iso_weekday("cal_date").isin(*calendar.schedule.weekend)
    days_before = calendar.working_days_before(
        "cal_date"
    ) - calendar.working_days_before("first_date")
    return date_range(dates).select(
        "cal_date",
        iso_weekday("cal_date").alias("iso_weekday"),
        is_working.alias("is_working"),
        (is_working == is_weekend).alias("overridden"),
        days_before.alias("working_days_before"),
        calendar.working_date(
            calendar.working_days_before(F.date_add("cal_date", 1))
        ).alias("next_working_date"),
    )


def working_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a gap-free calendar covering all data, with working-day flags and running counts for downstream joins."""
    desk = Helpdesk(spark, data_dir)
    dates = (
        desk.overrides_table.select("cal_date")
        .union(desk.log.select(F.to_date("stop_time")))
        .union(desk.creations.select(F.to_date("create_date")))
    )
    return Workspace(spark, output_dir).replace_table(
        "working_calendar", build_calendar_table(dates, desk.calendar)
    )


def builtin_calendar_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods whose working time differs between the built-in holidays and the supplied calendar."""
    desk = Helpdesk(spark, data_dir)
    builtin_calendar = WorkCalendar(builtin_overrides(), desk.calendar.schedule)
    durations = desk.periods().select(
        "seq",
        "issue_key",
        builtin_calendar.work_seconds("start_time", "stop_time").alias(
            "builtin_seconds"
        ),
        desk.calendar.work_seconds("start_time", "stop_time").alias("supplied_seconds"),
    )
    comparison = durations.withColumn(
        "difference", F.expr("supplied_seconds - builtin_seconds")
    )
    return filter_without_pushdown(comparison, "difference <> 0")
