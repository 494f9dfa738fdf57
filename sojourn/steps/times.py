"""Pipeline steps for parsing timestamps, computing durations and formatting both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions import times
from sojourn.functions.holidays import builtin_overrides_table
from sojourn.helpdesk import Helpdesk
from sojourn.operators.report import table_name_of
from sojourn.operators.workdays import explain_working_time, explode_working_days
from sojourn.runtime import broadcast_if_small


def parsed_edit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edit's raw timestamp string and its parsed wall-clock time."""
    raw_times_df = Helpdesk(spark, data_dir).issues.select(
        "issue_key", F.explode("changelog.histories.created").alias("time_text")
    )
    return raw_times_df.withColumn("wall_clock", times.parse_wall_clock("time_text"))


def rounded_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's timestamp, both as recorded and rounded to the nearest second."""
    return Helpdesk(spark, data_dir).log.select(
        "seq", "stop_time", times.round_to_second("stop_time").alias("rounded")
    )


def formatted_change_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each change's timestamp as it appears in the report."""
    formatted_time = times.format_timestamp(times.round_to_second("stop_time"))
    return Helpdesk(spark, data_dir).log.select(
        "seq", formatted_time.alias("stop_text")
    )


def _change_dates(desk: Helpdesk) -> DataFrame:
    return desk.log.select("seq", F.to_date("stop_time").alias("cal_date"))


def change_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change's ISO weekday (1 = Monday, 7 = Sunday)."""
    return _change_dates(Helpdesk(spark, data_dir)).withColumn(
        "iso_weekday", times.iso_weekday("cal_date")
    )


def changes_on_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each change was made on a working day."""
    desk = Helpdesk(spark, data_dir)
    return _change_dates(desk).withColumn(
        "is_working", desk.calendar.is_working("cal_date")
    )


def reporting_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting window (the previous month) for a run on each change's date. The end is exclusive."""
    window_bounds = {
        "window_start": times.month_before("cal_date"),
        "window_end": times.month_of("cal_date"),
    }
    return _change_dates(Helpdesk(spark, data_dir)).withColumns(window_bounds)


def reporting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output table name for a run on each change's date."""
    return _change_dates(Helpdesk(spark, data_dir)).withColumn(
        "table_name", table_name_of(times.month_before("cal_date"))
    )


def changes_on_builtin_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes made on dates in the built-in holiday list, with each date's ``is_working`` flag."""
    overrides_df = F.broadcast(builtin_overrides_table(spark))
    return (
        _change_dates(Helpdesk(spark, data_dir))
        .join(overrides_df, "cal_date")
        .select("seq", "cal_date", "is_working")
    )


def period_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each period into one row per calendar date it spans."""
    return (
        Helpdesk(spark, data_dir)
        .periods()
        .select(
            "seq",
            F.explode(times.day_series("start_time", "stop_time")).alias("cal_date"),
        )
    )


def period_dates_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every date of each period with its calendar override, if any."""
    overrides_df = Helpdesk(spark, data_dir).overrides_table.withColumnRenamed(
        "is_working", "override"
    )
    return (
        period_dates(spark, data_dir)
        .join(broadcast_if_small(overrides_df), "cal_date", "left")
        .select("seq", "cal_date", "override")
    )


def period_working_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each period into working dates and return their count, first date and last date."""
    desk = Helpdesk(spark, data_dir)
    return (
        explode_working_days(desk.periods(), desk.calendar)
        .groupBy("seq")
        .agg(
            F.count("work_date").alias("n_days"),
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
        )
    )


def first_day_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the working time before each period's start on its first working date."""
    desk = Helpdesk(spark, data_dir)
    return explain_working_time(desk.periods(), desk.calendar).select(
        "seq", "start_time", "first_day", "first_cut"
    )


def last_day_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the working time after each period's end on its last working date."""
    desk = Helpdesk(spark, data_dir)
    return explain_working_time(desk.periods(), desk.calendar).select(
        "seq", "stop_time", "last_day", "last_cut"
    )


def period_work_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's working time in seconds."""
    desk = Helpdesk(spark, data_dir)
    work_seconds = desk.calendar.work_seconds("start_time", "stop_time")
    return desk.periods().select(
        "seq", "start_time", "stop_time", work_seconds.alias("work_seconds")
    )


def period_elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each period's wall-clock duration in seconds."""
    elapsed = times.elapsed_seconds("start_time", "stop_time")
    return (
        Helpdesk(spark, data_dir)
        .periods()
        .select("seq", "start_time", "stop_time", elapsed.alias("elapsed_seconds"))
    )


def formatted_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each period's wall-clock duration as it appears in the export."""
    elapsed_text = times.format_duration("elapsed_seconds")
    return period_elapsed_seconds(spark, data_dir).select(
        "seq", "elapsed_seconds", elapsed_text.alias("elapsed_text")
    )
