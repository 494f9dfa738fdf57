"""Backlog metrics: daily issue counts by status, open issue aging, weekly throughput and peak load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.analytics.service import get_close_times
from sojourn.config import Workflow
from sojourn.functions.changes import project
from sojourn.functions.times import (
    day_series,
    elapsed_seconds,
    midnight,
    month_of,
    round_to_second,
    week_of,
)
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators import periods
from sojourn.operators.groups import SkewedGroups, after, running_sum, split
from sojourn.runtime import materialize, materialize_with_metrics


def _status_change_events(start_col: str, end_col: str, time_col: str) -> Column:
    """Emit two rows per period: a ``change`` of +1 at its start and -1 at its end. An open period has a null end."""
    return F.expr(f"stack(2, {start_col}, 1, {end_col}, -1) AS ({time_col}, change)")


def compute_daily_backlog(
    moves: SkewedGroups, creations: DataFrame, workflow: Workflow = Workflow()
) -> DataFrame:
    """Compute each status's backlog as a running sum of daily entries and exits, avoiding a row per issue per day.

    Both windows process at most one row per date in each partition.
    """
    end_of_day_status = F.max_by("to_status", F.struct("stop_time", "seq")).alias(
        "status"
    )
    daily_statuses = moves.transform(
        lambda df: df.groupBy("issue_key", F.to_date("stop_time").alias("since")).agg(
            end_of_day_status
        )
    )
    opened = periods.get_earliest_creations(creations).select(
        "issue_key",
        F.to_date("create_date").alias("since"),
        F.lit(workflow.new).alias("status"),
    )
    states = opened.withColumn("moved", F.lit(False)).unionByName(
        daily_statuses.rows().withColumn("moved", F.lit(True))
    )

    # The creation row sorts before all transitions. Its status is nulled if the first one is on or before that date.
    until = F.lead("since").over(
        Window.partitionBy("issue_key").orderBy("moved", "since")
    )
    intervals = states.withColumn("until", until).withColumn(
        "status", F.expr("if(until <= since, NULL, status)")
    )
    events = intervals.select(
        "status", _status_change_events("since", "until", "day")
    ).filter("day IS NOT NULL")
    deltas, metrics = materialize_with_metrics(
        events.groupBy("status", "day").agg(F.sum("change").alias("change")),
        last_day=F.max("day"),
    )

    status_window = Window.partitionBy("status").orderBy("day")
    backlog = deltas.filter("status IS NOT NULL").select(
        "status",
        "day",
        F.coalesce(
            F.lead("day").over(status_window) - 1, F.lit(metrics["last_day"])
        ).alias("last_day"),
        F.sum("change").over(status_window).alias("n_issues"),
    )
    return backlog.filter("n_issues > 0").select(
        F.explode(day_series("day", "last_day")).alias("cal_date"), "status", "n_issues"
    )


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the issues in each status at the end of every day, for a cumulative flow diagram."""
    helpdesk = Helpdesk(spark, data_dir)
    return compute_daily_backlog(
        helpdesk.moves(), helpdesk.creations, helpdesk.workflow
    )


def get_open_issues_as_of(
    log: DataFrame,
    creations: DataFrame,
    calendar: WorkCalendar,
    as_of: date,
    workflow: Workflow = Workflow(),
) -> DataFrame:
    """Return the issues open at the start of ``as_of``. Those with no transitions yet count as new since creation."""
    cutoff = midnight(as_of)
    latest_move = F.max(
        F.struct("stop_time", "seq", "to_status", "author_login")
    ).alias("last")
    latest_per_issue = periods.moves(log.filter(F.col("stop_time") < cutoff)).transform(
        lambda df: df.groupBy("issue_key").agg(latest_move)
    )
    opened = periods.get_earliest_creations(
        creations.filter(F.col("create_date") < cutoff)
    )
    states = (
        latest_per_issue.rows()
        .join(opened, "issue_key", "full")
        .select(
            "issue_key",
            F.when(F.isnull("last"), workflow.new)
            .otherwise(F.col("last.to_status"))
            .alias("status"),
            round_to_second(F.coalesce("last.stop_time", "create_date")).alias("since"),
            F.col("last.author_login").alias("last_author"),
        )
    )
    age_columns = {
        "elapsed_seconds": elapsed_seconds("since", cutoff),
        "work_seconds": calendar.between("since", cutoff),
    }
    return states.filter(~F.col("status").eqNullSafe(workflow.closed)).withColumns(
        age_columns
    )


def open_issue_aging(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 5, 1)
) -> DataFrame:
    """List the issues open at the start of ``as_of``, with how long each had been in its status."""
    helpdesk = Helpdesk(spark, data_dir)
    return get_open_issues_as_of(
        helpdesk.log, helpdesk.creations, helpdesk.calendar, as_of, helpdesk.workflow
    )


def compute_throughput(
    log: DataFrame,
    creations: DataFrame,
    trend_weeks: int,
    workflow: Workflow = Workflow(),
) -> DataFrame:
    """Compute weekly throughput per project, zero-filling gaps. Only an issue's first opening and closing count."""
    opened = periods.get_earliest_creations(creations).select(
        project(), week_of("create_date").alias("week"), F.lit(True).alias("opens")
    )
    closed = get_close_times(log, workflow).select(
        project(), week_of("first_closed"), F.lit(False)
    )
    weekly_counts = (
        opened.union(closed)
        .groupBy("project", "week")
        .agg(
            F.count_if("opens").alias("n_opened"),
            F.count_if(~F.col("opens")).alias("n_closed"),
        )
    )

    weeks_to_next = (
        F.datediff(
            F.lead("week").over(Window.partitionBy("project").orderBy("week")), "week"
        )
        / 7
    )
    with_gap_lengths = weekly_counts.withColumn(
        "quiet_weeks", F.zeroifnull(weeks_to_next.cast("int") - 1)
    )
    gap_filled = with_gap_lengths.withColumn(
        "ahead", F.expr("explode(sequence(0, quiet_weeks))")
    ).selectExpr(
        "project",
        "date_add(week, 7 * ahead) AS week_start",
        "if(ahead = 0, n_opened, 0) AS n_opened",
        "if(ahead = 0, n_closed, 0) AS n_closed",
    )
    project_window = Window.partitionBy("project").orderBy("week_start")
    return gap_filled.select(
        "*",
        F.sum(F.expr("n_opened - n_closed")).over(project_window).alias("balance"),
        F.avg("n_closed")
        .over(project_window.rowsBetween(1 - trend_weeks, 0))
        .alias("closed_trend"),
    )


def weekly_throughput(
    spark: SparkSession, data_dir: str, trend_weeks: int = 4
) -> DataFrame:
    """Count issues opened and closed per project and week, with a running balance and a moving average of closures."""
    helpdesk = Helpdesk(spark, data_dir)
    return compute_throughput(
        helpdesk.log, helpdesk.creations, trend_weeks, helpdesk.workflow
    )


def compute_peak_loads(moves: SkewedGroups) -> DataFrame:
    """Compute each status's load as a running sum of entries and exits, and return each month's earliest peak."""
    stays = (
        moves.scan(until=after("stop_time"))
        .rows()
        .filter("to_status IS NOT NULL AND NOT until <=> stop_time")
    )
    events = stays.select(
        F.col("to_status").alias("status"),
        _status_change_events("stop_time", "until", "moment"),
    )
    deltas = (
        events.filter("moment IS NOT NULL")
        .groupBy("status", "moment")
        .agg(F.sum("change").alias("net"), (F.max("change") > 0).alias("has_arrival"))
    )
    loads = (
        split(materialize(deltas), ["status"], ["moment"])
        .scan(load=running_sum("net"))
        .rows()
    )

    monthly_stats = loads.groupBy(
        "status", month_of("moment").alias("report_month")
    ).agg(
        F.bool_or("has_arrival").alias("has_arrival"),
        F.expr("min(struct(moment, load - net AS carried_in))").alias("first"),
        F.expr("min(struct(-load, moment, load))").alias("highest"),
    )
    month_start = F.col("report_month").cast("timestamp_ntz")
    peaks_at_start = (F.col("first.moment") > month_start) & F.expr(
        "first.carried_in >= highest.load"
    )
    return monthly_stats.filter("has_arrival").select(
        "status",
        "report_month",
        F.when(peaks_at_start, F.col("first.carried_in"))
        .otherwise(F.col("highest.load"))
        .alias("peak_load"),
        F.when(peaks_at_start, month_start)
        .otherwise(F.col("highest.moment"))
        .alias("peak_time"),
    )


def peak_status_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the maximum number of concurrent issues per status and month."""
    return compute_peak_loads(Helpdesk(spark, data_dir).moves())
