"""Time-in-status aggregations and rankings by issue, month, project and component."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.config import Schedule
from sojourn.functions.changes import project, transition_label
from sojourn.functions.times import elapsed_seconds, format_month, month_of
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import SkewedGroups, running_sum, split
from sojourn.runtime import broadcast_if_small, materialize

WORK_CLASSES = ("queue", "active", "waiting", "review")
PERCENTILES = (50, 85, 95)
ALL = "(all)"

EXTENDED_HOURS = Schedule("07:30", "22:00", weekend=(7,))
AROUND_THE_CLOCK = Schedule("00:00", "24:00", weekend=())


def filter_known_status(stays: DataFrame) -> DataFrame:
    """Keep periods with a non-null ``from_status`` and rename that column to ``status``."""
    return stays.filter("from_status IS NOT NULL").withColumnRenamed(
        "from_status", "status"
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def totals_by_status(stays: DataFrame, *also_by: Column) -> DataFrame:
    """Count periods and sum their durations per issue and status."""
    return (
        filter_known_status(stays)
        .groupBy("issue_key", "status", *also_by)
        .agg(
            F.count("*").alias("n_periods"),
            *_sum_columns("work_seconds", "elapsed_seconds"),
            F.min("started").alias("first_start"),
            F.max("ended").alias("last_stop"),
        )
    )


def issue_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the working and elapsed time that each issue spent in each status, up to its last transition."""
    return Helpdesk(spark, data_dir).stays().transform(totals_by_status).rows()


def compute_flow_efficiency(stays: SkewedGroups, classes: DataFrame) -> DataFrame:
    """Sum each issue's working time by work class. A label mapped to several classes uses the first alphabetically."""
    class_lookup = broadcast_if_small(
        classes.groupBy("status").agg(F.min("work_stat").alias("work_stat"))
    )
    work_class = F.when(
        F.col("work_stat").isin(*WORK_CLASSES), F.col("work_stat")
    ).otherwise("other")
    class_totals = {
        name: F.sum(F.when(work_class == name, F.col("work_seconds")).otherwise(0))
        for name in (*WORK_CLASSES, "other")
    }
    efficiency = F.try_divide(class_totals["active"], F.sum("work_seconds")).alias(
        "efficiency"
    )

    def aggregate_by_issue(df: DataFrame) -> DataFrame:
        classified = df.withColumn("status", transition_label()).join(
            class_lookup, "status", "left"
        )
        return classified.groupBy("issue_key").agg(
            *(total.alias(f"{name}_seconds") for name, total in class_totals.items()),
            efficiency,
        )

    return stays.transform(aggregate_by_issue).rows()


def issue_flow_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each issue's working time into queueing, active work, waiting and review, and compute the active share."""
    helpdesk = Helpdesk(spark, data_dir)
    return compute_flow_efficiency(helpdesk.stays(), helpdesk.classes)


def _monthly_totals(stays: DataFrame) -> DataFrame:
    """Aggregate by issue, month and status, flagging each issue's first row overall and first row in each month."""
    totals = totals_by_status(stays, month_of("ended").alias("month")).withColumn(
        "report_month", format_month("month")
    )
    previous_month = F.lag("report_month").over(
        Window.partitionBy("issue_key").orderBy("report_month")
    )
    first_row_flags = {
        "opens_issue": previous_month.isNull(),
        "opens_month": ~previous_month.eqNullSafe(F.col("report_month")),
    }
    return totals.withColumns(first_row_flags)


def rollup_status_durations(stays: SkewedGroups) -> DataFrame:
    """Roll up durations at four levels. Issues are counted with first-row flags to avoid a distinct count per level."""
    levels = ("report_month", "project", "status")
    totals = (
        stays.transform(_monthly_totals)
        .rows()
        .select("*", project())
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("detail_level"),
            *_sum_columns("n_periods", "work_seconds", "elapsed_seconds"),
            F.count_if("opens_issue").alias("n_overall"),
            F.count_if("opens_month").alias("n_in_month"),
            F.count("*").alias("n_in_status"),
        )
    )
    n_issues = F.expr(
        "CASE detail_level WHEN 0 THEN n_overall WHEN 3 THEN n_in_status ELSE n_in_month END AS n_issues"
    )
    return totals.fillna(ALL).select(
        "detail_level",
        *levels,
        "n_periods",
        n_issues,
        "work_seconds",
        "elapsed_seconds",
    )


def status_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise time in status by period end month, project and status, with subtotals and a grand total."""
    return rollup_status_durations(Helpdesk(spark, data_dir).stays())


def compute_exact_percentiles(
    stays: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles from cumulative counts of distinct durations, without holding any group in memory."""
    group_keys = ["project", "status"]
    histogram = materialize(
        filter_known_status(stays)
        .groupBy(project(), "status", "work_seconds")
        .agg(F.count("*").alias("n"))
    )
    group_sizes = histogram.groupBy(*group_keys).agg(F.sum("n").alias("n_periods"))
    ranked = (
        split(histogram, group_keys, ["work_seconds"])
        .scan(place=running_sum("n"))
        .lookup(group_sizes, "inner")
        .rows()
    )
    return ranked.groupBy(*group_keys, "n_periods").agg(
        *(
            F.expr(
                f"min(work_seconds) FILTER (WHERE place * 100 >= {p} * n_periods)"
            ).alias(f"p{p}_seconds")
            for p in percentiles
        ),
        F.max("work_seconds").alias("max_seconds"),
        F.expr("sum(double(work_seconds) * n) / n_periods").alias("mean_seconds"),
    )


def status_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of working time per project and status, without interpolation."""
    return compute_exact_percentiles(Helpdesk(spark, data_dir).stays().rows())


def prorate_by_month(stays: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Split each period at month boundaries and aggregate the segments by month and status."""
    months = F.sequence(
        month_of("started"), month_of("ended"), F.expr("INTERVAL 1 MONTH")
    )
    clipped_bounds = {
        "since": F.expr("greatest(started, CAST(report_month AS TIMESTAMP_NTZ))"),
        "until": F.expr(
            "least(ended, CAST(add_months(report_month, 1) AS TIMESTAMP_NTZ))"
        ),
    }
    segments = filter_known_status(stays).select(
        "status", "started", "ended", F.explode_outer(months).alias("report_month")
    )
    return (
        segments.withColumns(clipped_bounds)
        .filter("since < until")
        .groupBy("report_month", "status")
        .agg(
            F.count("*").alias("n_pieces"),
            F.expr("count_if(started < since)").alias("n_carried_in"),
            F.sum(calendar.between("since", "until")).alias("work_seconds"),
            F.sum(elapsed_seconds("since", "until")).alias("elapsed_seconds"),
        )
    )


def month_clipped_status_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute time in status to the calendar month in which it was spent, rather than the period's end month."""
    helpdesk = Helpdesk(spark, data_dir)
    return prorate_by_month(helpdesk.stays().rows(), helpdesk.calendar)


def longest(stays: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` longest periods per month and status. Spark applies the limit before the shuffle."""
    group_keys = ["report_month", "status"]
    stays = filter_known_status(stays).withColumn("report_month", month_of("ended"))
    duration_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("work_seconds"), "seq")
    )
    ranked = stays.select(
        *group_keys,
        duration_rank.alias("place"),
        "seq",
        "issue_key",
        "person_name",
        "work_seconds",
    )
    totals = stays.groupBy(*group_keys).agg(F.sum("work_seconds").alias("total"))
    top_stays = ranked.filter(F.col("place") <= top_n).join(totals, group_keys)
    return top_stays.withColumn("share", F.try_divide("work_seconds", "total")).drop(
        "total"
    )


def longest_periods(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """List the longest periods per month and status, with each one's share of that group's working time."""
    return longest(Helpdesk(spark, data_dir).stays().rows(), top_n)


def compute_time_by_calendar(
    stays: SkewedGroups, calendars: Mapping[str, WorkCalendar]
) -> DataFrame:
    """Compute each issue's working time under each named calendar in a single pass."""
    agg_exprs = [
        F.sum(calendar.between("started", "ended")).alias(name)
        for name, calendar in calendars.items()
    ]
    totals = stays.transform(lambda df: df.groupBy("issue_key").agg(*agg_exprs)).rows()
    return totals.unpivot("issue_key", list(calendars), "schedule_name", "work_seconds")


def working_time_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each issue's working time under office hours, extended hours with Saturdays, and a 24/7 schedule."""
    helpdesk = Helpdesk(spark, data_dir)
    calendars = {
        "office": helpdesk.calendar,
        "extended": helpdesk.calendar.with_schedule(EXTENDED_HOURS),
        "always": WorkCalendar({}, AROUND_THE_CLOCK),
    }
    return compute_time_by_calendar(helpdesk.stays(), calendars)


def aggregate_by_component(stays: SkewedGroups, issues: DataFrame) -> DataFrame:
    """Aggregate periods by component and status, pre-aggregating per issue before the join."""
    component_lookup = issues.select(
        "issue_key",
        F.coalesce(
            F.array_distinct(F.array_compact("fields.components.name")), F.array()
        ).alias("names"),
    )
    components = F.expr(
        "CASE WHEN names IS NULL THEN array('(archived)') WHEN size(names) = 0 THEN array('(none)') ELSE names END"
    )
    issue_totals = stays.transform(totals_by_status).lookup(component_lookup).rows()
    return (
        issue_totals.withColumn("component", F.explode(components))
        .groupBy("component", "status")
        .agg(F.count("*").alias("n_issues"), *_sum_columns("n_periods", "work_seconds"))
    )


def component_status_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down time in status by product component. A period counts in full for each component of its issue."""
    helpdesk = Helpdesk(spark, data_dir)
    return aggregate_by_component(helpdesk.stays(), helpdesk.issues)
