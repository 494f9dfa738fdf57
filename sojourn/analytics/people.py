"""Staff activity metrics: scorecards, handoffs, bulk changes and work calendar mismatches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.config import Workflow
from sojourn.functions.changes import enters_status, is_automated, has_issue_and_time
from sojourn.functions.times import month_of, round_to_second
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import before, split
from sojourn.operators.periods import deduplicate_changes, moves
from sojourn.operators.sessions import sessionize
from sojourn.operators.workdays import date_range
from sojourn.runtime import materialize

# Months with a lower median issue count per working day have too little activity for mismatch detection.
MIN_USUAL_ISSUES = 5


def build_scorecards(stays: DataFrame, workflow: Workflow = Workflow()) -> DataFrame:
    """Aggregate periods by author and month. Ranks use a score histogram to avoid sorting a month in a single task."""
    author_totals = materialize(
        stays.filter("author_login IS NOT NULL")
        .groupBy(month_of("ended").alias("report_month"), "author_login")
        .agg(
            F.count("*").alias("n_periods"),
            F.count_distinct("issue_key").alias("n_issues"),
            F.count_if(enters_status(workflow.done)).alias("n_done"),
            F.count_if(enters_status(workflow.closed)).alias("n_closed"),
            F.sum("work_seconds").alias("work_seconds"),
        )
    )
    score_keys = ["report_month", "n_done"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("report_month").orderBy(F.desc("n_done"))
    )
    ranks = (
        author_totals.groupBy(*score_keys)
        .count()
        .select(*score_keys, (cumulative_count - F.col("count") + 1).alias("done_rank"))
    )
    return (
        split(author_totals, score_keys)
        .lookup(ranks, "inner")
        .rows()
        .select(*author_totals.columns, "done_rank")
    )


def person_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods ended, issues resolved and closed, and the associated working time per person and month."""
    helpdesk = Helpdesk(spark, data_dir)
    return build_scorecards(helpdesk.stays().rows(), helpdesk.workflow)


def extract_handoffs(log: DataFrame, workflow: Workflow = Workflow()) -> DataFrame:
    """Return one row per pair of consecutive transitions on an issue by different authors, ignoring automated ones."""
    manual_moves = moves(log.filter(~is_automated(workflow)))
    with_previous = manual_moves.scan(
        previous=before(F.struct("author_login", "stop_time"))
    ).rows()
    return with_previous.filter("previous.author_login <> author_login").selectExpr(
        "issue_key",
        "previous.author_login AS from_login",
        "author_login AS to_login",
        "previous.stop_time AS given_at",
        "stop_time AS taken_at",
    )


def aggregate_handoffs(handoffs: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Aggregate handoff counts and wait time by sender and receiver."""
    wait_seconds = calendar.between(
        round_to_second("given_at"), round_to_second("taken_at")
    )
    return handoffs.groupBy("from_login", "to_login").agg(
        F.count("*").alias("n_handoffs"),
        F.count_distinct("issue_key").alias("n_issues"),
        F.sum(wait_seconds).alias("wait_seconds"),
    )


def handoff_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report handoff counts between people and the working time that passes before the receiver acts."""
    helpdesk = Helpdesk(spark, data_dir)
    return aggregate_handoffs(
        extract_handoffs(helpdesk.log, helpdesk.workflow), helpdesk.calendar
    )


def detect_bursts(log: DataFrame, gap: timedelta, min_issues: int) -> DataFrame:
    """Sessionize changes by author and target status, keeping sessions with at least ``min_issues`` issues."""
    session_keys = ["author_login", "to_status"]
    changes = deduplicate_changes(
        split(
            log.filter(has_issue_and_time()).dropna(subset=session_keys),
            session_keys,
            ["stop_time", "seq"],
        )
    )
    return (
        sessionize(changes, gap)
        .filter(F.col("n_issues") >= min_issues)
        .withColumnRenamed("n_changes", "n_moves")
    )


def bulk_change_bursts(
    spark: SparkSession, data_dir: str, gap_seconds: int = 60, min_issues: int = 5
) -> DataFrame:
    """Detect bulk status changes, such as mass closures, which end many periods at once."""
    return detect_bursts(
        Helpdesk(spark, data_dir).log, timedelta(seconds=gap_seconds), min_issues
    )


def find_activity_mismatches(
    log: DataFrame, calendar: WorkCalendar, workflow: Workflow = Workflow()
) -> DataFrame:
    """Flag outlier dates by comparing their count of manually changed issues with the month's working-day median."""
    manual_changes = log.filter(
        has_issue_and_time() & ~is_automated(workflow)
    ).withColumn("cal_date", F.to_date("stop_time"))
    daily_counts = manual_changes.groupBy("cal_date").agg(
        F.count_distinct("issue_key").alias("n_issues")
    )
    calendar_days = (
        date_range(manual_changes)
        .join(daily_counts, "cal_date", "left")
        .fillna(0)
        .withColumn("working", calendar.is_working("cal_date"))
    )

    working_day_counts = F.sort_array(
        F.expr("collect_list(if(working, n_issues, NULL))").over(
            Window.partitionBy(month_of("cal_date"))
        )
    )
    mismatch_type = F.expr(
        "CASE WHEN working AND 3 * n_issues < usual_issues THEN 'quiet_working_day' "
        "WHEN NOT working AND 2 * n_issues > usual_issues THEN 'busy_day_off' END"
    )
    return (
        calendar_days.withColumn("counts", working_day_counts)
        .withColumn(
            "usual_issues", F.expr("get(counts, int((size(counts) - 1) div 2))")
        )
        .select("cal_date", mismatch_type.alias("finding"), "n_issues", "usual_issues")
        .filter(f"finding IS NOT NULL AND usual_issues >= {MIN_USUAL_ISSUES}")
    )


def calendar_activity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which staff activity contradicts the calendar: a mistyped holiday, a forgotten working Saturday."""
    helpdesk = Helpdesk(spark, data_dir)
    return find_activity_mismatches(helpdesk.log, helpdesk.calendar, helpdesk.workflow)
