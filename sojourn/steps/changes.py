"""Steps that transform status changes into report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.functions.changes import close_date, return_flag, transition_label
from sojourn.functions.times import elapsed_seconds, round_to_second
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import split
from sojourn.operators.periods import (
    get_earliest_creations,
    group_log_by_issue,
    build_numbered_periods,
    with_report_id,
    with_previous_stop,
)
from sojourn.operators.report import classify_changes
from sojourn.plans.reports import build_helpdesk_report
from sojourn.runtime import is_small
from sojourn.sources.export import format_for_export


def numbered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to all changes, starting at 1 and ordered by issue key and time."""
    return with_report_id(
        Helpdesk(spark, data_dir).log.select("seq", "issue_key", "stop_time")
    )


def changes_with_previous_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change with the timestamp of the previous change to the same issue."""
    log = Helpdesk(spark, data_dir).log.select("seq", "issue_key", "stop_time")
    return with_previous_stop(group_log_by_issue(log)).rows()


def changes_with_creation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each change to the earliest creation time of its issue."""
    helpdesk = Helpdesk(spark, data_dir)
    return (
        split(helpdesk.log, ["issue_key"])
        .lookup(get_earliest_creations(helpdesk.creations))
        .rows()
        .select("seq", "issue_key", "create_date")
    )


def period_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change with the start time of the period it ends."""
    return (
        Helpdesk(spark, data_dir)
        .periods()
        .select("seq", "from_status", "to_status", "start_time")
    )


def elapsed_time_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed wall-clock seconds for each report id."""
    helpdesk = Helpdesk(spark, data_dir)
    periods = build_numbered_periods(
        helpdesk.log, helpdesk.creations, helpdesk.workflow
    )
    return periods.select(
        "id",
        "issue_key",
        elapsed_seconds("start_time", "stop_time").alias("elapsed_seconds"),
    )


def flagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the changes that return a completed issue for rework."""
    helpdesk = Helpdesk(spark, data_dir)
    return helpdesk.log.select(
        "seq",
        "from_status",
        "to_status",
        return_flag(helpdesk.workflow).alias("return_check"),
    )


def closing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the close date of each closing change from its timestamp, rounded to the second."""
    helpdesk = Helpdesk(spark, data_dir)
    rounded = helpdesk.log.withColumn("stop_time", round_to_second("stop_time"))
    return rounded.select(
        "seq", "to_status", close_date(helpdesk.workflow).alias("close_date")
    )


def labelled_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each change as ``from - to``."""
    return Helpdesk(spark, data_dir).log.select(
        "seq", transition_label().alias("status")
    )


def classified_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each change to its class by label, dropping unmatched changes."""
    helpdesk = Helpdesk(spark, data_dir)
    return classify_changes(helpdesk.log, helpdesk.classes).select(
        "seq", "status", "minstr_stat", "work_stat"
    )


def report_in_id_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the report in id order without saving it.

    Id assignment already sorts the rows. They only need re-sorting if the class lookup table is too large to
    broadcast, because the join then shuffles them.
    """
    helpdesk = Helpdesk(spark, data_dir)
    report = build_helpdesk_report(helpdesk, helpdesk.log, helpdesk.creations)
    return report if is_small(helpdesk.classes) else report.orderBy("id")


def report_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the report with its twelve published column names without exporting it."""
    helpdesk = Helpdesk(spark, data_dir)
    return format_for_export(
        build_helpdesk_report(helpdesk, helpdesk.log, helpdesk.creations)
    )
