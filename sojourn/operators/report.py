"""Build the time-in-status report: one row per status change, with the period that it ends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.config import Workflow
from sojourn.functions.changes import close_date, return_flag, transition_label
from sojourn.functions.times import (
    ColumnOrName,
    as_interval,
    elapsed_seconds,
    format_timestamp,
)
from sojourn.functions.worktime import WorkCalendar
from sojourn.operators.periods import Scope, build_numbered_periods
from sojourn.runtime import broadcast_if_small

TABLE_PREFIX = "full_result_"

# Hardcoded so that table names do not depend on the system locale.
MONTH_NAMES = "january february march april may june july august september october november december".split()

REPORT_SCHEMA = (
    "id BIGINT, issue_key STRING, person_name STRING, start_time STRING, status STRING, stop_time STRING, "
    "return_check STRING, close_date DATE, work_seconds BIGINT, minstr_stat STRING, elapsed_seconds BIGINT, "
    "work_stat STRING"
)
REPORT_COLUMNS = tuple(column.split()[0] for column in REPORT_SCHEMA.split(", "))

# Output column names for the durations when formatted as intervals or strings.
DURATION_NAMES = {"work_seconds": "wrk_t_minstr", "elapsed_seconds": "wrk_t_all"}


def table_name(month: date, prefix: str = TABLE_PREFIX) -> str:
    """Return the report table name for a month, such as ``full_result_april_2023``."""
    return f"{prefix}{MONTH_NAMES[month.month - 1]}_{month.year}"


def table_name_of(month: ColumnOrName, prefix: str = TABLE_PREFIX) -> Column:
    """Return the equivalent of :func:`table_name` for a date column."""
    month_name = F.element_at(F.lit(MONTH_NAMES), F.month(month))
    return F.concat(F.lit(prefix), month_name, F.lit("_"), F.year(month).cast("string"))


def classify_changes(changes_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Add the transition label as ``status`` and join the class lookup table on it.

    This is an inner join: unmatched changes are dropped, and a change with several matches yields one row per match.
    """
    return changes_df.withColumn("status", transition_label()).join(
        broadcast_if_small(classes_df), "status"
    )


def build_report_rows(
    periods_df: DataFrame,
    classes_df: DataFrame,
    calendar: WorkCalendar,
    workflow: Workflow,
) -> DataFrame:
    """Classify periods, compute their durations and format their timestamps for the report."""
    derived_columns = {
        "start_time": format_timestamp("start_time"),
        "stop_time": format_timestamp("stop_time"),
        "return_check": return_flag(workflow),
        "close_date": close_date(workflow),
        "work_seconds": calendar.work_seconds("start_time", "stop_time"),
        "elapsed_seconds": elapsed_seconds("start_time", "stop_time"),
    }
    return classify_changes(periods_df, classes_df).withColumns(derived_columns)


def build_report(
    log_df: DataFrame,
    creations_df: DataFrame,
    classes_df: DataFrame,
    calendar: WorkCalendar,
    workflow: Workflow = Workflow(),
    scope: Scope = "issue",
) -> DataFrame:
    """Build the report by adding an id, durations and a class to each change in ``log_df``.

    Classes are joined last, so an unmatched change still consumes an id and starts the next period.
    ``scope`` is passed to :func:`build_numbered_periods`; ``"global"`` adds the ``borrowed_start`` column.
    """
    report_df = build_report_rows(
        build_numbered_periods(log_df, creations_df, workflow, scope),
        classes_df,
        calendar,
        workflow,
    )
    return report_df.select(
        *REPORT_COLUMNS, *(["borrowed_start"] if scope == "global" else [])
    )


def with_intervals(report_df: DataFrame) -> DataFrame:
    """Convert both duration columns to intervals and rename them according to ``DURATION_NAMES``."""
    return report_df.withColumns(
        {name: as_interval(name) for name in DURATION_NAMES}
    ).withColumnsRenamed(DURATION_NAMES)
