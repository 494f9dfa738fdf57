"""Derive time-in-status periods from status changes.

There are two views of the log. The report uses the raw log: every row, including duplicates, ends a *period*,
which may have a null start or a negative duration. The analytics use *moves*, the deduplicated changes that
have an issue key and a timestamp, and *stays*, the periods of those moves with a non-negative duration.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.config import Workflow
from sojourn.functions.changes import choose_start, has_issue_and_time
from sojourn.functions.times import (
    from_epoch_seconds,
    round_to_second,
    to_rounded_epoch_seconds,
)
from sojourn.functions.worktime import WorkCalendar
from sojourn.operators.groups import (
    SkewedGroups,
    RunningAggregate,
    before,
    as_global_group,
    running_sum,
    split,
)
from sojourn.schemas import CHANGE_COLUMNS

Scope = Literal["issue", "global"]


def get_earliest_creations(creations_df: DataFrame) -> DataFrame:
    """Return the earliest creation time for each issue that has one."""
    valid_df = creations_df.filter("issue_key IS NOT NULL AND create_date IS NOT NULL")
    return valid_df.groupBy("issue_key").agg(F.min("create_date").alias("create_date"))


def histories(log_df: DataFrame) -> SkewedGroups:
    """Group rows that have an issue key and a timestamp by issue, ordered by timestamp and ``seq``."""
    return split(
        log_df.filter(has_issue_and_time()), ["issue_key"], ["stop_time", "seq"]
    )


def deduplicate_changes(changes: SkewedGroups) -> SkewedGroups:
    """Deduplicate rows that differ only in ``seq``, keeping the lowest ``seq``."""
    return changes.collapse(CHANGE_COLUMNS, lowest=["seq"])


def moves(log_df: DataFrame) -> SkewedGroups:
    """Return each issue's deduplicated status changes, in order."""
    return deduplicate_changes(histories(log_df))


def _period_start(workflow: Workflow) -> Column:
    return choose_start(
        workflow, F.col("stop_time"), F.col("create_date"), F.col("previous_stop")
    )


def _rounded_period_bounds(workflow: Workflow) -> dict[str, Column]:
    return {
        "start_time": round_to_second(_period_start(workflow)),
        "stop_time": round_to_second("stop_time"),
    }


def measure_stays(
    changes: SkewedGroups,
    creations_df: DataFrame,
    calendar: WorkCalendar,
    workflow: Workflow,
) -> SkewedGroups:
    """Compute stays from status changes that have a ``previous_stop`` column. See :func:`stays`."""
    start_time = _period_start(workflow)
    start_epoch = F.col("_first")
    end_epoch = F.col("_last")
    epoch_bounds = {
        "_first": to_rounded_epoch_seconds(start_time),
        "_last": to_rounded_epoch_seconds("stop_time"),
    }
    # Rounding preserves order, so the cheaper unrounded comparison short-circuits for nearly every row.
    is_valid_period = (start_time <= F.col("stop_time")) | (start_epoch <= end_epoch)
    stay_columns = {
        "started": from_epoch_seconds(start_epoch),
        "ended": from_epoch_seconds(end_epoch),
        "work_seconds": calendar.between_clock_seconds(start_epoch, end_epoch),
        "elapsed_seconds": end_epoch - start_epoch,
    }
    return changes.lookup(get_earliest_creations(creations_df)).transform(
        lambda df: df.withColumns(epoch_bounds)
        .filter(is_valid_period)
        .withColumns(stay_columns)
        .drop(*epoch_bounds)
    )


def stays(
    log_df: DataFrame,
    creations_df: DataFrame,
    calendar: WorkCalendar,
    workflow: Workflow = Workflow(),
) -> SkewedGroups:
    """Return one row per deduplicated status change that ends a stay in its ``from_status``.

    Adds ``started`` and ``ended`` (rounded to seconds), ``work_seconds`` and ``elapsed_seconds``.
    ``stop_time`` is left unrounded so that later scans see the changes in their original order.
    """
    return measure_stays(
        moves(log_df).scan(previous_stop=before("stop_time")),
        creations_df,
        calendar,
        workflow,
    )


def group_log_by_issue(
    log_df: DataFrame, tiebreakers: Sequence[str] = ("seq",)
) -> SkewedGroups:
    """Group all log rows by issue, ordered by timestamp (nulls last) and then by ``tiebreakers``."""
    return split(
        log_df, ["issue_key"], [F.isnull("stop_time"), "stop_time", *tiebreakers]
    )


def with_previous_stop(
    changes: SkewedGroups, **aggregates: RunningAggregate
) -> SkewedGroups:
    """Add the unrounded timestamp of the issue's previous row, computing any other ``aggregates`` in the same pass."""
    previous_stop = before(F.when(F.isnotnull("issue_key"), F.struct("stop_time")))
    scanned = changes.scan(previous_stop=previous_stop, **aggregates)
    return scanned.transform(
        DataFrame.withColumn, "previous_stop", F.col("previous_stop.stop_time")
    )


def with_periods(
    changes: SkewedGroups, creations_df: DataFrame, workflow: Workflow
) -> SkewedGroups:
    """Set the rounded ``start_time`` and ``stop_time`` of each row's period. Requires a ``previous_stop`` column."""
    period_bounds = _rounded_period_bounds(workflow)
    return changes.lookup(get_earliest_creations(creations_df)).transform(
        lambda df: df.withColumns(period_bounds).drop("previous_stop", "create_date")
    )


def log_periods(
    log_df: DataFrame,
    creations_df: DataFrame,
    workflow: Workflow = Workflow(),
    tiebreakers: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return every log row with the ``start_time`` and ``stop_time`` of its period, rounded to seconds."""
    return with_periods(
        with_previous_stop(group_log_by_issue(log_df, tiebreakers)),
        creations_df,
        workflow,
    ).rows()


def _report_order(*extra_sort_keys: Column) -> list[Column | str]:
    return [
        F.isnull("issue_key"),
        "issue_key",
        *extra_sort_keys,
        F.isnull("stop_time"),
        "stop_time",
        "seq",
    ]


def with_report_id(log_df: DataFrame) -> DataFrame:
    """Add a consecutive 1-based ``id``, ordered by issue key, timestamp and ``seq``, with nulls last."""
    return (
        as_global_group(log_df, _report_order()).scan(id=running_sum(F.lit(1))).rows()
    )


def build_numbered_periods(
    log_df: DataFrame,
    creations_df: DataFrame,
    workflow: Workflow = Workflow(),
    scope: Scope = "issue",
) -> DataFrame:
    """Return :func:`log_periods` rows with ``start_rule`` and the ``id`` from :func:`with_report_id`, sorted by id.

    Creation records are unioned with the log and sorted just before their issue's rows. One ordered pass then
    yields the id, the previous timestamp and the creation time, so the log is shuffled once and never joined.

    With ``scope="global"``, the previous row is the one with the preceding id even if it belongs to another
    issue, matching legacy reports; ``borrowed_start`` flags the affected rows.
    """
    if scope not in ("issue", "global"):
        raise ValueError(f"The scope must be 'issue' or 'global', not {scope!r}")

    is_change = F.isnotnull("seq")
    events_df = log_df.unionByName(
        get_earliest_creations(creations_df), allowMissingColumns=True
    )
    raw_events_df = log_df.unionByName(creations_df, allowMissingColumns=True)
    scanned = as_global_group(
        events_df, _report_order(is_change), like=raw_events_df
    ).scan(
        id=running_sum(is_change),
        previous=before(F.when(is_change, F.struct("issue_key", "stop_time"))),
        creation=before(F.when(~is_change, F.struct("issue_key", "create_date"))),
    )

    is_same_issue = F.expr("coalesce(previous.issue_key = issue_key, false)")
    in_scope = is_same_issue if scope == "issue" else F.isnotnull("previous")
    start_rule = choose_start(
        workflow, F.lit("own"), F.lit("creation"), F.lit("previous")
    )
    start_columns = {
        "start_rule": start_rule,
        "borrowed_start": (start_rule == "previous") & in_scope & ~is_same_issue,
        "previous_stop": F.when(in_scope, F.col("previous.stop_time")),
        "create_date": F.expr(
            "if(creation.issue_key = issue_key, creation.create_date, NULL)"
        ),
    }
    return (
        scanned.rows()
        .filter(is_change)
        .withColumns(start_columns)
        .withColumns(_rounded_period_bounds(workflow))
        .drop("previous", "creation", "previous_stop", "create_date")
    )
