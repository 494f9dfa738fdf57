"""Rework metrics: returned issues, status ping-pong and repeat requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.config import Workflow
from sojourn.functions.changes import enters_status, is_return
from sojourn.functions.times import (
    interval,
    parse_wall_clock,
    round_to_second,
    interval_since_origin,
)
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import (
    SkewedGroups,
    after,
    before,
    forward_fill,
    running_min,
    running_sum,
    split,
)
from sojourn.runtime import materialize


def compute_resolver_return_rates(
    moves: SkewedGroups, workflow: Workflow = Workflow()
) -> DataFrame:
    """Compute return rates from the transition after each resolution. A resolution with none yet is pending."""
    with_return_flag = moves.scan(returned=after(is_return(workflow))).rows()
    resolutions = with_return_flag.filter(
        enters_status(workflow.done) & F.isnotnull("author_login")
    )
    name_recency = F.when(F.isnotnull("person_name"), F.struct("stop_time", "seq"))
    resolvers = resolutions.groupBy("author_login").agg(
        F.max_by("person_name", name_recency).alias("person_name"),
        F.count("*").alias("n_resolutions"),
        F.count_if("returned").alias("n_returned"),
        F.count_if(F.isnull("returned")).alias("n_pending"),
    )
    return resolvers.withColumn(
        "return_rate", F.expr("try_divide(n_returned, n_resolutions - n_pending)")
    )


def return_rate_by_resolver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per resolver, attributing each return to the person who marked the issue done."""
    helpdesk = Helpdesk(spark, data_dir)
    return compute_resolver_return_rates(helpdesk.moves(), helpdesk.workflow)


def find_rework_episodes(
    moves: SkewedGroups, calendar: WorkCalendar, workflow: Workflow = Workflow()
) -> DataFrame:
    """Pair each return with the next transition to done or closed, using a lookahead to avoid a self-join."""
    completion = F.when(
        enters_status(workflow.done) | enters_status(workflow.closed),
        F.struct("move_no", "stop_time", "to_status"),
    )
    numbered = moves.scan(
        move_no=running_sum(F.lit(1)), return_no=running_sum(is_return(workflow))
    )
    returns = numbered.scan(ending=after(completion)).rows().filter(is_return(workflow))
    return returns.select(
        "issue_key",
        "return_no",
        round_to_second("stop_time").alias("returned_at"),
        round_to_second("ending.stop_time").alias("ended_at"),
        F.col("ending.to_status").alias("outcome"),
        F.expr("ending.move_no - move_no").alias("n_moves"),
    ).withColumn("work_seconds", calendar.between("returned_at", "ended_at"))


def rework_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the working time from each return until the issue is done or closed again."""
    helpdesk = Helpdesk(spark, data_dir)
    return find_rework_episodes(helpdesk.moves(), helpdesk.calendar, helpdesk.workflow)


def _is_reverse_transition(other_col: str) -> Column:
    """Return whether the row's transition is the reverse of the one in ``other_col``. Never null."""
    statuses_swapped = (
        f"from_status = {other_col}.to_status AND to_status = {other_col}.from_status"
    )
    return F.expr(f"({statuses_swapped} AND from_status <> to_status) IS TRUE")


def find_ping_pong_runs(moves: SkewedGroups, min_moves: int) -> DataFrame:
    """Find maximal runs in which each transition reverses the previous one.

    Each run is derived from its first and last transitions and their row numbers, so its rows are never collected.
    """
    transition = F.struct("from_status", "to_status")
    is_run_start = ~_is_reverse_transition("previous")
    is_run_end = ~_is_reverse_transition("following")
    first_move = F.when(
        is_run_start,
        F.struct("seq", "from_status", "to_status", "stop_time", "move_no"),
    )
    numbered = moves.scan(
        move_no=running_sum(F.lit(1)),
        previous=before(transition),
        following=after(transition),
    )
    # A transition that both starts and ends a run is a run of length 1.
    boundaries = numbered.transform(
        DataFrame.where,
        is_run_start != is_run_end if min_moves > 1 else is_run_start | is_run_end,
    )
    runs = (
        boundaries.scan(first=forward_fill(first_move))
        .rows()
        .filter(is_run_end)
        .select(
            F.col("first.seq").alias("first_seq"),
            "issue_key",
            F.col("first.from_status").alias("status_a"),
            F.col("first.to_status").alias("status_b"),
            F.expr("move_no - first.move_no + 1").alias("n_moves"),
            F.col("first.stop_time").alias("started_at"),
            F.col("stop_time").alias("ended_at"),
        )
    )
    return runs.filter(F.col("n_moves") >= min_moves)


def ping_pong_runs(spark: SparkSession, data_dir: str, min_moves: int = 4) -> DataFrame:
    """Find runs in which an issue alternates between the same two statuses."""
    return find_ping_pong_runs(Helpdesk(spark, data_dir).moves(), min_moves)


def _event(timestamp: Column, delta: int) -> Column:
    return F.struct(timestamp.alias("moment"), F.lit(delta).alias("change"))


def count_repeat_issues(issues: DataFrame, repeat_window: timedelta) -> DataFrame:
    """Count each issue's predecessors with a sweep line, avoiding a pairwise self-join for high-volume reporters.

    Resolving an issue opens a time window in which new issues count as its repeats. A new issue's predecessor
    count is the number of open windows. Windows expire in resolution order, so whenever any window is open,
    the most recently resolved issue's window is open too.
    """
    requests = issues.select(
        "issue_key",
        F.col("fields.reporter.key").alias("reporter_key"),
        F.get("fields.components.name", 0).alias("component"),
        parse_wall_clock("fields.created").alias("created"),
        parse_wall_clock("fields.resolutiondate").alias("resolved"),
    ).dropna(subset=["reporter_key", "component", "created"])

    window_start = F.greatest(
        "resolved", F.col("created") + interval(timedelta(microseconds=1))
    )
    window_end = F.col("resolved") + interval(repeat_window)
    creation_event = _event(F.col("created"), 0)
    events = F.when(
        window_start <= window_end,
        F.array(_event(window_start, 1), creation_event, _event(window_end, -1)),
    ).otherwise(F.array(creation_event))
    timeline = materialize(requests).select("*", F.inline(events))

    resolved_desc_key = F.struct(
        -interval_since_origin("resolved"), "issue_key", "resolved"
    )
    with_predecessors = split(
        timeline,
        ["reporter_key", "component"],
        ["moment", -F.col("change"), "issue_key"],
    ).scan(
        n_predecessors=running_sum("change"),
        previous=running_min(F.when(F.col("change") == 1, resolved_desc_key)),
    )
    return (
        with_predecessors.rows()
        .filter("change = 0 AND n_predecessors > 0")
        .select(
            "issue_key",
            "reporter_key",
            "component",
            "n_predecessors",
            F.col("previous.issue_key").alias("previous_key"),
            F.col("previous.resolved").alias("previous_resolved"),
        )
    )


def repeat_requests(
    spark: SparkSession, data_dir: str, within_hours: int = 168
) -> DataFrame:
    """Find implicit returns: issues opened soon after one with the same reporter and component was resolved."""
    return count_repeat_issues(
        Helpdesk(spark, data_dir).issues, timedelta(hours=within_hours)
    )
