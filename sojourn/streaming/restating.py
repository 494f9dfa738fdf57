"""Streaming tables that depend on event order, so late-arriving changes require recomputing earlier results.

A late row can fall anywhere in a key's history, so the full history must remain available. In per-key
streaming state, an issue stuck in a status loop would become one huge value in a single task. Instead, each
batch is appended to a Parquet history table and only the affected keys are recomputed, from their earliest new
row onward, using the same operators as the batch jobs. Reads are pruned to those keys' buckets and, when a
lower time bound is known, to the batches with data at or after it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.config import Workflow
from sojourn.functions.changes import enters_status, has_issue_and_time
from sojourn.functions.times import to_epoch_micros, from_epoch_micros, interval
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import SkewedGroups, after, before, split
from sojourn.operators.periods import deduplicate_changes, histories, measure_stays
from sojourn.operators.selection import of_issues_in
from sojourn.operators.sessions import sessionize
from sojourn.runtime import is_small, materialize, materialize_with_metrics
from sojourn.schemas import CHANGE_COLUMNS
from sojourn.sources.journal import AppendTable, KeyedTable
from sojourn.streaming.run import DEFAULT_BATCHES, StreamRun

_PERIODS_SCHEMA = (
    "seq BIGINT, issue_key STRING, from_status STRING, to_status STRING, start_time TIMESTAMP_NTZ, "
    "stop_time TIMESTAMP_NTZ, work_seconds BIGINT, elapsed_seconds BIGINT"
)
_ALERTS_SCHEMA = "seq BIGINT, issue_key STRING, status STRING, alert_time TIMESTAMP_NTZ, cleared_at TIMESTAMP_NTZ"
_SESSIONS_SCHEMA = "author_login STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, n_changes BIGINT, n_issues BIGINT"

# The rows to upsert and the existing rows they supersede (None if there cannot be any).
Restatement = tuple[DataFrame, DataFrame | None]


def _run_streaming_upsert(
    run: StreamRun,
    log_df: DataFrame,
    partition_key: str,
    table: KeyedTable,
    recompute: Callable[[AppendTable, int], Restatement],
    marked: bool = True,
) -> DataFrame:
    """Append each batch to a history table partitioned by ``partition_key``, then upsert the result of ``recompute``.

    If ``marked`` is set, the history records each batch's high-water mark, which costs an extra pass over the batch.
    """
    changes_df = log_df.filter(has_issue_and_time())
    high_water_col = to_epoch_micros("stop_time") if marked else None
    history_table = run.append_table(
        f"{table.name}_history", changes_df, by=partition_key, high=high_water_col
    )

    def upsert_batch(number: int) -> None:
        table.write(number, *recompute(history_table, number))

    run.drain(changes_df, history_table, then=upsert_batch)
    return table.read()


def _rewind_watermark(watermark: int | None, lookback: timedelta) -> int | None:
    return (
        None if watermark is None else watermark - lookback // timedelta(microseconds=1)
    )


def _min_time_micros(df: DataFrame, time_col: str) -> int | None:
    return df.agg(F.min(to_epoch_micros(time_col))).first()[0]


def _earliest_new_changes(
    changes_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    return changes_df.groupBy(key).agg(F.min("stop_time").alias("since"), *extra_aggs)


def _join_affected_history(history: SkewedGroups, keys_df: DataFrame) -> SkewedGroups:
    """Inner join the history to one row per key. A small key set filters a large history before the shuffle."""
    should_spread = history.n_tasks is not None and (
        history.is_spread or not is_small(keys_df)
    )
    return (history.spread() if should_spread else history).lookup(keys_df, "inner")


def _get_resume_points(
    affected_history: SkewedGroups, *extra_aggs: Column
) -> DataFrame:
    """Return each issue's last event time before its earliest new change (``resume_at``), plus any ``extra_aggs``."""
    resume_at = F.expr(
        "coalesce(max(stop_time) FILTER (WHERE stop_time < since), since) AS resume_at"
    )
    return affected_history.transform(
        lambda df: df.groupBy("issue_key", "since").agg(resume_at, *extra_aggs)
    ).rows()


def _history_from_resume_points(
    history: SkewedGroups, resume_points_df: DataFrame
) -> SkewedGroups:
    return _join_affected_history(history, resume_points_df).transform(
        DataFrame.where, "stop_time >= resume_at"
    )


def restated_stays(arrived: AppendTable, number: int, desk: Helpdesk) -> Restatement:
    """Recompute status periods that start or end at a new change, or at one whose ``seq`` a duplicate has lowered.

    Only a change whose ``seq`` was lowered leaves a row to delete. Any other keeps its ``seq`` and can only gain
    preceding changes, so its period is updated but never removed.
    """
    batch_df = arrived.batch(number)
    earliest_df = materialize(
        _earliest_new_changes(batch_df, "issue_key", F.min("seq").alias("lowest_seq"))
    )
    previous_df = arrived.read(last=number - 1, keys=earliest_df).selectExpr(
        "*", "seq AS stored_as", "true AS is_stored"
    )
    history = histories(previous_df.unionByName(batch_df, allowMissingColumns=True))

    # No row in this batch precedes its issue's earliest new change, so only stored rows need to be searched.
    stored_history = _join_affected_history(
        history.transform(DataFrame.where, "is_stored"), earliest_df
    )
    may_lower_seq = F.expr(
        "bool_or(stop_time >= since AND stored_as > lowest_seq) AS may_rename"
    )
    affected_issues_df = earliest_df.join(
        _get_resume_points(stored_history, may_lower_seq).drop("since"),
        "issue_key",
        "left",
    )
    resume_points_df, metrics = materialize_with_metrics(
        affected_issues_df.selectExpr(
            "issue_key", "coalesce(resume_at, since) AS resume_at", "may_rename"
        ),
        may_rename=F.bool_or("may_rename"),
    )
    replay_history = _history_from_resume_points(
        history.spread() if stored_history.is_spread else history, resume_points_df
    )
    unique_changes = replay_history.collapse(
        CHANGE_COLUMNS, lowest=["seq", "stored_as"]
    )

    is_new_or_rekeyed = F.expr("NOT seq <=> stored_as")
    with_previous = unique_changes.scan(
        previous_stop=before("stop_time"), follows_fresh=before(is_new_or_rekeyed)
    )
    affected_changes = with_previous.transform(
        DataFrame.where, is_new_or_rekeyed | F.col("follows_fresh")
    )

    periods_df = measure_stays(
        affected_changes,
        of_issues_in(desk.creations, resume_points_df),
        desk.calendar,
        desk.workflow,
    ).rows()
    upserts_df = periods_df.withColumns(
        {"start_time": F.col("started"), "stop_time": F.col("ended")}
    )
    superseded_df = (
        unique_changes.rows().filter("seq < stored_as").selectExpr("stored_as AS seq")
    )
    return upserts_df.select(StructType.fromDDL(_PERIODS_SCHEMA).names), (
        superseded_df if metrics["may_rename"] else None
    )


def stream_time_in_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally maintain status periods and their working time, recomputing any period split by a late change."""
    run = StreamRun(spark, data_dir, output_dir, batches)
    periods = KeyedTable(run.workspace, "live_periods", _PERIODS_SCHEMA, ["seq"])
    return _run_streaming_upsert(
        run,
        run.log(),
        "issue_key",
        periods,
        partial(restated_stays, desk=run.desk),
        marked=False,
    )


def restated_alerts(
    arrived: AppendTable,
    number: int,
    alerts: KeyedTable,
    quiet: timedelta,
    workflow: Workflow,
) -> Restatement:
    """Recompute alerts around each new change and for changes whose inactivity timeout has just expired.

    The latter can belong to any issue, but occur only in batches that overlap the last ``quiet`` period.
    """
    timeout = interval(quiet)
    remains_open = ~enters_status(workflow.closed)
    previous_high_water_mark = arrived.high_mark(number - 1)
    batch_df = arrived.batch(number)
    previous_max_time = from_epoch_micros(previous_high_water_mark)
    max_time = from_epoch_micros(arrived.high_mark(number))
    recent_df = arrived.read(
        last=number - 1, since=_rewind_watermark(previous_high_water_mark, quiet)
    )
    newly_due_df = recent_df.filter(
        remains_open
        & F.col("stop_time").between(previous_max_time - timeout, max_time - timeout)
    )

    candidates_df = batch_df.union(newly_due_df)
    history = histories(arrived.read(last=number, keys=candidates_df))
    resume_points_df = materialize(
        _get_resume_points(
            _join_affected_history(
                history, _earliest_new_changes(candidates_df, "issue_key")
            )
        )
    )
    changes_df = (
        deduplicate_changes(_history_from_resume_points(history, resume_points_df))
        .scan(cleared_at=after("stop_time"))
        .rows()
    )
    deadline = F.col("stop_time") + timeout
    upserts_df = changes_df.filter(
        remains_open & (F.coalesce("cleared_at", max_time) > deadline)
    ).select(
        "seq",
        "issue_key",
        F.col("to_status").alias("status"),
        deadline.alias("alert_time"),
        "cleared_at",
    )
    in_recomputed_range = F.col("alert_time") >= F.col("resume_at") + timeout
    return upserts_df, alerts.read(
        lambda versions_df: versions_df.join(resume_points_df, "issue_key").filter(
            in_recomputed_range
        ),
        keys=resume_points_df,
    )


def stream_stale_issue_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    quiet_hours: int = 168,
) -> DataFrame:
    """Raise an alert whenever an open issue goes ``quiet_hours`` without a status change.

    Timeouts use the maximum event time seen so far, so an issue that receives no further rows also triggers an alert.
    Alerts invalidated by late-arriving rows are retracted.
    """
    run = StreamRun(spark, data_dir, output_dir, batches)
    alerts = KeyedTable(
        run.workspace, "stale_alerts", _ALERTS_SCHEMA, ["seq"], by="issue_key"
    )
    recompute = partial(
        restated_alerts,
        alerts=alerts,
        quiet=timedelta(hours=quiet_hours),
        workflow=run.desk.workflow,
    )
    return _run_streaming_upsert(run, run.log(), "issue_key", alerts, recompute)


def restated_sessions(
    arrived: AppendTable, number: int, table: KeyedTable, gap: timedelta
) -> Restatement:
    """Recompute sessions for each author in the batch, starting from the first session a new change could extend."""
    affected_authors_df = materialize(
        _earliest_new_changes(arrived.batch(number), "author_login")
    )

    def filter_affected_sessions(versions_df: DataFrame) -> DataFrame:
        author_sessions_df = (
            split(versions_df, ["author_login"])
            .lookup(affected_authors_df, "inner")
            .rows()
        )
        return author_sessions_df.filter(
            F.col("ended_at") >= F.col("since") - interval(gap)
        )

    superseded_df = materialize(
        table.read(
            filter_affected_sessions,
            affected_authors_df,
            _rewind_watermark(_min_time_micros(affected_authors_df, "since"), gap),
        )
    )
    start_times_df = affected_authors_df.union(
        superseded_df.select("author_login", "started_at")
    )
    resume_points_df = materialize(
        start_times_df.groupBy("author_login").agg(F.min("since").alias("resume_at"))
    )
    changes_df = arrived.read(
        last=number,
        keys=resume_points_df,
        since=_min_time_micros(resume_points_df, "resume_at"),
    )
    history = split(changes_df, ["author_login"], ["stop_time", "seq"])
    return (
        sessionize(
            deduplicate_changes(_history_from_resume_points(history, resume_points_df)),
            gap,
        ).drop("n_projects"),
        superseded_df,
    )


def stream_person_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize incoming status changes by author. A late-arriving row can merge two sessions."""
    run = StreamRun(spark, data_dir, output_dir, batches)
    key_columns = ["author_login", "started_at"]
    end_micros = to_epoch_micros("ended_at")
    table = KeyedTable(
        run.workspace,
        "person_sessions",
        _SESSIONS_SCHEMA,
        key_columns,
        by="author_login",
        high=end_micros,
    )
    recompute = partial(
        restated_sessions, table=table, gap=timedelta(minutes=gap_minutes)
    )
    return _run_streaming_upsert(
        run,
        run.log().filter("author_login IS NOT NULL"),
        "author_login",
        table,
        recompute,
    )
