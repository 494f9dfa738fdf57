"""Live metrics that are independent of row order and can therefore use Spark's built-in streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.config import Workflow
from sojourn.functions.changes import (
    enters_status,
    is_automated,
    has_issue_and_time,
    is_return,
    leaves_status,
    project,
)
from sojourn.functions.times import round_to_second
from sojourn.functions.worktime import WorkCalendar
from sojourn.schemas import CHANGE_COLUMNS
from sojourn.sources.journal import KeyedTable
from sojourn.streaming.run import DEFAULT_BATCHES, StreamRun, deduplicate_stream


def current_status(log_df: DataFrame, workflow: Workflow = Workflow()) -> DataFrame:
    """Return each issue's latest change by event time, then arrival order. Supports batch and streaming input."""
    issues_df = (
        log_df.filter(has_issue_and_time())
        .groupBy("issue_key")
        .agg(
            F.max(F.struct("stop_time", "seq", "to_status", "author_login")).alias(
                "last"
            ),
            F.min("stop_time").alias("first_change"),
        )
    )
    return issues_df.select(
        "issue_key",
        F.col("last.to_status").alias("status"),
        F.col("last.stop_time").alias("since"),
        "last.seq",
        "last.author_login",
        F.col("last.to_status").eqNullSafe(workflow.closed).alias("is_closed"),
        "first_change",
    )


def stream_current_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a table of each issue's current status. A late-arriving change never overwrites a newer one."""
    run = StreamRun(spark, data_dir, output_dir, batches)
    return run.upsert(
        current_status(run.log(), run.desk.workflow), "current_status", ["issue_key"]
    )


def hourly_activity(
    log_df: DataFrame, calendar: WorkCalendar, workflow: Workflow = Workflow()
) -> DataFrame:
    """Count changes per project and clock hour, including duplicates. Supports batch and streaming input."""
    hour_start = F.expr(
        "CAST(to_date(stop_time) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(stop_time))"
    )
    hourly_df = (
        log_df.filter(has_issue_and_time())
        .groupBy(project(), hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(enters_status(workflow.closed)).alias("n_closings"),
            F.count_if(is_automated(workflow)).alias("n_automated"),
        )
    )
    return hourly_df.withColumn(
        "in_working_time",
        calendar.between("hour_start", F.expr("hour_start + INTERVAL 1 HOUR")) == 3600,
    )


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count incoming status changes per project and hour, flagging hours outside working time."""
    run = StreamRun(spark, data_dir, output_dir, batches)
    hourly_df = hourly_activity(run.log(), run.desk.calendar, run.desk.workflow)
    return run.upsert(hourly_df, "hourly_activity", ["project", "hour_start"])


def first_responses(
    log_df: DataFrame,
    creations_df: DataFrame,
    calendar: WorkCalendar,
    workflow: Workflow = Workflow(),
) -> DataFrame:
    """Return each created issue's first transition out of the new status. Supports batch and streaming input.

    The inputs are unioned and aggregated, which keeps a single state row per issue. A stream-stream join
    would keep every input row in state and could not update an emitted result.
    """
    responses_df = log_df.filter(
        has_issue_and_time() & leaves_status(workflow.new)
    ).select(
        "issue_key", F.struct("stop_time", "seq", "author_login").alias("response")
    )
    issues_df = (
        creations_df.dropna()
        .unionByName(responses_df, allowMissingColumns=True)
        .groupBy("issue_key")
        .agg(
            F.min("create_date").alias("create_date"),
            F.min("response").alias("response"),
        )
    )
    return (
        issues_df.filter("create_date IS NOT NULL")
        .select(
            "issue_key",
            round_to_second("create_date").alias("created"),
            round_to_second("response.stop_time").alias("responded_at"),
            F.col("response.author_login").alias("responder"),
        )
        .withColumn("response_seconds", calendar.between("created", "responded_at"))
    )


def stream_first_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Combine the creation and status change streams to measure first response time, keeping unanswered issues."""
    run = StreamRun(spark, data_dir, output_dir, batches)
    issues_df = first_responses(
        run.log(), run.creations(), run.desk.calendar, run.desk.workflow
    )
    return run.upsert(issues_df, "first_responses", ["issue_key"])


def _window_counts(changes_df: DataFrame, days: int, workflow: Workflow) -> DataFrame:
    """Return per-window count increments for deduplicated changes, pre-aggregating by day before the explode."""
    daily_df = changes_df.groupBy(project(), F.to_date("stop_time").alias("day")).agg(
        F.count_if(enters_status(workflow.done)).alias("n_resolutions"),
        F.count_if(is_return(workflow)).alias("n_returns"),
    )
    return daily_df.selectExpr(
        "project",
        f"explode(sequence(day - {days - 1}, day)) AS window_start",
        "n_resolutions",
        "n_returns",
    )


def stream_rolling_return_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    days: int = 7,
) -> DataFrame:
    """Track each project's return rate over a window of ``days`` that slides daily. Changes are deduplicated."""
    run = StreamRun(spark, data_dir, output_dir, batches)
    workflow = run.desk.workflow
    key_columns = ["project", "window_start"]
    changes_df = (
        run.log()
        .filter(
            has_issue_and_time() & (enters_status(workflow.done) | is_return(workflow))
        )
        .select(*CHANGE_COLUMNS)
    )
    changes_table = run.append_table("resolutions_and_returns", changes_df)
    schema = "project STRING, window_start DATE, n_resolutions BIGINT, n_returns BIGINT, return_rate DOUBLE"
    rates_table = KeyedTable(run.workspace, "rolling_return_rates", schema, key_columns)

    def update_windows(batch_id: int) -> None:
        increments_df = _window_counts(changes_table.batch(batch_id), days, workflow)
        existing_df = rates_table.read(
            lambda versions_df: versions_df.join(
                increments_df, key_columns, "left_semi"
            )
        ).drop("return_rate")
        totals_df = (
            increments_df.unionByName(existing_df)
            .groupBy(*key_columns)
            .agg(*(F.sum(name).alias(name) for name in ("n_resolutions", "n_returns")))
        )
        rates_table.write(
            batch_id,
            totals_df.withColumn(
                "return_rate", F.try_divide("n_returns", "n_resolutions")
            ),
        )

    run.drain(deduplicate_stream(changes_df), changes_table, then=update_windows)
    return rates_table.read()
