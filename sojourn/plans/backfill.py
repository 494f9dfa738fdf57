"""Batched backfill of monthly reports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.changes import enters_status, has_issue_and_time
from sojourn.functions.times import month_of
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import as_global_group, running_sum
from sojourn.operators.periods import (
    group_log_by_issue,
    with_periods,
    with_previous_stop,
)
from sojourn.operators.report import (
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    TABLE_PREFIX,
    build_report_rows,
    table_name,
)
from sojourn.runtime import SharedPath, materialize
from sojourn.sources.workspace import Workspace


def _get_issue_months(log: DataFrame, close_months: DataFrame) -> DataFrame:
    """Return one row per issue, listing its report months and its row id offset in each."""
    row_counts = materialize(
        close_months.join(log.groupBy("issue_key").count(), "issue_key")
    )
    running_totals = (
        as_global_group(row_counts, ["issue_key"], by=["report_month"])
        .scan(last_id=running_sum("count"))
        .rows()
    )
    month_and_offset = F.expr("struct(report_month, last_id - count AS ids_before)")
    return materialize(
        running_totals.groupBy("issue_key").agg(
            F.collect_list(month_and_offset).alias("appearances")
        )
    )


def _build_monthly_reports(desk: Helpdesk, close_months: DataFrame) -> DataFrame:
    """Build the reports for all months in ``close_months``.

    An issue's rows differ between months only in their ids, so they are shuffled and computed once,
    then exploded by month as the last step.
    """
    issue_months = _get_issue_months(desk.log, close_months)
    histories = group_log_by_issue(desk.log).lookup(issue_months, "left_semi")
    periods = with_periods(
        with_previous_stop(histories, place=running_sum(F.lit(1))),
        desk.creations,
        desk.workflow,
    )
    report_rows = build_report_rows(
        periods.lookup(issue_months, "inner").rows(),
        desk.classes,
        desk.calendar,
        desk.workflow,
    )
    monthly_rows = report_rows.select("*", F.inline("appearances")).withColumn(
        "id", F.expr("ids_before + place")
    )
    return monthly_rows.select("report_month", *REPORT_COLUMNS)


def _publish(workspace: Workspace, reports: DataFrame, months: Sequence[date]) -> None:
    """Write all months to a staging directory in one job, then publish each partition as its own table."""
    staging_dir = workspace.path(f"_unpublished/{uuid.uuid4().hex}")
    reports.write.partitionBy("report_month").parquet(staging_dir)
    empty_report = reports.select(*REPORT_COLUMNS).limit(0)
    for month in months:
        partition_dir = f"{staging_dir}/report_month={month}"
        if SharedPath(workspace.spark, partition_dir).exists():
            workspace.adopt_table(table_name(month), partition_dir, empty_report.schema)
        else:
            workspace.replace_table(table_name(month), empty_report)


def backfill_monthly_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: tuple[date, ...] = (),
    months_per_pass: int = 48,
) -> DataFrame:
    """Build a separate report table for every month in which an issue was closed.

    A month's report covers the full history of the issues closed in it, so an issue closed in several months
    appears in each. Months already in ``output_dir`` are skipped unless their first day is in ``rebuild``.
    The log is read once per batch of ``months_per_pass`` months; an interruption loses at most the current batch.
    """
    desk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    close_events = desk.log.filter(
        has_issue_and_time() & enters_status(desk.workflow.closed)
    )
    close_months = close_events.select(
        "issue_key", month_of("stop_time").alias("report_month")
    ).distinct()
    months = sorted(
        row[0]
        for row in close_events.select(month_of("stop_time")).distinct().collect()
    )

    pending_months = [
        month
        for month in months
        if month in rebuild or not workspace.has(table_name(month))
    ]
    for month_batch in batched(pending_months, months_per_pass):
        _publish(
            workspace,
            _build_monthly_reports(
                desk, close_months.filter(F.col("report_month").isin(*month_batch))
            ),
            month_batch,
        )

    reports = workspace.read_together(
        [table_name(month) for month in months], REPORT_SCHEMA
    )
    month = F.to_date(F.substr("table_name", F.lit(len(TABLE_PREFIX) + 1)), "MMMM_y")
    return reports.select(month.alias("report_month"), "*")
