"""Steps that read and write files and tables. Each returns results read back from storage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.config import DEFAULT_AS_OF
from sojourn.helpdesk import Helpdesk
from sojourn.operators import changelog
from sojourn.operators.periods import get_earliest_creations
from sojourn.operators.selection import select_issue_fields
from sojourn.plans.reports import (
    export_report_csv,
    build_helpdesk_report,
    get_report_table_name,
)
from sojourn.runtime import small_splits
from sojourn.sources.landing import append_to_landing, read_landing
from sojourn.sources.responses import explode_issues
from sojourn.sources.staging import (
    CREATIONS,
    TRANSITIONS,
    Feed,
    append_staging_csv,
    scan_staging_files,
)
from sojourn.sources.workspace import Workspace


def _issue_summary_columns() -> list[Column]:
    return [
        F.col("issue_key"),
        F.col("fields.created").alias("created_text"),
        F.col("fields.summary"),
        changelog.list_length("changelog.histories").alias("n_histories"),
    ]


def issues_in_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved search responses as one row per issue."""
    issues = explode_issues(Helpdesk(spark, data_dir).parsed_responses)
    return issues.select("response_id", "issue_no", *_issue_summary_columns())


def land_all_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append all tracker issues to the JSON landing folder."""
    landing_path = Workspace(spark, output_dir).path("landing")
    append_to_landing(
        select_issue_fields(Helpdesk(spark, data_dir).issues), landing_path
    )
    return read_landing(spark, landing_path).select(*_issue_summary_columns())


def _round_trip_staging(df: DataFrame, feed: Feed, output_dir: str | None) -> DataFrame:
    staging_path = Workspace(df.sparkSession, output_dir).path(f"staged_{feed.name}")
    append_staging_csv(df.select(*feed.columns), staging_path)
    return scan_staging_files(df.sparkSession, staging_path, feed)


def stage_log_as_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the full log to staging CSV files, e.g. for transfer to another installation."""
    return _round_trip_staging(Helpdesk(spark, data_dir).log, TRANSITIONS, output_dir)


def reload_tracker_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the tracker's status changes and load the six-column files by position."""
    return _round_trip_staging(
        changelog.transitions(Helpdesk(spark, data_dir).issues), TRANSITIONS, output_dir
    )


def reload_tracker_creations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the tracker's creation times and load the two-column files, rounding timestamps to the second."""
    return _round_trip_staging(
        changelog.creations(Helpdesk(spark, data_dir).issues), CREATIONS, output_dir
    )


def store_as_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the log and creation times as catalog tables, and return each issue's change count and creation time."""
    helpdesk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    workspace.replace_table("stored_transitions", helpdesk.log)
    workspace.replace_table("stored_creations", helpdesk.creations)

    change_counts = (
        workspace.table("stored_transitions")
        .groupBy("issue_key")
        .agg(F.count("*").alias("n_changes"))
    )
    return change_counts.join(
        get_earliest_creations(
            workspace.table(f"{workspace.database}.stored_creations")
        ),
        "issue_key",
        "full",
    )


def saved_report_tally(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the report as the table for the month before ``as_of``, and return its control totals by label."""
    helpdesk = Helpdesk(spark, data_dir)
    table_name = get_report_table_name(as_of)
    with small_splits(spark):
        report = Workspace(spark, output_dir).create_table(
            table_name,
            build_helpdesk_report(helpdesk, helpdesk.log, helpdesk.creations),
        )
    totals = report.groupBy("status").agg(
        F.count("*").alias("n_rows"),
        F.max("id").alias("last_id"),
        F.sum("work_seconds").alias("work_seconds"),
    )
    return totals.select(F.lit(table_name).alias("table_name"), "*")


def exported_report_tally(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the report as Windows-1251 CSV, and count the exported and unencodable rows by label."""
    workspace = Workspace(spark, output_dir)
    exported = export_report_csv(spark, data_dir, as_of, workspace.root).selectExpr(
        "status", "true AS exported"
    )
    unencodable = workspace.table(
        f"{get_report_table_name(as_of)}_csv_unencodable"
    ).selectExpr("status", "false")
    return (
        exported.union(unencodable)
        .groupBy("status")
        .agg(
            F.count_if("exported").alias("n_exported"),
            F.count_if(~F.col("exported")).alias("n_set_aside"),
        )
    )
