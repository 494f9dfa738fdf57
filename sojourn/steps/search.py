"""Steps that filter and flatten the tracker's nested issues."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.config import DEFAULT_AS_OF, Selection, previous_month
from sojourn.functions.changes import project
from sojourn.functions.times import round_to_second
from sojourn.helpdesk import Helpdesk
from sojourn.operators import changelog, selection
from sojourn.schemas import CHANGE_COLUMNS, CUSTOM_FIELDS


def issues_of_projects(
    spark: SparkSession, data_dir: str, projects: tuple[str, ...] = Selection.projects
) -> DataFrame:
    """List the issues in the given projects."""
    return selection.filter_by_projects(
        Helpdesk(spark, data_dir).issues, projects
    ).select("issue_key", project())


def issues_of_other_types(
    spark: SparkSession, data_dir: str, excluded_type: str = Selection.excluded_type
) -> DataFrame:
    """List the issues that remain after excluding one issue type (sub-tasks by default)."""
    filtered = selection.exclude_issue_type(
        Helpdesk(spark, data_dir).issues, excluded_type
    )
    return filtered.select(
        "issue_key", F.col("fields.issuetype.name").alias("issue_type")
    )


def issues_passing_saved_filter(
    spark: SparkSession, data_dir: str, name: str = Selection.saved_filter
) -> DataFrame:
    """List the issues that match a saved filter, with their labels."""
    filtered = selection.apply_saved_filter(Helpdesk(spark, data_dir).issues, name)
    return filtered.select(
        "issue_key", F.concat_ws(",", "fields.labels").alias("labels")
    )


def tracker_issues_closed_last_month(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the issues that transitioned to closed in the month before ``as_of``, with their current status."""
    helpdesk = Helpdesk(spark, data_dir)
    filtered = selection.filter_issues_by_transition(
        helpdesk.issues, helpdesk.workflow.closed, *previous_month(as_of)
    )
    return filtered.select(
        "issue_key", F.col("fields.status.name").alias("status_name")
    )


def requested_issue_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the fields requested by a search into columns, and add the changelog length."""
    return selection.select_issue_fields(Helpdesk(spark, data_dir).issues).select(
        "issue_key",
        *(
            f"fields.{name}"
            for name in ("created", "resolutiondate", "summary", *CUSTOM_FIELDS)
        ),
        F.col("fields.status.name").alias("status_name"),
        F.col("fields.reporter.key").alias("reporter_key"),
        F.concat_ws(",", "fields.components.name").alias("components"),
        changelog.list_length("changelog.histories").alias("n_histories"),
    )


def _summarize_edits(edits: DataFrame) -> DataFrame:
    return edits.withColumn("n_items", changelog.list_length("items")).drop("items")


def all_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every edit of every issue, with the number of fields that it changed."""
    return _summarize_edits(
        changelog.unnest_histories(Helpdesk(spark, data_dir).issues)
    )


def status_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edits that change the status, with the number of status changes in each."""
    edits = changelog.unnest_histories(Helpdesk(spark, data_dir).issues)
    return _summarize_edits(
        changelog.filter_items_by_field(edits, changelog.STATUS_FIELD)
    )


def tracker_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each issue's creation time, rounded to the second."""
    return changelog.creations(Helpdesk(spark, data_dir).issues).withColumn(
        "create_date", round_to_second("create_date")
    )


def tracker_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the status changes in the tracker's changelogs, using the log's schema."""
    return changelog.transitions(Helpdesk(spark, data_dir).issues).select(
        *CHANGE_COLUMNS
    )
