"""Ingestion jobs that select issues, flatten downloads and load deliveries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.config import DEFAULT_AS_OF, MONTHLY_SEARCH, Selection, previous_month
from sojourn.functions.times import parse_wall_clock, round_to_second
from sojourn.helpdesk import Helpdesk
from sojourn.operators import changelog
from sojourn.operators.selection import (
    filter_closed_last_month,
    filter_histories_by_transition,
    rank_oldest,
    select_issue_fields,
)
from sojourn.schemas import CHANGE_COLUMNS
from sojourn.sources.landing import append_to_landing, read_landing
from sojourn.sources.responses import explode_issues, load_responses
from sojourn.sources.staging import (
    CREATIONS,
    TRANSITIONS,
    append_staging_csv,
    load_delivery,
    read_staging_csv,
    read_staging_text,
)
from sojourn.sources.workspace import Workspace


def extract_closed_issues(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    selection: Selection = MONTHLY_SEARCH,
) -> DataFrame:
    """Append last month's closed issues to the JSON landing directory, and return all its issues ranked oldest first.

    Issues beyond the selection's limit are listed in the table ``over_limit_<year>_<month>``.
    """
    desk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    write_overflow = partial(
        workspace.replace_table, f"over_limit_{previous_month(as_of)[0]:%Y_%m}"
    )
    landing_dir = workspace.path("landing")
    append_to_landing(
        select_issue_fields(
            filter_closed_last_month(
                desk.issues, as_of, selection, desk.workflow, write_overflow
            )
        ),
        landing_dir,
    )

    detail_columns = {
        "status_name": F.col("fields.status.name"),
        "summary": F.col("fields.summary"),
        "reporter_key": F.col("fields.reporter.key"),
        "n_components": changelog.list_length("fields.components"),
        "n_histories": changelog.list_length("changelog.histories"),
    }
    issues = read_landing(spark, landing_dir).withColumns(
        {"create_date": parse_wall_clock("fields.created"), **detail_columns}
    )
    ranked = rank_oldest(issues.drop("fields", "changelog"), limit=None)
    return ranked.select(
        "issue_key", "age_rank", F.col("create_date").alias("created"), *detail_columns
    )


def _stage_downloads(
    desk: Helpdesk,
    workspace: Workspace,
    download: str,
    name: str,
    flatten: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Ingest new responses, stage any loads not yet staged, and return all staging directories."""

    def stage_load(load_id: str, path: str) -> None:
        parsed = workspace.table(f"parsed_{download}").filter(F.col("load") == load_id)
        append_staging_csv(flatten(explode_issues(parsed)), path)

    load_ids = load_responses(workspace, desk.parsed_responses, download)
    return workspace.add_parts(
        name,
        {f"{download}-{load_id}": partial(stage_load, load_id) for load_id in load_ids},
    )


def flatten_responses_to_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    download: str = "responses",
) -> DataFrame:
    """Append the status changes in saved responses to the six-column staging CSV, and return all staged rows.

    Each response is staged once per ``download`` name, so later runs add only new responses.
    """

    def extract_transitions(issues: DataFrame) -> DataFrame:
        return changelog.transitions(issues).select(*CHANGE_COLUMNS)

    desk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    staging_dirs = _stage_downloads(
        desk, workspace, download, "transitions_csv", extract_transitions
    )
    return read_staging_csv(spark, staging_dirs, TRANSITIONS)


def flatten_responses_to_creations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    download: str = "responses",
) -> DataFrame:
    """Append the creation times in saved responses to the two-column staging CSV, and return all staged rows.

    The tracker's raw timestamp string is staged; ``create_date`` shows the parsed value a load would store.
    Each response is staged once per ``download`` name, so later runs add only new responses.
    """

    def extract_creations(issues: DataFrame) -> DataFrame:
        return issues.select("issue_key", "fields.created")

    desk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    staging_dirs = _stage_downloads(
        desk, workspace, download, "creations_csv", extract_creations
    )
    staged = read_staging_text(spark, staging_dirs, ["issue_key", "created_text"])
    return staged.withColumn(
        "create_date", round_to_second(parse_wall_clock("created_text"))
    )


def load_transition_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = TRANSITIONS.name,
) -> DataFrame:
    """Load delivered status changes into a typed table. A bad record rejects its entire file."""
    return load_delivery(
        Workspace(spark, output_dir),
        Helpdesk(spark, data_dir).transition_lines,
        TRANSITIONS,
        table,
    )


def load_creation_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = CREATIONS.name,
) -> DataFrame:
    """Load delivered creation times into a typed table at second precision. A bad record rejects its entire file."""
    return load_delivery(
        Workspace(spark, output_dir),
        Helpdesk(spark, data_dir).creation_lines,
        CREATIONS,
        table,
    )


def unnest_change_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the tracker's changelogs into one table of all field changes, including non-status fields."""
    return changelog.explode_change_items(Helpdesk(spark, data_dir).issues)


def issues_changed_to_during(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    status: str | None = None,
) -> DataFrame:
    """Return the full log history of every issue that transitioned to ``status`` (default: closed) last month."""
    desk = Helpdesk(spark, data_dir)
    return filter_histories_by_transition(
        desk.log, status or desk.workflow.closed, *previous_month(as_of)
    )


def oldest_issues(
    spark: SparkSession, data_dir: str, limit: int = MONTHLY_SEARCH.limit
) -> DataFrame:
    """Rank the oldest issues by their earliest creation time, matching a tracker search's sort order and limit."""
    creations = Helpdesk(spark, data_dir).creations.filter("issue_key IS NOT NULL")
    return rank_oldest(
        creations.groupBy("issue_key").agg(F.min("create_date").alias("create_date")),
        limit,
    )
