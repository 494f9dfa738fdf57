"""Jobs that build the monthly time-in-status report from each supported input source."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.config import DEFAULT_AS_OF, MONTHLY_SEARCH, Selection, previous_month
from sojourn.helpdesk import Helpdesk
from sojourn.operators import changelog
from sojourn.operators.periods import Scope
from sojourn.operators.report import build_report, table_name
from sojourn.operators.selection import filter_closed_last_month, select_issue_fields
from sojourn.runtime import small_splits
from sojourn.sources.export import Dialect, export_report, read_export
from sojourn.sources.landing import append_to_landing, read_landing
from sojourn.sources.responses import ingest_responses
from sojourn.sources.staging import (
    CREATIONS,
    TRANSITIONS,
    Feed,
    append_staging_csv,
    load_delivery,
    read_staging_csv,
)
from sojourn.sources.workspace import Workspace

# Files do not preserve row order, so staged transitions carry their changelog sequence number as a seventh field.
_ORDERED_TRANSITIONS = replace(TRANSITIONS, columns=(*TRANSITIONS.columns, "seq"))


def get_report_table_name(as_of: date) -> str:
    """Return the report table name for the month before ``as_of``."""
    return table_name(previous_month(as_of)[0])


def build_helpdesk_report(
    desk: Helpdesk, transitions: DataFrame, creations: DataFrame, scope: Scope = "issue"
) -> DataFrame:
    """Build the report from the given transitions using the helpdesk's status classes, calendar and workflow."""
    return build_report(
        transitions, creations, desk.classes, desk.calendar, desk.workflow, scope
    )


def time_in_status_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert each loaded status change into a classified period with durations and save the monthly table.

    Returns the rows ordered by id. Fails if the table already exists, so a published month is never overwritten.
    """
    desk = Helpdesk(spark, data_dir)
    report = build_helpdesk_report(desk, desk.log, desk.creations)
    with small_splits(spark):
        return (
            Workspace(spark, output_dir)
            .create_table(get_report_table_name(as_of), report)
            .orderBy("id")
        )


def report_global_predecessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy report, in which a period may start at the last change of another issue.

    ``borrowed_start`` flags those rows; all others match the standard report. Use it to reconcile
    differences from previously published figures.
    """
    desk = Helpdesk(spark, data_dir)
    return build_helpdesk_report(desk, desk.log, desk.creations, scope="global")


def export_report_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    dialect: Dialect = Dialect(),
    strict: bool = False,
) -> DataFrame:
    """Export the monthly report to CSV, creating its table if missing, and return the exported rows."""
    desk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    table = get_report_table_name(as_of)
    with small_splits(spark):
        workspace.ensure_table(
            table, lambda: build_helpdesk_report(desk, desk.log, desk.creations)
        )
    return read_export(spark, export_report(workspace, table, dialect, strict), dialect)


class _MonthlyRun:
    """Manages the outputs of a multi-step job. Names include the month, so all months can share one directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: date,
        output_dir: str | None,
        source: str,
    ) -> None:
        self.desk = Helpdesk(spark, data_dir)
        self.workspace = Workspace(spark, output_dir, source)
        self.table = get_report_table_name(as_of)
        self.month = f"{previous_month(as_of)[0]:%Y_%m}"
        self.workspace.check_source(self.table)

    def stage(self, df: DataFrame, feed: Feed) -> DataFrame:
        """Write ``df`` to staging CSV files and load them into a typed table."""
        name, df = f"{feed.name}_{self.month}", df.select(*feed.columns)
        staging_path = self.workspace.step(
            f"{name}_csv", lambda path: append_staging_csv(df, path)
        )
        typed_columns = [F.col(column).cast(dtype) for column, dtype in df.dtypes]
        return self.workspace.ensure_table(
            name,
            lambda: read_staging_csv(self.desk.spark, staging_path, feed).select(
                typed_columns
            ),
        )

    def save_report(self, transitions: DataFrame, creations: DataFrame) -> DataFrame:
        with small_splits(self.desk.spark):
            return self.workspace.ensure_table(
                self.table,
                lambda: build_helpdesk_report(self.desk, transitions, creations),
            )


def monthly_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    selection: Selection = MONTHLY_SEARCH,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Run the monthly pipeline: land last month's closed issues, stage their histories, save and export the report.

    Each issue's full history is included, not just last month's changes. A restart resumes at the failed step.
    A completed table is reused with a warning; resuming a month with a different selection raises an error.
    Issues exceeding the selection's limit are listed in the table ``over_limit_<year>_<month>``.
    """
    run = _MonthlyRun(
        spark, data_dir, as_of, output_dir, f"the tracker under {selection}"
    )

    def write_landing(path: str) -> None:
        save_over_limit = partial(
            run.workspace.replace_table, f"over_limit_{run.month}"
        )
        selected = filter_closed_last_month(
            run.desk.issues, as_of, selection, run.desk.workflow, save_over_limit
        )
        append_to_landing(select_issue_fields(selected), path)

    issues = read_landing(
        spark, run.workspace.step(f"landing_{run.month}", write_landing)
    )
    transitions = run.stage(changelog.transitions(issues), _ORDERED_TRANSITIONS)
    report = run.save_report(
        transitions, run.stage(changelog.creations(issues), CREATIONS)
    )
    export_report(run.workspace, run.table, dialect)
    return report.select(F.lit(run.table).alias("table_name"), "*")


def report_from_saved_responses(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Save and export the report from raw JSON dumps, deduplicating issues that were downloaded more than once."""
    run = _MonthlyRun(spark, data_dir, as_of, output_dir, "saved responses")
    downloaded = ingest_responses(
        run.workspace, run.desk.parsed_responses, f"responses_{run.month}"
    )
    snapshots = changelog.deduplicate_snapshots(downloaded).drop("response_id")
    issues = run.workspace.ensure_table(f"issues_{run.month}", lambda: snapshots)
    report = run.save_report(changelog.transitions(issues), changelog.creations(issues))
    export_report(run.workspace, run.table, dialect)
    return report


def report_from_staging_csv(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2023, 6, 15),
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save the report from both staging deliveries. A file with a bad record is rejected entirely."""
    run = _MonthlyRun(spark, data_dir, as_of, output_dir, "staging deliveries")
    transitions = load_delivery(
        run.workspace,
        run.desk.transition_lines,
        TRANSITIONS,
        f"transitions_{run.month}",
    )
    creations = load_delivery(
        run.workspace, run.desk.creation_lines, CREATIONS, f"creations_{run.month}"
    )
    return run.save_report(transitions.withColumnRenamed("line_id", "seq"), creations)
