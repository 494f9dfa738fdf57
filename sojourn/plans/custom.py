"""Custom reports with user-specified catalog tables, saved filters and issue fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import split
from sojourn.operators.periods import build_numbered_periods
from sojourn.operators.report import REPORT_COLUMNS, build_report_rows, with_intervals
from sojourn.operators.selection import SAVED_FILTERS, apply_saved_filter
from sojourn.runtime import materialize, small_splits
from sojourn.sources.workspace import Workspace

_INPUT_TABLES = (
    "status_log",
    "issue_creations",
    "tracker_issues",
    "status_classes",
    "calendar_overrides",
)


def _field_value(issues: DataFrame, field_id: str) -> Column:
    """Return an issue field's value, or its nested ``name`` if it has one.

    A field id that collides with a report column is prefixed with ``issue_``.
    """
    data_type = issues.schema["fields"].dataType[field_id].dataType
    field = F.col("fields")[field_id]
    display_value = (
        field["name"]
        if isinstance(data_type, StructType) and "name" in data_type.names
        else field
    )
    return display_value.alias(
        f"issue_{field_id}" if field_id in REPORT_COLUMNS else field_id
    )


def custom_report(
    desk: Helpdesk,
    saved_filter: str,
    fields: Sequence[str],
    filters: Mapping[str, str | Column] = SAVED_FILTERS,
) -> DataFrame:
    """Report on the full history of the issues that match a saved filter, with durations as intervals.

    Each entry in ``fields`` adds a column and can be any field in the issue schema.
    """
    issues = apply_saved_filter(desk.issues, saved_filter, filters)
    extra_columns = (
        [
            F.struct(*(_field_value(issues, field_id) for field_id in fields)).alias(
                "fields"
            )
        ]
        if fields
        else []
    )
    filtered_log = (
        split(desk.log, ["issue_key"])
        .spread()
        .lookup(issues.select("issue_key", *extra_columns), "inner")
        .rows()
    )
    # Materialize first because row numbering reads its input several times.
    periods = build_numbered_periods(
        materialize(filtered_log.drop("author_login")), desk.creations, desk.workflow
    )
    report = build_report_rows(periods, desk.classes, desk.calendar, desk.workflow)
    return with_intervals(
        report.select(*REPORT_COLUMNS, *(["fields.*"] if fields else []))
    )


def custom_report_job(
    spark: SparkSession,
    data_dir: str,
    saved_filter: str = "escalated",
    fields: tuple[str, ...] = ("priority", "customfield_2", "customfield_4"),
    output_dir: str | None = None,
    table: str = "custom_report",
) -> DataFrame:
    """Write a report using your own catalog tables, saved filter and issue fields, with durations as intervals.

    Configure input tables with ``spark.sojourn.table.<input>`` and filters with ``spark.sojourn.filter.<name>``.
    Unconfigured inputs are registered in the catalog from ``data_dir``. Column types are preserved in both cases.
    """
    workspace = Workspace(spark, output_dir)
    desk = Helpdesk(spark, data_dir)
    unconfigured_inputs = [
        name for name in _INPUT_TABLES if not desk.catalog_name(name) and desk.has(name)
    ]
    tables = {
        name: workspace.register(f"input_{name}", desk.path(name))
        for name in unconfigured_inputs
    }
    with small_splits(spark):
        return workspace.replace_table(
            table,
            custom_report(Helpdesk(spark, data_dir, tables), saved_filter, fields),
        )
