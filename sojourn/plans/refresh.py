"""Incremental refresh of stored periods. Cost scales with delivery size rather than table size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.changes import has_issue_and_time
from sojourn.helpdesk import Helpdesk
from sojourn.operators.periods import log_periods
from sojourn.operators.selection import of_issues_in
from sojourn.runtime import materialize
from sojourn.schemas import CHANGE_KEY_COLUMNS
from sojourn.sources.journal import KeyedTable, is_delivery_pending
from sojourn.sources.staging import TRANSITIONS, load_delivery
from sojourn.sources.workspace import Workspace

# Rows are keyed by source delivery (0 for the original log) and their seq or line_id within it.
_ARRIVAL_ORDER = ("delivery", "source_id")

# The old_* columns hold the values from before the row was last restated.
_STORED_PERIODS_SCHEMA = (
    "delivery INT, source_id BIGINT, issue_key STRING, changed_at TIMESTAMP_NTZ, from_status STRING, to_status STRING, "
    "start_time TIMESTAMP_NTZ, stop_time TIMESTAMP_NTZ, work_seconds BIGINT, old_start TIMESTAMP_NTZ, "
    "old_work_seconds BIGINT"
)


def get_periods_table(workspace: Workspace) -> KeyedTable:
    """Return the table maintained by :func:`refresh_periods_incrementally`.

    Report ids are not stored because a single late-arriving row would shift nearly all of them.
    """
    return KeyedTable(
        workspace, "periods", _STORED_PERIODS_SCHEMA, _ARRIVAL_ORDER, by="issue_key"
    )


def _with_arrival_order(changes: DataFrame, delivery: int, id_column: str) -> DataFrame:
    return changes.select(
        F.lit(delivery).alias("delivery"),
        F.col(id_column).alias("source_id"),
        *CHANGE_KEY_COLUMNS,
    )


def _measure_periods(
    desk: Helpdesk, changes: DataFrame, creations: DataFrame
) -> DataFrame:
    periods = log_periods(
        changes.withColumn("changed_at", F.col("stop_time")),
        creations,
        desk.workflow,
        _ARRIVAL_ORDER,
    )
    return periods.withColumn(
        "work_seconds", desk.calendar.work_seconds("start_time", "stop_time")
    )


def _get_changed_periods(
    desk: Helpdesk, table: KeyedTable, incoming: DataFrame, delivery: int
) -> DataFrame:
    """Recompute periods for the issues in a delivery, and return those that are new or whose start time changed."""
    valid_changes = incoming.filter(has_issue_and_time())
    existing_periods = table.of_issues_in(valid_changes)
    column_renames = {
        "changed_at": "stop_time",
        "start_time": "old_start",
        "work_seconds": "old_work_seconds",
    }
    existing_changes = materialize(
        existing_periods.drop(*column_renames.values()).withColumnsRenamed(
            column_renames
        )
    )

    change_key = F.struct(*CHANGE_KEY_COLUMNS).alias("change")
    deduplicated = valid_changes.groupBy(change_key).agg(
        F.min("line_id").alias("line_id")
    )
    new_changes = deduplicated.join(
        existing_changes.select(change_key).distinct(), "change", "left_anti"
    ).select("line_id", "change.*")
    histories = existing_changes.unionByName(
        materialize(_with_arrival_order(new_changes, delivery, "line_id")),
        allowMissingColumns=True,
    )
    recomputed_periods = _measure_periods(
        desk, histories, of_issues_in(desk.creations, valid_changes)
    )
    return recomputed_periods.filter(
        f"delivery = {delivery} OR NOT start_time <=> old_start"
    )


def refresh_periods_incrementally(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, delivery: int = 1
) -> DataFrame:
    """Apply a delivery to the stored periods, and return those that were added or restated.

    A late-arriving change splits a period, so the following row is restated with a new start time. The first
    run in an ``output_dir`` stores periods for the full log. Deliveries must be numbered consecutively from 1;
    one that skips a number is rejected. Rerunning a delivery number is a no-op and returns the same rows.
    """
    desk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    table = get_periods_table(workspace)
    if table.next_number() == 0:
        table.write(
            0,
            _measure_periods(
                desk, _with_arrival_order(desk.log, 0, "seq"), desk.creations
            ),
        )
    if is_delivery_pending(delivery, table.next_number()):
        incoming = load_delivery(
            workspace, desk.transition_lines, TRANSITIONS, f"transitions_{delivery}"
        )
        table.write(delivery, _get_changed_periods(desk, table, incoming, delivery))

    return table.batch(delivery).select(
        F.when(F.col("delivery") == delivery, "added")
        .otherwise("restated")
        .alias("change_kind"),
        "source_id",
        "issue_key",
        "stop_time",
        "old_start",
        F.col("start_time").alias("new_start"),
        "old_work_seconds",
        F.col("work_seconds").alias("new_work_seconds"),
    )
