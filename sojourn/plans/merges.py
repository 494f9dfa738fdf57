"""Jobs that upsert deliveries and downloads into stored tables.

Each job initializes its table from the helpdesk data on its first run in an ``output_dir``. Deliveries are
numbered from 1 and applied atomically. Rerunning a delivery number is a no-op.

The log and nested issue tables are large, so a merge reads only the affected buckets and writes only the
changed rows. The creation times are just two narrow columns, so that table is rewritten in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.changes import has_issue_and_time
from sojourn.functions.times import round_to_second
from sojourn.helpdesk import Helpdesk
from sojourn.operators.changelog import deduplicate_snapshots, list_length
from sojourn.schemas import (
    CHANGE_COLUMNS,
    CHANGE_KEY_COLUMNS,
    STATUS_LOG,
    TRACKER_ISSUES,
    UNREQUESTED_FIELDS,
)
from sojourn.sources.journal import KeyedTable, is_delivery_pending
from sojourn.sources.responses import ingest_responses
from sojourn.sources.staging import CREATIONS, TRANSITIONS, load_delivery
from sojourn.sources.workspace import Workspace

# The delivery that last modified a row, and the merge action it applied.
_PROVENANCE_SCHEMA = "delivery INT, merge_action STRING"


def get_merged_log_table(workspace: Workspace) -> KeyedTable:
    """Return the table maintained by :func:`merge_transition_delivery`. Any operator can use its rows as a log."""
    schema = f"{STATUS_LOG}, {_PROVENANCE_SCHEMA}"
    return KeyedTable(
        workspace,
        "status_log",
        schema,
        CHANGE_KEY_COLUMNS,
        by="issue_key",
        high=F.col("seq"),
    )


def get_merged_issues_table(workspace: Workspace) -> KeyedTable:
    """Return the table maintained by :func:`upsert_issue_snapshots`."""
    schema = f"{TRACKER_ISSUES}, response_id BIGINT, {_PROVENANCE_SCHEMA}"
    return KeyedTable(
        workspace, "tracker_issues", schema, ["issue_key"], by="issue_key"
    )


def _merge_action(is_insert: Column, is_update: Column) -> Column:
    return (
        F.when(is_insert, "inserted")
        .when(is_update, "updated")
        .otherwise("kept")
        .alias("merge_action")
    )


def _apply_delivery(
    table: KeyedTable, delivery: int, initial: DataFrame, merge: Callable[[], DataFrame]
) -> DataFrame:
    """Write the rows changed by ``merge``, and return the full table with this delivery's action for each row."""
    if table.next_number() == 0:
        table.write(0, initial)
    if is_delivery_pending(delivery, table.next_number()):
        table.write(
            delivery,
            merge()
            .filter("merge_action <> 'kept'")
            .withColumn("delivery", F.lit(delivery)),
        )
    return table.read().withColumn(
        "merge_action", F.expr(f"if(delivery = {delivery}, merge_action, 'kept')")
    )


def _get_latest_per_change(changes: DataFrame, order_column: str) -> DataFrame:
    """Deduplicate by change key, keeping the latest row's values in ``last``.

    Partial aggregation combines duplicates before the shuffle.
    """
    latest = F.max(F.struct(order_column, "author_login", "person_name")).alias("last")
    return (
        changes.filter(has_issue_and_time())
        .groupBy(F.struct(*CHANGE_KEY_COLUMNS).alias("change"))
        .agg(latest)
    )


def merge_transitions(
    existing: DataFrame, incoming: DataFrame, last_seq: Column
) -> DataFrame:
    """Merge each incoming change with its existing row (at most one), preferring non-null incoming author values.

    New changes get sequence numbers after ``last_seq``, in delivery order.
    """
    old_values = F.struct("seq", "author_login", "person_name").alias("old")
    joined = _get_latest_per_change(incoming, "line_id").join(
        existing.select(F.struct(*CHANGE_KEY_COLUMNS).alias("change"), old_values),
        "change",
        "left",
    )
    seq_offset = F.col("last.line_id") - incoming.agg(F.min("line_id")).scalar() + 1
    merged = joined.select(
        "change.*",
        "old",
        F.coalesce("old.seq", last_seq + seq_offset).alias("seq"),
        F.coalesce("last.author_login", "old.author_login").alias("author_login"),
        F.coalesce("last.person_name", "old.person_name").alias("person_name"),
    )
    author_changed = F.expr(
        "NOT (author_login <=> old.author_login AND person_name <=> old.person_name)"
    )
    return merged.select(
        "seq", *CHANGE_COLUMNS, _merge_action(F.isnull("old"), author_changed)
    )


def merge_transition_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, delivery: int = 1
) -> DataFrame:
    """Merge delivered status changes into the stored log, deduplicating re-exported histories.

    Rows missing an issue key or timestamp are quarantined in the table ``unplaced_changes_<delivery>``. The
    first delivery's table also includes any such rows from the original log.
    """
    desk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    table = get_merged_log_table(workspace)

    def merge() -> DataFrame:
        incoming = load_delivery(
            workspace, desk.transition_lines, TRANSITIONS, f"transitions_{delivery}"
        )
        ingested = (
            desk.log.unionByName(incoming, allowMissingColumns=True)
            if delivery == 1
            else incoming
        )
        workspace.ensure_table(
            f"unplaced_changes_{delivery}",
            lambda: ingested.filter(~has_issue_and_time()),
        )
        max_log_seq = desk.log.agg(F.max("seq")).first()[0] if delivery == 1 else None
        last_seq = max(
            (seq for seq in (table.high_mark(), max_log_seq) if seq is not None),
            default=0,
        )
        return merge_transitions(
            table.of_issues_in(incoming), incoming, F.lit(last_seq)
        )

    initial = _get_latest_per_change(desk.log, "seq").select("change.*", "last.*")
    return _apply_delivery(table, delivery, initial, merge).select(
        *CHANGE_COLUMNS, "merge_action"
    )


def merge_creations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per issue with its earliest creation time across both inputs, rounded to the second."""
    rounded_time = round_to_second("create_date").alias("create_date")
    combined = existing.select(
        "issue_key", rounded_time, F.lit(True).alias("was_stored")
    ).unionByName(
        incoming.select("issue_key", rounded_time, F.lit(False).alias("was_stored"))
    )
    per_issue = (
        combined.dropna()
        .groupBy("issue_key")
        .agg(
            F.min("create_date").alias("create_date"),
            F.min(F.when(F.col("was_stored"), F.col("create_date"))).alias(
                "old_create_date"
            ),
            F.count_distinct("create_date").alias("n_versions"),
        )
    )
    action = _merge_action(
        F.isnull("old_create_date"), F.expr("create_date < old_create_date")
    )
    return per_issue.select(
        "issue_key", "create_date", "old_create_date", action, "n_versions"
    )


def merge_creation_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, delivery: int = 1
) -> DataFrame:
    """Upsert delivered creation times into a table with one row per issue, keeping the earliest."""
    desk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    table_name = "issue_creations"
    merge_defaults = [
        "create_date AS old_create_date",
        "'kept' AS merge_action",
        "1L AS n_versions",
    ]
    existing = workspace.ensure_table(
        table_name, lambda: desk.creations.selectExpr("*", *merge_defaults)
    )
    if not is_delivery_pending(delivery, workspace.version(table_name) + 1):
        return existing
    incoming = load_delivery(
        workspace, desk.creation_lines, CREATIONS, f"creations_{delivery}"
    )
    return workspace.replace_table(table_name, merge_creations(existing, incoming))


def merge_issues(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the most complete incoming snapshot of each issue, with its merge action.

    A snapshot is an update only if it has more changelog entries than the existing version. Fields that are
    not included in downloads keep their existing values.
    """
    n_histories = list_length("changelog.histories")
    existing_state = existing.select(
        "issue_key", F.col("fields").alias("stored"), n_histories.alias("n_stored")
    )
    field_names = existing.schema["fields"].dataType.names
    merged_fields = F.struct(
        *(
            f"stored.{name}" if name in UNREQUESTED_FIELDS else f"fields.{name}"
            for name in field_names
        )
    )
    action = _merge_action(F.isnull("n_stored"), n_histories > F.col("n_stored"))
    joined = deduplicate_snapshots(incoming).join(existing_state, "issue_key", "left")
    return joined.select(
        "issue_key", merged_fields.alias("fields"), "changelog", "response_id", action
    )


def upsert_issue_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, delivery: int = 1
) -> DataFrame:
    """Upsert downloaded snapshots into the nested issue table, never replacing a longer history with a shorter one."""
    desk = Helpdesk(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    table = get_merged_issues_table(workspace)

    def merge() -> DataFrame:
        incoming = ingest_responses(
            workspace, desk.parsed_responses, f"responses_{delivery}"
        )
        return merge_issues(table.of_issues_in(incoming), incoming)

    action = F.col("merge_action")
    return _apply_delivery(table, delivery, desk.issues, merge).select(
        "issue_key",
        action,
        F.when(action != "kept", F.col("response_id")).alias("response_id"),
        list_length("changelog.histories").alias("n_histories"),
        F.col("fields.status.name").alias("status_name"),
        "fields.summary",
        F.col("fields.issuetype.name").alias("issue_type"),
    )
