"""Flatten nested issues. All flattening steps are narrow transformations, so they need no shuffle.

An issue has an ``issue_key``, ``fields`` and a ``changelog``, which lists *histories* (edits); each history
lists the *items* (fields) that it changed. Any other input columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.times import parse_wall_clock
from sojourn.schemas import CHANGE_COLUMNS

STATUS_FIELD = "status"


def list_length(path: str) -> Column:
    """Return the size of an array column, or 0 if it is null."""
    return F.zeroifnull(F.array_size(path)).cast("long")


def _carried(issues_df: DataFrame) -> list[str]:
    return [name for name in issues_df.columns if name not in ("fields", "changelog")]


def unnest_histories(issues_df: DataFrame) -> DataFrame:
    """Explode the changelog to one row per edit, with its 1-based ``history_no``, timestamp, author and ``items``."""
    passthrough_columns = _carried(issues_df)
    return issues_df.select(
        *passthrough_columns,
        F.posexplode("changelog.histories").alias("place", "history"),
    ).select(
        *passthrough_columns,
        F.expr("place + 1L").alias("history_no"),
        parse_wall_clock("history.created").alias("changed_at"),
        F.col("history.author.key").alias("author_login"),
        F.col("history.author.displayname").alias("person_name"),
        "history.items",
    )


def filter_items_by_field(edits_df: DataFrame, *fields: str) -> DataFrame:
    """Filter each edit's items to ``fields`` and drop edits with no matching items."""
    matching_items = F.filter("items", lambda item: item["field"].isin(*fields))
    return edits_df.withColumn("items", matching_items).filter(
        F.array_size("items") > 0
    )


def explode_change_items(issues_df: DataFrame, *fields: str) -> DataFrame:
    """Return one row per edit and changed field, restricted to ``fields`` if any are given."""
    edits_df = unnest_histories(issues_df)
    items_df = edits_df.select(
        "*", F.posexplode("items").alias("place", "item")
    ).select(
        *_carried(issues_df),
        "history_no",
        F.expr("place + 1L").alias("item_no"),
        "changed_at",
        "author_login",
        "person_name",
        F.col("item.field").alias("field_name"),
        F.col("item.fromstring").alias("old_value"),
        F.col("item.tostring").alias("new_value"),
    )
    return items_df.filter(F.col("field_name").isin(*fields)) if fields else items_df


def transitions(issues_df: DataFrame) -> DataFrame:
    """Extract status changes in the log schema. ``seq`` orders them by position in the issue's changelog."""
    column_renames = {
        "changed_at": "stop_time",
        "old_value": "from_status",
        "new_value": "to_status",
    }
    extra_columns = [name for name in _carried(issues_df) if name != "issue_key"]
    seq = F.expr("shiftleft(history_no, 31) + item_no").alias("seq")
    return (
        explode_change_items(issues_df, STATUS_FIELD)
        .withColumnsRenamed(column_renames)
        .select(seq, *CHANGE_COLUMNS, *extra_columns)
    )


def creations(issues_df: DataFrame) -> DataFrame:
    """Return each issue's key and unrounded creation time."""
    return issues_df.select(
        "issue_key", parse_wall_clock("fields.created").alias("create_date")
    )


def edits_to_status(status: str, coming_from: str | None = None) -> Column:
    """Return an array of ``(changed_at, author_login)`` structs for timestamped transitions to ``status``."""

    def matches_transition(item: Column) -> Column:
        enters_status = (item["field"] == STATUS_FIELD) & (item["tostring"] == status)
        return (
            enters_status
            if coming_from is None
            else enters_status & (item["fromstring"] == coming_from)
        )

    def parse_edit(edit: Column) -> Column:
        return F.struct(
            parse_wall_clock(edit["created"]).alias("changed_at"),
            edit["author"]["key"].alias("author_login"),
        )

    matching_edits = F.filter(
        "changelog.histories", lambda edit: F.exists(edit["items"], matches_transition)
    )
    return F.filter(
        F.transform(matching_edits, parse_edit),
        lambda edit: edit["changed_at"].isNotNull(),
    )


def deduplicate_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Deduplicate snapshots by issue key, keeping the one with the most edits and breaking ties by recency."""
    rank_key = F.struct(list_length("changelog.histories"), "response_id", "issue_no")
    best_snapshot = F.max_by(
        F.struct("response_id", "fields", "changelog"), rank_key
    ).alias("best")
    return (
        snapshots_df.filter("issue_key IS NOT NULL")
        .groupBy("issue_key")
        .agg(best_snapshot)
        .select("issue_key", "best.*")
    )
