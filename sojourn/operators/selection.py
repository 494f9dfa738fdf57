"""Apply the filters, sort order and limit of a tracker search to nested issues or the flat log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.config import Selection, Workflow, previous_month, get_setting
from sojourn.functions.changes import enters_status, project
from sojourn.functions.times import midnight
from sojourn.operators import changelog
from sojourn.operators.groups import as_global_group, running_sum, split
from sojourn.runtime import materialize, materialize_with_metrics
from sojourn.schemas import REQUESTED_FIELDS

logger = logging.getLogger(__name__)

# Named Spark SQL predicates on nested issues.
SAVED_FILTERS = {
    "without_test_label": "array_contains(fields.labels, 'test') IS NOT TRUE",
    "escalated": "fields.customfield_6 IN ('L2', 'L3')",
}

_QUANTILE_ACCURACY = 1_000


def filter_by_projects(issues_df: DataFrame, projects: Sequence[str]) -> DataFrame:
    """Keep the issues whose key belongs to one of ``projects``."""
    return issues_df.filter(project().isin(list(projects)))


def exclude_issue_type(issues_df: DataFrame, issue_type: str) -> DataFrame:
    """Drop the issues whose type is ``issue_type`` or null."""
    return issues_df.filter(F.col("fields.issuetype.name") != issue_type)


def apply_saved_filter(
    issues_df: DataFrame,
    name: str,
    saved_filters: Mapping[str, str | Column] = SAVED_FILTERS,
) -> DataFrame:
    """Keep the issues that meet the condition in ``spark.sojourn.filter.<name>``, or else the one in ``saved``."""
    if condition := get_setting(issues_df.sparkSession, f"filter.{name}", None):
        return issues_df.filter(condition)
    if name not in saved_filters:
        raise ValueError(
            f"There is no saved filter {name!r}; define it or choose from {sorted(saved_filters)}"
        )
    return issues_df.filter(saved_filters[name])


def _in_date_range(timestamp: Column, start: date, end: date) -> Column:
    return (timestamp >= midnight(start)) & (timestamp < midnight(end))


def filter_issues_by_transition(
    issues_df: DataFrame, status: str, start: date, end: date
) -> DataFrame:
    """Keep the nested issues that transitioned to ``status`` in ``[start, end)``, regardless of current status."""
    return issues_df.filter(
        F.exists(
            changelog.edits_to_status(status),
            lambda edit: _in_date_range(edit["changed_at"], start, end),
        )
    )


def of_issues_in(df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``selected_df`` on ``issue_key``. Either side may have any number of rows per issue."""
    keys_df = selected_df.select("issue_key").distinct()
    return (
        split(df, ["issue_key"]).lookup(keys_df, "left_semi").rows().select(*df.columns)
    )


def filter_histories_by_transition(
    log_df: DataFrame, status: str, start: date, end: date
) -> DataFrame:
    """Keep all log rows of the issues that transitioned to ``status`` in ``[start, end)``."""
    return of_issues_in(
        log_df,
        log_df.filter(
            enters_status(status) & _in_date_range(F.col("stop_time"), start, end)
        ),
    )


def select_issue_fields(
    issues_df: DataFrame,
    fields: Sequence[str] = REQUESTED_FIELDS,
    with_changelog: bool = True,
) -> DataFrame:
    """Select the issue key, the given ``fields`` and, optionally, the full changelog."""
    fields_struct = F.struct(
        *(F.col("fields")[name].alias(name) for name in fields)
    ).alias("fields")
    return issues_df.select(
        "issue_key", fields_struct, *(["changelog"] if with_changelog else [])
    )


def _rank_by_age(creations_df: DataFrame, n_dated: int, limit: int | None) -> DataFrame:
    """Rank materialized issues oldest first, pruning those beyond ``limit`` by approximate quantile before sorting."""
    cutoff_quantile = (
        1.0 if limit is None else limit / max(n_dated, 1) + 2 / _QUANTILE_ACCURACY
    )
    if cutoff_quantile < 1:
        cutoff = creations_df.agg(
            F.percentile_approx("create_date", cutoff_quantile, _QUANTILE_ACCURACY)
        ).scalar()
        creations_df = materialize(creations_df.filter(F.col("create_date") <= cutoff))
    order = [F.isnull("create_date"), "create_date", "issue_key"]
    ranked_df = (
        as_global_group(creations_df, order).scan(age_rank=running_sum(F.lit(1))).rows()
    )
    return ranked_df if limit is None else ranked_df.filter(F.col("age_rank") <= limit)


def rank_oldest(creations_df: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows by ``create_date`` (nulls last) and ``issue_key``, with their ``age_rank``."""
    materialized_df, counts = materialize_with_metrics(
        creations_df, dated=F.count("create_date")
    )
    return _rank_by_age(materialized_df, counts["dated"], limit)


def limit_to_oldest(
    issues_df: DataFrame,
    limit: int,
    on_excluded: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Keep the ``limit`` oldest nested issues. Only keys and timestamps are sorted, never changelogs.

    If any issues are excluded, log their count and pass their keys and creation times to ``on_excluded``.
    """
    creations_df, counts = materialize_with_metrics(
        changelog.creations(issues_df),
        issues=F.count("*"),
        dated=F.count("create_date"),
    )
    if counts["issues"] <= limit:
        return issues_df
    logger.warning(
        "%d issues are left out, because the limit is %d",
        counts["issues"] - limit,
        limit,
    )
    oldest_df = materialize(_rank_by_age(creations_df, counts["dated"], limit))
    if on_excluded:
        on_excluded(creations_df.join(oldest_df, "issue_key", "left_anti"))
    return issues_df.join(oldest_df, "issue_key", "left_semi")


def filter_closed_last_month(
    issues_df: DataFrame,
    as_of: date,
    selection: Selection = Selection(),
    workflow: Workflow = Workflow(),
    on_excluded: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Keep the nested issues matching ``selection`` that closed in the month before ``as_of``. See :func:`limit_to_oldest`."""
    if selection.projects is not None:
        issues_df = filter_by_projects(issues_df, selection.projects)
    if selection.excluded_type is not None:
        issues_df = exclude_issue_type(issues_df, selection.excluded_type)
    if selection.saved_filter is not None:
        issues_df = apply_saved_filter(issues_df, selection.saved_filter)
    issues_df = filter_issues_by_transition(
        issues_df, workflow.closed, *previous_month(as_of)
    )
    return (
        issues_df
        if selection.limit is None
        else limit_to_oldest(issues_df, selection.limit, on_excluded)
    )
