"""Gap-based sessionization of status changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.changes import project
from sojourn.functions.times import interval
from sojourn.operators.groups import SkewedGroups, before, forward_fill


def sessionize(changes: SkewedGroups, gap: timedelta) -> DataFrame:
    """Split each group's changes into sessions, starting a new one after more than ``gap`` of inactivity.

    Returns one row per session with the group key, ``started_at``, ``ended_at``, ``n_changes``, ``n_issues``
    and ``n_projects``.
    """
    event_time = F.col("stop_time")
    previous_time = F.col("previous_stop")
    is_session_start = previous_time.isNull() | (
        event_time - previous_time > interval(gap)
    )
    sessionized = changes.scan(previous_stop=before(event_time)).scan(
        started_at=forward_fill(F.when(is_session_start, event_time))
    )
    session_keys = [*changes.by, "started_at"]

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        per_issue = df.groupBy(*session_keys, "issue_key").agg(
            F.max(event_time).alias("last"), F.count("*").alias("n")
        )
        return per_issue.groupBy(*session_keys).agg(
            F.max("last").alias("ended_at"),
            F.sum("n").alias("n_changes"),
            F.count("*").alias("n_issues"),
            F.count_distinct(project()).alias("n_projects"),
        )

    return sessionized.transform(aggregate_sessions).rows()
