"""Row-level column expressions for status changes.

The expressions reference changelog columns by name: ``issue_key``, ``stop_time``, ``author_login``,
``from_status`` and ``to_status``. All string comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sojourn.config import Workflow


def project() -> Column:
    """Extract the project key: the part of the issue key before the first hyphen."""
    return F.substring_index("issue_key", "-", 1).alias("project")


def has_issue_and_time() -> Column:
    """Check whether the change has the issue key and timestamp needed to order it in an issue's history."""
    return F.expr("issue_key IS NOT NULL AND stop_time IS NOT NULL")


def transition_label() -> Column:
    """Format the transition as ``from - to``; null if either status is null."""
    return F.concat("from_status", F.lit(" - "), "to_status")


def enters_status(status: str) -> Column:
    """Check whether the change is a transition to ``status``; null if ``to_status`` is null."""
    return F.col("to_status") == status


def leaves_status(status: str) -> Column:
    """Check whether the change is a transition from ``status`` to a different, non-null status."""
    return (F.col("from_status") == status) & (F.col("to_status") != status)


def is_return(workflow: Workflow) -> Column:
    """Check whether the change is a transition from done to returned. Never null."""
    return F.col("from_status").eqNullSafe(workflow.done) & F.col(
        "to_status"
    ).eqNullSafe(workflow.returned)


def is_automated(workflow: Workflow) -> Column:
    """Check whether an automation account made the change; null if the author is null."""
    return F.col("author_login").startswith(workflow.automation)


def return_flag(workflow: Workflow) -> Column:
    """Encode :func:`is_return` as the report's string flag, ``1`` or ``0``."""
    return F.when(is_return(workflow), "1").otherwise("0")


def close_date(workflow: Workflow) -> Column:
    """Return the date of the change if it closes the issue, otherwise null."""
    return F.when(enters_status(workflow.closed), F.to_date("stop_time"))


def choose_start(
    workflow: Workflow, current: Column, creation: Column, previous: Column
) -> Column:
    """Select a value according to where the period ending at this change starts.

    A self-transition in the new status ends a zero-length period (``current``). Leaving the new status ends
    a period that starts at the issue's ``creation``, even if the issue re-entered that status in between.
    All other periods start at the ``previous`` change.
    """
    is_new_to_new = (F.col("from_status") == workflow.new) & enters_status(workflow.new)
    return (
        F.when(is_new_to_new, current)
        .when(leaves_status(workflow.new), creation)
        .otherwise(previous)
    )
