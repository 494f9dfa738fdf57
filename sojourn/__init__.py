"""Sojourn uses Apache Spark to measure how long helpdesk issues stay in each workflow status."""

from sojourn.config import Schedule, Selection, Workflow
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators.report import build_report
from sojourn.sources.workspace import Workspace

__all__ = [
    "Helpdesk",
    "Schedule",
    "Selection",
    "WorkCalendar",
    "Workflow",
    "Workspace",
    "build_report",
]
