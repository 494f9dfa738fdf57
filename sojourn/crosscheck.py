"""Reference SQL queries for validating job results on a small copy of the data.

Each package keeps these in its ``sql`` folder, one file per job, written for DuckDB over views named after
the helpdesk's tables. They favour clarity over performance: day-by-day sums, self-joins and
windows over a whole table.

A directive such as ``-- with: moves, changes = logged_changes`` includes other files as CTEs,
under their own name or an alias. The first binding of a name takes precedence, so a file can
override the input of one of its dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference query exists for ``name``. Models and estimates have none."""
    return name in _files()


def _collect_relations(query: str, relations: dict[str, str]) -> dict[str, str]:
    for directive in re.findall(r"^-- with: (.+)$", query, flags=re.MULTILINE):
        for binding in directive.split(", "):
            alias, _, source = binding.partition(" = ")
            if alias not in relations:
                body = _files()[source or alias].read_text(encoding="utf-8")
                _collect_relations(body, relations)[alias] = body
    return relations


def sql_for(name: str) -> str:
    """Build a self-contained query for the job or relation ``name``, with its dependencies as CTEs."""
    query = _files()[name].read_text(encoding="utf-8")
    ctes = [
        f"{alias} AS (\n{body})"
        for alias, body in _collect_relations(query, {}).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
