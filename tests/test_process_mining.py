"""Test workflow discovery and duration shift detection on synthetic event logs with known ground truth."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import count, pairwise

import pytest

from sojourn.models import alignment
from sojourn.models.conformance import (
    SupportThresholds,
    find_deviations,
    discover_workflow_model,
    workflow_model_steps,
)
from sojourn.models.shifts import explain_duration_shifts
from sojourn.runtime import materialize
from sojourn.sources.workspace import Workspace
from tests.builders import (
    NEW,
    at,
    change,
    make_df,
    issue,
    collect_tuples,
    write_helpdesk,
)


@pytest.mark.parametrize("chunk_moves", [2, 4096])
def test_discovers_known_workflow_and_deviations(
    splitting, tmp_path, monkeypatch, chunk_moves
):
    monkeypatch.setattr(alignment, "CHUNK_MOVES", chunk_moves)
    common_variants = [
        ["new", "work", "done", "closed"],
        ["new", "work", "wait", "work", "done", "closed"],
    ]
    traces = {f"A-{i}": list(pairwise(common_variants[i % 2])) for i in range(100)}
    traces |= {f"B-{i}": [("new", "closed")] for i in range(5)}
    traces |= {
        "A-skips": [("new", "closed")],
        "A-gap": [("new", "work"), ("done", "closed")],
        "A-late": [("done", "closed")],
        "A-again": [("new", "new"), ("new", None)],
        "A-stray": [
            ("new", "work"),
            ("done", "closed"),
            ("work", "wait"),
            ("wait", "work"),
            ("work", "done"),
        ],
        "A-ends": [("new", "work"), ("Work", "closed")],
        "A-typo": [("new", "Work")],
        "A-loop": [("new", "work"), *150 * [("work", "new"), ("new", "work")]],
    }
    seq_counter = count()
    log = [
        change(
            next(seq_counter), key, str(at("2023-04-03") + timedelta(minutes=i)), *step
        )
        for key, steps in traces.items()
        for i, step in enumerate(steps)
    ]
    log += [
        (next(seq_counter), *log[0][1:]),
        change(next(seq_counter), None, "2023-04-03", "x", "y"),
        change(next(seq_counter), "A-1", None, "x", "y"),
    ]
    workspace = Workspace(splitting, str(tmp_path / "out"))
    aligned_df = discover_workflow_model(
        splitting, write_helpdesk(tmp_path / "data", status_log=log), workspace.root
    )

    model_df = workspace.table("workflow_model").filter("rejected IS NULL")
    assert set(
        collect_tuples(
            model_df, "project", "from_status", "to_status", "is_choice", "in_loop"
        )
    ) == {
        ("A", "(start)", "new", False, False),
        ("A", "new", "work", False, False),
        ("A", "work", "wait", True, True),
        ("A", "work", "done", True, False),
        ("A", "wait", "work", False, True),
        ("A", "done", "closed", False, False),
        ("A", "closed", "(end)", False, False),
        ("B", "closed", "(end)", False, False),
        ("B", "(start)", "new", False, False),
        ("B", "new", "closed", False, False),
    }
    assert aligned_df.filter("deviation = 'none' AND fitness = 1").count() == 105
    deviations_df = (
        aligned_df.filter("deviation <> 'none'")
        .groupBy("issue_key", "deviation", "model_route", "cost", "fitness")
        .count()
    )
    assert set(collect_tuples(deviations_df)) == {
        ("A-skips", "skipped_statuses", "new > work > done > closed", 2, 1 / 3, 1),
        ("A-gap", "unlogged_moves", "work > done", 1, 2 / 3, 1),
        ("A-late", "late_start", "(start) > new > work > done", 2, 1 / 3, 1),
        ("A-again", "repeated_status", None, 1, 2 / 4, 1),
        ("A-again", "missing_status", None, 1, 2 / 4, 1),
        ("A-typo", "unknown_status", None, 1, 1 / 2, 1),
        ("A-stray", "outside_model", None, 1, 5 / 6, 1),
        ("A-ends", "unknown_status", None, 1, 2 / 5, 1),
        ("A-ends", "unlogged_moves", "work > done > closed", 2, 2 / 5, 1),
        ("A-loop", "outside_model", None, 1, 301 / 601, 300),
    }


def test_alignment_is_computed_only_once(spark):
    paths = [["(start)", "new"], ["new", "done"], ["(start)", "new", "done"]]
    routes_df = make_df(
        spark,
        [("A", path[0], path[-1], path) for path in paths],
        "project STRING, from_status STRING, to_status STRING, route ARRAY<STRING>",
    )
    moves = [("A-1", "done", True), ("A-2", "odd", False), ("A-2", "done", True)]
    rows = [
        ("A", key, seq, at("2023-04-03"), "new", dst, True, in_model)
        for seq, (key, dst, in_model) in enumerate(moves)
    ]
    steps_df = materialize(make_df(spark, rows, alignment._STEP_SCHEMA))
    aligned_df = find_deviations(steps_df, routes_df)
    assert not set(aligned_df.inputFiles()) & set(steps_df.inputFiles())
    assert sorted(
        collect_tuples(
            aligned_df, "project", "issue_key", "n_moves", "deviation", "fitness"
        )
    ) == [
        ("A", "A-1", 1, "none", 1),
        ("A", "A-2", 2, "unknown_status", 2 / 3),
    ]


def test_model_steps_include_support_and_rejection_reason(spark, tmp_path):
    traces = (
        6 * [[("new", "closed")]]
        + 2 * [[("new", "closed"), ("lost", "closed")]]
        + [[("new", "odd")]]
    )
    steps = [(f"A-{i}", *step) for i, trace in enumerate(traces) for step in trace]
    log = [
        change(seq, key, "2023-04-03", src, dst)
        for seq, (key, src, dst) in enumerate(steps)
    ]
    folder = write_helpdesk(tmp_path, status_log=log)
    model_df = workflow_model_steps(spark, folder)
    assert set(
        collect_tuples(
            model_df, "from_status", "to_status", "n_issues", "probability", "rejected"
        )
    ) == {
        ("(start)", "new", 9, 1, None),
        ("new", "closed", 8, 8 / 9, None),
        ("closed", "(end)", 8, 1, None),
        ("lost", "closed", 2, 1, "unreachable"),
        ("new", "odd", 1, 1 / 9, "few_issues"),
        ("odd", "(end)", 1, 1, "few_issues"),
    }
    lenient_model_df = workflow_model_steps(spark, folder, SupportThresholds(issues=1))
    assert set(collect_tuples(lenient_model_df.filter("is_choice"), "to_status")) == {
        ("closed",),
        ("odd",),
    }


def test_ramp_up_is_reported_as_traffic_change_and_sparse_series_as_insufficient_data(
    spark, tmp_path
):
    rng, log, creations = random.Random(1), [], []
    weekly = [
        ("RAMP", week, 2 if week < 12 else 40, 6 if week < 12 else 1)
        for week in range(24)
    ] + [("THIN", 0, 3, 1)]
    for project, week, n_issues, hours in weekly:
        for i in range(n_issues):
            creations.append(
                (
                    f"{project}-{week}x{i}",
                    at("2022-01-03 09:00") + timedelta(weeks=week),
                )
            )
            responded_at = creations[-1][1] + timedelta(
                hours=hours * rng.uniform(0.9, 1.1)
            )
            log.append(
                change(len(log), creations[-1][0], str(responded_at), NEW, "work")
            )
    shifts_df = explain_duration_shifts(
        spark, write_helpdesk(tmp_path, status_log=log, issue_creations=creations)
    )
    assert collect_tuples(shifts_df.orderBy("project"), "verdict") == [
        ("traffic_change",),
        ("insufficient_data",),
    ]


def test_detects_and_attributes_sustained_shifts_but_ignores_spikes(spark, tmp_path):
    """At week 20, a component slows down in PACE, the share of slow issues rises in MIX, and SPIKE slows for 2 weeks."""
    rng = random.Random(1)
    first_monday = at("2022-01-03 09:00")
    log, creations, issues = [], [], []
    for project in ("PACE", "MIX", "SPIKE"):
        for week, i in ((week, i) for week in range(40) for i in range(12)):
            is_forms = i < (9 if project == "MIX" and week >= 20 else 4)
            is_slow = {
                "PACE": is_forms and week >= 20,
                "MIX": is_forms,
                "SPIKE": week in (20, 21),
            }[project]
            key = f"{project}-{week}x{i}"
            created_at = first_monday + timedelta(weeks=week)
            responded_at = created_at + timedelta(
                hours=(6 if is_slow else 1) * rng.uniform(0.9, 1.1)
            )
            creations.append((key, created_at))
            log.append(
                change(
                    len(log),
                    key,
                    str(responded_at),
                    NEW,
                    "work",
                    login=rng.choice(["u1", "u2", None]),
                )
            )
            if i < 11:
                issues.append(
                    issue(key, components=[{"name": "forms"}] if is_forms else None)
                )
    results = explain_duration_shifts(
        spark,
        write_helpdesk(
            tmp_path, status_log=log, issue_creations=creations, tracker_issues=issues
        ),
    ).collect()

    shifts = [row for row in results if row["verdict"] == "lasting_shift"]
    assert {(row["project"], row["shift_week"]) for row in shifts} == {
        ("PACE", date(2022, 5, 23)),
        ("MIX", date(2022, 5, 23)),
    }
    assert [row["project"] for row in results if row["verdict"] == "stable"] == [
        "SPIKE"
    ]

    shares = defaultdict(float)
    mix_shares = defaultdict(float)
    for row in shifts:
        total_log_shift = math.log1p(row["typical_hours_after"]) - math.log1p(
            row["typical_hours_before"]
        )
        shares[row["project"], row["dimension"]] += row["share_of_shift"]
        mix_shares[row["project"], row["dimension"]] += (
            row["mix_effect"] / total_log_shift
        )
    assert list(shares.values()) == pytest.approx(8 * [1])
    assert (
        mix_shares["MIX", "component"],
        mix_shares["PACE", "component"],
    ) == pytest.approx((1, 0), abs=0.05)
    top_contributor = max(
        (
            row
            for row in shifts
            if row["project"] == "PACE" and row["dimension"] == "component"
        ),
        key=lambda row: row["pace_effect"],
    )
    assert (top_contributor["value"], top_contributor["share_of_shift"]) == (
        "forms",
        pytest.approx(1, abs=0.05),
    )
