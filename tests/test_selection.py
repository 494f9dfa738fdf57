from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from sojourn.config import Selection
from sojourn.operators.selection import (
    filter_closed_last_month,
    apply_saved_filter,
    rank_oldest,
)
from sojourn.plans.intake import extract_closed_issues
from sojourn.plans.reports import monthly_report_job
from sojourn.schemas import ISSUE_CREATIONS, TRACKER_ISSUES
from sojourn.sources.workspace import Workspace
from tests.builders import (
    CLOSED,
    DONE,
    WORKING,
    at,
    make_edit,
    make_df,
    issue,
    collect_tuples,
    write_helpdesk,
)

AS_OF = date(2023, 5, 15)


def closed(key, time="2023-04-10T10:00:00", **fields):
    return issue(key, make_edit(time, ("status", DONE, CLOSED)), **fields)


def selected(spark, issues, selection=Selection()):
    return {
        row["issue_key"]
        for row in filter_closed_last_month(
            make_df(spark, issues, TRACKER_ISSUES), AS_OF, selection
        ).collect()
    }


def test_selection_rules_include_and_exclude_expected_issues(spark):
    included = [
        closed("DESK-1", "2023-04-01T00:00:00+0300"),
        closed("DESK-2", "2023-04-30T23:59:59.999-0430"),
        closed("CARE-3", labels=[None, "Test", "retest"]),
        issue(
            "DESK-4",
            make_edit(
                "2023-04-03T10:00:00",
                ("status", DONE, CLOSED),
                ("status", CLOSED, WORKING),
            ),
        ),
    ]
    filtered_out = [
        closed("DESKX-5"),
        closed("DESK-6", issuetype={"name": "Sub-task"}),
        closed("DESK-7", issuetype=None),
        closed("DESK-8", labels=[None, "test"]),
    ]
    not_closed_in_april = [
        closed("DESK-9", "2023-05-01T00:00:00"),
        closed("DESK-10", "2023-03-31T23:59:59.900"),
        issue("DESK-11", make_edit("2023-04-03T10:00:00", ("Status", DONE, CLOSED))),
        ("DESK-12", None, None),
    ]
    issues = included + filtered_out + not_closed_in_april
    assert selected(spark, issues) == {row[0] for row in included}
    assert selected(spark, issues, Selection(None, None, None, None)) == {
        row[0] for row in included + filtered_out
    }


def test_limit_keeps_oldest_issues_and_breaks_ties_by_key(spark):
    creation_times = {
        "DESK-2": "2023-01-02T00:00:00",
        "DESK-10": "2023-01-02T00:00:00",
        "DESK-3": "2023-01-01T00:00:00",
        "DESK-1": None,
    }
    issues = [closed(key, created=time) for key, time in creation_times.items()]
    assert selected(spark, issues, Selection(limit=2)) == {"DESK-3", "DESK-10"}


@pytest.mark.parametrize("limit", [1, 700, 2990, 5000])
def test_rank_oldest_matches_full_sort(splitting, limit):
    rng = random.Random(limit)
    creations = [
        (
            f"A-{number}",
            (
                at("2023-01-01") + timedelta(hours=rng.randrange(40))
                if number % 50
                else None
            ),
        )
        for number in range(3000)
    ]
    ranked_df = rank_oldest(
        make_df(splitting, creations, ISSUE_CREATIONS), limit
    ).orderBy("age_rank")
    sorted_rows = sorted(
        creations, key=lambda row: (row[1] or at("9999-01-01"), row[0])
    )
    assert collect_tuples(ranked_df) == [
        (*row, rank) for rank, row in enumerate(sorted_rows[:limit], 1)
    ]


def test_saved_filters_are_looked_up_by_name(spark):
    issues_df = make_df(
        spark, [closed("DESK-1", summary="a"), closed("DESK-2")], TRACKER_ISSUES
    )
    assert (
        apply_saved_filter(
            issues_df, "titled", {"titled": "fields.summary IS NOT NULL"}
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="without_test_label"):
        apply_saved_filter(issues_df, "titled")


def test_extract_appends_only_requested_fields_to_landing(spark, tmp_path):
    issues = [
        closed("DESK-1", summary="wanted", description="unwanted"),
        closed("DESK-2", "2023-03-10T10:00:00", labels=["unwanted"]),
    ]
    folder = write_helpdesk(tmp_path / "data", tracker_issues=issues)
    output = tmp_path / "out"
    assert (
        extract_closed_issues(spark, folder, date(2023, 4, 15), str(output)).count()
        == 1
    )
    assert extract_closed_issues(spark, folder, AS_OF, str(output)).count() == 2
    landing_text = "".join(
        file.read_text(encoding="utf-8") for file in output.glob("landing/**/part-*")
    )
    assert '"wanted"' in landing_text and "unwanted" not in landing_text


@pytest.mark.parametrize("job", [extract_closed_issues, monthly_report_job])
def test_issues_over_the_limit_are_reported(spark, tmp_path, caplog, job):
    issues = [
        closed(f"DESK-{day}", created=f"2023-01-0{day}T00:00:00") for day in (1, 2, 3)
    ]
    folder = write_helpdesk(tmp_path / "data", tracker_issues=issues)
    output = str(tmp_path / "out")
    job(spark, folder, AS_OF, output, Selection(limit=1))
    assert "2 issues are left out" in caplog.text
    over_limit_df = Workspace(spark, output).table("over_limit_2023_04")
    assert sorted(collect_tuples(over_limit_df, "issue_key")) == [
        ("DESK-2",),
        ("DESK-3",),
    ]
