from __future__ import annotations

import pytest

from sojourn.plans.merges import (
    merge_creation_delivery,
    merge_transition_delivery,
    get_merged_issues_table,
    get_merged_log_table,
    upsert_issue_snapshots,
)
from sojourn.plans.refresh import refresh_periods_incrementally, get_periods_table
from sojourn.sources.workspace import Workspace
from sojourn.steps.times import period_work_seconds
from tests.builders import (
    CLOSED,
    DONE,
    NEW,
    WAITING,
    WORKING,
    at,
    change,
    document,
    make_edit,
    issue,
    record,
    collect_tuples,
    write_helpdesk,
)
from tests.compare import assert_same_table
from tests.messy import generate_messy_tables


def make_delivery(*changes):
    return [(i, 1, record(*row[1:])) for i, row in enumerate(changes)]


@pytest.mark.parametrize(
    ("job", "bookkeeping"),
    [
        (merge_transition_delivery, []),
        (merge_creation_delivery, ["old_create_date", "n_versions"]),
        (upsert_issue_snapshots, ["response_id"]),
    ],
)
def test_merge_is_idempotent(spark, tmp_path, job, bookkeeping):
    folder = write_helpdesk(tmp_path / "data", **generate_messy_tables(seed=4))
    output_dir = str(tmp_path / "out")
    initial = job(spark, folder, output_dir).toArrow()
    rerun = job(spark, folder, output_dir, delivery=2).toArrow()
    assert set(rerun["merge_action"].to_pylist()) == {"kept"}
    assert_same_table(
        *(
            table.drop_columns(["merge_action", *bookkeeping])
            for table in (rerun, initial)
        )
    )
    with pytest.raises(ValueError, match="number 4"):
        job(spark, folder, output_dir, delivery=4)


def test_merge_upserts_transitions_and_quarantines_invalid_rows(spark, tmp_path):
    log = [
        change(7, "A-1", "2023-04-03 10:00", NEW, WORKING),
        change(9, None, "2023-04-03 10:00", NEW, WORKING),
    ]
    delivery_lines = make_delivery(
        change(0, "A-1", "2023-04-03 10:00", NEW, WORKING, login="u2"),
        change(0, "A-1", "2023-04-03 09:00", NEW, NEW),
        change(0, "A-1", None, WORKING, DONE),
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    merge_transition_delivery(
        spark,
        write_helpdesk(
            tmp_path / "data", status_log=log, transition_lines=delivery_lines
        ),
        workspace.root,
    )
    merged_df = get_merged_log_table(workspace).read().orderBy("seq")
    assert collect_tuples(merged_df, "seq", "author_login", "merge_action") == [
        (7, "u2", "updated"),
        (11, "u1", "inserted"),
    ]
    assert workspace.table("unplaced_changes_1").count() == 2


def test_upsert_preserves_fields_not_included_in_snapshots(spark, tmp_path):
    existing = issue(
        "A-1",
        make_edit(None),
        summary="old",
        customfield_2="old",
        description="text",
        labels=["vip"],
    )
    incoming = issue("A-1", make_edit(None), make_edit(None), summary="new")
    folder = write_helpdesk(
        tmp_path / "data",
        tracker_issues=[existing],
        search_responses=[(1, at("2023-06-01"), document(incoming))],
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    upsert_issue_snapshots(spark, folder, workspace.root)
    fields = get_merged_issues_table(workspace).read().first()["fields"]
    assert (
        fields.summary,
        fields.customfield_2,
        fields.description,
        fields.labels,
    ) == ("new", None, "text", ["vip"])


def test_incremental_refresh_matches_full_rebuild_after_each_delivery(spark, tmp_path):
    creations = [("A-1", at("2023-04-03 09:00"))]
    log = [
        change(1, "A-1", "2023-04-03 10:00", NEW, WORKING),
        change(2, "A-1", "2023-04-03 16:00", DONE, CLOSED),
        change(3, "B-1", "2023-04-03 16:00", DONE, CLOSED),
    ]
    late_rows = [
        change(4, "A-1", "2023-04-03 14:00", WAITING, DONE),
        change(5, "A-1", "2023-04-03 12:00", WORKING, WAITING),
    ]
    expected_diffs = [
        [("added", None, 4 * 3600), ("restated", 6 * 3600, 2 * 3600)],
        [("added", None, 2 * 3600), ("restated", 4 * 3600, 2 * 3600)],
    ]
    workspace = Workspace(spark, str(tmp_path / "out"))
    columns = ["start_time", "stop_time", "work_seconds"]

    for delivery in (1, 2):
        lines = make_delivery(log[0], *late_rows[:delivery], *late_rows[:delivery])
        folder = write_helpdesk(
            tmp_path / f"delivery{delivery}",
            status_log=log,
            issue_creations=creations,
            transition_lines=lines,
        )
        diff_df = refresh_periods_incrementally(
            spark, folder, workspace.root, delivery
        ).orderBy("change_kind")
        assert (
            collect_tuples(
                diff_df, "change_kind", "old_work_seconds", "new_work_seconds"
            )
            == expected_diffs[delivery - 1]
        )

        rebuild_dir = write_helpdesk(
            tmp_path / f"whole{delivery}",
            status_log=log + late_rows[:delivery],
            issue_creations=creations,
        )
        rebuilt_df = period_work_seconds(spark, rebuild_dir).select(*columns)
        assert_same_table(
            get_periods_table(workspace).read().select(*columns).toArrow(),
            rebuilt_df.toArrow(),
        )


def test_refresh_rejects_out_of_sequence_delivery(spark, tmp_path):
    with pytest.raises(ValueError, match="number 1, not number 2"):
        refresh_periods_incrementally(spark, write_helpdesk(tmp_path), delivery=2)
