"""Test the physical plan properties that determine how jobs perform at scale."""

from __future__ import annotations

import re

import pytest

from sojourn.jobs import all_jobs
from sojourn.sources import export
from sojourn.sources.workspace import Workspace
from sojourn.steps.changes import report_in_id_order


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Provide a function returning a job's executed plan. Auto-broadcast is off because the sample tables are small."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(name: str) -> str:
        result_df = all_jobs()[name](session, sample_dir("0.001"))
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    """Return each shuffle's partitioning with expression IDs stripped. Reused exchanges are excluded."""
    return sorted(
        re.sub(r"#\d+L?", "", key)
        for key in re.findall(r"- Exchange (\w+(?:\([\w#]+)?)", plan)
    )


def get_read_schemas(plan: str) -> str:
    return " ".join(re.findall(r"ReadSchema: (.*)", plan))


@pytest.mark.parametrize("name", ["report_as_published", "report_in_id_order"])
def test_report_shuffles_log_once_and_avoids_python_udfs(plan_of, name):
    plan = plan_of(name)
    summary_shuffles = ["SinglePartition", "hashpartitioning(_piece"]
    creations_shuffle = "hashpartitioning(issue_key"
    log_shuffle = "shufflepartitionidpassthrough(direct_shuffle_partition_id"
    assert get_shuffle_keys(plan) == [*summary_shuffles, creations_shuffle, log_shuffle]
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python|Generate", plan)
    assert "author_login" not in get_read_schemas(plan)


@pytest.mark.parametrize(
    "name",
    [
        "issue_status_totals",
        "service_budget_breaches",
        "issue_lead_times",
        "period_working_time",
    ],
)
def test_per_issue_jobs_shuffle_each_input_table_once(plan_of, name):
    assert get_shuffle_keys(plan_of(name)) == 2 * ["hashpartitioning(issue_key"]


@pytest.mark.parametrize("name", ["longest_periods", "closed_issue_review_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize("name", ["repeat_requests", "rework_episodes"])
def test_window_based_jobs_avoid_joins(plan_of, name):
    assert "Join" not in plan_of(name)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("repeat_requests", "changelog|description"),
        ("component_status_time", "changelog|description"),
        ("tracker_transitions", "fields:"),
    ],
)
def test_nested_fields_are_pruned(plan_of, name, unread):
    assert not re.search(unread, get_read_schemas(plan_of(name)))


def test_month_and_status_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(to_status,.*LessThan\(stop_time,2023-05-01",
        plan_of("issues_changed_to_during"),
    )


@pytest.mark.parametrize("is_saved_in_order", [True, False])
def test_export_shuffles_only_unsorted_tables(
    splitting, sample_dir, tmp_path, monkeypatch, capsys, is_saved_in_order
):
    report_df = report_in_id_order(splitting, sample_dir("0.001"))
    workspace = Workspace(splitting, str(tmp_path))
    ids = [row["id"] for row in report_df.collect()]
    assert ids == sorted(ids)
    workspace.create_table(
        "report", report_df if is_saved_in_order else report_df.repartition(3)
    )

    original_write_csv = export._write_csv
    monkeypatch.setattr(
        export,
        "_write_csv",
        lambda df, *args: (df.explain(), original_write_csv(df, *args)),
    )
    export.export_report(workspace, "report", export.Dialect(encoding="utf-8"))
    assert ("Exchange" not in capsys.readouterr().out) == is_saved_in_order
    csv_text = "".join(
        file.read_text(encoding="utf-8")
        for file in sorted(tmp_path.glob("report_csv_*/*/part-*.csv"))
    )
    assert list(map(int, re.findall(r"^(\d+);", csv_text, re.MULTILINE))) == ids
