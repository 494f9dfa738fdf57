"""Tests for the time-in-status report, using a history small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

import pytest

from sojourn.config import Selection
from sojourn.helpdesk import Helpdesk
from sojourn.operators.report import build_report
from sojourn.plans.reports import (
    export_report_csv,
    monthly_report_job,
    report_global_predecessor,
    time_in_status_report,
)
from sojourn.sources.export import Dialect, UnencodableRowError
from sojourn.sources.workspace import StepFailedError, TableExistsError, Workspace
from tests.builders import (
    CLOSED,
    DONE,
    NEW,
    RETURNED,
    WORKING,
    at,
    change,
    collect_tuples,
    write_helpdesk,
)

CREATIONS = [
    ("A-1", at("2022-03-04 10:00")),
    ("A-2", at("2023-04-28 16:59:59.500")),
    ("B-1", at("2023-05-02 09:00")),
]
HISTORY = [
    ("A-1", "2022-03-04 10:05:00", "Анна", NEW, NEW),
    ("A-1", "2022-03-04 12:30:00.400", "Анна", NEW, WORKING),
    ("A-1", "2022-03-09 11:00:00", "Борис", WORKING, DONE),
    ("A-1", "2022-03-09 20:00:00", "Анна", DONE, RETURNED),
    ("A-1", "2022-03-10 08:00:00", "Борис", RETURNED, DONE),
    ("A-1", "2022-03-10 23:59:59.500", "Анна", DONE, CLOSED),
    ("A-2", "2023-05-02 10:00:00", "Борис", NEW, WORKING),
    ("A-2", "2023-05-02 11:00:00", None, WORKING, NEW),
    ("A-2", "2023-05-02 12:00:00", "Борис", NEW, CLOSED),
    ("B-1", "2023-05-03 10:00:00", "Анна", WORKING, DONE),
]
CLASSES = [
    (f"{NEW} - {NEW}", "excluded", "queue"),
    (f"{NEW} - {WORKING}", "counted", "queue"),
    (f"{NEW} - {CLOSED}", "counted", "queue"),
    (f"{WORKING} - {DONE}", "counted", "active"),
    (f"{WORKING} - {NEW}", "counted", "active"),
    (f"{DONE} - {RETURNED}", "excluded", "review"),
    (f"{DONE} - {CLOSED}", "excluded", "review"),
]
HEADER = (
    "id;issue_key;person_name;start_time;status;stop_time;return_check;close_date;"
    "wrk_t_minstr;minstr_stat;wrk_t_all;work_stat"
)
EXPECTED_EXPORT = """\
1;A-1;Анна;2022-03-04 10:05:00;Новая - Новая;2022-03-04 10:05:00;0;;00:00:00;excluded;00:00:00;queue
2;A-1;Анна;2022-03-04 10:00:00;Новая - В работе;2022-03-04 12:30:00;0;;02:30:00;counted;02:30:00;queue
3;A-1;Борис;2022-03-04 12:30:00;В работе - Выполнено;2022-03-09 11:00:00;0;;16:30:00;counted;118:30:00;active
4;A-1;Анна;2022-03-09 11:00:00;Выполнено - Возвращено;2022-03-09 20:00:00;1;;07:00:00;excluded;09:00:00;review
6;A-1;Анна;2022-03-10 08:00:00;Выполнено - Закрыто;2022-03-11 00:00:00;0;2022-03-11;09:00:00;excluded;16:00:00;review
7;A-2;Борис;2023-04-28 17:00:00;Новая - В работе;2023-05-02 10:00:00;0;;02:00:00;counted;89:00:00;queue
8;A-2;;2023-05-02 10:00:00;В работе - Новая;2023-05-02 11:00:00;0;;01:00:00;counted;01:00:00;active
9;A-2;Борис;2023-04-28 17:00:00;Новая - Закрыто;2023-05-02 12:00:00;0;2023-05-02;04:00:00;counted;91:00:00;queue
10;B-1;Анна;;В работе - Выполнено;2023-05-03 10:00:00;0;;00:00:00;counted;;active
"""


def write_report_inputs(
    folder: Path, history=HISTORY, creations=CREATIONS, classes=CLASSES
) -> str:
    """Write the report inputs without calendar overrides, so the built-in holidays apply."""
    log = [
        (seq, key, at(time), "u1", *rest)
        for seq, (key, time, *rest) in enumerate(history)
    ]
    return write_helpdesk(
        folder / "data",
        status_log=log[::-1],
        issue_creations=creations,
        status_classes=classes,
        calendar_overrides=None,
    )


def read_exported_lines(output_dir: Path, encoding: str = "cp1251") -> list[str]:
    lines = []
    for file in sorted(output_dir.glob("full_result_april_2023_csv/*/part-*.csv")):
        header, *rows = file.read_bytes().decode(encoding).splitlines()
        assert header == HEADER
        lines += rows
    return lines


def test_export_matches_expected_csv(spark, tmp_path):
    export_report_csv(
        spark, write_report_inputs(tmp_path), output_dir=str(tmp_path / "out")
    )
    assert read_exported_lines(tmp_path / "out") == EXPECTED_EXPORT.splitlines()
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_legacy_report_differs_only_in_borrowed_start_rows(spark, tmp_path):
    folder = write_report_inputs(tmp_path)
    legacy_df = report_global_predecessor(spark, folder).orderBy("id")
    assert (
        collect_tuples(legacy_df.filter("NOT borrowed_start").drop("borrowed_start"))
        == collect_tuples(time_in_status_report(spark, folder))[:-1]
    )
    borrowed_start_rows = collect_tuples(
        legacy_df.filter("borrowed_start"),
        "id",
        "start_time",
        "work_seconds",
        "elapsed_seconds",
    )
    assert borrowed_start_rows == [(10, "2023-05-02 12:00:00", 7 * 3600, 22 * 3600)]


def test_duplicate_creations_are_ignored_but_duplicate_classes_fan_out_rows(
    spark, tmp_path
):
    extra_creations = [
        ("A-1", at("2022-03-04 11:00")),
        ("A-1", None),
        (None, at("2020-01-01")),
    ]
    baseline_rows = collect_tuples(
        time_in_status_report(spark, write_report_inputs(tmp_path / "plain"))
    )
    duplicates_folder = write_report_inputs(
        tmp_path / "repeated",
        creations=3 * CREATIONS + extra_creations,
        classes=CLASSES + CLASSES[:1],
    )
    assert (
        collect_tuples(time_in_status_report(spark, duplicates_folder))
        == baseline_rows[:1] + baseline_rows
    )


def test_ids_are_ordered_by_string_key_then_unrounded_time_then_arrival(
    spark, tmp_path
):
    rows_in_arrival_order = [
        (None, "2023-04-03 09:00", "6"),
        ("X-2", None, "5"),
        ("X-2", "2023-04-03 10:00:00.400", "3"),
        ("X-2", "2023-04-03 10:00:00.400", "4"),
        ("X-2", "2023-04-03 10:00:00.300", "2"),
        ("X-10", "2023-04-04 10:00", "1"),
    ]
    report_df = time_in_status_report(
        spark,
        write_report_inputs(
            tmp_path, [(*row, WORKING, DONE) for row in rows_in_arrival_order]
        ),
    )
    assert collect_tuples(report_df, "id", "person_name") == [
        (number, str(number)) for number in range(1, 7)
    ]


def test_saved_monthly_report_is_not_overwritten(spark, tmp_path):
    folder = write_report_inputs(tmp_path)
    output = str(tmp_path / "out")
    saved_rows = collect_tuples(time_in_status_report(spark, folder, output_dir=output))
    with pytest.raises(TableExistsError):
        time_in_status_report(
            spark,
            write_report_inputs(tmp_path / "other", HISTORY[:2]),
            output_dir=output,
        )
    assert (
        collect_tuples(
            Workspace(spark, output).table("full_result_april_2023").orderBy("id")
        )
        == saved_rows
    )


def test_resuming_monthly_report_requires_same_job_and_selection(spark, tmp_path):
    folder = write_report_inputs(tmp_path)
    first_output = str(tmp_path / "first")
    second_output = str(tmp_path / "second")
    time_in_status_report(spark, folder, output_dir=first_output)
    with pytest.raises(TableExistsError):
        monthly_report_job(spark, folder, output_dir=first_output)
    with pytest.raises(StepFailedError, match="landing.*no saved filter"):
        monthly_report_job(
            spark,
            folder,
            output_dir=second_output,
            selection=Selection(saved_filter="mistyped"),
        )
    monthly_report_job(spark, folder, output_dir=second_output)
    with pytest.raises(TableExistsError):
        monthly_report_job(
            spark,
            folder,
            output_dir=second_output,
            selection=Selection(projects=("LAB",)),
        )


def test_unencodable_rows_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    # Synthetic names: one has a letter missing from the code page, and one has a decomposed letter
    # that the code page supports only in precomposed form.
    names = ["Zoë", "Андрей", "Андрей"]
    folder = write_report_inputs(
        tmp_path, [("A-1", "2023-04-03 10:00", name, NEW, NEW) for name in names]
    )
    output = str(tmp_path / "out")

    with pytest.raises(UnencodableRowError):
        export_report_csv(spark, folder, output_dir=output, strict=True)
    assert read_exported_lines(tmp_path / "out") == []
    assert collect_tuples(
        export_report_csv(spark, folder, output_dir=output), "person_name"
    ) == [("Андрей",)]
    assert (
        Workspace(spark, output).table("full_result_april_2023_csv_unencodable").count()
        == 2
    )
    utf8_df = export_report_csv(
        spark, folder, output_dir=output, dialect=Dialect(",", "utf-8"), strict=True
    )
    assert [row["person_name"] for row in utf8_df.orderBy("id").collect()] == names


def test_ids_are_sorted_within_and_across_exported_files(splitting, tmp_path):
    splitting.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history = [
        (f"A-{number % 37}", "2023-04-03 10:00", "Анна", NEW, NEW)
        for number in range(500)
    ]
    export_report_csv(
        splitting,
        write_report_inputs(tmp_path, history),
        output_dir=str(tmp_path / "out"),
    )
    assert len(list((tmp_path / "out").glob("*_csv/*/part-*.csv"))) > 1
    assert [
        int(line.split(";")[0]) for line in read_exported_lines(tmp_path / "out")
    ] == list(range(1, 501))


def test_statuses_and_business_hours_are_read_from_session_config(spark, tmp_path):
    session = spark.newSession()
    for name, value in {
        "workflow.new": "Open",
        "workflow.closed": "Shut",
        "schedule.opens": "08:00",
        "schedule.weekend": "5,6",
    }.items():
        session.conf.set(f"spark.sojourn.{name}", value)
    folder = write_helpdesk(
        tmp_path,
        status_log=[change(1, "A-1", "2023-04-09 10:00", "Open", "Shut")],
        issue_creations=[("A-1", at("2023-04-07 10:00"))],
        status_classes=[("Open - Shut", "counted", "queue")],
    )
    assert collect_tuples(
        time_in_status_report(session, folder), "work_seconds", "close_date"
    ) == [(7200, at("2023-04-09").date())]


def test_unknown_scope_raises(spark, tmp_path):
    helpdesk = Helpdesk(spark, write_report_inputs(tmp_path))
    with pytest.raises(ValueError, match="scope"):
        build_report(
            helpdesk.log,
            helpdesk.creations,
            helpdesk.classes,
            helpdesk.calendar,
            scope="project",
        )
