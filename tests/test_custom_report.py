from __future__ import annotations

from datetime import timedelta

from sojourn.plans.custom import custom_report_job
from sojourn.steps.changes import report_in_id_order
from tests.builders import (
    DONE,
    NEW,
    WORKING,
    at,
    change,
    make_df,
    issue,
    collect_tuples,
    write_helpdesk,
)

LOG = [
    change(1, "A-1", "2023-04-03 10:00", NEW, WORKING),
    change(2, "A-2", "2023-04-04 10:00", NEW, WORKING),
    change(3, "A-3", "2023-04-03 10:00", NEW, WORKING),
    change(4, "A-3", "2023-04-03 11:00", WORKING, DONE),
    change(5, "A-4", "2023-04-03 10:00", NEW, WORKING),
]
CREATIONS = [("A-2", at("2023-04-03 09:00")), ("A-3", at("2023-04-03 10:30"))]


def test_durations_are_signed_intervals_and_ids_count_only_selected_issues(
    spark, tmp_path
):
    support_lines = {"A-1": "l2", "A-2": "L2", "A-3": "L3", "A-4": "L3"}
    issues = [
        issue(key, customfield_6=line, priority={"name": key})
        for key, line in support_lines.items()
    ]
    status_classes = [(f"{NEW} - {WORKING}", "counted", "queue")]
    folder = write_helpdesk(
        tmp_path,
        status_log=LOG,
        issue_creations=CREATIONS,
        tracker_issues=issues,
        status_classes=status_classes,
    )
    report_df = custom_report_job(spark, folder).orderBy("id")
    assert dict(report_df.dtypes)["wrk_t_all"] == "interval day to second"
    assert collect_tuples(
        report_df, "id", "wrk_t_minstr", "wrk_t_all", "priority", "customfield_2"
    ) == [
        (1, timedelta(hours=10), timedelta(hours=25), "A-2", None),
        (2, timedelta(minutes=-30), timedelta(minutes=-30), "A-3", None),
        (4, timedelta(0), None, "A-4", None),
    ]
    assert custom_report_job(spark, folder, fields=()).count() == 3


def test_supports_custom_tables_filter_and_fields(spark, tmp_path):
    session = spark.newSession()
    issues = make_df(
        session,
        [
            ("A-1", {"customfield_900": 3, "status": None}, None),
            ("A-2", {"customfield_900": 8, "status": "x"}, None),
        ],
        "issue_key STRING, fields STRUCT<customfield_900: INT, status: STRING>, changelog STRING",
    )
    classes = make_df(
        session,
        [(f"{NEW} - {WORKING}", True, 7)],
        "status STRING, minstr_stat BOOLEAN, work_stat INT",
    )
    issues.write.saveAsTable("own_issues")
    classes.write.saveAsTable("own_classes")
    session.conf.set("spark.sojourn.table.tracker_issues", "own_issues")
    session.conf.set("spark.sojourn.table.status_classes", "default.own_classes")
    session.conf.set("spark.sojourn.filter.large", "fields.customfield_900 > 5")

    folder = write_helpdesk(tmp_path, status_log=LOG, issue_creations=CREATIONS)
    report_df = custom_report_job(
        session, folder, "large", ("customfield_900", "status")
    )
    columns = [
        "issue_key",
        "minstr_stat",
        "work_stat",
        "customfield_900",
        "issue_status",
    ]
    assert collect_tuples(report_df, *columns) == [("A-2", True, 7, 8, "x")]
    assert set(
        collect_tuples(report_in_id_order(session, folder), "minstr_stat", "work_stat")
    ) == {(True, 7)}
