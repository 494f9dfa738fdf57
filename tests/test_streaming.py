"""Files arrive between runs. After each run a live table must equal the batch result over all that has arrived."""

from __future__ import annotations

import pytest

from sojourn.schemas import STATUS_LOG
from sojourn.sources.journal import AppendTable
from sojourn.sources.workspace import Workspace
from sojourn.streaming.ingest import stream_dedup_transitions, stream_ingest_responses
from sojourn.streaming.monitors import (
    stream_current_status,
    stream_first_response,
    stream_rolling_return_rate,
)
from sojourn.streaming.restating import (
    stream_person_sessions,
    stream_stale_issue_alerts,
    stream_time_in_status,
)
from tests.builders import (
    CLOSED,
    DONE,
    NEW,
    RETURNED,
    WAITING,
    WORKING,
    add_file,
    at,
    change,
    document,
    make_edit,
    issue,
    collect_tuples,
    write_helpdesk,
)
from tests.compare import assert_matches_sql
from tests.messy import generate_messy_tables


def make_stream_runner(spark, folder, job, *columns):
    """A function that lets rows arrive, runs the job, checks it and returns the chosen columns."""

    def arrive(*log, **other_tables):
        for table, rows in {"status_log": log, **other_tables}.items():
            add_file(folder / "data", table, rows)
        result = job(spark, write_helpdesk(folder / "data"), str(folder / "out"))
        assert_matches_sql(result, folder / "data", job.__name__)
        return collect_tuples(result.orderBy(*columns), *columns)

    return arrive


def test_a_late_change_splits_a_stay_and_an_earlier_copy_renames_one(spark, tmp_path):
    arrive = make_stream_runner(
        spark, tmp_path, stream_time_in_status, "seq", "work_seconds"
    )
    first = change(5, "A-1", "2023-04-03 10:00", NEW, WORKING)
    last = change(6, "A-1", "2023-04-03 16:00", WAITING, DONE)
    assert arrive(first, last) == [(6, 6 * 3600)]
    assert arrive(change(7, "A-1", "2023-04-03 12:00", WORKING, WAITING)) == [
        (6, 4 * 3600),
        (7, 2 * 3600),
    ]
    assert arrive((1, *last[1:]), (9, *last[1:])) == [(1, 4 * 3600), (7, 2 * 3600)]


def test_an_earlier_copy_can_reorder_a_tie_and_leave_a_stay_without_a_start(
    spark, tmp_path
):
    arrive = make_stream_runner(spark, tmp_path, stream_time_in_status, "seq")
    tied = [
        change(5, "A-1", "2023-04-03 10:00", WORKING, WAITING),
        change(6, "A-1", "2023-04-03 10:00", WAITING, DONE),
    ]
    assert arrive(*tied, change(7, "A-1", "2023-04-03 11:00", DONE, CLOSED)) == [
        (6,),
        (7,),
    ]
    assert arrive((1, *tied[1][1:])) == [(5,), (7,)]


def test_empty_batches_odd_rows_and_repeated_rows_leave_the_stays_right(
    spark, tmp_path
):
    arrive = make_stream_runner(spark, tmp_path, stream_time_in_status, "seq")
    unplaced = [
        change(1, None, "2023-04-03 10:00", NEW, WORKING),
        change(2, "A-1", None, NEW, WORKING),
    ]
    first = change(5, "A-1", "2023-04-03 10:00", None, None, None)
    last = change(6, "A-1", "2023-04-04", None, DONE)
    assert arrive(*unplaced) == []
    assert arrive(first, last, last) == [(6,)]
    assert arrive() == [(6,)]
    assert arrive(first, last, change(7, "A-1", "2023-04-02", DONE, None)) == [
        (5,),
        (6,),
    ]
    assert arrive((3, *first[1:]), (3, *first[1:]), *unplaced) == [(3,), (6,)]


@pytest.mark.parametrize(("late_seq", "withdraws"), [(9, False), (1, True)])
def test_a_batch_of_stays_is_worked_out_once(
    spark, tmp_path, written, late_seq, withdraws
):
    arrive = make_stream_runner(spark, tmp_path, stream_time_in_status, "seq")
    last = change(6, "A-1", "2023-04-03 16:00", WAITING, DONE)
    arrive(change(5, "A-1", "2023-04-03 10:00", NEW, WORKING), last)
    written.clear()
    arrive(
        change(7, "A-1", "2023-04-03 12:00", WORKING, WAITING), (late_seq, *last[1:])
    )

    both = [
        write
        for write in written
        if write.reads("_history/00000000-") and write.reads("_history/00000001-")
    ]
    assert len(both) == 1
    assert both[0].plan.count("Window [") == 1
    assert ("false AS _present" in both[0].plan) == withdraws
    assert not list(tmp_path.glob("out/*_history/*/_high_*"))


@pytest.mark.parametrize(
    "job", [stream_time_in_status, stream_stale_issue_alerts, stream_person_sessions]
)
def test_a_log_that_arrives_in_no_order_at_all_gives_the_batch_result(
    splitting, tmp_path, job
):
    tables = generate_messy_tables(seed=7)
    for part in range(4):
        add_file(tmp_path, "status_log", tables["status_log"][part::4])
    assert_matches_sql(
        job(splitting, write_helpdesk(tmp_path, **tables), batches=4),
        tmp_path,
        job.__name__,
    )


def test_a_silent_issue_is_alerted_and_a_late_row_withdraws_the_alert(spark, tmp_path):
    arrive = make_stream_runner(
        spark, tmp_path, stream_stale_issue_alerts, "seq", "cleared_at"
    )
    assert (
        arrive(
            change(1, "A-1", "2023-04-03 10:00", NEW, WORKING),
            change(2, "B-1", "2023-04-10 10:00", NEW, CLOSED),
        )
        == []
    )
    assert arrive(change(3, "B-2", "2023-04-10 10:00:00.001", NEW, CLOSED)) == [
        (1, None)
    ]
    assert arrive(change(4, "A-1", "2023-04-12 10:00", DONE, CLOSED)) == [
        (1, at("2023-04-12 10:00"))
    ]
    assert arrive(change(5, "A-1", "2023-04-07 10:00", WORKING, DONE)) == []


def test_a_late_row_bridges_two_sessions(spark, tmp_path):
    arrive = make_stream_runner(
        spark, tmp_path, stream_person_sessions, "n_changes", "n_issues"
    )
    assert arrive(
        change(1, "A-1", "2023-04-03 10:00", NEW, DONE),
        change(2, "A-2", "2023-04-03 11:00", NEW, DONE),
    ) == [(1, 1), (1, 1)]
    assert arrive(change(3, "A-1", "2023-04-03 10:30", DONE, CLOSED)) == [(3, 2)]
    assert arrive(
        change(4, "A-3", "2023-04-03 09:30", NEW, NEW),
        change(5, "A-3", "2023-04-03 11:30:00.001", NEW, NEW),
    ) == [(1, 1), (4, 3)]


def test_a_late_row_never_replaces_the_current_status(spark, tmp_path):
    arrive = make_stream_runner(
        spark, tmp_path, stream_current_status, "status", "first_change"
    )
    assert arrive(change(1, "A-1", "2023-04-05", DONE, CLOSED)) == [
        (CLOSED, at("2023-04-05"))
    ]
    assert arrive(change(2, "A-1", "2023-04-03", NEW, DONE)) == [
        (CLOSED, at("2023-04-03"))
    ]


def test_copies_are_dropped_however_late_and_unplaced_rows_are_quarantined(
    spark, tmp_path
):
    arrive = make_stream_runner(spark, tmp_path, stream_dedup_transitions, "issue_key")
    old = change(1, "A-1", "2020-01-01", None, DONE, login=None)
    assert arrive(old, (2, *old[1:]), change(3, "A-2", "2023-04-03", NEW, DONE)) == [
        ("A-1",),
        ("A-2",),
    ]
    assert arrive(
        (4, *old[1:]),
        change(5, "A-0", "2019-01-01", NEW, DONE),
        change(6, None, None, NEW, DONE),
    ) == [
        ("A-0",),
        ("A-1",),
        ("A-2",),
    ]
    quarantine = AppendTable(
        Workspace(spark, str(tmp_path / "out")), "clean_log_quarantine", STATUS_LOG
    )
    assert collect_tuples(quarantine.read(), "seq") == [(6,)]


def test_a_late_return_revises_its_seven_windows(spark, tmp_path):
    arrive = make_stream_runner(
        spark, tmp_path, stream_rolling_return_rate, "return_rate"
    )
    done = change(1, "A-1", "2023-04-04 10:00", WORKING, DONE)
    assert arrive(done) == 7 * [(0.0,)]
    assert arrive(
        (2, *done[1:]), change(3, "A-2", "2023-04-03 10:00", DONE, RETURNED)
    ) == [(None,), (0.0,)] + 6 * [(1.0,)]


def test_a_response_may_arrive_before_its_creation(spark, tmp_path):
    arrive = make_stream_runner(
        spark, tmp_path, stream_first_response, "response_seconds"
    )
    assert (
        arrive(change(1, "A-1", "2023-04-03 12:00", NEW, WORKING), issue_creations=[])
        == []
    )
    assert arrive(issue_creations=[("A-1", at("2023-04-03 11:00"))]) == [(3600,)]
    assert arrive(
        change(2, "A-1", "2023-04-03 11:30", NEW, WAITING),
        issue_creations=[("A-1", at("2023-04-03 09:00"))],
    ) == [(9000,)]


def test_a_change_keeps_the_time_of_its_earliest_download(spark, tmp_path):
    arrive = make_stream_runner(
        spark, tmp_path, stream_ingest_responses, "first_fetched_at"
    )
    body = document(
        issue(
            "A-1",
            make_edit("2023-04-03T10:00:00", ("status", None, DONE), login=None),
            make_edit("n/a", ("status", NEW, NEW)),
        )
    )
    assert arrive(search_responses=[(2, at("2023-05-02"), body)]) == [
        (at("2023-05-02"),)
    ]
    assert arrive(search_responses=[(3, at("2023-05-03"), body)]) == [
        (at("2023-05-02"),)
    ]
    # The second document of this body is cut off on purpose.
    assert arrive(search_responses=[(1, at("2023-05-01"), body + "{")]) == [
        (at("2023-05-01"),)
    ]
    quarantine = AppendTable(
        Workspace(spark, str(tmp_path / "out")),
        "downloads_quarantine",
        "response_id BIGINT, unread_text STRING",
    )
    assert collect_tuples(quarantine.read().orderBy("response_id", "unread_text")) == [
        (1, None),
        (1, "{"),
        (2, None),
        (3, None),
    ]


def test_raw_response_files_are_followed_as_they_arrive(spark, tmp_path):
    files = tmp_path / "search_responses"
    files.mkdir()
    history = [
        make_edit(f"2023-04-03T1{hour}:00:00", ("status", NEW, NEW))
        for hour in range(3)
    ]
    for length in (2, 3):
        (files / f"{length}.json").write_text(
            2 * document(issue("A-1", *history[:length])), encoding="utf-8"
        )
        assert (
            stream_ingest_responses(spark, tmp_path, str(tmp_path / "out")).count()
            == length
        )


@pytest.mark.parametrize(
    "job", [stream_time_in_status, stream_stale_issue_alerts, stream_person_sessions]
)
def test_a_batch_of_one_issue_reads_only_its_bucket_of_the_history(
    spark, tmp_path, monkeypatch, job
):
    arrive = make_stream_runner(
        spark, tmp_path, job, "n_changes" if job is stream_person_sessions else "seq"
    )
    arrive(
        *(
            change(n, f"A-{n}000", "2023-04-03 10:00", NEW, WORKING, f"u{n}")
            for n in range(1, 60)
        )
    )
    # Alerts also look for deadlines in the batches of the last week, so let a month go by.
    arrive(change(60, "B-1", "2023-05-03 10:00", NEW, CLOSED))
    scan, opened = AppendTable._scan, []

    def recording(table, folders):
        rows = scan(table, folders)
        opened.extend(
            file for file in rows.inputFiles() if "_history/00000000-" in file
        )
        return rows

    monkeypatch.setattr(AppendTable, "_scan", recording)
    arrive(change(99, "A-7000", "2023-04-03 10:10", WORKING, DONE, "u7"))
    assert len(set(opened)) == 1
    assert len(list(tmp_path.glob("out/*_history/00000000-*/*/*.parquet"))) > 10


def test_a_batch_is_no_larger_than_the_setting_allows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sojourn.maxBatchBytes", "100")
    for seq in range(3):
        add_file(
            tmp_path, "status_log", [change(seq, f"A-{seq}", "2023-04-03", NEW, DONE)]
        )
    assert (
        stream_current_status(
            session, write_helpdesk(tmp_path), str(tmp_path / "out"), batches=1
        ).count()
        == 3
    )
    assert len(list(tmp_path.glob("out/current_status/upserts/*"))) == 3
