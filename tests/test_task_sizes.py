"""Tests that task size stays bounded because the partition count scales with the size of the log."""

from __future__ import annotations

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.analytics.durations import status_time_rollup
from sojourn.analytics.people import bulk_change_bursts
from sojourn.analytics.rework import ping_pong_runs
from sojourn.analytics.routes import transition_matrix
from sojourn.crosscheck import sql_for
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import as_global_group, running_sum, split
from sojourn.plans.custom import custom_report
from sojourn.plans.reports import export_report_csv
from sojourn.sources import export
from sojourn.steps.storage import exported_report_tally
from sojourn.streaming.restating import stream_time_in_status
from tests import builders
from tests.builders import WAITING, WORKING, at, change, write_helpdesk
from tests.compare import assert_matches_sql, assert_same_table, run_sql

TASK_ROWS = 100
N_ISSUES, N_MOVES = 400, 4


@pytest.fixture
def small_tasks(splitting):
    """Return a session with a low task size limit, where Spark alone would read a small table as one partition."""
    splitting.conf.set("spark.sojourn.maxTaskRows", TASK_ROWS)
    splitting.conf.set("spark.sojourn.maxSplitBytes", "1m")
    splitting.conf.set("spark.sql.files.minPartitionNum", 1)
    return splitting


@pytest.fixture
def folder(spark, tmp_path):
    """Write a log where issues alternate between two statuses across two months and each login moves five at once."""
    log = [
        change(
            move_idx * N_ISSUES + issue_idx,
            f"{'AB'[issue_idx % 2]}-{issue_idx}",
            str(at("2023-04-27 10:00") + timedelta(days=2 * move_idx)),
            *((WAITING, WORKING) if move_idx % 2 else (WORKING, WAITING)),
            login=f"u{issue_idx // 5 + move_idx}",
        )
        for move_idx in range(N_MOVES)
        for issue_idx in range(N_ISSUES)
    ]
    classes = [
        (f"{old} - {new}", "counted", "active")
        for old, new in [(WAITING, WORKING), (WORKING, WAITING)]
    ]
    issues = [
        builders.issue(row[1], customfield_6="L2") for row in log[: N_ISSUES // 2]
    ]
    return write_helpdesk(
        tmp_path, status_log=log, status_classes=classes, tracker_issues=issues
    )


def get_max_task_size(df: DataFrame, weight_expr: str = "1") -> int:
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.expr(weight_expr)).alias("size")
    )
    return max(row["size"] for row in sizes_df.collect())


def test_bulk_change_bursts_task_size_is_bounded(small_tasks, folder):
    bursts_df = bulk_change_bursts(small_tasks, folder)
    assert get_max_task_size(bursts_df, "n_moves") <= 2 * TASK_ROWS
    assert_matches_sql(bursts_df, folder, "bulk_change_bursts")


@pytest.mark.parametrize("by", [[], ["key"]])
def test_group_scan_task_size_is_bounded_for_large_table(small_tasks, by):
    df = small_tasks.range(60 * TASK_ROWS).withColumn("key", F.lit("hot"))
    groups = split(df, by, ["id"]) if by else as_global_group(df, ["id"])
    numbered_df = groups.scan(n=running_sum(F.lit(1))).rows().filter("n = id + 1")
    assert get_max_task_size(numbered_df) <= 2 * TASK_ROWS
    assert numbered_df.count() == 60 * TASK_ROWS


def test_stream_time_in_status_task_size_is_bounded(small_tasks, folder):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    periods_df = stream_time_in_status(small_tasks, folder, batches=2)
    assert get_max_task_size(periods_df) <= 2 * TASK_ROWS
    assert_matches_sql(periods_df, folder, "stream_time_in_status")


def get_composite_issue_shuffle_keys(df: DataFrame, capsys) -> list[str]:
    """Return the shuffle keys in the physical plan that combine ``issue_key`` with other columns."""
    df.explain()
    keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", capsys.readouterr().out
    )
    return [key for key in keys if "issue_key" in key and "," in key]


def test_transition_matrix_counts_issues_without_extra_shuffle(
    small_tasks, folder, capsys
):
    matrix_df = transition_matrix(small_tasks, folder)
    assert not get_composite_issue_shuffle_keys(matrix_df, capsys)
    assert_matches_sql(matrix_df, folder, "transition_matrix")


@pytest.fixture
def export_tasks(monkeypatch):
    """Record the row count of the largest task in each CSV export."""
    sizes, write_csv = [], export._write_csv
    monkeypatch.setattr(
        export,
        "_write_csv",
        lambda df, *args: (sizes.append(get_max_task_size(df)), write_csv(df, *args)),
    )
    return sizes


def test_export_sort_task_size_is_bounded(small_tasks, folder, export_tasks):
    assert_matches_sql(
        export_report_csv(small_tasks, folder), folder, "export_report_csv"
    )
    assert max(export_tasks) <= 2 * TASK_ROWS
    assert small_tasks.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_exported_report_tally_sort_task_size_is_bounded(
    small_tasks, folder, export_tasks
):
    assert_matches_sql(
        exported_report_tally(small_tasks, folder), folder, "exported_report_tally"
    )
    assert max(export_tasks) <= 2 * TASK_ROWS


def test_ping_pong_runs_task_size_is_bounded(small_tasks, folder):
    runs_df = ping_pong_runs(small_tasks, folder)
    assert get_max_task_size(runs_df, "n_moves") <= 2 * TASK_ROWS
    assert_matches_sql(runs_df, folder, "ping_pong_runs")


@pytest.fixture
def looping_folder(tmp_path):
    """Write a log skewed to one issue, with runs of varying length, tied timestamps, null statuses and duplicates."""
    rng, log = random.Random(5), []
    for seq in range(24 * TASK_ROWS):
        transition = (WAITING, WORKING) if seq % 2 else (WORKING, WAITING)
        if seq > 5 * TASK_ROWS and rng.random() < 0.2:
            transition = rng.choice(
                [transition[::-1], (WORKING, WORKING), (None, WORKING)]
            )
        issue_key = "A-1" if seq < 20 * TASK_ROWS else f"B-{seq // 10}"
        log.append(
            change(
                seq,
                issue_key,
                str(at("2023-04-03 10:00") + timedelta(minutes=seq // 2)),
                *transition,
            )
        )
    duplicates = rng.sample(log, TASK_ROWS) + 5 * TASK_ROWS * [log[7]]
    log += [(seq, *row[1:]) for seq, row in enumerate(duplicates, len(log))]
    return write_helpdesk(tmp_path, status_log=log)


def test_dedup_task_size_is_bounded_for_skewed_issue(small_tasks, looping_folder):
    moves_df = Helpdesk(small_tasks, looping_folder).moves().rows()
    assert get_max_task_size(moves_df) <= 2 * TASK_ROWS
    assert_same_table(
        moves_df.toArrow(),
        run_sql(looping_folder, sql_for("moves")).select(moves_df.columns),
    )


@pytest.mark.parametrize("min_moves", [1, 2, 4])
def test_ping_pong_runs_task_size_is_bounded_for_skewed_issue(
    small_tasks, looping_folder, min_moves
):
    runs_df = ping_pong_runs(small_tasks, looping_folder, min_moves)
    assert get_max_task_size(runs_df) * min_moves <= 2 * TASK_ROWS
    query = sql_for("ping_pong_runs").replace("n_moves >= 4", f"n_moves >= {min_moves}")
    assert_same_table(runs_df.toArrow(), run_sql(looping_folder, query))


def test_log_is_read_in_small_splits_with_caller_session_config(small_tasks, tmp_path):
    source_df = small_tasks.range(20 * TASK_ROWS, numPartitions=20).selectExpr(
        "id AS seq", "'A-1' AS ISSUE_KEY"
    )
    source_df.write.parquet(str(tmp_path / "status_log.parquet"))
    small_tasks.conf.set("spark.sojourn.maxSplitBytes", "4k")
    small_tasks.conf.set("spark.sql.caseSensitive", "true")
    log_df = Helpdesk(small_tasks, tmp_path).log
    assert get_max_task_size(log_df) == TASK_ROWS
    assert log_df.filter("issue_key IS NULL").count() == 20 * TASK_ROWS
    assert log_df.sparkSession is small_tasks
    assert small_tasks.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    assert (
        SparkSession.active().conf.get("spark.sql.files.maxPartitionBytes", None)
        is None
    )


def test_session_with_application_config_reads_small_splits(small_tasks, tmp_path):
    session = SparkSession(
        small_tasks.sparkContext,
        small_tasks._jsparkSession,
        {"spark.driver.memory": "1g"},
    )
    session.range(20, numPartitions=20).toDF("seq").write.parquet(
        str(tmp_path / "branch_log.parquet")
    )
    session.conf.set("spark.sojourn.maxSplitBytes", "4k")
    assert get_max_task_size(Helpdesk(session, tmp_path).branch_log) == 1


def test_status_time_rollup_counts_issues_without_extra_shuffle(
    small_tasks, folder, capsys
):
    rollup_df = status_time_rollup(small_tasks, folder)
    assert not get_composite_issue_shuffle_keys(rollup_df, capsys)
    assert_matches_sql(rollup_df, folder, "status_time_rollup")


@pytest.mark.parametrize("fields", [[], ["priority"]])
def test_custom_report_joins_log_once_with_bounded_task_size(
    small_tasks, folder, fields
):
    report_df = custom_report(Helpdesk(small_tasks, folder), "escalated", fields)
    materialized_files = [file for file in report_df.inputFiles() if folder not in file]
    assert len(materialized_files) >= N_ISSUES * N_MOVES / TASK_ROWS
    assert report_df.count() == N_ISSUES // 2 * N_MOVES
