from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sojourn.plans.backfill import backfill_monthly_reports
from sojourn.runtime import (
    SharedPath,
    broadcast_if_small,
    materialize,
    delete_materialized,
    scratch_path,
)
from sojourn.sources.journal import AppendTable, KeyedTable
from sojourn.sources.workspace import StepFailedError, TableExistsError, Workspace
from tests.builders import (
    CLOSED,
    DONE,
    WORKING,
    change,
    make_df,
    collect_tuples,
    write_helpdesk,
)


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.create_table("numbers", spark.range(3))
    with pytest.raises(StepFailedError, match="numbers"):
        workspace.replace_table(
            "numbers",
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('full disk')) AS id"
            ),
        )
    assert spark.table(f"{workspace.database}.numbers").count() == 3

    workspace.replace_table("numbers", workspace.table("numbers").filter("id > 0"))
    assert spark.table(f"{workspace.database}.numbers").count() == 2


def test_table_is_readable_without_catalog_entry(spark, tmp_path):
    root = str(tmp_path / "it's a folder")
    Workspace(spark, root).create_table("numbers", spark.range(3))
    session = spark.newSession()
    session.conf.set("spark.sojourn.database", "fresh")
    for _ in range(2):
        assert Workspace(session, root).table("numbers").count() == 3


def test_workspace_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="wildcard"):
        Workspace(spark, str(tmp_path / "reports [old]"))


def test_catalog_table_at_another_location_is_not_replaced(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sojourn.database", "shared")
    Workspace(session, str(tmp_path / "first")).create_table(
        "numbers", session.range(3)
    )
    with pytest.raises(TableExistsError):
        Workspace(session, str(tmp_path / "second")).replace_table(
            "numbers", session.range(5)
        )


@pytest.mark.parametrize("snapshot_every", [2, 64])
def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, snapshot_every):
    schema = "key STRING, value INT"
    table = KeyedTable(
        Workspace(spark, str(tmp_path)), "values", schema, ["key"], snapshot_every
    )
    assert table.read().isEmpty()

    batches = [
        ({"a": 1, "b": 1, None: 1}, ""),
        ({"a": None, "c": 2}, "b"),
        ({"c": 3}, "c"),
        ({"b": 4}, "c"),
    ]
    expected = {}
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        table.write(
            batch_id,
            make_df(spark, list(upserts.items()), schema),
            make_df(spark, list(zip(deleted_keys)), "key STRING"),
        )
        table.write(batch_id, make_df(spark, [("replayed", 0)], schema))
        expected = {
            key: value
            for key, value in expected.items()
            if key not in list(deleted_keys)
        } | upserts
        assert dict(collect_tuples(table.read())) == expected


def test_backfill_skips_completed_months_unless_rebuild_is_requested(spark, tmp_path):
    def run_backfill(name, times, **options):
        log = [
            change(seq, f"A-{seq}", time, DONE, CLOSED)
            for seq, time in enumerate(times)
        ]
        unclassified = change(99, "B-1", "2022-12-05", WORKING, CLOSED)
        folder = write_helpdesk(
            tmp_path / name,
            status_log=[*log, unclassified],
            status_classes=[(f"{DONE} - {CLOSED}", None, None)],
        )
        reports_df = backfill_monthly_reports(
            spark, folder, str(tmp_path / "out"), **options
        )
        return {
            row[0].month: row[1]
            for row in reports_df.groupBy("report_month").max("id").collect()
        }

    close_dates = ["2023-01-10", "2023-02-10", "2023-01-11", "2023-02-11", "2023-03-11"]
    assert run_backfill("first", close_dates[:2], months_per_pass=2) == {1: 1, 2: 1}
    assert run_backfill("second", close_dates) == {1: 1, 2: 1, 3: 1}
    assert run_backfill("third", close_dates, rebuild=(date(2023, 2, 1),)) == {
        1: 1,
        2: 2,
        3: 1,
    }
    workspace = Workspace(spark, str(tmp_path / "out"))
    assert workspace.table("full_result_february_2023").count() == 2
    assert workspace.table("full_result_december_2022").count() == 0


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(("n_rows", "hinted"), [(10, True), (11, False)])
def test_broadcast_hint_is_applied_only_within_row_limit(spark, capsys, n_rows, hinted):
    broadcast_if_small(spark.range(n_rows), limit=10).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_high_water_marks_and_buckets_prune_reads_when_bucket_count_changes(
    spark, tmp_path
):
    session = spark.newSession()
    schema = "key STRING, time BIGINT"
    table = AppendTable(
        Workspace(session, str(tmp_path)),
        "events",
        schema,
        by="key",
        high=F.col("time"),
    )
    for batch_id, (time, n_buckets) in enumerate([(10, 4), (30, 7), (20, 7)]):
        session.conf.set("spark.sojourn.buckets", n_buckets)
        table.write(
            batch_id,
            make_df(session, [(f"key {key}", time) for key in range(50)], schema),
        )
    assert (table.high_mark(), table.high_mark(0), table.high_mark(-1)) == (
        30,
        10,
        None,
    )
    assert set(collect_tuples(table.read(since=20), "time")) == {(20,), (30,)}
    pruned_df = table.read(keys=make_df(session, [("key 5", 0)], schema))
    assert len(pruned_df.inputFiles()) == pruned_df.filter("key = 'key 5'").count() == 3


def test_delete_materialized_deletes_only_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(3))
    file = materialized_df.inputFiles()[0]
    delete_materialized(spark.read.parquet(file), materialized_df.filter("id > 0"))
    assert SharedPath(spark, file).exists()
    delete_materialized(materialized_df)
    assert not SharedPath(spark, file).exists()
