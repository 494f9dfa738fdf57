from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sojourn.operators.groups import (
    after,
    before,
    as_global_group,
    forward_fill,
    running_min,
    running_sum,
    split,
)
from sojourn.runtime import materialize
from tests.builders import make_df, collect_tuples

SCHEMA = "key STRING, place INT, id INT, value INT"


def make_skewed_rows(non_null_fraction: float) -> list[tuple]:
    """Generate rows with two hot keys (one null) and many small groups. Most rows tie on the `place` sort column."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", None, f"key {rng.randrange(150)}"]),
            rng.choice([None, 5, 5, 5, rng.randrange(10)]),
            row_id,
            rng.randrange(-99, 99) if rng.random() < non_null_fraction else None,
        )
        for row_id in range(1500)
    ]


def collect_scan_results(groups) -> dict:
    scanned = groups.scan(
        a=before("value"),
        b=after("value"),
        c=forward_fill("value"),
        d=running_min("value"),
    )
    scanned = scanned.scan(e=running_sum(F.zeroifnull("a"))).rows()
    return {
        row[0]: row[1:]
        for row in collect_tuples(scanned, "id", "a", "b", "c", "d", "e")
    }


def reference_scan(rows: list[tuple], key_func) -> dict:
    expected = {}
    sorted_rows = sorted(
        rows, key=lambda row: (key_func(row), -1 if row[1] is None else row[1], row[2])
    )
    for _, group_rows in groupby(sorted_rows, key_func):
        _, _, ids, values = zip(*group_rows)
        total = 0
        for i, (row_id, value) in enumerate(zip(ids, values)):
            preceding = [v for v in values[:i] if v is not None]
            prefix = preceding + ([] if value is None else [value])
            previous = preceding[-1] if preceding else None
            following = next((v for v in values[i + 1 :] if v is not None), None)
            total += previous or 0
            expected[row_id] = (
                previous,
                following,
                prefix[-1] if prefix else None,
                min(prefix, default=None),
                total,
            )
    return expected


@pytest.mark.parametrize("share_known", [0.9, 0.005])
def test_scan_over_split_groups_matches_sequential_reference(splitting, share_known):
    rows = make_skewed_rows(share_known)
    groups = split(make_df(splitting, rows, SCHEMA), ["key"], ["place", "id"])
    assert groups.pieces.count > 5
    assert collect_scan_results(groups) == reference_scan(rows, lambda row: str(row[0]))


def test_scan_uses_plain_window_without_hot_keys(spark):
    rows = make_skewed_rows(0.5)
    groups = split(make_df(spark, rows, SCHEMA), ["key"], ["place", "id"])
    assert groups.heavy is None
    assert collect_scan_results(groups) == reference_scan(rows, lambda row: str(row[0]))


@pytest.mark.parametrize("partitions", [1, 13])
def test_global_scan_matches_reference_and_returns_sorted_rows(splitting, partitions):
    rows = make_skewed_rows(0.01)
    group = as_global_group(
        make_df(splitting, rows, SCHEMA).repartition(partitions), ["place", "id"]
    )
    assert collect_scan_results(group) == reference_scan(rows, lambda row: "")
    assert collect_tuples(group.scan(n=running_sum(F.lit(1))).rows(), "n") == [
        (n,) for n in range(1, len(rows) + 1)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_join(splitting, how):
    df = make_df(splitting, make_skewed_rows(1), SCHEMA)
    lookup_df = make_df(
        splitting,
        [("hot", 1), ("key 3", 2), (None, 3), ("unused", 4)],
        "key STRING, extra INT",
    )
    joined_df = split(df, ["key"]).lookup(lookup_df, how).rows()
    assert collect_tuples(joined_df.orderBy("id")) == collect_tuples(
        df.join(lookup_df, "key", how).orderBy("id")
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        split(spark.range(3), ["id"]).lookup(spark.range(3).selectExpr("int(id) AS id"))


def test_hot_key_with_tied_timestamps_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_rows = 600_000
    df = session.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id div 6) AS key", "0 AS time", "id"
    )
    numbered_df = (
        split(df, ["key"], ["time", "id"]).scan(n=running_sum(F.lit(1))).rows()
    )
    tasks = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("n").alias("n"))
        .collect()
    )
    assert max(task["n"] for task in tasks) == n_rows // 3
    assert max(task["rows"] for task in tasks) < n_rows / 8


def test_annotate_matches_window_aggregate(splitting):
    df = make_df(splitting, make_skewed_rows(0.5), SCHEMA).dropna(subset="key")
    expected_df = df.withColumn("least", F.min("value").over(Window.partitionBy("key")))
    annotated_df = split(df, ["key"]).annotate(least=F.min("value")).rows()
    assert collect_tuples(annotated_df.orderBy("id")) == collect_tuples(
        expected_df.orderBy("id")
    )


def test_hot_key_filter_is_pushed_down(splitting, capsys):
    split(
        materialize(
            make_df(splitting, make_skewed_rows(1), SCHEMA).dropna(subset="key")
        ),
        ["key"],
    ).heavy.explain()
    assert (
        "PushedFilters: [IsNotNull(key), EqualTo(key,hot)]" in capsys.readouterr().out
    )
