"""Tests for staging CSV files. The edge-case strings and malformed records in these tests are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest

from sojourn.plans.intake import load_creation_csv, load_transition_csv
from sojourn.schemas import CHANGES, STAGING_LINES
from sojourn.sources import staging
from sojourn.sources.staging import (
    CREATIONS,
    TRANSITIONS,
    append_staging_csv,
    parse_records,
    read_delivery_files,
    read_staging_csv,
    reject_reason,
    scan_staging_files,
)
from sojourn.sources.workspace import Workspace
from tests.builders import at, make_df, record, collect_tuples, write_helpdesk

SAMPLE_TIMESTAMP = "2023-04-03T10:15:30.500+0300"


def lines(spark, texts):
    return make_df(
        spark,
        [(number, number, text) for number, text in enumerate(texts)],
        STAGING_LINES,
    )


def test_arbitrary_text_round_trips_through_both_readers(spark, tmp_path):
    characters = ["", '"', ",", "\\", "\n", "\r", " ", "#", "\x00", "﻿", "я", "😀"]
    texts = [
        None,
        "null",
        "\\N",
        "я" * 70_000,
        *{"".join(parts) for parts in product(characters, repeat=3)},
    ]
    rows = [
        (text, at("2023-03-12 02:30:00.000001"), None, text, "", text) for text in texts
    ] + [(None,) * 6]
    append_staging_csv(make_df(spark, rows, CHANGES), str(tmp_path))

    assert Counter(
        collect_tuples(read_staging_csv(spark, str(tmp_path), TRANSITIONS))
    ) == Counter(rows)
    delivery_df = read_delivery_files(spark, str(tmp_path))
    assert delivery_df.filter(reject_reason(TRANSITIONS).isNotNull()).isEmpty()
    assert Counter(
        collect_tuples(parse_records(delivery_df, TRANSITIONS), *TRANSITIONS.columns)
    ) == Counter(rows)


@pytest.mark.parametrize(
    "keys",
    [["A-1", "A-1", None, ""], ["A-1", "two\nlines", "two\nlines", None, '\n"\n'], []],
)
def test_multiline_records_are_reassembled_before_reading(
    spark, tmp_path, capsys, keys
):
    rows = [(key, at("2023-04-03 10:00") if key else None) for key in keys]
    append_staging_csv(
        make_df(spark, rows, "issue_key STRING, create_date TIMESTAMP_NTZ"),
        str(tmp_path),
    )
    loaded_df = scan_staging_files(spark, str(tmp_path), CREATIONS)
    loaded_df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan
    assert ("Union" in plan) == ("two\nlines" in keys)
    assert Counter(collect_tuples(loaded_df)) == Counter(rows)


def test_record_gets_first_matching_reject_reason(spark):
    expected = {
        f'"A-1","{SAMPLE_TIMESTAMP}"': None,
        f"A-1,{SAMPLE_TIMESTAMP}": None,
        ",": None,
        f'"a,""b""\n","{SAMPLE_TIMESTAMP}"': None,
        None: "missing",
        f'"A-1","{SAMPLE_TIMESTAMP}': "quote",
        f'A"1,{SAMPLE_TIMESTAMP},extra': "quote",
        f'"A-1" ,"{SAMPLE_TIMESTAMP}"': "quote",
        f'"A-1","{SAMPLE_TIMESTAMP}"\n': "quote",
        "": "width",
        '"A-1,x"': "width",
        "A-1,never,": "width",
        '"A-1",""': "time",
        f'"A-1", {SAMPLE_TIMESTAMP}': "time",
        f"A-1,{SAMPLE_TIMESTAMP}\n": "time",
        f'A-1,"{SAMPLE_TIMESTAMP}"""': "time",
        f'A-1,"{SAMPLE_TIMESTAMP},"': "time",
        "A-1,2023-02-29T10:00:00": "time",
    }
    assert (
        dict(
            lines(spark, expected)
            .select("line_text", reject_reason(CREATIONS))
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f"A-1,{SAMPLE_TIMESTAMP},extra", "MALFORMED"),
        ("A-1", "MALFORMED"),
        ("A-1,yesterday", "Unreadable time"),
    ],
)
def test_read_staging_csv_raises_on_malformed_record(spark, tmp_path, text, complaint):
    (tmp_path / "creations.csv").write_text(f"A-0,{SAMPLE_TIMESTAMP}\n{text}\n")
    with pytest.raises(Exception, match=complaint):
        read_staging_csv(spark, str(tmp_path), CREATIONS).select(
            "create_date"
        ).collect()


def test_file_is_fully_loaded_or_quarantined(spark, tmp_path):
    input_dir = tmp_path / "creation_lines"
    input_dir.mkdir()
    (input_dir / "1.csv").write_bytes(
        f'"A\r\n1","{SAMPLE_TIMESTAMP}"\r\n"",\r\n'.encode()
    )
    (input_dir / "2.csv").write_bytes(f'"B-1","{SAMPLE_TIMESTAMP}"\n"B-2"'.encode())
    workspace = Workspace(spark, str(tmp_path / "out"))

    loaded_df = load_creation_csv(spark, tmp_path, workspace.root).orderBy("line_id")
    assert collect_tuples(loaded_df, "issue_key", "create_date") == [
        ("A\r\n1", at("2023-04-03 10:15:31")),
        ("", None),
    ]
    assert collect_tuples(
        workspace.table("creations_rejects"), "file_id", "reason"
    ) == [(2, "width")]
    assert workspace.table("creations_failed_files").count() == 2


def test_loaded_table_resolves_by_qualified_and_unqualified_name(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sojourn.database", "staging")
    load_creation_csv(
        session,
        write_helpdesk(tmp_path, creation_lines=[(1, 1, f"A-1,{SAMPLE_TIMESTAMP}")]),
    )
    assert session.sql("SELECT * FROM staging.creations").count() == 1
    session.catalog.setCurrentDatabase("staging")
    assert session.sql("SELECT * FROM creations").count() == 1


def test_large_file_split_across_tasks_is_loaded_atomically(
    splitting, tmp_path, monkeypatch
):
    splitting.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    monkeypatch.setattr(staging, "MAX_LINES_PER_RECORD", 50)
    keys = [
        f'A-{number}\nB-1,{SAMPLE_TIMESTAMP}\n"' * (number % 3)
        for number in range(2000)
    ]
    input_dir = tmp_path / "creation_lines"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        "".join(f"{record(key, SAMPLE_TIMESTAMP)}\n" for key in keys)
    )
    (input_dir / "open quote.csv").write_text(
        f"A-1,{SAMPLE_TIMESTAMP}\n" * 900
        + f'"A-2,{SAMPLE_TIMESTAMP}\n'
        + f"A-3,{SAMPLE_TIMESTAMP}\n" * 900
    )
    workspace = Workspace(splitting, str(tmp_path / "out"))

    loaded_df = load_creation_csv(splitting, tmp_path, workspace.root)
    assert [
        key for (key,) in collect_tuples(loaded_df.orderBy("line_id"), "issue_key")
    ] == keys
    assert len(loaded_df.inputFiles()) > 3
    first_reject = workspace.table("creations_rejects").orderBy("line_id").first()
    assert (
        first_reject.file_name,
        first_reject.reason,
        len(first_reject.line_text.splitlines()),
    ) == ("open quote.csv", "quote", 50)
    with pytest.raises(ValueError, match="Line 901 of open quote.csv"):
        scan_staging_files(splitting, str(input_dir), CREATIONS)


def test_new_appended_and_repaired_files_are_loaded_exactly_once(spark, tmp_path):
    (tmp_path / "creation_lines").mkdir()

    def write_and_load(**keys_by_file):
        for name, keys in keys_by_file.items():
            (tmp_path / "creation_lines" / f"{name}.csv").write_text(
                "".join(f"{key},{SAMPLE_TIMESTAMP}\n" for key in keys)
            )
        rows = collect_tuples(
            load_creation_csv(spark, tmp_path, str(tmp_path / "out")),
            "line_id",
            "issue_key",
        )
        assert len(dict(rows)) == len(rows)
        return "".join(key for _, key in sorted(rows))

    assert write_and_load(m="AA", n='B"') == "AA"
    assert write_and_load(a="C", m="AAD", n="BE") == write_and_load() == "AACDBE"


def test_subsequent_delivery_table_appends_only_new_files(spark, tmp_path):
    def write_and_load(*files):
        rows = [
            (line_id, file_id, f"{key},{SAMPLE_TIMESTAMP},,,,")
            for line_id, (file_id, key) in enumerate(files)
        ]
        folder = write_helpdesk(
            tmp_path / "".join(key for _, key in files), transition_lines=rows
        )
        return sorted(
            collect_tuples(
                load_transition_csv(spark, folder, str(tmp_path / "out")),
                "file_id",
                "issue_key",
            )
        )

    assert write_and_load((1, "A")) == [(1, "A")]
    assert write_and_load((1, "A"), (2, "B")) == [(1, "A"), (2, "B")]
    assert (
        write_and_load((1, "C"))
        == write_and_load((1, "A"))
        == [(1, "A"), (1, "C"), (2, "B")]
    )
