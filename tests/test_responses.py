"""Tests for parsing saved responses. The malformed JSON in these tests is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from sojourn.helpdesk import Helpdesk
from sojourn.operators import changelog
from sojourn.plans.audits import validate_responses
from sojourn.plans.dumps import load_dump_growth
from sojourn.plans.intake import (
    flatten_responses_to_creations,
    flatten_responses_to_transitions,
)
from sojourn.runtime import SharedPath
from sojourn.schemas import SEARCH_RESPONSES, TRACKER_ISSUES
from sojourn.sources.dumps import parse_dump_from
from sojourn.sources.files import list_numbered_files, read_fragments
from sojourn.sources.landing import append_to_landing, read_landing
from sojourn.sources.responses import explode_issues, parse_responses
from sojourn.sources.workspace import Workspace
from tests.builders import (
    CLOSED,
    DONE,
    NEW,
    WORKING,
    at,
    document,
    make_edit,
    make_df,
    issue,
    collect_tuples,
)
from tests.compare import assert_same_table
from tests.messy import generate_messy_tables

ISSUE_WITH_EDITS = issue(
    "A-1",
    make_edit(
        "2023-04-03T10:15:30.250+0300",
        ("assignee", None, "u1"),
        ("status", NEW, WORKING),
    ),
    make_edit("2023-04-03T11:00:00.000+0300", ("Status", "red", "green")),
    make_edit(
        "2023-04-04T12:00:00.000+0300",
        ("status", WORKING, DONE),
        ("status", DONE, CLOSED),
        login=None,
    ),
    created="2023-04-03T09:00:00.500+0300",
)
UNCHANGED_ISSUE = issue("A-2", created="soon")
SINGLE_ISSUE_RESPONSE = '{"issues": [{"key": "A-1"}]}'


def parsed(spark, bodies):
    rows = [
        (response_id, at("2023-05-01"), body)
        for response_id, body in enumerate(bodies, 1)
    ]
    return parse_responses(make_df(spark, rows, SEARCH_RESPONSES))


def write_response_files(folder, **bodies):
    (folder / "search_responses").mkdir(exist_ok=True)
    for name, body in bodies.items():
        (folder / "search_responses" / f"{name}.json").write_bytes(
            (body or "").encode()
        )


def test_parsing_stops_at_first_malformed_document(spark):
    expected = {
        None: (0, 0, "empty"),
        " \r\n\t": (0, 0, "empty"),
        document(ISSUE_WITH_EDITS, UNCHANGED_ISSUE) * 2: (2, 4, "ok"),
        document(ISSUE_WITH_EDITS).replace("\n", "\r\n") * 2: (2, 2, "ok"),
        SINGLE_ISSUE_RESPONSE
        + SINGLE_ISSUE_RESPONSE
        + " "
        + SINGLE_ISSUE_RESPONSE: (3, 3, "ok"),
        '{"issues": [{"key": "}{ \\" ]} \\\\"}]}' + SINGLE_ISSUE_RESPONSE: (2, 2, "ok"),
        '{\n"issues": [\n{\n"key": "A-1"\n}\n,\n{\n}\n]\n}': (1, 2, "ok"),
        '{"issues": [null]}': (1, 1, "ok"),
        '{"total": 3, "issues": [{}]}': (1, 1, "incomplete"),
        "{}" + SINGLE_ISSUE_RESPONSE: (2, 1, "error"),
        '{"issues": null}': (1, 0, "error"),
        '{"issues": "none"}' + SINGLE_ISSUE_RESPONSE: (2, 1, "error"),
        SINGLE_ISSUE_RESPONSE + SINGLE_ISSUE_RESPONSE[:-1]: (1, 1, "broken"),
        SINGLE_ISSUE_RESPONSE
        + SINGLE_ISSUE_RESPONSE[:20]
        + "\n"
        + SINGLE_ISSUE_RESPONSE: (1, 1, "broken"),
        SINGLE_ISSUE_RESPONSE + "\n<html>": (1, 1, "broken"),
        document(ISSUE_WITH_EDITS)
        + "}\n"
        + document(ISSUE_WITH_EDITS): (1, 1, "broken"),
        document(ISSUE_WITH_EDITS)
        + ",\n"
        + document(ISSUE_WITH_EDITS): (1, 1, "broken"),
        "Bad gateway\n" + SINGLE_ISSUE_RESPONSE: (0, 0, "broken"),
        '{"issues": [{"key": A}]}' + SINGLE_ISSUE_RESPONSE: (0, 0, "broken"),
        "{'issues': []}": (0, 0, "broken"),
        '{"issues": [],}': (0, 0, "broken"),
        "502 Bad Gateway\n" + SINGLE_ISSUE_RESPONSE: (1, 0, "broken"),
        f"{SINGLE_ISSUE_RESPONSE},{SINGLE_ISSUE_RESPONSE}": (1, 1, "broken"),
        f"{SINGLE_ISSUE_RESPONSE}}}\n{SINGLE_ISSUE_RESPONSE}": (1, 1, "broken"),
        '{"issues": [{"key": "A"}, 7]}': (1, 2, "ok"),
        f"[{SINGLE_ISSUE_RESPONSE}] null {SINGLE_ISSUE_RESPONSE}": (3, 1, "error"),
    }
    validation_df = validate_responses(parsed(spark, expected)).orderBy("response_id")
    assert (
        dict(
            zip(
                expected,
                collect_tuples(validation_df, "n_documents", "n_issues", "verdict"),
            )
        )
        == expected
    )


def test_document_truncated_at_any_position_is_malformed(spark):
    full_document = document(ISSUE_WITH_EDITS).rstrip()
    validation_df = validate_responses(
        parsed(
            spark,
            [
                f"{full_document}\n{full_document[:length]}"
                for length in range(1, len(full_document))
            ],
        )
    )
    assert set(collect_tuples(validation_df, "n_documents", "n_issues", "verdict")) == {
        (1, 1, "broken")
    }


def test_large_document_is_parsed_without_truncation(spark):
    summary = 'ж"\\' * 100_000
    long_issue = issue(
        "A-1",
        *[make_edit("2023-04-03T10:00:00", ("status", NEW, NEW))] * 20_000,
        summary=summary,
    )
    issues_df = explode_issues(parsed(spark, [document(long_issue)]))
    assert collect_tuples(
        issues_df.selectExpr("fields.summary", "size(changelog.histories)")
    ) == [(summary, 20_000)]


def test_flattens_raw_files_and_reports_malformed_trailing_content(spark, tmp_path):
    write_response_files(
        tmp_path,
        b=document(ISSUE_WITH_EDITS) + document(UNCHANGED_ISSUE),
        c='{\n  "total": 1',
    )
    output = str(tmp_path / "out")

    assert collect_tuples(
        flatten_responses_to_transitions(spark, tmp_path, output).orderBy(
            "stop_time", "from_status"
        )
    ) == [
        ("A-1", at("2023-04-03 10:15:30.250"), "u1", "U1", NEW, WORKING),
        ("A-1", at("2023-04-04 12:00:00"), None, None, WORKING, DONE),
        ("A-1", at("2023-04-04 12:00:00"), None, None, DONE, CLOSED),
    ]
    assert collect_tuples(
        flatten_responses_to_creations(spark, tmp_path, output).orderBy("issue_key")
    ) == [
        ("A-1", "2023-04-03T09:00:00.500+0300", at("2023-04-03 09:00:01")),
        ("A-2", "soon", None),
    ]
    malformed_df = Workspace(spark, output).table("broken_responses")
    assert collect_tuples(malformed_df.drop("load")) == [
        (2, "c.json", 1, '{\n  "total": 1')
    ]

    assert flatten_responses_to_creations(spark, tmp_path, output).count() == 2
    assert (
        flatten_responses_to_creations(
            spark, tmp_path, output, download="second"
        ).count()
        == 4
    )


@pytest.mark.parametrize(
    "job", [flatten_responses_to_creations, flatten_responses_to_transitions]
)
def test_rerun_stages_only_new_files_and_appended_content(spark, tmp_path, job):
    first, second, third = (
        document(issue(key, make_edit(None, ("status", NEW, DONE))))
        for key in ("A-1", "A-2", "A-3")
    )
    write_response_files(tmp_path, b=first + third[:150])
    assert collect_tuples(job(spark, tmp_path, str(tmp_path / "out")), "issue_key") == [
        ("A-1",)
    ]
    write_response_files(tmp_path, a=second, b=first + third)
    assert sorted(
        collect_tuples(job(spark, tmp_path, str(tmp_path / "out")), "issue_key")
    ) == [("A-1",), ("A-2",), ("A-3",)]


def test_type_mismatch_does_not_affect_other_elements(spark):
    valid_edit = make_edit("2023-04-03T10:00:00", ("status", NEW, DONE))
    issues_df = explode_issues(
        parsed(
            spark, [document(issue("A-1", valid_edit, "x", valid_edit | {"author": 5}))]
        )
    )
    transitions_df = changelog.transitions(issues_df).orderBy("seq")
    assert collect_tuples(transitions_df, "person_name", "to_status") == [
        ("U1", DONE),
        (None, DONE),
    ]


def test_raw_files_split_across_tasks_match_unsplit_bodies(splitting, tmp_path):
    splitting.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    large_doc = document(
        *(
            issue(f"A-{number}", *ISSUE_WITH_EDITS[2]["histories"])
            for number in range(150)
        ),
        total=170,
    )
    warnings_doc = document(ISSUE_WITH_EDITS).replace('"issues"', '"warnings"')
    bodies = [
        large_doc + document(UNCHANGED_ISSUE),
        document(ISSUE_WITH_EDITS) + large_doc[:-900] + large_doc,
        "",
        warnings_doc + SINGLE_ISSUE_RESPONSE + "\n" + SINGLE_ISSUE_RESPONSE,
    ]
    bodies += [
        large_doc.replace("\n", "\r\n"),
        large_doc.replace("    },\n    {", "    }\n    {", 1),
    ]
    bodies += [
        document(ISSUE_WITH_EDITS) + "x" + large_doc,
        *(row[2] for row in generate_messy_tables(seed=2)["search_responses"][:12]),
    ]
    write_response_files(
        tmp_path,
        **{f"{number:02d} [copy+%]": body for number, body in enumerate(bodies)},
    )

    first_file = {
        1: list_numbered_files(splitting, str(tmp_path / "search_responses"))[1]
    }
    assert (
        read_fragments(splitting, first_file, "\n    {")
        .select("block")
        .distinct()
        .count()
        > 3
    )
    response_dfs = Helpdesk(splitting, tmp_path).parsed_responses, parsed(
        splitting, bodies
    )
    assert_same_table(*(validate_responses(df).toArrow() for df in response_dfs))
    from_files, from_table = (
        collect_tuples(
            explode_issues(df).drop("fetched_at").orderBy("response_id", "issue_no")
        )
        for df in response_dfs
    )
    assert from_files == from_table


def test_incremental_dump_load_ingests_documents_once_and_rejects_only_malformed_ones(
    splitting, tmp_path
):
    splitting.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    dump_path = tmp_path / "dump.json"
    output = str(tmp_path / "out")

    def append_and_load(month, text):
        with dump_path.open("ab") as file:
            file.write(text.encode())
        loaded_df = load_dump_growth(
            splitting, str(dump_path), output, date(2023, month, 15)
        )
        return sorted(
            collect_tuples(
                loaded_df.selectExpr("month(load_month) AS month", "feed")
                .groupBy("month", "feed")
                .count()
            )
        )

    april_counts = [(4, "creations", 3), (4, "transitions", 9)]
    assert (
        append_and_load(
            4, document(ISSUE_WITH_EDITS, ISSUE_WITH_EDITS, ISSUE_WITH_EDITS)
        )
        == april_counts
    )
    malformed_text = f'{document(ISSUE_WITH_EDITS, ISSUE_WITH_EDITS)[:-40]}\n{{"errorMessages": []}}\n{SINGLE_ISSUE_RESPONSE} {SINGLE_ISSUE_RESPONSE}\n'
    assert (
        append_and_load(5, malformed_text + document(UNCHANGED_ISSUE))
        == append_and_load(6, "")
        == [*april_counts, (5, "creations", 1)]
    )
    rejects_df = (
        Workspace(splitting, output)
        .table("dump_rejects")
        .select("chunk_no", "fault")
        .distinct()
    )
    assert sorted(collect_tuples(rejects_df)) == [
        (1, "broken"),
        (2, "error"),
        (3, "broken"),
    ]


def read_dump_pieces(spark, path, content, offset=0):
    path.write_bytes(content)
    pieces_df, end_offset = parse_dump_from(
        spark, SharedPath(spark, str(path)).files()[0], offset
    )
    return (
        sorted(collect_tuples(pieces_df, "piece_no", "chunk_no", "text", "fault")),
        end_offset,
    )


def test_dump_is_scanned_once_per_run(spark, tmp_path, written, collected):
    doc_bytes = document(ISSUE_WITH_EDITS).encode()
    assert read_dump_pieces(
        spark, tmp_path / "dump.json", 2 * doc_bytes, len(doc_bytes)
    )[1] == 2 * len(doc_bytes)
    assert sum(write.reads("dump.json") for write in written) == 1
    assert not any("dump.json" in file for file in collected)


def test_reading_dump_from_offset_matches_reading_suffix_as_separate_file(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    unindented_doc = f'{{"issues": [{{"key": "{"я" * 3000}"}}]}}\n'
    short_issues_doc = (
        '{\n  "issues": [' + ",".join(200 * ['\n    {"key": null}']) + "\n  ]\n}\n"
    )
    texts = [
        text.encode()
        for text in (
            unindented_doc,
            short_issues_doc,
            document(ISSUE_WITH_EDITS, UNCHANGED_ISSUE),
            "null\n\n",
            unindented_doc,
            short_issues_doc,
        )
    ]
    content = b"".join(texts)
    mid_separator_offset = content.rindex(b"\n    {") + 3
    last_doc_offset = len(content) - len(texts[-1])
    for offset in (
        len(texts[0]),
        len(texts[0] + texts[1]),
        last_doc_offset,
        mid_separator_offset,
        len(content),
    ):
        expected_pieces, n_bytes = read_dump_pieces(
            session, tmp_path / f"{offset}.json", content[offset:]
        )
        assert read_dump_pieces(session, tmp_path / "dump.json", content, offset) == (
            expected_pieces,
            offset + n_bytes,
        )


def test_snapshot_deduplication_prefers_longest_changelog_then_latest(spark):
    def make_snapshot(key, n_edits, summary):
        return issue(key, *[make_edit(None)] * n_edits, summary=summary)

    bodies = [
        document(
            make_snapshot("A-1", 2, "longest"),
            make_snapshot("A-2", 1, "older response"),
        ),
        document(make_snapshot("A-1", 1, "shorter"), make_snapshot("A-2", 1, "earlier"))
        + document(make_snapshot("A-2", 1, "last"), make_snapshot(None, 9, "")),
    ]
    deduplicated_df = changelog.deduplicate_snapshots(
        explode_issues(parsed(spark, bodies))
    )
    assert dict(collect_tuples(deduplicated_df, "issue_key", "fields.summary")) == {
        "A-1": "longest",
        "A-2": "last",
    }


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_landing_append_preserves_values_and_existing_rows(
    spark, tmp_path, case_sensitive
):
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", case_sensitive)
    issues_df = make_df(
        session, generate_messy_tables(seed=2)["tracker_issues"], TRACKER_ISSUES
    )
    for _ in range(2):
        append_to_landing(issues_df, str(tmp_path))
    landing_df = read_landing(session, str(tmp_path))
    assert (
        landing_df.orderBy("issue_key").collect()
        == issues_df.union(issues_df).orderBy("issue_key").collect()
    )
    assert any(
        '"fromString"' in file.read_text(encoding="utf-8")
        for file in tmp_path.glob("part-*")
    )
