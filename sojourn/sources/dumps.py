"""Parallel parsing of arbitrarily large raw JSON dumps.

A single document can hold a whole month of issues, so dumps are split at issue boundaries, detected from the two-space
indentation. Each resulting *piece* is wrapped in brackets to form a standalone JSON document. Input with other
formatting is still parsed correctly, but in larger pieces.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sojourn.operators.groups import after, before, forward_fill, running_sum, split
from sojourn.runtime import (
    FileEntry,
    materialize,
    materialize_with_metrics,
    delete_materialized,
)
from sojourn.sources.files import FRAGMENT_ORDER, build_file_metadata, read_fragments
from sojourn.sources.responses import parse_bodies, response_issues

_ISSUE_START = "\n    {"
_LAST_OUTER_LINE_PATTERN = r"(?s)\A.*(?:\A|\n)( {0,2}\S[^\n]*)"
_ISSUES_ARRAY_START_PATTERN = r'\A  "issues": \[\s*\z'

# Document boundaries: a line-initial brace. In a response it must follow the end of another document;
# in an append-only dump it may follow any line.
_DOCUMENT_BOUNDARY_PATTERN = r"(?<=\}\r?\n)(?=\{)"
_LINE_START_BRACE_PATTERN = r"(?<=\n)(?=\{)"


def _parse_fragments(fragments: DataFrame, boundary_pattern: str) -> DataFrame:
    """Materialize one parsed row per piece, with its ``text``, its ``piece_no`` and whether it ``resumes`` a document.

    ``chunk_no`` increments at each match of ``boundary_pattern``. A fragment that does not start inside an issues
    array is merged back into the previous one.
    """
    text_parts = F.split(F.concat(F.lit(_ISSUE_START), "text"), boundary_pattern)
    outer_line = F.regexp_extract("text", _LAST_OUTER_LINE_PATTERN, 1)
    parts, metrics = materialize_with_metrics(
        fragments.select(
            "file_id", *FRAGMENT_ORDER, F.posexplode(text_parts).alias("part", "text")
        ).withColumn(
            "enters_issues",
            F.when(outer_line != "", outer_line.rlike(_ISSUES_ARRAY_START_PATTERN)),
        ),
        rows=F.count("*"),
    )

    order_columns = [*FRAGMENT_ORDER, "part"]
    starts_chunk = F.expr("part > 0 OR previous_part IS NULL")
    resumes_document = F.expr("part = 0 AND starts_in_issues IS TRUE")
    numbered_parts = (
        split(parts, ["file_id"], order_columns, metrics["rows"])
        .scan(
            previous_part=before("part"),
            next_part=after("part"),
            starts_in_issues=before("enters_issues"),
            ends_in_issues=forward_fill("enters_issues"),
        )
        .scan(
            chunk_no=running_sum(starts_chunk),
            piece_no=running_sum(starts_chunk | resumes_document),
        )
    )
    text = F.expr(
        f"if(previous_part IS NULL, substr(text, {len(_ISSUE_START) + 1}), text) AS text"
    )
    merged_parts = numbered_parts.transform(
        lambda df: df.groupBy("file_id", "chunk_no", "piece_no").agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct(*order_columns, text)))["text"], ""
            ).alias("text"),
            F.bool_or(resumes_document).alias("resumes"),
            F.expr("bool_or((next_part = 0 AND ends_in_issues) IS TRUE) AS pauses"),
        )
    )
    closed_text = F.when(
        F.col("pauses"), F.regexp_replace("text", r"(?:,|(?<=\[))\s*+\z", "]}")
    ).otherwise(F.col("text"))
    body = F.concat(F.when(F.col("resumes"), '{"issues": [').otherwise(""), closed_text)
    pieces = materialize(parse_bodies(merged_parts.rows().withColumn("body", body)))
    delete_materialized(parts)
    return pieces


def parse_response_files(
    spark: SparkSession, files: Mapping[int, FileEntry]
) -> DataFrame:
    """Parse each file as one response, up to its first malformed document. Every file yields at least one row."""
    pieces = _parse_fragments(
        read_fragments(spark, files, _ISSUE_START), _DOCUMENT_BOUNDARY_PATTERN
    )
    n_started_documents = F.expr("size(documents) + int(unread_text IS NOT NULL)")
    with_counts = split(pieces, ["file_id"], ["piece_no"]).scan(
        n_documents=running_sum(n_started_documents - F.col("resumes").cast("int")),
        n_issues=running_sum(F.size(response_issues())),
    )
    malformed_by_file = (
        with_counts.rows().filter("unread_text IS NOT NULL").groupBy("file_id")
    )
    with_positions = (
        with_counts.lookup(
            materialize(malformed_by_file.agg(F.min("n_documents").alias("broken_no")))
        )
        .rows()
        .withColumns(
            {
                "document_no": F.col("n_documents") - n_started_documents + 1,
                "issues_before": F.col("n_issues") - F.size(response_issues()),
            }
        )
    )
    n_valid_documents = F.expr(
        "int(greatest(least(size(documents), broken_no - document_no), 0))"
    )
    parsed = with_positions.withColumn("n_kept", n_valid_documents).selectExpr(
        "file_id",
        "if(n_kept > 0, piece_no, NULL) AS place",
        "if(n_kept > 0, xxhash64(piece_no, slice(documents, 1, n_kept)), NULL) AS digest",
        "document_no",
        "issues_before",
        "slice(documents, 1, n_kept) AS documents",
        "if(n_kept < size(documents) OR document_no >= broken_no, text, unread_text) AS unread_text",
    )
    file_metadata = build_file_metadata(spark, files)
    headers = file_metadata.selectExpr(
        "*", "0L AS place", "0L AS digest", "1L AS document_no", "array() AS documents"
    )
    return (
        parsed.join(file_metadata, "file_id")
        .unionByName(headers, allowMissingColumns=True)
        .withColumnsRenamed({"file_id": "response_id", "saved_at": "fetched_at"})
    )


def parse_dump_from(
    spark: SparkSession, dump: FileEntry, offset: int
) -> tuple[DataFrame, int]:
    """Parse a dump from byte ``offset`` onward and return the parsed pieces and the end offset.

    New text is split into chunks before each line that starts with a brace, and each chunk is validated independently.
    Pieces carry their chunk's ``fault``: ``broken`` unless it is exactly one JSON value, ``error`` if it has no issues
    array, otherwise null. Text before the offset is only scanned for its size, not parsed or shuffled.
    """
    separator_length = len(_ISSUE_START)
    fragments = read_fragments(spark, {1: dump}, _ISSUE_START).withColumn(
        "size", F.octet_length("text") + separator_length
    )
    # In a single pass, compute the dump's size and keep the fragments that may end after the offset.
    is_recent = F.col("block_end") + F.col("size") > offset
    observation = Observation()
    observed = fragments.observe(
        observation,
        F.zeroifnull(F.sum("size")).alias("bytes"),
        F.zeroifnull(F.sum(F.when(~is_recent, F.col("size")))).alias("skipped_bytes"),
        F.count_if(is_recent).alias("n_recent"),
    )
    recent_fragments = materialize(observed.filter(is_recent).drop("block_end"))
    metrics = observation.get
    start_offset = metrics["skipped_bytes"] - separator_length
    end_offset = metrics["bytes"] - separator_length

    # ``stop`` is exact after the last skipped fragment. Earlier retained fragments are old and still end at or before the offset.
    with_offsets = (
        split(recent_fragments, ["file_id"], FRAGMENT_ORDER, metrics["n_recent"])
        .scan(stop=running_sum("size"))
        .rows()
    )
    n_new_bytes = F.col("stop") + (start_offset - offset)
    # The fragment spanning the offset becomes the first, and keeps any part of its separator that lies past the offset.
    remainder = F.substr(
        F.concat(F.lit(_ISSUE_START), "text").cast("binary"), -n_new_bytes.cast("int")
    ).cast("string")
    text = F.when(n_new_bytes <= F.col("size"), remainder).otherwise(F.col("text"))
    new_fragments = with_offsets.filter(
        n_new_bytes.between(1, end_offset - offset)
    ).withColumn("text", text)
    pieces = _parse_fragments(new_fragments, _LINE_START_BRACE_PATTERN).filter(
        "size(documents) > 0 OR unread_text IS NOT NULL"
    )
    delete_materialized(recent_fragments)

    fault = F.expr(
        """CASE WHEN size(documents) <> 1 OR unread_text IS NOT NULL THEN 'broken'
                           WHEN documents[0].issues IS NULL THEN 'error' END"""
    )
    return split(pieces, ["chunk_no"]).annotate(fault=F.min(fault)).rows(), max(
        end_offset, offset
    )
