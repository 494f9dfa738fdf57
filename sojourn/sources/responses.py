"""Parse and ingest saved search responses, which consist of concatenated JSON documents.

Spark's multi-line JSON reader silently stops after a file's first document, so each response is split into documents
by bracket matching, and each document is then parsed with an explicit schema.

A *parsed* response is one row, or several if it comes from :mod:`sojourn.sources.dumps`. Each row has a ``documents``
array, the ``document_no`` of its first document, and the count of preceding issues in ``issues_before``.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.schemas import JSON_ISSUE, STORED_CHANGELOG, STORED_FIELDS
from sojourn.sources.ledger import Ledger
from sojourn.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Documents nested deeper than this are treated as malformed.
MAX_DEPTH = 64

_DOCUMENT_FIELDS_DDL = f"total: BIGINT, issues: ARRAY<STRUCT<{JSON_ISSUE}>>"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Spark's parsers ignore anything after the first value, so a match must be either exactly one value or all the
# remaining text. Possessive quantifiers prevent a stack overflow on long input.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CONTAINER_PATTERN = reduce(
    lambda inner, _: rf'[{{\[](?:[^"{{}}\[\]]++|{_STRING_PATTERN}|{inner})*+[}}\]]',
    range(MAX_DEPTH),
    "(?!)",
)
_SCALAR_PATTERN = rf"(?:{_STRING_PATTERN}|true|false|null|-?\d[\d.eE+-]*+)(?=\s|\z)"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_VALUE_PATTERN = rf"(?s)\G{_WHITESPACE_PATTERN}(?:{_CONTAINER_PATTERN}|{_SCALAR_PATTERN}){_WHITESPACE_PATTERN}"


def _reparse_permissively(document: Column) -> Column:
    """Reparse valid JSON that does not match the schema, so that only the mismatched values become null."""
    reparsed = F.try_variant_get(
        F.try_parse_json(document["_unparsed"]), "$", f"STRUCT<{_DOCUMENT_FIELDS_DDL}>"
    )
    return F.when(
        document["_unparsed"].isNull(), document.dropFields("_unparsed")
    ).otherwise(reparsed)


def _is_malformed(document: Column) -> Column:
    return (
        document["_unparsed"].isNotNull()
        & F.try_parse_json(document["_unparsed"]).isNull()
    )


def parse_bodies(df: DataFrame) -> DataFrame:
    """Replace each ``body`` with its parsed ``documents`` and any remaining ``unread_text``.

    Parsing stops at the first malformed document. Each document has a ``total`` and an ``issues`` array, which is
    null for error documents.
    """
    schema = f"STRUCT<{_DOCUMENT_FIELDS_DDL}, _unparsed: STRING>"
    n_read = F.coalesce(
        F.nullifzero(F.array_position(F.transform("parsed", _is_malformed), True)) - 1,
        F.array_size("parsed"),
    )
    remainder = F.expr(
        "substr(body, reduce(slice(texts, 1, n_read), 1, (n, text) -> n + length(text)))"
    )
    return (
        df.withColumn("body", F.coalesce(F.make_valid_utf8("body"), F.lit("")))
        .withColumn("texts", F.regexp_extract_all("body", F.lit(_VALUE_PATTERN), 0))
        .withColumn(
            "parsed",
            F.transform(
                "texts", lambda text: F.from_json(text, schema, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn("n_read", n_read.cast("int"))
        .withColumns(
            {
                "documents": F.transform(
                    F.slice("parsed", 1, F.col("n_read")), _reparse_permissively
                ),
                "rest": remainder,
            }
        )
        .withColumn("unread_text", F.when(F.col("rest").rlike(r"\S"), F.col("rest")))
        .drop("body", "texts", "parsed", "n_read", "rest")
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse a table of responses, repartitioning it to use all cores.

    JSON compresses so well that the scan alone would produce too few tasks.
    """
    with_metadata = responses.selectExpr(
        "*",
        "string(response_id) AS file_name",
        "0L AS place",
        "xxhash64(body) AS digest",
        "1L AS document_no",
        "0L AS issues_before",
    )
    return parse_bodies(
        with_metadata.repartition(
            responses.sparkSession.sparkContext.defaultParallelism, "response_id"
        )
    )


def response_issues() -> Column:
    """Return an array of all issues in a parsed response row, in their original order."""
    return F.flatten(F.array_compact("documents.issues"))


def explode_issues(parsed: DataFrame) -> DataFrame:
    """Return one row per issue, using the stored issue schema. ``issue_no`` is its position in the response body."""
    exploded = parsed.select(
        "*", F.posexplode(response_issues()).alias("position", "issue")
    )
    return exploded.select(
        "response_id",
        "fetched_at",
        F.expr("issues_before + position + 1 AS issue_no"),
        *stored_issue_columns(),
    )


def stored_issue_columns() -> list[Column]:
    """Return the columns that convert the tracker's raw ``issue`` struct to the stored issue schema."""
    return [
        F.col("issue.key").alias("issue_key"),
        F.col("issue.fields").cast(STORED_FIELDS).alias("fields"),
        F.col("issue.changelog").cast(STORED_CHANGELOG).alias("changelog"),
    ]


def get_malformed_documents(parsed: DataFrame) -> DataFrame:
    """Return all unparsed text, with the number of the document where parsing failed."""
    return parsed.filter("unread_text IS NOT NULL").select(
        "response_id",
        "file_name",
        F.expr("document_no + size(documents) AS document_no"),
        "unread_text",
    )


def load_responses(workspace: Workspace, parsed: DataFrame, name: str) -> list[str]:
    """Append new responses to the table ``parsed_<name>``, and their unparsed text to ``broken_<name>``.

    Returns the part names of all committed loads.
    """
    ledger = Ledger(workspace, name)

    def write_parts(part: str, new_rows: DataFrame) -> None:
        stored = workspace.write_part(
            f"parsed_{name}", part, new_rows.select(parsed.columns)
        )
        workspace.write_part(f"broken_{name}", part, get_malformed_documents(stored))

    ledger.take_in(parsed.withColumn("file_id", F.col("response_id")), write_parts)
    workspace.publish_parts(f"parsed_{name}", ledger.parts())
    if not workspace.publish_parts(f"broken_{name}", ledger.parts()).isEmpty():
        logger.warning(
            "Some responses break off; their unread text is in %s.broken_%s",
            workspace.database,
            name,
        )
    return ledger.parts()


def ingest_responses(
    workspace: Workspace, parsed: DataFrame, name: str = "responses"
) -> DataFrame:
    """Run :func:`load_responses` and return the issues from all loads."""
    load_responses(workspace, parsed, name)
    return explode_issues(workspace.table(f"parsed_{name}"))
