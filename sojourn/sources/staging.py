"""Staging CSV: headerless, comma-separated UTF-8 with quotes escaped by doubling. Null is an unquoted empty field.

Spark's CSV reader cannot split a file with quoted line breaks across tasks, silently repairs malformed quoting, and
cannot identify which file to reject. It is therefore used only for files written by this library, which are bounded
in size. All other files are read line by line, assembled into records, and validated record by record.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.times import parse_wall_clock, round_to_second
from sojourn.operators.groups import running_sum, split
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized
from sojourn.schemas import CHANGE_COLUMNS
from sojourn.sources.files import (
    FRAGMENT_ORDER,
    build_file_metadata,
    list_numbered_files,
    read_fragments,
)
from sojourn.sources.ledger import Ledger
from sojourn.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Reader options that preserve strings exactly: line breaks inside quotes are left unchanged, and
# a null sentinel that never occurs in the data prevents quoted empty fields from being read as null.
LOSSLESS_CSV_READ_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\uffff\x00null\x00\uffff",
    "mode": "FAILFAST",
}

# A field is either fully quoted, with inner quotes doubled, or contains no quotes.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

MAX_RECORDS_PER_FILE = 1_000_000

# An unclosed quote turns the rest of the file into one record. It is split into chunks, and the first is rejected.
MAX_LINES_PER_RECORD = 10_000

# A raw record's line_id packs the file_id into the high bits and its first line number into this many low bits.
_LINE_BITS = 34


@dataclass(frozen=True)
class Feed:
    """A staging file layout. The second column is a timestamp, stored at full precision or rounded to seconds."""

    name: str
    columns: tuple[str, ...]
    whole_seconds: bool

    @property
    def time_column(self) -> str:
        return self.columns[1]

    def stored_time(self) -> Column:
        timestamp = parse_wall_clock(self.time_column)
        return round_to_second(timestamp) if self.whole_seconds else timestamp


TRANSITIONS = Feed("transitions", CHANGE_COLUMNS, whole_seconds=False)
CREATIONS = Feed("creations", ("issue_key", "create_date"), whole_seconds=True)


def append_staging_csv(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to a staging folder, preserving existing files."""

    def format_field(name: str, dtype: str) -> Column:
        text = F.col(name).cast("string")
        if dtype == "timestamp_ntz":
            text = F.replace(text, F.lit(" "), F.lit("T"))
        return F.coalesce(
            F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')),
            F.lit(""),
        )

    records = rows.select(
        F.concat_ws(",", *(format_field(*column) for column in rows.dtypes))
    )
    records.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(
        path
    )


def read_staging_text(
    spark: SparkSession, path: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read staging files as string columns, named by position. A record with the wrong field count fails the read."""
    return spark.read.options(**LOSSLESS_CSV_READ_OPTIONS).csv(
        path, schema=", ".join(f"{name} STRING" for name in columns)
    )


def read_staging_csv(
    spark: SparkSession, path: str | list[str], feed: Feed
) -> DataFrame:
    """Read files written by :func:`append_staging_csv` as typed rows. An invalid timestamp fails the read."""
    text = F.col(feed.time_column)
    parse_error = F.when(
        text.isNotNull(),
        F.raise_error(F.concat(F.lit("Unreadable time in a staging file: "), text)),
    )
    return read_staging_text(spark, path, feed.columns).withColumn(
        feed.time_column, F.coalesce(feed.stored_time(), parse_error)
    )


def _assemble_multiline_records(enclosed: DataFrame, n_lines: int) -> DataFrame:
    """Concatenate the lines that share a quote ``pair`` id into one record, keyed by its first line number."""
    return (
        split(enclosed, ["file_id", "pair"], n_rows=n_lines)
        .annotate(first=F.min("line_no"))
        .rows()
        .groupBy(
            "file_id", "pair", F.expr(f"(line_no - first) DIV {MAX_LINES_PER_RECORD}")
        )
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
        .select(
            "file_id",
            F.col("lines.line_no")[0].alias("line_no"),
            F.array_join("lines.text", "\n").alias("text"),
        )
    )


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files of any size as one row per record: ``line_id``, ``file_id``, ``file_name`` and ``line_text``.

    A record ends at the first line break outside quotes. Lines with an odd number of quotes therefore form pairs that
    mark the start and end of a multi-line record. Each line outside such a pair is a complete record.
    """
    files = list_numbered_files(spark, path)
    has_odd_quotes = F.expr(
        """(octet_length(text) - octet_length(replace(text, '"'))) % 2 = 1 AS is_odd"""
    )
    fragments = read_fragments(spark, files, "\n").select(
        "file_id", *FRAGMENT_ORDER, "text", has_odd_quotes
    )
    lines, metrics = materialize_with_metrics(fragments, rows=F.count("*"))
    by_file = split(lines, ["file_id"], FRAGMENT_ORDER, metrics["rows"])
    with_counts = by_file.scan(
        line_no=running_sum(F.lit(1)), n_odd=running_sum("is_odd")
    ).rows()
    pair_id = F.expr("if(is_odd OR n_odd % 2 = 1, (n_odd + 1) DIV 2, NULL) AS pair")
    numbered, metrics = materialize_with_metrics(
        with_counts.select("file_id", "line_no", "text", pair_id),
        enclosed=F.count("pair"),
    )
    delete_materialized(lines)

    records = numbered.filter("pair IS NULL").drop("pair")
    if metrics["enclosed"]:
        # Materialize the assembled multi-line records because callers read the result more than once.
        records = records.union(
            materialize(
                _assemble_multiline_records(
                    numbered.filter("pair IS NOT NULL"), metrics["enclosed"]
                )
            )
        )
    return records.join(build_file_metadata(spark, files), "file_id").selectExpr(
        f"shiftleft(file_id, {_LINE_BITS}) + line_no AS line_id",
        "file_id",
        "file_name",
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS line_text",
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def reject_reason(feed: Feed) -> Column:
    """Return why ``line_text`` is rejected (``missing``, ``quote``, ``width`` or ``time``), or null if it is valid."""
    line = F.col("line_text")
    time_field = F.regexp_extract(
        line, rf"\A{_CSV_FIELD_PATTERN},({_CSV_FIELD_PATTERN})", 1
    )
    unquoted_time = F.regexp_extract(
        line, rf'\A{_CSV_FIELD_PATTERN},("?)([^",]*+)\1(?:,|\z)', 2
    )
    is_invalid_time = parse_wall_clock(unquoted_time).isNull() & (time_field != "")
    return (
        F.when(
            line.rlike(
                rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(feed.columns) - 1}}}\z"
            ),
            F.when(is_invalid_time, "time"),
        )
        .when(line.isNull(), "missing")
        .when(
            line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"), "width"
        )
        .otherwise("quote")
    )


def find_bad_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid records that cause their file to be rejected, each with its ``reason``."""
    return lines.withColumn("reason", reject_reason(feed)).filter("reason IS NOT NULL")


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse valid records into typed columns, keeping their ``line_id`` and ``file_id``."""
    fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
    )
    string_columns = (
        _unquote(F.get("fields", index)).alias(name)
        for index, name in enumerate(feed.columns)
    )
    return (
        lines.withColumn("fields", fields)
        .select("line_id", "file_id", *string_columns)
        .withColumn(feed.time_column, feed.stored_time())
    )


def scan_staging_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a folder of staging files of any size as typed rows. An invalid record fails the read."""
    lines = read_delivery_files(spark, path)
    if reject := find_bad_records(lines, feed).first():
        raise ValueError(
            f"Line {reject['line_id'] % 2**_LINE_BITS} of {reject['file_name']} has a bad {reject['reason']}"
        )
    return parse_records(lines, feed).select(*feed.columns)


def _with_ledger_keys(lines: DataFrame, ledger: Ledger) -> DataFrame:
    """Add the ledger's key columns. For raw files, also offset ``file_id`` to continue from earlier loads."""
    if "file_name" in lines.columns:
        file_id = (
            F.col("file_id")
            + ledger.entries().agg(F.zeroifnull(F.max("file_id"))).first()[0]
        )
        line_no = F.col("line_id") % 2**_LINE_BITS
        key_columns = {
            "place": line_no,
            "file_id": file_id,
            "line_id": F.shiftleft(file_id, _LINE_BITS) + line_no,
        }
    else:
        key_columns = {
            "place": F.col("line_id"),
            "file_name": F.col("file_id").cast("string"),
        }
    return lines.withColumns(key_columns).withColumn(
        "digest", F.xxhash64("place", "line_text")
    )


def load_delivery(
    workspace: Workspace, lines: DataFrame, feed: Feed, name: str
) -> DataFrame:
    """Append every new file with no invalid records to the table ``name``, and return the full table.

    Invalid records go to ``<name>_rejects``. All records from their files are quarantined in ``<name>_failed_files``
    so they can be fixed and redelivered. See :mod:`sojourn.sources.ledger` for how new files are detected.
    """
    ledger = Ledger(workspace, name)

    def write_parts(part: str, new_rows: DataFrame) -> None:
        rejected = new_rows.filter("NOT accepted").select(
            "line_id", "file_id", "file_name", "line_text"
        )
        quarantined = workspace.write_part(f"{name}_failed_files", part, rejected)
        if not workspace.write_part(
            f"{name}_rejects", part, find_bad_records(quarantined, feed)
        ).isEmpty():
            logger.warning(
                "Some files were not loaded; the reasons are in %s.%s_rejects",
                workspace.database,
                name,
            )
        workspace.write_part(
            name, part, parse_records(new_rows.filter("accepted"), feed)
        )

    ledger.take_in(
        _with_ledger_keys(lines, ledger),
        write_parts,
        is_bad=reject_reason(feed).isNotNull(),
    )
    for table in (f"{name}_failed_files", f"{name}_rejects"):
        workspace.publish_parts(table, ledger.parts())
    return workspace.publish_parts(name, ledger.parts())
