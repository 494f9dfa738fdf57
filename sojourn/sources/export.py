"""CSV export of the report for spreadsheets: a header row, with semicolons and Windows-1251 by default."""

from __future__ import annotations

import codecs
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.times import format_duration
from sojourn.operators.report import DURATION_NAMES, REPORT_COLUMNS
from sojourn.runtime import SharedPath, session_settings, small_splits
from sojourn.sources.staging import LOSSLESS_CSV_READ_OPTIONS
from sojourn.sources.workspace import Workspace

EXPORT_COLUMNS = tuple(DURATION_NAMES.get(name, name) for name in REPORT_COLUMNS)

# Columns that may contain non-ASCII characters.
_FREE_TEXT_COLUMNS = ("issue_key", "person_name", "status", "minstr_stat", "work_stat")

# Without this setting Spark accepts only Unicode encodings, ASCII and Latin-1.
_JAVA_CHARSETS_CONF = {"spark.sql.legacy.javaCharsets": "true"}


class UnencodableRowError(ValueError):
    """Raised by a strict export when a row contains a character that the target encoding cannot represent."""


@dataclass(frozen=True)
class Dialect:
    """CSV field separator and encoding. The encoding must be UTF-8 or a single-byte code page."""

    separator: str = ";"
    encoding: str = "windows-1251"

    @property
    def name(self) -> str:
        """The export name suffix for this dialect, so exports in different dialects do not collide."""
        if self == Dialect():
            return "csv"
        return f"csv_{codecs.lookup(self.encoding).name.replace('-', '')}_{self.separator.encode().hex()}"

    def lacks_a_character_of(self, text: Column) -> Column:
        if codecs.lookup(self.encoding).name == "utf-8":
            return F.lit(False)
        code_points = sorted(
            map(ord, bytes(range(256)).decode(self.encoding, errors="ignore"))
        )
        range_starts = [code for code in code_points if code - 1 not in code_points]
        range_ends = [code for code in code_points if code + 1 not in code_points]
        # Java regexes match a single-range character class much faster than a multi-range one, so use one alternative per range.
        ranges_widest_first = sorted(
            zip(range_starts, range_ends), key=lambda bounds: bounds[0] - bounds[1]
        )
        encodable_pattern = "|".join(
            rf"[\x{{{first:x}}}-\x{{{last:x}}}]++"
            for first, last in ranges_widest_first
        )
        return ~text.rlike(rf"\A(?:{encodable_pattern})*+\z")


def format_for_export(report: DataFrame, *extra_columns: str) -> DataFrame:
    """Apply the published column names and format dates and durations as strings."""
    formatted_columns = {name: format_duration(name) for name in DURATION_NAMES}
    formatted_columns["close_date"] = F.col("close_date").cast("string")
    return (
        report.withColumns(formatted_columns)
        .withColumnsRenamed(DURATION_NAMES)
        .select(*EXPORT_COLUMNS, *extra_columns)
    )


def _input_block_id() -> Column:
    """Return an identifier for the file split that a row was read from."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias(
        "block"
    )


def _blocks_in_id_order(report: DataFrame) -> list[int] | None:
    """Return a saved report's blocks (one per file split) sorted by row id range, or ``None`` if ranges overlap."""
    id_ranges = (
        report.groupBy(_input_block_id())
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .collect()
    )
    id_ranges.sort(key=lambda id_range: (id_range["first"], id_range["last"]))
    is_ordered = all(
        previous["last"] <= current["first"]
        for previous, current in pairwise(id_ranges)
    )
    return [id_range["block"] for id_range in id_ranges] if is_ordered else None


def _write_csv(
    rows: DataFrame, path: str, dialect: Dialect, *partitioned_by: str
) -> None:
    with session_settings(rows.sparkSession, _JAVA_CHARSETS_CONF):
        format_for_export(rows, *partitioned_by).write.partitionBy(*partitioned_by).csv(
            path,
            header=True,
            sep=dialect.separator,
            encoding=dialect.encoding,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def _write_in_id_order(
    report: DataFrame, row_filter: Column, path: str, dialect: Dialect
) -> None:
    """Write each block of a saved report from the task that reads it, then rename the files to sort in id order.

    Reports are saved in id order, so no shuffle is needed. Other tables fall back to a global sort.
    """
    spark = report.sparkSession
    blocks = _blocks_in_id_order(report)
    if not blocks:
        return _write_csv(report.filter(row_filter).orderBy("id"), path, dialect)
    rows = (
        report.select("*", _input_block_id())
        .filter(row_filter)
        .sortWithinPartitions("block", "id")
    )
    _write_csv(rows, f"{path}/_blocks", dialect, "block")
    block_indexes = {f"block={block}": index for index, block in enumerate(blocks)}
    for file in SharedPath(spark, f"{path}/_blocks").glob("block=*/part-*"):
        *_, block, name = file.split("/")
        numbered_name = name.replace("part", f"part-{block_indexes[block]:08d}", 1)
        SharedPath(spark, file).move_to(SharedPath(spark, f"{path}/{numbered_name}"))


def export_report(
    workspace: Workspace, table: str, dialect: Dialect = Dialect(), strict: bool = False
) -> str:
    """Export a saved report to ``<table>_csv`` and return the output directory. File names sort in id order.

    Spark would replace unencodable characters with question marks, so affected rows are quarantined in the table
    ``<table>_csv_unencodable`` instead. With ``strict``, any such row fails the export before CSV files are written.
    """
    report = workspace.table(table)
    is_unencodable = dialect.lacks_a_character_of(F.concat_ws("", *_FREE_TEXT_COLUMNS))
    quarantined = workspace.ensure_table(
        f"{table}_{dialect.name}_unencodable", lambda: report.filter(is_unencodable)
    )
    unencodable_row = quarantined.select("id").first()
    if strict and unencodable_row:
        raise UnencodableRowError(
            f"Row {unencodable_row['id']} of {table} has a character that {dialect.encoding} lacks"
        )

    row_filter = ~is_unencodable if unencodable_row else F.lit(True)
    with small_splits(workspace.spark):
        return workspace.step(
            f"{table}_{dialect.name}",
            lambda path: _write_in_id_order(report, row_filter, path, dialect),
        )


def read_export(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read exported CSV files into a DataFrame.

    Files are read as Latin-1 to preserve the raw bytes, then decoded by an expression. A scan would resolve
    the encoding lazily at execution time, after the setting that enables it has been reverted.
    """
    schema = ", ".join(
        ["id BIGINT", *(f"{name} STRING" for name in EXPORT_COLUMNS[1:])]
    )
    reader = spark.read.options(
        **LOSSLESS_CSV_READ_OPTIONS,
        header=True,
        enforceSchema=False,
        encoding="iso-8859-1",
    )
    raw = reader.csv(path, schema=schema, sep=dialect.separator)
    with session_settings(spark, _JAVA_CHARSETS_CONF):
        return raw.withColumns(
            {
                name: F.decode(F.encode(name, "iso-8859-1"), dialect.encoding)
                for name in _FREE_TEXT_COLUMNS
            }
        )
