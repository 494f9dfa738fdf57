"""Access to a helpdesk's source tables and the derived views shared by most jobs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sojourn import schemas
from sojourn.config import Schedule, Workflow, get_setting
from sojourn.functions.holidays import builtin_overrides_table
from sojourn.functions.worktime import WorkCalendar, read_overrides
from sojourn.operators import periods
from sojourn.operators.groups import SkewedGroups
from sojourn.runtime import SharedPath, read_in_small_splits
from sojourn.sources.dumps import parse_response_files
from sojourn.sources.files import list_numbered_files
from sojourn.sources.responses import parse_responses
from sojourn.sources.staging import read_delivery_files


class Helpdesk:
    """Reader for the tables under ``data_dir``, each a Parquet file or directory named ``<table>.parquet``.

    Responses and deliveries may instead be directories of raw files, named ``search_responses``,
    ``transition_lines`` and ``creation_lines``. If ``calendar_overrides`` is missing, the built-in holidays apply.
    Tables are loaded lazily on first access.

    Any table can be read from the catalog instead by giving its catalog name in ``tables`` or in the setting
    ``spark.sojourn.table.<table>``. Catalog tables keep their own column types.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.workflow = Workflow.from_session(spark)
        self._tables = dict(tables or {})

    def catalog_name(self, table: str) -> str | None:
        return self._tables.get(table) or get_setting(
            self.spark, f"table.{table}", None
        )

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def has(self, table: str) -> bool:
        return (
            bool(self.catalog_name(table))
            or SharedPath(self.spark, self.path(table)).exists()
        )

    @cached_property
    def log(self) -> DataFrame:
        """The status changes loaded so far. ``seq`` is their ingestion order."""
        return self._read("status_log", schemas.STATUS_LOG)

    @cached_property
    def creations(self) -> DataFrame:
        """The creation timestamps loaded so far. An issue may have zero or more rows."""
        return self._read("issue_creations", schemas.ISSUE_CREATIONS)

    @cached_property
    def issues(self) -> DataFrame:
        """The tracker's nested issue records, one row per issue."""
        return self._read("tracker_issues", schemas.TRACKER_ISSUES)

    @cached_property
    def classes(self) -> DataFrame:
        """The manually maintained mapping of ``from - to`` transition labels to classes."""
        return self._read("status_classes", schemas.STATUS_CLASSES)

    @cached_property
    def responses(self) -> DataFrame:
        """The table of saved search responses, one row per file."""
        return self._read("search_responses", schemas.SEARCH_RESPONSES)

    @cached_property
    def parsed_responses(self) -> DataFrame:
        """The documents parsed from the search responses table, falling back to raw files."""
        if self.has("search_responses"):
            return parse_responses(self.responses)
        return parse_response_files(
            self.spark,
            list_numbered_files(self.spark, self._raw_folder("search_responses")),
        )

    @cached_property
    def register(self) -> DataFrame:
        """The component and priority of every issue, including archived issues and those in the second tracker."""
        return self._read("issue_register", schemas.ISSUE_REGISTER)

    @cached_property
    def branch_log(self) -> DataFrame:
        """The status changes for projects in the second tracker."""
        return self._read("branch_log", schemas.STATUS_LOG)

    @cached_property
    def branch_creations(self) -> DataFrame:
        return self._read("branch_creations", schemas.ISSUE_CREATIONS)

    @cached_property
    def transition_lines(self) -> DataFrame:
        """The incoming staging records for status changes."""
        return self._delivery("transition_lines")

    @cached_property
    def creation_lines(self) -> DataFrame:
        """The incoming staging records for creation timestamps."""
        return self._delivery("creation_lines")

    @cached_property
    def overrides_table(self) -> DataFrame:
        """The calendar overrides to the standard working week, one row per date."""
        if self.has("calendar_overrides"):
            return self._read("calendar_overrides", schemas.CALENDAR_OVERRIDES)
        return builtin_overrides_table(self.spark)

    @cached_property
    def overrides(self) -> dict[date, bool]:
        return read_overrides(self.overrides_table)

    @cached_property
    def calendar(self) -> WorkCalendar:
        return WorkCalendar(self.overrides, Schedule.from_session(self.spark))

    def periods(self) -> DataFrame:
        """Return each log row with the period that ends at that row."""
        return periods.log_periods(self.log, self.creations, self.workflow)

    def moves(self) -> SkewedGroups:
        """Return each issue's deduplicated, timestamped status changes in order."""
        return periods.moves(self.log)

    def stays(self) -> SkewedGroups:
        """Return each issue's status intervals with their durations."""
        return periods.stays(self.log, self.creations, self.calendar, self.workflow)

    def _read(self, table: str, schema: str) -> DataFrame:
        if name := self.catalog_name(table):
            return self.spark.table(name).select(StructType.fromDDL(schema).names)
        if not self.has(table):
            raise FileNotFoundError(
                f"The job needs the table {self.path(table)}, which does not exist"
            )
        if schema == schemas.STATUS_LOG:
            return read_in_small_splits(self.spark, self.path(table), schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _delivery(self, table: str) -> DataFrame:
        if self.has(table):
            return self._read(table, schemas.STAGING_LINES)
        return read_delivery_files(self.spark, self._raw_folder(table))

    def _raw_folder(self, table: str) -> str:
        folder = f"{self.data_dir}/{table}"
        if not SharedPath(self.spark, folder).exists():
            raise FileNotFoundError(
                f"The job needs the table {self.path(table)} or raw files in {folder}"
            )
        return folder
