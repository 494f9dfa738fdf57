"""Output storage that lets a job be stopped and resumed at any point.

Every write goes to its own folder and is committed only once Spark has created the ``_SUCCESS`` marker there.
Writes are therefore atomic for readers, and a restart skips those already committed.
Nothing is overwritten or deleted, so the protocol needs no atomic rename and works on object stores.
Only one job at a time may write to a given name.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.config import get_setting
from sojourn.runtime import SharedPath, scratch_path

logger = logging.getLogger(__name__)

Writer = Callable[[str], None]

_SUCCESS_MARKER = "_SUCCESS"
_PUBLISHED = "_PUBLISHED"


class TableExistsError(RuntimeError):
    """Raised when an operation conflicts with an existing table."""


class StepFailedError(RuntimeError):
    """Raised when a write fails. Earlier commits are preserved, and a restart resumes from the failed write."""


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _list_committed_folders(
    spark: SparkSession, parent: str, pattern: str, marker: str = _SUCCESS_MARKER
) -> list[str]:
    return [
        path.removesuffix(f"/{marker}")
        for path in SharedPath(spark, parent).glob(f"{pattern}/{marker}")
    ]


class CommitLog:
    """A sequence of numbered commits under one folder. New commit folder names end in ``suffix``."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str = "") -> None:
        self.spark = spark
        self.folder = folder
        self.suffix = suffix

    def finished(self) -> dict[int, str]:
        """Return the path of each committed write, keyed by version."""
        paths = _list_committed_folders(self.spark, self.folder, "*")
        return {int(path.rpartition("/")[2].partition("-")[0]): path for path in paths}

    def next_number(self) -> int:
        return max(self.finished(), default=-1) + 1

    def write(self, version: int, writer: Writer) -> str:
        """Run ``writer`` on a new folder unless ``version`` is already committed. Return the commit's path."""
        if committed_path := self.finished().get(version):
            logger.warning("Keeping %s, which an earlier run finished", committed_path)
            return committed_path
        path = f"{self.folder}/{version:08d}-{uuid.uuid4().hex[:12]}{self.suffix}"
        try:
            writer(path)
        except Exception as error:
            raise StepFailedError(f"Could not write {self.folder}: {error}") from error
        marker = SharedPath(self.spark, f"{path}/{_SUCCESS_MARKER}")
        if not marker.exists():
            marker.touch()
        return path


class Workspace:
    """Manages the files and tables of one run.

    Without a ``root``, they are written to scratch space and last only as long as the application.
    Tables are registered in the catalog, in the database set by ``spark.sojourn.database`` or, by default, in
    one derived from the root. If ``source`` is set, a job resumes only from output built from the same source.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, source: str = ""
    ) -> None:
        if root and set(str(root)) & set("*?[]{}"):
            raise ValueError(
                f"Spark would read {root} as a pattern; choose a folder without wildcard characters"
            )
        self.spark = spark
        self.root = SharedPath(spark, str(root or scratch_path(spark))).qualified()
        self.source = source
        self.database = get_setting(spark, "database", f"sojourn_{_digest(self.root)}")
        self._part_schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def step(self, name: str, writer: Writer) -> str:
        """Write the output ``name`` unless it is already committed. Return its folder."""
        self.check_source(name)
        return self._commits(name).write(0, writer)

    def add_parts(self, name: str, writers: Mapping[str, Writer]) -> list[str]:
        """Append named parts to a dataset, skipping existing ones. Return the folders of all parts."""
        for part, writer in writers.items():
            if not self.has(f"{name}/{part}"):
                self.step(f"{name}/{part}", writer)
        return _list_committed_folders(self.spark, self.path(name), "*/*")

    def write_part(self, name: str, part: str, df: DataFrame) -> DataFrame:
        """Write one part of a table and return its rows. Readers cannot see it until :meth:`publish_parts`."""
        self.check_source(name)
        stored = self.spark.read.schema(df.schema).parquet(
            self.step(f"{name}/{part}", df.write.parquet)
        )
        self._part_schemas[name] = stored.schema
        return stored

    def publish_parts(self, name: str, parts: Sequence[str]) -> DataFrame:
        """Publish stored parts as ``load`` partitions of the table ``name``. Return the table without that column."""
        published = self._published_parts(name)
        if not published:
            self._check_unclaimed(name)
        for part in set(parts) - set(published):
            SharedPath(
                self.spark, f"{self._current_path(f'{name}/{part}')}/{_PUBLISHED}"
            ).touch()
        return self.table(name).drop("load")

    def has(self, name: str) -> bool:
        return bool(self._commits(name).finished())

    def version(self, name: str) -> int:
        """Return the table's current zero-based version, or -1 if it does not exist."""
        return self._commits(name).next_number() - 1

    def table(self, name: str) -> DataFrame:
        """Read a workspace table by its unqualified name, or any catalog table as ``database.table``."""
        if "." in name:
            return self.spark.table(name)
        if parts := self._published_parts(name):
            return self.spark.table(self._register_parts(name, parts))
        return self.spark.table(self.register(name, self._current_path(name)))

    def register(self, name: str, path: str, schema: StructType | None = None) -> str:
        """Register the Parquet files at ``path`` as the catalog table ``name``. Return its qualified name."""
        qualified_name = self._qualified(name)
        path = SharedPath(self.spark, path).qualified()
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION :path", {"path": path}
            )
        else:
            self._ensure_database()
            self.spark.catalog.createTable(
                qualified_name, path=path, source="parquet", schema=schema
            )
        return qualified_name

    def check_source(self, name: str) -> None:
        """Raise if ``name`` was committed from a different source, so that the job does not resume from it."""
        if (
            self.source
            and self.has(name)
            and not self._current_path(name).endswith(_digest(self.source))
        ):
            raise TableExistsError(
                f"{self.path(name)} was made from another source than {self.source}"
            )

    def create_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save a new table and return it. Raise if it already exists."""
        if self.has(name):
            raise TableExistsError(f"The table {name} already exists in {self.root}")
        return self.replace_table(name, df)

    def ensure_table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table if it is already committed; otherwise create it from the result of ``build``."""
        if self.has(name):
            self.check_source(name)
            logger.warning("Keeping the table %s, which an earlier run finished", name)
            return self.table(name)
        return self.replace_table(name, build())

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as the table's next version. It may read from the table itself but must keep the same columns."""
        return self.spark.table(self._publish(name, df.write.parquet, df.schema))

    def adopt_table(self, name: str, folder: str, schema: StructType) -> None:
        """Move a folder of Parquet files written by this run into place as the table's next version."""
        self._publish(
            name,
            lambda path: SharedPath(self.spark, folder).move_to(
                SharedPath(self.spark, path)
            ),
            schema,
        )

    def read_together(self, names: Sequence[str], schema: str) -> DataFrame:
        """Read several tables with the same schema in one scan, adding each row's source ``table_name``."""
        if not names:
            return self.spark.createDataFrame([], f"table_name STRING, {schema}")
        df = self.spark.read.schema(schema).parquet(*map(self._current_path, names))
        return df.select(
            F.expr("split_part(_metadata.file_path, '/', -3)").alias("table_name"), "*"
        )

    def _commits(self, name: str) -> CommitLog:
        return CommitLog(
            self.spark, self.path(name), self.source and f"-{_digest(self.source)}"
        )

    def _current_path(self, name: str) -> str:
        versions = self._commits(name).finished()
        if not versions:
            raise FileNotFoundError(f"There is no finished table {name} in {self.root}")
        return versions[max(versions)]

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _publish(self, name: str, writer: Writer, schema: StructType) -> str:
        commits = self._commits(name)
        version = commits.next_number()
        if version == 0:
            self._check_unclaimed(name)
        return self.register(name, commits.write(version, writer), schema)

    def _check_unclaimed(self, name: str) -> None:
        if self.spark.catalog.tableExists(self._qualified(name)):
            raise TableExistsError(
                f"The catalog already has a table {self._qualified(name)}, stored elsewhere"
            )

    def _ensure_database(self) -> None:
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(
                f"CREATE DATABASE `{self.database}` LOCATION :path", {"path": self.root}
            )

    def _published_parts(self, name: str) -> dict[str, str]:
        folders = _list_committed_folders(
            self.spark, self.path(name), "*/*", _PUBLISHED
        )
        return {folder.split("/")[-2]: folder for folder in folders}

    def _register_parts(self, name: str, parts: dict[str, str]) -> str:
        qualified_name = self._qualified(name)
        if not self.spark.catalog.tableExists(qualified_name):
            self._ensure_database()
            schema = (
                self._part_schemas.get(name)
                or self.spark.read.parquet(*parts.values()).schema
            )
            table_ddl = f"({schema.toDDL()}) USING parquet PARTITIONED BY (load STRING)"
            self.spark.sql(
                f"CREATE TABLE {qualified_name} {table_ddl} LOCATION :path",
                {"path": self.path(name)},
            )
        partitions = " ".join(
            f"PARTITION (load = '{part}') LOCATION :part_{part}" for part in parts
        )
        locations = {f"part_{part}": folder for part, folder in parts.items()}
        self.spark.sql(
            f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {partitions}", locations
        )
        return qualified_name
