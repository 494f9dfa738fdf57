"""Spark session utilities: shared scratch storage, lineage truncation and size-checked broadcasts."""

from __future__ import annotations

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sojourn.config import get_setting

_SCRATCH_NAME = f"sojourn-{uuid.uuid4().hex}"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

BROADCAST_ROW_LIMIT = 100_000
MAX_SPLIT_BYTES = 16 * 2**20

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


class FileEntry(NamedTuple):
    name: str
    path: str
    size: int
    modified_millis: int


class SharedPath:
    """A path on any file system accessible through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match ``pattern``."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return sorted(status.getPath().toString() for status in statuses or ())

    def files(self) -> list[FileEntry]:
        """List the files directly in this directory, or the path itself if it is a file."""
        entries = (
            (status.getPath(), status)
            for status in self._files.listStatus(self._path)
            if status.isFile()
        )
        return [
            FileEntry(
                path.getName(), path.toString(), s.getLen(), s.getModificationTime()
            )
            for path, s in entries
        ]

    def touch(self, content: bytes = b"") -> None:
        """Create this file with ``content``. Fails if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"Could not move {self._path.toString()} to {target._path.toString()}"
            )

    def make_temporary(self) -> None:
        """Create this directory and mark it for deletion on application exit. No-op if it already exists."""
        if not self.exists() and self._files.mkdirs(self._path):
            self._files.deleteOnExit(self._path)

    def _remove(self) -> None:
        self._files.delete(self._path, True)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession) -> str:
    """An unused path below ``spark.checkpoint.dir``. What is written there lasts as long as the application."""
    root = f"{_get_scratch_root(spark).rstrip('/')}/{_SCRATCH_NAME}"
    SharedPath(spark, root).make_temporary()
    return f"{root}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back, truncating the lineage.

    Unlike caching, this survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_paths:
            SharedPath(df.sparkSession, _materialized_paths.pop(df))._remove()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext, so Python tasks can run on executors without it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_path = SharedPath(spark, f"{scratch_path(spark)}.zip")
    archive_path.touch(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.qualified())
    _contexts_with_package.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows`` via Arrow, so reading it does not start Python workers."""
    target_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(target_schema.names, row)) for row in rows], target_schema
    )
    # Without an explicit schema, Spark would interpret naive timestamps in the session time zone.
    return spark.createDataFrame(table, StructType.fromDDL(schema))


def is_small(rows: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Return whether there are at most ``limit`` rows, without running a full count."""
    return len(rows.select(F.lit(0)).take(limit + 1)) <= limit


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add a broadcast hint if there are at most ``limit`` rows. Larger inputs fall back to a shuffle join."""
    return F.broadcast(rows) if is_small(rows, limit) else rows


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without predicate pushdown.

    Spark would inline their expressions into a plain filter once per reference. A generator blocks that rewrite.
    """
    return (
        rows.withColumn("_kept", F.expr(f"explode(array({condition}))"))
        .where("_kept")
        .drop("_kept")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _max_split_size(spark: SparkSession) -> str:
    return min(
        spark.conf.get(_MAX_PARTITION_BYTES_KEY),
        get_setting(spark, "maxSplitBytes", str(MAX_SPLIT_BYTES)),
        key=_parse_byte_size,
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Give a task at most ``spark.sojourn.maxSplitBytes`` of files for the length of a ``with`` block.

    This is for tasks that sort what they read, since rows take many times their size on disk.
    """
    with session_settings(spark, {_MAX_PARTITION_BYTES_KEY: _max_split_size(spark)}):
        yield


def read_in_small_splits(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table of which a task gets at most ``spark.sojourn.maxSplitBytes``, whenever it comes to be read.

    A task that feeds a wide shuffle buffers all its rows, uncompressed. Files are split by the settings of the
    session that opened them, so a large table is opened in a copy of the session and the caller's stays as it is.
    """
    df = spark.read.schema(schema).parquet(path)
    max_split_size = _max_split_size(spark)
    if max_split_size == spark.conf.get(_MAX_PARTITION_BYTES_KEY) or SharedPath(
        spark, path
    ).size() <= _parse_byte_size(max_split_size):
        return df
    read_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | {_MAX_PARTITION_BYTES_KEY: max_split_size}
    ).items() - read_session.conf.getAll.items():
        # Spark rejects changes to static, application-level settings.
        with suppress(AnalysisException):
            read_session.conf.set(name, value)
    # A union inherits the session of its left input, which binds the result to the caller's session.
    return df.limit(0).union(read_session.read.schema(schema).parquet(path))
