"""Incrementally updated Parquet tables.

Each batch writes only its own rows to a numbered Parquet directory, so write cost scales with batch size rather
than table size. Writes are idempotent per batch number, so replaying a batch is safe.

Reads can be pruned. A table may be bucketed on the key column ``by``, and may record a per-batch high watermark of
the numeric expression ``high``, such as a time. Reading with ``keys`` scans only the matching buckets, and reading
with ``since`` scans only the batches whose watermark is at least that value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.config import get_setting
from sojourn.operators.groups import compute_task_count
from sojourn.operators.selection import of_issues_in
from sojourn.runtime import SharedPath
from sojourn.sources.workspace import CommitLog, Workspace

DEFAULT_BUCKETS = 16

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def _bucket(key: str, n_buckets: int) -> Column:
    """Hash each range of 1,000 consecutive issue numbers to one bucket, since they tend to be active at the same time."""
    return F.pmod(
        F.xxhash64(F.regexp_replace(key, r"(-\d*?)\d{1,3}\z", "$1")), n_buckets
    )


class AppendTable:
    """An append-only table."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        by: str | None = None,
        high: Column | None = None,
    ) -> None:
        self.spark = workspace.spark
        self.name = name
        self.schema = schema
        self.commits = CommitLog(self.spark, workspace.path(name))
        self._by = by
        self._high = high

    def next_number(self) -> int:
        """Return the batch number following the last committed batch."""
        return self.commits.next_number()

    def write(self, batch_number: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_number``. No-op if that batch is already committed."""
        self.commits.write(batch_number, lambda path: self._store(df, path))

    def batch(self, batch_number: int) -> DataFrame:
        return self.read(batch_number, batch_number)

    def high_mark(self, last: int | None = None) -> int | None:
        """Return the high watermark across all batches, or those up to ``last``, without scanning any data."""
        return max(self._marks(self._folders(0, last)).values(), default=None)

    def read(
        self,
        first: int = 0,
        last: int | None = None,
        keys: DataFrame | None = None,
        since: int | None = None,
    ) -> DataFrame:
        """Read all batches, or those from ``first`` to ``last`` inclusive.

        ``keys`` and ``since`` only prune the scan: the result has all matching rows and usually non-matching ones too.
        """
        batch_dirs = self._folders(first, last)
        if since is not None:
            batch_dirs = [
                batch_dir
                for batch_dir, watermark in self._marks(batch_dirs).items()
                if watermark >= since
            ]
        return self._scan(
            batch_dirs if keys is None else self._buckets_of(keys, batch_dirs)
        )

    def _store(self, df: DataFrame, path: str) -> None:
        writer = df.write
        if self._by:
            n_buckets = int(get_setting(self.spark, "buckets", str(DEFAULT_BUCKETS)))
            bucket_column = f"bucket_of_{n_buckets}"
            writer = (
                df.withColumn(bucket_column, _bucket(self._by, n_buckets))
                .hint("rebalance", bucket_column)
                .write.partitionBy(bucket_column)
            )
        writer.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
        if (
            self._high is not None
            and (watermark := self._scan([path]).agg(F.max(self._high)).first()[0])
            is not None
        ):
            SharedPath(self.spark, f"{path}/_high_{watermark}").touch()

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _folders(self, first: int, last: int | None) -> list[str]:
        batches = self.commits.finished().items()
        return [
            path
            for batch_number, path in batches
            if first <= batch_number and (last is None or batch_number <= last)
        ]

    def _named_below(
        self, batch_dirs: Sequence[str], prefix: str
    ) -> list[tuple[str, str]]:
        """Return ``(directory, name suffix)`` for each entry in ``batch_dirs`` whose name starts with ``prefix``."""
        selected_dirs = set(batch_dirs)
        paths = SharedPath(self.spark, self.commits.folder).glob(f"*/{prefix}*")
        return [
            (batch_dir, suffix)
            for batch_dir, _, suffix in (p.rpartition(f"/{prefix}") for p in paths)
            if batch_dir in selected_dirs
        ]

    def _marks(self, batch_dirs: Sequence[str]) -> dict[str, int]:
        return {
            batch_dir: int(watermark)
            for batch_dir, watermark in self._named_below(batch_dirs, "_high_")
        }

    def _buckets_of(self, keys: DataFrame, batch_dirs: Sequence[str]) -> list[str]:
        """Return the bucket paths for ``keys``. The bucket count is stored per batch, so it can be raised as a table grows."""
        buckets = self._named_below(batch_dirs, "bucket_of_")
        matching_buckets = {
            f"{n_buckets}={bucket}"
            for n_buckets in {int(name.partition("=")[0]) for _, name in buckets}
            for (bucket,) in keys.select(_bucket(self._by, n_buckets))
            .distinct()
            .collect()
        }
        return [
            f"{batch_dir}/bucket_of_{name}"
            for batch_dir, name in buckets
            if name in matching_buckets
        ]


class KeyedTable:
    """A table with one row per key, stored as a log of upserts with last-write-wins semantics.

    A full snapshot is written every ``snapshot_every`` batches, which bounds the number of batches
    that a read has to merge.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 64,
        by: str | None = None,
        high: Column | None = None,
    ) -> None:
        storage_schema = f"{schema}, _batch BIGINT, _present BOOLEAN"
        self.name = name
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self._upserts = AppendTable(
            workspace, f"{name}/upserts", storage_schema, by, high
        )
        self._snapshots = AppendTable(
            workspace, f"{name}/snapshots", storage_schema, by, high
        )
        self._snapshot_every = snapshot_every

    def next_number(self) -> int:
        """Return the batch number following the last committed batch."""
        return self._upserts.next_number()

    def write(
        self, batch_number: int, df: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        """Atomically delete ``deleted_keys`` and then upsert ``df``, as batch ``batch_number``."""
        changes = df.withColumn("_present", F.lit(True))
        if deleted_keys is not None:
            changes = changes.unionByName(
                deleted_keys.withColumn("_present", F.lit(False)),
                allowMissingColumns=True,
            )
        batch_column = F.lit(batch_number).cast("long")
        self._upserts.write(batch_number, changes.withColumn("_batch", batch_column))
        if batch_number > 0 and batch_number % self._snapshot_every == 0:
            self._snapshots.write(
                batch_number,
                self.read().withColumns(
                    {"_batch": batch_column, "_present": F.lit(True)}
                ),
            )

    def batch(self, batch_number: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return (
            self._upserts.batch(batch_number)
            .filter("_present")
            .drop("_batch", "_present")
        )

    def high_mark(self) -> int | None:
        """Return the high watermark across all rows ever written."""
        return self._upserts.high_mark()

    def versions(
        self, keys: DataFrame | None = None, since: int | None = None
    ) -> DataFrame:
        """Return all row versions from the latest snapshot onward, including superseded ones, with ``_batch`` and ``_present``."""
        snapshot_number = self._snapshots.next_number() - 1
        upserts = self._upserts.read(snapshot_number + 1, None, keys, since)
        return (
            upserts
            if snapshot_number < 0
            else upserts.unionByName(
                self._snapshots.read(snapshot_number, snapshot_number, keys, since)
            )
        )

    def read(
        self,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        keys: DataFrame | None = None,
        since: int | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally applying ``prefilter`` to :meth:`versions` before the shuffle.

        If ``prefilter`` keeps any version of a key, it must keep the latest, and it may keep only rows that match
        ``keys`` and ``since``. Without it, the base rows (the latest snapshot, or batch 0) are only anti-joined against
        the keys changed in later batches, which avoids a shuffle as long as there are few such keys.
        """
        versions = self.versions(keys, since)
        if prefilter:
            return self._latest(prefilter(versions))
        is_base = F.col("_batch") == max(self._snapshots.next_number() - 1, 0)
        join_key = F.struct(*self.key).alias("_key")
        changes = versions.filter(~is_base)
        base = versions.filter(is_base & F.col("_present")).select("*", join_key)
        changed_keys = changes.select(join_key)
        if n_tasks := compute_task_count(versions.sparkSession, versions.count()):
            changed_keys = changed_keys.repartition(n_tasks, "_key")
            changes = changes.repartition(n_tasks, *self.key)
        return (
            base.join(changed_keys, "_key", "left_anti")
            .select(self.columns)
            .union(self._latest(changes))
        )

    def of_issues_in(self, issues: DataFrame) -> DataFrame:
        """Return the current rows for the issues in ``issues``. The table must be partitioned by issue."""
        return self.read(lambda versions: of_issues_in(versions, issues), keys=issues)

    def _latest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in self.key]
        latest_version = F.max_by(
            F.struct("_present", *value_columns), F.struct("_batch", "_present")
        ).alias("row")
        current = versions.groupBy(*self.key).agg(latest_version).filter("row._present")
        return current.select(*self.key, "row.*").select(self.columns)


def is_delivery_pending(delivery_number: int, expected_number: int) -> bool:
    """Return whether a delivery has yet to be applied. Raises ``ValueError`` if its number is below 1 or leaves a gap."""
    if not 1 <= delivery_number <= expected_number:
        raise ValueError(
            f"The next delivery is number {expected_number}, not number {delivery_number}"
        )
    return delivery_number == expected_number
