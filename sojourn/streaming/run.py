"""Helpers for reading tables as streams and writing streams to tables with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.config import get_setting
from sojourn.helpdesk import Helpdesk
from sojourn.runtime import SharedPath, session_settings
from sojourn.sources.journal import AppendTable, KeyedTable
from sojourn.sources.workspace import Workspace

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 16 * 2**30

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that the session has not set.

    State never expires, so it must be stored on disk rather than on the heap. State partitions are never
    coalesced or split, so the default is one per core.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    Rows are first deduplicated within each input partition, so a heavily duplicated row does not overload one task.
    """
    return (
        stream_df.withColumn("salt", F.spark_partition_id())
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )


class StreamRun:
    """A single run of a streaming job, with checkpoints and tables stored in ``output_dir``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, batches: int
    ) -> None:
        self.spark = spark
        self.desk = Helpdesk(spark, data_dir)
        self.workspace = Workspace(spark, output_dir)
        self.batches = batches

    def log(self) -> DataFrame:
        return self._stream("status_log", self.desk.log, "seq")

    def creations(self) -> DataFrame:
        return self._stream("issue_creations", self.desk.creations)

    def responses(self) -> DataFrame:
        return self._stream("search_responses", self.desk.responses, "response_id")

    def raw_files(self, name: str) -> DataFrame:
        """Stream the ``path`` of each raw file that arrives in a directory, without reading its content."""
        return self._follow(
            f"{self.desk.data_dir}/{name}", "binaryFile", _BINARY_FILE_SCHEMA
        ).select("path")

    def append_table(
        self,
        name: str,
        template_df: DataFrame,
        by: str | None = None,
        high: Column | None = None,
    ) -> AppendTable:
        return AppendTable(self.workspace, name, template_df.schema.toDDL(), by, high)

    def drain(
        self,
        stream_df: DataFrame,
        table: AppendTable | KeyedTable,
        then: Callable[[int], None] | None = None,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> None:
        """Apply ``transform`` to each available batch, write it to ``table``, and call ``then`` with the batch ID.

        Spark replays the last batch after an interruption. The table skips it, and ``then`` must also be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < table.next_number():
                # State is only committed when a batch is consumed, so consume it even if it was already written.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.write(batch_id, transform(batch_df))
            if then:
                then(batch_id)

        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
        )
        with session_settings(self.spark, _state_store_defaults(self.spark)):
            query = writer.start(
                checkpointLocation=self.workspace.path(f"_checkpoints/{table.name}")
            )
        query.awaitTermination()

    def upsert(
        self, aggregated_df: DataFrame, name: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation into a table and return the table's current rows."""
        table = KeyedTable(
            self.workspace, name, aggregated_df.schema.toDDL(), key_columns
        )
        self.drain(aggregated_df, table)
        return table.read()

    def _stream(
        self, name: str, table: DataFrame, order_col: str | None = None
    ) -> DataFrame:
        """Stream a directory in place. A single-file table is first repartitioned, by ``order_col`` if given."""
        source_path = self.desk.path(name)
        if not SharedPath(self.spark, source_path).is_folder():
            n_files = self.batches * self.spark.sparkContext.defaultParallelism
            partitioned_df = (
                table.repartitionByRange(n_files, order_col)
                if order_col
                else table.repartition(n_files)
            )
            source_path = self.workspace.step(
                f"_arrivals/{name}", partitioned_df.write.parquet
            )
        return self._follow(source_path, "parquet", table.schema.toDDL())

    def _follow(self, source_dir: str, file_format: str, schema: str) -> DataFrame:
        """Batches share the folder about evenly, but none is larger than ``spark.sojourn.maxBatchBytes``."""
        total_bytes = SharedPath(self.spark, source_dir).size()
        n_files = len(
            self.spark.read.load(source_dir, file_format, schema).inputFiles()
        )
        # Add headroom so that uneven file sizes do not leave a small trailing batch.
        target_bytes = math.ceil(
            total_bytes / self.batches + 0.75 * total_bytes / max(n_files, 1)
        )
        max_bytes = min(
            max(target_bytes, 1),
            int(get_setting(self.spark, "maxBatchBytes", str(MAX_BATCH_BYTES))),
        )
        return self.spark.readStream.load(
            source_dir, file_format, schema, maxBytesPerTrigger=max_bytes
        )
