"""Idempotent file ingestion: each file is loaded exactly once, even if it is redelivered.

A file is identified by its name and content digest. Previously ingested files are skipped, files that have been
appended to contribute only their new records, and a known name with different content is treated as a new file.

A load writes its part of each table, commits its ledger entry, and only then publishes the parts to readers. Part
names are derived from their content, so a restart reuses committed parts unless the input has changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.operators.groups import split
from sojourn.runtime import materialize_with_metrics, delete_materialized
from sojourn.sources.workspace import CommitLog, Workspace

_LEDGER_SCHEMA = "file_name STRING, load_no INT, last_place BIGINT, digest BIGINT, file_id BIGINT, accepted BOOLEAN"


class Ledger:
    """Tracks the committed loads of one input feed and the files processed by each load."""

    def __init__(
        self, workspace: Workspace, name: str, schema: str = _LEDGER_SCHEMA
    ) -> None:
        self._spark = workspace.spark
        self._folder = workspace.path(f"_ledgers/{name}")
        self._schema = schema

    def parts(self) -> list[str]:
        """Return the part name of each committed load, in commit order."""
        return [path.rpartition("-")[2] for _, path in sorted(self._finished().items())]

    def entries(self) -> DataFrame:
        paths = self._finished().values()
        return (
            self._spark.read.schema(self._schema)
            .parquet(*paths)
            .filter(F.lit(bool(paths)))
        )

    def record(self, part: str, entries: DataFrame) -> None:
        """Commit the ledger entries for the load that wrote ``part``."""
        CommitLog(self._spark, self._folder, f"-{part}").write(
            len(self.parts()), entries.write.parquet
        )

    def take_in(
        self,
        df: DataFrame,
        writer: Callable[[str, DataFrame], None],
        is_bad: Column | None = None,
    ) -> None:
        """Ingest the new rows of ``df`` by passing them to ``writer`` along with a part name.

        Each row needs a ``file_id``, a ``file_name``, a ``place`` (position in the file) and a ``digest``. The last two
        are null for provisional rows that may be replaced if the file grows. ``writer`` also receives an ``accepted``
        column, which is true if the row's file has no invalid rows.
        """
        load_no = len(self.parts())
        ledger_df = self.entries()
        by_file = split(df, ["file_name"])
        latest_entry = F.expr("max_by(struct(last_place, digest), load_no) AS known")
        latest_accepted = (
            ledger_df.filter("accepted").groupBy("file_name").agg(latest_entry)
        )
        file_summaries = (
            by_file.lookup(latest_accepted)
            .rows()
            .groupBy("file_name")
            .agg(
                F.lit(load_no).alias("load_no"),
                F.expr("max(place) AS last_place"),
                F.expr("bit_xor(digest) AS digest"),
                F.expr("max(file_id) AS file_id"),
                (F.lit(True) if is_bad is None else ~F.bool_or(is_bad)).alias(
                    "accepted"
                ),
                F.expr(
                    """if(bit_xor(digest) FILTER (WHERE place <= known.last_place) = max(known.digest),
                         max(known.last_place), NULL) AS taken_up_to"""
                ),
            )
        )
        new_files, metrics = materialize_with_metrics(
            file_summaries.join(ledger_df, ["file_name", "digest"], "left_anti"),
            files=F.count("*"),
            accepted=F.count_if("accepted"),
            content=F.hex(
                F.zeroifnull(F.bit_xor(F.xxhash64("file_name", "digest", "file_id")))
            ),
        )
        if metrics["files"] or load_no == 0:
            part = f"{load_no:08d}_{metrics['content']}"
            if load_no == 0 and metrics["accepted"] == metrics["files"]:
                writer(part, df.withColumn("accepted", F.lit(True)))
            else:
                candidates = by_file.lookup(
                    new_files.select("file_name", "accepted", "taken_up_to"), "inner"
                ).rows()
                writer(
                    part,
                    candidates.filter("(place <= taken_up_to) IS NOT TRUE").select(
                        *df.columns, "accepted"
                    ),
                )
            self.record(part, new_files)
        delete_materialized(new_files)

    def _finished(self) -> dict[int, str]:
        return CommitLog(self._spark, self._folder).finished()
