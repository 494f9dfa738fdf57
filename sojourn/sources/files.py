"""Read arbitrarily large text files as fragments with ordering columns."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.runtime import (
    BROADCAST_ROW_LIMIT,
    FileEntry,
    SharedPath,
    create_local_dataframe,
)

FRAGMENT_ORDER = ("block", "place")


def list_numbered_files(spark: SparkSession, path: str) -> dict[int, FileEntry]:
    """Return the non-hidden files in ``path``, including empty ones, keyed by a 1-based ``file_id`` in name order."""
    visible_files = (
        file
        for file in SharedPath(spark, path).files()
        if not file.name.startswith(("_", "."))
    )
    return dict(enumerate(sorted(visible_files), 1))


def build_file_metadata(
    spark: SparkSession, files: Mapping[int, FileEntry]
) -> DataFrame:
    """Build a lookup table of ``file_id``, ``file_name`` and ``saved_at`` (modification time in the session time zone)."""
    rows = [
        (file_id, file.name, file.modified_millis) for file_id, file in files.items()
    ]
    metadata = create_local_dataframe(
        spark, rows, "file_id LONG, file_name STRING, millis LONG"
    ).selectExpr(
        "file_id",
        "file_name",
        "CAST(timestamp_millis(millis) AS TIMESTAMP_NTZ) AS saved_at",
    )
    return F.broadcast(metadata) if len(files) <= BROADCAST_ROW_LIMIT else metadata


def read_fragments(
    spark: SparkSession, files: Mapping[int, FileEntry], separator: str
) -> DataFrame:
    """Read the ``text`` between separators, with its ``file_id`` and the ordering columns ``block`` and ``place``.

    Spark can split a file across tasks at any separator, so a task only needs to hold one fragment at a time.
    The separator preceding a fragment starts at or before byte ``block_end``.
    """
    paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file.path) for file in files.values()]
    fragments = (
        spark.read.schema("value STRING")
        .text(paths, lineSep=separator)
        .select(
            F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.expr(
                "_metadata.file_block_start + _metadata.file_block_length AS block_end"
            ),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("text"),
        )
    )
    return fragments.join(build_file_metadata(spark, files), "file_name").select(
        "file_id", *FRAGMENT_ORDER, "block_end", "text"
    )
