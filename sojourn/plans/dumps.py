"""Incremental ingestion of a single append-only JSON dump of monthly downloads."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators import changelog
from sojourn.runtime import (
    SharedPath,
    create_local_dataframe,
    materialize,
    delete_materialized,
)
from sojourn.sources.dumps import parse_dump_from
from sojourn.sources.ledger import Ledger
from sojourn.sources.responses import response_issues, stored_issue_columns
from sojourn.sources.staging import (
    CREATIONS,
    TRANSITIONS,
    append_staging_csv,
    scan_staging_files,
)
from sojourn.sources.workspace import Workspace

logger = logging.getLogger(__name__)

_OFFSET_SCHEMA = "read_up_to BIGINT"


def _stage_and_load(
    workspace: Workspace, part: str, records: DataFrame, month: date
) -> None:
    load_month = F.lit(month).alias("load_month")
    rejects = records.filter("fault IS NOT NULL").select(
        load_month, "chunk_no", "piece_no", "fault", "text"
    )
    if not workspace.write_part("dump_rejects", part, rejects).isEmpty():
        logger.warning(
            "Parts of the dump were not loaded; they are in %s.dump_rejects",
            workspace.database,
        )

    issues = (
        records.filter("fault IS NULL")
        .select(F.explode(response_issues()).alias("issue"))
        .select(*stored_issue_columns())
    )
    for feed, df in (
        (TRANSITIONS, changelog.transitions(issues)),
        (CREATIONS, changelog.creations(issues)),
    ):
        staging_dir = workspace.step(
            f"dump_{feed.name}_csv/{part}",
            partial(append_staging_csv, df.select(*feed.columns)),
        )
        staged = scan_staging_files(workspace.spark, staging_dir, feed)
        workspace.write_part(f"dump_{feed.name}", part, staged.select(load_month, "*"))


def load_dump_growth(
    spark: SparkSession, dump_path: str, output_dir: str, as_of: date
) -> DataFrame:
    """Stage and load the data appended to a dump since the last run, and return all rows loaded so far.

    Rows are written to ``dump_transitions`` and ``dump_creations``, tagged with the month of ``as_of``. Malformed
    text and error documents are quarantined in ``dump_rejects`` without affecting other records. A run with no new
    data adds no rows, and a dump shorter than the last recorded offset raises ``ValueError``. Run this between
    downloads, because a partially written document is treated as malformed.
    """
    workspace, (dump,) = (
        Workspace(spark, output_dir),
        SharedPath(spark, dump_path).files(),
    )
    ledger = Ledger(workspace, "dump", _OFFSET_SCHEMA)
    start_offset = ledger.entries().agg(F.zeroifnull(F.max("read_up_to"))).first()[0]
    if dump.size < start_offset:
        raise ValueError(
            f"{dump_path} has only {dump.size} bytes, but {start_offset} were loaded from it before"
        )
    if dump.size > start_offset or not ledger.parts():
        parsed, end_offset = parse_dump_from(spark, dump, start_offset)
        part = f"{len(ledger.parts()):08d}_{end_offset}"
        records = materialize(parsed)
        _stage_and_load(workspace, part, records, as_of.replace(day=1))
        ledger.record(
            part, create_local_dataframe(spark, [(end_offset,)], _OFFSET_SCHEMA)
        )
        delete_materialized(records)

    workspace.publish_parts("dump_rejects", ledger.parts())
    transitions, creations = (
        workspace.publish_parts(f"dump_{feed.name}", ledger.parts())
        .withColumnRenamed(feed.time_column, "event_time")
        .select(F.lit(feed.name).alias("feed"), "*")
        for feed in (TRANSITIONS, CREATIONS)
    )
    return transitions.unionByName(creations, allowMissingColumns=True)
