"""Streaming ingestion jobs that deduplicate and store status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.changes import has_issue_and_time
from sojourn.operators import changelog
from sojourn.runtime import SharedPath, create_local_dataframe
from sojourn.schemas import CHANGE_COLUMNS, CHANGES, SEARCH_RESPONSES
from sojourn.sources.dumps import parse_response_files
from sojourn.sources.journal import KeyedTable
from sojourn.sources.responses import (
    get_malformed_documents,
    explode_issues,
    parse_responses,
)
from sojourn.streaming.run import DEFAULT_BATCHES, StreamRun, deduplicate_stream


def stream_dedup_transitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Append incoming status changes to a clean log, dropping duplicates from reruns, even months later.

    Rows missing an issue key or timestamp go to ``clean_log_quarantine``.
    """
    run = StreamRun(spark, data_dir, output_dir, batches)
    log_df = run.log()
    valid_df = log_df.filter(has_issue_and_time()).select(*CHANGE_COLUMNS)
    clean_log = run.append_table("clean_log", valid_df)
    run.drain(deduplicate_stream(valid_df), clean_log)
    run.drain(
        log_df.filter(~has_issue_and_time()),
        run.append_table("clean_log_quarantine", log_df),
    )
    return clean_log.read()


def _get_quarantine_records(parsed_df: DataFrame) -> DataFrame:
    """Return malformed documents and changes missing an issue key or timestamp from parsed responses."""
    invalid_changes_df = (
        changelog.transitions(explode_issues(parsed_df))
        .filter(~has_issue_and_time())
        .select("response_id", *CHANGE_COLUMNS)
    )
    return get_malformed_documents(parsed_df).unionByName(
        invalid_changes_df, allowMissingColumns=True
    )


def _get_new_or_earlier_changes(parsed_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return parsed changes that are missing from ``table`` or stored with a later fetch time."""
    issues_df = explode_issues(parsed_df)
    changes_df = changelog.transitions(issues_df).filter(has_issue_and_time())
    incoming_df = changes_df.groupBy(*CHANGE_COLUMNS).agg(
        F.min("fetched_at").alias("first_fetched_at")
    )

    stored_df = table.of_issues_in(issues_df)
    existing_df = stored_df.select(
        F.struct(*CHANGE_COLUMNS).alias("change"),
        F.col("first_fetched_at").alias("known_since"),
    )
    is_already_stored = (F.struct(*CHANGE_COLUMNS) == F.col("change")) & F.expr(
        "known_since <= first_fetched_at"
    )
    return incoming_df.join(existing_df, is_already_stored, "left_anti")


def _parse_arrived_files(paths: DataFrame) -> DataFrame:
    """Parse one batch of raw files, using the hash of each path as its response ID."""
    spark = paths.sparkSession
    path_rows = paths.select(F.xxhash64("path"), "path").collect()
    return parse_response_files(
        spark,
        {
            response_id: SharedPath(spark, path).files()[0]
            for response_id, path in path_rows
        },
    )


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Flatten incoming search responses into a table of status changes, with the time each was first fetched.

    Malformed documents and changes missing an issue key or timestamp go to ``downloads_quarantine``.
    """
    run = StreamRun(spark, data_dir, output_dir, batches)
    template_df = parse_responses(create_local_dataframe(spark, [], SEARCH_RESPONSES))
    downloads = run.append_table("downloads", template_df)
    quarantine = run.append_table(
        "downloads_quarantine", _get_quarantine_records(template_df)
    )
    schema = f"{CHANGES}, first_fetched_at TIMESTAMP_NTZ"
    changes = KeyedTable(
        run.workspace, "downloaded_changes", schema, CHANGE_COLUMNS, by="issue_key"
    )

    def flatten_batch(batch_id: int) -> None:
        batch_df = downloads.batch(batch_id)
        quarantine.write(batch_id, _get_quarantine_records(batch_df))
        changes.write(batch_id, _get_new_or_earlier_changes(batch_df, changes))

    if run.desk.has("search_responses"):
        run.drain(run.responses(), downloads, flatten_batch, parse_responses)
    else:
        run.drain(
            run.raw_files("search_responses"),
            downloads,
            flatten_batch,
            _parse_arrived_files,
        )
    return changes.read()
