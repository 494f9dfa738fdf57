"""Inject a failure into every write of a job and verify that restarts still produce the correct rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from sojourn.crosscheck import sql_for
from sojourn.jobs import all_jobs
from sojourn.sources.workspace import CommitLog, StepFailedError
from tests.builders import write_helpdesk
from tests.compare import assert_same_table, run_sql
from tests.messy import generate_messy_tables

JOBS = all_jobs()
RESUMABLE_JOBS = [
    "monthly_report_job",
    "report_from_saved_responses",
    "report_from_staging_csv",
    "export_report_csv",
    "backfill_monthly_reports",
    "flatten_responses_to_transitions",
    "merge_transition_delivery",
    "merge_creation_delivery",
    "upsert_issue_snapshots",
    "refresh_periods_incrementally",
    *(name for name in JOBS if name.startswith("stream_")),
]


def make_fail_once_write():
    """Return a ``CommitLog.write`` wrapper that fails each commit once, leaving files without a ``_SUCCESS`` marker."""
    original_write = CommitLog.write
    failed_commits = set()

    def patched_write(commit_log, commit_id, writer):
        def write_and_fail_once(path):
            writer(path)
            if (commit_log.folder, commit_id) not in failed_commits:
                failed_commits.add((commit_log.folder, commit_id))
                Path(urlparse(path).path, "_SUCCESS").unlink(missing_ok=True)
                raise OSError("Stopped by the test")

        return original_write(commit_log, commit_id, write_and_fail_once)

    return patched_write


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_helpdesk(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=3)
    )


@pytest.fixture(scope="module")
def outcomes(spark, folder, tmp_path_factory, request):
    output = tmp_path_factory.mktemp("output")

    def retry_until_success_then_rerun(name):
        def run():
            return JOBS[name](
                spark.newSession(), folder, output_dir=str(output / name)
            ).toArrow()

        for n_failures in range(30):
            try:
                return n_failures, run(), run()
            except (StepFailedError, StreamingQueryException) as error:
                assert "Stopped by the test" in f"{error} {error.__cause__}"

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(CommitLog, "write", make_fail_once_write())
        yield {
            name: pool.submit(retry_until_success_then_rerun, name)
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(outcomes, folder, name):
    n_failures, recovered_result, rerun_result = outcomes[name].result()
    expected = run_sql(folder, sql_for(name))
    assert n_failures >= 3
    assert_same_table(recovered_result, expected)
    assert_same_table(rerun_result, expected)
