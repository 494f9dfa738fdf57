"""Compare each job that has a reference SQL query against that query on the sample, messy and empty datasets.

The jobs are small and mostly wait on Spark's scheduler, so they run concurrently, each in its own session.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from sojourn.crosscheck import has_sql, sql_for
from sojourn.jobs import all_jobs
from tests.builders import write_helpdesk
from tests.compare import assert_same_table, run_sql
from tests.messy import generate_messy_tables

JOBS = all_jobs()


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir("0.001"),
        "messy": write_helpdesk(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        "empty": write_helpdesk(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    def run_job(name, helpdesk):
        session = spark.newSession()
        if helpdesk == "messy":
            session.conf.set("spark.sojourn.minPieceRows", "5")
        return JOBS[name](session, folders[helpdesk]).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    unique_cases = dict.fromkeys((case["name"], case["helpdesk"]) for case in cases)
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_job, *case) for case in unique_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("helpdesk", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_sql(name)])
def test_job_matches_reference_sql(results, folders, name, helpdesk):
    assert_same_table(
        results[name, helpdesk].result(), run_sql(folders[helpdesk], sql_for(name))
    )


@pytest.mark.parametrize("helpdesk", ["messy", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_output_is_empty_iff_input_is_empty(results, name, helpdesk):
    assert (results[name, helpdesk].result().num_rows == 0) == (helpdesk == "empty")
