"""Validate sketches and sampling against exact results on the messy dataset and the largest sample dataset."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from sojourn.analytics.estimates import (
    approx_active_issues,
    approx_duration_quantiles,
    approx_runaway_sources,
    closed_issue_review_sample,
)
from sojourn.crosscheck import sql_for
from tests.builders import CLOSED, DONE, change, collect_tuples, write_helpdesk
from tests.compare import assert_matches_sql, run_sql
from tests.messy import generate_messy_tables


@pytest.fixture(scope="module", params=["messy", "sample"])
def folder(request, spark, sample_dir, tmp_path_factory):
    return (
        sample_dir("0.1")
        if request.param == "sample"
        else write_helpdesk(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=5)
        )
    )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact_sql = f"""
        SELECT from_status, coalesce(month, '(all)') AS month, list_sort(list(work_seconds)) AS durations
        FROM (SELECT *, strftime(ended, '%Y-%m') AS month FROM ({sql_for("stays")}) WHERE from_status IS NOT NULL)
        GROUP BY from_status, ROLLUP (month)
    """
    groups = {
        (row["from_status"], row["month"]): row["durations"]
        for row in run_sql(folder, exact_sql).to_pylist()
    }
    for status, month, n, *estimates in approx_duration_quantiles(
        spark, folder
    ).collect():
        durations = groups.pop((status, month))
        assert n == len(durations)
        for percentile, estimate in zip((50, 85, 95), estimates, strict=True):
            min_rank = max((percentile - 1) * n // 100, 1)
            max_rank = min(math.ceil((percentile + 1) * n / 100), n)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT DISTINCT project, day, count(*) OVER (PARTITION BY project, day) AS n,
            count(DISTINCT issue_key) OVER recent AS issues, count(DISTINCT author_login) OVER recent AS people
        FROM (SELECT *, split_part(issue_key, '-', 1) AS project, stop_time::DATE AS day FROM status_log)
        WHERE issue_key IS NOT NULL AND day IS NOT NULL
        WINDOW recent AS (PARTITION BY project ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)
    """
    exact_counts = {
        (row["project"], row["day"]): row
        for row in run_sql(folder, exact_sql).to_pylist()
    }
    for project, day, n, n_issues, n_authors in approx_active_issues(
        spark, folder
    ).collect():
        expected = exact_counts.pop((project, day))
        assert n == expected["n"]
        assert (n_issues, n_authors) == pytest.approx(
            (expected["issues"], expected["people"]), rel=0.05, abs=2
        )
    assert not exact_counts


def test_detects_runaway_sources_in_long_tailed_data(spark, folder):
    assert_matches_sql(
        approx_runaway_sources(spark, folder), folder, "approx_runaway_sources"
    )


def test_sample_fills_each_stratum_without_time_bias(spark, folder):
    closures_sql = f"""
        SELECT issue_key, max(stop_time) AS closed FROM status_log
        WHERE to_status = '{CLOSED}' AND issue_key IS NOT NULL AND stop_time IS NOT NULL
        GROUP BY ALL ORDER BY closed, issue_key
    """
    strata = defaultdict(list)
    for row in run_sql(folder, closures_sql).to_pylist():
        strata[
            row["issue_key"].split("-")[0], row["closed"].date().replace(day=1)
        ].append(row["issue_key"])

    sample = collect_tuples(closed_issue_review_sample(spark, folder))
    assert len({row[0] for row in sample}) == len(sample)
    assert Counter(row[1:] for row in sample) == {
        (*stratum, len(keys), len(keys) / min(len(keys), 20)): min(len(keys), 20)
        for stratum, keys in strata.items()
    }
    relative_ranks = [
        (strata[project, month].index(key) + 0.5) / size
        for key, project, month, size, _ in sample
    ]
    assert fmean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(relative_ranks))
    )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, tmp_path):
    log = [change(i, f"A-{i}", "2023-04-03", DONE, CLOSED) for i in range(100)]
    replayed_log = [(seq, *row[1:]) for seq, row in enumerate(log[::-1] + log[:30])]
    original_dir = write_helpdesk(tmp_path / "plain", status_log=log)
    replayed_dir = write_helpdesk(tmp_path / "resent", status_log=replayed_log)
    sample = set(collect_tuples(closed_issue_review_sample(spark, original_dir)))
    assert (
        set(collect_tuples(closed_issue_review_sample(spark, replayed_dir))) == sample
    )
    assert (
        set(collect_tuples(closed_issue_review_sample(spark, original_dir, seed=1)))
        != sample
    )
