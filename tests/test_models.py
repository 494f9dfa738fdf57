"""Evaluate models on unseen data: synthetic data with known patterns and holdout splits of the sample datasets."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from sojourn.crosscheck import sql_for
from sojourn.functions.worktime import WorkCalendar
from sojourn.models.clusters import (
    PROFILE,
    assign_to_centroids,
    cluster_issue_profiles,
    cluster_profiles,
)
from sojourn.models.forecast import forecast_daily_intake, fit_intake_forecast
from sojourn.models.predictions import (
    DEFAULT_CUTOFF,
    predict_resolution_time,
    predict_return_risk,
    forecast_resolution_hours,
    score_return_risks,
)
from sojourn.models.remaining import estimate_remaining_time
from sojourn.schemas import ISSUE_CREATIONS, TRACKER_ISSUES
from tests.builders import (
    CLOSED,
    DONE,
    RETURNED,
    WORKING,
    at,
    make_edit,
    make_df,
    issue,
    collect_tuples,
)
from tests.compare import assert_same_table, run_sql, sql_rows

EFFICIENCY_SCHEMA = "issue_key STRING, queue_seconds BIGINT, active_seconds BIGINT, waiting_seconds BIGINT, review_seconds BIGINT"


def finished(key, day, hour, component, returned=False):
    edits = [make_edit(f"{day}T{hour}:00:00", ("status", WORKING, DONE))]
    if returned:
        edits.append(
            make_edit(
                f"{day}T20:00:00",
                ("status", DONE, RETURNED),
                ("status", RETURNED, DONE),
                login="u2",
            )
        )
    return issue(
        key, *edits, created=f"{day}T09:00:00", components=[{"name": component}]
    )


def make_synthetic_issues(holdout_outcome: bool) -> list:
    """Build issues where "hard" ones take 8 hours and are usually returned. `holdout_outcome` sets holdout labels."""
    hard = [
        finished(f"A-{n}", "2023-03-06", 17, "hard", returned=n % 5 > 0)
        for n in range(100)
    ]
    easy = [
        finished(f"A-{n}", "2023-03-06", 10, "easy", returned=n % 10 == 0)
        for n in range(100, 200)
    ]
    holdout = [
        finished(
            f"A-{component}",
            "2023-04-03",
            12 + holdout_outcome,
            component,
            holdout_outcome,
        )
        for component in ("hard", "easy", "unseen")
    ]
    issue_without_fields = ("A-bare", None, holdout[0][2])
    return hard + easy + holdout + [issue_without_fields, ("A-blank", None, None)]


def test_return_risk_learns_synthetic_pattern_without_leakage(spark):
    def predict_risks(issues):
        return dict(
            collect_tuples(
                score_return_risks(
                    make_df(spark, issues, TRACKER_ISSUES), DEFAULT_CUTOFF
                ),
                "issue_key",
                "risk",
            )
        )

    risk = predict_risks(make_synthetic_issues(False))
    assert 0 < risk["A-easy"] < 0.25 < risk["A-unseen"] < 0.65 < risk["A-hard"] < 1
    assert 0 < risk["A-bare"] < 1 and len(risk) == 4
    assert predict_risks(make_synthetic_issues(True)[::-1]) == risk
    assert set(predict_risks(make_synthetic_issues(True)[200:]).values()) == {0.5}


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_return_risk_auc_beats_chance_on_holdout(spark, sample_dir, scale):
    predictions = predict_return_risk(spark, sample_dir(scale)).toArrow()
    outcomes_sql = f"SELECT issue_key, first_done, returned FROM ({sql_for('issue_outcomes')}) WHERE first_done >= '2023-04-01'"
    assert_same_table(
        predictions.drop_columns("risk"), run_sql(sample_dir(scale), outcomes_sql)
    )
    risk = predictions["risk"].to_numpy()
    returned = predictions["returned"].to_numpy()
    assert (np.sign(risk[returned][:, None] - risk[~returned]).mean() + 1) / 2 >= 0.6


def test_resolution_model_learns_synthetic_pattern_without_leakage(spark):
    def predict_hours(issues):
        predictions_df = forecast_resolution_hours(
            make_df(spark, issues, TRACKER_ISSUES), WorkCalendar({}), DEFAULT_CUTOFF
        )
        return dict(collect_tuples(predictions_df, "issue_key", "predicted_hours"))

    hours = predict_hours(make_synthetic_issues(False))
    assert 1 <= hours["A-easy"] < 2 < hours["A-unseen"] < 6 < hours["A-hard"] <= 8
    assert predict_hours(make_synthetic_issues(True)[::-1]) == hours
    assert set(predict_hours(make_synthetic_issues(True)[200:]).values()) == {0.0}


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_resolution_model_beats_median_baseline_on_holdout(spark, sample_dir, scale):
    predictions = predict_resolution_time(spark, sample_dir(scale)).toArrow()
    outcomes_sql = f"SELECT issue_key, actual_hours FROM ({sql_for('issue_outcomes')})"
    assert_same_table(
        predictions.drop_columns("predicted_hours"),
        run_sql(sample_dir(scale), f"{outcomes_sql} WHERE created >= '2023-04-01'"),
    )
    median = np.nanmedian(
        run_sql(sample_dir(scale), f"{outcomes_sql} WHERE done < '2023-04-01'")[
            "actual_hours"
        ].to_numpy()
    )

    def compute_log_mae(hours):
        return np.nanmean(
            np.abs(np.log1p(predictions["actual_hours"].to_numpy()) - np.log1p(hours))
        )

    assert compute_log_mae(
        predictions["predicted_hours"].to_numpy()
    ) <= 0.97 * compute_log_mae(median)


@pytest.mark.parametrize("scale", ["0.001", "0.01", "0.1"])
def test_clusters_are_compact_and_issues_are_assigned_to_nearest_centroid(
    spark, sample_dir, scale
):
    clustered = cluster_issue_profiles(spark, sample_dir(scale)).toArrow()
    profiles = np.column_stack([clustered[name] for name in PROFILE])
    labels = clustered["cluster_id"].to_numpy()
    assert set(labels) == set(range(5))
    distances = np.column_stack(
        [
            np.linalg.norm(
                profiles - profiles[labels == cluster_id].mean(axis=0), axis=1
            )
            for cluster_id in range(5)
        ]
    )
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert np.allclose(clustered["distance"], assigned_distances, rtol=1e-9, atol=1e-12)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.5 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize("n_profiles", [1, 3, 5, 40])
def test_one_cluster_per_distinct_profile_up_to_five(spark, n_profiles):
    rows = [
        (f"A-{i}", 7 * (i if i < n_profiles else 0) ** 2, 0, 0, 100) for i in range(400)
    ]
    clustered = collect_tuples(
        cluster_profiles(make_df(spark, rows, EFFICIENCY_SCHEMA), 5).orderBy(
            "issue_key"
        ),
        "queue_log",
        "cluster_id",
        "distance",
    )
    assert {row[1] for row in clustered} == set(range(min(n_profiles, 5)))
    assert len(set(clustered)) == n_profiles
    reordered_df = cluster_profiles(
        make_df(spark, rows[::-1], EFFICIENCY_SCHEMA).repartition(3), 5
    )
    assert (
        collect_tuples(
            reordered_df.orderBy("issue_key"), "queue_log", "cluster_id", "distance"
        )
        == clustered
    )


def test_clusters_are_independent_of_partition_count(spark, sample_dir):
    def run_clustering(partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        return cluster_issue_profiles(session, sample_dir("0.1")).toArrow()

    assert_same_table(run_clustering(3), run_clustering(16))


def test_empty_cluster_is_reseeded_with_farthest_profile(spark):
    schema = ", ".join(f"{name} DOUBLE" for name in PROFILE)
    profiles = make_df(
        spark, [(value, 0.0, 0.0, 0.0) for value in (0.0, 1.0, 8.0, 9.0)], schema
    )
    clustered = assign_to_centroids(
        profiles, [(50.0, 0.0, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0)], clusters=2
    )
    assert collect_tuples(clustered.orderBy("queue_log"), "cluster_id", "distance") == [
        (0, 0.5),
        (0, 0.5),
        (1, 0.5),
        (1, 0.5),
    ]


def test_forecast_accounts_for_weekends_and_holidays_without_leakage(spark):
    start = date(2023, 4, 17)
    calendar = WorkCalendar({date(2023, 4, 18): False, date(2023, 4, 22): True})
    days = [at("2023-04-17 12:00") - timedelta(offset) for offset in range(1, 71)]
    history = [
        (f"A-{day:%j}-{i}", day)
        for day in days
        for i in range(2 if day.isoweekday() > 5 else 20)
    ]
    history += [("OLD-1", at("2020-01-01")), (None, days[0]), ("A-0", None), history[0]]
    future = [
        (f"{project}-{i}", at("2023-04-17 00:00"))
        for project in ("A", "NEW")
        for i in range(1, 500)
    ]

    def forecast(creations):
        forecast_df = fit_intake_forecast(
            make_df(spark, creations, ISSUE_CREATIONS), calendar, start, days=7
        )
        return [
            row["forecast"]
            for row in forecast_df.orderBy("project", "cal_date").collect()
        ]

    assert forecast(history) == pytest.approx(
        [20, 2, 20, 20, 20, 20, 2] + 7 * [0], abs=0.01
    )
    assert forecast(history + future) == forecast(history)
    assert forecast([*history, ("OLD-2", at("2022-08-01"))])[7:] > forecast(history)[7:]


@pytest.mark.parametrize("scale", ["0.01", "0.1"])
def test_forecast_beats_trailing_mean_baseline_on_holdout(spark, sample_dir, scale):
    start = date(2023, 4, 17)
    openings = [
        (row["issue_key"].split("-")[0], row["opened"].date())
        for row in sql_rows(sample_dir(scale), "openings")
    ]
    recent_projects = [
        project for project, day in openings if start - timedelta(28) <= day < start
    ]
    forecasts = forecast_daily_intake(spark, sample_dir(scale)).collect()
    assert len(forecasts) == 28 * len(
        {project for project, day in openings if day < start}
    )
    assert all(
        row["actual"] == openings.count((row["project"], row["cal_date"]))
        for row in forecasts
    )
    baseline_error = sum(
        abs(row["actual"] - recent_projects.count(row["project"]) / 28)
        for row in forecasts
    )
    assert (
        sum(abs(row["actual"] - row["forecast"]) for row in forecasts)
        <= 0.9 * baseline_error
    )


def test_remaining_time_accumulates_self_loop_up_to_horizon(spark):
    rows = [
        ("A-1", WORKING, WORKING, 10),
        ("A-1", WORKING, CLOSED, 30),
        ("A-1", CLOSED, WORKING, 999),
    ]
    periods_df = make_df(
        spark,
        rows,
        "issue_key STRING, from_status STRING, to_status STRING, work_seconds BIGINT",
    )
    assert collect_tuples(estimate_remaining_time(periods_df, 6)) == [
        ("A", WORKING, 2, sum(20 / 2**step for step in range(6)))
    ]
