"""Estimate an issue's remaining working time by modelling each project's workflow as a Markov chain."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.config import Workflow
from sojourn.functions.changes import project
from sojourn.helpdesk import Helpdesk
from sojourn.runtime import materialize, delete_materialized

_ITERATIONS_PER_JOB = 4
_STATUS_COLUMNS = ["project", "status", "n_periods"]


def estimate_remaining_time(
    stays: DataFrame, horizon: int, workflow: Workflow = Workflow()
) -> DataFrame:
    """Compute the expected working time from entering each status until closing, over at most ``horizon`` stays.

    Stays are first aggregated to one row per distinct transition. Each additional stay takes one join over those rows.
    """
    valid_stays = stays.filter(
        F.isnotnull("to_status") & (F.col("from_status") != workflow.closed)
    )
    transition_stats = valid_stays.groupBy(
        project(), F.col("from_status").alias("status"), "to_status"
    ).agg(F.count("*").alias("n"), F.sum("work_seconds").alias("work_seconds"))
    with_totals = transition_stats.withColumn(
        "n_periods", F.sum("n").over(Window.partitionBy("project", "status"))
    )
    transitions = materialize(
        with_totals.selectExpr(
            *_STATUS_COLUMNS,
            "to_status",
            "n / n_periods AS share",
            "work_seconds / n_periods AS seconds",
        )
    )

    estimates = transitions.groupBy(*_STATUS_COLUMNS).agg(
        F.sum("seconds").alias("expected_seconds")
    )
    for iterations in batched(range(1, horizon), _ITERATIONS_PER_JOB):
        previous_estimates = estimates
        for _ in iterations:
            successor_estimates = estimates.selectExpr(
                "project", "status AS to_status", "expected_seconds AS ahead"
            )
            estimates = (
                transitions.join(successor_estimates, ["project", "to_status"], "left")
                .groupBy(*_STATUS_COLUMNS)
                .agg(
                    F.expr("sum(seconds + share * coalesce(ahead, 0))").alias(
                        "expected_seconds"
                    )
                )
            )
        estimates = materialize(estimates)
        delete_materialized(previous_estimates)
    return estimates


def expected_time_to_close(
    spark: SparkSession, data_dir: str, horizon: int = 100
) -> DataFrame:
    """Estimate the remaining working time for an issue entering each status, accounting for loops and returns."""
    helpdesk = Helpdesk(spark, data_dir)
    return estimate_remaining_time(helpdesk.stays().rows(), horizon, helpdesk.workflow)
