"""Discover each project's workflow from its event log and check issue histories for conformance.

The model is a state machine of the steps with sufficient support, from ``(start)`` to ``(end)``. Support counts
distinct issues, not moves, so a mail loop cannot inflate it. Each full history is then aligned with the model,
and the model's shortest routes show what was skipped or not logged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.analytics.routes import ROUTE_SEPARATOR
from sojourn.functions.changes import project
from sojourn.helpdesk import Helpdesk
from sojourn.models.alignment import END, START, align_moves
from sojourn.operators.groups import SkewedGroups, after, running_sum, split
from sojourn.runtime import materialize, materialize_with_metrics
from sojourn.sources.workspace import Workspace

_STEP_KEYS = ["project", "from_status", "to_status"]


@dataclass(frozen=True)
class SupportThresholds:
    """Minimum support for including a step in a model. Set the first three to 1, 0 and 0 to include all observed steps.

    A step must occur in at least ``issues`` issues, make up ``step_share`` of its source status's outgoing steps, and
    lead to a status that receives ``status_share`` of the project's steps. A status is final if at least ``end_share``
    of its outgoing steps go to ``(end)``.
    """

    issues: int = 2
    step_share: float = 0.005
    status_share: float = 0.002
    end_share: float = 0.5


def number_moves(moves: SkewedGroups) -> DataFrame:
    """Materialize the moves with a per-issue row number (``move_no``) and an ``is_last`` flag."""
    numbered = moves.scan(move_no=running_sum(F.lit(1)), next_seq=after("seq")).rows()
    output_columns = [
        "issue_key",
        "seq",
        "stop_time",
        "from_status",
        "to_status",
        "move_no",
    ]
    return materialize(
        numbered.select(
            project(), *output_columns, F.isnull("next_seq").alias("is_last")
        )
    )


def _evaluate_step_support(moves: DataFrame, support: SupportThresholds) -> DataFrame:
    """Return every observed step, with a ``rejected`` reason if it lacks support."""
    observed_steps = moves.selectExpr(
        "project",
        "issue_key",
        f"""stack(3, from_status, to_status, if(move_no = 1, '{START}', NULL), from_status,
                  to_status, if(is_last, '{END}', NULL)) AS (from_status, to_status)""",
    )
    step_counts = (
        observed_steps.dropna()
        .groupBy(*_STEP_KEYS)
        .agg(F.count_distinct("issue_key").alias("n_issues"))
    )

    def sum_support(*partition_keys: str) -> Column:
        return F.sum("n_issues").over(Window.partitionBy("project", *partition_keys))

    rejection_reason = (
        F.when(F.col("n_issues") < support.issues, "few_issues")
        .when(
            sum_support("to_status") / sum_support() < support.status_share,
            "rare_status",
        )
        .when(
            (F.col("to_status") == END) & (F.col("probability") < support.end_share),
            "still_open",
        )
        .when(F.col("probability") < support.step_share, "rare_step")
    )
    return step_counts.withColumn(
        "probability", F.col("n_issues") / sum_support("from_status")
    ).withColumn("rejected", rejection_reason)


def shortest_routes(model: DataFrame) -> DataFrame:
    """Find the shortest ``route`` for each reachable pair of statuses, breaking ties by highest probability."""
    next_steps = model.selectExpr(
        "project",
        "from_status AS to_status",
        "to_status AS next_status",
        "probability AS next_probability",
    )
    routes = frontier = model.selectExpr(
        *_STEP_KEYS, "probability", "array(from_status, to_status) AS route"
    )
    while True:
        candidates = frontier.join(next_steps, ["project", "to_status"]).groupBy(
            "project", "from_status", F.col("next_status").alias("to_status")
        )
        most_probable = F.expr(
            "max(struct(probability * next_probability AS probability, array_append(route, next_status) AS route))"
        )
        new_routes = (
            candidates.agg(most_probable.alias("best"))
            .join(routes, _STEP_KEYS, "left_anti")
            .select(*_STEP_KEYS, "best.*")
        )
        frontier, metrics = materialize_with_metrics(new_routes, routes=F.count("*"))
        if not metrics["routes"]:
            return routes.drop("probability")
        routes = routes.unionByName(frontier)


def learn_workflows(
    moves: DataFrame, support: SupportThresholds = SupportThresholds()
) -> tuple[DataFrame, DataFrame]:
    """Return every step in the output of :func:`number_moves`, and the :func:`shortest_routes` of each project's model.

    The model excludes steps ``rejected`` for low support or as ``unreachable`` from the start. An accepted step is
    flagged ``is_choice`` if its source status has other accepted steps, and ``in_loop`` if it is part of a cycle.
    """
    evaluated_steps = materialize(_evaluate_step_support(moves, support))
    all_routes = shortest_routes(evaluated_steps.filter("rejected IS NULL"))
    start_routes = all_routes.filter(F.col("from_status") == START)
    reachable = start_routes.selectExpr(
        "project", "explode(array(from_status, to_status)) AS from_status"
    ).distinct()
    routes = materialize(
        all_routes.join(reachable, ["project", "from_status"], "left_semi")
    )

    is_accepted = F.expr("rejected IS NULL AND route IS NOT NULL")
    derived_columns = {
        "rejected": F.coalesce("rejected", F.when(~is_accepted, "unreachable")),
        "is_choice": is_accepted
        & (
            F.count_if(is_accepted).over(Window.partitionBy("project", "from_status"))
            > 1
        ),
        "in_loop": is_accepted & F.isnotnull("in_loop"),
    }
    reverse_routes = routes.selectExpr(
        "project",
        "to_status AS from_status",
        "from_status AS to_status",
        "true AS in_loop",
    )
    steps = evaluated_steps.join(routes, _STEP_KEYS, "left").join(
        reverse_routes, _STEP_KEYS, "left"
    )
    return steps.withColumns(derived_columns).drop("route"), routes


def _compare_with_model(steps: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each step's model ``route``, its ``deviation`` type if any, and its ``cost``."""
    deviation = F.expr(f"""
        CASE WHEN from_status IS NULL OR to_status IS NULL THEN 'missing_status'
             WHEN n_known < 2 THEN 'unknown_status'
             WHEN NOT kept THEN if(from_status = to_status, 'repeated_status', 'outside_model')
             WHEN size(route) = 2 AND (logged OR from_status = '{START}') THEN NULL
             WHEN from_status = '{START}' THEN 'late_start'
             WHEN logged THEN 'skipped_statuses'
             ELSE 'unlogged_moves' END
    """)
    cost = F.expr("""
        CASE WHEN deviation IS NULL THEN 0L
             WHEN deviation IN ('late_start', 'skipped_statuses') THEN size(route) - 2
             WHEN deviation = 'unlogged_moves' THEN size(route) - 1
             ELSE 1 END
    """)
    distinct_steps = (
        steps.select(*_STEP_KEYS).distinct().join(routes, _STEP_KEYS, "left")
    )
    for status_column in ("from_status", "to_status"):
        known_statuses = routes.selectExpr(
            "project", f"'{START}' AS {status_column}"
        ).union(routes.select("project", "to_status"))
        distinct_steps = distinct_steps.join(
            known_statuses.distinct().withColumn(f"knows_{status_column}", F.lit(1)),
            ["project", status_column],
            "left",
        )
    n_known = F.expr(
        "zeroifnull(knows_from_status) + zeroifnull(knows_to_status) AS n_known"
    )
    enriched_steps = (
        split(steps, _STEP_KEYS)
        .lookup(materialize(distinct_steps.select(*_STEP_KEYS, "route", n_known)))
        .rows()
    )
    return enriched_steps.withColumn("deviation", deviation).withColumn("cost", cost)


def find_deviations(steps: DataFrame, routes: DataFrame) -> DataFrame:
    """List the deviations in materialized, aligned ``steps``, with each issue's ``fitness``.

    Move-level deviations are ``missing_status``, ``unknown_status``, ``repeated_status``, ``skipped_statuses`` and
    ``outside_model`` (the optimal alignment drops the move). A history may also have a ``late_start``, or
    ``unlogged_moves`` between two logged ones. A conforming issue produces a single row.

    A deviation's ``cost`` is the number of statuses or moves that would have to be inserted, or 1 if the move
    would have to be dropped. Fitness is ``n_moves / (n_moves + sum(cost))``.
    """
    route = F.when(F.col("kept"), F.array_join("route", ROUTE_SEPARATOR))
    detail_columns = [
        "deviation",
        "seq",
        "stop_time",
        "from_status",
        "to_status",
        "model_route",
        "cost",
    ]
    classified_steps = _compare_with_model(steps, routes).withColumn(
        "model_route", route
    )
    deviations = materialize(
        classified_steps.filter("deviation IS NOT NULL").select(
            "issue_key", *detail_columns
        )
    )

    steps_and_deviations = steps.select("issue_key", "logged").unionByName(
        deviations, allowMissingColumns=True
    )
    issue_stats = steps_and_deviations.groupBy("issue_key").agg(
        F.count_if("logged").alias("n_moves"),
        F.count("deviation").alias("n_deviations"),
        F.expr("count_if(logged) / (count_if(logged) + coalesce(sum(cost), 0))").alias(
            "fitness"
        ),
    )
    issues = materialize(issue_stats.select(project(), "*"))

    deviating = split(deviations, ["issue_key"]).lookup(issues, "inner")
    conforming = issues.filter("n_deviations = 0").selectExpr(
        "*", "'none' AS deviation", "0L AS cost"
    )
    return (
        deviating.rows()
        .select(*issues.columns, *detail_columns)
        .unionByName(conforming, allowMissingColumns=True)
    )


def workflow_model_steps(
    spark: SparkSession, data_dir: str, support: SupportThresholds = SupportThresholds()
) -> DataFrame:
    """Learn each project's workflow and list all steps with their support, flagging choices, loops and rejections."""
    steps, _ = learn_workflows(number_moves(Helpdesk(spark, data_dir).moves()), support)
    return steps


def discover_workflow_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    support: SupportThresholds = SupportThresholds(),
) -> DataFrame:
    """Learn each project's workflow, save it as ``workflow_model``, and return each issue's deviations from it."""
    moves = number_moves(Helpdesk(spark, data_dir).moves())
    steps, routes = learn_workflows(moves, support)
    Workspace(spark, output_dir).replace_table("workflow_model", steps)
    return find_deviations(materialize(align_moves(moves, routes)), routes)
