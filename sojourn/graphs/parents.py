"""Rollups over parent-child issue hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.times import parse_wall_clock, round_to_second
from sojourn.functions.worktime import WorkCalendar
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import split
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized

PARENT_FIELD = "fields.customfield_1"


def _pointer_doubling_step(nodes: DataFrame, n_nodes: int, hops: int) -> DataFrame:
    """Extend each node's ancestor pointer and subtree totals from ``hops`` levels to twice as many.

    ``top`` is the ancestor ``hops`` levels up, or the root if that is closer. ``size`` and ``total``
    cover the node and its descendants fewer than ``hops`` levels down.
    """
    ancestors = nodes.select(
        F.col("issue_key").alias("top"),
        F.struct("top", "depth", "rooted").alias("above"),
    )
    descendant_totals = (
        nodes.filter(F.col("depth") == hops)
        .groupBy(F.col("top").alias("issue_key"))
        .agg(
            F.try_sum("size").alias("size_below"),
            F.try_sum("total").alias("total_below"),
        )
    )
    with_ancestors = (
        split(nodes, ["top"], n_rows=n_nodes).lookup(ancestors, "inner").rows()
    )
    return with_ancestors.join(descendant_totals, "issue_key", "left").selectExpr(
        "issue_key",
        "own_seconds",
        "above.top",
        "depth + above.depth AS depth",
        "above.rooted",
        "try_add(size, coalesce(size_below, 0)) AS size",
        "try_add(total, coalesce(total_below, 0)) AS total",
    )


def roll_up_trees(issues: DataFrame) -> DataFrame:
    """Compute the root, depth and subtree totals for each row of ``issue_key``, ``parent`` and ``own_seconds``.

    Pointer doubling takes O(log(max depth)) iterations and keeps one row per node throughout. It stops
    when no more nodes resolve to a root; any remaining nodes are in a cycle or descend from one.
    """
    parent_keys = issues.select(
        F.col("issue_key").alias("parent"), F.lit(True).alias("has_parent")
    )
    initial_nodes = (
        split(issues, ["parent"])
        .lookup(parent_keys)
        .rows()
        .selectExpr(
            "issue_key",
            "own_seconds",
            "if(has_parent, parent, issue_key) AS top",
            "if(has_parent, 1L, 0L) AS depth",
            "has_parent IS NULL AS rooted",
            "1L AS size",
            "own_seconds AS total",
        )
    )
    metric_exprs = {"nodes": F.count("*"), "rooted": F.count_if("rooted")}
    nodes, metrics = materialize_with_metrics(initial_nodes, **metric_exprs)
    hops, previous_n_rooted = 1, 0
    while previous_n_rooted < metrics["rooted"] < metrics["nodes"]:
        previous_n_rooted = metrics["rooted"]
        previous_nodes = nodes
        nodes, metrics = materialize_with_metrics(
            _pointer_doubling_step(nodes, metrics["nodes"], hops), **metric_exprs
        )
        delete_materialized(previous_nodes)
        hops *= 2

    tree_columns = {
        "root_key": "top",
        "depth": "depth",
        "n_descendants": "size - 1",
        "tree_seconds": "total",
    }
    return nodes.selectExpr(
        "issue_key",
        "own_seconds",
        *(
            f"if(rooted, {value}, NULL) AS {name}"
            for name, value in tree_columns.items()
        ),
    )


def compute_resolution_times(issues: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Return each issue's parent key and working seconds from creation to resolution (0 if unknown)."""
    endpoints = (
        round_to_second(parse_wall_clock(f"fields.{name}")).alias(name)
        for name in ("created", "resolutiondate")
    )
    return issues.select(
        "issue_key", F.col(PARENT_FIELD).alias("parent"), *endpoints
    ).select(
        "issue_key",
        "parent",
        F.zeroifnull(calendar.between("created", "resolutiondate")).alias(
            "own_seconds"
        ),
    )


def parent_issue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sub-tasks and child issues to their root issue and roll up working time to resolution over the hierarchy."""
    helpdesk = Helpdesk(spark, data_dir)
    return roll_up_trees(
        materialize(compute_resolution_times(helpdesk.issues, helpdesk.calendar))
    )
