"""Connected components of the issue link graph."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.helpdesk import Helpdesk
from sojourn.operators.changelog import explode_change_items
from sojourn.operators.groups import split
from sojourn.runtime import materialize_with_metrics, delete_materialized

LINK_FIELD = "Link"


def get_current_links(issues: DataFrame) -> DataFrame:
    """Return links added more often than removed, as deduplicated edges from the ``high`` key to the ``low`` key."""
    link_changes = explode_change_items(issues, LINK_FIELD).selectExpr(
        "issue_key", "stack(2, new_value, 1, old_value, -1) AS (other, change)"
    )
    active_links = (
        link_changes.filter("other <> issue_key")
        .groupBy("issue_key", "other")
        .agg(F.sum("change").alias("net"))
        .filter("net > 0")
    )
    return active_links.selectExpr(
        "greatest(issue_key, other) AS high", "least(issue_key, other) AS low"
    ).distinct()


def _with_min_neighbour(edges: DataFrame, n_edges: int, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return split(edges, [join_key], n_rows=n_edges).lookup(min_neighbours).rows()


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    return _with_min_neighbour(edges, n_edges, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return _with_min_neighbour(edges, n_edges, "high").selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Rewire ``links`` until every node (``high``) points directly to the smallest node in its component (``low``).

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond".
    The edge count never increases, and a chain of n nodes converges in about log(n) iterations.
    """
    edges, metrics = materialize_with_metrics(links, edges=F.count("*"))
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        rewired = next(steps)(edges.select("high", "low"), metrics["edges"])
        deduplicated = rewired.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        next_edges, metrics = materialize_with_metrics(
            deduplicated, edges=F.count("*"), moved=F.count_if("moved")
        )
        delete_materialized(edges)
        edges = next_edges
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return edges.select("high", "low")


def group_linked_issues(issues: DataFrame) -> DataFrame:
    """Return one row per issue or key referenced by a link, with the key and size of its connected component."""
    components = find_connected_components(get_current_links(issues))
    sizes = components.groupBy("low").agg((F.count("*") + 1).alias("size"))
    members = (
        split(components, ["low"])
        .lookup(sizes, "inner")
        .rows()
        .unionByName(sizes.withColumn("high", F.col("low")))
    )
    tracked = issues.select("issue_key", F.lit(True).alias("tracked"))
    return tracked.join(
        members.withColumnRenamed("high", "issue_key"), "issue_key", "full"
    ).selectExpr(
        "issue_key",
        "tracked IS NOT NULL AS in_tracker",
        "coalesce(low, issue_key) AS group_key",
        "coalesce(size, 1) AS group_size",
    )


def linked_issue_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively linked issues so that a widespread incident can be counted once."""
    return group_linked_issues(Helpdesk(spark, data_dir).issues)
