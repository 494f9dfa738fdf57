"""Weighted PageRank over the handoffs between people.

Each step of the power iteration is one join and one aggregation. Plain iteration converges slowly when teams rarely
hand off work to each other, so a step starts from the linear combination of recent iterates that minimises the
residual (Anderson acceleration). This needs only a few global sums, collected as observed metrics during each write.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.analytics.people import extract_handoffs
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import SkewedGroups, split
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized

ACCELERATION_HISTORY_SIZE = 12


def _login_totals(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, from_login, count, 0L, to_login, 0L, count) AS (login, given, received)"
    )
    return endpoints.groupBy("login").agg(
        F.sum("given").alias("n_given"), F.sum("received").alias("n_received")
    )


def _normalise_edge_weights(
    edges: DataFrame, totals: DataFrame, damping: float
) -> DataFrame:
    """Normalise each edge weight by its source's weighted out-degree and apply the damping factor."""
    with_out_degree = (
        split(edges, ["from_login"])
        .lookup(totals.selectExpr("login AS from_login", "n_given"), "inner")
        .rows()
    )
    return with_out_degree.select(
        "from_login", "to_login", (damping * F.expr("count / n_given")).alias("share")
    )


def _page_rank_step(
    logins: DataFrame,
    weighted_edges: SkewedGroups,
    mixing_weights: np.ndarray,
    damping: float,
) -> DataFrame:
    """Propagate a weighted sum of earlier ``scores`` along the edges and prepend the result and residual to the history."""
    mixed_score_sql = " + ".join(
        f"{weight!r}D * scores[{lag}]"
        for lag, weight in enumerate(mixing_weights.tolist())
    )
    current = logins.withColumn("score", F.expr(mixed_score_sql))
    contributions = weighted_edges.lookup(
        current.selectExpr("login AS from_login", "score"), "inner"
    ).rows()
    received = contributions.groupBy(F.expr("to_login AS login")).agg(
        F.expr("sum(score * share) AS received")
    )
    new_score = F.zeroifnull("received") + (1 - damping)
    latest = {"scores": new_score, "changes": new_score - F.col("score")}
    history = {
        name: F.slice(F.array_prepend(name, value), 1, ACCELERATION_HISTORY_SIZE)
        for name, value in latest.items()
    }
    return (
        current.join(received, "login", "left")
        .withColumns(history)
        .drop("score", "received")
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Given the residuals' Gram matrix, solve for weights that sum to 1 and minimise the combined residual norm."""
    norms = np.sqrt(gram_matrix.diagonal())
    weights = np.linalg.solve(
        gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms)), 1 / norms
    )
    return weights / norms / (weights / norms).sum()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank over a materialized edge table of ``from_login``, ``to_login`` and ``count``.

    Iteration stops once the L1 error bound is within ``tolerance``. The teleportation term is the same for
    every login, so it is held constant and the scores are normalised to sum to 1 at the end.
    """
    initial_state = _login_totals(edges).selectExpr(
        "*", "array(1D) AS scores", "CAST(array() AS ARRAY<DOUBLE>) AS changes"
    )
    logins = materialize(initial_state)
    materialized_edges, edge_metrics = materialize_with_metrics(
        _normalise_edge_weights(edges, logins, damping), edges=F.count("*")
    )
    weighted_edges = split(
        materialized_edges, ["from_login"], n_rows=edge_metrics["edges"]
    )

    mixing_weights, gram_matrix, residual_at_last_mixing = (
        np.ones(1),
        np.zeros((0, 0)),
        math.inf,
    )
    while True:
        gram_matrix = np.pad(gram_matrix, (1, 0))[
            :ACCELERATION_HISTORY_SIZE, :ACCELERATION_HISTORY_SIZE
        ]
        inner_products = {
            f"with_{lag}": F.expr(f"sum(changes[0] * changes[{lag}])")
            for lag in range(len(gram_matrix))
        }
        next_state, metrics = materialize_with_metrics(
            _page_rank_step(logins, weighted_edges, mixing_weights, damping),
            total=F.expr("coalesce(sum(scores[0]), 1)"),
            change=F.expr("coalesce(sum(abs(changes[0])), 0)"),
            **inner_products,
        )
        delete_materialized(logins)
        logins = next_state
        if metrics["change"] * damping / (1 - damping) <= tolerance * metrics["total"]:
            break
        gram_matrix[0] = gram_matrix[:, 0] = [metrics[name] for name in inner_products]
        # Plain steps always reduce the residual, so use them after an accelerated step until it has dropped enough.
        mixing_weights = np.ones(1)
        if metrics["change"] <= damping * residual_at_last_mixing:
            mixing_weights = _solve_mixing_weights(gram_matrix)
            residual_at_last_mixing = metrics["change"]

    delete_materialized(materialized_edges)
    normalised_score = (F.col("scores")[0] / metrics["total"]).alias("score")
    return logins.select(
        F.col("login").alias("author_login"), "n_given", "n_received", normalised_score
    )


def handoff_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank staff by PageRank over the handoff graph to identify the people the helpdesk depends on."""
    helpdesk = Helpdesk(spark, data_dir)
    return page_rank(
        materialize(
            extract_handoffs(helpdesk.log, helpdesk.workflow)
            .groupBy("from_login", "to_login")
            .count()
        ),
        damping,
    )
