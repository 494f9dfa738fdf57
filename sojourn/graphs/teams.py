"""Louvain community detection on the handoff graph.

Each node moves to the team with the highest modularity gain until no move improves modularity. Each team is then
aggregated into one node of a smaller graph, where the same moves merge whole teams. This repeats until no teams merge.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.analytics.people import extract_handoffs
from sojourn.helpdesk import Helpdesk
from sojourn.operators.groups import SkewedGroups, split
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized

# Ignore gains below this fraction of a member's weighted degree, since they could be rounding errors.
_MIN_MODULARITY_GAIN = 1e-9


class _TeamAssignment(NamedTuple):
    """Members with their current ``team`` and ``best`` candidate team, plus summary metrics.

    ``restless`` is the number of members whose best candidate differs from their current team. ``inside`` is the
    fraction of total edge weight within teams, and ``expected`` is the fraction expected by chance.
    """

    members: DataFrame
    restless: int
    inside: float
    expected: float

    def modularity(self, resolution: float = 1) -> float:
        return self.inside - resolution * self.expected


def _candidate_teams(
    edges: SkewedGroups, members: DataFrame, n_edges: int
) -> DataFrame:
    """Return each member's current and neighbouring teams, with the edge ``weight`` to each team and its ``volume``."""
    current_teams = members.selectExpr("login", "team AS option", "0L AS weight")
    neighbours = edges.lookup(
        members.selectExpr("login AS other", "team AS option"), "inner"
    ).rows()
    weights = (
        current_teams.unionByName(neighbours.drop("other"))
        .groupBy("login", "option")
        .agg(F.expr("sum(weight) AS weight"))
    )
    volumes = members.groupBy(F.col("team").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    with_volumes = (
        split(weights, ["option"], n_rows=2 * n_edges).lookup(volumes, "inner").rows()
    )
    return (
        split(with_volumes, ["login"], n_rows=2 * n_edges)
        .lookup(members, "inner")
        .rows()
    )


def _evaluate_assignment(
    candidates: DataFrame, total_weight: int, resolution: float
) -> _TeamAssignment:
    """Score the assignment and pick each member's best team. Integer sums keep this independent of partitioning."""
    gain = f"weight - {resolution}D * degree / {total_weight} * (volume - if(option = team, degree, 0))"
    best_candidates = candidates.groupBy("login", "degree", "own_weight", "team").agg(
        F.expr(
            f"max(struct({gain} + if(option = team, {_MIN_MODULARITY_GAIN} * degree, 0) AS gain, option, volume)) AS best"
        ),
        F.expr(f"max({gain}) FILTER (WHERE option = team)").alias("gain_of_staying"),
        F.expr("sum(weight) FILTER (WHERE option = team)").alias("inside"),
        F.expr("max(volume) FILTER (WHERE option = team)").alias("volume"),
    )
    members, metrics = materialize_with_metrics(
        best_candidates,
        restless=F.expr("count_if(best.option <> team)"),
        inside=F.expr("coalesce(sum(inside + own_weight), 0)"),
        squared_volumes=F.expr(
            "coalesce(sum(CAST(degree AS DECIMAL(19)) * volume), 0)"
        ),
    )
    return _TeamAssignment(
        members,
        metrics["restless"],
        metrics["inside"] / total_weight,
        int(metrics["squared_volumes"]) / total_weight**2,
    )


def _reassign_members(
    current: _TeamAssignment, iteration: int, failures: int
) -> DataFrame:
    """Move members to their best candidate team.

    In the first iteration members only move towards higher-volume teams, which stops pairs from swapping teams.
    Simultaneous moves can still cancel out, so each failed iteration halves the fraction of members allowed to move,
    down to the single member with the highest gain.
    """
    if current.restless <= 2**failures:
        max_gain_login = F.expr(
            "max_by(login, struct(best.gain - gain_of_staying, login))"
        )
        can_move = (
            F.col("login")
            == current.members.filter("best.option <> team")
            .agg(max_gain_login)
            .first()[0]
        )
    elif iteration == 0:
        can_move = F.expr(
            "best.volume > volume OR (best.volume = volume AND best.option > team)"
        )
    else:
        can_move = F.expr(f"pmod(xxhash64({iteration}, login), {2**failures}) = 0")
    team = F.when(can_move, F.col("best.option")).otherwise(F.col("team"))
    return current.members.select("login", "degree", "own_weight", team.alias("team"))


def _optimise_modularity(
    edges: DataFrame, n_edges: int, total_weight: int, resolution: float
) -> tuple[_TeamAssignment, bool]:
    """Run local moves from singleton teams until convergence. Return the assignment and whether any member moved."""
    non_loop_edges = split(edges.filter("login <> other"), ["other"], n_rows=n_edges)

    def evaluate(members: DataFrame) -> _TeamAssignment:
        return _evaluate_assignment(
            _candidate_teams(non_loop_edges, members, n_edges), total_weight, resolution
        )

    degrees = edges.groupBy("login").agg(
        F.sum("weight").alias("degree"),
        F.expr("sum(if(login = other, weight, 0)) AS own_weight"),
    )
    initial = best = evaluate(materialize(degrees.withColumn("team", F.col("login"))))
    iterations, failures = count(), 0
    while best.restless:
        trial = evaluate(_reassign_members(best, next(iterations), failures))
        if (
            trial.modularity(resolution) > best.modularity(resolution)
            or best.restless <= 2**failures
        ):
            best, trial, failures = trial, best, max(failures - 1, 0)
        else:
            failures += 1
        delete_materialized(trial.members)
    return best, best is not initial


def _map_members_to_teams(
    df: DataFrame, column: str, members: DataFrame, n_rows: int
) -> DataFrame:
    """Replace each member in ``column`` with its team."""
    teams = members.select(F.col("login").alias(column), F.col("team").alias("_team"))
    joined = split(df, [column], n_rows=n_rows).lookup(teams, "inner").rows()
    return materialize(joined.withColumn(column, F.col("_team")).drop("_team"))


def find_teams(handoffs: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Cluster the logins in ``handoffs`` into teams, each named after its smallest login.

    In a large organisation modularity favours merging small, weakly connected teams (the resolution limit). A
    ``resolution`` above 1 keeps them separate. The returned ``modularity`` is always computed at resolution 1.
    """
    bidirectional = handoffs.selectExpr(
        "stack(2, from_login, to_login, to_login, from_login) AS (login, other)"
    )
    weights = bidirectional.groupBy("login", "other").agg(F.count("*").alias("weight"))
    edges, metrics = materialize_with_metrics(
        weights, ties=F.count("*"), total=F.sum("weight")
    )
    n_edges = metrics["ties"]
    total_weight = metrics["total"] or 1
    nodes = materialize(
        edges.groupBy("login")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("team", F.col("login"))
    )

    while True:
        best, has_moved = _optimise_modularity(edges, n_edges, total_weight, resolution)
        if not has_moved:
            break
        nodes = _map_members_to_teams(nodes, "team", best.members, n_edges)
        team_edges = _map_members_to_teams(
            _map_members_to_teams(edges, "login", best.members, n_edges),
            "other",
            best.members,
            n_edges,
        )
        edges = materialize(
            team_edges.groupBy("login", "other").agg(F.sum("weight").alias("weight"))
        )

    teams = nodes.groupBy("team").agg(
        F.min("login").alias("name"), F.count("*").alias("team_size")
    )
    return (
        split(nodes, ["team"], n_rows=n_edges)
        .lookup(teams, "inner")
        .rows()
        .select(
            F.col("login").alias("author_login"),
            F.col("degree").alias("n_handoffs"),
            F.col("name").alias("team"),
            "team_size",
            F.lit(best.modularity()).alias("modularity"),
        )
    )


def discover_teams(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect teams of staff who work together, based on issue handoffs."""
    helpdesk = Helpdesk(spark, data_dir)
    return find_teams(extract_handoffs(helpdesk.log, helpdesk.workflow), resolution)
