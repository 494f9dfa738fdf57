from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from sojourn.graphs.links import find_connected_components
from sojourn.graphs.parents import roll_up_trees
from sojourn.graphs.rank import handoff_rank, page_rank
from sojourn.graphs.teams import discover_teams, find_teams
from tests.builders import make_df, collect_tuples
from tests.compare import sql_rows

HANDOFFS_SCHEMA = "from_login STRING, to_login STRING"


def test_connected_components_handle_long_chain_and_hub(splitting):
    rng = random.Random(1)
    chain = rng.sample([f"A-{i}" for i in range(300)], 300)
    spokes = [f"B-{i}" for i in range(200)]
    edges = [
        *pairwise(chain),
        *((spoke, "B-5x") for spoke in spokes),
        ("C-1", "C-2"),
        ("C-2", "C-3"),
        ("C-3", "C-1"),
    ]
    components_df = find_connected_components(
        make_df(
            splitting,
            [(max(edge), min(edge)) for edge in edges],
            "high STRING, low STRING",
        )
    )
    expected = (
        dict.fromkeys(chain, "A-0")
        | dict.fromkeys([*spokes, "B-5x"], "B-0")
        | {"C-2": "C-1", "C-3": "C-1"}
    )
    assert sorted(collect_tuples(components_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("height", [16, 17])
def test_rollup_aggregates_trees_and_returns_nulls_for_cycles(splitting, height):
    chain = [(f"T-{depth}", f"T-{depth - 1}", 1) for depth in range(height)]
    leaves = [(f"F-{i}", "T-3", 10) for i in range(100)]
    cyclic = [
        ("L-1", "L-2", 5),
        ("L-2", "L-1", 5),
        ("L-3", "L-2", 5),
        ("L-4", "L-4", 5),
    ]
    nodes_df = make_df(
        splitting,
        [*chain, *leaves, *cyclic, ("S-1", None, 7)],
        "issue_key STRING, parent STRING, own_seconds BIGINT",
    )

    expected = [
        (
            key,
            1,
            "T-0",
            depth,
            height - depth - 1 + 100 * (depth <= 3),
            height - depth + 1000 * (depth <= 3),
        )
        for depth, (key, _, _) in enumerate(chain)
    ]
    expected += [(key, 10, "T-0", 4, 0, 10) for key, _, _ in leaves]
    expected += [(key, 5, None, None, None, None) for key, _, _ in cyclic] + [
        ("S-1", 7, "S-1", 0, 0, 7)
    ]
    assert sorted(collect_tuples(roll_up_trees(nodes_df))) == sorted(expected)


def reference_page_rank(weights: dict) -> dict:
    logins = sorted({login for edge in weights for login in edge})
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in logins] for src in logins], dtype=float
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = (adjacency / adjacency.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            logins,
            np.linalg.solve(
                np.eye(len(logins)) - 0.85 * transition,
                np.full(len(logins), 0.15 / len(logins)),
            ),
        )
    )


def sample_handoffs(folder) -> dict:
    return {
        (row["from_login"], row["to_login"]): row["n_handoffs"]
        for row in sql_rows(folder, "handoff_network")
    }


def test_page_rank_matches_reference_with_sinks_sources_and_disconnected_components(
    spark,
):
    weights = {
        ("a", "b"): 3,
        ("b", "a"): 1,
        ("b", "sink"): 2,
        ("source", "a"): 1,
        ("", "y"): 1,
        ("y", ""): 4,
    }
    ranks_df = page_rank(
        make_df(
            spark,
            [(*edge, n) for edge, n in weights.items()],
            f"{HANDOFFS_SCHEMA}, count BIGINT",
        )
    )
    assert dict(collect_tuples(ranks_df, "author_login", "score")) == pytest.approx(
        reference_page_rank(weights), abs=1e-9
    )
    assert collect_tuples(
        ranks_df.filter("author_login = 'a'"), "n_given", "n_received"
    ) == [(3, 2)]


def test_page_rank_matches_reference_with_skewed_out_degree(splitting):
    weights = {("dispatcher", f"u{i}"): i + 1 for i in range(60)} | {
        ("u1", "dispatcher"): 1
    }
    edges_df = make_df(
        splitting,
        [(*edge, n) for edge, n in weights.items()],
        f"{HANDOFFS_SCHEMA}, count BIGINT",
    )
    ranks_df = page_rank(edges_df)
    assert dict(collect_tuples(ranks_df, "author_login", "score")) == pytest.approx(
        reference_page_rank(weights), abs=1e-9
    )


def test_handoff_rank_matches_reference_on_sample_data(spark, sample_dir):
    scores = dict(
        collect_tuples(
            handoff_rank(spark, sample_dir("0.001")), "author_login", "score"
        )
    )
    assert scores == pytest.approx(
        reference_page_rank(sample_handoffs(sample_dir("0.001"))), abs=1e-9
    )


def modularity(weights: dict, membership: dict) -> float:
    total_weight = sum(weights.values())
    volumes = Counter()
    for edge, weight in weights.items():
        for login in edge:
            volumes[membership[login]] += weight
    intra_team_weight = sum(
        weight
        for (src, dst), weight in weights.items()
        if membership[src] == membership[dst]
    )
    return intra_team_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_recovers_known_teams_regardless_of_partitioning(spark, splitting):
    known_teams = [
        [f"{team}{member}" for member in range(size)]
        for team, size in zip("abcd", (12, 5, 4, 2))
    ]
    edges = 3 * [edge for team in known_teams for edge in combinations(team, 2)] + [
        ("a1", "b1"),
        ("b2", "c2"),
        ("c3", "a3"),
    ]
    expected = {login: team[0] for team in known_teams for login in team}
    for session, partitions in ((spark, 1), (splitting, 7)):
        teams_df = find_teams(
            make_df(session, edges, HANDOFFS_SCHEMA).repartition(partitions)
        )
        assert dict(collect_tuples(teams_df, "author_login", "team")) == expected
        assert teams_df.first()["modularity"] == pytest.approx(
            modularity(Counter(edges), expected)
        )


@pytest.mark.parametrize(("resolution", "are_merged"), [(1, True), (3, False)])
def test_ring_of_small_teams_is_merged_only_at_low_resolution(
    spark, resolution, are_merged
):
    edges = [
        edge
        for team in range(16)
        for edge in combinations([f"{team}{member}" for member in "abc"], 2)
    ]
    edges += [(f"{team}a", f"{(team + 1) % 16}b") for team in range(16)]
    membership = dict(
        collect_tuples(
            find_teams(make_df(spark, edges, HANDOFFS_SCHEMA), resolution),
            "author_login",
            "team",
        )
    )
    ground_truth = {login: f"{login[:-1]}a" for login in membership}
    assert (membership != ground_truth) == are_merged
    assert modularity(Counter(edges), membership) >= modularity(
        Counter(edges), ground_truth
    )


def test_discovers_high_modularity_teams_in_sample_data(spark, sample_dir):
    members = discover_teams(spark, sample_dir("0.01")).collect()
    weights = sample_handoffs(sample_dir("0.01"))
    membership = {row["author_login"]: row["team"] for row in members}
    assert modularity(weights, membership) >= 0.4
    for row in members:
        team_logins = [
            login for login, team in membership.items() if team == row["team"]
        ]
        assert (row["team"], row["team_size"]) == (min(team_logins), len(team_logins))
        assert row["n_handoffs"] == sum(
            weight for edge, weight in weights.items() if row["author_login"] in edge
        )
        assert row["modularity"] == pytest.approx(modularity(weights, membership))
