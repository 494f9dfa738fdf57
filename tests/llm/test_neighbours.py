from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from sojourn.llm import neighbours
from sojourn.llm.neighbours import VectorIndex, nearest_neighbours
from sojourn.llm.queries import embedding_neighbours, read_table
from sojourn.llm.router import balanced_partition, l2_normalise, build_knn_graph
from sojourn.runtime import create_local_dataframe


def table(spark, rows):
    rows_with_extra_column = [(n, vector, "extra") for n, vector in rows]
    return create_local_dataframe(
        spark,
        rows_with_extra_column,
        "vec_id LONG, embedding ARRAY<DOUBLE>, cell STRING",
    )


def make_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(30, 16))[rng.integers(30, size=n)] + 0.3 * rng.normal(
        size=(n, 16)
    )


def collect_ranked_neighbours(df) -> dict[int, list[tuple[int, float]]]:
    matches_by_query = defaultdict(list)
    for row in df.orderBy("query_id", "rank").collect():
        matches_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(matches_by_query[row.query_id])
    return matches_by_query


def recall_at_k(matches_by_query, vectors: np.ndarray, k: int) -> float:
    recalls = []
    for query_id, matches in matches_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [score for _, score in matches] == pytest.approx(
            [scores[n] for n, _ in matches], rel=1e-12
        )
        assert len(matches) == k and matches == sorted(
            matches, key=lambda match: (-match[1], match[0])
        )
        scores[query_id] = -np.inf
        recalls.append(
            len(set(np.argsort(-scores, kind="stable")[:k]) & {n for n, _ in matches})
            / k
        )
    return np.mean(recalls)


def test_partitions_are_balanced_with_small_edge_cut():
    points = l2_normalise(make_clustered_vectors(2000))
    graph = build_knn_graph(points, 11)
    partition_ids = balanced_partition(points, graph, 10, np.random.default_rng(0))
    assert (
        180 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 220
    )
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_clustered_vectors_need_few_probes(spark):
    vectors_df = table(spark, enumerate(make_clustered_vectors(3000).tolist())).drop(
        "cell"
    )
    index = VectorIndex.build(vectors_df, sample_size=2000, points_per_cell=100)
    assert index.sizes.sum() == 3000 and len(index.sizes) == 20
    assert index.recall_by_probes(vectors_df, 10)[2] > 0.9


def test_tiled_search_handles_varying_norms_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_VECTORS", 150)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 30)
    monkeypatch.setattr(neighbours, "_QUERIES_AT_ONCE", 7)
    vectors = make_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        size=(3000, 1)
    )
    vectors[::3] = 40 * l2_normalise(vectors[:1])
    vectors_df = table(spark, enumerate(vectors.tolist()))
    result = collect_ranked_neighbours(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=10)
    )
    assert len(result) == 150 and recall_at_k(result, vectors, 10) >= 0.9
    assert [n for n, _ in result[60] if n % 3 == 0] == list(range(0, 30, 3))[
        : sum(n % 3 == 0 for n, _ in result[60])
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    assert collect_ranked_neighbours(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id NOT BETWEEN 1 AND 3"))
    ) == {0: [(1, 2), (2, 2), (3, -1)]}


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert (
        nearest_neighbours(
            table(spark, rows), table(spark, rows).filter("vec_id = 0")
        ).count()
        == 0
    )


def test_recall_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir(0.1), "embeddings").orderBy("vec_id").collect()
    result = collect_ranked_neighbours(embedding_neighbours(spark, sample_dir(0.1)))
    assert list(result) == list(range(0, len(rows), 20))
    assert recall_at_k(result, np.array([row.embedding for row in rows]), 20) >= 0.9
