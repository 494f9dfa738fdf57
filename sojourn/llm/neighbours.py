"""Approximate search for the largest inner products, in learned partitions.

Every vector is stored in the cell that the :class:`~sojourn.llm.router.Router` finds most probable, and a query is
compared exactly with all vectors of its few most probable cells. How many it needs depends on the data, so that
number is measured against brute force. A cell with many vectors or many queries is searched in tiles of bounded size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm.batches import map_batches
from sojourn.llm.ragged import lengths_to_offsets, positions_in_runs, run_start_mask
from sojourn.llm.router import Router
from sojourn.runtime import (
    arrow_schema,
    create_local_dataframe,
    materialize,
    delete_materialized,
)

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE, cell INT"
_MAX_SAMPLE_VALUES = 2**23
# A row is shuffled once for each tile that it is in, so square tiles move the least data.
_TILE_VECTORS = _TILE_QUERIES = 4096
_QUERIES_AT_ONCE = 512


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` where both are given and the vector is finite and not zero, once per id."""
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.max("embedding").cast("array<double>").alias("embedding"))
    )


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["embedding"])).reshape(len(rows), -1)


def _bounded_sample(vectors: DataFrame, size: int) -> pa.Table:
    """The ``size`` vectors with the least hashes of their ids. Only ids are sorted."""
    ids = vectors.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(size)
    return (
        vectors.join(F.broadcast(ids), "vec_id", "left_semi")
        .toArrow()
        .sort_by("vec_id")
    )


def best_matches(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
) -> list[np.ndarray]:
    """Each query's ``k`` best vectors other than itself, with their scores and cells.

    A matrix product makes a shortlist. Its rounding depends on where a vector lies in the matrix, so the shortlist
    is summed again term by term, which gives equal vectors equal scores in whatever tile they are.
    """
    query_ids, ids, cells = map(
        np.asarray, (queries["vec_id"], vectors["vec_id"], vectors["cell"])
    )
    asked, stored = _embedding_matrix(queries), _embedding_matrix(vectors)
    # Of many equal vectors only the first few can win.
    kinds = np.unique(stored.view(f"V{stored[0].nbytes}").ravel(), return_inverse=True)[
        1
    ]
    order = np.lexsort([ids, kinds])
    order = order[positions_in_runs(run_start_mask(kinds[order])) <= k]
    ids, cells, stored = ids[order], cells[order], stored[order]

    rough = asked @ stored.T
    others = query_ids[:, None] != ids
    cut = np.partition(np.where(others, rough, -np.inf), -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids))
    ]
    slack = 1e-12 * np.abs(asked).sum(axis=1) * np.abs(stored).max()
    rows, columns = np.nonzero(others & (rough >= (cut - slack)[:, None]))
    scores = sum(
        left.take(rows) * right.take(columns)
        for left, right in zip(asked.T.copy(), stored.T.copy())
    )

    order = np.lexsort([ids[columns], -scores, rows])
    order = order[positions_in_runs(run_start_mask(rows[order])) < k]
    return [
        query_ids[rows[order]],
        ids[columns[order]],
        scores[order],
        cells[columns[order]],
    ]


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(nearest_first)).filter(
        F.col("rank") <= k
    )


def _cell_sizes(rows: DataFrame, n_cells: int) -> np.ndarray:
    sizes = dict(rows.groupBy("cell").count().collect())
    return np.array([sizes.get(cell, 0) for cell in range(n_cells)])


def _block_columns(sizes: np.ndarray, block_size: int) -> tuple[Column, Column]:
    """The block of its cell that a row belongs to, and a generator of all blocks of that cell."""
    count = F.lit(np.maximum(1, -(-sizes // block_size)))[F.col("cell")]
    return F.pmod(F.xxhash64("vec_id"), count), F.explode(
        F.sequence(F.lit(0), count - 1)
    )


@dataclass(frozen=True)
class VectorIndex:
    """Stored ``vectors`` with their ``cell``, the ``router`` that chose it, and the number of vectors in each cell."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_size: int, points_per_cell: int
    ) -> VectorIndex:
        """Index all of the usable, equally long ``vectors``, in cells learned from ``sample_size`` of them."""
        router = Router.fit(
            _embedding_matrix(_bounded_sample(vectors, sample_size)), points_per_cell
        )

        def place(batch: pa.RecordBatch) -> Iterator[tuple]:
            yield batch["vec_id"], batch["embedding"], router.logits(
                _embedding_matrix(batch)
            ).argmax(axis=1)

        placed = materialize(
            map_batches(
                vectors, place, "vec_id LONG, embedding ARRAY<DOUBLE>, cell INT"
            )
        )
        return cls(placed, router, _cell_sizes(placed, router.n_cells))

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_size: int = _QUERIES_AT_ONCE
    ) -> np.ndarray:
        """The recall with 1, 2, 3 and more probes, from a brute-force search of all vectors for some of the queries."""
        sample = _bounded_sample(queries, sample_size)
        if not len(sample) or self.sizes.sum() < 2:
            return np.ones(self.router.n_cells)
        truth = _top_k_per_query(
            map_batches(
                self.vectors,
                lambda batch: [best_matches(sample, batch, k)],
                _MATCH_SCHEMA,
            ),
            k,
        ).toArrow()
        probe_of_cell = np.argsort(
            self.router.routes(_embedding_matrix(sample)), axis=1
        )
        asked_by = np.searchsorted(
            sample["vec_id"].to_numpy(), truth["query_id"].to_numpy()
        )
        found_at = probe_of_cell[asked_by, truth["cell"].to_numpy()]
        return np.cumsum(np.bincount(found_at, minlength=self.router.n_cells)) / len(
            truth
        )

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Search ``n_probes`` cells for each query, or more where those hold too few vectors."""
        router, sizes = self.router, self.sizes

        def route(batch: pa.RecordBatch) -> Iterator[tuple]:
            routes = router.routes(_embedding_matrix(batch))
            probed = (np.arange(len(sizes)) < n_probes) | (
                np.cumsum(sizes[routes], axis=1) - sizes[routes] <= k
            )
            probed &= sizes[routes] > 0
            cells = pa.ListArray.from_arrays(
                lengths_to_offsets(probed.sum(axis=1)), routes[probed].astype(np.int32)
            )
            yield batch["vec_id"], batch["embedding"], cells

        routed = materialize(
            map_batches(
                queries, route, "vec_id LONG, embedding ARRAY<DOUBLE>, cells ARRAY<INT>"
            )
        )
        probes = routed.select("vec_id", "embedding", F.explode("cells").alias("cell"))
        own_column, every_column = _block_columns(sizes, _TILE_VECTORS)
        own_row, every_row = _block_columns(
            _cell_sizes(probes, router.n_cells), _TILE_QUERIES
        )
        asking = probes.withColumn("row", own_row).withColumn("column", every_column)
        stored = self.vectors.withColumn("row", every_row).withColumn(
            "column", own_column
        )
        schema = arrow_schema(_MATCH_SCHEMA)

        def search_tile(asked: pa.Table, found: pa.Table) -> pa.Table:
            if not len(asked) or not len(found):
                return schema.empty_table()
            parts = (
                asked.slice(start, _QUERIES_AT_ONCE)
                for start in range(0, len(asked), _QUERIES_AT_ONCE)
            )
            return pa.concat_tables(
                pa.table(best_matches(part, found, k), schema=schema) for part in parts
            )

        tile = ("cell", "row", "column")
        matches = (
            asking.groupBy(*tile)
            .cogroup(stored.groupBy(*tile))
            .applyInArrow(search_tile, _MATCH_SCHEMA)
        )
        return _top_k_per_query(matches, k).select(
            "query_id", "rank", "vec_id", "score"
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    sample_size: int = 16_384,
    points_per_cell: int = 128,
) -> DataFrame:
    """For each query the ``k`` vectors found with the largest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``. A query never finds its own id, and ties go to the smaller id.
    Scores are exact in double precision. A vector takes no part if it or its id is null, if it is zero, has a null or
    non-finite component, or has another length than most. Of vectors that share an id the greatest counts.

    The cells are learned from at most ``sample_size`` vectors and 64 MiB, one for every ``points_per_cell`` of them.
    Each query probes as many as it takes to reach ``target_recall`` on a sample of the queries.
    """
    usable = materialize(filter_valid_vectors(vectors))
    commonest = (
        usable.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if commonest is None:
        return create_local_dataframe(
            vectors.sparkSession,
            [],
            "query_id LONG, rank INT, vec_id LONG, score DOUBLE",
        )

    fits = F.size("embedding") == commonest["size"]
    sample_size = min(sample_size, max(1, _MAX_SAMPLE_VALUES // commonest["size"]))
    index = VectorIndex.build(usable.filter(fits), sample_size, points_per_cell)
    delete_materialized(usable)

    asked = materialize(filter_valid_vectors(queries).filter(fits))
    recalls = index.recall_by_probes(asked, k)
    n_probes = min(int(np.searchsorted(recalls, target_recall)) + 1, len(recalls))
    log.info(
        "Probing %d of %d cells, for a measured recall of %.3f",
        n_probes,
        len(recalls),
        recalls[n_probes - 1],
    )
    return index.search(asked, k, n_probes)
