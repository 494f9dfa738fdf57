"""Minimum-cost alignment of each issue's full history with its project's workflow model.

A move is either dropped, at a cost of 1, or kept. Keeping it costs the number of model steps from the current status
to the move's source status, plus any steps the move skips. The optimal alignment is a shortest path over the history.

Histories can be arbitrarily long, so they are split into chunks. Each chunk of a multi-chunk history is first reduced
to a status-to-status cost matrix. These summaries determine the status at every chunk boundary, after which all
chunks are aligned independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.runtime import arrow_schema, materialize, ship_package

START, END = "(start)", "(end)"
CHUNK_MOVES = 4096

_MOVES_PER_TASK = 50_000
_SUMMARY_SCHEMA = (
    "project STRING, issue_key STRING, chunk LONG, to_status STRING, costs BINARY"
)
_BOUNDARY_SCHEMA = "issue_key STRING, chunk LONG, entry INT, exit INT"
_STEP_SCHEMA = (
    "project STRING, issue_key STRING, seq LONG, stop_time TIMESTAMP_NTZ, from_status STRING, to_status STRING, "
    "logged BOOLEAN, kept BOOLEAN"
)

Move = tuple[str | None, str | None]
Columns = Mapping[str, Sequence]


class _WorkflowModel:
    """A project's statuses and their all-pairs shortest path lengths."""

    def __init__(self, routes: pa.Table) -> None:
        self._lengths = {
            (row["from_status"], row["to_status"]): row["steps"]
            for row in routes.to_pylist()
        }
        self.statuses = sorted(
            {START, *(status for pair in self._lengths for status in pair)} - {END}
        )
        self.number = {status: index for index, status in enumerate(self.statuses)}
        self.standing = np.where(np.eye(len(self.statuses)), 0, np.inf)
        lengths = np.array(
            [
                [self._lengths.get((src, dst), np.inf) for dst in self.statuses]
                for src in self.statuses
            ]
        )
        # The step out of START is never logged, so its absence is not penalised.
        lengths[self.number[START]] -= 1
        self._distances = np.minimum(lengths, self.standing)
        # Map each move that can be kept to its target status index and the cost of keeping it from each status.
        self._keeping = {
            (src, dst): (
                self.number[dst],
                self._distances[:, self.number[src]] + n_steps - 1,
            )
            for (src, dst), n_steps in self._lengths.items()
            if END not in (src, dst)
        }

    def advance(self, costs: np.ndarray, move: Move) -> int:
        """Update the per-status ``costs`` in place. Return the predecessor status index, or -1 to drop the move."""
        if move not in self._keeping:
            costs += 1.0
            return -1
        dst, move_costs = self._keeping[move]
        costs_if_kept = costs + move_costs
        predecessor = int(costs_if_kept.argmin())
        costs += 1.0
        if costs_if_kept[predecessor] > costs[dst]:
            return -1
        costs[dst] = costs_if_kept[predecessor]
        return predecessor

    def crossing(self, moves: Sequence[Move]) -> np.ndarray:
        """Return the minimum cost of aligning ``moves`` for every pair of entry and exit statuses."""
        # Track costs relative to dropping every move, so only each move's target column needs updating.
        costs = self.standing.copy()
        for dst, move_costs in filter(None, map(self._keeping.get, moves)):
            costs[:, dst] = np.minimum(
                costs[:, dst], (costs + move_costs).min(axis=1) - 1.0
            )
        return costs + len(moves)

    def finish(
        self, costs: np.ndarray, last_status: str | None
    ) -> tuple[int, str | None]:
        """Return the lowest-cost exit status index and the final status that must be reached from it, if any."""
        if self._lengths.get((last_status, END)) != 1:
            return int(costs.argmin()), None
        return (
            int((costs + self._distances[:, self.number[last_status]]).argmin()),
            last_status,
        )


def _to_column_dict(rows: pa.Table) -> dict[str, pa.ChunkedArray]:
    return dict(zip(rows.column_names, rows.columns))


def _split_chunks(
    rows: pa.Table,
) -> tuple[pa.Table, np.ndarray, list[tuple[Move, ...]]]:
    """Return the sorted rows, the chunk boundary offsets, and the moves in each chunk."""
    ordered = rows.sort_by([("issue_key", "ascending"), ("move_no", "ascending")])
    is_boundary = pc.or_(
        *(
            pc.not_equal(ordered[name][1:], ordered[name][:-1])
            for name in ("issue_key", "chunk")
        )
    )
    offsets = np.flatnonzero(np.concatenate([[True], is_boundary.to_numpy(), [True]]))
    moves = tuple(
        zip(ordered["from_status"].to_numpy(), ordered["to_status"].to_numpy())
    )
    return (
        ordered,
        offsets,
        [moves[start:stop] for start, stop in pairwise(offsets.tolist())],
    )


def _summarise_chunks(rows: pa.Table, model: _WorkflowModel) -> Columns:
    ordered, offsets, chunks = _split_chunks(rows)
    return _to_column_dict(ordered.take(offsets[1:] - 1)) | {
        "costs": [model.crossing(moves).tobytes() for moves in chunks]
    }


def _resolve_chunk_boundaries(summaries: pa.Table, model: _WorkflowModel) -> Columns:
    ordered = summaries.sort_by(
        [("issue_key", "ascending"), ("chunk", "ascending")]
    ).to_pylist()
    boundaries = []
    for _, chunks in groupby(ordered, lambda row: row["issue_key"]):
        costs = model.standing[model.number[START]]
        backpointers = []
        for chunk in chunks:
            total_costs = costs[:, None] + np.frombuffer(chunk["costs"]).reshape(
                len(costs), -1
            )
            costs = total_costs.min(axis=0)
            backpointers.append((chunk, total_costs.argmin(axis=0)))
        status, _ = model.finish(costs, chunk["to_status"])
        for chunk, entry_by_exit in reversed(backpointers):
            boundaries.append(
                (chunk["issue_key"], chunk["chunk"], int(entry_by_exit[status]), status)
            )
            status = int(entry_by_exit[status])
    return dict(zip(("issue_key", "chunk", "entry", "exit"), zip(*boundaries)))


def _align_chunks(rows: pa.Table, model: _WorkflowModel) -> Columns:
    @cache
    def align_chunk(
        moves: Sequence[Move], entry: int | None, exit_: int | None, is_last: bool
    ) -> np.ndarray:
        """Return one row per step: move index, logged and kept flags, and from/to status indices if unlogged."""
        costs = model.standing[model.number[START] if entry is None else entry].copy()
        predecessors = [model.advance(costs, move) for move in moves]
        status, final_status = model.finish(costs, moves[-1][1] if is_last else None)
        status, steps = status if exit_ is None else exit_, []

        def add_unlogged_step(move_index: int, target_status: str | None) -> None:
            if target_status not in (None, model.statuses[status]):
                steps.append(
                    (move_index, False, True, status, model.number[target_status])
                )

        add_unlogged_step(len(moves) - 1, final_status)
        for move_index in reversed(range(len(moves))):
            is_kept = (
                predecessors[move_index] >= 0
                and moves[move_index][1] == model.statuses[status]
            )
            steps.append((move_index, True, is_kept, 0, 0))
            if is_kept:
                status = predecessors[move_index]
                add_unlogged_step(move_index, moves[move_index][0])
        return np.array(steps, np.int64)

    ordered, offsets, chunks = _split_chunks(rows)
    boundaries = (
        ordered.select(["entry", "exit", "is_last"]).take(offsets[1:] - 1).to_pydict()
    )
    alignments = list(map(align_chunk, chunks, *boundaries.values()))
    move_indices, logged, kept, src, dst = np.concatenate(alignments).T
    steps = _to_column_dict(
        ordered.take(move_indices + np.repeat(offsets[:-1], list(map(len, alignments))))
    )
    for name, status_indices in (("from_status", src), ("to_status", dst)):
        steps[name] = pc.if_else(
            logged == 1, steps[name], pa.array(model.statuses).take(status_indices)
        )
    return steps | {"logged": logged == 1, "kept": kept == 1}


def _apply_with_model(
    rows: DataFrame,
    bucket_keys: Sequence[str],
    n_buckets: int,
    routes: DataFrame,
    func: Callable[[pa.Table, _WorkflowModel], Columns],
    schema: str,
) -> DataFrame:
    """Hash each project's rows into buckets by ``bucket_keys`` and apply ``func`` to each bucket and its model."""
    bucketed = rows.withColumn("bundle", F.pmod(F.xxhash64(*bucket_keys), n_buckets))
    lengths = routes.selectExpr(
        "project", "from_status", "to_status", "size(route) - 1 AS steps"
    )
    models = materialize(
        bucketed.select("project", "bundle").distinct().join(lengths, "project")
    )
    output_schema = arrow_schema(schema)
    return (
        bucketed.groupBy("project", "bundle")
        .cogroup(models.groupBy("project", "bundle"))
        .applyInArrow(
            lambda bucket, model: pa.Table.from_pydict(
                func(bucket, _WorkflowModel(model)), output_schema
            ),
            schema,
        )
    )


def align_moves(moves: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each move as a ``logged`` step, ``kept`` or dropped, plus unlogged steps filling gaps between kept moves.

    ``moves`` must be materialized and have a one-based ``move_no`` and an ``is_last`` flag. An alignment begins at
    ``(start)``. If the last move enters a final status it must end there; otherwise it is open and may end anywhere.
    """
    ship_package(moves.sparkSession)
    n_buckets = moves.count() // _MOVES_PER_TASK + 1
    chunk_keys = ["issue_key", "chunk"]
    chunked = moves.withColumn("chunk", F.expr(f"(move_no - 1) DIV {CHUNK_MOVES}"))
    multi_chunk_issues = chunked.filter("is_last AND chunk > 0").selectExpr(
        "issue_key", "explode(sequence(0, chunk)) AS chunk"
    )
    multi_chunk_moves = chunked.join(multi_chunk_issues, chunk_keys, "left_semi")
    summaries = materialize(
        _apply_with_model(
            multi_chunk_moves,
            chunk_keys,
            n_buckets,
            routes,
            _summarise_chunks,
            _SUMMARY_SCHEMA,
        )
    )
    boundaries = materialize(
        _apply_with_model(
            summaries,
            ["issue_key"],
            n_buckets,
            routes,
            _resolve_chunk_boundaries,
            _BOUNDARY_SCHEMA,
        )
    )
    return _apply_with_model(
        chunked.join(boundaries, chunk_keys, "left"),
        chunk_keys,
        n_buckets,
        routes,
        _align_chunks,
        _STEP_SCHEMA,
    )
