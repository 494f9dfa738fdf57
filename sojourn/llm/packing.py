"""Pack document pieces into training sequences with very little padding.

Pieces of equal length are interchangeable, so the plan is built from a length histogram whose size is bounded by the
sequence capacity, regardless of corpus size. Each sequence starts with the longest remaining piece, and a subset-sum
index finds up to three lengths that fill it exactly. That pattern is repeated as often as the counts allow. Pieces
without an exact fit are packed by best-fit decreasing. Spark then ranks the pieces of each length and joins them to
their slots, so the packing is global and independent of partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators.groups import as_global_group, running_sum
from sojourn.runtime import create_local_dataframe, materialize_with_metrics

_SLOT_SCHEMA = "_length LONG, _first_rank LONG, _end_rank LONG, _first_sequence LONG, _copies LONG, _first_offset LONG"


class PackingPattern(NamedTuple):
    """A sequence layout used ``sequences`` times, with ``contents`` as (length, copies) and ``gap`` unused tokens."""

    gap: int
    contents: tuple[tuple[int, int], ...]
    sequences: int

    def adding(self, length: int, copies: int, sequences: int) -> PackingPattern:
        return PackingPattern(
            self.gap - length * copies, (*self.contents, (length, copies)), sequences
        )


class _SumIndex:
    """A subset-sum index over the lengths of the remaining pieces.

    ``counts`` is indexed by length and ``_pairs`` by the sum of two lengths. Triples are found by combining a single
    length with an entry of ``_pairs``. Both arrays are updated as lengths are exhausted.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        present = (counts > 0).astype(np.int64)
        self._pairs = np.convolve(present, present)

    def take(self, length: int, n_pieces: int) -> None:
        self.counts[length] -= n_pieces
        if not self.counts[length]:
            self._pairs[length : length + len(self.counts)] -= 2 * (self.counts > 0)
            self._pairs[2 * length] -= 1

    def uses(self, lengths: Sequence[int]) -> int:
        """Return how many times this combination of lengths can be formed from the remaining pieces."""
        return min(
            int(self.counts[length]) // copies
            for length, copies in Counter(lengths).items()
        )

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of lengths that sum to ``gap``.

        Those with fewer, more evenly sized pieces come first, which saves short pieces for small gaps.
        """
        if not gap or self.counts[gap]:
            yield (gap,) if gap else ()
        yield from self._pairs_making(gap, 1)
        shortest = np.arange(gap // 3, 0, -1)
        for length in shortest[
            (self.counts[shortest] > 0) & (self._pairs[gap - shortest] > 0)
        ].tolist():
            yield from (
                (*pair, length) for pair in self._pairs_making(gap - length, length)
            )

    def _pairs_making(self, total: int, min_length: int) -> list[tuple[int, int]]:
        if not self._pairs[total]:
            return []
        shorter = np.arange(total // 2, min_length - 1, -1)
        shorter = shorter[
            (self.counts[shorter] > 0) & (self.counts[total - shorter] > 0)
        ]
        return [(total - length, length) for length in shorter.tolist()]


def _best_fit_decreasing(
    residuals: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the fullest sequence with room. Identical sequences are updated in bulk."""
    patterns = [PackingPattern(capacity, (), sum(residuals.values()))]
    for length, remaining in sorted(residuals.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(
                bisect_left(patterns, length, key=lambda pattern: pattern.gap)
            )
            copies = min(best_fit.gap // length, remaining)
            n_sequences = min(best_fit.sequences, remaining // copies)
            insort(patterns, best_fit.adding(length, copies, n_sequences))
            if n_sequences < best_fit.sequences:
                insort(
                    patterns,
                    best_fit._replace(sequences=best_fit.sequences - n_sequences),
                )
            remaining -= copies * n_sequences
    return [pattern for pattern in patterns if pattern.contents]


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan packing patterns from a length histogram. There are at most a few patterns per distinct length."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[list(histogram)] = list(histogram.values())
    available = _SumIndex(counts)
    exact_patterns = []
    residuals = {}
    for longest in sorted(histogram, reverse=True):
        while available.counts[longest]:
            candidates = (
                (longest, *complement)
                for complement in available.complements(capacity - longest)
            )
            if lengths := next(filter(available.uses, candidates), None):
                exact_patterns.append(
                    PackingPattern(
                        0, tuple(Counter(lengths).items()), available.uses(lengths)
                    )
                )
                for length, copies in exact_patterns[-1].contents:
                    available.take(length, copies * exact_patterns[-1].sequences)
            else:
                residuals[longest] = int(available.counts[longest])
                available.take(longest, residuals[longest])
    return exact_patterns + _best_fit_decreasing(residuals, capacity)


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per length in each pattern, mapping a range of piece ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.contents:
            yield length, next_rank[length], next_rank[
                length
            ] + copies * pattern.sequences, sequence_id, copies, offset
            next_rank[length] += copies * pattern.sequences
            offset += copies * length
        sequence_id += pattern.sequences


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are assigned to slots
    in id order, duplicate rows each get their own slot, and other columns are preserved.
    """
    with_row_ids = pieces.drop("sequence_id", "offset").withColumn(
        "_row", F.monotonically_increasing_id()
    )
    valid_count = F.count_if(F.col("length").between(1, capacity))
    materialized, metrics = materialize_with_metrics(
        with_row_ids, rows=F.count("*"), fitting=valid_count
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(
            f"{metrics['rows'] - metrics['fitting']} pieces have no length from 1 to {capacity}"
        )

    patterns = plan_patterns(
        dict(materialized.groupBy("length").count().collect()), capacity
    )
    slots = create_local_dataframe(
        pieces.sparkSession, list(_iter_slots(patterns)), _SLOT_SCHEMA
    )
    ranked = as_global_group(
        materialized, ["doc_id", "piece", "_row"], by=["length"]
    ).scan(_rank=running_sum(F.lit(1)))
    join_condition = F.expr(
        "length = _length AND _rank > _first_rank AND _rank <= _end_rank"
    )
    return (
        ranked.rows()
        .join(F.broadcast(slots), join_condition)
        .withColumn(
            "sequence_id",
            F.expr("_first_sequence + (_rank - _first_rank - 1) DIV _copies"),
        )
        .withColumn(
            "offset",
            F.expr("_first_offset + (_rank - _first_rank - 1) % _copies * length"),
        )
        .drop("_row", "_rank", *slots.columns)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "reduce(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
