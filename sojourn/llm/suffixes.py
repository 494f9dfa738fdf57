"""Exact substring deduplication using distributed prefix doubling (Manber and Myers, 1993).

Spark sorts positions by their first few bytes and assigns equal prefixes the same rank. Each rank is paired with the
rank one prefix length ahead to represent a prefix twice as long, and the pairs are sorted and ranked again.
Positions with a unique rank cannot be part of a duplicate and are discarded (Dementiev et al., 2008). Doubling stops
when no positions remain or the prefix length reaches the threshold. Suffixes that still share a rank form one suffix
array interval, and all but the earliest are duplicates. Only the intervals matter, not their order, so a rank is
simply the minimum row id (``slot``) in its interval and no global numbering is needed.

:mod:`sojourn.llm.sieve` prefilters the suffixes to rank. It only selects candidates: removal requires equal ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.batches import deduplicate_by_id, text_bytes
from sojourn.llm.sieve import find_candidate_passages
from sojourn.llm.spans import remove_spans
from sojourn.operators.groups import split
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized


def prefix_lengths(length: int, first_bytes: int) -> list[int]:
    """Return the prefix length for each round. Each is at most twice the previous one, and the last is ``length``."""
    return (
        [length]
        if length <= first_bytes
        else [*prefix_lengths(-(-length // 2), first_bytes), length]
    )


def _initial_sort_keys(passages: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Extract the substrings that determine each suffix's final rank, indexed by ``part``."""
    offsets = [0]
    for prev_length, next_length in pairwise(lengths):
        offsets += [offset + next_length - prev_length for offset in offsets]
    return (
        passages.selectExpr(
            "*", f"explode(sequence(0, length(text) - {lengths[-1]})) AS at"
        )
        .select("*", F.posexplode(F.lit(offsets)).alias("part", "offset"))
        .selectExpr(
            "doc_id",
            "start + at AS start",
            "part",
            f"substring(text, at + offset + 1, {lengths[0]}) AS key",
        )
    )


def _rerank(keyed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys``, assign the same ``rank`` to rows with equal keys, and drop rows with unique keys."""
    with_row_ids = keyed.withColumn("slot", F.monotonically_increasing_id())
    intervals = (
        split(with_row_ids, keys).annotate(rank=F.min("slot"), size=F.count("*")).rows()
    )
    return intervals.filter("size > 1").select("doc_id", "start", "part", "rank")


def _pair_ranks(ranks: DataFrame) -> DataFrame:
    """Pair each rank with the rank at the next offset, dropping pairs where either rank was discarded."""
    return (
        ranks.repartition("doc_id", "start")
        .groupBy("doc_id", "start", F.expr("shiftright(part, 1) AS part"))
        .agg(
            F.expr("max(if(part % 2 = 0, rank, NULL)) AS head"),
            F.expr("max(if(part % 2 = 1, rank, NULL)) AS tail"),
        )
        .filter("head IS NOT NULL AND tail IS NOT NULL")
    )


def find_repeated_windows(
    passages: DataFrame, length: int, first_bytes: int
) -> DataFrame:
    """Return the spans of ``length``-byte substrings that also occur earlier in the materialized ``passages``."""
    lengths = prefix_lengths(length, first_bytes)
    materialized = passages
    keyed = _initial_sort_keys(passages, lengths)
    keys = ["key"]
    for _ in lengths[1:]:
        ranks, metrics = materialize_with_metrics(
            _rerank(keyed, keys), tied=F.count("*")
        )
        delete_materialized(materialized)
        materialized = keyed = materialize(_pair_ranks(ranks))
        keys = ["head", "tail"]
        delete_materialized(ranks)
        if not metrics["tied"]:
            break

    position = F.struct("doc_id", "start")
    duplicates = (
        split(keyed, keys)
        .annotate(first=F.min(position))
        .rows()
        .filter(position > F.col("first"))
    )
    duplicate_spans = materialize(
        duplicates.selectExpr("doc_id", "start", f"start + {length} AS end")
    )
    delete_materialized(materialized)
    return duplicate_spans


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    first_bytes: int = 32,
    anchor_lengths: Sequence[int] | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by start offset. Substrings may overlap but never cross document
    boundaries. Duplicates are detected on the original input and are not re-evaluated after removal. Returns one row
    per document, as described in :func:`~sojourn.llm.spans.remove_spans`. Null text is treated as empty, rows with a
    null id are dropped, and for duplicate ids the lexicographically greatest text is kept.

    The initial sort compares at most ``first_bytes`` bytes, and ``anchor_lengths`` configures the prefilter. Both
    only affect performance, not the result.
    """
    if anchor_lengths is None:
        anchor_lengths = (-(-min_length // 3), min_length - min_length // 20)
    if (
        min(min_length, first_bytes, *anchor_lengths) < 1
        or max(anchor_lengths, default=0) > min_length
    ):
        raise ValueError(
            "Lengths must be positive, and anchors no longer than min_length"
        )
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text_bytes()))
    candidates = find_candidate_passages(texts, min_length, anchor_lengths)
    return remove_spans(
        texts, find_repeated_windows(candidates, min_length, first_bytes)
    )
