"""Detection of benchmark contamination in training documents, including edited copies of benchmark items.

Texts are tokenized into lowercase words without punctuation. The *seeds* of an item are its n-grams that are too rare
to occur by chance, based on corpus-wide word counts. A Bloom filter prefilters the document n-grams before they are
joined to the seeds. The passage around each matching seed is then aligned with the item using the Smith-Waterman
algorithm, which tolerates word substitutions, insertions and deletions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.batches import map_chunks, valid_text
from sojourn.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    positions_in_runs,
    run_start_mask,
)
from sojourn.llm.words import (
    CASE_FOLDED_CHARS,
    Words,
    bucket_counts,
    bucket_of,
    ngrams,
    tokenize_words,
)
from sojourn.operators.groups import split
from sojourn.runtime import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    delete_materialized,
)

MATCH, MISMATCH, GAP = 2, -1, -1

_NGRAM_ORDERS = range(2, 6)
_WORD_BUCKET_BITS = 16
_FILTER_BITS = range(24, 29)
_FILTER_SHIFTS = (0, 12, 24, 36)
_ITEMS_PER_BLOCK = 1024
_ALIGNMENT_SCHEMA = (
    "doc_id LONG, item_id LONG, item_words INT, score INT, start INT, end INT"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for seed selection and leak detection.

    At each word of an item, the seed is the shortest n-gram of 2 to 5 words with a surprisal of at least ``seed_bits``,
    falling back to the longest. The item's ``rarest`` n-grams of each length are also seeds, since a widely leaked
    item inflates the corpus frequency of its own words.

    An alignment is a leak if it reaches ``min_similarity`` times the perfect score. This threshold has a floor at the
    score of ``min_words`` matching words (or of the whole item, if shorter) and is capped at that of ``enough_words``.
    """

    seed_bits: float = 28
    rarest: int = 4
    min_similarity: float = 0.4
    min_words: int = 7
    enough_words: int = 13


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and its end positions in the item and passage. Ties go to the first."""
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    best = (0, 0, 0)
    gap_penalties = GAP * np.arange(len(row))
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[end := int(row.argmax())] > best[0]:
            best = int(row[end]), item_end, end
    return best


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and range in ``passage``. Memory use is linear in the passage length."""
    score, item_end, end = _best_cell(item, passage)
    return score, end - _best_cell(item[:item_end][::-1], passage[:end][::-1])[2], end


def _extract_seeds(
    items: pa.RecordBatch, surprisal: np.ndarray, rule: LeakRule
) -> tuple:
    words = tokenize_words(items["text"].to_pylist(), CASE_FOLDED_CHARS)
    item_lengths = np.bincount(words.owners, minlength=len(items))
    cumulative_bits = np.append(
        0, np.cumsum(surprisal[bucket_of(words.hashes, _WORD_BUCKET_BITS)])
    )
    is_seeded = np.zeros(len(words.hashes), dtype=bool)
    seeds = []
    for order, (starts, hashes) in zip(
        _NGRAM_ORDERS, ngrams(words.hashes, words.owners, _NGRAM_ORDERS)
    ):
        ngram_bits = cumulative_bits[starts + order] - cumulative_bits[starts]
        item_idx = words.owners[starts]
        is_rare = (ngram_bits >= rule.seed_bits) | (order == _NGRAM_ORDERS[-1])
        is_rare[
            np.lexsort([-ngram_bits, item_idx])[
                positions_in_runs(run_start_mask(item_idx)) < rule.rarest
            ]
        ] = True
        is_new_seed = is_rare & ~is_seeded[starts]
        is_seeded[starts[is_new_seed]] = True
        seeds.append((starts[is_new_seed], hashes[is_new_seed]))
    starts, hashes = map(np.concatenate, zip(*seeds))
    item_idx = words.owners[starts]
    return (
        items["item"].take(item_idx),
        hashes.view(np.int64),
        starts - lengths_to_offsets(item_lengths)[item_idx],
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a Bloom filter of the seeds, capped at 32 MiB. Exceeding a few million seeds only adds false positives."""
    bits = int(np.clip((256 * n_seeds).bit_length(), _FILTER_BITS[0], _FILTER_BITS[-1]))
    slots = F.array(
        *(
            F.shiftright("seed", shift).bitwiseAND(2**bits - 1)
            for shift in _FILTER_SHIFTS
        )
    )
    cells = seeds.select(F.explode(slots).alias("slot")).groupBy(
        F.expr("slot DIV 64 AS cell")
    )
    bitmasks = cells.agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    ).toArrow()
    bloom = np.zeros(2**bits // 64, dtype="<i8")
    bloom[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(chunk: pa.RecordBatch, bloom: np.ndarray) -> tuple:
    """Return the documents with Bloom filter hits, along with the matching n-gram hashes and their positions."""
    words = tokenize_words(chunk["text"].to_pylist(), CASE_FOLDED_CHARS)
    matches = []
    for starts, hashes in ngrams(words.hashes, words.owners, _NGRAM_ORDERS):
        for shift in _FILTER_SHIFTS:
            slots = hashes.view(np.int64) >> shift & 8 * len(bloom) - 1
            hit_idx = np.flatnonzero(bloom.take(slots >> 3) >> (slots & 7) & 1)
            starts, hashes = starts[hit_idx], hashes[hit_idx]
        matches.append((starts, hashes.view(np.int64)))
    starts, hashes = map(np.concatenate, zip(*matches))
    order = np.argsort(starts)
    doc_idx = words.owners[starts[order]]
    positions = starts[order] - np.searchsorted(words.owners, doc_idx)
    rows, n_hits = np.unique(doc_idx, return_counts=True)
    hits = pa.StructArray.from_arrays([hashes[order], positions], ["seed", "at"])
    return (
        chunk["doc_id"].take(rows),
        chunk["text"].take(rows),
        pa.ListArray.from_arrays(lengths_to_offsets(n_hits), hits),
    )


def _iter_words_by_text(texts: pa.Array) -> Iterator[Words]:
    words = tokenize_words(texts.to_pylist(), CASE_FOLDED_CHARS)
    split_idx = np.searchsorted(words.owners, np.arange(1, len(texts)))
    return map(Words._make, zip(*(np.split(column, split_idx) for column in words)))


def _best_alignment(
    doc: Words, item: Words, item_starts: np.ndarray
) -> tuple[int, int, int, int]:
    """Align an item with the passages around ``item_starts``, its sorted start positions as implied by seed hits."""
    item_length, best = len(item.hashes), (0, 0, 0)
    for cluster in np.split(
        item_starts, np.flatnonzero(np.diff(item_starts) > 3 * item_length) + 1
    ):
        passage_start = max(cluster[0] - item_length, 0)
        score, start, end = smith_waterman(
            item.hashes, doc.hashes[passage_start : cluster[-1] + 2 * item_length]
        )
        if score > best[0]:
            best = (
                score,
                doc.starts[passage_start + start],
                doc.ends[passage_start + end - 1],
            )
    return item_length, *best


def _align_candidates(chunk: pa.RecordBatch) -> tuple:
    """Tokenize each document once and align all of its ``candidates`` with it."""
    results = []
    for doc, candidates in zip(_iter_words_by_text(chunk["text"]), chunk["candidates"]):
        for item, item_starts in zip(
            _iter_words_by_text(candidates.values.field("text")),
            candidates.values.field("origins"),
        ):
            results.append(
                _best_alignment(doc, item, np.sort(item_starts.values.to_numpy()))
            )
    doc_ids = chunk["doc_id"].take(
        lengths_to_segment_ids(chunk["candidates"].value_lengths().to_numpy())
    )
    return doc_ids, chunk["candidates"].flatten().field("item_id"), *np.array(results).T


def _build_candidate_blocks(
    pairs: DataFrame, n_pairs: int, items: DataFrame, n_items: int
) -> DataFrame:
    """Group the items that share a seed with each document into blocks of up to roughly ``_ITEMS_PER_BLOCK``.

    A document containing an entire benchmark is then tokenized once per block rather than once per item.
    """
    block = F.pmod(F.xxhash64("item"), F.lit(n_items // _ITEMS_PER_BLOCK + 1)).alias(
        "block"
    )
    with_items = split(pairs, ["item"], n_rows=n_pairs).lookup(items).rows()
    return with_items.groupBy("row", block).agg(
        F.expr("collect_list(struct(item_id, text, origins)) AS candidates")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Find leaked ``benchmark`` items (``item_id``, ``text``), with one row per matching document and item.

    Returns ``doc_id``, ``item_id``, the ``score`` and ``similarity`` of the best alignment, and its ``start`` and
    ``end`` character offsets in the document. Items are deduplicated by text, keeping the smallest id. Null texts
    and single-word items never match. Every row of ``docs`` is searched, regardless of its id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), valid_text())
    distinct_items = benchmark.groupBy(valid_text()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    items, item_metrics = materialize_with_metrics(
        distinct_items.withColumn("item", F.monotonically_increasing_id()),
        n=F.count("*"),
    )

    counts = (
        bucket_counts(
            docs,
            lambda chunk: tokenize_words(chunk, CASE_FOLDED_CHARS).hashes,
            _WORD_BUCKET_BITS,
        )
        + 1
    )
    # Round to 1/8 bit so floating-point sums are exact and an item's seeds do not depend on the rest of its batch.
    surprisal = np.round(8 * np.log2(counts.sum() / counts)) / 8
    seeds, metrics = materialize_with_metrics(
        map_chunks(
            items,
            lambda chunk: _extract_seeds(chunk, surprisal, rule),
            "item LONG, seed LONG, offset LONG",
        ),
        rows=F.count("*"),
    )
    bloom = _build_bloom_filter(seeds, metrics["rows"])
    schema = "doc_id LONG, text STRING, hits ARRAY<STRUCT<seed: LONG, at: LONG>>"
    with_hits = map_chunks(
        texts, lambda chunk: _probe_bloom_filter(chunk, bloom), schema
    )
    candidate_docs = materialize(
        with_hits.withColumn("row", F.monotonically_increasing_id())
    )

    seed_matches = candidate_docs.select("row", F.inline("hits")).join(
        broadcast_if_small(seeds), "seed"
    )
    pairs, metrics = materialize_with_metrics(
        seed_matches.groupBy("row", "item").agg(
            F.expr("collect_set(at - offset) AS origins")
        ),
        rows=F.count("*"),
    )
    delete_materialized(seeds)
    to_align = _build_candidate_blocks(
        pairs, metrics["rows"], items, item_metrics["n"]
    ).join(candidate_docs, "row")
    required_words = F.greatest(
        F.col("item_words") * rule.min_similarity,
        F.least("item_words", F.lit(rule.min_words)),
    )
    return (
        map_chunks(
            to_align.select("doc_id", "text", "candidates"),
            _align_candidates,
            _ALIGNMENT_SCHEMA,
        )
        .filter(
            F.col("score") >= MATCH * F.least(required_words, F.lit(rule.enough_words))
        )
        .selectExpr(
            "doc_id",
            "item_id",
            "score",
            f"score / ({MATCH} * item_words) AS similarity",
            "start",
            "end",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per non-null ``doc_id`` with a ``contaminated`` flag, ``n_items`` leaked and the closest leak.

    The columns from :func:`find_leaks` are null for a clean document. Ties are broken by the smallest ``item_id``.
    A duplicated ``doc_id`` is contaminated if any of its rows is.
    """
    sort_key = F.struct(-F.col("similarity"), "item_id", "start", "end")
    leaks = (
        find_leaks(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            F.size(F.collect_set("item_id")).alias("n_items"),
            F.min_by(
                F.struct("item_id", "score", "similarity", "start", "end"), sort_key
            ).alias("closest"),
        )
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").selectExpr(
        "doc_id",
        "closest IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "closest.*",
    )
