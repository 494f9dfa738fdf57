"""Prefilter the suffixes to rank without missing any duplicates.

A *window* is the first ``length`` bytes of a suffix. Ranking every window would shuffle one row per corpus byte
several times. However, most windows are unique, and most of the rest are already covered by their neighbours.

The *anchor* of a window is its minimizer: the fixed-length substring with the smallest hash. A *phrase* is a run of
windows that share an anchor. Equal windows have equal anchors, so phrases only need to be compared per anchor:

* A phrase whose anchor is unique, or occurs only in later copies of it, has no window with an earlier occurrence.
* In a run of duplicate phrases, every ``length``-th window plus the first and last cover the same bytes as the
  full run. These windows are ranked together with their source windows.
* The remaining phrases are *ambiguous*: they share an anchor with a different phrase. They are filtered again with
  longer anchors, and any that are still ambiguous are ranked window by window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm.batches import CHUNK_BYTES, byte_arrays, map_chunks, text_slices
from sojourn.llm.ragged import (
    ODD_MULTIPLIER,
    mixed,
    lengths_to_offsets,
    run_start_indices,
    run_start_mask,
)
from sojourn.llm.spans import merge_spans
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized

_PHRASE_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("content", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
    ]
)
_PHRASE_MATCH_SCHEMA = (
    "doc_id LONG, start INT, end INT, source_doc LONG, source_start INT"
)

_PASSAGE_WINDOWS = 2**20
_BATCH_BYTES = 2**23
_PHRASES_PER_BUCKET = 2**18
_HOT_ANCHOR_THRESHOLD = 16


def extract_passages(texts: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Convert spans of window start offsets to passages: ``doc_id``, ``start`` and the ``text`` the windows cover."""
    return texts.join(merge_spans(windows), "doc_id").selectExpr(
        "doc_id",
        f"""inline(transform(spans, span -> named_struct(
            'start', span.start, 'text', substring(text, span.start + 1, span.end - span.start + {length - 1})
        )))""",
    )


def _split_into_passages(texts: DataFrame, length: int) -> DataFrame:
    """Convert documents to passages, splitting very long ones into overlapping passages to bound task memory."""
    return texts.filter(F.length("text") >= length).selectExpr(
        "doc_id",
        f"""inline(transform(sequence(0, length(text) - {length}, {_PASSAGE_WINDOWS}), start -> named_struct(
            'start', start, 'text', substring(text, start + 1, {_PASSAGE_WINDOWS + length - 1})
        )))""",
    )


def _doubling_steps(start: int, target: int) -> Iterator[int]:
    while start < target:
        yield min(start, target - start)
        start *= 2


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring at every offset."""
    word_size = 8 if width >= 8 else 1
    hashes = mixed(
        np.ndarray(
            len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,)
        ).astype(np.uint64)
    )
    for step in _doubling_steps(word_size, width):
        hashes = hashes[:-step] * ODD_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
    return hashes * ODD_MULTIPLIER


def _extract_phrases(
    passages: pa.RecordBatch, length: int, anchor_bytes: int
) -> np.ndarray:
    data, sizes = byte_arrays(passages["text"])
    offsets = lengths_to_offsets(sizes)
    hashes = _substring_hashes(data, anchor_bytes)
    # Pack the position into the low 32 bits so that a window's minimum identifies its leftmost smallest hash.
    minimizers = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, length - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    is_boundary = np.append(run_start_mask(minimizers), True)
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - length + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    passage_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] + length <= offsets[passage_indices + 1]
    starts = boundaries[:-1][in_bounds]
    n_windows = np.diff(boundaries)[in_bounds]
    passage_indices = passage_indices[in_bounds]

    content_hashes = n_windows.astype(np.uint64)
    last_offsets = starts + n_windows + length - 1 - anchor_bytes
    for shift in range(0, 2 * length - anchor_bytes, anchor_bytes):
        content_hashes = (
            mixed(content_hashes) + hashes[np.minimum(starts + shift, last_offsets)]
        )
    anchors = hashes[minimizers[starts].astype(np.uint32)]
    starts += passages["start"].to_numpy()[passage_indices] - offsets[passage_indices]
    return np.rec.fromarrays(
        [
            anchors,
            content_hashes,
            passages["doc_id"].to_numpy()[passage_indices],
            starts,
            n_windows,
        ],
        _PHRASE_DTYPE,
    )


def _bucket_phrases(
    passages: pa.RecordBatch, length: int, anchor_bytes: int, n_buckets: int
) -> tuple:
    """Hash-partition a batch's phrases by anchor and return one packed row per bucket.

    Anchors that are hot within the batch are salted. An empty sentinel phrase is added to both the salted and the
    original bucket to mark the anchor as ambiguous in each, so its phrases are still compared during ranking.
    """
    slices = text_slices(passages["text"], CHUNK_BYTES // 8)
    phrases = np.concatenate(
        [_extract_phrases(passages[part], length, anchor_bytes) for part in slices]
    )
    anchors, counts = np.unique(phrases["anchor"], return_counts=True)
    sentinels = np.zeros(
        np.count_nonzero(counts > _HOT_ANCHOR_THRESHOLD), _PHRASE_DTYPE
    )
    sentinels["anchor"] = hot_anchors = anchors[counts > _HOT_ANCHOR_THRESHOLD]

    salt = mixed(phrases["doc_id"][:1].view(np.uint64) + phrases["content"][:1])
    is_hot = pc.is_in(phrases["anchor"], pa.array(hot_anchors)).to_numpy(
        zero_copy_only=False
    )
    partition_keys = np.concatenate(
        [phrases["anchor"] + salt * is_hot, hot_anchors, hot_anchors + salt]
    )
    buckets = (mixed(partition_keys) % np.uint64(n_buckets)).view(np.int64)
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    packed = np.split(
        np.concatenate([phrases, sentinels, sentinels]).take(order), bucket_starts[1:]
    )
    return buckets[order[bucket_starts]], [part.tobytes() for part in packed]


def _match_phrases(bucket: pa.Table) -> pa.Table:
    """Return the bucket's duplicate phrases with their source position, and ambiguous phrases with a null source."""
    phrases = np.frombuffer(b"".join(bucket["phrases"].to_pylist()), _PHRASE_DTYPE)
    phrases = phrases.take(np.argsort(phrases["anchor"]))
    is_new_anchor = run_start_mask(phrases["anchor"])
    phrases = phrases[~(is_new_anchor & np.append(is_new_anchor[1:], True))]
    phrases = phrases.take(
        np.lexsort([phrases[name] for name in ("start", "doc_id", "content", "anchor")])
    )

    is_first = run_start_mask(phrases["anchor"], phrases["content"])
    anchor_ids = np.cumsum(run_start_mask(phrases["anchor"]))
    is_ambiguous = np.bincount(anchor_ids[is_first])[anchor_ids] > 1
    keep_mask = (~is_first | is_ambiguous) & (phrases["windows"] > 0)
    matches = phrases[keep_mask]
    sources = phrases.take(run_start_indices(is_first)[keep_mask])
    return pa.table(
        {
            "doc_id": matches["doc_id"],
            "start": matches["start"],
            "end": matches["start"] + matches["windows"],
            "source_doc": pa.array(sources["doc_id"], mask=is_first[keep_mask]),
            "source_start": pa.array(sources["start"], mask=is_first[keep_mask]),
        }
    )


def _find_duplicate_phrases(
    passages: DataFrame, n_windows: int, length: int, anchor_bytes: int
) -> DataFrame:
    n_phrases = 2 * n_windows // (length - anchor_bytes + 2)
    n_buckets = (
        n_phrases // _PHRASES_PER_BUCKET
        + 8 * passages.sparkSession.sparkContext.defaultParallelism
    )
    bucketed = map_chunks(
        # Salting depends on the batch contents, so row order must be deterministic across task retries.
        passages.sortWithinPartitions("doc_id", "start"),
        lambda batch: _bucket_phrases(batch, length, anchor_bytes, n_buckets),
        "bucket LONG, phrases BINARY",
        _BATCH_BYTES,
    )
    return bucketed.groupBy("bucket").applyInArrow(_match_phrases, _PHRASE_MATCH_SCHEMA)


def _covering_windows(duplicates: DataFrame, length: int) -> DataFrame:
    """Select a small set of windows that covers each run of duplicate phrases, along with their source windows."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    selected_starts = F.array(
        F.when(
            ~F.lag("end").over(window_spec).eqNullSafe(F.col("start")), F.col("start")
        ),
        F.when(
            ~F.lead("start").over(window_spec).eqNullSafe(F.col("end")),
            F.col("end") - 1,
        ),
        F.col("start") + F.pmod(-F.col("start"), length),
    )
    return (
        duplicates.withColumn("chosen", selected_starts)
        .withColumn("at", F.explode("chosen"))
        .filter("at < end")
        .selectExpr(
            "stack(2, doc_id, at, source_doc, source_start + at - start) AS (doc_id, start)"
        )
        .withColumn("end", F.col("start") + 1)
    )


def find_candidate_passages(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return materialized passages whose duplicate windows cover the same bytes as all those in ``texts``.

    Runs one filter pass for each of the ascending ``anchor_lengths``. If it is empty, every window is a candidate.
    """
    passages = _split_into_passages(texts, length)
    if not anchor_lengths:
        return materialize(passages)

    n_windows = texts.agg(F.sum(F.length("text"))).first()[0]
    pass_results = []
    for anchor_bytes in anchor_lengths:
        matches, metrics = materialize_with_metrics(
            _find_duplicate_phrases(passages, n_windows or 0, length, anchor_bytes),
            contested=F.expr("sum(if(source_doc IS NULL, end - start, 0))"),
        )
        pass_results.append(matches)
        ambiguous = matches.filter("source_doc IS NULL").select(
            "doc_id", "start", "end"
        )
        passages = extract_passages(texts, ambiguous, length)
        n_windows = metrics["contested"]

    duplicates = reduce(DataFrame.union, pass_results).filter("source_doc IS NOT NULL")
    candidates = materialize(
        extract_passages(
            texts, ambiguous.union(_covering_windows(duplicates, length)), length
        )
    )
    delete_materialized(*pass_results)
    return candidates
