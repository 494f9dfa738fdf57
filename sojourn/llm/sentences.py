"""Deduplicate passages using a sliding window of sentences.

Each span of consecutive sentences is hashed, spans are grouped by hash across the corpus, and all but the first
occurrence are removed. Duplicates within a batch of documents are detected map-side, so boilerplate is shuffled
only once per batch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sojourn.llm.batches import map_chunks, deduplicate_by_id, text_bytes
from sojourn.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    range_hashes,
    run_start_mask,
)
from sojourn.llm.spans import remove_spans
from sojourn.operators.groups import split
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized

# A sentence ends at a newline, a full-width terminator, or an ASCII terminator followed by optional closing
# punctuation and whitespace. Trailing whitespace is part of the sentence.
_CLOSING_PUNCTUATION = r"""(?:["')\]]|”|’|»)*\s"""
_SENTENCE_END = re.compile(
    rf"(?:\n|。|！|？|\.{_CLOSING_PUNCTUATION}|!{_CLOSING_PUNCTUATION}|\?{_CLOSING_PUNCTUATION})\s*".encode()
)

_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class SpanRule:
    """Thresholds that determine the number of sentences in a span.

    A span normally has ``sentences`` sentences. Short sentences can repeat by chance, so the span is extended until
    it has ``min_words`` words. Long sentences do not, so it ends early once it has ``enough_words`` words. Documents
    too short for a single span are left unchanged.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def runs(
        self, n_words: np.ndarray, n_sentences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index ranges of the spans that start or end at each sentence, within each document."""
        offsets = lengths_to_offsets(n_words)
        boundaries = np.arange(len(n_words) + 1)
        ends = np.maximum(
            boundaries + self.sentences,
            np.searchsorted(offsets, offsets + self.min_words),
        )
        ends = np.minimum(ends, np.searchsorted(offsets, offsets + self.enough_words))
        starts = np.minimum(
            boundaries - self.sentences,
            np.searchsorted(offsets, offsets - self.min_words, "right") - 1,
        )
        starts = np.maximum(
            starts, np.searchsorted(offsets, offsets - self.enough_words, "right") - 1
        )

        backward_only = (starts >= 0) & (ends[np.maximum(starts, 0)] != boundaries)
        in_bounds = ends <= len(n_words)
        starts = np.append(boundaries[in_bounds], starts[backward_only])
        ends = np.append(ends[in_bounds], boundaries[backward_only])
        doc_indices = lengths_to_segment_ids(n_sentences)
        within_doc = doc_indices[starts] == doc_indices[ends - 1]
        return starts[within_doc], ends[within_doc]


def split_sentences(text: bytes) -> list[tuple[int, int, list[bytes]]]:
    """Return the start offset, end offset and lowercased words of each sentence."""
    lowered = text.lower()
    ends = [*map(re.Match.end, _SENTENCE_END.finditer(text)), len(text)]
    return [
        (start, end, words)
        for start, end in zip([0, *ends], ends)
        if (words := lowered[start:end].split())
    ]


def _hash_spans(chunk: pa.RecordBatch, rule: SpanRule) -> tuple:
    """Return each span's hash and position, and whether it is the first occurrence of that hash in the chunk."""
    n_sentences, sentence_stats, digests = [], [], []
    for sentences in map(split_sentences, chunk["text"].to_pylist()):
        n_sentences.append(len(sentences))
        for start, end, words in sentences:
            sentence_stats += start, end, len(words)
            digests.append(xxh3_128_digest(b" ".join(words)))
    starts, ends, n_words = np.array(sentence_stats, dtype=np.int32).reshape(-1, 3).T
    span_starts, span_ends = rule.runs(n_words, np.array(n_sentences))
    digest_halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
    high, low = (
        range_hashes(half, span_starts, span_ends).view(np.int64)
        for half in digest_halves
    )
    doc_ids = chunk["doc_id"].to_numpy()[
        lengths_to_segment_ids(n_sentences)[span_starts]
    ]

    order = np.lexsort([span_starts, doc_ids, low, high])
    is_first = np.empty(len(span_starts), dtype=bool)
    is_first[order] = run_start_mask(high[order], low[order])
    return high, low, doc_ids, starts[span_starts], ends[span_ends - 1], is_first


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove all sentences in spans that duplicate an earlier span, ordered by ``doc_id`` and then by offset.

    Spans are compared by a 128-bit hash after normalising ASCII case and whitespace. Duplicates are detected on the
    original input and are not re-evaluated after removal. Returns one row per document, as described in
    :func:`~sojourn.llm.spans.remove_spans`. Null text is treated as empty, rows with a null id are dropped, and for
    duplicate ids the lexicographically greatest text is kept.
    """
    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text_bytes()))
    schema = "high LONG, low LONG, doc_id LONG, start INT, end INT, leads BOOLEAN"
    spans, metrics = materialize_with_metrics(
        map_chunks(texts, lambda chunk: _hash_spans(chunk, rule), schema, _BATCH_BYTES),
        leaders=F.count_if("leads"),
    )
    position = F.struct("doc_id", "start")
    hash_groups = split(
        spans.filter("leads"), ["high", "low"], n_rows=metrics["leaders"]
    )
    cross_batch_duplicates = (
        hash_groups.annotate(first=F.min(position))
        .rows()
        .filter(position > F.col("first"))
        .drop("first")
    )
    duplicates = materialize(
        spans.filter("NOT leads")
        .unionByName(cross_batch_duplicates)
        .select("doc_id", "start", "end")
    )
    delete_materialized(spans)
    return remove_spans(texts, duplicates)
