"""Select documents similar to a trusted target sample using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking
the top ``k`` samples ``k`` documents without replacement, in proportion to their weights.

A few abusive words barely lower the weight of an otherwise fluent text. If examples of unwanted text are provided,
a second likelihood ratio (unwanted to target, over hashed stems) excludes such texts from the selection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.batches import map_chunks, valid_text
from sojourn.llm.ragged import mixed, lengths_to_offsets, range_hashes, run_start_mask
from sojourn.llm.words import (
    VERBATIM_CHARS,
    CASE_FOLDED_CHARS,
    bucket_counts,
    bucket_of,
    code_points,
    ngrams,
    tokenize_words,
)
from sojourn.operators.groups import as_global_group, running_sum
from sojourn.runtime import materialize

_BUCKET_BITS = 18
_STEM_BUCKET_BITS = 20
_STEM_LETTERS = np.arange(3, 9)


def hashed_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and case-sensitive hash of each unigram and bigram. Punctuation runs count as tokens."""
    words = tokenize_words(texts, VERBATIM_CHARS)
    starts, hashes = map(
        np.concatenate, zip(*ngrams(words.hashes, words.owners, range(1, 3)))
    )
    return words.owners[starts], hashes


def hashed_stems(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and a column of hashes: the full word and its prefixes of 3 to 8 letters.

    Hashing is case-insensitive, so all forms of a word share a stem feature regardless of the stem's length.
    """
    words = tokenize_words(texts, CASE_FOLDED_CHARS)
    points, lengths = code_points(texts)
    starts = lengths_to_offsets(lengths)[words.owners] + words.starts
    ends = starts + np.minimum(words.ends - words.starts, _STEM_LETTERS[:, None])
    return words.owners, np.vstack(
        [mixed(words.hashes), range_hashes(CASE_FOLDED_CHARS[points], starts, ends)]
    )


def feature_counts(docs: DataFrame) -> np.ndarray:
    """Count n-gram occurrences per hash bucket."""
    return bucket_counts(docs, lambda texts: hashed_ngrams(texts)[1], _BUCKET_BITS)


def stem_counts(docs: DataFrame) -> np.ndarray:
    """Return the document frequency of each stem bucket. Counting once per text keeps long texts from dominating."""

    def deduplicate_stems(texts: Sequence[str]) -> np.ndarray:
        text_indices, hashes = hashed_stems(texts)
        # The bucket comes from the upper 32 bits of the hash, so the lower 32 can hold the text index.
        stems = np.sort(
            hashes & np.uint64(0xFFFFFFFF00000000) | text_indices.astype(np.uint64),
            axis=None,
        )
        return stems[run_start_mask(stems)]

    return bucket_counts(docs, deduplicate_stems, _STEM_BUCKET_BITS)


def target_log_ratios(
    target_counts: np.ndarray,
    raw_counts: np.ndarray,
    prior_weight: float = 2**_BUCKET_BITS,
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket.

    The target model is smoothed with ``prior_weight`` pseudo-counts from the raw distribution. Very rare features
    therefore have a ratio near 1, and every ratio is 1 if the target is empty.
    """
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    target_probs = (target_counts + prior_weight * raw_probs) / (
        target_counts.sum() + prior_weight
    )
    return np.log(target_probs / raw_probs)


def unwanted_log_ratios(
    unwanted_counts: np.ndarray,
    target_counts: np.ndarray,
    min_count: int = 5,
    min_ratio: float = 20,
) -> np.ndarray:
    """Return the log ratio of unwanted probability to target probability for each bucket.

    A bucket gets its own ratio only if it occurs at least ``min_count`` times in the unwanted texts, and at least
    ``min_ratio`` times as frequently as in the target. The rest are pooled so that sampling noise does not
    accumulate. If either sample is empty, every ratio is 1.
    """
    unwanted_probs = unwanted_counts / (unwanted_counts.sum() + 1)
    target_probs = (target_counts + 1) / (target_counts.sum() + 1)
    is_discriminative = (unwanted_counts >= min_count) & (
        unwanted_probs >= min_ratio * target_probs
    )
    pooled_ratio = (1 - unwanted_probs[is_discriminative].sum()) / (
        1 - target_probs[is_discriminative].sum()
    )
    return np.log(
        np.where(is_discriminative, unwanted_probs / target_probs, pooled_ratio)
    )


def importance_weights(
    docs: DataFrame, ngram_ratios: np.ndarray, stem_ratios: np.ndarray | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``log_weight`` and ``log_unwanted`` for each input row.

    ``log_weight`` sums ``ngram_ratios`` over the features. ``log_unwanted`` sums ``stem_ratios``, if given, over the
    words, using only the highest-scoring stem of each word. Null or blank texts get 0 for all three values.
    """

    def score_unwanted(texts: Sequence[str]) -> np.ndarray:
        if stem_ratios is None:
            return np.zeros(len(texts))
        text_indices, stems = hashed_stems(texts)
        return np.bincount(
            text_indices,
            stem_ratios.take(bucket_of(stems, _STEM_BUCKET_BITS)).max(axis=0),
            len(texts),
        )

    def compute_weights(chunk: pa.RecordBatch) -> tuple:
        texts = chunk["text"].to_pylist()
        text_indices, hashes = hashed_ngrams(texts)
        log_weights = np.bincount(
            text_indices, ngram_ratios.take(bucket_of(hashes, _BUCKET_BITS)), len(texts)
        )
        scores = np.array([log_weights, score_unwanted(texts)], dtype=np.float64)
        return chunk["doc_id"], np.bincount(text_indices, minlength=len(texts)), *scores

    schema = "doc_id LONG, n_features LONG, log_weight DOUBLE, log_unwanted DOUBLE"
    return map_chunks(
        docs.select(F.col("doc_id").cast("long"), valid_text()), compute_weights, schema
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a Gumbel-perturbed ``sampling_key``, its 1-based rank ``draw``, and a ``selected`` flag for the top ``k``.

    The noise comes from a hash of ``doc_id`` and ``seed``, so sampling is deterministic. Ties go to the smaller id,
    and duplicate rows get consecutive ranks. Texts without features rank last and are never selected.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    keyed = materialize(
        weights.withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform)))
    )
    sort_keys = [F.col("n_features") == 0, -F.col("sampling_key"), "doc_id"]
    ranked = as_global_group(keyed, sort_keys).scan(draw=running_sum(F.lit(1))).rows()
    return ranked.withColumn(
        "selected", (F.col("draw") <= k) & (F.col("n_features") > 0)
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int,
    seed: int = 0,
    unwanted: DataFrame | None = None,
    max_odds: float = 1000,
) -> DataFrame:
    """Weight ``docs`` by similarity to ``target`` and sample ``k``. See :func:`gumbel_top_k` for the columns.

    A text is flagged as ``unwanted`` if it is more than ``max_odds`` times as likely under the model of the
    deduplicated ``unwanted`` texts as under the target model. It keeps its ``draw`` rank but is not selected, and is
    not replaced by a lower-ranked text.
    """
    ngram_ratios = target_log_ratios(feature_counts(target), feature_counts(docs))
    stem_ratios = None
    if unwanted is not None:
        stem_ratios = unwanted_log_ratios(
            stem_counts(unwanted.select("text").distinct()), stem_counts(target)
        )
    weights = importance_weights(docs, ngram_ratios, stem_ratios)
    ranked = gumbel_top_k(weights, k, seed).withColumn(
        "unwanted", F.col("log_unwanted") > math.log(max_odds)
    )
    return ranked.withColumn("selected", F.col("selected") & ~F.col("unwanted"))
