"""Document likelihood under a subword unigram model, marginalised over all segmentations.

Pieces never span words, so a document's marginal probability is the product of its words' marginals, and each
distinct word is scored only once. The resulting lexicon grows with the corpus and stays distributed. A bounded
number of the most frequent words is broadcast for map-side lookup. The remaining words are joined, and because the
frequent ones are excluded, the join has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.batches import (
    byte_arrays,
    map_batches,
    map_chunks,
    text_bytes,
    text_slices,
)
from sojourn.llm.lattice import Lattices, PieceModel
from sojourn.llm.ragged import lengths_to_offsets, lengths_to_segment_ids
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized

_WORD_SUMS = ("n_known", "log_count", "log_prob")
_SUM_COLUMNS = ", ".join(f"{name} DOUBLE" for name in _WORD_SUMS)
_BATCH_BYTES = 2**24
_LONGEST_FREQUENT_WORD = 256


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and lowercase A-Z. Return the flattened words and the word count of each text."""
    word_arrays, counts = [], []
    for span in text_slices(texts):
        data, lengths = byte_arrays(texts[span])
        offsets = lengths_to_offsets(lengths)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        prev_in_word = np.append(False, in_word)
        prev_in_word[offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        word_bytes = (data | ((data >= 65) & (data <= 90)).view(np.uint8) << 5)[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        word_arrays.append(
            pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        )
        counts.append(np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets)))
    return pa.concat_arrays(word_arrays), np.concatenate(counts)


def _count_words(batch: pa.RecordBatch) -> tuple:
    words, n_words = split_words(batch["text"])
    encoded = words.dictionary_encode()
    is_training = np.repeat(batch["training"].to_numpy(zero_copy_only=False), n_words)
    codes = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        np.bincount(codes),
        np.bincount(codes[is_training], minlength=len(encoded.dictionary)),
    )


def _run_em_step(
    model: PieceModel, words: DataFrame, n_texts: int, prior_weight: float
) -> PieceModel:
    """Update the weights with one expectation-maximisation step over all training words. The vocabulary is fixed."""

    def compute_expected_counts(batch: pa.RecordBatch) -> Iterator[tuple]:
        chunks = (batch[span] for span in text_slices(batch["word"]))
        counts = sum(
            Lattices(chunk["word"], model).expected_counts(chunk["trained"].to_numpy())
            for chunk in chunks
        )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        words.filter("trained > 0").select("word", "trained"),
        compute_expected_counts,
        "piece LONG, n DOUBLE",
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(model.pieces))
    counts[0], counts[totals["piece"].to_numpy()] = n_texts, totals["n"].to_numpy()
    return model.updated(counts, prior_weight)


def _build_lexicon(words: DataFrame, model: PieceModel) -> DataFrame:
    """Compute each word's contribution to the per-document sums."""

    def score_words(batch: pa.RecordBatch) -> Iterator[tuple]:
        for chunk in (batch[span] for span in text_slices(batch["word"])):
            train_counts = chunk["trained"].to_numpy()
            log_probs = Lattices(chunk["word"], model).log_marginals()
            yield chunk["word"], chunk["seen"], np.minimum(train_counts, 1.0), np.log10(
                train_counts + 1
            ), log_probs / math.log(10)

    return map_batches(words, score_words, f"word BINARY, seen LONG, {_SUM_COLUMNS}")


def _document_sums(
    texts: DataFrame, lexicon: DataFrame, frequent_words: int
) -> DataFrame:
    """Count each text's words and sum their lexicon values."""
    candidates = lexicon.filter(F.length("word") <= _LONGEST_FREQUENT_WORD)
    min_count = _top_words_min_count(candidates, frequent_words)
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        candidates.filter(F.col("seen") >= min_count).toArrow()
    )

    def sum_frequent_words(batch: pa.RecordBatch) -> tuple:
        words, n_words = split_words(batch["text"])
        lookup_indices = (
            pc.index_in(words, frequent_bc.value["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        text_indices = lengths_to_segment_ids(n_words)
        is_rare = lookup_indices < 0
        columns = (
            np.append(frequent_bc.value[name].to_numpy(), 0) for name in _WORD_SUMS
        )
        sums = [
            np.bincount(text_indices, column[lookup_indices], len(batch)).astype(
                np.float64
            )
            for column in columns
        ]
        rare_offsets = lengths_to_offsets(
            np.bincount(text_indices[is_rare], minlength=len(batch))
        )
        rare_words = pa.ListArray.from_arrays(rare_offsets, words.filter(is_rare))
        return batch["doc_id"], batch["training"], n_words, *sums, rare_words

    schema = f"doc_id LONG, training BOOLEAN, n_words LONG, {_SUM_COLUMNS}, rare ARRAY<BINARY>"
    partial_sums = map_chunks(
        texts, sum_frequent_words, schema, _BATCH_BYTES // 2
    ).withColumn("row", F.monotonically_increasing_id())
    frequent_sums = materialize(partial_sums)
    rare_sums = (
        frequent_sums.select("row", F.explode("rare").alias("word"))
        .join(lexicon.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _WORD_SUMS))
    )
    totals = (
        (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name) for name in _WORD_SUMS
    )
    return frequent_sums.join(rare_sums, "row", "left").select(
        "doc_id", "training", "n_words", *totals
    )


def _top_words_min_count(words: DataFrame, limit: int) -> int:
    """Return the lowest count threshold that selects at most ``limit`` words."""
    for frequency, n_words in (
        words.groupBy("seen").count().orderBy(F.desc("seen")).take(limit + 1)
    ):
        limit -= n_words
        if limit < 0:
            return frequency + 1
    return 0


def score_likelihood(
    docs: DataFrame,
    model: PieceModel,
    training: Column,
    adaptation_steps: int = 1,
    prior_weight: float = 10_000,
    frequent_words: int = 2**18,
) -> DataFrame:
    """Adapt the weights of ``model`` to the documents where ``training`` is true, then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Returns ``doc_id``,
    ``training``, ``n_tokens``, ``n_known`` (tokens that occur in the training texts), ``train_tokens`` (total
    training tokens), ``base_score`` (under a word model with add-one smoothing) and the lattice ``score``. Both
    scores are base-10 logarithms. If ``adaptation_steps`` is 0, the weights are used unchanged.

    Null texts are treated as empty. Each row is counted and scored separately, even if its id is null or duplicated.
    ``frequent_words`` limits the broadcast size and does not affect the result.
    """
    is_training = F.coalesce(training, F.lit(False)).alias("training")
    texts = docs.select(F.col("doc_id").cast("long"), is_training, text_bytes())
    n_texts = texts.filter("training").count()
    partial_counts = map_chunks(
        texts.drop("doc_id"),
        _count_words,
        "word BINARY, seen LONG, trained LONG",
        _BATCH_BYTES,
    )
    words, metrics = materialize_with_metrics(
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained")),
        tokens=F.sum("trained"),
        distinct=F.count_if(F.col("trained") > 0),
    )
    for _ in range(adaptation_steps):
        model = _run_em_step(model, words, n_texts, prior_weight)
    lexicon = materialize(_build_lexicon(words, model))
    delete_materialized(words)

    train_tokens = (metrics["tokens"] or 0) + n_texts
    end_is_known = min(n_texts, 1)
    log_denominator = math.log10(train_tokens + metrics["distinct"] + end_is_known + 1)
    n_tokens = F.col("n_words") + 1
    return _document_sums(texts, lexicon, frequent_words).select(
        "doc_id",
        "training",
        n_tokens.alias("n_tokens"),
        (F.col("n_known").cast("long") + end_is_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count") + math.log10(n_texts + 1) - n_tokens * log_denominator
        ).alias("base_score"),
        (F.col("log_prob") + float(model.log_probs[0]) / math.log(10)).alias("score"),
    )
