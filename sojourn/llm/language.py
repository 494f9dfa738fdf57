"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
by slot, with one bit per language, so a single lookup returns the bitmask of all languages that contain an n-gram.
A text's hits are counted per language and corrected for expected false positives, and the highest-scoring language
is predicted.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.llm.batches import map_chunks, text_slices, valid_text
from sojourn.llm.ragged import lengths_to_segment_ids, run_start_mask
from sojourn.llm.words import CharacterTable, code_points, ngrams
from sojourn.runtime import (
    create_local_dataframe,
    materialize,
    delete_materialized,
    ship_package,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_ORDERS = range(2, 6)
_SLOT_BITS = 21
_PROBES = 2
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_LETTERS = CharacterTable(
    lambda c: ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
)


def _letter_ngrams(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes for each n-gram order. Runs of non-letters collapse to a single space."""
    points, lengths = code_points([f" {text} " for text in texts])
    symbols = _LETTERS[points]
    text_indices = lengths_to_segment_ids(lengths)
    keep_mask = (symbols != 0) | run_start_mask(symbols, text_indices)
    text_indices = text_indices[keep_mask]
    for starts, hashes in ngrams(symbols[keep_mask], text_indices, _NGRAM_ORDERS):
        yield text_indices[starts], hashes


def _bloom_slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        hashes.view(np.int64) >> (probe * _SLOT_BITS) & (2**_SLOT_BITS - 1)
        for probe in range(_PROBES)
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``i`` of ``planes[p, slot]`` is for language ``8 * p + i``. A plane is 2 MiB."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: Sequence[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams in each language's filter, corrected for false positives."""
        mask_counts = np.zeros((len(self.planes), len(texts) * 256), dtype=np.int64)
        for text_indices, hashes in _letter_ngrams(texts):
            slots = _bloom_slots(hashes)
            for plane, plane_counts in zip(self.planes, mask_counts):
                language_masks = np.bitwise_and.reduce(
                    [plane.take(slot) for slot in slots]
                )
                plane_counts += np.bincount(
                    text_indices * 256 + language_masks, minlength=len(plane_counts)
                )
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256)
        hits = np.hstack(mask_counts @ _BITS_OF_BYTE)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(mask_counts[0].sum(axis=1, keepdims=True), 1)
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        coverage = self.coverage(texts)
        has_letters = [any(map(str.isalpha, text)) for text in texts]
        labels = [
            self.languages[i] if valid else UNDETERMINED
            for i, valid in zip(coverage.argmax(axis=1), has_letters)
        ]
        return labels, coverage.max(axis=1) * has_letters


def _count_ngrams(chunk: pa.RecordBatch) -> tuple:
    """Count a chunk's n-grams by language."""
    results = []
    for language in chunk["language"].unique().to_pylist():
        texts = (
            chunk["text"].filter(chunk["language"].to_numpy() == language).to_pylist()
        )
        grams, counts = np.unique(
            np.concatenate([hashes for _, hashes in _letter_ngrams(texts)]),
            return_counts=True,
        )
        results.append((np.full(len(grams), language), grams.view(np.int64), counts))
    return tuple(map(np.concatenate, zip(*results)))


def _build_bloom_filter(profile: pa.Table) -> pa.Table:
    bits = np.zeros(2**_SLOT_BITS, dtype=bool)
    bits[np.concatenate(_bloom_slots(profile["gram"].to_numpy()))] = True
    return pa.table(
        {"language": profile["language"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def fit_language_filters(
    labelled: DataFrame,
    docs_per_language: int = 4_000,
    min_share: float = 4e-6,
    min_relative_share: float = 0.1,
) -> LanguageFilters:
    """Fit one Bloom filter per non-null ``lang`` on the ``text`` column.

    Languages with more than ``docs_per_language`` texts are downsampled to about that many, using a hash of
    ``doc_id`` and text. Each filter holds the n-grams with a relative frequency of at least ``min_share``, so at most
    ``1 / min_share`` of them. An n-gram is dropped if its frequency is below ``min_relative_share`` times its
    frequency in another language, which keeps foreign quotations and boilerplate out of the filter.
    """
    examples = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "lang", valid_text()
    )
    doc_counts = (
        examples.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it is hardly a column of languages"
        )
    rate_rows = [
        (lang, lang_id, docs_per_language / n_docs)
        for lang_id, (lang, n_docs) in enumerate(doc_counts)
    ]
    rates = create_local_dataframe(
        labelled.sparkSession, rate_rows, "lang STRING, language LONG, rate DOUBLE"
    )
    sample = examples.join(F.broadcast(rates), "lang").filter(
        "pmod(xxhash64(doc_id, text), 1e12) < rate * 1e12"
    )
    partial_counts = map_chunks(
        sample.select("language", "text"),
        _count_ngrams,
        "language LONG, gram LONG, n LONG",
        2**20,
    )
    ngram_counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )
    profiles = (
        ngram_counts.join(
            F.broadcast(
                ngram_counts.groupBy("language").agg(F.sum("n").alias("total"))
            ),
            "language",
        )
        .selectExpr("language", "gram", "n / total AS share")
        .filter(F.col("share") >= min_share)
        .withColumn("greatest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_relative_share * F.col("greatest"))
    )

    planes = np.zeros((-(-len(doc_counts) // 8), 2**_SLOT_BITS), dtype=np.uint8)
    fill_ratios = np.zeros(len(doc_counts))
    filters = profiles.groupBy("language").applyInArrow(
        _build_bloom_filter, "language LONG, bits BINARY"
    )
    for lang_id, packed_bits in filters.collect():
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        planes[lang_id // 8] |= bits << lang_id % 8
        fill_ratios[lang_id] = bits.mean()
    delete_materialized(ngram_counts)
    return LanguageFilters(
        tuple(lang for lang, _ in doc_counts), planes, fill_ratios**_PROBES
    )


def predicted_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    """Return a struct column with ``lang_pred`` for the full ``text`` and that language's n-gram coverage as ``score``.

    Null texts and texts without letters get ``und`` and 0, as does every text if no language was fitted.
    Ties go to the language with the most training texts, then to the first by name.
    """
    ship_package(spark)
    filters_bc = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        results = [
            filters_bc.value.predict(texts[span].to_pylist())
            for span in text_slices(texts)
        ]
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(result, ["lang_pred", "score"])
                for result in results
            ]
        )

    return predict(valid_text())
