"""Convert texts to arrays of code points and word hashes, and count hashed features across a corpus."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.batches import map_batches, text_slices, valid_text
from sojourn.llm.ragged import (
    ODD_MULTIPLIER,
    mixed,
    lengths_to_offsets,
    lengths_to_segment_ids,
    range_hashes,
    run_start_mask,
)

_KIND_SHIFT = 21
_GAP, _WORD, _PUNCTUATION, _IDEOGRAPH = range(4)


class CharacterTable:
    """Lookup table from code point to non-negative integer, computed lazily by ``rule`` and cached."""

    def __init__(self, rule: Callable[[str], int]) -> None:
        self._rule = rule
        self._values: np.ndarray | None = None

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        if self._values is None:
            self._values = np.full(0x110000, -1, dtype=np.int32)
        values = self._values.take(codes)
        if values.min(initial=0) >= 0:
            return values
        for code in np.unique(codes[values < 0]).tolist():
            self._values[code] = self._rule(chr(code))
        return self._values.take(codes)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the length of each text."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<i4"), np.fromiter(
        map(len, texts), np.int64
    )


def _classify_character(character: str) -> int:
    if character.isalnum() or unicodedata.category(character).startswith("M"):
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _WORD
    return _GAP if character.isspace() else _PUNCTUATION


# Two tokenization modes: verbatim, or lowercased with punctuation removed. Each table entry packs the character's
# class and the code point used for hashing.
VERBATIM_CHARS = CharacterTable(
    lambda c: _classify_character(c) << _KIND_SHIFT | ord(c)
)
CASE_FOLDED_CHARS = CharacterTable(
    lambda c: (
        0
        if _classify_character(c) == _PUNCTUATION
        else _classify_character(c) << _KIND_SHIFT | ord(c.lower()[0])
    )
)


class Words(NamedTuple):
    """Parallel arrays holding each word's hash, source text index, and character offsets within that text."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokenize_words(texts: Sequence[str], char_table: CharacterTable) -> Words:
    """Split texts into alphanumeric runs, single ideographs and, if ``char_table`` preserves it, punctuation."""
    codes, lengths = code_points([f"{text} " for text in texts])
    symbols = char_table[codes]
    char_classes = (symbols >> _KIND_SHIFT).astype(np.int8)
    boundaries = np.flatnonzero(
        run_start_mask(char_classes) | (char_classes == _IDEOGRAPH)
    )
    word_indices = np.flatnonzero(char_classes[boundaries] != _GAP)
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    offsets = lengths_to_offsets(lengths)
    text_ids = lengths_to_segment_ids(np.diff(np.searchsorted(starts, offsets)))
    return Words(
        range_hashes(symbols, starts, ends),
        text_ids,
        starts - offsets[text_ids],
        ends - offsets[text_ids],
    )


def ngrams(
    symbols: np.ndarray, text_ids: np.ndarray, orders: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram start indices and hashes for each order. N-grams never cross text boundaries."""
    symbols = symbols.astype(np.uint64, copy=False)
    rolling_hashes = symbols + ODD_MULTIPLIER
    for order in range(1, orders.stop):
        if order in orders:
            starts = np.flatnonzero(
                text_ids[: len(rolling_hashes)] == text_ids[order - 1 :]
            )
            yield starts, mixed(rolling_hashes[starts])
        rolling_hashes = rolling_hashes[:-1] * ODD_MULTIPLIER + symbols[order:]


def bucket_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def bucket_counts(
    docs: DataFrame, hash_features: Callable[[list[str]], np.ndarray], bits: int
) -> np.ndarray:
    """Count the hashed features of all texts in ``2**bits`` buckets, pre-aggregating before the shuffle."""

    def count_batch_features(batch: pa.RecordBatch) -> Iterator[tuple]:
        counts = np.zeros(2**bits, dtype=np.int64)
        for text_slice in text_slices(batch["text"]):
            np.add.at(
                counts,
                bucket_of(hash_features(batch["text"][text_slice].to_pylist()), bits),
                1,
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select(valid_text()), count_batch_features, "bucket LONG, n LONG"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2**bits, dtype=np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts
