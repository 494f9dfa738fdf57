"""Vectorised byte-pair encoding (BPE) that matches the output of the ``tokenizers`` library.

The distinct pre-tokens of a batch are concatenated into one array. Each iteration merges the lowest-ranked pair of
every pre-token at once, so interpreter overhead is paid per iteration rather than per word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Regex, normalizers

from sojourn.llm.batches import CHUNK_BYTES, byte_arrays, text_slices
from sojourn.llm.ragged import (
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
)
from sojourn.llm.words import CharacterTable, code_points

_NO_MERGE = np.iinfo(np.int32).max
_LETTER, _DIGIT, _SPACE, _OTHER = range(4)

# Contraction suffixes (after the apostrophe) that both tokenizer types split into separate pre-tokens.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The normalizer and pre-tokenizer configs of the two supported tokenizer types.
_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL = (None, _BYTES | {"use_regex": True})
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTES | {"use_regex": False},
        ],
    },
)

# Take character classes and lowercase mappings from ``tokenizers``, whose Unicode version differs from Python's.
_CLASS_REMOVERS = [
    normalizers.Replace(Regex(pattern), "") for pattern in (r"\p{L}", r"\p{N}", r"\s")
]
_CHAR_CLASSES = CharacterTable(
    lambda c: next(
        (
            i
            for i, remover in enumerate(_CLASS_REMOVERS)
            if not remover.normalize_str(c)
        ),
        _OTHER,
    )
)
_LOWER_CASE = CharacterTable(lambda c: ord(normalizers.Lowercase().normalize_str(c)))


class EncodedBatch(NamedTuple):
    """Tokenized texts. Each pre-token maps to a range of ``symbols``, and each text to a range of pre-tokens."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(lengths_to_offsets(self.lengths)[self.text_offsets])

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        return self.symbols[concat_ranges(self.starts, self.lengths)]


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character. Visible bytes map to themselves, others to code points from 256 up."""
    substitutes = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    ]


def _mergeable_byte_pairs(pairs: Sequence[Sequence[str]]) -> np.ndarray:
    """Return a mask of byte pairs ``[a, b]`` where a merge joins a symbol ending in ``a`` to one starting in ``b``."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    mergeable = np.zeros((256, 256), dtype=bool)
    mergeable[
        [char_to_byte[left[-1]] for left, _ in pairs],
        [char_to_byte[right[0]] for _, right in pairs],
    ] = True
    return mergeable


def _normalise_nfc(text: str) -> str:
    """Normalise to NFC and lowercase U+0130, the only capital whose lowercase form has two code points."""
    text = (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    )
    return text.replace("İ", "i\u0307")


def _separate_contractions(
    chars: np.ndarray, starts: np.ndarray, offsets: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((chars == ord("'")) & starts[:-1])
    remaining_lengths = (
        offsets[np.searchsorted(offsets, apostrophes, side="right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_lengths > len(suffix)]
        for position, letter in enumerate(suffix, 1):
            matches = matches[chars[matches + position] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True


class BytePairEncoder:
    """BPE encoder for a ``tokenizer.json`` that is either byte-level or lowercased with end-of-word suffixes."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        preprocessing = (spec["normalizer"], spec["pre_tokenizer"])
        added_tokens = spec["added_tokens"]
        options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or preprocessing not in (_BYTE_LEVEL, _WORD_LEVEL)
            or any(options)
        ):
            raise ValueError(
                "The tokenizer must be plain byte-level BPE, or lower-cased BPE with word-end marks"
            )

        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        left, right, merged = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        ).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.astype(np.int32)
        self._inner_bytes = np.array(
            [vocabulary[byte] for byte in _byte_alphabet()], dtype=np.int32
        )
        self._final_bytes = np.array(
            [vocabulary[byte + word_suffix] for byte in _byte_alphabet()],
            dtype=np.int32,
        )
        self._joinable = _mergeable_byte_pairs(pairs)
        self._by_words = preprocessing == _WORD_LEVEL
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        """Encode consecutive slices of ``texts``. Each distinct pre-token is encoded only once."""
        chunks = [
            self._pre_tokens(texts[part].to_pylist()) for part in text_slices(texts)
        ]
        dict_encoded = pa.concat_arrays(
            [pre_tokens for pre_tokens, _ in chunks]
        ).dictionary_encode()
        symbols, starts, lengths = self._encode_distinct(dict_encoded.dictionary)
        bounds = lengths_to_offsets([len(pre_tokens) for pre_tokens, _ in chunks])
        for (_, text_offsets), indices in zip(
            chunks, np.split(dict_encoded.indices.to_numpy(), bounds[1:-1])
        ):
            yield EncodedBatch(
                symbols, starts.take(indices), lengths.take(indices), text_offsets
            )

    def _pre_tokens(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens and each text's offset into them. A special token is a single pre-token."""
        parts_by_text = [self._special.split(text) for text in texts]
        n_parts = np.array([len(parts) for parts in parts_by_text])
        parts = [part for parts in parts_by_text for part in parts]
        special_parts = np.flatnonzero(concat_ranges(0, n_parts) % 2)

        cased_chars, lengths = code_points(
            [_normalise_nfc(part) for part in parts] if self._by_words else parts
        )
        chars = _LOWER_CASE[cased_chars] if self._by_words else cased_chars.copy()
        offsets = lengths_to_offsets(lengths)
        starts, keep_mask = self._boundaries(chars, offsets)
        special_idx = concat_ranges(offsets[special_parts], lengths[special_parts])
        chars[special_idx], keep_mask[special_idx], starts[special_idx] = (
            cased_chars[special_idx],
            True,
            False,
        )
        starts[offsets[special_parts]] = True

        text_offsets = np.searchsorted(
            np.flatnonzero(starts & keep_mask), offsets[lengths_to_offsets(n_parts)]
        )
        data = chars[keep_mask].tobytes().decode("utf-32-le").encode()
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        bounds = np.append(char_offsets[np.flatnonzero(starts[keep_mask])], len(data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers),
            text_offsets,
        )

    def _boundaries(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the characters that start a pre-token and of those that belong to one."""
        classes = _CHAR_CLASSES[chars].astype(np.int8)
        starts = np.append(run_start_mask(classes), True)
        is_first = np.zeros(len(chars) + 1, dtype=bool)
        starts[offsets] = is_first[offsets] = True
        non_space = classes != _SPACE
        if self._by_words:
            starts[:-1] |= classes == _DIGIT
        else:
            # Split off the last whitespace character before a word, and attach it to the word if it is an ASCII space.
            last_space = ~non_space[:-1] & non_space[1:] & ~is_first[1:-1]
            starts[:-2] |= last_space
            starts[1:-1] &= ~(last_space & (chars[:-1] == ord(" ")))
        _separate_contractions(chars, starts, offsets)
        return starts[:-1], non_space if self._by_words else np.ones_like(non_space)

    def _encode_distinct(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        merged = [
            self._merge(*byte_arrays(pre_tokens[part]))
            for part in text_slices(pre_tokens, CHUNK_BYTES // 2)
        ]
        symbols, lengths = map(
            np.concatenate, zip(*merged, (np.empty(0, np.int32), np.empty(0, np.int64)))
        )
        starts = lengths_to_offsets(lengths)[:-1]
        for content, special_id in self._special_ids.items():
            if (index := pre_tokens.index(content.encode()).as_py()) >= 0:
                symbols[starts[index]], lengths[index] = special_id, 1
        return symbols, starts, lengths

    def _pair_ranks(
        self, symbols: np.ndarray, segment_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index in ``left_idx``."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            symbols[left_idx].astype(np.int64) << 32 | symbols[right_idx]
        )
        return np.where(
            (ranks < 0)
            | (right_idx == left_idx)
            | (segment_ids[left_idx] != segment_ids[right_idx]),
            _NO_MERGE,
            ranks,
        )

    def _merge(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to all pre-tokens at once. Return the final symbols and their count per pre-token.

        Pre-tokens are split into segments wherever no merge can join two bytes, so very long ones need few iterations.
        """
        symbols = self._inner_bytes[data]
        offsets = lengths_to_offsets(lengths)
        symbols[offsets[1:] - 1] = self._final_bytes[data[offsets[1:] - 1]]
        is_segment_start = np.append(True, ~self._joinable[data[:-1], data[1:]])
        is_segment_start[offsets[:-1]] = True
        segment_ids = np.cumsum(is_segment_start, dtype=np.int32) - 1
        first_segments = segment_ids[offsets[:-1]]
        ranks = self._pair_ranks(symbols, segment_ids, np.arange(len(symbols))).astype(
            np.int32
        )
        finished = []
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(segment_ids))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((segment_ids[~is_active], symbols[~is_active]))

            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge only every other pair.
            merge_idx = merge_idx[
                positions_in_runs(np.diff(merge_idx, prepend=-2) != 1) & 1 == 0
            ]
            symbols[merge_idx] = self._merged[ranks[merge_idx]]
            ranks[merge_idx], is_active[merge_idx + 1] = -1, False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            segment_ids = segment_ids[active_idx]
            ranks = ranks[active_idx]
            stale_idx = np.flatnonzero((ranks < 0) | np.roll(ranks < 0, -1))
            ranks[stale_idx] = self._pair_ranks(symbols, segment_ids, stale_idx)
        segment_ids, symbols = map(np.concatenate, zip(*finished))
        return symbols[np.argsort(segment_ids, kind="stable")], np.add.reduceat(
            np.bincount(segment_ids), first_segments
        )


@lru_cache(maxsize=2)
def encoder_for(definition: str) -> BytePairEncoder:
    """Return the encoder for the contents of a ``tokenizer.json``, cached per process."""
    return BytePairEncoder(definition)
