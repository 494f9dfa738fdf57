"""Count tokens per document and split token ids into pieces that fit a training sequence.

Tokenizer files are read on the driver and serialized with the tasks. Special token strings in the text are encoded
as special tokens, no prefix or suffix tokens are added, and null text is treated as empty. Each input row is
processed independently, even if its id is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.batches import map_batches, text_slices, valid_text
from sojourn.llm.bpe import EncodedBatch, encoder_for
from sojourn.llm.ragged import lengths_to_offsets, lengths_to_segment_ids, concat_ranges

# Bytes of text per slice. BPE merges run once per distinct pre-token in a slice.
_SHARED_BYTES = 2**25


def _read_definition(tokenizer_path: str) -> str:
    """Read and validate a tokenizer file, so an unsupported one fails on the driver rather than in every task."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_for(definition)
    return definition


def _encode_batch(
    batch: pa.RecordBatch, definition: str
) -> Iterator[tuple[pa.RecordBatch, EncodedBatch]]:
    """Yield consecutive slices of the batch with their encoded tokens."""
    row_offset = 0
    for text_slice in text_slices(batch["text"], _SHARED_BYTES):
        for tokens in encoder_for(definition).encode(batch["text"][text_slice]):
            rows = batch.slice(row_offset, len(tokens.text_offsets) - 1)
            row_offset += len(rows)
            yield rows, tokens


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document, without a shuffle."""
    definition = _read_definition(tokenizer_path)

    def count_batch_tokens(batch: pa.RecordBatch) -> Iterator[tuple]:
        for rows, tokens in _encode_batch(batch, definition):
            yield rows["doc_id"], rows["n_bytes"], tokens.counts()

    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    texts = docs.select(F.col("doc_id").cast("long"), n_bytes, valid_text())
    return map_batches(
        texts, count_batch_tokens, "doc_id LONG, n_bytes LONG, n_tokens LONG"
    )


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Encode each document, append ``end_id``, and split it into pieces of ``max_length`` ids; the last may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, its ``length``, and its
    ``ids`` as little-endian unsigned 32-bit integers. An empty document yields one piece containing only ``end_id``.
    """
    definition = _read_definition(tokenizer_path)

    def split_into_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        for rows, tokens in _encode_batch(batch, definition):
            counts = tokens.counts()
            ids = np.insert(
                tokens.ids(), lengths_to_offsets(counts)[1:], end_id
            ).astype("<u4")
            n_pieces = counts // max_length + 1
            doc_indices = lengths_to_segment_ids(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                counts[doc_indices] + 1 - piece_indices * max_length, max_length
            )
            piece_bytes = [
                ids[start:end].tobytes()
                for start, end in pairwise(lengths_to_offsets(lengths).tolist())
            ]
            yield rows["doc_id"].take(
                doc_indices
            ), piece_indices, piece_indices * max_length, lengths, piece_bytes

    texts = docs.select(F.col("doc_id").cast("long"), valid_text())
    return map_batches(
        texts,
        split_into_pieces,
        "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY",
    )
