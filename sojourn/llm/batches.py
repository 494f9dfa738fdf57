"""Helpers for preparing a corpus and passing it to NumPy code in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.ragged import slice_by_size
from sojourn.runtime import arrow_schema, materialize, ship_package

# Vectorised code allocates dozens of temporary bytes per byte of text. At this size they fit in the CPU cache.
CHUNK_BYTES = 2**18


def valid_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_bytes() -> Column:
    """Return the ``text`` column as binary, with nulls converted to empty bytes."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped."""
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return materialize(deduplicated.select("row.*"))


def byte_arrays(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the byte length of each text."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(binary.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``chunk_bytes``. Texts are never split, so a longer text produces an oversized slice."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must yield zero or more sequences of columns matching ``schema``."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks with about ``chunk_bytes`` of ``text``. It must return columns matching ``schema``."""
    return map_batches(
        df,
        lambda batch: (func(batch[s]) for s in text_slices(batch["text"], chunk_bytes)),
        schema,
    )
