"""Group near-duplicates using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within Hamming distance ``r`` differ by at most ``r // m`` bits in at least one of their ``m``
segments. Each segment is therefore indexed in a table keyed by its value. Every key probes the keys within that
smaller Hamming radius, and the resulting candidates are verified against the full fingerprint.

Exact duplicates add no cost because only distinct fingerprints are indexed. Hot keys are split into blocks that are
compared pairwise, and each task emits a spanning forest instead of every edge it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sojourn.graphs.links import find_connected_components
from sojourn.llm.batches import map_batches, map_chunks, deduplicate_by_id, text_bytes
from sojourn.llm.ragged import lengths_to_offsets, concat_ranges, slice_by_size
from sojourn.operators.groups import split
from sojourn.runtime import materialize, materialize_with_metrics, delete_materialized

_SEED = 42
_PAIRS_PER_BATCH = 2**20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash as a signed 64-bit integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text with fewer than ``shingle_words`` words
    forms a single shingle, and text with no words returns zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _build_segment_tables(
    fingerprints: DataFrame, n_fingerprints: int, n_segments: int, block_size: int
) -> DataFrame:
    """Build the index, with one row per segment, key and block of about ``block_size`` fingerprints."""
    width = 64 // n_segments
    keys = [
        F.shiftrightunsigned("fingerprint", width * n).bitwiseAND(2**width - 1)
        for n in range(n_segments)
    ]
    entries = fingerprints.select(
        "doc_id", "fingerprint", F.posexplode(F.array(*keys)).alias("segment", "key")
    )
    hot_keys = (
        entries.groupBy("segment", "key").count().filter(F.col("count") > block_size)
    )
    block_counts = materialize(
        hot_keys.select(
            "segment", "key", F.ceil(F.col("count") / block_size).alias("blocks")
        )
    )
    with_block_counts = (
        split(entries, ["segment", "key"], n_rows=n_segments * n_fingerprints)
        .lookup(block_counts)
        .rows()
    )
    blocks = with_block_counts.groupBy(
        "segment",
        "key",
        F.expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS block"),
    )
    return materialize(
        blocks.agg(F.collect_list(F.struct("doc_id", "fingerprint")).alias("members"))
    )


def _candidate_block_pairs(tables: DataFrame, width: int, radius: int) -> DataFrame:
    """Return each unordered pair of blocks whose keys are within Hamming distance ``radius``."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(width), n)
    ]
    probes = (
        tables.withColumn(
            "flips", F.explode(F.lit(np.array(flip_masks, dtype=np.int64)))
        )
        .filter("key ^ flips <= key")
        .selectExpr(
            "segment",
            "key ^ flips AS key",
            "flips",
            "block AS probing_block",
            "members AS probing",
        )
    )
    return (
        probes.join(tables, ["segment", "key"])
        .filter(
            "flips <> 0 OR probing_block > block OR probing_block = block AND size(members) > 1"
        )
        .repartition("segment", "key", "flips", "probing_block", "block")
        .select("probing", "members")
    )


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


def _verified_links(
    block_pairs: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    probe_ids, probe_fingerprints = (
        field.to_numpy() for field in block_pairs["probing"].flatten().flatten()
    )
    member_ids, member_fingerprints = (
        field.to_numpy() for field in block_pairs["members"].flatten().flatten()
    )
    n_probes, n_members = (
        block_pairs[side].value_lengths().to_numpy() for side in ("probing", "members")
    )
    starts = np.repeat(lengths_to_offsets(n_members)[:-1], n_probes)
    counts = np.repeat(n_members, n_probes)
    for part in slice_by_size(counts, _PAIRS_PER_BATCH):
        left = np.repeat(np.arange(part.start, part.stop), counts[part])
        right = concat_ranges(starts[part], counts[part])
        is_match = (
            np.bitwise_count(
                (probe_fingerprints[left] ^ member_fingerprints[right]).view(np.uint64)
            )
            <= max_distance
        )
        yield to_star_edges(probe_ids[left[is_match]], member_ids[right[is_match]])


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int = 3,
    n_segments: int = 2,
    block_size: int = 512,
) -> DataFrame:
    """Add ``component_id``, the smallest reachable id, to a materialized table of ``doc_id`` and ``fingerprint``.

    Fingerprints are 64-bit. Two 32-bit segments keep the keys selective up to billions of fingerprints.
    ``n_segments`` and ``block_size`` only affect performance, not the result.
    """
    if n_segments < 2 or 64 % n_segments:
        raise ValueError(f"64 bits cannot be cut into {n_segments} segments")
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        rows=F.count("*"),
    )
    tables = _build_segment_tables(distinct, metrics["rows"], n_segments, block_size)
    block_pairs = _candidate_block_pairs(
        tables, 64 // n_segments, max_distance // n_segments
    )
    edges = map_batches(
        block_pairs,
        lambda batch: _verified_links(batch, max_distance),
        "high LONG, low LONG",
    )
    star_edges = find_connected_components(edges).withColumnRenamed("high", "doc_id")
    components = materialize(
        distinct.join(star_edges, "doc_id", "left").selectExpr(
            "fingerprint", "coalesce(low, doc_id) AS component_id"
        )
    )
    delete_materialized(distinct, tables)
    return split(fingerprints, ["fingerprint"]).lookup(components, "inner").rows()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per document with its ``doc_id``, hexadecimal ``fingerprint`` and group ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each group is identified by its smallest
    id. Null and blank texts have fingerprint zero and are matched like any other. Rows with a null id are dropped,
    and for duplicate ids the lexicographically greatest text is kept.
    """

    def compute_fingerprints(chunk: pa.RecordBatch) -> tuple:
        return chunk["doc_id"], [
            fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
        ]

    texts = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text_bytes()))
    fingerprints = materialize(
        map_chunks(texts, compute_fingerprints, "doc_id LONG, fingerprint LONG")
    )
    return hamming_components(fingerprints, max_distance).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )
