from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sojourn.llm.queries import simhash_groups
from sojourn.llm.simhash import hamming_components, near_duplicate_groups
from sojourn.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        while stack:
            components[current := stack.pop()] = root
            neighbours = (
                n
                for n in fingerprints
                if (fingerprints[n] ^ fingerprints[current]).bit_count() <= max_distance
            )
            stack += {n for n in neighbours if n not in components} - set(stack)
    return components


@pytest.mark.parametrize(
    ("max_distance", "segments", "block_size"), [(3, 2, 4), (6, 4, 512)]
)
def test_hamming_components_match_brute_force(
    splitting, max_distance, segments, block_size
):
    rng, values = random.Random(3), [0] * 200
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(0, max_distance + 1))
            )
            values.append(value)
    values += [2**63 | rng.getrandbits(20) for _ in range(150)]
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_local_dataframe(
        splitting,
        list(zip(fingerprints, signed_values)),
        "doc_id LONG, fingerprint LONG",
    )
    result = collect_by_doc_id(
        hamming_components(fingerprints_df, max_distance, segments, block_size)
    )
    assert {
        n: row["component_id"] for n, row in result.items()
    } == brute_force_components(fingerprints, max_distance)


def test_near_duplicate_groups_handles_edge_case_rows(spark):
    original = generate_text(1, 3000)
    near_duplicates = [
        original,
        original.upper().replace(" ", "\n"),
        f"{original} more",
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *near_duplicates, generate_text(2, 3000)])
    )
    result = collect_by_doc_id(
        near_duplicate_groups(
            documents(spark, [*texts.items(), (3, "x"), (3, None), (None, "no id")])
        )
    )
    fingerprints = {n: reference_simhash(text) for n, text in texts.items()}
    assert {n: row["fingerprint"] for n, row in result.items()} == {
        n: f"{value:016x}" for n, value in fingerprints.items()
    }
    assert [result[n]["component_id"] for n in (0, 1, 2, 11, 12, 13, 14)] == [
        0,
        0,
        0,
        11,
        11,
        11,
        14,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, {})).count() == 0


def test_sample_groups_match_brute_force(spark, sample_dir):
    result = collect_by_doc_id(simhash_groups(spark, sample_dir(0.01)))
    expected = brute_force_components(
        {n: int(row["fingerprint"], 16) for n, row in result.items()}
    )
    assert {n: row["component_id"] for n, row in result.items()} == expected
    assert len(set(expected.values())) < len(expected)
