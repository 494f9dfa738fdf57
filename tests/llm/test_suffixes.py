from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from sojourn.llm import sieve
from sojourn.llm.queries import read_table, suffix_array_dedup
from sojourn.llm.suffixes import prefix_lengths, remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def reference_substring_dedup(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[int, int, bytes]]:
    """Deduplicate by brute force, returning (removed byte count, removed span count, retained bytes) per document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = np.zeros(len(data), dtype=np.int8)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = 1
            seen.add(data[start : start + length])
        retained = np.frombuffer(data, np.uint8)[duplicate_mask == 0].tobytes()
        results[doc_id] = (
            len(data) - len(retained),
            int((np.diff(duplicate_mask, prepend=0) == 1).sum()),
            retained,
        )
    return results


def make_overlapping_corpus(seed: int) -> dict[int, str | None]:
    """Generate texts with shared substrings, exact duplicates, periodic runs and a very common line."""
    rng, texts = random.Random(seed), [
        generate_text(n, 80, language) for n in range(3) for language in ("aa", "cc")
    ]
    for n in range(90):
        parts = [
            rng.choice(texts)[rng.randrange(200) :][: rng.randrange(300)]
            for _ in range(3)
        ]
        parts += [
            generate_text(1000 + n, 3),
            rng.choice(["x", "ab", "word "]) * rng.randrange(60),
            generate_text(99, 12),
        ]
        texts.append("".join(rng.sample(parts, len(parts))))
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 50,
        *("".join(rng.choices("ab", k=400)) for _ in range(5)),
    ]
    return dict(zip(rng.sample(range(-300, 300), len(texts)), texts))


def run_substring_dedup(spark, texts, *args, **options):
    result = collect_by_doc_id(
        remove_repeated_bytes(documents(spark, texts), *args, **options)
    )
    return {
        n: (row["n_removed"], len(row["spans"]), row["kept"])
        for n, row in result.items()
    }


def test_prefix_lengths_at_most_double_each_round():
    assert prefix_lengths(100, 32) == [25, 50, 100]
    assert prefix_lengths(100, 1) == [1, 2, 4, 7, 13, 25, 50, 100]


@pytest.mark.parametrize(
    ("length", "options"),
    [
        pytest.param(100, {}, id="defaults"),
        pytest.param(13, {"first_bytes": 2}, id="overlapping halves and short anchors"),
        pytest.param(50, {"anchor_lengths": ()}, id="every suffix ranked"),
    ],
)
def test_dedup_matches_brute_force(splitting, length, options):
    texts = make_overlapping_corpus(length)
    assert run_substring_dedup(
        splitting, texts, length, **options
    ) == reference_substring_dedup(texts, length)


def test_long_texts_are_prefiltered_in_overlapping_chunks(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_PASSAGE_WINDOWS", 70)
    texts = make_overlapping_corpus(5)
    assert run_substring_dedup(spark, texts) == reference_substring_dedup(texts, 100)


def test_length_threshold_document_boundaries_split_utf8_and_null_or_duplicate_ids(
    spark,
):
    line = generate_text(1, 40)
    rows = [
        (1, f"<{line[:100]}>"),
        (2, f"[{line[:99]}]"),
        (3, f"({line[:100]})"),
        (4, line[:50]),
        (5, line[50:100]),
    ]
    rows += [
        (6, f"{line[150:250]}é"),
        (7, f"{line[150:250]}è rest"),
        rows[0],
        (2, None),
        (None, line),
    ]
    result = collect_by_doc_id(remove_repeated_bytes(documents(spark, rows)))
    assert {n: row["n_removed"] for n, row in result.items()} == {
        1: 0,
        2: 0,
        3: 100,
        4: 0,
        5: 0,
        6: 0,
        7: 101,
    }
    assert (result[3]["text"], result[3]["spans"]) == ("()", [{"start": 1, "end": 101}])
    assert (result[7]["kept"], result[7]["text"]) == (b"\xa8 rest", " rest")


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, {}) == {}


def test_sample_dedup_matches_brute_force(spark, sample_dir):
    texts = {
        n: row["text"]
        for n, row in collect_by_doc_id(
            read_table(spark, sample_dir(0.01), "documents")
        ).items()
    }
    assert {
        row.doc_id: row[1:]
        for row in suffix_array_dedup(spark, sample_dir(0.01)).collect()
    } == {
        n: (
            len(texts[n].encode()),
            n_removed,
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for n, (n_removed, n_spans, retained) in reference_substring_dedup(
            texts, 100
        ).items()
    }
