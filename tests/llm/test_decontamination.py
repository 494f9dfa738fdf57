from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sojourn.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)
from sojourn.llm.queries import benchmark_contamination, read_table
from sojourn.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

BENCHMARK_ITEM = generate_text(-7000, 40)
WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), dtype=int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[row, column] + (
            MATCH if item[row] == passage[column] else MISMATCH
        )
        scores[row + 1, column + 1] = max(
            0,
            diagonal_score,
            scores[row, column + 1] + GAP,
            scores[row + 1, column] + GAP,
        )
    return scores.max()


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id LONG, text STRING")


@settings(max_examples=200, deadline=None)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_near_duplicates_but_not_shared_phrases(splitting):
    words = BENCHMARK_ITEM.split()
    leaked_passages = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper().replace(" ", ",\n"),
        " ".join("other" if i % 3 == 2 else word for i, word in enumerate(words)),
        " ".join(word for i, word in enumerate(words) if i % 5),
        " ".join(
            f"{word} indeed" if i % 4 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
        *[BENCHMARK_ITEM] * 60,
    ]
    clean_passages = [" ".join(words[10:15]), " ".join(sorted(words)), ""]
    texts = {
        doc_id: f"{generate_text(doc_id, 70)} {passage} {generate_text(doc_id + 500, 70)}"
        for doc_id, passage in enumerate(leaked_passages + clean_passages)
    }
    items = [
        (5, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (8, generate_text(-8000, 30)),
        (9, None),
        (10, ""),
        (None, "single"),
    ]
    results = collect_by_doc_id(
        flag_contaminated(documents(splitting, texts), benchmark(splitting, items))
    )

    assert [results[doc_id]["item_id"] for doc_id in texts] == [3] * len(
        leaked_passages
    ) + [None] * len(clean_passages)
    assert [results[doc_id]["contaminated"] for doc_id in texts] == [
        results[doc_id]["n_items"] == 1 for doc_id in texts
    ]
    assert texts[0][results[0]["start"] : results[0]["end"]] == BENCHMARK_ITEM.rstrip(
        "."
    )
    assert (
        results[0]["similarity"]
        == results[1]["similarity"]
        == 1
        > results[2]["similarity"]
    )


def test_handles_edge_case_rows_and_leak_at_end_of_long_document(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{generate_text(1, 60_000)} {BENCHMARK_ITEM}"),
        (21, "clean"),
        (21, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    results = collect_by_doc_id(
        flag_contaminated(
            documents(spark, rows), benchmark(spark, [(1, BENCHMARK_ITEM)])
        )
    )
    assert {doc_id: row["contaminated"] for doc_id, row in results.items()} == {
        doc_id: doc_id >= 20 for doc_id, _ in rows[:-1]
    }


def test_locates_every_item_in_document_containing_full_benchmark(spark, monkeypatch):
    monkeypatch.setattr("sojourn.llm.decontamination._ITEMS_PER_BLOCK", 40)
    items = {item_id: generate_text(9000 + item_id, 19) for item_id in range(300)}
    texts = {
        1: "\n".join(items.values()),
        2: f"{generate_text(2, 50)} {items[7]} {items[8]}",
        3: generate_text(3, 50),
    }
    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, list(items.items()))
    ).collect()
    assert sorted(
        (leak.doc_id, leak.item_id, texts[leak.doc_id][leak.start : leak.end])
        for leak in leaks
    ) == [
        *((1, item_id, item) for item_id, item in items.items()),
        *((2, item_id, items[item_id]) for item_id in (7, 8)),
    ]


def test_handles_empty_tables(spark):
    assert not collect_by_doc_id(
        flag_contaminated(documents(spark, {1: BENCHMARK_ITEM}), benchmark(spark, []))
    )[1]["contaminated"]
    assert (
        flag_contaminated(
            documents(spark, {}), benchmark(spark, [(1, BENCHMARK_ITEM)])
        ).count()
        == 0
    )


def test_flags_all_exact_matches_in_sample_data(spark, sample_dir):
    items = [
        row.text for row in read_table(spark, sample_dir(0.01), "benchmark").collect()
    ]
    docs = collect_by_doc_id(read_table(spark, sample_dir(0.01), "documents"))
    exact_match_ids = {
        doc_id
        for doc_id, doc in docs.items()
        if any(item in doc["text"] for item in items)
    }
    flagged_ids = set(
        collect_by_doc_id(
            benchmark_contamination(spark, sample_dir(0.01)).filter("contaminated")
        )
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 0.1 * len(docs)
    )
