from __future__ import annotations

import pytest

from sojourn.llm.queries import read_table, sentence_span_dedup
from sojourn.llm.sentences import SpanRule, remove_repeated_sentences, split_sentences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def reference_spans(word_counts: list[int], rule: SpanRule) -> list[tuple[int, int]]:
    def is_valid_span(span):
        n_words = sum(word_counts[span[0] : span[1]])
        return (
            n_words >= rule.enough_words
            or n_words >= rule.min_words
            and span[1] - span[0] >= rule.sentences
        )

    boundaries = range(len(word_counts) + 1)
    forward = (
        next(filter(is_valid_span, ((start, end) for end in boundaries[start:])), None)
        for start in boundaries
    )
    backward = (
        next(
            filter(is_valid_span, ((start, end) for start in boundaries[end::-1])), None
        )
        for end in boundaries
    )
    return sorted({*forward, *backward} - {None})


def reference_deduplicate(
    texts: dict[int, str], rule: SpanRule = SpanRule()
) -> dict[int, str]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = bytearray(texts[doc_id].encode())
        duplicate_indices = set()
        sentences = split_sentences(bytes(data))
        for start, stop in reference_spans(
            [len(words) for _, _, words in sentences], rule
        ):
            span = tuple(tuple(words) for _, _, words in sentences[start:stop])
            duplicate_indices.update(range(start, stop) if span in seen else ())
            seen.add(span)
        for index in sorted(duplicate_indices, reverse=True):
            del data[sentences[index][0] : sentences[index][1]]
        results[doc_id] = data.decode()
    return results


def test_detects_sentence_boundaries():
    text = 'Pi is 3.14. "Really?" yes!\n\nA heading\n好。last'.encode()
    sentences = [text[start:end].decode() for start, end, _ in split_sentences(text)]
    assert sentences == [
        "Pi is 3.14. ",
        '"Really?" ',
        "yes!\n\n",
        "A heading\n",
        "好。",
        "last",
    ]


def test_removes_duplicate_passages_and_keeps_short_repeats(splitting):
    passage = generate_text(0, 60)
    two_sentences = generate_text(1, 20)
    short_sentences = "Yes. No. Well. Yes."
    texts = {
        n: f"{generate_text(100 + n, 10)} {passage} {generate_text(200 + n, 10)}"
        for n in range(20, 80)
    }
    texts |= {
        n: f"{generate_text(n, 10)} {two_sentences} {generate_text(-n - 500, 30)} {short_sentences}"
        for n in (90, 91)
    }
    texts |= {
        92: passage.upper().replace(". ", ".\n\t"),
        93: f"{generate_text(7, 30)} {generate_text(7, 30)}",
    }
    result = collect_by_doc_id(remove_repeated_sentences(documents(splitting, texts)))
    expected = {
        n: f"{generate_text(100 + n, 10)} {generate_text(200 + n, 10)}"
        for n in range(21, 80)
    }
    assert {n: row["text"] for n, row in result.items()} == texts | expected | {
        92: "",
        93: f"{generate_text(7, 30)} ",
    }


@pytest.mark.parametrize(
    "batch_bytes", [1, 3000], ids=["each text alone", "a few texts together"]
)
def test_keeps_first_occurrence_regardless_of_batch_size(
    splitting, monkeypatch, batch_bytes
):
    monkeypatch.setattr("sojourn.llm.sentences._BATCH_BYTES", batch_bytes)
    boilerplate = f"{generate_text(0, 30)}\n"
    texts = {
        n * 37 % 101
        - 50: f"{generate_text(n, 10)} {boilerplate * (n % 4)}{generate_text(n % 7 + 200, 40)}"
        for n in range(1, 90)
    }
    result = collect_by_doc_id(remove_repeated_sentences(documents(splitting, texts)))
    assert {n: row["text"] for n, row in result.items()} == reference_deduplicate(texts)


def test_preserves_edge_case_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(1, 50_000)),
        (20, generate_text(1, 50_000)),
        (None, generate_text(1, 60)),
    ]
    result = collect_by_doc_id(remove_repeated_sentences(documents(spark, rows)))
    assert {n: row["text"] for n, row in result.items()} == {
        n: text or "" for n, text in rows[:-1]
    }
    assert (
        collect_by_doc_id(remove_repeated_sentences(documents(spark, {1: None})))[1][
            "n_bytes"
        ]
        == 0
    )
    assert remove_repeated_sentences(documents(spark, {})).count() == 0


def test_sample_dedup_matches_sequential_reference(spark, sample_dir):
    texts = {
        n: row["text"]
        for n, row in collect_by_doc_id(
            read_table(spark, sample_dir(0.01), "documents")
        ).items()
    }
    result = collect_by_doc_id(sentence_span_dedup(spark, sample_dir(0.01)))
    assert (
        {n: row["text"] for n, row in result.items()}
        == reference_deduplicate(texts)
        != texts
    )
    assert all(
        row["n_bytes"] - row["n_removed"] == len(row["text"].encode())
        for row in result.values()
    )
