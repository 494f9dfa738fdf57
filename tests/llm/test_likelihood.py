from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sojourn.llm.lattice import Lattices, PieceModel
from sojourn.llm.likelihood import score_likelihood
from sojourn.llm.queries import document_likelihoods, read_table, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

TOY_MODEL = PieceModel.from_scores(
    {
        b" a": -1,
        b"a": -2,
        b"b": -2.5,
        b"ab": -1.5,
        b" ab": -3,
        b"bab": -2,
        b" ": -4,
        b"z": -9,
    }
)
WORDS = [b"a", b"abab", b"babbab", "éab".encode(), b"q"]


def enumerate_segmentations(suffix: bytes, model: PieceModel) -> list[list[int]]:
    prefix_ids = [
        piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece and suffix.startswith(piece)
    ]
    paths = [
        [head, *tail]
        for head in prefix_ids
        for tail in enumerate_segmentations(suffix[len(model.pieces[head]) :], model)
    ]
    return paths if suffix else [[]]


def reference_word_model_scores(
    rows: list[tuple[int, str | None, bool]],
) -> list[tuple]:
    tokens = [[*(text or "").encode().lower().split(), "end"] for _, text, _ in rows]
    counts = Counter(
        token
        for doc_tokens, (_, _, is_training) in zip(tokens, rows)
        if is_training
        for token in doc_tokens
    )
    total = counts.total()
    log_denominator = math.log10(counts.total() + len(counts) + 1)
    return [
        (row[0], len(doc_tokens), sum(token in counts for token in doc_tokens), total)
        + (
            pytest.approx(
                sum(
                    math.log10(counts[token] + 1) - log_denominator
                    for token in doc_tokens
                ),
                rel=1e-9,
            ),
        )
        for row, doc_tokens in zip(rows, tokens)
    ]


def collect_word_model_scores(scores):
    return list(
        map(
            tuple,
            scores.orderBy("doc_id").drop("training", "held_out", "score").collect(),
        )
    )


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        np.logaddexp.reduce(
            [
                TOY_MODEL.log_probs[path].sum()
                for path in enumerate_segmentations(b" " + w, TOY_MODEL)
            ]
        )
        for w in WORDS
    ]
    assert Lattices(pa.array(WORDS), TOY_MODEL).log_marginals() == pytest.approx(
        expected
    )
    assert np.exp(TOY_MODEL.log_probs).sum() == pytest.approx(1)


def test_expected_counts_weight_segmentations_by_probability():
    expected = np.zeros(len(TOY_MODEL.pieces))
    frequencies = np.arange(1, len(WORDS) + 1)
    for word, frequency in zip(WORDS, frequencies):
        paths = enumerate_segmentations(b" " + word, TOY_MODEL)
        weights = np.exp([TOY_MODEL.log_probs[path].sum() for path in paths])
        for path, weight in zip(paths, weights):
            np.add.at(expected, path, frequency * weight / weights.sum())
    assert Lattices(pa.array(WORDS), TOY_MODEL).expected_counts(
        frequencies
    ) == pytest.approx(expected)


@pytest.mark.parametrize("frequent_words", [0, 30, 10_000])
def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(
    spark, frequent_words
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 100) for n in range(20))]),
        (40, "ab"),
        (40, "ab"),
    ]
    scores = score_likelihood(
        documents(spark, rows),
        TOY_MODEL,
        F.col("doc_id") % 3 > 0,
        0,
        frequent_words=frequent_words,
    )
    assert collect_word_model_scores(scores) == reference_word_model_scores(
        [(n, text, bool(n and n % 3)) for n, text in rows]
    )
    for (_, text), row in zip(rows, scores.orderBy("doc_id").collect()):
        words = (text or "").encode().lower().split()
        log_prob = (
            Lattices(pa.array(words), TOY_MODEL).log_marginals().sum() if words else 0
        )
        assert row.score == pytest.approx(
            (log_prob + TOY_MODEL.log_probs[0]) / math.log(10)
        )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_likelihood(
        documents(spark, {1: "ab", 2: None}), TOY_MODEL, F.lit(False)
    )
    assert collect_word_model_scores(untrained_scores) == [
        (1, 2, 0, 0, 0),
        (2, 1, 0, 0, 0),
    ]
    assert score_likelihood(documents(spark, {}), TOY_MODEL, F.lit(True)).count() == 0


def test_sample_scores_match_reference_and_training_improves_held_out_likelihood(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir(0.001), "documents")
    rows = [
        (n, doc["text"], zlib.crc32(str(n).encode()) % 7 != 2)
        for n, doc in sorted(collect_by_doc_id(docs).items())
    ]
    trained_scores = document_likelihoods(spark, sample_dir(0.001))
    assert collect_word_model_scores(trained_scores) == reference_word_model_scores(
        rows
    )

    model = PieceModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    baseline = collect_by_doc_id(score_likelihood(docs, model, F.lit(False)))
    held_out = collect_by_doc_id(trained_scores.filter("held_out"))
    assert set(held_out) == {n for n, _, is_training in rows if not is_training}
    assert (
        0
        > sum(row["score"] for row in held_out.values())
        > 0.8 * sum(baseline[n]["score"] for n in held_out)
    )
