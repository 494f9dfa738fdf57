from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sojourn.llm.importance import gumbel_top_k, hashed_ngrams, hashed_stems, resample
from sojourn.llm.queries import in_fold, quality_resampling, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def test_hashed_ngrams_returns_unigrams_and_bigrams_per_text():
    text_indices, hashes = hashed_ngrams(["one two, one two", "", "two", "One"])
    assert np.bincount(text_indices).tolist() == [5 + 4, 0, 1, 1]
    assert len(set(hashes)) == len(
        {"one", "two", ",", "One", "one two", "two ,", ", one"}
    )


def test_hashed_stems_match_on_case_insensitive_common_prefixes():
    text_indices, hashes = hashed_stems(["", "слушать!", "СЛУШАЛИ слу"])
    assert text_indices.tolist() == [1, 2, 2]
    assert len(set(hashes[:, 0]) & set(hashes[:, 1])) == len(["слу", "слуш", "слуша"])
    assert len(set(hashes[:, 2]) - set(hashes[:, 1])) == 1


def test_gumbel_top_k_samples_in_proportion_to_weights(splitting):
    weights = splitting.range(40_000).selectExpr(
        "id AS doc_id", "1 AS n_features", "id % 2 * ln(3) AS log_weight"
    )
    ranked = gumbel_top_k(weights, 1000).orderBy("draw").toPandas()
    assert (
        ranked["draw"].tolist() == list(range(1, 40_001))
        and ranked["sampling_key"].is_monotonic_decreasing
    )
    assert ranked["selected"].tolist() == [True] * 1000 + [False] * 39_000
    assert (ranked["doc_id"][:1000] % 2).mean() == pytest.approx(0.75, abs=0.04)
    assert set(
        collect_by_doc_id(gumbel_top_k(weights.repartition(5), 1000).where("selected"))
    ) == set(ranked["doc_id"][:1000])


def test_resample_selects_texts_similar_to_target_among_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, generate_text(n, 80, "aa" if n % 2 else "bb")) for n in range(20, 60)),
    ]
    rows += [rows[-1], (None, generate_text(0, 80))]
    target = documents(spark, {n: generate_text(n, 2000) for n in range(100, 130)})
    result = resample(documents(spark, rows), target, 22).collect()
    assert sorted(row.draw for row in result) == list(range(1, len(rows) + 1))
    assert {row.doc_id for row in result if row.selected} == {None, *range(21, 60, 2)}


def test_empty_target_gives_uniform_weights_and_blank_texts_are_not_selected(spark):
    empty_df = documents(spark, {})
    result = collect_by_doc_id(
        resample(documents(spark, {1: "some words", 2: None}), empty_df, 5)
    )
    assert [(result[n]["log_weight"], result[n]["selected"]) for n in (1, 2)] == [
        (0, True),
        (0, False),
    ]
    assert resample(empty_df, empty_df, 5).count() == 0


def test_resample_excludes_fluent_text_with_a_few_unwanted_words(spark):
    def make_toxic_text(seed):
        # The insults are made up for the test.
        return f"{generate_text(seed, 60)} zorgle {generate_text(-seed, 60)} blargh, zorgle"

    docs = documents(
        spark,
        {
            1: generate_text(1, 120),
            2: make_toxic_text(2),
            3: None,
            4: f"{generate_text(4, 5000)} zorgle",
        },
    )
    target = documents(spark, {n: generate_text(n, 500) for n in range(100, 130)})
    # Duplicates of a single example must not cause its ordinary words to be flagged as unwanted.
    unwanted = documents(
        spark,
        [
            *((n, make_toxic_text(n)) for n in range(200, 220)),
            *[(1, generate_text(1, 120))] * 50,
            (None, None),
        ],
    )
    result = collect_by_doc_id(resample(docs, target, 4, unwanted=unwanted))
    assert {n for n, row in result.items() if row["unwanted"]} == {2}
    assert {n for n, row in result.items() if row["selected"]} == {1, 4}
    assert (
        resample(docs, documents(spark, {}), 4, unwanted=unwanted)
        .where("unwanted")
        .isEmpty()
    )


@pytest.fixture(scope="module")
def held_out(spark, sample_dir, tmp_path_factory):
    """Return resampling results for the sample data, joined to the half of the labels held out from training."""
    labels = read_table(spark, sample_dir(0.1), "labels")
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels.where(~in_fold(0, 2)).write.parquet(str(corpus_dir / "labels.parquet"))
    read_table(spark, sample_dir(0.1), "documents").repartition(8).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    return (
        quality_resampling(spark, corpus_dir)
        .join(labels.where(in_fold(0, 2)), "doc_id")
        .toPandas()
    )


def test_selection_agrees_with_held_out_quality_labels(held_out):
    selection_rates = held_out.groupby("quality")["selected"].mean()
    assert selection_rates[1] > 0.85 and selection_rates[0] < 0.2


def test_selects_clean_texts_and_flags_most_toxic_texts(held_out):
    clean_df = held_out.query("quality == 1 and toxic == 0")
    assert clean_df["selected"].mean() > 0.95 and not clean_df["unwanted"].any()
    assert held_out.query("toxic == 1")["unwanted"].mean() > 0.5


def test_few_toxic_texts_are_selected(held_out):
    assert held_out.query("quality == 1 and toxic == 1")["selected"].mean() < 0.2
