from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sojourn.llm.language import (
    LanguageFilters,
    fit_language_filters,
    predicted_language,
)
from sojourn.llm.queries import document_languages, in_fold, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
)


def collect_predictions(docs, filters):
    predictions_df = docs.withColumn(
        "prediction", predicted_language(docs.sparkSession, filters)
    )
    return collect_by_doc_id(predictions_df.select("doc_id", "prediction.*"))


def test_identifies_languages_and_marks_texts_without_letters_undetermined(spark):
    languages = list(SYLLABLES)
    training_df = documents(
        spark,
        {n: generate_text(n, 200, languages[n % 3]) for n in range(30)}
        | {30: None, 31: ""},
    )
    filters = fit_language_filters(
        training_df.withColumn("lang", F.lit(languages)[F.col("doc_id") % 3])
    )
    unseen_texts = [
        *(generate_text(99, 8, lang).upper() for lang in languages),
        generate_text(1, 50) + generate_text(2, 60_000, "cc"),
        "αβγ",
    ]
    predictions = collect_predictions(
        documents(spark, dict(enumerate([*unseen_texts, *EDGE_CASE_TEXTS]))), filters
    )

    assert [predictions[n]["lang_pred"] for n in range(4)] == [*languages, "cc"]
    assert (
        min(predictions[n]["score"] for n in range(4))
        > 0.9
        > 0.1
        > predictions[4]["score"]
    )
    assert [
        (n, row["score"])
        for n, row in sorted(predictions.items())
        if row["lang_pred"] == "und"
    ] == [(n, 0) for n in (5, 6, 7, 10)]


def test_supports_more_than_eight_languages_and_breaks_ties(spark):
    texts = {
        n: "".join(chr(0x4E00 + 10 * min(n, 18) + int(digit)) for digit in str(7**200))
        for n in range(20)
    }
    docs = documents(spark, texts).withColumn(
        "lang", F.format_string("l%02d", "doc_id")
    )
    predictions = collect_predictions(docs, fit_language_filters(docs))
    assert {n: row["lang_pred"] for n, row in predictions.items()} == {
        n: f"l{min(n, 18):02d}" for n in texts
    }


def test_coverage_corrects_for_filter_false_positive_rate():
    random_bits = (np.random.default_rng(0).random((1, 2**21)) < 0.8).astype(np.uint8)
    assert (
        LanguageFilters(("xx",), random_bits, np.array([0.0])).coverage(
            [generate_text(1, 2000)]
        )
        > 0.55
    )
    assert (
        LanguageFilters(("xx",), random_bits, np.array([0.64])).coverage(
            [generate_text(1, 2000)]
        )
        < 0.15
    )


def test_handles_unlabelled_or_empty_training_data(spark):
    docs = documents(spark, {1: "some words", None: None}).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert {
        row["lang_pred"]
        for row in collect_predictions(docs, fit_language_filters(docs)).values()
    } == {"und"}
    empty_df = documents(spark, {})
    assert collect_predictions(empty_df, fit_language_filters(empty_df)) == {}


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    docs = read_table(spark, sample_dir(0.01), "documents")
    masked_df = docs.withColumn(
        "lang", F.when(in_fold(0, 5), "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_by_doc_id(docs)
    predictions = collect_by_doc_id(document_languages(spark, tmp_path))
    assert predictions.keys() == expected.keys()
    assert (
        np.mean(
            [
                row["lang_pred"] == expected[n]["lang"]
                for n, row in predictions.items()
                if row["held_out"]
            ]
        )
        > 0.97
    )
