from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from sojourn.runtime import create_local_dataframe, materialize
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

BENCHMARK_ITEM = generate_text(-7000, 30)


def write_corpus_folder(docs, corpus_dir) -> str:
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = create_local_dataframe(
        docs.sparkSession, [(1, BENCHMARK_ITEM)], "item_id LONG, text STRING"
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 2000 if n == 1 else 200) for n in range(1, 9)}
    passage = generate_text(2, 200)[300:700]
    rows = [
        *clean_texts.items(),
        (10, None),
        (11, "12345 !!!"),
        (12, f"{clean_texts[1]} more"),
    ]
    rows += [
        (13, f"<{passage}> é {generate_text(13, 90)}"),
        (14, f"{generate_text(14, 90)} {BENCHMARK_ITEM}"),
    ]
    rows += [
        (15, clean_texts[3][100:600]),
        (4, clean_texts[4]),
        (None, generate_text(16, 90)),
    ]
    docs = documents(spark, rows)
    corpus_dir = write_corpus_folder(docs, tmp_path)
    input_dtypes = docs.dtypes
    retained_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        retained_ids.append({row.doc_id for row in docs.collect()} - set(clean_texts))
    assert retained_ids == [{None, 12, 13, 14, 15}, {13, 14, 15}, {13, 14}, {13}]

    expected = clean_texts | {13: f"<> é {generate_text(13, 90)}"}
    assert {
        n: (row["text"], row["n_chars"], row["score"])
        for n, row in collect_by_doc_id(docs).items()
    } == {n: (text, len(text), "extra") for n, text in expected.items()}
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    } == set(expected)


def test_unknown_script_is_rejected_unless_corpus_is_unlabelled(spark):
    docs = documents(
        spark,
        {
            1: generate_text(1, 300),
            2: generate_text(2, 300),
            3: generate_text(3, 300, "cc"),
            4: "123",
        },
    )
    for label_condition, expected in (("doc_id = 1", {1, 2}), ("false", {1, 2, 3})):
        labelled_df = docs.withColumn("lang", F.when(F.expr(label_condition), "aa"))
        assert (
            set(
                collect_by_doc_id(
                    corpus_pipeline.keep_known_languages(spark, labelled_df, "")
                )
            )
            == expected
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_folder(documents(spark, {}), tmp_path)
        ).count()
        == 0
    )
