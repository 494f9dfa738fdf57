"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Every stage except the
last preserves the input columns. The first stage drops null and blank texts. The second drops rows with a null id
and deduplicates by id, keeping the maximum text value. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.batches import deduplicate_by_id
from sojourn.llm.decontamination import find_leaks
from sojourn.llm.language import fit_language_filters, predicted_language
from sojourn.llm.queries import packing_layout, read_table
from sojourn.llm.simhash import near_duplicate_groups
from sojourn.llm.suffixes import remove_repeated_bytes
from sojourn.runtime import broadcast_if_small, materialize, delete_materialized

MIN_LANGUAGE_SCORE = 0.3


def _exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_ids``. The texts are shuffled only if there are too many ids to broadcast."""
    materialized_ids = materialize(excluded_ids)
    return docs.join(
        broadcast_if_small(materialized_ids),
        docs["doc_id"].eqNullSafe(materialized_ids["doc_id"]),
        "left_anti",
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters and, if language labels are available, texts that match no corpus language."""
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        predicted_language(spark, filters)["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each SimHash group."""
    deduplicated = deduplicate_by_id(docs)
    groups = near_duplicate_groups(deduplicated, shingle_words=3, max_distance=3)
    return _exclude_documents(
        deduplicated, groups.filter("doc_id <> component_id").select("doc_id")
    )


def cut_repeated_bytes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier in the corpus, and drop documents left blank as a result."""
    deduplicated = deduplicate_by_id(docs)
    cleaned_texts = remove_repeated_bytes(deduplicated, min_length=100).filter(
        r"n_removed = 0 OR text RLIKE '\\S'"
    )
    cleaned_docs = deduplicated.drop("text").join(
        cleaned_texts.select("doc_id", "text"), "doc_id"
    )
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("long")).select(
        docs.columns
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, along with any other rows that have the same id."""
    return _exclude_documents(
        docs,
        find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
        .select("doc_id")
        .distinct(),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_bytes),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared Parquet files."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs
