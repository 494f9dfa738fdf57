"""Entry points that run each operator over the full tables of a corpus directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``) and, as needed, ``embeddings`` (``vec_id``,
``embedding``), ``benchmark`` (``item_id``, ``text``) and ``labels`` (``doc_id``, ``quality``, ``toxic``), each as a
Parquet file or directory named ``<table>.parquet``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.decontamination import flag_contaminated
from sojourn.llm.importance import resample
from sojourn.llm.language import fit_language_filters, predicted_language
from sojourn.llm.lattice import PieceModel
from sojourn.llm.likelihood import score_likelihood
from sojourn.llm.neighbours import nearest_neighbours
from sojourn.llm.packing import pack_pieces
from sojourn.llm.sentences import remove_repeated_sentences
from sojourn.llm.simhash import near_duplicate_groups
from sojourn.llm.suffixes import remove_repeated_bytes
from sojourn.llm.tokens import count_tokens, token_pieces

SEQUENCE_LENGTH = 2048
END_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for ``crc32(doc_id) % n_folds == fold``. A null ``doc_id`` matches every fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. One of five folds is held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    prediction = predicted_language(spark, fit_language_filters(docs.filter(~held_out)))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash, using three-word shingles and a maximum Hamming distance of 3."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with a subword lattice and a word-count baseline. One of seven folds is held out."""
    model = PieceModel.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return score_likelihood(
        read_table(spark, data_dir, "documents"), model, training=~in_fold(2, 7)
    ).selectExpr(
        "doc_id",
        "NOT training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans and return each document's remaining text and number of bytes removed."""
    return remove_repeated_sentences(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(spans)) AS n_spans", "text"
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_length: int = 100
) -> DataFrame:
    """Deduplicate ``min_length``-byte substrings and return per-document statistics and a hash of the kept bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum instead of its token ids."""
    pieces = token_pieces(
        docs,
        tokenizer_file("word_bpe_49k.json", tokenizer_dir),
        SEQUENCE_LENGTH,
        END_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 2,048-token sequences, splitting only documents that exceed that length."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the byte-level BPE tokens of every document, and flag those with more than ``limit``."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item, and report the match location."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_resampling(
    spark: SparkSession,
    data_dir: str,
    sample_fraction: float | None = None,
    max_target_docs: int = 100_000,
) -> DataFrame:
    """Weight documents by similarity to high-quality, non-toxic examples and sample ``sample_fraction`` of them.

    The fraction defaults to the proportion of labelled documents that are high quality, or 1 if there are no labels.
    Sampled documents that resemble the toxic examples are not selected. The high-quality and toxic example sets are
    each capped at ``max_target_docs`` documents, chosen by id hash. A document with multiple labels is high quality
    only if all its non-null quality labels say so, and is treated as non-toxic unless labelled toxic.
    """
    docs = read_table(spark, data_dir, "documents")
    doc_labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(
            F.expr("min(quality) = 1 AS is_good"),
            F.expr("coalesce(max(toxic), 0) = 0 AS is_harmless"),
        )
    )
    if sample_fraction is None:
        sample_fraction = doc_labels.selectExpr(
            "coalesce(avg(int(is_good)), 1)"
        ).first()[0]

    def select_examples(condition: str) -> DataFrame:
        ids = (
            doc_labels.filter(condition)
            .select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_target_docs)
        )
        return docs.join(F.broadcast(ids), "doc_id", "left_semi")

    sample_size = round(sample_fraction * docs.count())
    return resample(
        docs,
        select_examples("is_good AND is_harmless"),
        sample_size,
        unwanted=select_examples("NOT is_harmless"),
    )
