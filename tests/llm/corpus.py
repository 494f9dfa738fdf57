"""Small test corpora. All text is synthetic, including the malformed and edge-case samples."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.runtime import create_local_dataframe, materialize

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "su", "te", "na", "ru", "pe", "do", "vi", "ga", "be"),
    "bb": ("sch", "ung", "eit", "ö", "rz", "pf", "ach", "ü", "st", "en"),
    "cc": ("да", "ни", "ко", "ство", "ры", "ль", "че", "за"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "Two Words",
    "12345 !!! ...",
    "no\u00a0break\u2003spaces ÉCOLE İstanbul ΣΟΦΟΣ e\u0301 \x00 nul",
    "日本語の文。\U0001f600\U0001f600",
    "it's <|endoftext|> they'll'<|startoftext|>'re",
    "a" * 3000,
    "ab " * 4000,
)

# Input columns whose names collide with output and intermediate columns.
CONFLICTING_COLUMNS = (
    "start",
    "end",
    "score",
    "rank",
    "length",
    "count",
    "fingerprint",
    "component_id",
    "row",
    "language",
    "key",
)


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words, grouped into ten-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple],
    lang: str = "aa",
) -> DataFrame:
    """Materialize document IDs and texts across several files, adding extra columns with conflicting names."""
    df = create_local_dataframe(
        spark,
        list(texts.items() if isinstance(texts, Mapping) else texts),
        "doc_id LONG, text STRING",
    )
    extra_columns = {
        "lang": F.lit(lang),
        "n_chars": F.length("text").cast("long"),
    } | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return materialize(df.withColumns(extra_columns).repartition(3))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: row for row in rows}
