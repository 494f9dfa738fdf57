"""Utilities for merging byte ranges and removing them from documents.

A span is a row of ``doc_id``, ``start`` and ``end``, with zero-based offsets and an exclusive end. A document's spans
are collected into a single row, so row size is at most proportional to document size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per document with its sorted ``spans``."""
    bounds = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    return bounds.selectExpr(
        "doc_id",
        """zip_with(
            filter(starts, (start, n) -> n = 0 OR start > get(ends, n - 1)),
            filter(ends, (end, n) -> n = size(ends) - 1 OR end < get(starts, n + 1)),
            (start, end) -> named_struct('start', start, 'end', end)
        ) AS spans""",
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from a table of unique ``doc_id`` and binary ``text``.

    Returns each document's ``doc_id``, original size ``n_bytes``, ``n_removed``, the merged ``spans`` that were
    removed, and the remaining content as both bytes (``kept``) and a string (``text``). The string also omits any
    partial UTF-8 characters left at span boundaries.
    """
    return (
        texts.join(merge_spans(spans), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "text",
            "bigint(length(text)) AS n_bytes",
            "coalesce(spans, array()) AS spans",
        )
        .withColumn(
            "parts",
            F.expr("""zip_with(
                array_prepend(spans.end, 0), array_append(spans.start, length(text)),
                (start, end) -> string(substring(text, start + 1, end - start))
            )"""),
        )
        .selectExpr(
            "doc_id",
            "n_bytes",
            "reduce(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
            "spans",
            "binary(array_join(parts, '')) AS kept",
            r"""array_join(
                transform(parts, part -> if(is_valid_utf8(part), part, btrim(make_valid_utf8(part), '\ufffd'))), ''
            ) AS text""",
        )
    )
