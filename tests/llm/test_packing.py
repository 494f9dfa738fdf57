from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sojourn.llm.packing import assemble_sequences, pack_pieces, plan_patterns
from sojourn.llm.queries import (
    packed_pieces,
    packing_layout,
    read_table,
    tokenizer_file,
)
from sojourn.llm.tokens import token_pieces
from sojourn.runtime import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def validated_sequence_lengths(pieces) -> list[int]:
    """Assert that the pieces in each sequence are contiguous and return the sequence lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    return list(sequence_lengths.values())


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(1, 5), st.integers(1, 10**12))
    )
)
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern in plan_patterns(histogram, 40):
        assert (
            0
            <= pattern.gap
            == 40 - sum(length * count for length, count in pattern.contents)
        )
        for length, count in pattern.contents:
            assigned_counts[length] += count * pattern.sequences
    assert assigned_counts == histogram


@pytest.mark.parametrize(
    "histogram",
    [
        pytest.param({60: 5, 40: 5, 50: 2}, id="singles"),
        pytest.param(
            {44: 6, 32: 6, 24: 6}, id="pairs where best fit would take two 44s"
        ),
        pytest.param({35: 4, 24: 4, 22: 4, 19: 4}, id="triples"),
    ],
)
def test_exact_complements_leave_no_padding(histogram):
    assert {pattern.gap for pattern in plan_patterns(histogram, 100)} == {0}


def test_piece_is_not_paired_with_itself_and_remaining_pieces_use_best_fit():
    patterns = plan_patterns({50: 1, 70: 1, 27: 1}, 100)
    assert [pattern.contents for pattern in patterns] == [
        ((70, 1), (27, 1)),
        ((50, 1),),
    ]


def test_documents_round_trip_through_packed_sequences(splitting):
    path = tokenizer_file("word_bpe_49k.json")
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                *(generate_text(n, n % 40) for n in range(100)),
            ]
        )
    )
    packed_df = pack_pieces(
        token_pieces(documents(splitting, texts), path, 64, end_id=0), 64
    )
    pieces = packed_df.drop("ids").orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    restored_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for piece in pieces:
        assert piece.start == len(restored_ids[piece.doc_id]) == 64 * piece.piece
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert restored_ids == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for n, text in texts.items()
    }
    assert max(validated_sequence_lengths(pieces)) == 64


def test_packing_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pieces = packing_layout(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    ).collect()
    assert validated_sequence_lengths(pieces) == [7]
    assert packing_layout(documents(spark, {})).count() == 0


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id LONG, piece INT, length LONG"
            ),
            8,
        )


def test_sample_packing_is_within_one_percent_of_optimal(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir(0.01)).collect()
    sequence_lengths = validated_sequence_lengths(pieces)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048
    )

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    docs = collect_by_doc_id(read_table(spark, sample_dir(0.01), "documents"))
    encodings = dict(
        zip(
            docs,
            tokenizer.encode_batch(
                [doc["text"] for doc in docs.values()], add_special_tokens=False
            ),
        )
    )
    for piece in pieces:
        expected = np.array([*encodings[piece.doc_id].ids, 0], "<u4")[piece.start :][
            :2048
        ]
        assert (piece.length, piece.ids_crc32) == (len(expected), zlib.crc32(expected))
