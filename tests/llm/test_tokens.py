from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sojourn.llm.bpe import BytePairEncoder, encoder_for
from sojourn.llm.queries import read_table, token_counts, tokenizer_file
from sojourn.llm.tokens import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\u00a0\u3000\x85\x1c'!<|1²aAsİΣ\u0301",
    "  ",
    "'s",
    "'ll",
    "'RE",
    "re",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    path = tokenizer_file(request.param)
    return encoder_for(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


def assert_same_ids(tokenizer_pair, texts):
    encoder, tokenizer = tokenizer_pair
    batches = list(encoder.encode(pa.array(texts, pa.string())))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert np.concatenate([batch.counts() for batch in batches]).tolist() == [
        len(ids) for ids in expected
    ]
    assert np.concatenate([batch.ids() for batch in batches]).tolist() == [
        token for ids in expected for token in ids
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_token_ids_match_reference_tokenizer(both, texts):
    assert_same_ids(both, texts)


def test_token_ids_match_reference_tokenizer_for_edge_case_and_long_texts(both):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    unicode_text = "".join(
        chr(codepoint)
        for codepoint in range(1, 0x32000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    long_word = generate_text(2, 3000).replace(" ", "").replace(".", "")
    assert_same_ids(
        both,
        [
            *EDGE_CASE_TEXTS[1:],
            *random_texts,
            unicode_text,
            long_word,
            generate_text(1, 60_000),
            "z" * 100_001,
        ],
    )


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="must be"):
        BytePairEncoder(json.dumps(spec | {"normalizer": {"type": "NFKC"}}))


def test_count_tokens_includes_rows_with_null_or_duplicate_ids(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "Two Words"), (None, "no id")]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (n, len((text or "").encode()), len(tokenizer.encode(text or "").ids))
        for n, text in rows
    ]
    result = count_tokens(documents(spark, rows), path).collect()
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)
    assert count_tokens(documents(spark, {}), path).count() == 0


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    docs = collect_by_doc_id(read_table(spark, sample_dir(0.01), "documents"))
    counts = collect_by_doc_id(token_counts(spark, sample_dir(0.01)))
    expected = dict(
        zip(
            docs,
            map(len, tokenizer.encode_batch([doc["text"] for doc in docs.values()])),
        )
    )
    assert {n: (row["n_tokens"], row["over_limit"]) for n, row in counts.items()} == {
        n: (count, count > 1024) for n, count in expected.items()
    }
