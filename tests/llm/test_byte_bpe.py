"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadmill.llm.byte_bpe import (
    PRETOKENIZE_PATTERN,
    ByteBpe,
    audit_round_trip,
    decode,
    encode,
)
from leadmill.llm.words import split_for_bpe
from tests.llm.corpus import documents, get_tokenizer_path, make_sample_texts
from tests.support.compare import rows_of


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def multilingual():
    lines = (
        Path(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, multilingual):
    texts = make_sample_texts()
    actual = rows_of(
        decode(encode(documents(spark, enumerate(texts)))), "doc_id", "ids", "decoded"
    )
    assert actual == [
        (doc_id, multilingual.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]


def test_audit_hashes_token_ids_and_decoded_bytes(spark, multilingual):
    texts = make_sample_texts()[:-1]
    audit_df = audit_round_trip(documents(spark, enumerate(texts)))
    for doc_id, *actual in rows_of(
        audit_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ):
        text = texts[doc_id] or ""
        ids = multilingual.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        assert actual == [len(ids), *digests]


@pytest.mark.parametrize("seed", range(20))
def test_out_of_order_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([n]) for n in range(256)), *merged_tokens]
        )
    }
    texts = [
        "".join(rng.choices("aaaaabbb ", k=rng.randint(0, 60))) for _ in range(200)
    ]
    (ids,) = ByteBpe(ranks).encode_batches([pa.array(texts)])
    assert ids.to_pylist() == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("asZé'1., \n\t\x1c\x85  　"), min_size=1))
def test_splits_only_at_pretokenizer_boundaries(texts):
    for text, parts in zip(
        texts, split_for_bpe(pa.array(texts)).to_pylist(), strict=True
    ):
        assert [
            word for part in parts for word in PRETOKENIZE_PATTERN.findall(part)
        ] == PRETOKENIZE_PATTERN.findall(text)


def test_invalid_token_ids_decode_to_null(spark):
    rows = [(1, None), (2, []), (3, [64, 10**6]), (4, [-1]), (5, [64, None]), (6, [64])]
    decoded_df = decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"))
    assert [row[1] for row in rows_of(decoded_df, "doc_id", "decoded")] == [
        b"",
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_encode_preserves_rows_and_columns(spark):
    docs_df = documents(spark, [(1, "a"), (1, "a"), (None, None)]).withColumn(
        "ids", F.lit("old")
    )
    assert rows_of(encode(docs_df), "doc_id", "ids") == [
        (None, []),
        (1, [64]),
        (1, [64]),
    ]
    assert decode(encode(docs_df.limit(0))).count() == 0


def test_audit_overwrites_conflicting_column_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, None), (1, None)]).withColumn(
        "n_tokens", F.lit("own")
    )
    empty_digest = sha256().hexdigest()
    assert (
        rows_of(audit_round_trip(docs_df))
        == [(1, None, None, 0, empty_digest, empty_digest)] * 2
    )
    assert audit_round_trip(docs_df.limit(0)).count() == 0
