"""Tests for length bucketing against brute force, and for batch invariants."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadmill.llm.packing import (
    find_optimal_boundaries,
    pack,
    pack_documents,
    build_padded_batches,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, get_tokenizer_path
from tests.support.compare import rows_of

LENGTH_SCHEMA = "doc_id long, n_tokens long"


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 99), min_size=1, max_size=9),
    st.data(),
)
def test_bucket_boundaries_minimize_padding(histogram, data):
    sizes = sorted(histogram)
    buckets = data.draw(st.integers(1, 5))

    def get_padded_size(bounds):
        return sum(
            n * min(b for b in bounds if b >= size) for size, n in histogram.items()
        )

    candidates = [
        (*cuts, sizes[-1])
        for k in range(buckets)
        for cuts in combinations(sizes[:-1], k)
    ]
    actual = find_optimal_boundaries(
        np.array(sizes), np.array([*map(histogram.get, sizes)]), buckets
    )
    assert len(actual) <= buckets and get_padded_size(actual) == min(
        map(get_padded_size, candidates)
    )


def test_batches_are_full_and_cover_every_token_once(spark):
    rng = random.Random(0)
    lengths = {n: 17 if n % 3 == 0 else rng.randint(1, 90) for n in range(900)} | {
        900: 5000
    }
    df = spark.createDataFrame(list(lengths.items()), LENGTH_SCHEMA)
    packed_df = pack(df, max_length=64, buckets=4, token_budget=256)
    rows = packed_df.collect()

    tokens_per_doc = Counter()
    batches = defaultdict(list)
    for row in sorted(rows):
        assert row.token_start == tokens_per_doc[row.doc_id] == 64 * row.segment
        tokens_per_doc[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert tokens_per_doc == lengths

    sizes, counts = np.array(sorted(Counter(row.n_tokens for row in rows).items())).T
    bounds = find_optimal_boundaries(sizes, counts, 4).tolist()
    assert all(
        row.padded_length == min(b for b in bounds if b >= row.n_tokens) for row in rows
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch_rows in batches.items():
        (length,) = {row.padded_length for row in batch_rows}
        is_last = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length != length
        )
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) == 256 // length or (
            is_last and len(batch_rows) < 256 // length
        )
    assert rows_of(pack(df.repartition(5), 64, 4, 256)) == rows_of(packed_df)


def test_pack_skips_invalid_lengths_and_keeps_duplicate_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (4, 5), (4, 5), (None, 3)]
    df = spark.createDataFrame(rows, LENGTH_SCHEMA).selectExpr(
        "*", "'x' AS bucket", "1 AS rank"
    )
    assert rows_of(
        pack(df, buckets=1), "doc_id", "n_tokens", "padded_length", "batch_id"
    ) == [
        (None, 3, 5, 0),
        (4, 5, 5, 0),
        (4, 5, 5, 0),
    ]
    assert pack(df.limit(0)).count() == 0


def test_document_length_includes_end_token(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "hello world"), (4, " a" * 9000)])
    assert rows_of(pack_documents(docs), "doc_id", "segment", "n_tokens") == [
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, 3),
        (4, 0, 4096),
        (4, 1, 4096),
        (4, 2, 809),
    ]


def test_padded_batches_match_packing_plan_and_preserve_all_tokens(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, *(prose(n, n) for n in range(40)), prose(99, 5000)]
    docs = documents(spark, enumerate(texts)).selectExpr("*", "'x' AS ids", "1 AS slot")
    limits = {"max_length": 64, "buckets": 4, "token_budget": 256}
    assignments, segments = [], defaultdict(dict)
    for batch in build_padded_batches(docs, end_id=2, pad_id=-1, **limits).collect():
        slots = zip(
            batch.doc_ids,
            batch.token_starts,
            batch.lengths,
            batch.input_ids,
            strict=True,
        )
        for slot, (doc_id, start, length, ids) in enumerate(slots):
            assert ids[length:] == [-1] * (batch.padded_length - length)
            assignments.append((batch.batch_id, slot, doc_id, start))
            segments[doc_id][start] = ids[:length]

    plan = pack_documents(docs, **limits)
    assert sorted(assignments) == rows_of(
        plan, "batch_id", "slot", "doc_id", "token_start"
    )
    for doc_id, text in enumerate(texts):
        actual = [token for _, ids in sorted(segments[doc_id].items()) for token in ids]
        assert actual == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_padded_batches_keep_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (None, None)])
    (batch,) = build_padded_batches(docs, end_id=2, pad_id=0, buckets=1).collect()
    assert sorted(batch.input_ids) == [[2, 0], [64, 2], [64, 2], [65, 2]]
    assert build_padded_batches(docs.limit(0), end_id=2, pad_id=0).count() == 0


def test_pack_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([], LENGTH_SCHEMA), max_length=10, token_budget=9)
