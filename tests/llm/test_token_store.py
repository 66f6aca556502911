"""Tests for grammar compression, and for the token store against the tokenizers library."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadmill.llm.grammar import Grammar
from leadmill.llm.queries import read_table, stored_tokens
from leadmill.llm.token_store import TokenStore
from tests.llm.corpus import documents, get_tokenizer_path, make_sample_texts
from tests.support.compare import rows_of
from tests.support.settings import configured

END_ID = 2


def encode_with_reference(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for text in texts
    ]


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 70_000]), max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_grammar_extracts_any_range_after_serialization(pattern, repeats, data):
    ids = pattern * repeats
    grammar = Grammar.from_bytes(Grammar.compress(np.array(ids, np.uint32)).to_bytes())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_most_frequent_overlapping_pair_becomes_first_rule():
    grammar = Grammar.compress(np.array([1, 2, 3, 9] * 4 + [2, 3, 7, 2, 3, 8]))
    assert grammar.rules[0].tolist() == [2, 3] and grammar.lengths[0] == 2


def test_repeated_passage_compresses_to_about_one_copy():
    passage = np.random.default_rng(0).integers(0, 50_000, 1000)
    grammar = Grammar.compress(np.tile(passage, 200))
    assert len(grammar.to_bytes()) < 8 * len(passage) and grammar.lengths.max() >= len(
        passage
    )


def test_from_bytes_rejects_invalid_data():
    with pytest.raises(ValueError):
        Grammar.from_bytes(bytes(40))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_store_round_trips_token_ids_in_document_order(spark, out, name):
    texts = make_sample_texts()
    doc_ids = [5 * n - 40 for n in range(len(texts))]
    expected_ids = encode_with_reference(name, texts)
    offsets = list(accumulate(map(len, expected_ids), initial=0))
    store = TokenStore(spark, out)
    docs = documents(spark, reversed(list(zip(doc_ids, texts)))).withColumn(
        "start", F.lit("x")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        store.write(docs, END_ID, get_tokenizer_path(name), shard_text_bytes=600)

    expected_rows = list(zip(doc_ids, offsets, map(len, expected_ids), expected_ids))
    assert [
        (*row[:3], unpack_token_ids(row[3])) for row in rows_of(store.documents())
    ] == expected_rows
    range_rows = [
        (*row[:3], unpack_token_ids(row[3])) for row in rows_of(store.documents(41, 70))
    ]
    assert range_rows == [row for row in expected_rows if 41 <= row[0] <= 70]
    all_tokens = [token for ids in expected_ids for token in ids]
    for start, stop in [
        (0, 1),
        (37, 3000),
        (50, 50),
        (offsets[-1] - 9, offsets[-1] + 9),
    ]:
        actual = [
            token
            for _, ids in rows_of(store.span(start, stop))
            for token in unpack_token_ids(ids)
        ]
        assert actual == all_tokens[start:stop]


def test_write_keeps_duplicate_rows_and_drops_null_ids(spark, out):
    store = TokenStore(spark, out)
    store.write(documents(spark, [(1, "b"), (1, "a"), (None, "c"), (1, "a")]), END_ID)
    assert [
        (row[1], unpack_token_ids(row[3])) for row in rows_of(store.documents())
    ] == [
        (0, [64, 2]),
        (2, [64, 2]),
        (4, [65, 2]),
    ]


def test_empty_store_is_readable_and_rejects_overwrite(spark, out):
    store = TokenStore(spark, out)
    store.write(documents(spark, []), END_ID)
    assert store.documents().count() == store.span(0, 10).count() == 0
    with pytest.raises(AnalysisException):
        store.write(documents(spark, [(1, "a")]), END_ID)


def test_stored_tokens_report_matches_reference_tokenizer(spark, sample_dumps):
    doc_ids, texts = zip(
        *rows_of(read_table(spark, sample_dumps, "documents"), "doc_id", "text")
    )
    ids = encode_with_reference("byte_bpe_50k.json", texts)
    checksums = [crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert rows_of(stored_tokens(spark, sample_dumps)) == list(expected)
