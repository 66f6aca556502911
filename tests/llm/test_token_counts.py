"""Tests for unigram token counts against the sentencepiece and tokenizers libraries."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from leadmill.llm import words
from leadmill.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import documents, prose, get_tokenizer_path, make_sample_texts
from tests.support.compare import rows_of


def build_small_model(scores):
    model = ModelProto()
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


def counts(counter, *batches):
    results = counter.count_batches(pa.array(texts, pa.string()) for texts in batches)
    return [count for result in results for count in result.to_pylist()]


def test_counts_match_unigram_tokenizer_with_same_vocabulary(spark):
    sp = SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))
    vocabulary = [(sp.id_to_piece(n), sp.get_score(n)) for n in range(len(sp))]
    tokenizer = Tokenizer(Unigram(vocabulary, sp.unk_id(), byte_fallback=True))
    texts = [text for text in make_sample_texts() if "<s>" not in (text or "")]
    expected = [len(tokenizer.encode(sp.normalize(text or ""))) for text in texts]
    counts_df = count_tokens(documents(spark, enumerate(texts)))
    assert rows_of(counts_df, "doc_id", "n_tokens") == list(enumerate(expected))


@pytest.mark.parametrize("seed", range(12))
def test_counts_match_sentencepiece_on_ties_and_unknown_characters(seed):
    rng = random.Random(seed)
    # With odd seeds, pieces may span two words.
    alphabet = "ab▁" if seed % 2 else "ab"
    suffixes = ["".join(rng.choices(alphabet, k=rng.randint(0, 3))) for _ in range(25)]
    scores = {
        rng.choice("abc▁") + suffix: -rng.randint(1, 4) for suffix in suffixes
    } | {"▁": -1}
    model = build_small_model(scores)
    texts = [
        "".join(rng.choices("aaabbbc xé", k=rng.randint(0, 40))) for _ in range(300)
    ]
    expected = list(map(len, SentencePieceProcessor(model_proto=model).encode(texts)))
    assert counts(UnigramCounter(model), texts) == expected


def test_score_ties_are_broken_by_longest_last_piece():
    assert counts(
        UnigramCounter(build_small_model({"▁": -1, "a": -1, "▁aa": -3})), ["aa"]
    ) == [1]
    assert counts(
        UnigramCounter(build_small_model({"▁": -1, "a": -1, "▁aa": -3.5})), ["aa"]
    ) == [3]


@pytest.mark.parametrize("memo_bytes", [0, 3000, 1 << 20])
def test_counts_are_independent_of_block_and_cache_size(monkeypatch, memo_bytes):
    model = build_small_model(
        {"▁": -1, "s": -2, "k": -2, "a": -2, "ska": -3, "▁vor": -2, "ul": -1}
    )
    texts = [prose(n, n % 7 * 9) for n in range(60)]
    expected = counts(UnigramCounter(model), texts)
    monkeypatch.setattr(words, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(words, "MEMO_BYTES", memo_bytes)
    assert counts(UnigramCounter(model), *([text] for text in texts)) == expected


def test_preserves_all_rows_and_columns(spark):
    docs = documents(spark, [(1, "hello"), (1, "hello"), (None, None)])
    conflicting_df = docs.withColumns({"n_tokens": F.lit("old"), "a.b": F.lit(7)})
    rows = rows_of(count_tokens(conflicting_df), "doc_id", "n_tokens", "`a.b`")
    assert rows[0] == (None, 0, 7) and rows[1] == rows[2] and rows[1][1] > 0
    assert count_tokens(docs.limit(0)).count() == 0
