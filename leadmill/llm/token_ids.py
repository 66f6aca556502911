"""Encode texts as token ids with the tokenizers library, caching the ids of each distinct word."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from leadmill.llm.ragged import RaggedArray
from leadmill.llm.tasks import (
    SLICE_BYTES,
    map_column,
    repartition_if_small,
    read_tokenizer_file,
    sanitized_text,
)
from leadmill.llm.words import (
    CachedWordEncoder,
    iter_items,
    group_into_lists,
    split_for_bpe,
)

WORDS_PER_CALL = 100
BLOCK_BYTES = 2 * SLICE_BYTES


def with_token_lengths(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace `n_tokens`: the token count of each full text, 0 if it is null or empty."""
    count_fn = TextEncoder.load(tokenizer_path).count_batches
    lengths = map_column(docs.sparkSession, count_fn, sanitized_text(), "long")
    return repartition_if_small(docs).withColumn("n_tokens", lengths)


def with_token_ids(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace `ids`: the token ids of each full text, an empty array if null or empty."""
    encode_fn = TextEncoder.load(tokenizer_path).encode_batches
    ids = map_column(docs.sparkSession, encode_fn, sanitized_text(), "array<int>")
    return repartition_if_small(docs).withColumn("ids", ids)


class TextEncoder:
    """Encodes full texts without adding special tokens, whose strings are treated as ordinary text.

    Texts are split into words only for plain byte-level BPE, where that cannot change the ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        if _is_plain_byte_bpe(json.loads(tokenizer_json)):
            self._translator = CachedWordEncoder(
                split_for_bpe, self._encode_words, BLOCK_BYTES
            )
        else:
            self._translator = CachedWordEncoder(
                _wrap_as_singleton_lists, self._encode_each, BLOCK_BYTES
            )

    @classmethod
    def load(cls, tokenizer_path: str | None = None) -> TextEncoder:
        """Load an encoder from a tokenizer JSON file."""
        return cls(read_tokenizer_file(tokenizer_path, "byte_bpe_50k.json").decode())

    def encode[T: (pa.Array, pa.RecordBatch)](
        self, batches: Iterable[T], slice_bytes: int = SLICE_BYTES
    ) -> Iterator[tuple[T, RaggedArray]]:
        """Yield each slice of the batches, in order, with the token ids of its texts."""
        return self._translator.apply(batches, slice_bytes)

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token ids of each text, as one list array per slice."""
        return (
            ids.to_lists().cast(pa.list_(pa.int32())) for _, ids in self.encode(batches)
        )

    def count_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token count of each text, as one array per slice."""
        return (pa.array(ids.lengths()) for _, ids in self.encode(batches))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        ids, offsets = array("I"), [0]
        for text in iter_items(texts):
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return RaggedArray(np.array(ids, np.uint32), np.array(offsets))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        # Words with one leading space and no other whitespace keep their token boundaries when
        # concatenated, so they can be batched into one tokenizer call.
        is_batchable = pc.match_substring_regex(words, r"^ [^\pZ\pC]+$").to_numpy(
            zero_copy_only=False
        )
        utf8 = RaggedArray.of_bytes(words.filter(is_batchable))
        bounds = [*utf8.offsets[:-1:WORDS_PER_CALL], utf8.offsets[-1]]
        chunks = [utf8.values[start:stop].tobytes() for start, stop in pairwise(bounds)]
        ids = self._encode_each(pa.array(chunks, pa.string())).values
        batched_ids = RaggedArray(
            ids, np.cumsum(self._token_bytes[ids]).searchsorted(utf8.offsets, "right")
        )
        all_ids = RaggedArray.stack(
            [batched_ids, self._encode_each(words.filter(~is_batchable))]
        )
        row_indices = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                len(batched_ids) + np.cumsum(~is_batchable),
            )
            - 1
        )
        return all_ids.take(row_indices)


def _wrap_as_singleton_lists(texts: pa.Array) -> pa.Array:
    return group_into_lists(texts, np.ones(len(texts), int))


def _is_plain_byte_bpe(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
