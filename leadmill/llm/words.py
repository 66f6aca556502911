"""Split and dictionary-encode texts so that expensive work runs once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadmill.llm.ragged import RaggedArray
from leadmill.llm.tasks import (
    SLICE_BYTES,
    release_memory,
    slice_batches,
    get_text_sizes,
    get_texts,
)

BLOCK_BYTES = 12 << 20
MEMO_BYTES = 48 << 20

# Unicode whitespace characters outside ASCII.
NON_ASCII_SPACES = (
    "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

type Splitter = Callable[[pa.Array], pa.Array]


def split_words(texts: pa.Array) -> pa.Array:
    """Split each text on ASCII whitespace into a list of non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = get_text_sizes(words) > 0
    return group_into_lists(
        words.filter(is_non_empty), in_rows_of(word_lists, is_non_empty).sums()
    )


def in_rows_of(lists: pa.Array, values: np.ndarray) -> RaggedArray:
    """Group flat `values` into a ragged array with the same row lengths as `lists`."""
    return RaggedArray.of_lengths(values, lists.value_lengths().to_numpy())


def group_into_lists(items: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive items into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def split_before_marks(texts: RaggedArray, split_mask: np.ndarray) -> pa.Array:
    """Split each UTF-8 text into a list of strings, before every byte set in `split_mask`."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary)
    segments = RaggedArray(texts.values, starts).to_strings()
    return group_into_lists(segments, np.diff(np.searchsorted(starts, texts.offsets)))


def split_for_bpe(texts: pa.Array) -> pa.Array:
    """Split texts only where the byte-level BPE pre-tokenizer always does, regardless of context.

    That is where ASCII whitespace follows non-whitespace, and where a full stop or comma follows
    an ASCII letter. Encoding the segments separately gives the same ids as encoding the full text.
    """
    utf8 = RaggedArray.of_bytes(texts)
    data = utf8.values
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    after_non_ascii = np.flatnonzero(split_mask[1:] & (data[:-1] > 127)) + 1
    prev_bytes = sum(
        data.take(after_non_ascii - n - 1, mode="clip").astype(np.int32) << 8 * n
        for n in range(3)
    )
    space_codes = [int.from_bytes(character.encode()) for character in NON_ASCII_SPACES]
    split_mask[
        after_non_ascii[
            np.isin(prev_bytes, space_codes) | np.isin(prev_bytes & 0xFFFF, space_codes)
        ]
    ] = False
    return split_before_marks(utf8, split_mask)


def iter_items(items: pa.Array, chunk_size: int = 10_000) -> Iterator:
    """Yield an array's items as Python objects, converting one chunk at a time to bound memory."""
    for start in range(0, len(items), chunk_size):
        yield from items.slice(start, chunk_size).to_numpy(zero_copy_only=False)


def iter_tokenized_blocks[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T],
    split: Splitter,
    slice_bytes: int = SLICE_BYTES,
    block_bytes: int | None = None,
) -> Iterator[tuple[pa.Array, list[tuple[T, RaggedArray]]]]:
    """For each block of texts, yield its distinct words and its slices paired with word ids."""
    block, size = [], 0
    for batch in slice_batches(batches, slice_bytes):
        block.append(batch)
        size += int(get_text_sizes(batch).sum()) + 64 * len(batch)
        if size >= (block_bytes or BLOCK_BYTES):
            yield _dictionary_encode_words(block, split)
            block, size = [], 0
    if block:
        yield _dictionary_encode_words(block, split)


def _dictionary_encode_words(block: list, split: Splitter) -> tuple[pa.Array, list]:
    word_lists = [split(get_texts(batch)) for batch in block]
    word_arrays = [lists.flatten().cast(pa.string()) for lists in word_lists]
    chunks = pa.chunked_array(word_arrays).dictionary_encode().chunks
    # Arrow drops empty chunks, and the remaining chunks share one dictionary.
    chunk_indices = (chunk.indices.to_numpy() for chunk in chunks if len(chunk))
    word_ids = [
        next(chunk_indices) if len(words) else np.empty(0, np.int32)
        for words in word_arrays
    ]
    vocabulary = chunks[-1].dictionary if chunks else pa.array([], pa.string())
    return vocabulary, list(zip(block, map(in_rows_of, word_lists, word_ids)))


class CachedWordEncoder:
    """Replaces each word of a text with the values that `encode_fn` returns for it.

    `encode_fn` receives the distinct words of a block that are not yet cached. Results are cached
    up to `MEMO_BYTES` without eviction; frequent words appear early, so they fill the cache first.
    Processing a block takes several times its size in memory, so use a smaller `block_bytes` if
    `encode_fn` does not benefit from large batches. The block size does not affect results.
    """

    def __init__(
        self,
        split: Splitter,
        encode_fn: Callable[[pa.Array], RaggedArray],
        block_bytes: int | None = None,
    ) -> None:
        self._split = split
        self._translate = encode_fn
        self._block_bytes = block_bytes
        self._memo: list[tuple[pa.Array, RaggedArray]] = []
        self._memo_bytes = 0

    def apply[T: (pa.Array, pa.RecordBatch)](
        self, batches: Iterable[T], slice_bytes: int = SLICE_BYTES
    ) -> Iterator[tuple[T, RaggedArray]]:
        """Yield each slice of the batches, in order, with one row of encoded values per text."""
        for words, slices in iter_tokenized_blocks(
            batches, self._split, slice_bytes, self._block_bytes
        ):
            release_memory()
            yield from self._translated(words, slices)
            release_memory()

    def _translated[T](
        self, words: pa.Array, slices: list[tuple[T, RaggedArray]]
    ) -> Iterator[tuple[T, RaggedArray]]:
        """Encode a block, draining `slices` so they can be freed before the next block is read."""
        table, row_indices = self._look_up(words)
        while slices:
            batch, word_ids = slices.pop(0)
            yield batch, table.expand(
                word_ids.with_values(row_indices[word_ids.values])
            )

    def _look_up(self, words: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return a lookup table of encodings and each word's row index, encoding cache misses."""
        cached_words = pa.chunked_array([keys for keys, _ in self._memo], pa.string())
        word_ids = pc.index_in(cached_words, words)
        hit_ids = word_ids.drop_null().to_numpy()
        is_hit = word_ids.is_valid().to_numpy()
        hit_masks = np.split(
            is_hit, np.cumsum([len(keys) for keys, _ in self._memo], dtype=int)
        )
        tables = [
            cached.take(np.flatnonzero(mask))
            for (_, cached), mask in zip(self._memo, hit_masks)
        ]
        miss_ids = np.delete(np.arange(len(words)), hit_ids)
        new_words = words.take(miss_ids)
        tables.append(encoded := self._translate(new_words))
        if len(new_words) and self._memo_bytes < MEMO_BYTES:
            self._memo.append((new_words, encoded))
            self._memo_bytes += (
                new_words.nbytes + encoded.values.nbytes + encoded.offsets.nbytes
            )
        row_indices = np.empty(len(words), np.int32)
        row_indices[np.concatenate([hit_ids, miss_ids])] = np.arange(len(words))
        return RaggedArray.stack(tables), row_indices
