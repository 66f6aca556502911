"""Byte-level BPE that applies merges to many words in a single vectorized pass.

Each task concatenates the distinct words in its partition and indexes every adjacent token pair
by merge rank. Merges are applied in rank order, each at all of its positions at once, and only
the pairs adjacent to those positions are re-indexed. No text is shuffled. The ids match those
of tiktoken's `encode_ordinary`.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.ragged import (
    RaggedArray,
    mark_leftmost_disjoint,
    mark_run_starts,
    find_runs,
)
from leadmill.llm.tasks import (
    map_column,
    repartition_if_small,
    read_tokenizer_file,
    sanitized_text,
)
from leadmill.llm.words import CachedWordEncoder, iter_items, in_rows_of, split_for_bpe

# GPT-2 style pre-tokenization. A token never crosses the boundary between two matches.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

WORD_BOUNDARY = -1
NO_MERGE = np.iinfo(np.int32).max
CHUNK_SIZE = 1 << 18


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add an `ids` column by encoding each full text with the ranks from a `.tiktoken` file.

    Null or empty text yields no ids, and no special tokens are used. When identical pairs overlap,
    the leftmost is merged. All rows and columns are preserved; an existing `ids` is replaced.
    """
    encode_fn = ByteBpe.load(ranks_path).encode_batches
    ids = map_column(docs.sparkSession, encode_fn, sanitized_text(), "array<int>")
    return repartition_if_small(docs).withColumn("ids", ids)


def decode(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add or replace a `decoded` column containing the bytes decoded from `ids`.

    Null `ids` are treated as an empty list. A list with a null or unknown id decodes to null.
    """
    decode_fn = ByteBpe.load(ranks_path).decode_batches
    decoded = map_column(encoded_df.sparkSession, decode_fn, F.col("ids"), "binary")
    return encoded_df.withColumn("decoded", decoded)


def audit_round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode in one pass, adding only the metrics needed to compare two runs.

    Adds `n_tokens`, `ids_sha256` (the hash of the comma-separated decimal ids) and
    `decoded_sha256`, replacing any existing columns with those names. Null or empty text yields
    zero tokens and the digests of empty input. All rows, including duplicates, and all other
    columns are preserved. An empty DataFrame produces an empty result.
    """
    audit_fn = ByteBpe.load(ranks_path).audit_batches
    audit_schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    audit = map_column(docs.sparkSession, audit_fn, sanitized_text(), audit_schema)
    audit_columns = ("n_tokens", "ids_sha256", "decoded_sha256")
    return repartition_if_small(docs).withColumns(
        {name: audit[name] for name in audit_columns}
    )


class ByteBpe:
    """Byte-level BPE tokenizer in which a token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(n, b"") for n in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = MergeTable(ranks)
        self._translator = CachedWordEncoder(split_for_bpe, self._encode_parts)

    @classmethod
    def load(cls, ranks_path: str | None = None) -> ByteBpe:
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = read_tokenizer_file(
            ranks_path, "byte_bpe_multi_50k.tiktoken"
        ).splitlines()
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode each text as a list of token ids."""
        return (ids.to_lists() for _, ids in self._translator.apply(batches))

    def decode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Decode each list of token ids to bytes."""
        return map(self._decode, batches)

    def audit_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Compute the `audit_round_trip` metrics for each text."""
        id_strings = RaggedArray.of_bytes(
            pa.array([f"{n}," for n in range(len(self._tokens))])
        )
        for id_lists in self.encode_batches(batches):
            ids = RaggedArray.of_lists(id_lists)
            joined_ids = iter_items(id_strings.expand(ids).to_binary())
            metrics = {
                "n_tokens": ids.lengths(),
                "ids_sha256": [sha256(row[:-1]).hexdigest() for row in joined_ids],
                "decoded_sha256": [
                    sha256(row).hexdigest()
                    for row in iter_items(self._decode(id_lists))
                ],
            }
            yield pa.record_batch(metrics).to_struct_array()

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = RaggedArray.of_lengths(
            id_lists.flatten().fill_null(WORD_BOUNDARY).to_numpy(), lengths
        )
        is_unknown = (ids.values < 0) | (ids.values >= len(self._tokens))
        safe_ids = ids.with_values(np.where(is_unknown, 0, ids.values))
        decoded = RaggedArray.of_bytes(self._tokens).expand(safe_ids).to_binary()
        return pc.if_else(ids.with_values(is_unknown).sums() > 0, None, decoded)

    def _encode_parts(self, segments: pa.Array) -> RaggedArray:
        list_type = pa.list_(pa.string())
        matches = batched(map(PRETOKENIZE_PATTERN.findall, iter_items(segments)), 500)
        word_lists = pa.chunked_array(
            [pa.array(batch, list_type) for batch in matches], list_type
        ).combine_chunks()
        words = word_lists.flatten().dictionary_encode()
        merged = MergeState(self._first_tokens(words.dictionary), self._merges).run()
        return merged.expand(in_rows_of(word_lists, words.indices.to_numpy()))

    def _first_tokens(self, words: pa.Array) -> RaggedArray:
        """Return each word's initial tokens: one if it is in the vocabulary, else one per byte."""
        word_ids = (
            pc.index_in(words.cast(pa.binary()), self._tokens)
            .fill_null(WORD_BOUNDARY)
            .to_numpy()
        )
        utf8 = RaggedArray.of_bytes(words)
        byte_tokens = utf8.with_values(self._byte_ids[utf8.values])
        candidates = RaggedArray.stack(
            [byte_tokens, RaggedArray(word_ids, np.arange(len(words) + 1))]
        )
        return candidates.take(
            np.arange(len(words)) + len(words) * (word_ids != WORD_BOUNDARY)
        )


class MergeTable:
    """Lookup table of merge ranks for all token pairs whose concatenation is also a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        merges = sorted(
            ((ranks[token[:split_at]] << 32) | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs, self._ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, NO_MERGE)]
        ).T.copy()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or `NO_MERGE` if it cannot be merged."""
        pair_keys = (left.astype(np.int64) << 32) | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], NO_MERGE
        )


class MergeState:
    """Words stored as linked lists of tokens in one array, separated by boundary sentinels.

    `_index` maps each pending merge rank to the positions of its pairs. Entries invalidated by
    another merge are not removed; they are detected as stale because `_rank_at` no longer matches.
    """

    def __init__(self, words: RaggedArray, merges: MergeTable) -> None:
        self._merges = merges
        self._tokens = np.insert(words.values, words.offsets, WORD_BOUNDARY)
        self._gaps = words.offsets + np.arange(len(words) + 1)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._rank_at = np.full(len(positions), NO_MERGE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []
        for start in range(0, len(positions) - 1, CHUNK_SIZE):
            self._index_pairs(positions[:-1][start : start + CHUNK_SIZE])

    def run(self) -> RaggedArray:
        """Apply all merges, lowest rank first, and return the tokens of each word."""
        while self._pending:
            rank = heapq.heappop(self._pending)
            candidates = np.concatenate(self._index.pop(rank))
            valid_positions = np.sort(candidates[self._rank_at[candidates] == rank])
            if len(valid_positions):
                self._merge(
                    rank,
                    self._due(rank, valid_positions[mark_run_starts(valid_positions)]),
                )
        tokens = self._tokens[:-1]
        return RaggedArray(tokens, self._gaps).where(tokens != WORD_BOUNDARY)

    def _due(self, rank: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate positions that can be merged in this step.

        A merge can create a pair with a lower rank. That pair takes priority over later positions
        in the same word, so those positions are requeued.
        """
        left = candidates[
            mark_leftmost_disjoint(self._after[candidates[:-1]] == candidates[1:])
        ]
        right = self._after[left]
        prev_positions = self._before[left]
        merged_ids = np.full(len(left), rank)
        prev_ids = self._tokens[prev_positions]
        prev_ids[1:][prev_positions[1:] == right[:-1]] = rank
        next_ids = self._tokens[self._after[right]]
        min_rank = np.minimum(
            self._merges.ranks(prev_ids, merged_ids),
            self._merges.ranks(merged_ids, next_ids),
        )
        creates_lower_rank = min_rank < rank
        if not creates_lower_rank.any():
            return left
        self._list(rank, candidates)
        word_indices = self._gaps.searchsorted(left)
        prior_lower_count = np.cumsum(creates_lower_rank) - creates_lower_rank
        return left[
            prior_lower_count
            == prior_lower_count[word_indices.searchsorted(word_indices)]
        ]

    def _merge(self, rank: int, left: np.ndarray) -> None:
        right = self._after[left]
        next_positions = self._after[right]
        self._tokens[left], self._tokens[right], self._rank_at[right] = (
            rank,
            WORD_BOUNDARY,
            NO_MERGE,
        )
        self._after[left], self._before[next_positions] = next_positions, left
        self._index_pairs(np.concatenate([self._before[left], left]))

    def _index_pairs(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort(((ranks << 32) | positions)[ranks != NO_MERGE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts, lengths = find_runs(ranks)
        for rank, start, length in zip(
            ranks[starts].tolist(), starts.tolist(), lengths.tolist()
        ):
            self._list(rank, positions[start : start + length])

    def _list(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._index:
            heapq.heappush(self._pending, rank)
        self._index.setdefault(rank, []).append(positions)
