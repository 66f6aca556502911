"""Adaptive prefix filtering for shingle sets (based on Wang, Li and Feng, SIGMOD 2012).

Under a global ordering, two sets that share at least `t` shingles have `k` of them within their
first `size - t + k` elements. Shingles are ordered by exact document frequency, rarest first, and
each document uses the `k` with the lowest estimated cost.

Frequencies are counted without shuffling texts. Each block of documents sends each hash bucket one
packed row with its distinct shingles and their counts, so a shingle costs one entry per block
regardless of its frequency. Buckets reply only for shingles that occur more than once; unique
shingles sort first and never match, so only their count is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from leadmill.llm.ragged import RaggedArray, mark_run_starts, find_runs
from leadmill.llm.tasks import map_batches, slice_batches, repartition_if_small
from leadmill.llm.words import iter_items
from leadmill.operators import sizing

BLOCK_BYTES = 6 << 20
INPUT_BYTES_PER_BUCKET = 4 << 20
MAX_MATCHES = 8
PARITY_WORDS = 4

# Cost of comparing one shingle of a candidate pair, relative to joining one pair of prefix entries.
VERIFICATION_COST = 0.125

# `tokens` holds the low 32 bits of each shingle's token; the high bits are the bucket. `counts` is
# the number of documents in the block with that token and `owners` is the index of the first one.
# Each block also sends itself one row under a negative bucket, with its document metadata
# (`roster`) and all document indices for tokens that occur more than once in the block.
PACKED_DTYPES = {
    "tokens": np.uint32,
    "counts": np.uint32,
    "owners": np.uint16,
    "frequencies": np.uint32,
}
MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        **dict.fromkeys([*PACKED_DTYPES, "roster"], pa.binary()),
    }
)
MESSAGE_DDL = "block long, bucket long, " + ", ".join(
    f"{n} binary" for n in MESSAGE_SCHEMA.names[2:]
)
DOC_METADATA_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("size", "i8"),
        ("digest", "u8", 2),
        ("parities", "i8", PARITY_WORDS),
    ]
)

SIGNATURE_SCHEMA = """
    doc_id long, n_shingles long, digest binary, matches long, unshared long, prefix array<long>,
    parities array<long>"""


def compute_signatures(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one `SIGNATURE_SCHEMA` row per document. `docs` must keep its row order on a retry.

    Identical sets have the same `digest`. The prefix consists of `unshared` shingles unique to the
    document followed by the tokens in `prefix`; it is long enough to require `matches` shared
    tokens. Each shingle flips one bit of `parities`, so the Hamming distance is a lower bound on
    the symmetric difference of two sets. `parities` is populated only when `prefix` is non-empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes("text").alias("text"))
    if sizing.is_small_input(texts):
        texts = repartition_if_small(texts).sortWithinPartitions("doc_id", "text")
    n_buckets = sizing.estimate_source_bytes(docs) // INPUT_BYTES_PER_BUCKET
    bucket_bits = min(
        max(n_buckets, 4 * sizing.get_shuffle_partitions(spark)).bit_length(), 30
    )
    return (
        map_batches(
            texts, partial(_emit_shingle_messages, width, bucket_bits), MESSAGE_DDL
        )
        .groupBy("bucket")
        .applyInArrow(_count_bucket, MESSAGE_DDL)
        .groupBy("block")
        .applyInArrow(
            lambda replies: _choose_prefixes(replies, threshold), SIGNATURE_SCHEMA
        )
    )


def text_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def split_shingle_words(text: bytes, width: int) -> list[bytes]:
    """Split a text into lowercase words, padding a non-empty result to `width` with empty words."""
    words = text.lower().split()
    return words + [b""] * (width - len(words)) if words else words


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct 64-bit shingle hashes of each text."""
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, split_shingle_words(text, width)), np.uint64)
        for text in iter_items(texts)
    ]
    flat_hashes = np.concatenate([*word_hashes, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(flat_hashes) - width, np.uint64)
    for shift in range(width):
        hashes = _mix_hashes(hashes + flat_hashes[shift : shift + len(hashes)])
    rows = np.split(hashes, np.cumsum(list(map(len, word_hashes[:-1])), dtype=int))
    rows = [np.sort(row[: len(row) - width + 1]) for row in rows]
    shingles = RaggedArray.of_lengths(np.concatenate(rows), list(map(len, rows)))
    return shingles.where(
        mark_run_starts(shingles.values) | mark_run_starts(shingles.owners())
    )


def _compute_parities(shingle_sets: RaggedArray) -> np.ndarray:
    n_bits = 64 * PARITY_WORDS
    bit_indices = (
        shingle_sets.owners() * n_bits + shingle_sets.values.view(np.int64) % n_bits
    )
    parity_bits = np.bincount(bit_indices, minlength=len(shingle_sets) * n_bits) & 1
    return np.packbits(parity_bits).view(np.int64).reshape(-1, PARITY_WORDS)


def _build_message_batch(**columns) -> pa.RecordBatch:
    null_column = pa.nulls(len(columns["block"]), pa.binary())
    return pa.record_batch(
        [columns.get(name, null_column) for name in MESSAGE_SCHEMA.names],
        MESSAGE_SCHEMA,
    )


def _emit_shingle_messages(
    width: int, bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, docs in enumerate(
        slice_batches(batches, BLOCK_BYTES), first_block_id
    ):
        yield from _emit_block_messages(width, bucket_bits, block_id, docs)


def _emit_block_messages(
    width: int, bucket_bits: int, block_id: int, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield one block's messages. Its much larger working arrays are freed before the next block."""
    shingle_sets = _build_shingle_sets(docs["text"], width)
    doc_metadata = np.empty(len(docs), DOC_METADATA_DTYPE)
    doc_metadata["doc_id"], doc_metadata["size"] = (
        docs["doc_id"].to_numpy(),
        shingle_sets.lengths(),
    )
    doc_metadata["digest"][:, 0] = shingle_sets.sums()
    doc_metadata["digest"][:, 1] = shingle_sets.with_values(
        _mix_hashes(shingle_sets.values)
    ).sums()
    doc_metadata["parities"] = _compute_parities(shingle_sets)
    # Two shingles may collide on one token. This can add candidates but never drops one.
    tokens = (shingle_sets.values >> np.uint64(32 - bucket_bits)).astype(np.int64)
    order = tokens.argsort()
    tokens = tokens[order]
    doc_indices = shingle_sets.owners().astype(np.uint16)[order]
    run_starts, counts = find_runs(tokens)
    yield _build_message_batch(
        block=[block_id],
        bucket=[-1 - block_id],
        owners=[doc_indices[np.repeat(counts > 1, counts)].tobytes()],
        roster=[doc_metadata.tobytes()],
    )
    entries = {
        "tokens": tokens[run_starts],
        "counts": counts,
        "owners": doc_indices[run_starts],
    }
    bucket_starts, bucket_lengths = find_runs(entries["tokens"] >> 32)
    yield _build_message_batch(
        block=np.full(len(bucket_starts), block_id),
        bucket=entries["tokens"][bucket_starts] >> 32,
        **{
            name: RaggedArray.of_lengths(
                values.astype(PACKED_DTYPES[name]), bucket_lengths
            ).to_binary()
            for name, values in entries.items()
        },
    )


def _unpack_messages(messages: pa.Table, *names: str) -> list[RaggedArray]:
    return [RaggedArray.of_bytes(messages[name], PACKED_DTYPES[name]) for name in names]


def _count_bucket(messages: pa.Table) -> pa.Table:
    if messages["bucket"][0].as_py() < 0:
        return messages
    tokens, counts, doc_indices = _unpack_messages(
        messages, "tokens", "counts", "owners"
    )
    _, token_indices = np.unique(tokens.values, return_inverse=True)
    totals = np.minimum(
        np.bincount(token_indices, counts.values), np.iinfo(np.uint32).max
    )
    frequencies = tokens.with_values(totals.astype(np.uint32)[token_indices])
    is_shared = frequencies.values > 1
    reply_columns = [
        column.where(is_shared) for column in (tokens, counts, doc_indices, frequencies)
    ]
    replies = _build_message_batch(
        block=messages["block"].combine_chunks(),
        bucket=messages["bucket"].combine_chunks(),
        **{
            name: column.to_binary()
            for name, column in zip(PACKED_DTYPES, reply_columns)
        },
    )
    return pa.table(replies).filter(reply_columns[0].lengths() > 0)


def _collect_shared_tokens(
    metadata_row: dict, replies: pa.Table, n_docs: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each document's shared tokens, rarest first, and their frequencies."""
    low_bits, counts, first_doc_indices, frequencies = _unpack_messages(
        replies, *PACKED_DTYPES
    )
    tokens = (replies["bucket"].to_numpy()[low_bits.owners()] << 32) | low_bits.values
    tokens, doc_indices, frequencies, is_repeated = (
        np.repeat(values, counts.values)
        for values in (
            tokens,
            first_doc_indices.values,
            frequencies.values,
            counts.values > 1,
        )
    )
    doc_indices[is_repeated] = np.frombuffer(
        metadata_row["owners"], PACKED_DTYPES["owners"]
    )
    order = np.argsort(
        (doc_indices.astype(np.int64) << 32) | frequencies, kind="stable"
    )
    lengths = np.bincount(doc_indices, minlength=n_docs)
    return RaggedArray.of_lengths(tokens[order], lengths), frequencies[order]


def _choose_prefixes(messages: pa.Table, threshold: Fraction) -> pa.Table:
    messages = messages.sort_by("bucket")
    (metadata_row,) = messages.slice(0, 1).to_pylist()
    doc_metadata = np.frombuffer(metadata_row["roster"], DOC_METADATA_DTYPE)
    tokens, frequencies = _collect_shared_tokens(
        metadata_row, messages.slice(1), len(doc_metadata)
    )
    sizes = doc_metadata["size"]
    doc_indices = tokens.owners()
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    # The prefix for one match excludes the last `min_overlap - 1` tokens of the set, and each
    # additional match extends it by one token.
    suffix_lengths = tokens.offsets[doc_indices + 1] - np.arange(len(doc_indices))
    prefix_levels = np.maximum(min_overlap[doc_indices] - suffix_lengths + 1, 1)
    matches = choose_required_matches(
        sizes, min_overlap, tokens.with_values(prefix_levels), frequencies
    )
    digests = RaggedArray.of_lengths(
        doc_metadata["digest"].ravel(), np.full(len(doc_metadata), 2)
    )
    prefixes = tokens.where(prefix_levels <= matches[doc_indices])
    has_prefix = prefixes.lengths() > 0
    parities = RaggedArray.of_lengths(
        doc_metadata["parities"][has_prefix].ravel(), PARITY_WORDS * has_prefix
    )
    return pa.table(
        {
            "doc_id": doc_metadata["doc_id"],
            "n_shingles": sizes,
            "digest": digests.to_binary(),
            "matches": matches,
            "unshared": sizes - tokens.lengths(),
            "prefix": prefixes.to_lists(),
            "parities": parities.to_lists(),
        }
    )


def choose_required_matches(
    sizes: np.ndarray,
    min_overlap: np.ndarray,
    prefix_levels: RaggedArray,
    frequencies: np.ndarray,
) -> np.ndarray:
    """Choose the required number of shared prefix tokens that minimizes each document's cost.

    A longer prefix joins with more entries of other documents, as estimated from token frequencies.
    In exchange, only about 1/k of the shortest prefix's candidates are assumed to reach k matches.
    """
    in_range = prefix_levels.values <= MAX_MATCHES
    bin_indices = (
        prefix_levels.owners()[in_range] * MAX_MATCHES
        + prefix_levels.values[in_range]
        - 1
    )
    pairs_per_level = np.bincount(
        bin_indices, frequencies[in_range] - 1.0, len(sizes) * MAX_MATCHES
    )
    join_pairs = pairs_per_level.reshape(-1, MAX_MATCHES).cumsum(axis=1)
    k_values = np.arange(1, MAX_MATCHES + 1)
    cost = (
        join_pairs + VERIFICATION_COST * sizes[:, None] * join_pairs[:, :1] / k_values
    )
    return k_values[
        np.where(k_values <= min_overlap[:, None], cost, np.inf).argmin(axis=1)
    ]
