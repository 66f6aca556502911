"""Build training batches from length buckets whose boundaries minimise padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.token_ids import with_token_ids, with_token_lengths
from leadmill.operators import sizing
from leadmill.sources.files import materialize

MAX_LENGTH = 4096
NUM_BUCKETS = 16
TOKEN_BUDGET = 65_536


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, **limits: int
) -> DataFrame:
    """Assign documents to batches by their token count plus one end token.

    A null or empty text is therefore one token long. `limits` are forwarded to `pack`.
    """
    lengths = with_token_lengths(docs.select("doc_id", "text"), tokenizer_path)
    return pack(
        lengths.select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens")), **limits
    )


def build_padded_batches(
    docs: DataFrame,
    end_id: int,
    pad_id: int,
    tokenizer_path: str | None = None,
    **limits: int,
) -> DataFrame:
    """Return the batches of `pack_documents` with padded token ids, one row per training batch.

    `input_ids` is a matrix with `padded_length` ids per slot. `doc_ids`, `token_starts` and
    `lengths` give each slot's source document, token offset and unpadded length. A null or empty
    text becomes just `end_id`; other edge cases are handled as in `pack`.
    """
    encoded = with_token_ids(docs.select("doc_id", "text"), tokenizer_path)
    ids = F.array_append("ids", end_id)
    with_end_token = encoded.select(
        "doc_id", F.size(ids).alias("n_tokens"), ids.alias("ids")
    )
    padding = F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens"))
    padded = F.concat("ids", padding).alias("ids")
    slots = F.collect_list(
        F.struct("slot", "doc_id", "token_start", "n_tokens", padded)
    )
    # Padding is added after the shuffle, and the token budget bounds the size of each group.
    return (
        _assign_to_batches(with_end_token, **limits)
        .repartition("batch_id")
        .groupBy("batch_id", "padded_length")
        .agg(F.sort_array(slots).alias("slots"))
        .selectExpr(
            "batch_id",
            "padded_length",
            "slots.doc_id AS doc_ids",
            "slots.token_start AS token_starts",
            "slots.n_tokens AS lengths",
            "slots.ids AS input_ids",
        )
    )


def pack(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Assign documents (doc_id, n_tokens) to batches, returning one row per sequence.

    Each document is split into sequences of `max_length` tokens plus a remainder, so no token is
    lost: `segment` numbers them from 0, and `token_start` and `n_tokens` give their offset and
    length. A sequence is padded to the `padded_length` of its `bucket`, and at most `buckets` such
    lengths are chosen to minimise total padding. A batch holds as many sequences from one bucket as
    fit in `token_budget`; only a bucket's last batch can have fewer. `batch_id` and `slot` are
    contiguous from 0.

    Within a bucket, sequences are ordered by a hash of their id, which mixes the sources and breaks
    ties deterministically. Rows with a length that is null or below 1 are dropped. Duplicate rows
    and null ids are packed like any other, extra columns are ignored, and an empty input produces
    no batches.
    """
    return _assign_to_batches(
        lengths.select("doc_id", "n_tokens"), max_length, buckets, token_budget
    )


def _assign_to_batches(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Batch (doc_id, n_tokens) rows as in `pack`. If `ids` is present, each sequence keeps its slice."""
    if not (0 < max_length <= token_budget and buckets > 0):
        raise ValueError(
            "Need at least one bucket, and a budget that fits the longest sequence"
        )
    sequences = _split_into_segments(materialize(docs), max_length)
    # Safe to collect: the histogram has at most `max_length` rows.
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    sizes, counts = np.array(histogram or [(1, 0)], np.int64).T
    bounds = find_optimal_boundaries(sizes, counts, buckets)
    batch_sizes = token_budget // bounds
    sequence_counts = np.diff(np.cumsum(counts)[sizes.searchsorted(bounds)], prepend=0)
    batch_counts = -(-sequence_counts // batch_sizes)

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.lit(values)[F.col("bucket")]

    bucket = sum((F.col("n_tokens") > bound).cast("int") for bound in bounds.tolist())
    batch_in_bucket = F.call_function(
        "div", F.col("rank"), lookup_by_bucket(batch_sizes)
    )
    return _rank_in_bucket(sequences.withColumn("bucket", bucket)).select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(bounds).cast("int").alias("padded_length"),
        (
            lookup_by_bucket(np.cumsum(batch_counts) - batch_counts) + batch_in_bucket
        ).alias("batch_id"),
        (F.col("rank") % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )


def find_optimal_boundaries(
    sizes: np.ndarray, counts: np.ndarray, buckets: int
) -> np.ndarray:
    """Return the bucket lengths that minimise padding for a histogram of ascending `sizes`."""
    buckets = min(buckets, len(sizes))
    prefix_sums = np.concatenate([[0], np.cumsum(counts)])
    # cost[k, j] is the minimum padded token count for the first j sizes in k buckets, the last of
    # which starts at index bucket_starts[k - 1, j].
    cost = np.full((buckets + 1, len(sizes) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    bucket_starts = np.zeros((buckets, len(sizes) + 1), np.int64)
    for j, size in enumerate(sizes, start=1):
        candidate_costs = cost[:-1, :j] + size * (prefix_sums[j] - prefix_sums[:j])
        bucket_starts[:, j] = candidate_costs.argmin(axis=1)
        cost[1:, j] = candidate_costs[np.arange(buckets), bucket_starts[:, j]]
    bounds, j = [], len(sizes)
    for k in reversed(range(buckets)):
        bounds.append(sizes[j - 1])
        j = bucket_starts[k, j]
    return np.array(bounds[::-1], np.int64)


def _split_into_segments(docs: DataFrame, max_length: int) -> DataFrame:
    doc_length = F.col("n_tokens").cast("long")
    starts = F.posexplode(F.sequence(F.lit(0), doc_length - 1, F.lit(max_length)))
    segment_length = F.least(doc_length - F.col("token_start"), F.lit(max_length)).cast(
        "int"
    )
    columns = ["doc_id", "segment", "token_start", segment_length.alias("n_tokens")]
    if "ids" in docs.columns:
        columns.append(
            F.slice("ids", F.col("token_start").cast("int") + 1, segment_length).alias(
                "ids"
            )
        )
    return (
        docs.where(doc_length > 0)
        .select("*", starts.alias("segment", "token_start"))
        .select(columns)
    )


def _rank_in_bucket(sequences: DataFrame) -> DataFrame:
    """Add a zero-based `rank` per bucket by ranking each hash range separately and adding its offset."""
    range_bits = (
        2 * sizing.get_shuffle_partitions(sequences.sparkSession)
    ).bit_length()
    sort_key = F.xxhash64("doc_id", "segment")
    sequences = sequences.withColumn("lane", F.shiftright(sort_key, 64 - range_bits))
    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("lane")) - F.col(
        "count"
    )
    range_offsets = (
        sequences.groupBy("bucket", "lane").count().withColumn("earlier", offset)
    )
    range_window = Window.partitionBy("bucket", "lane").orderBy(
        sort_key, *sequences.columns
    )
    rank = F.col("earlier") + F.row_number().over(range_window) - 1
    return sequences.join(range_offsets, ["bucket", "lane"]).withColumn("rank", rank)
