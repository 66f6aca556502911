"""Build a trie of conversation prefixes and compute the savings from sharing each prefix.

A prefix is keyed by a 128-bit Zobrist hash of its turns, so no text is shuffled and a conversation
of any length can be split across tasks. Subtree totals use time-forward processing (Chiang et al.,
1995): Spark's external sort orders the nodes of a shard deepest level first, and each node pops
its children's totals from a priority queue and pushes its own for its parent. The same aggregation
then runs over the shard roots, and the results are merged into the shards that have child shards.

A shard is a connected subgraph of the trie with at most `SHARD_LEVELS` levels. No level has more
nodes than the cube root of the number of conversations, regardless of how many share a prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from math import cbrt, ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.spilling_queue import MAX_IN_MEMORY_ENTRIES, SpillingQueue
from leadmill.llm.tasks import SLICE_ROWS, map_batches
from leadmill.operators.skew import lookup_join
from leadmill.operators.timeline import Timeline
from leadmill.sources.files import materialize, scratch_folder

SHARD_LEVELS = 4096
ID_BLOCK_BITS = 14

TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
MESSAGE_SCHEMA = pa.schema(
    {"node": pa.binary(), "n_leaves": pa.int64(), "saved_tokens": pa.int64()}
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row per distinct prefix in `nodes` and one per conversation in `ends`.

    `nodes` has the keys `node` and `parent`, the `depth`, the minimum `conv_id` of the node and of
    its parent, `n_convs` and `n_children`. `n_leaves` and `saved_tokens` are summed over the subtree,
    including its root; each node saves the code point count of its last text times `n_convs - 1`.
    `ends` holds (node, conv_id) for the prefixes that are complete conversations.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, a digest of the conv_ids that end at each node.

        The ids are sorted ascending and comma-joined in parallel, in bounded blocks. SHA-256 is
        sequential, so a single task then hashes a node's blocks as a stream to bound memory use.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        blocks = (
            self.ends.groupBy(
                "node", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")
            )
            .agg(joined_ids.cast("binary").alias("ids"))
            .repartition("node")
            .sortWithinPartitions("node", "block")
        )
        digests = map_batches(blocks, _digest_blocks, "node binary, ends_sha256 string")
        return self.nodes.join(digests, "node", "left").fillna(
            sha256().hexdigest(), "ends_sha256"
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_levels: int = SHARD_LEVELS,
    queue_entries: int = MAX_IN_MEMORY_ENTRIES,
) -> PrefixTrie:
    """Build the trie of `turns` (conv_id, turn, role, text) under an empty root at depth 0.

    `conversations` may list additional conv_ids; those with no turns end at the root. Turns are
    ordered by `turn`, nulls first, with ties broken by content hash. A null role or text is treated
    as empty, texts are never truncated, and duplicate rows count as separate turns. Rows with a
    null conv_id and extra columns are ignored. With no conversations, the trie has no nodes.
    """
    prefixes = materialize(
        _expand_prefixes(turns, turns if conversations is None else conversations)
    )
    nodes = materialize(_build_sharded_nodes(prefixes, shard_levels))
    aggregator = SubtreeAggregator(
        scratch_folder(turns.sparkSession, "queues"), queue_entries
    )
    return PrefixTrie(
        _compute_subtree_totals(nodes, aggregator).drop("shard"),
        prefixes.where("ends").select("node", "conv_id"),
    )


@dataclass(frozen=True)
class SubtreeAggregator:
    """Accumulates each node's `TOTAL_COLUMNS` over its descendants in the same shard."""

    spill_folder: str
    queue_entries: int

    def __call__(self, nodes: DataFrame) -> DataFrame:
        sorted_nodes = nodes.repartition("shard").sortWithinPartitions("shard", "node")
        output_schema = ", ".join(f"{name} {dtype}" for name, dtype in nodes.dtypes)
        return map_batches(sorted_nodes, self.over_batches, output_schema)

    def over_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate complete shards, each sorted by node key. A shard's id is its root's key."""
        queue = SpillingQueue(MESSAGE_SCHEMA, self.spill_folder, self.queue_entries)
        for batch in batches:
            totals = []
            columns = (
                batch.select(["shard", "node", "parent", *TOTAL_COLUMNS])
                .to_pydict()
                .values()
            )
            for shard, node, parent, n_children, n_leaves, saved_tokens in zip(
                *columns
            ):
                for _, child_leaves, child_saved_tokens in queue.pop_due(node):
                    n_children += 1
                    n_leaves += child_leaves
                    saved_tokens += child_saved_tokens
                if node != shard:
                    queue.push((parent, n_leaves, saved_tokens))
                totals.append((n_children, n_leaves, saved_tokens))
            for name, values in zip(TOTAL_COLUMNS, zip(*totals)):
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(values)
                )
            yield batch


def _node_key(depth: Column, *hash_halves: Column) -> Column:
    """Build a 24-byte node key. The inverted depth comes first, so keys sort deepest level first."""
    parts = (F.bitwise_not(depth.cast("long")), *hash_halves)
    return F.unhex(F.concat(*(F.lpad(F.hex(part), 16, "0") for part in parts)))


def _root_key() -> Column:
    return _node_key(F.lit(0), F.lit(0), F.lit(0))


def _expand_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return (conv_id, depth, node, parent, size, ends) for each prefix of each conversation."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    )
    conv_id = F.col("conv_id").cast("long")
    depth = F.col("depth")
    hashed_turns = materialize(
        turns.where(conv_id.isNotNull()).select(
            conv_id,
            "turn",
            content_hash.alias("content"),
            F.length(text).cast("long").alias("size"),
        )
    )
    positional_hash = F.sha2(
        F.concat("content", depth.cast("string").cast("binary")), 256
    )
    hash_halves = {
        half: F.conv(positional_hash.substr(start, 16), 16, -10).cast("long")
        for half, start in (("left", 1), ("right", 17))
    }
    timeline = Timeline.of(hashed_turns, "conv_id", "turn", "content").with_position(
        "depth"
    )
    timeline = timeline.with_total("length", F.lit(1))
    for half, bits in hash_halves.items():
        timeline = timeline.with_running(
            half, bits, F.bit_xor, lambda a, b: a.bitwiseXOR(b)
        )
    prefixes = timeline.rows().select(
        "conv_id",
        "depth",
        _node_key(depth, *map(F.col, hash_halves)).alias("node"),
        _node_key(
            depth - 1,
            *(bits.bitwiseXOR(F.col(name)) for name, bits in hash_halves.items()),
        ).alias("parent"),
        "size",
        (depth == F.col("length")).alias("ends"),
    )
    root_rows = (
        hashed_turns.select("conv_id", F.lit(False).alias("ends"))
        .union(conversations.select(conv_id, F.lit(True)).dropna())
        .groupBy("conv_id")
        .agg(F.bool_and("ends").alias("ends"))
    )
    zero = F.lit(0)
    return prefixes.union(
        root_rows.select("conv_id", zero, _root_key(), F.lit(None), zero, "ends")
    )


def _build_sharded_nodes(prefixes: DataFrame, shard_levels: int) -> DataFrame:
    """Return one row per node with its shard and `TOTAL_COLUMNS` that exclude descendants.

    A new shard starts every `shard_levels` levels, and where `n_convs` along a path drops to
    `max_width` squared and then to `max_width`. This limits each level to `max_width` nodes.
    """
    max_width = ceil(cbrt(prefixes.where(F.col("depth") == 0).count()))
    shared_nodes = materialize(
        prefixes.groupBy("node")
        .agg(
            F.min("conv_id").alias("lowest"),
            F.count("*").alias("n_convs"),
            F.bool_and("ends").alias("all_end"),
        )
        .where(F.col("n_convs") > 1)
    )
    size_tiers = (
        F.col("n_convs") > threshold for threshold in (max_width, max_width**2)
    )
    shard_window = Window.partitionBy(
        "conv_id", F.expr(f"depth div {shard_levels:d}"), *size_tiers
    )
    nodes = (
        lookup_join(prefixes, shared_nodes, "node", "left")
        .fillna(1, "n_convs")
        .withColumn("shard", F.max("node").over(shard_window))
        .where(F.col("conv_id") == F.coalesce("lowest", "conv_id"))
    )
    parents = shared_nodes.select(
        F.col("node").alias("parent"), F.col("lowest").alias("lowest_above")
    )
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("lowest_above", "conv_id"))
    return lookup_join(nodes, parents, "parent", "left").select(
        "shard",
        "node",
        "parent",
        "conv_id",
        "depth",
        parent_conv_id.alias("parent_conv_id"),
        "n_convs",
        F.lit(0).cast("long").alias("n_children"),
        F.coalesce("all_end", "ends").cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )


def _compute_subtree_totals(
    nodes: DataFrame, aggregator: SubtreeAggregator
) -> DataFrame:
    """Return `nodes` with `TOTAL_COLUMNS` aggregated over full subtrees, across shards."""
    local_totals = materialize(aggregator(nodes))
    roots = local_totals.where(F.col("node") == F.col("shard")).select(
        "shard", "parent", *TOTAL_COLUMNS
    )
    boundary_nodes = materialize(
        nodes.select(F.col("node").alias("parent"), F.col("shard").alias("above")).join(
            roots.select("parent").distinct(), "parent", "left_semi"
        )
    )
    inner_shards = boundary_nodes.select(F.col("above").alias("shard")).distinct()
    # Nearly all shards have no child shards. Their totals are final, so only their sums propagate.
    leaf_totals = materialize(
        _sum_totals_by(
            _as_children(roots.join(inner_shards, "shard", "left_anti")), "parent"
        )
    )
    inner_roots = (
        roots.join(inner_shards, "shard", "left_semi")
        .join(boundary_nodes, "parent", "left")
        .select(_root_key(), "shard", "above", "parent", *TOTAL_COLUMNS)
        .toDF("shard", "node", "parent", "junction", *TOTAL_COLUMNS)
    )
    rollup = aggregator(
        _add_to_totals(
            inner_roots,
            _sum_totals_by(leaf_totals.join(boundary_nodes, "parent"), "above"),
        )
    )
    inner_totals = _as_children(
        rollup.select(F.col("junction").alias("parent"), *TOTAL_COLUMNS)
    )
    child_shard_totals = _sum_totals_by(leaf_totals.unionByName(inner_totals), "parent")
    recomputed = aggregator(
        _add_to_totals(
            nodes.join(inner_shards, "shard", "left_semi"), child_shard_totals
        )
    )
    return local_totals.join(inner_shards, "shard", "left_anti").unionByName(recomputed)


def _as_children(roots: DataFrame) -> DataFrame:
    return roots.withColumn("n_children", F.lit(1))


def _sum_totals_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))


def _add_to_totals(nodes: DataFrame, sums: DataFrame) -> DataFrame:
    """Add `sums` to the nodes' `TOTAL_COLUMNS`, using its first column as the join key."""
    increments = sums.select(
        sums[0].alias("node"), F.struct(*TOTAL_COLUMNS).alias("credit")
    )
    updated_totals = {
        name: F.col(name) + F.zeroifnull(F.col("credit")[name])
        for name in TOTAL_COLUMNS
    }
    return (
        nodes.join(increments, "node", "left")
        .withColumns(updated_totals)
        .drop("credit")
    )


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        batch_columns = (
            batch.select(["node", "ids"]).to_pydict().values() for batch in batches
        )
        for node, blocks in groupby(
            (row for columns in batch_columns for row in zip(*columns)), itemgetter(0)
        ):
            digest = sha256(next(blocks)[1])
            for _, ids in blocks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), SLICE_ROWS):
        yield pa.record_batch(list(map(pa.array, zip(*rows))), ["node", "ends_sha256"])
