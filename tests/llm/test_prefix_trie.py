"""Tests for the prefix trie against an in-memory reference. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadmill.llm import prefix_trie, spilling_queue
from leadmill.llm.prefix_trie import build_prefix_trie
from leadmill.llm.spilling_queue import SpillingQueue
from tests.support.compare import sort_rows, rows_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    *prefix_trie.TOTAL_COLUMNS,
    "ends_sha256",
)


def build_reference_nodes(rows, ids=()):
    """Build the expected trie nodes in memory, assuming turns that tie in order are identical."""
    conversations = {conv_id: [] for conv_id in ids}
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        if conv_id is not None:
            conversations.setdefault(conv_id, []).append((role or "", text or ""))
    ids_by_path = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[tuple(turns[:depth])].append(conv_id)
    parents = [path[:-1] for path in ids_by_path if path]

    def build_node_row(path):
        subtree = [node for node in ids_by_path if node[: len(path)] == path]
        terminal_ids = [
            str(cid)
            for cid in ids_by_path[path]
            if len(conversations[cid]) == len(path)
        ]
        return (
            ids_by_path[path][0],
            len(path),
            ids_by_path[path[:-1]][0] if path else None,
            len(ids_by_path[path]),
            parents.count(path),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_path[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            sha256(",".join(terminal_ids).encode()).hexdigest(),
        )

    return sort_rows(map(build_node_row, ids_by_path))


def collect_trie_nodes(spark, rows, ids=(), **options):
    conv_ids_df = spark.createDataFrame([(conv_id,) for conv_id in ids], "conv_id long")
    trie = build_prefix_trie(
        spark.createDataFrame(rows, TURN_SCHEMA), conv_ids_df, **options
    )
    return rows_of(trie.with_end_digests(), *COLUMNS)


def make_random_turns(seed, num_conversations=150):
    rng = random.Random(seed)
    ids = rng.sample(range(-40_000, 40_000), num_conversations)
    return [
        (
            conv_id,
            10 * turn,
            "user",
            rng.choices(["hi", "hello there", "😀é"], [6, 2, 1])[0],
        )
        for conv_id in ids
        for turn in range(rng.choice([1, 2, 3, 5, 9]))
    ]


def test_edge_case_turns_match_reference(spark):
    long_text = "word " * 400_000
    rows = [
        *[(1, None, None, "first"), (1, -5, "user", None), (1, 7, "bot", long_text)],
        *[(2, 0, "", "first"), (2, 1, "user", ""), (2, 2, "bot", long_text)],
        *[(3, 0, "", "first"), (3, 1, "user", ""), (3, 2, "bot", long_text + "!")],
        *[(4, 0, "ab", "c"), (5, 0, "a", "bc"), (6, 0, "1:a", "bc")],
        *[(7, 0, "a", "bc"), (7, 0, "a", "bc")],
        *[(8, 0, "x", "1"), (8, 1, "x", "2"), (9, 0, "x", "2"), (9, 1, "x", "1")],
        (None, 0, "user", "nobody's"),
    ]
    assert collect_trie_nodes(spark, rows, [10, 9, -1, 10]) == build_reference_nodes(
        rows, [10, -1]
    )


@pytest.mark.parametrize("shard_levels", [2, 4096])
def test_totals_are_correct_across_shards_and_spills(spark, shard_levels):
    rows = make_random_turns(shard_levels)
    assert collect_trie_nodes(
        spark, rows, shard_levels=shard_levels, queue_entries=1
    ) == build_reference_nodes(rows)


def test_skewed_conversations_are_split_across_shards(spark, as_at_scale):
    skewed_rows = [
        (50_000 + n, turn, "user", "hi") for n in (0, 1) for turn in range(150 + n)
    ]
    rows = make_random_turns(3, 40) + skewed_rows
    assert collect_trie_nodes(spark, rows, shard_levels=16) == build_reference_nodes(
        rows
    )


def test_common_prefix_does_not_cause_shard_skew(spark):
    texts = ["system prompt", "question {}", "answer {}"]
    rows = [
        (n, turn, "user", texts[turn].format(n))
        for n in range(400)
        for turn in range(3)
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    nodes = prefix_trie._build_sharded_nodes(
        prefix_trie._expand_prefixes(turns, turns), 4096
    )
    assert nodes.groupBy("shard").count().agg(F.max("count")).first()[0] == 2


def test_ignores_extra_columns_and_handles_empty_input(spark):
    rows = make_random_turns(4, 10)
    conflicting_columns = dict.fromkeys(
        ["depth", "node", "size", "content", "ends", "n_convs"], F.lit("own")
    )
    trie = build_prefix_trie(
        spark.createDataFrame(rows, TURN_SCHEMA).withColumns(conflicting_columns)
    )
    assert rows_of(trie.with_end_digests(), *COLUMNS) == build_reference_nodes(rows)
    assert collect_trie_nodes(spark, []) == []


def test_spilling_queue_matches_in_memory_heap(tmp_path, monkeypatch):
    monkeypatch.setattr(spilling_queue, "OPEN_RUNS", 4)
    monkeypatch.setattr(spilling_queue, "PAGE_ENTRIES", 3)
    queue = SpillingQueue(
        pa.schema({"key": pa.binary(), "n": pa.int64()}), str(tmp_path), held=7
    )
    rng, heap = random.Random(0), []
    for current_key in range(256):
        for _ in range(rng.randrange(12)):
            entry = bytes([rng.randint(current_key, 255)]), rng.randrange(5)
            queue.push(entry)
            heappush(heap, entry)
        expected = [
            heappop(heap) for _ in range(sum(key[0] <= current_key for key, _ in heap))
        ]
        assert list(queue.pop_due(bytes([current_key]))) == expected
        assert len(list(tmp_path.iterdir())) <= 4
    assert queue.spills > 100 and not list(tmp_path.iterdir())
