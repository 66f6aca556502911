"""Check shared operators against brute-force results on the small- and large-input code paths."""

import itertools
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from leadmill.operators import merge
from leadmill.operators.components import connected_components
from leadmill.operators.responses import with_response_counts
from leadmill.operators.similarity import ALPHABET, find_similar_pairs
from leadmill.operators.skew import lookup_join, skew_join
from leadmill.operators.timeline import Timeline
from leadmill.operators.versions import split_into_load_batches
from leadmill.sources.datasets import Dataset
from leadmill.sources.files import materialize
from tests.support.compare import sort_rows, rows_of
from tests.support.dumps import load_timestamp


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def table(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema))


def max_partition_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, as_at_scale, how):
    keys = [1] * 60 + [None] * 40 + [99] * 30 + list(range(20))
    df = table(spark, [(key, "copy") for key in keys], "k int, a string")
    lookup_df = table(
        spark, [(None, 0), (1, 1), (1, 2), (5, 3), (50, 4)], "k int, b int"
    )
    assert rows_of(lookup_join(df, lookup_df, "k", how)) == rows_of(
        df.join(lookup_df, "k", how)
    )


def test_skew_join_matches_unsalted_join(spark, as_at_scale):
    left = table(
        spark,
        list(enumerate([1] * 40 + [2] * 2 + [3] * 20 + [4, None])),
        "a int, k int",
    )
    right = table(
        spark,
        list(enumerate([1] * 3 + [2] * 50 + [3] * 20 + [4, None])),
        "b int, k int",
    )
    assert rows_of(skew_join(left, right, "k")) == rows_of(left.join(right, "k"))


@pytest.mark.parametrize("hot_key", [1, None])
def test_duplicate_rows_are_distributed_across_partitions(
    spark, as_at_scale, uncoalesced, hot_key
):
    df = table(spark, [(hot_key, 0)] * 3000, "k int, at int")
    assert (
        max_partition_share(lookup_join(df, table(spark, [(1,)], "k int"), "k", "left"))
        < 0.3
    )
    assert (
        max_partition_share(
            Timeline.of(df.fillna(1), "k", "at").with_position("n").rows()
        )
        < 0.5
    )


def test_timeline_matches_sequential_computation_per_key(spark, either_size):
    rng = random.Random(2)
    keys = rng.choices([1, 1, 1, 2, 2, *range(3, 8)], k=150) + list(range(10, 30))
    rows = [(key, ts, rng.choice([None, 1, 2, 5])) for ts, key in enumerate(keys)]
    expected = []
    for _, history in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        filtered = [
            (*row, pos) for pos, row in enumerate(history, 1) if not 40 <= row[1] < 110
        ]
        sums = list(itertools.accumulate(row[2] or 0 for row in filtered))
        previous = [None] + [row[2] for row in filtered]
        expected += [
            (*row, sums[i], sums[-1], previous[i]) for i, row in enumerate(filtered)
        ]

    timeline = (
        Timeline.of(table(spark, rows, "k int, at int, v int"), "k", "at")
        .with_position("place")
        .where(~F.col("at").between(40, 109))
        .with_running_sum("so_far", F.zeroifnull("v"))
        .with_total("total", F.zeroifnull("v"))
        .with_previous("previous", "v")
    )
    assert rows_of(timeline.rows()) == sort_rows(expected)


@pytest.mark.parametrize("remainder_edges", [0, 30, 1000])
def test_connected_components_handles_long_chains(spark, remainder_edges):
    nodes = list(range(-20, 100))
    random.Random(3).shuffle(nodes)
    chain = nodes[:70]
    star = nodes[70:117]
    pair = nodes[117:119]
    loop = nodes[119:]
    edges = [
        *itertools.pairwise(chain),
        *((star[5], n) for n in star),
        pair,
        pair[::-1],
        loop * 2,
    ]
    expected = [
        (n, min(group), len(group))
        for group in (chain, star, pair, loop)
        for n in group
    ]
    components_df = connected_components(
        table(spark, edges, "a bigint, b bigint"), remainder_edges
    )
    assert rows_of(components_df) == sorted(expected)


@pytest.mark.parametrize("crowded_block", [3, 512])
def test_similar_pairs_match_brute_force_self_join(spark, crowded_block):
    rng = random.Random(4)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text))
            replacement = rng.choice(["", rng.choice(ALPHABET)])
            text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
        return text

    lengths = (4, 9, 20, 200) * 3
    originals = [
        ["".join(rng.choices(ALPHABET, k=length)) for _ in "xy"] for length in lengths
    ]
    variants = {
        (rng.randrange(2), add_typos(x), add_typos(y)) for x, y in originals * 12
    }
    records_df = table(
        spark,
        [(n, *row) for n, row in enumerate(variants)],
        "n int, zone int, x string, y string",
    )
    all_pairs_df = spark.sql(
        """SELECT a.n, b.n, levenshtein(a.x, b.x) AS dx, levenshtein(a.y, b.y) AS dy
           FROM {records} a JOIN {records} b ON a.zone = b.zone AND a.n < b.n""",
        records=records_df,
    )
    expected = rows_of(all_pairs_df.where("dx <= 2 AND dy <= 2"))
    assert len(expected) > 100
    assert (
        rows_of(
            find_similar_pairs(records_df, "n", "zone", ["x", "y"], 2, crowded_block)
        )
        == expected
    )


def test_response_window_bounds_are_exclusive(spark):
    send_times = [
        datetime(2019, 1, 1),
        datetime(2019, 1, 1, 0, 0, 0, 1),
        datetime(2019, 1, 8),
        None,
    ]
    touches_df = spark.createDataFrame(
        [(1, ts) for ts in send_times], "dealid int, sent_at timestamp_ntz"
    )
    call_rows = [(1, date(2019, 1, day)) for day in (1, 2, 7, 8, 8)] + [
        (1, None),
        (2, date(2019, 1, 2)),
    ]
    calls_df = spark.createDataFrame(call_rows, "dealid int, call_date date")
    counts = dict(
        with_response_counts(touches_df, calls_df, 7)
        .select("sent_at", "responses")
        .collect()
    )
    assert [counts[ts] for ts in send_times] == [2, 4, 0, 0]


def test_merges_insert_update_or_ignore_rows_by_key(spark, either_size, out):
    schema = "id int, tag string, value string, loaded_at timestamp_ntz"
    target = Dataset(spark, out, schema)

    def make_batch(*rows):
        return table(
            spark,
            [(id_, None, value, load_timestamp(load)) for id_, value, load in rows],
            schema,
        )

    merge.insert_if_absent(target, make_batch((1, "a", 5), (2, "b", 5)), ["id", "tag"])
    merge.insert_if_absent(
        target, make_batch((2, "ignored", 9), (3, "c", 5)), ["id", "tag"]
    )
    merge.upsert_latest(
        target, make_batch((1, None, 6), (2, "older", 4), (4, "d", 1)), ["id"]
    )
    merge.update_latest(target, make_batch((3, "newer", 7), (5, "unknown", 7)), ["id"])
    assert rows_of(target.read(), "id", "value") == [
        (1, None),
        (2, "b"),
        (3, "newer"),
        (4, "d"),
    ]

    files_before = set(target.head().files)
    merge.upsert_latest(target, target.read(), ["id"])
    assert files_before <= set(target.head().files)


def test_batches_preserve_load_boundaries_and_order(spark):
    df = spark.createDataFrame(
        [(load_timestamp(n % 7),) for n in range(70)], "loaded_at timestamp_ntz"
    )
    batches = [rows_of(batch) for batch in split_into_load_batches(df, 3)]
    assert [row for batch in batches for row in batch] == rows_of(df)
    assert [len(batch) % 10 for batch in batches] == [0, 0, 0] and all(batches)
