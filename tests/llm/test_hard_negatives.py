"""Test hard negative mining and its R-tree index against a brute-force scan."""

from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadmill.llm import box_tree, hard_negatives
from leadmill.llm.box_tree import HIGHEST, LOWEST, BoxTree, SearchBatch
from leadmill.llm.hard_negatives import ShardedTreeIndex, mine_hard_negatives
from tests.support.compare import sort_rows, rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def mine_brute_force(rows, anchor_stride):
    quantized = {
        vec_id: ([floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and None not in vector
        and all(map(isfinite, vector))
    }
    triplets = []
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_stride == 0):
        query, label = quantized[anchor]
        scores = {
            other: sum(map(int.__mul__, query, quantized[other][0]))
            for other in quantized
        }
        ranked = sorted(
            quantized.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranked if quantized[other][1] == label][:5]:
            window = range(30 * scores[positive], 90 * scores[positive] + 1)
            candidates = [
                n
                for n in ranked
                if quantized[n][1] != label and 100 * scores[n] in window
            ]
            triplets += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(candidates[:10], 1)
            ]
    return sort_rows(triplets)


def run_mining(spark, rows, anchor_stride, **options):
    conflicting_columns = dict.fromkeys(
        ["score", "part", "vector", "low", "rank"], F.lit("own")
    )
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        conflicting_columns
    )
    anchors_df = vectors_df.where(F.col("vec_id") % anchor_stride == 0)
    return rows_of(mine_hard_negatives(vectors_df, anchors_df, **options))


def make_clustered_points(num_points, width, num_clusters=20, spread=0.02):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_clusters, width))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(num_clusters, size=num_points)] + spread * rng.normal(
        size=(num_points, width)
    )


def make_labelled_rows(points):
    return [(i - 50, point, i % 3) for i, point in enumerate(points.tolist())]


@pytest.mark.parametrize("options", [{}, {"shard_numbers": 300, "fit_rows": 200}])
def test_mining_matches_brute_force_with_many_duplicate_vectors(
    spark, options, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "PAGE_BOXES", 8)
    points = make_clustered_points(900, 6, spread=0.2).round(1)
    points[np.arange(900) % 10 < 3] = points[0]
    expected = mine_brute_force(make_labelled_rows(points), 9)
    assert (
        len(expected) > 4000
        and run_mining(spark, make_labelled_rows(points), 9, **options) == expected
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *[
            (0, [1.0, 0.0], 0),
            (1, [1.0, 1.0], 0),
            (1, [1.0, 1.0], 0),
            (2, [0.0, 1.0], 0),
        ],
        *[
            (3, [-1.0], 0),
            (4, [0.5], 1),
            (4, [0.5], 1),
            (5, [0.5, 0.0, 9.0], 1),
            (6, [], 1),
        ],
        *[
            (7, [0.0, 0.0], -1),
            (8, [-0.001, 0.75], 2),
            (9, [3e6, 1.0], 2),
            (10, [2e6], 0),
        ],
        *[
            (11, None, 1),
            (12, [0.5, None], 1),
            (13, [nan, 0.5], 1),
            (14, [0.5, -inf], 1),
        ],
        *[
            (15, [inf], 1),
            (16, [0.6], None),
            (None, [0.6], 1),
            (17, [1e6 + 1 / 256], 2),
        ],
    ]
    expected = mine_brute_force(rows, 1)
    assert expected and run_mining(spark, rows, 1) == expected


def test_score_window_bounds_are_inclusive(spark):
    magnitudes = [1, 100, 91, 90, 30, 29]
    rows = [
        (i, [magnitude / 256], int(i > 1)) for i, magnitude in enumerate(magnitudes)
    ]
    assert run_mining(spark, rows, 100) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 4, 100, 30),
    ]


def test_empty_inputs_return_no_rows_and_oversized_components_raise(spark):
    assert (
        run_mining(spark, [], 1)
        == run_mining(spark, [(1, [1.0], 0), (3, [1.0], 0)], 2)
        == []
    )
    with pytest.raises(ValueError, match="scale"):
        run_mining(spark, [(0, [1e300], 0)], 1)


@pytest.mark.parametrize("same_label", [True, False])
def test_tree_search_is_exact_and_prunes_most_clustered_points(same_label, monkeypatch):
    monkeypatch.setattr(box_tree, "LEAF_ROWS", 16)
    points = np.floor(256 * make_clustered_points(20_000, 8)).astype(np.int64)
    ids = np.random.default_rng(1).permutation(len(points))
    labels = ids % 4
    window = (LOWEST, HIGHEST) if same_label else (20_000, 40_000)
    queries = SearchBatch(
        ids[:50], labels[:50], points[:50], *(np.full(50, bound) for bound in window)
    )
    top_k = BoxTree(ids, labels, points).search(queries, 10, same_label)
    for i, scores in enumerate(points[:50] @ points.T):
        mask = (scores >= window[0]) & (scores <= window[1]) & (ids != ids[i])
        mask &= (labels == labels[i]) == same_label
        expected_ids = ids[mask][np.lexsort((ids[mask], -scores[mask]))][:10]
        assert top_k.ids[i][top_k.scores[i] > LOWEST].tolist() == expected_ids.tolist()
    assert top_k.scored < 0.15 * 50 * len(points)


def test_routing_prunes_shards_that_cannot_improve_results(spark, monkeypatch):
    original_route = ShardedTreeIndex.route
    fanout_ratios = []

    def route_spy(index, requests, count, first):
        routed_df = original_route(index, requests, count, first)
        fanout_ratios.append(routed_df.count() / (requests.count() * index.shards))
        return routed_df

    monkeypatch.setattr(ShardedTreeIndex, "route", route_spy)
    rows = make_labelled_rows(make_clustered_points(2000, 3))
    assert run_mining(spark, rows, 50, shard_numbers=200) == mine_brute_force(rows, 50)
    # A score window cuts across the whole vector space, so it hits more shards than a top-k search.
    assert (
        len(fanout_ratios) == 4
        and sum(fanout_ratios[:2]) < 0.25
        and sum(fanout_ratios[2:]) < 0.5
    )
