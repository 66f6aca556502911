"""Tests for multi-index hashing and nearest-neighbour search against brute force."""

import pickle
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from leadmill.llm.hamming import NUM_SUBSTRINGS, ItqQuantizer, SubstringTable
from leadmill.llm.neighbours import MultiIndex, find_nearest_neighbours
from leadmill.llm.queries import embedding_neighbours, read_table
from tests.support.compare import rows_of

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, matrix, query_ids, k):
    """Validate ranks and scores, then return recall@k against the exact neighbours."""
    hits = 0
    for query_id in query_ids:
        exact_scores = matrix @ matrix[query_id]
        exact_scores[query_id] = -inf
        ranks, ids, scores = zip(*(row[1:] for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("size", [1, 300, 5000, 70_000])
def test_probing_retrieves_exactly_the_codes_within_the_radius(size):
    rng = np.random.default_rng(size)
    bits = rng.random((size, 64)) < rng.random((size, 1))
    codes = np.packbits(bits).view(np.uint64)
    tables = [SubstringTable(codes, i) for i in range(NUM_SUBSTRINGS)]
    for radius in (0, 1, 3, 4, 9, 22, 31, 64):
        code = rng.choice(codes)
        expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
        actual = np.concatenate([table.within(code, radius) for table in tables])
        assert np.array_equal(np.sort(actual), expected)


def test_search_cost_is_subquadratic_on_clustered_vectors(spark):
    def count_probes_and_candidates(num_clusters):
        rng = np.random.default_rng(0)
        matrix = rng.normal(size=(num_clusters, 64)).repeat(20, axis=0)
        matrix += rng.normal(size=matrix.shape) / 20
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
        quantizer = ItqQuantizer.fit(matrix)
        queries = vectors.where("vec_id % 20 = 0")
        index = MultiIndex.build(
            vectors, len(matrix), quantizer, part_rows=125, radius=5
        )
        probes = index.probes(queries, radius=5).toArrow()
        result_batches = [
            pickle.loads(payload).answer(
                probes.filter(pc.field("part") == part), 64, 5, 10**6
            )
            for part, payload in index.parts.collect()
        ]
        query_codes = quantizer.of_queries(matrix[::20])
        distances = np.bitwise_count(
            query_codes[:, None] ^ quantizer.of_vectors(matrix)
        )
        expected = [
            (20 * n, row) for n, row in np.argwhere(distances <= 5) if 20 * n != row
        ]
        pairs = pa.Table.from_batches(result_batches).to_pydict()
        assert sorted(zip(pairs["query_id"], pairs["vec_id"])) == expected
        return np.array([len(probes), len(expected)])

    small = count_probes_and_candidates(100)
    large = count_probes_and_candidates(400)
    assert small[1] > 0.9 * 19 * 100 and (large < 8 * small).all()


@pytest.mark.parametrize("radius", [2, 24])
def test_wide_radius_index_skips_replication_and_returns_same_results(spark, radius):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(60, 16)).repeat(10, axis=0) + rng.normal(size=(600, 16)) / 50
    )
    matrix[:200] = matrix[0]
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    quantizer = ItqQuantizer.fit(matrix)
    queries = vectors.where("vec_id % 20 = 0")
    narrow, wide = (
        MultiIndex.build(vectors, 600, quantizer, 80, build_radius)
        for build_radius in (3, 30)
    )
    assert (narrow.copies, wide.copies) == (
        NUM_SUBSTRINGS,
        1,
    ) and 3 * wide.n_parts < narrow.n_parts
    results = rows_of(wide.search(queries, 30, radius, k=3))
    assert (
        results == rows_of(narrow.search(queries, 30, radius, k=3))
        and len(results) == 90
    )
    assert [row[2] for row in results[:6]] == [1, 2, 3, 0, 1, 2]


def test_recall_on_the_sample_embeddings(spark, sample_dumps):
    rows = rows_of(read_table(spark, sample_dumps, "embeddings"), "vec_id", "embedding")
    matrix = np.array([vector for _, vector in rows])
    results = rows_of(embedding_neighbours(spark, sample_dumps))
    assert compute_recall(results, matrix, range(0, len(rows), 20), 20) >= 0.9


@pytest.mark.parametrize("width", [8, 100])
def test_recall_across_shards_and_blocks_with_varying_norms(spark, width):
    rng = np.random.default_rng(width)
    clustered = (
        rng.normal(size=(30, width)).repeat(60, axis=0)
        + rng.normal(size=(1800, width)) / 2
    )
    matrix = clustered * rng.uniform(0.5, 2, (1800, 1))
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    queries = vectors.where("vec_id % 4 = 0")
    result_df = find_nearest_neighbours(
        vectors,
        queries,
        10,
        fit_rows=500,
        calibration_queries=100,
        cell_numbers=300 * width,
    )
    assert compute_recall(rows_of(result_df), matrix, range(0, 1800, 4), 10) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (1, [1.0, 1.0]),
        (4, [2.0]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
        (2, [-1.0, -1.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [9.0, None], [9.0, nan], [inf, 1.0], [9.0, -inf]]
    rows = [*valid, *enumerate(invalid, start=10), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS score", "1 AS shard"
    )
    result_df = find_nearest_neighbours(
        vectors, vectors.where("vec_id = 1 OR vec_id >= 10"), k=20
    )
    assert rows_of(result_df) == [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -2.0)]


def test_returns_empty_result_without_candidates_or_queries(spark):
    single_df = spark.createDataFrame([(1, [1.0])], VECTOR_SCHEMA)
    for vectors, queries in [
        (single_df, single_df),
        (single_df.limit(0), single_df),
        (single_df, single_df.limit(0)),
    ]:
        result_df = find_nearest_neighbours(vectors, queries, k=3)
        assert result_df.count() == 0 and result_df.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]
