"""Nearest-neighbour search by inner product, using multi-index hashing of learned binary codes.

Vectors are encoded and indexed once. The index is partitioned by substring number and by the prefix
of the substring's value, and a query's probes are joined only to the partitions that the pigeonhole
principle can't rule out. Each partition retrieves every code within a Hamming radius and reranks
those vectors exactly. The radius is calibrated on the true neighbours of a sample of the queries.

Partitioning each table by its own substring requires one copy of the vectors per table. If the
radius is too wide for this to save any probes, the vectors are stored once and each partition holds
all the tables.
"""

from __future__ import annotations

import logging
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, inf, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.hamming import (
    CODE_BITS,
    SUBSTRING_BITS,
    NUM_SUBSTRINGS,
    ItqQuantizer,
    SubstringTable,
    flips,
    substring_radii,
)
from leadmill.llm.ragged import RaggedArray
from leadmill.llm.selection import in_hash_sample
from leadmill.llm.serving import choose_salt_count, serve_requests
from leadmill.llm.tasks import map_batches
from leadmill.operators.skew import ensure_repeatable
from leadmill.sources.files import materialize

log = logging.getLogger(__name__)

FIT_ROWS = 5000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.96

# Expected maximum number of vector components in one index partition.
VALUES_PER_CELL = 1 << 22

# Candidates are reranked in blocks of about this many components, so each fits in the CPU cache.
RERANK_BLOCK_VALUES = 1 << 15

PART_SCHEMA = "part long, content binary"
RESULT_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    fit_rows: int = FIT_ROWS,
    calibration_queries: int = CALIBRATION_QUERIES,
    cell_numbers: int = VALUES_PER_CELL,
) -> DataFrame:
    """Return the top `k` vectors found per query as (query_id, rank, vec_id, score), best first.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its
    own id. `score` is the exact inner product in double precision, and ties go to the lower id.
    A query with fewer than `k` results is retried with wider radii until all vectors are covered.

    The quantizer is fitted on at most `fit_rows` vectors, but all are indexed. The radius is the
    smallest that reaches `target_recall` for `calibration_queries` queries against all vectors.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows count once. If either
    input is empty, the result is empty.
    """
    vectors = ensure_repeatable(_filter_valid_vectors(vectors))
    queries = ensure_repeatable(_filter_valid_vectors(queries))
    (n_vectors, width), (n_queries, query_width) = map(
        _get_count_and_dimension, (vectors, queries)
    )
    if not (n_vectors and n_queries):
        return _select_top_k(vectors.sparkSession.createDataFrame([], RESULT_SCHEMA), k)
    width = max(width, query_width)
    quantizer = ItqQuantizer.fit(
        _sample_vectors(vectors, n_vectors, fit_rows, width).rows
    )
    query_sample = _sample_vectors(queries, n_queries, calibration_queries, width)
    radius = _calibrate_radius(vectors, query_sample, quantizer, k, target_recall)
    index = MultiIndex.build(
        vectors, n_vectors, quantizer, max(cell_numbers // width, 8 * k), radius
    )
    return index.search(queries, n_queries, radius, k)


@dataclass(frozen=True)
class Vectors:
    """Distinct ids in ascending order, and their vectors as the rows of a matrix."""

    ids: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Vectors:
        """Build from a (vec_id, embedding) table, deduplicating by id and zero-padding to `width`."""
        ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
        vectors = RaggedArray.of_lists(
            table["embedding"].take(first_indices).combine_chunks()
        )
        matrix = np.zeros((len(ids), width))
        matrix[np.arange(width) < vectors.lengths()[:, None]] = vectors.values
        return cls(ids, matrix)

    def best(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` of the sorted row indices `candidates` by inner product, with scores."""
        scores = np.empty(len(candidates))
        block_size = ceil(RERANK_BLOCK_VALUES / len(query))
        for start in range(0, len(candidates), block_size):
            block = slice(start, start + block_size)
            # Unlike a matrix product, einsum rounds equal vectors identically at any row position.
            np.einsum(
                "ij,j->i",
                self.rows.take(candidates[block], axis=0),
                query,
                out=scores[block],
            )
        cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -inf
        top = np.flatnonzero(scores >= cutoff)
        top = top[np.argsort(-scores[top], kind="stable")[:k]]
        return candidates[top], scores[top]


@dataclass(frozen=True)
class MultiIndex:
    """The tables of all substrings, materialized as the index partitions in `parts`.

    A cell is a substring number combined with the first `prefix_bits` of its value. `cells` holds
    each cell's partition count and last partition id. Splitting cells keeps partitions small under
    skew, even if a third of the vectors are identical. When `copies` is 1, only the first substring
    has cells, and they hold all the tables.
    """

    codes: ItqQuantizer
    prefix_bits: int
    copies: int
    cells: DataFrame
    parts: DataFrame
    n_parts: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_vectors: int,
        codes: ItqQuantizer,
        part_rows: int,
        radius: int,
    ) -> MultiIndex:
        """Index all `n_vectors` vectors in the table of every substring.

        Uses the layout in which a search within `radius` probes fewer cells. Both layouts support
        any radius and return the same results.
        """
        prefix_bits = min(
            (ceil(n_vectors / part_rows) - 1).bit_length(), SUBSTRING_BITS
        )
        copies = min(
            (1, NUM_SUBSTRINGS),
            key=lambda copies: len(_build_probe_masks(prefix_bits, copies, radius)),
        )
        entries = _assign_cells(
            materialize(_encode_vectors(vectors, codes, codes.of_vectors)),
            prefix_bits,
            copies,
        )
        parts_per_cell = F.ceil(F.count("*") / part_rows).alias("pieces")
        # Safe to collect: there are at most 2**18 cells, regardless of the number of vectors.
        cell_sizes = entries.groupBy("cell").agg(parts_per_cell).toArrow()
        end_offsets = np.cumsum(cell_sizes["pieces"])
        cells = vectors.sparkSession.createDataFrame(
            cell_sizes.append_column("last", [end_offsets - 1])
        )
        parts = (
            entries.join(F.broadcast(cells), "cell")
            .withColumn("part", F.col("last") - F.pmod(F.xxhash64("vec_id"), "pieces"))
            .groupBy("part")
            .applyInArrow(
                lambda rows: IndexPart.packed(rows, prefix_bits, copies), PART_SCHEMA
            )
        )
        return cls(
            codes, prefix_bits, copies, cells, materialize(parts), int(end_offsets[-1])
        )

    def search(
        self, queries: DataFrame, n_queries: int, radius: int, k: int
    ) -> DataFrame:
        """Return each query's top `k` within `radius`, widening it for queries with too few results."""
        probes = self.probes(queries, radius)
        handler = partial(
            IndexPart.answer, width=len(self.codes.centre), radius=radius, k=k
        )
        n_salts = choose_salt_count(probes, n_queries, self.n_parts)
        results = materialize(
            _select_top_k(
                serve_requests(
                    self.parts, probes, self.n_parts, n_salts, handler, RESULT_SCHEMA
                ),
                k,
            )
        )
        complete_ids = results.where(F.col("rank") == k).select("query_id")
        retry_queries = materialize(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if radius == CODE_BITS or not (n_retry_queries := retry_queries.count()):
            return results
        retry_results = self.search(
            retry_queries, n_retry_queries, min(2 * radius + 4, CODE_BITS), k
        )
        return results.join(complete_ids, "query_id", "left_semi").union(retry_results)

    def probes(self, queries: DataFrame, radius: int) -> DataFrame:
        """Return each encoded query once per index partition that may hold a code within `radius`."""
        masks = _build_probe_masks(self.prefix_bits, self.copies, radius)
        encoded = _encode_vectors(queries, self.codes, self.codes.of_queries)
        return (
            _assign_cells(encoded, self.prefix_bits, self.copies)
            .join(F.broadcast(queries.sparkSession.createDataFrame(masks)), "substring")
            .withColumn("cell", F.col("cell").bitwiseXOR(F.col("mask")))
            .join(F.broadcast(self.cells), "cell")
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
            .withColumn("part", F.col("last") - F.col("piece"))
            .select("vec_id", "embedding", "code", "part")
        )


class IndexPart:
    """One partition of a cell: its vectors, sorted by id, and their substring tables."""

    def __init__(self, entries: pa.Table, prefix_bits: int, copies: int) -> None:
        entries = _deduplicate_by_id(entries)
        self._entries = entries.select(["vec_id", "embedding"])
        codes = _codes(entries)
        cell_substring = entries["substring"][0].as_py()
        self._tables = [SubstringTable(codes, cell_substring, prefix_bits)]
        self._tables += [
            SubstringTable(codes, substring)
            for substring in range(copies, NUM_SUBSTRINGS)
        ]
        self._vectors: Vectors | None = None

    @classmethod
    def packed(cls, entries: pa.Table, prefix_bits: int, copies: int) -> pa.Table:
        """Build an index partition and serialize it into a single row."""
        content = pickle.dumps(cls(entries, prefix_bits, copies))
        return pa.table({"part": entries["part"][:1], "content": [content]})

    def answer(
        self, probes: pa.RecordBatch, width: int, radius: int, k: int
    ) -> pa.RecordBatch:
        """Return the top `k` matches in this partition for each query."""
        vectors = self._vectors = self._vectors or Vectors.of(self._entries, width)
        probes = _deduplicate_by_id(pa.table(probes))
        queries, results = Vectors.of(probes, width), []
        for query_id, query, code in zip(queries.ids, queries.rows, _codes(probes)):
            candidates = np.sort(
                np.concatenate([table.within(code, radius) for table in self._tables])
            )
            results.append(
                vectors.best(candidates[vectors.ids[candidates] != query_id], query, k)
            )
        return pa.record_batch(_flatten_results(queries, vectors, results)[0])


def _encode_vectors(
    rows: DataFrame, codes: ItqQuantizer, encode: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    encode_batches = partial(_append_codes, encode, len(codes.centre))
    return map_batches(
        rows, encode_batches, f"vec_id long, embedding {rows.dtypes[1][1]}, code long"
    )


def _append_codes(
    encode: Callable[[np.ndarray], np.ndarray],
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in map(_deduplicate_by_id, batches):
        codes = encode(Vectors.of(pa.table(batch), width).rows)
        yield batch.append_column("code", pa.array(codes.view(np.int64)))


def _deduplicate_by_id[T: (pa.Table, pa.RecordBatch)](rows: T) -> T:
    """Return one row per `vec_id`, sorted by id."""
    return rows.take(np.unique(rows["vec_id"], return_index=True)[1])


def _codes(encoded: pa.Table) -> np.ndarray:
    return encoded["code"].to_numpy().view(np.uint64)


def _build_probe_masks(prefix_bits: int, copies: int, radius: int) -> pa.Table:
    """Return (substring, mask) rows: XOR masks that map a query's cell to the cells it must probe."""
    radii = substring_radii(radius) if copies == NUM_SUBSTRINGS else [radius]
    masks = [flips(prefix_bits, max_flips) for max_flips in radii]
    substrings = np.repeat(np.arange(copies), list(map(len, masks)))
    return pa.table({"substring": substrings, "mask": np.concatenate(masks)})


def _assign_cells(encoded: DataFrame, prefix_bits: int, copies: int) -> DataFrame:
    """Explode each row over the first `copies` substrings and add its `cell` for each."""
    shift = f"(substring + 1) * {SUBSTRING_BITS} - {prefix_bits}"
    prefix = F.pmod(F.expr(f"shiftright(code, {shift})"), F.lit(1 << prefix_bits))
    exploded = encoded.withColumn("substring", F.explode(F.lit(list(range(copies)))))
    return exploded.withColumn("cell", F.col("substring") * (1 << prefix_bits) + prefix)


def _flatten_results(
    queries: Vectors, vectors: Vectors, results: list
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Flatten per-query (rows, scores) into `RESULT_SCHEMA` columns, query rows and vector rows."""
    query_rows = np.repeat(np.arange(len(results)), [len(rows) for rows, _ in results])
    vector_rows = np.concatenate([np.empty(0, int), *(rows for rows, _ in results)])
    scores = np.concatenate([np.empty(0), *(scores for _, scores in results)])
    columns = {
        "query_id": queries.ids[query_rows],
        "vec_id": vectors.ids[vector_rows],
        "score": scores,
    }
    return columns, query_rows, vector_rows


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # The NaN check returns null if the array contains a null, which drops that row as well.
    is_finite = ~F.array_contains(vector, nan) & (min_value > -inf) & (max_value < inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return rows.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _get_count_and_dimension(rows: DataFrame) -> tuple[int, int | None]:
    return tuple(
        rows.agg(F.count_distinct("vec_id"), F.max(F.size("embedding"))).first()
    )


def _sample_vectors(rows: DataFrame, total: int, limit: int, width: int) -> Vectors:
    candidate_ids = rows.select("vec_id").where(in_hash_sample("vec_id", limit, total))
    sample_ids = candidate_ids.orderBy(F.xxhash64("vec_id")).limit(limit)
    sample = rows.join(F.broadcast(sample_ids), "vec_id", "left_semi").dropDuplicates(
        ["vec_id"]
    )
    return Vectors.of(sample.toArrow(), width)


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = results.select("query_id", rank.alias("rank"), *results.columns[1:])
    return ranked.where(F.col("rank") <= k)


def _calibrate_radius(
    vectors: DataFrame,
    queries: Vectors,
    codes: ItqQuantizer,
    k: int,
    target_recall: float,
) -> int:
    search_batches = partial(_search_brute_force, queries, codes, k)
    ground_truth = _select_top_k(
        map_batches(vectors, search_batches, f"{RESULT_SCHEMA}, distance long"), k
    )
    distances = ground_truth.select("distance").toArrow()["distance"].to_numpy()
    if not len(distances):
        return CODE_BITS
    radius = int(np.quantile(distances, target_recall, method="higher"))
    log.info(
        "Hamming radius %d has a recall of %.3f", radius, np.mean(distances <= radius)
    )
    return radius


def _search_brute_force(
    queries: Vectors, codes: ItqQuantizer, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the exact top `k` in each batch for a small query set, with their Hamming distances."""
    query_codes = codes.of_queries(queries.rows)
    for batch in batches:
        vectors = Vectors.of(pa.table(batch), len(codes.centre))
        results = [
            vectors.best(np.flatnonzero(vectors.ids != query_id), query, k)
            for query_id, query in zip(queries.ids, queries.rows)
        ]
        columns, query_rows, vector_rows = _flatten_results(queries, vectors, results)
        distances = np.bitwise_count(
            query_codes[query_rows] ^ codes.of_vectors(vectors.rows[vector_rows])
        )
        yield pa.record_batch({**columns, "distance": distances.astype(np.int64)})
