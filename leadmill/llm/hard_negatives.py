"""Exact hard-negative mining for contrastive training, using a distributed R-tree.

The upper levels of a Sort-Tile-Recursive packing partition the vectors into shards of bounded
size. Each shard is bulk-loaded into a `BoxTree` once, and the root bounding boxes form a directory.
A search first queries the shard with the highest score bound. It then raises the lower end of its
score range to the kth score found there, and queries only the shards whose bounds still overlap
that range.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, inf, nan

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.llm.box_tree import (
    HIGHEST,
    LOWEST,
    BoundingBoxes,
    BoxTree,
    SearchBatch,
    Tiling,
)
from leadmill.llm.ragged import RaggedArray
from leadmill.llm.selection import in_hash_sample
from leadmill.llm.serving import choose_salt_count, serve_requests
from leadmill.llm.tasks import map_batches
from leadmill.operators.skew import ensure_repeatable
from leadmill.sources.files import materialize

FIT_ROWS = 20_000
SAMPLES_PER_TILE = 32
VALUES_PER_SHARD = 1 << 20
PAGE_BOXES = 512

ENCODED_SCHEMA = "vec_id long, label long, vector binary"
REQUEST_SCHEMA = f"{ENCODED_SCHEMA}, slot int, low long, high long"
RESULT_SCHEMA = "vec_id long, slot int, found_id long, score long"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    num_positives: int = 5,
    num_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    fit_rows: int = FIT_ROWS,
    shard_numbers: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) rows.

    Both inputs have vec_id, embedding and an integer label; other columns are ignored. A component
    x is quantised to floor(scale * x), and a score is the integer inner product with the anchor. An
    anchor's positives are the top `num_positives` other rows with the same label. Each positive
    gets the top `num_negatives` rows with other labels whose scores are within `percent_range` of
    its own (inclusive), so a positive that scores below 0 gets none. Ties go to the lower id.

    At most `fit_rows` vectors are sampled to choose shard boundaries, which don't affect results.

    Rows are dropped if their id, label, vector or a component is null, or a component is not
    finite. Shorter vectors are zero-padded, and duplicate rows count once. If either input is
    empty, so is the result. Raises ValueError if scores could overflow 64 bits.
    """
    vectors = ensure_repeatable(_filter_valid_vectors(vectors))
    anchors = ensure_repeatable(_filter_valid_vectors(anchors))
    quantizer, n_vectors, n_anchors = _profile_inputs(vectors, anchors, scale)
    index = ShardedTreeIndex.plant(
        vectors, n_vectors, quantizer, fit_rows, shard_numbers
    )
    anchors = materialize(
        map_batches(anchors, quantizer.encode, ENCODED_SCHEMA).distinct()
    )

    unbounded_range = {"slot": F.lit(0), "low": F.lit(LOWEST), "high": F.lit(HIGHEST)}
    positives = index.search(
        anchors.withColumns(unbounded_range), n_anchors, num_positives, same_label=True
    )
    low, high = (
        F.col("score").cast("decimal(19)") * percent / 100 for percent in percent_range
    )
    positive_pairs = materialize(
        positives.join(anchors, "vec_id")
        .select(
            *anchors.columns,
            F.col("rank").alias("slot"),
            F.ceil(low).cast("long").alias("low"),
            F.floor(high).cast("long").alias("high"),
            F.col("found_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
        .where(F.col("low") <= F.col("high"))
    )
    negative_requests = positive_pairs.drop("positive_id", "positive_score")
    negatives = index.search(
        negative_requests, n_anchors * num_positives, num_negatives, same_label=False
    )
    return negatives.join(positive_pairs, ["vec_id", "slot"]).select(
        F.col("vec_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


@dataclass(frozen=True)
class ScalarQuantizer:
    """Quantises embeddings to `width` integers with absolute values of at most `largest`."""

    scale: int
    width: int
    largest: int

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode embeddings as `ENCODED_SCHEMA` rows, using the smallest integer type that fits."""
        for batch in batches:
            embeddings = RaggedArray.of_lists(batch["embedding"])
            points = np.zeros((len(batch), self.width), self._stored_type)
            has_value = np.arange(self.width) < embeddings.lengths()[:, None]
            points[has_value] = np.floor(self.scale * embeddings.values.astype(float))
            packed = RaggedArray.of_lengths(
                points.ravel(), np.full(len(batch), self.width)
            )
            yield batch.select(["vec_id", "label"]).append_column(
                "vector", packed.to_binary()
            )

    def points(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the vectors of encoded rows as a matrix."""
        return RaggedArray.of_bytes(rows["vector"], self._stored_type).values.reshape(
            -1, self.width
        )

    def searches(self, requests: pa.RecordBatch) -> SearchBatch:
        """Convert `REQUEST_SCHEMA` rows to a `SearchBatch`.

        Floats multiply faster than integers, so they are used whenever the scores stay exact.
        """
        max_score = self.width * self.largest**2
        exact_dtype = (
            np.float32
            if max_score < 2**24
            else np.float64 if max_score < 2**53 else np.int64
        )
        ids, labels, *score_range = (
            requests[name].to_numpy() for name in ("vec_id", "label", "low", "high")
        )
        return SearchBatch(
            ids, labels, self.points(requests).astype(exact_dtype), *score_range
        )

    @property
    def _stored_type(self) -> np.dtype:
        return np.min_scalar_type(-self.largest - 1)


@dataclass(frozen=True)
class ShardedTreeIndex:
    """Serialised per-shard `trees` and a paged `directory` of their root bounding boxes."""

    grid: ScalarQuantizer
    trees: DataFrame
    directory: DataFrame
    shards: int

    @classmethod
    def plant(
        cls,
        vectors: DataFrame,
        count: int,
        grid: ScalarQuantizer,
        fit_rows: int,
        shard_numbers: int,
    ) -> ShardedTreeIndex:
        """Build an index over all `count` vectors.

        If the sample is too small to yield enough tiles, each tile is hash-partitioned by id.
        """
        sampled_vectors = vectors.where(in_hash_sample("vec_id", fit_rows // 2, count))
        sample = (
            map_batches(sampled_vectors, grid.encode, ENCODED_SCHEMA)
            .limit(fit_rows)
            .toArrow()
        )
        target_shards = max(ceil(count * grid.width / shard_numbers), 1)
        tile_capacity = max(ceil(len(sample) / target_shards), SAMPLES_PER_TILE)
        tiling = Tiling.of(
            grid.points(sample), _hash_ids_to_fractions(sample), tile_capacity
        )
        n_tiles = max(ceil(len(sample) / tile_capacity), 1)
        shards_per_tile = ceil(target_shards / n_tiles)
        shard_id = F.col("tile") * shards_per_tile + F.pmod(
            F.xxhash64("vec_id", "tile"), F.lit(shards_per_tile)
        )
        trees = materialize(
            map_batches(
                vectors,
                partial(_assign_tiles, grid, tiling),
                f"{ENCODED_SCHEMA}, tile long",
            )
            .withColumn("part", shard_id)
            .groupBy("part")
            .applyInArrow(
                lambda rows: _build_shard_tree(grid, rows),
                "part long, content binary, box binary",
            )
        )
        directory = (
            trees.select("part", "box", F.expr(f"part div {PAGE_BOXES}").alias("page"))
            .groupBy("page")
            .applyInArrow(_build_directory_page, "part long, content binary")
        )
        return cls(grid, trees, materialize(directory), n_tiles * shards_per_tile)

    def search(
        self, requests: DataFrame, count: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top `k` matches for each request as `RESULT_SCHEMA` rows with a rank.

        `requests` has `REQUEST_SCHEMA` and approximately `count` rows.
        """

        def search_shards(routed: DataFrame) -> DataFrame:
            handler = partial(_search_tree, self.grid, k, same_label)
            salt_count = choose_salt_count(routed, count, self.shards)
            return serve_requests(
                self.trees, routed, self.shards, salt_count, handler, RESULT_SCHEMA
            )

        top_k = _select_top_k(
            search_shards(
                self.route(requests.withColumn("floor", F.col("low")), count, True)
            ),
            k,
        )
        if self.shards == 1:
            return top_k
        top_k = materialize(top_k)
        kth_scores = top_k.where(F.col("rank") == k).select("vec_id", "slot", "score")
        narrowed = requests.join(kth_scores, ["vec_id", "slot"], "left").select(
            *requests.columns, F.greatest("low", "score").alias("floor")
        )
        return _select_top_k(
            top_k.drop("rank").union(search_shards(self.route(narrowed, count, False))),
            k,
        )

    def route(self, requests: DataFrame, count: int, first: bool) -> DataFrame:
        """Pair each request with the shards to search.

        If `first` is true, choose the most promising shard in each directory page. Otherwise,
        choose all other shards whose upper score bound is at least the request's `floor`.
        """
        n_pages = ceil(self.shards / PAGE_BOXES)
        page_requests = requests.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
        )
        handler = partial(_route_to_shards, self.grid, first)
        salt_count = choose_salt_count(page_requests, count, n_pages)
        return serve_requests(
            self.directory,
            page_requests,
            n_pages,
            salt_count,
            handler,
            f"{REQUEST_SCHEMA}, part long",
        )


def _embedding_as_doubles() -> Column:
    return F.col("embedding").cast("array<double>")


def _max_abs_component() -> Column:
    return F.greatest(
        -F.array_min(_embedding_as_doubles()),
        F.array_max(_embedding_as_doubles()),
        F.lit(0.0),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # The NaN check returns null if the array contains a null, so those rows are dropped too.
    finite_df = df.where(
        ~F.array_contains(_embedding_as_doubles(), nan) & (_max_abs_component() < inf)
    )
    return finite_df.selectExpr(
        "bigint(vec_id) vec_id", "bigint(label) label", "embedding"
    ).dropna()


def _profile_inputs(
    vectors: DataFrame, anchors: DataFrame, scale: int
) -> tuple[ScalarQuantizer, int, int]:
    """Return a quantiser that covers both inputs, and the row count of each."""
    is_anchor = F.col("is_anchor")
    width, max_abs, *counts = (
        vectors.withColumn("is_anchor", F.lit(False))
        .union(anchors.withColumn("is_anchor", F.lit(True)))
        .agg(
            F.max(F.size("embedding")),
            F.max(_max_abs_component()),
            *map(F.count_if, (~is_anchor, is_anchor)),
        )
        .first()
    )
    quantizer = ScalarQuantizer(
        scale, width or 1, ceil(min(scale * (max_abs or 0), HIGHEST))
    )
    if quantizer.width * quantizer.largest**2 > HIGHEST:
        raise ValueError(f"Components of up to {max_abs:g} need a scale below {scale}")
    return quantizer, *counts


def _hash_ids_to_fractions(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Map ids uniformly to values from 0 to 1 using Fibonacci hashing."""
    return (
        rows["vec_id"].to_numpy().view(np.uint64)
        * np.uint64(0x9E3779B97F4A7C15)
        / 2**64
    )


def _assign_tiles(
    grid: ScalarQuantizer, tiling: Tiling, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in grid.encode(batches):
        tile_ids = np.empty(len(batch), np.int64)
        for tile_id, row_indices in enumerate(
            tiling.tiles(grid.points(batch), _hash_ids_to_fractions(batch))
        ):
            tile_ids[row_indices] = tile_id
        yield batch.append_column("tile", pa.array(tile_ids))


def _build_shard_tree(grid: ScalarQuantizer, shard: pa.Table) -> pa.Table:
    distinct_rows = shard.group_by(
        ["vec_id", "label", "vector"], use_threads=False
    ).aggregate([])
    tree = BoxTree(
        distinct_rows["vec_id"].to_numpy(),
        distinct_rows["label"].to_numpy(),
        grid.points(distinct_rows),
    )
    pickled_columns = {
        "content": [pickle.dumps(tree)],
        "box": [pickle.dumps(tree.root)],
    }
    return pa.table({"part": shard["part"][:1], **pickled_columns})


def _build_directory_page(shards: pa.Table) -> pa.Table:
    shards = shards.sort_by("part")
    roots = [pickle.loads(box) for box in shards["box"].to_pylist()]
    boxes = BoundingBoxes(
        np.vstack([box.lows for box in roots]), np.vstack([box.highs for box in roots])
    )
    content = pickle.dumps((shards["part"].to_numpy(), boxes))
    return pa.table({"part": shards["page"][:1], "content": [content]})


def _route_to_shards(
    grid: ScalarQuantizer,
    first: bool,
    page: tuple[np.ndarray, BoundingBoxes],
    requests: pa.RecordBatch,
) -> pa.RecordBatch:
    (shard_ids, boxes), queries = page, grid.searches(requests)
    is_candidate, upper_bounds = boxes.reach(
        queries.vectors, queries.lows, queries.highs
    )
    is_first = (
        np.arange(len(shard_ids))
        == np.where(is_candidate, upper_bounds, LOWEST).argmax(axis=1)[:, None]
    )
    is_candidate &= upper_bounds >= requests["floor"].to_numpy()[:, None]
    request_indices, shard_indices = np.nonzero(is_candidate & (is_first == first))
    routed = requests.select(
        ["vec_id", "label", "vector", "slot", "floor", "high"]
    ).take(request_indices)
    return routed.rename_columns({"floor": "low"}).append_column(
        "part", pa.array(shard_ids[shard_indices])
    )


def _search_tree(
    grid: ScalarQuantizer,
    k: int,
    same_label: bool,
    tree: BoxTree,
    requests: pa.RecordBatch,
) -> pa.RecordBatch:
    top_k = tree.search(grid.searches(requests), k, same_label)
    is_match = top_k.scores > LOWEST
    results = requests.select(["vec_id", "slot"]).take(np.nonzero(is_match)[0])
    results = results.append_column("found_id", pa.array(top_k.ids[is_match]))
    return results.append_column("score", pa.array(top_k.scores[is_match]))


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("vec_id", "slot").orderBy(F.desc("score"), "found_id")
    return results.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )
