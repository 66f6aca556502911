"""An R-tree over integer vectors for top-k inner product search within a score range.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997). In each
dimension, the product of a query with any point in a box lies between its products with the box's
minimum and maximum. Summing these intervals bounds the score of every point in the box.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import ceil

import numpy as np

LEAF_ROWS = 128
FAN_OUT = 16
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Tiling:
    """A recursive spatial partitioning: split points along `axis` and a sub-tiling for each slab.

    The fractional part of a split point breaks ties between points with the same coordinate, so
    even exact duplicates can be partitioned.
    """

    axis: int = 0
    cuts: tuple[float, ...] = ()
    slabs: tuple[Tiling, ...] = ()

    @classmethod
    def of(
        cls, points: np.ndarray, tiebreakers: np.ndarray, capacity: int, depth: int = 0
    ) -> Tiling:
        """Build a tiling with at most `capacity` points per tile.

        `tiebreakers` holds a distinct fraction per point, and `depth` is the recursion depth.
        The slab count is the d-th root of the tile count, for d remaining dimensions. In high
        dimensions this gives two slabs and most axes are never split, so the axis with the highest
        variance is split first.
        """
        num_tiles = ceil(len(points) / capacity)
        if num_tiles <= 1:
            return cls()
        num_slabs = max(ceil(num_tiles ** (1 / max(points.shape[1] - depth, 1))), 2)
        axis = int(points.var(axis=0).argmax())
        sort_keys = points[:, axis] + tiebreakers
        slab_size = capacity * ceil(num_tiles / num_slabs)
        slabs = np.split(sort_keys.argsort(), range(slab_size, len(points), slab_size))
        children = tuple(
            cls.of(points[indices], tiebreakers[indices], capacity, depth + 1)
            for indices in slabs
        )
        return cls(
            axis, tuple(sort_keys[indices[0]] for indices in slabs[1:]), children
        )

    def tiles(self, points: np.ndarray, tiebreakers: np.ndarray) -> list[np.ndarray]:
        """Assign the points to tiles and return each tile's row indices, in tile order."""
        return list(self._deal(points, tiebreakers, np.arange(len(points))))

    def _deal(
        self, points: np.ndarray, tiebreakers: np.ndarray, indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        if not self.slabs:
            yield indices
            return
        slab_ids = np.searchsorted(
            self.cuts, points[indices, self.axis] + tiebreakers[indices], "right"
        )
        for slab_id, slab in enumerate(self.slabs):
            yield from slab._deal(points, tiebreakers, indices[slab_ids == slab_id])


@dataclass(frozen=True)
class SearchBatch:
    """A batch of queries, each excluding its own id and matching scores in [`lows`, `highs`]."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


@dataclass(frozen=True)
class BoundingBoxes:
    """Minimum bounding boxes, stored as one row per box in `lows` and `highs`."""

    lows: np.ndarray
    highs: np.ndarray

    def around(self, groups: list[np.ndarray]) -> BoundingBoxes:
        """Return the enclosing box for each group of box indices."""
        lows = np.array([self.lows[group].min(axis=0) for group in groups])
        return BoundingBoxes(
            lows, np.array([self.highs[group].max(axis=0) for group in groups])
        )

    def take(self, indices: np.ndarray) -> BoundingBoxes:
        """Return the boxes at the given indices."""
        return BoundingBoxes(self.lows[indices], self.highs[indices])

    def reach(
        self, vectors: np.ndarray, min_scores: np.ndarray, max_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per vector and box, whether a score can be in range and its upper bound."""
        positive = np.maximum(vectors, 0)
        negative = np.minimum(vectors, 0)
        lower_bounds = inner_products(positive, self.lows) + inner_products(
            negative, self.highs
        )
        upper_bounds = inner_products(positive, self.highs) + inner_products(
            negative, self.lows
        )
        return (upper_bounds >= min_scores[:, None]) & (
            lower_bounds <= max_scores[:, None]
        ), upper_bounds


class TopKResults:
    """Running top-k results per query, by descending score, and a count of scores computed."""

    def __init__(self, queries: SearchBatch, k: int) -> None:
        self.scores = np.full((len(queries.ids), k), LOWEST)
        self.ids = np.zeros_like(self.scores)
        self.floors = queries.lows.copy()
        self.scored = 0

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into each query's top k and raise its threshold to the kth score."""
        unique_idx = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.append(query_idx, unique_idx.repeat(k))
        scores = np.append(scores, self.scores[unique_idx])
        ids = np.append(ids, self.ids[unique_idx])
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            query_idx[order].searchsorted(unique_idx)[:, None] + np.arange(k)
        ]
        self.scores[unique_idx], self.ids[unique_idx] = scores[top_idx], ids[top_idx]
        self.floors[unique_idx] = np.maximum(
            self.floors[unique_idx], self.scores[unique_idx, -1]
        )


class BoxTree:
    """An R-tree of labelled points. Level 0 holds the leaves and the last level holds the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        self._ids = ids
        self._labels = labels
        self._points = points
        self._boxes: list[BoundingBoxes] = []
        self._members: list[list[np.ndarray]] = []
        boxes = BoundingBoxes(points, points)
        capacity = LEAF_ROWS
        while len(boxes.lows) > 1 or not self._boxes:
            centres = boxes.lows / 2 + boxes.highs / 2
            tiebreakers = np.arange(len(centres)) / len(centres)
            self._members.append(
                Tiling.of(centres, tiebreakers, capacity).tiles(centres, tiebreakers)
            )
            boxes = boxes.around(self._members[-1])
            capacity = FAN_OUT
            self._boxes.append(boxes)

    @property
    def root(self) -> BoundingBoxes:
        """The bounding box of all points."""
        return self._boxes[-1]

    def search(self, queries: SearchBatch, k: int, same_label: bool) -> TopKResults:
        """Return each query's top `k` points, breaking ties by lowest id.

        Candidates must have the query's label if `same_label` is true, or a different one if not.
        All queries share one best-first priority queue, where a box is ranked by the smallest gap
        between its upper bound and any query's best possible score. A box is pruned for a query if
        it is outside the score range or its upper bound is strictly below the kth score. The test
        is strict because a point with an equal score may still have a lower id.
        """
        top_k = TopKResults(queries, k)
        in_range, upper_bounds = self.root.reach(
            queries.vectors, queries.lows, queries.highs
        )
        best_possible = np.minimum(upper_bounds[:, 0], queries.highs).astype(float)
        queue = [
            (
                0.0,
                len(self._boxes) - 1,
                0,
                np.flatnonzero(in_range),
                upper_bounds[in_range],
            )
        ]
        while queue:
            _, level, box, query_idx, upper_bounds = heappop(queue)
            query_idx = query_idx[upper_bounds >= top_k.floors[query_idx]]
            members = self._members[level][box]
            if not len(query_idx):
                continue
            if level == 0:
                self._score(members, queries, query_idx, same_label, top_k)
                continue
            score_range = top_k.floors[query_idx], queries.highs[query_idx]
            children = self._boxes[level - 1].take(members)
            in_range, upper_bounds = children.reach(
                queries.vectors[query_idx], *score_range
            )
            for child in np.flatnonzero(in_range.any(axis=0)):
                active_idx = query_idx[in_range[:, child]]
                child_bounds = upper_bounds[in_range[:, child], child]
                priority = max((best_possible[active_idx] - child_bounds).min(), 0.0)
                heappush(
                    queue,
                    (priority, level - 1, members[child], active_idx, child_bounds),
                )
        return top_k

    def _score(
        self,
        point_idx: np.ndarray,
        queries: SearchBatch,
        query_idx: np.ndarray,
        same_label: bool,
        top_k: TopKResults,
    ) -> None:
        scores = inner_products(queries.vectors[query_idx], self._points[point_idx])
        top_k.scored += scores.size
        in_range = (scores >= top_k.floors[query_idx, None]) & (
            scores <= queries.highs[query_idx, None]
        )
        hit_queries, hit_points = np.nonzero(in_range)
        hit_queries = query_idx[hit_queries]
        hit_points = point_idx[hit_points]
        scores = scores[in_range]
        is_eligible = (
            self._labels[hit_points] == queries.labels[hit_queries]
        ) == same_label
        is_eligible &= self._ids[hit_points] != queries.ids[hit_queries]
        top_k.offer(
            hit_queries[is_eligible],
            scores[is_eligible],
            self._ids[hit_points[is_eligible]],
        )


def inner_products(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products in `vectors.dtype`, which must represent them exactly."""
    return (vectors @ points.astype(vectors.dtype).T).astype(np.int64)
