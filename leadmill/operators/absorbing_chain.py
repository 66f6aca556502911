"""Solve an absorbing Markov chain by block-wise state elimination.

The transition matrix is stored as a block-sparse table of square tiles: only tiles that contain a
transition exist. Eliminating a block adds the paths through it for every pair of an incoming and an
outgoing tile, using one join and one aggregation (Kleene's algorithm). The result is exact for
cycles of any length or repetition count, and a task processes three tiles at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.session import ship_package
from leadmill.sources.files import materialize

# Start state of all journeys and end state of successful ones. It is the only state in block 0.
EXTERNAL_STATE = 0

MAX_TILE_SIDE = 512
MIN_BLOCKS = 3
CONVERGENCE_TOLERANCE = 1e-24

TILE_SCHEMA = "source long, target long, tile binary"


def compute_success_probabilities(transitions: DataFrame, num_states: int) -> DataFrame:
    """Return (state, success): the probability that a journey visits each state and succeeds.

    `transitions` holds (source, target, chance) between `EXTERNAL_STATE` and states 1 to
    `num_states`. Absorption must be possible from every state. The `EXTERNAL_STATE` row holds the
    overall success probability. A state with no path to success gets exactly 0.
    """
    spark = transitions.sparkSession
    side = min(ceil(num_states / MIN_BLOCKS), MAX_TILE_SIDE) or 1
    num_blocks = ceil(num_states / side)
    ship_package(spark)
    zero_diagonal = spark.range(num_states + 1).select("id", "id", F.lit(0.0))
    tiles = materialize(
        transitions.union(zero_diagonal)
        .select(
            *(
                F.ceil(F.col(endpoint) / side).alias(endpoint)
                for endpoint in ("source", "target")
            ),
            *(
                F.greatest((F.col(endpoint) - 1) % side, F.lit(0))
                for endpoint in ("source", "target")
            ),
            "chance",
        )
        .toDF("source", "target", "row", "column", "chance")
        .groupBy("source", "target")
        .applyInArrow(lambda group: _build_tile(side, group), TILE_SCHEMA)
    )
    for block in range(1, num_blocks + 1):
        tiles = materialize(_eliminate_block(tiles, block, num_blocks, side))
    by_block = tiles.withColumn("block", F.greatest("source", "target")).groupBy(
        "block"
    )
    result = by_block.applyInArrow(
        lambda group: _state_success_probabilities(side, group),
        "state long, success double",
    )
    return result.where(F.col("state") <= num_states)


def _eliminate_block(
    tiles: DataFrame, block: int, num_blocks: int, side: int
) -> DataFrame:
    """Update the tiles' expected visit counts to include all paths through `block`."""
    source, target = F.col("source"), F.col("target")
    # Tiles between two distinct eliminated blocks are never read again.
    is_needed = (source == target) | ~(
        source.between(1, block) & target.between(1, block)
    )
    diagonal_tile = tiles.where((source == block) & (target == block))
    within = diagonal_tile.select(
        "source",
        _apply_tile_udf(partial(_fundamental_matrix, side), "tile").alias("within"),
    )
    leaving = (
        tiles.where(source == block).join(F.broadcast(within), "source").drop("source")
    )
    all_blocks = F.explode(
        F.sequence(F.lit(EXTERNAL_STATE), F.lit(num_blocks).cast("long"))
    )
    indirect_paths = (
        tiles.where(target == block)
        .select("source", all_blocks.alias("target"), F.col("tile").alias("entering"))
        .where(is_needed)
        .join(leaving.hint("merge"), "target")
        .select(
            "source",
            "target",
            _apply_tile_udf(
                partial(_multiply_tiles, side), "entering", "within", "tile"
            ),
        )
    )
    combined = tiles.where(is_needed).union(indirect_paths)
    return combined.groupBy("source", "target").applyInArrow(_sum_tiles, TILE_SCHEMA)


def _apply_tile_udf(func: Callable[..., np.ndarray], *tiles: str) -> Column:
    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        rows = (
            [np.frombuffer(tile.as_buffer()) for tile in row] for row in zip(*columns)
        )
        return pa.array([func(*row).tobytes() for row in rows], pa.binary())

    return F.arrow_udf(apply_to_batch, "binary")(*tiles)


def _build_tile(side: int, transitions: pa.Table) -> pa.Table:
    tile_key = transitions.select(["source", "target"])[:1]
    tile = np.zeros(
        [
            1 if column[0].as_py() == EXTERNAL_STATE else side
            for column in tile_key.columns
        ]
    )
    np.add.at(
        tile,
        (transitions["row"].to_numpy(), transitions["column"].to_numpy()),
        transitions["chance"],
    )
    return tile_key.append_column("tile", pa.array([tile.tobytes()]))


def _sum_tiles(tiles: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(tile.as_buffer()) for tile in tiles["tile"])
    return tiles.select(["source", "target"])[:1].append_column(
        "tile", pa.array([total.tobytes()])
    )


def _fundamental_matrix(side: int, tile: np.ndarray) -> np.ndarray:
    """Sum all powers of a tile. Unlike matrix inversion, this keeps unreachable entries at 0."""
    visits = np.eye(side)
    power = tile.reshape(side, side)
    while power.max() > CONVERGENCE_TOLERANCE:
        visits = visits + visits @ power
        power = power @ power
    return visits


def _multiply_tiles(
    side: int, entering: np.ndarray, within: np.ndarray, leaving: np.ndarray
) -> np.ndarray:
    return (
        entering.reshape(-1, side)
        @ within.reshape(side, side)
        @ leaving.reshape(side, -1)
    )


def _state_success_probabilities(side: int, tiles: pa.Table) -> pa.Table:
    """Compute the success probability of each state in one block.

    A state's hitting probability is its expected visits from `EXTERNAL_STATE` divided by its
    expected visits from itself.
    """
    block = tiles["block"][0].as_py()
    rows = tiles.to_pylist()
    tiles_by_key = {
        (row["source"], row["target"]): np.frombuffer(row["tile"]) for row in rows
    }
    if block == EXTERNAL_STATE:
        return pa.table(
            {"state": [EXTERNAL_STATE], "success": tiles_by_key[block, block]}
        )
    hit_probs = tiles_by_key.get((EXTERNAL_STATE, block), 0) / (
        1 + tiles_by_key[block, block][:: side + 1]
    )
    states = (block - 1) * side + 1 + np.arange(side)
    return pa.table(
        {
            "state": states,
            "success": hit_probs * tiles_by_key.get((block, EXTERNAL_STATE), 0),
        }
    )
