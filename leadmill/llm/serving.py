"""Route requests to the shards of an index that is too large to broadcast."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.ragged import find_runs
from leadmill.llm.tasks import map_batches

BLOCK_ROWS = 4096
ROWS_PER_SALT = 1 << 20

type Answer = Callable[[Any, pa.RecordBatch], pa.RecordBatch]


def choose_salt_count(requests: DataFrame, n_requests: int, n_shards: int) -> int:
    """Choose the number of salts per shard so that task size is bounded and no cores are idle."""
    n_cores = requests.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(n_requests / ROWS_PER_SALT),
        min(n_cores // n_shards, ceil(n_requests / 256)),
        1,
    )


def serve_requests(
    shards: DataFrame,
    requests: DataFrame,
    n_shards: int,
    n_salts: int,
    answer: Answer,
    output_schema: str,
) -> DataFrame:
    """Apply `answer` to each shard and each block of its requests, and return the resulting rows.

    `shards` is (part, content), where `content` is a pickled object. A task deserializes it once
    and then streams the requests for one salt, so it holds at most one block of them at a time.
    """
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    request_salt = F.pmod(F.hash(*requests.columns), F.lit(n_salts))
    salted_df = (
        shards.select("part", "content", all_salts.alias("lane"))
        .unionByName(
            requests.withColumn("lane", request_salt), allowMissingColumns=True
        )
        .withColumn("cell", F.col("part") * n_salts + F.col("lane"))
    )
    n_partitions = min(n_shards * n_salts, 1 << 20)
    partitioned_df = salted_df.repartitionById(
        n_partitions, (F.col("cell") % n_partitions).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("cell", F.col("content").isNull())
    return map_batches(
        sorted_df,
        partial(_process_request_batches, answer, requests.columns),
        output_schema,
    )


def _process_request_batches(
    answer: Answer, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key = current_shard = None
    for batch in batches:
        salted_keys = batch["cell"].to_numpy()
        for start, length in zip(*find_runs(salted_keys)):
            rows = batch.slice(start, length)
            if rows["content"][0].is_valid:
                current_key = salted_keys[start]
                current_shard = pickle.loads(rows["content"][0].as_buffer())
                rows = rows.slice(1)
            if current_key == salted_keys[start]:
                for offset in range(0, len(rows), BLOCK_ROWS):
                    yield answer(
                        current_shard, rows.slice(offset, BLOCK_ROWS).select(columns)
                    )
