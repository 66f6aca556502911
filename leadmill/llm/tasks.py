"""Helpers for running vectorised Python over a DataFrame's texts in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators import sizing
from leadmill.session import ship_package

SLICE_BYTES = 2 << 20
SLICE_ROWS = 20_000

# Each Arrow batch sent to Python is copied several times off-heap, and Spark allows up to 64 MB per
# batch. Default to about three slices unless the session sets a size. This does not affect results.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6_000_000

type ArrayStep = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]
type BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split. Larger inputs are not shuffled."""
    if not sizing.is_small_input(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_and_filter(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter on an expensive predicate after applying `repartition_if_small`."""
    # The always-false partition id check prevents predicate pushdown below the shuffle.
    return repartition_if_small(df).where(predicate | (F.spark_partition_id() < 0))


def map_column(
    spark: SparkSession, func: ArrayStep, column: Column, return_type: str
) -> Column:
    """Apply `func` to batches of `column` as an Arrow UDF.

    `func` is broadcast along with the model it is bound to, so each worker deserialises it once
    and reuses its caches across tasks.
    """
    broadcast_func = _broadcast_step(spark, func)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _run_and_release_memory(broadcast_func.value, batches)

    return F.arrow_udf(compute, return_type)(column)


def map_batches(df: DataFrame, func: BatchStep, schema: str) -> DataFrame:
    """Apply `func` to each partition's record batches, broadcasting it as in `map_column`."""
    broadcast_func = _broadcast_step(df.sparkSession, func)
    return df.mapInArrow(
        lambda batches: _run_and_release_memory(broadcast_func.value, batches), schema
    )


def _broadcast_step(spark: SparkSession, func: ArrayStep | BatchStep) -> Broadcast:
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.sparkContext.broadcast(func)


def _run_and_release_memory[T](
    func: Callable[[Iterator[T]], Iterator[T]], batches: Iterator[T]
) -> Iterator[T]:
    # Use the system allocator so that Arrow and NumPy can reuse each other's freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    yield from func(batches)
    release_memory()


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Their allocators otherwise retain it, and Python workers are reused across tasks, so every
    worker would stay at its peak memory usage even when idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_batches[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], max_bytes: int = SLICE_BYTES
) -> Iterator[T]:
    """Split batches into slices of at most `max_bytes` of text. A longer text is its own slice."""
    for batch in batches:
        offsets = np.concatenate([[0], np.cumsum(get_text_sizes(batch))])
        start = 0
        while start < len(batch):
            max_rows = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
                - 1
                - start
            )
            length = min(max(max_rows, 1), SLICE_ROWS)
            yield batch.slice(start, length)
            start += length


def get_texts(batch: pa.Array | pa.RecordBatch) -> pa.Array:
    """Return the `text` column of a record batch, or an array of texts unchanged."""
    return batch["text"] if isinstance(batch, pa.RecordBatch) else batch


def get_text_sizes(batch: pa.Array | pa.RecordBatch) -> np.ndarray:
    """Return the size in bytes of each text in a batch."""
    return pc.binary_length(get_texts(batch)).to_numpy()


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at `path`, defaulting to `default_name` in TOKENIZER_DIR."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
