"""Tests for input batch sizes and memory release in Python workers."""

import sys
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from leadmill.llm import tasks


def test_long_texts_are_sent_to_python_in_small_batches(spark):
    docs = spark.range(0, 3000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    rank_in_batch = tasks.map_column(spark, partial(map, pc.rank), docs.text, "long")
    num_rows, max_batch_rows = (
        docs.select(rank_in_batch.alias("n")).agg(F.count("n"), F.max("n")).first()
    )
    assert num_rows == 3000 and max_batch_rows * 10_000 <= 3 * tasks.SLICE_BYTES


@pytest.mark.skipif(
    sys.platform != "linux", reason="Reads the size of the process from /proc"
)
def test_memory_is_released_after_step_completes():
    def get_rss_mb():
        status = Path("/proc/self/status").read_text()
        return int(status.partition("RssAnon:")[2].split()[0]) / 1024

    def fragment_heap(batches):
        # Retain a few arrays, as a cache would, so the allocator cannot trim the heap on its own.
        arrays = [np.ones(4096) for _ in range(6000)]
        cached.extend(arrays[99::100])
        peaks.append(get_rss_mb())
        yield from batches

    cached, peaks = [], []
    assert list(tasks._run_and_release_memory(fragment_heap, iter([1, 2]))) == [1, 2]
    assert get_rss_mb() < peaks[0] - 150
