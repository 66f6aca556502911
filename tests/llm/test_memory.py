"""Tests that tasks buffer one text block at a time and finished streams release their resources."""

import sys
import tracemalloc
from contextlib import suppress
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from leadmill.llm import prefixes
from leadmill.llm.exact_dedup import find_exact_duplicates
from leadmill.llm.tasks import SLICE_BYTES
from leadmill.llm.token_ids import TextEncoder


def test_encoder_buffers_only_a_few_input_slices():
    def generate_batches():
        for _ in range(16):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield pa.array(["some words " * 1000] * 180)

    allocated_bytes = []
    counts = pa.concat_arrays(
        list(TextEncoder.load().count_batches(generate_batches()))
    )
    assert len(counts) == 16 * 180 and len(counts.unique()) == 1
    assert SLICE_BYTES < max(allocated_bytes) - allocated_bytes[0] < 5 * SLICE_BYTES


def test_shingling_peak_memory_does_not_grow_with_block_count(monkeypatch):
    def measure_peak_bytes(blocks):
        tracemalloc.start()
        try:
            assert (
                sum(map(len, prefixes._emit_shingle_messages(5, 4, [docs] * blocks)))
                == 17 * blocks
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(
        prefixes.TaskContext, "get", lambda: mock.Mock(partitionId=lambda: 0)
    )
    texts = [
        " ".join(map(str, range(start, start + 500)))
        for start in range(0, 100_000, 500)
    ]
    docs = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    assert measure_peak_bytes(3) < 1.2 * measure_peak_bytes(1)


@pytest.mark.skipif(
    sys.platform != "linux", reason="Reads the open files of the JVM from /proc"
)
def test_deduplication_closes_state_store_files(spark):
    def get_open_state_files():
        paths = set()
        for descriptor in Path(
            f"/proc/{spark.sparkContext._gateway.proc.pid}/fd"
        ).iterdir():
            with suppress(FileNotFoundError):
                paths.add(str(descriptor.readlink()))
        return {path for path in paths if "StateStoreId" in path}

    open_before = get_open_state_files()
    docs = spark.range(40).selectExpr("id AS doc_id", "string(id % 30) AS text")
    assert find_exact_duplicates(docs).where("kept").count() == 30
    assert get_open_state_files() <= open_before
