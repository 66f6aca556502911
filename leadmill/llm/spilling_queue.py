"""A priority queue that keeps a bounded number of entries in memory and spills the rest to disk."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush, merge
from itertools import batched, chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

MAX_IN_MEMORY_ENTRIES = 200_000
PAGE_ENTRIES = 1024
OPEN_RUNS = 64


class SpillingQueue:
    """A min-priority queue of tuples that match `schema`.

    When the heap exceeds `held` entries, it is spilled to `folder` as a sorted run, and only one
    page per run stays in memory. Run files have unique names, so a retried task never collides
    with files left by a failed attempt.
    """

    def __init__(
        self, schema: pa.Schema, folder: str, held: int = MAX_IN_MEMORY_ENTRIES
    ) -> None:
        self._schema = schema
        self._folder = folder
        self._held = held
        self._heap: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.spills = 0

    def push(self, entry: tuple) -> None:
        """Add an entry, whose first field is its priority."""
        heappush(self._heap, entry)
        if len(self._heap) > self._held:
            self._spill()

    def pop_due(self, priority: bytes) -> Iterator[tuple]:
        """Pop and yield all entries up to and including `priority`, in ascending order."""
        heap, runs = self._heap, self._runs
        while heap or runs:
            from_run = runs and (not heap or runs[0][0] < heap[0])
            if (runs[0][0] if from_run else heap[0])[0] > priority:
                return
            if from_run:
                entry, run_id, remaining = heappop(runs)
                self._resume(run_id, remaining)
                yield entry
            else:
                yield heappop(heap)

    def _spill(self) -> None:
        sources: list[Iterable[tuple]] = [sorted(self._heap)]
        self._heap.clear()
        if len(self._runs) == OPEN_RUNS:
            # Compact the newer runs: they are shorter, so merging them rewrites the least data.
            self._runs.sort(key=lambda run: run[1])
            sources += [
                chain([head], tail) for head, _, tail in self._runs[OPEN_RUNS // 2 :]
            ]
            del self._runs[OPEN_RUNS // 2 :]
            heapify(self._runs)
        self.spills += 1
        self._resume(self.spills, self._through_file(merge(*sources)))

    def _resume(self, run_id: int, run: Iterator[tuple]) -> None:
        if (entry := next(run, None)) is not None:
            heappush(self._runs, (entry, run_id, run))

    def _through_file(self, entries: Iterable[tuple]) -> Iterator[tuple]:
        # Arrow uses the s3 scheme where Hadoop uses s3a.
        uri = f"{self._folder.replace('s3a://', 's3://')}/run-{uuid4().hex}"
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_output_stream(path) as sink:
            with pa.ipc.new_stream(sink, self._schema) as writer:
                for page in batched(entries, PAGE_ENTRIES):
                    writer.write(pa.record_batch(list(zip(*page)), self._schema))
        with file_system.open_input_stream(path) as source:
            for page in pa.ipc.open_stream(source):
                yield from zip(*page.to_pydict().values())
        file_system.delete_file(path)
