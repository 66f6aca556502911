"""Variable-length rows backed by a flat NumPy array, with zero-copy Arrow conversion."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Row i is `values[offsets[i]:offsets[i + 1]]`; the offsets are 64-bit and start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: npt.ArrayLike) -> RaggedArray:
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Convert a numeric Arrow list array, treating null lists as empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def of_bytes(
        cls, blobs: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike = np.uint8
    ) -> RaggedArray:
        """Reinterpret the bytes of non-null Arrow strings or binaries as rows of `dtype`."""
        if isinstance(blobs, pa.ChunkedArray):
            blobs = blobs.combine_chunks()
        if not len(blobs):
            return cls.of_lengths(np.empty(0, dtype), [])
        blobs = blobs.cast(pa.large_binary())
        _, offsets, data = blobs.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> RaggedArray:
        """Decode non-null Arrow strings into rows of code points."""
        utf32 = cls.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(utf32, "<u4"), pc.utf8_length(texts).to_numpy()
        )

    @classmethod
    def stack(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Stack the rows of all `arrays` in order."""
        values = np.concatenate([array.values for array in arrays])
        return cls.of_lengths(
            values, np.concatenate([array.lengths() for array in arrays])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def with_values(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def sums(self) -> np.ndarray:
        """Sum each row using a 64-bit accumulator."""
        totals = np.zeros(
            len(self), np.int64 if self.values.dtype.kind in "bi" else self._wide()
        )
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        return RaggedArray.of_lengths(self.values[mask], self.with_values(mask).sums())

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order. Indices may repeat."""
        return RaggedArray.of_bytes(self._blobs().take(indices), self.values.dtype)

    def expand(self, indices: RaggedArray) -> RaggedArray:
        """For each row of `indices`, gather and concatenate the rows it references."""
        gathered = self.take(indices.values)
        return RaggedArray(gathered.values, gathered.offsets[indices.offsets])

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        return self._blobs().cast(pa.binary())

    def to_strings(self) -> pa.Array:
        """Convert rows of valid UTF-8 bytes to Arrow strings."""
        return self.to_binary().view(pa.string())

    def code_points_to_strings(self) -> pa.Array:
        """Convert rows of code points to Arrow strings."""
        text = self.values.astype("<u4", copy=False).tobytes().decode("utf-32-le")
        utf8 = np.frombuffer(text.encode(), np.uint8)
        starts = np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))
        return RaggedArray(utf8, starts[self.offsets]).to_strings()

    def _wide(self) -> np.dtype:
        return np.dtype(f"{self.values.dtype.kind}8")

    def _blobs(self) -> pa.Array:
        offsets = self.offsets * self.values.itemsize
        data = np.ascontiguousarray(self.values).view(np.uint8)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(mark_run_starts(values))
    return starts, np.diff(starts, append=len(values))


def mark_leftmost_disjoint(overlaps_next: np.ndarray) -> np.ndarray:
    """Return a mask that greedily selects non-overlapping items from left to right.

    `overlaps_next` has n flags for n + 1 items. Every other item in a chain of overlaps is selected.
    """
    overlap_indices = np.flatnonzero(overlaps_next)
    starts, lengths = find_runs(overlap_indices - np.arange(len(overlap_indices)))
    chain_positions = np.arange(len(overlap_indices)) - np.repeat(starts, lengths)
    is_selected = np.ones(len(overlaps_next) + 1, bool)
    is_selected[overlap_indices[chain_positions % 2 == 0] + 1] = False
    return is_selected
