"""Binary codes for inner-product search, and multi-index hash tables for Hamming range queries.

There is one table for each substring of the codes (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from leadmill.llm.ragged import RaggedArray

CODE_BITS = 64
NUM_SUBSTRINGS = 4
SUBSTRING_BITS = CODE_BITS // NUM_SUBSTRINGS
ITQ_ITERATIONS = 30
TESTS_PER_PROBE = 8


@dataclass(frozen=True)
class ItqQuantizer:
    """Iterative quantisation (Gong and Lazebnik, 2011): sign bits after a learned rotation.

    Indexed vectors are centred and augmented with one component that gives them all the norm
    `length`. Both steps preserve their ranking for a query, and a larger inner product becomes a
    smaller angle.
    """

    centre: np.ndarray
    length: float
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> ItqQuantizer:
        """Learn a rotation of the sample's principal axes that minimises quantisation error."""
        centre = sample.mean(axis=0)
        max_norm = float(np.linalg.norm(sample - centre, axis=1).max())
        augmented = _augment_to_norm(sample - centre, max_norm)
        principal_axes = np.linalg.eigh(augmented.T @ augmented).eigenvectors[
            :, -CODE_BITS:
        ]
        random_rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(CODE_BITS, CODE_BITS))
        ).Q
        rotation = principal_axes @ random_rotation[: principal_axes.shape[1]]
        for _ in range(ITQ_ITERATIONS):
            signs = np.where(augmented @ rotation > 0, 1.0, -1.0)
            u, _, vt = np.linalg.svd(augmented.T @ signs, full_matrices=False)
            rotation = u @ vt
        return cls(centre, max_norm, rotation)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors as binary codes for indexing."""
        return _pack_sign_bits(
            _augment_to_norm(vectors - self.centre, self.length) @ self.rotation
        )

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Encode query vectors as binary codes for searching."""
        return _pack_sign_bits(queries @ self.rotation[:-1])


def substring_radii(radius: int) -> list[int]:
    """Return per-substring search radii; any code within `radius` satisfies at least one of them.

    If radius = m * s + a for m substrings, the code differs in at most s bits of one of the first
    a + 1 substrings, or in fewer than s bits of one of the others.
    """
    base_radius, remainder = divmod(radius, NUM_SUBSTRINGS)
    return [base_radius - (index > remainder) for index in range(NUM_SUBSTRINGS)]


@cache
def flips(width: int, most: int) -> np.ndarray:
    """Return all `width`-bit masks with at most `most` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)).astype(int) <= most)


class SubstringTable:
    """A hash table of codes keyed by one substring, whose first `prefix_bits` they all share."""

    def __init__(
        self, codes: np.ndarray, substring_index: int, prefix_bits: int = 0
    ) -> None:
        self._codes = codes
        self._number = substring_index
        self._width = SUBSTRING_BITS - prefix_bits
        prefixes, keys = np.divmod(
            _extract_substring(codes, substring_index), 1 << self._width
        )
        bucket_sizes = np.bincount(keys, minlength=1 << self._width)
        self._prefix = prefixes[0]
        self._rows = RaggedArray.of_lengths(keys.argsort(), bucket_sizes).to_binary()
        self._used_keys = np.flatnonzero(bucket_sizes).astype(np.uint32)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the row indices of codes within `radius` that no earlier substring matches."""
        radii = substring_radii(radius)
        prefix, key = divmod(
            int(_extract_substring(code, self._number)), 1 << self._width
        )
        probe_keys = self._keys_near(
            key, radii[self._number] - (prefix ^ self._prefix).bit_count()
        )
        candidate_rows = RaggedArray.of_bytes(
            self._rows.take(probe_keys), np.int64
        ).values
        diff_bits = self._codes.take(candidate_rows) ^ code
        is_match = np.bitwise_count(diff_bits) <= radius
        for earlier_index in range(self._number):
            substring_mask = np.uint64(
                ((1 << SUBSTRING_BITS) - 1) << earlier_index * SUBSTRING_BITS
            )
            is_match &= (
                np.bitwise_count(diff_bits & substring_mask) > radii[earlier_index]
            )
        return candidate_rows.compress(is_match)

    def _keys_near(self, key: int, most: int) -> np.ndarray:
        """Return the keys to probe, within Hamming distance `most` of `key`.

        Testing an occupied key is far cheaper than probing an empty bucket.
        """
        masks = flips(self._width, most)
        if len(masks) * TESTS_PER_PROBE < len(self._used_keys):
            return key ^ masks
        return self._used_keys.compress(np.bitwise_count(self._used_keys ^ key) <= most)


def _augment_to_norm(centred: np.ndarray, target_norm: float) -> np.ndarray:
    squared_residual = np.maximum(
        target_norm**2 - np.einsum("ij,ij->i", centred, centred), 0
    )
    return np.column_stack([centred, np.sqrt(squared_residual)])


def _pack_sign_bits(rotated: np.ndarray) -> np.ndarray:
    return np.packbits((rotated > 0).ravel()).view(np.uint64)


def _extract_substring(codes: np.ndarray, index: int) -> np.ndarray:
    return ((codes >> index * SUBSTRING_BITS) & ((1 << SUBSTRING_BITS) - 1)).astype(
        np.int64
    )
