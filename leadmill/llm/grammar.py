"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000), with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from leadmill.llm.ragged import mark_leftmost_disjoint, find_runs

# Storing a rule costs about three symbols, so it only saves space with four or more uses.
MIN_PAIR_FREQUENCY = 4

# Fields: magic bytes, terminal count, rule count, sequence length and maximum expansion length.
HEADER = struct.Struct("<4sIIII")
MAGIC = b"RPG1"


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar in which symbols below `terminals` are token ids.

    Symbol `terminals + i` expands to the pair `rules[i]`, and recursively to `lengths[i]` ids.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Repeatedly replace frequent pairs with new symbols until no new rule would save space.

        Each pass replaces many pairs at once. When two overlap, the more frequent one takes
        priority, as it would if pairs were replaced one at a time.
        """
        sequence = ids.astype(np.uint32)
        terminals = int(sequence.max(initial=0)) + 1
        rules = [np.empty((0, 2), np.uint32)]
        lengths = np.ones(terminals, np.uint32)
        # An infrequent pair never becomes frequent, so only frequent and new pairs are recounted.
        candidates = np.arange(len(sequence) - 1)
        while len(candidates):
            ranks, sample_positions = _rank_pairs(sequence, candidates, len(lengths))
            selected_positions = _select_non_overlapping_pairs(ranks)
            selected_ranks = ranks[selected_positions].astype(np.intp)
            is_frequent = (
                np.bincount(selected_ranks, minlength=len(sample_positions) + 1)
                >= MIN_PAIR_FREQUENCY
            )
            if not is_frequent.any():
                break
            rules.append(sequence[sample_positions[is_frequent[1:], None] + [0, 1]])
            symbols = (len(lengths) - 1 + np.cumsum(is_frequent)).astype(np.uint32)
            lengths = np.append(
                lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)
            )
            frequent_indices = np.flatnonzero(is_frequent[selected_ranks])
            replaced = selected_positions[frequent_indices]
            sequence[replaced] = symbols[selected_ranks[frequent_indices]]
            recount_mask = ranks > 0
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[replaced + 1] = False
            recount_mask[:-2] |= ~keep_mask[2:]
            # A boolean mask is faster for long runs, and integer indexing is faster for short ones.
            indexer = (
                keep_mask
                if 20 * len(replaced) < len(sequence)
                else np.flatnonzero(keep_mask)
            )
            sequence = sequence[indexer]
            candidates = np.flatnonzero(recount_mask[indexer][:-1])
        return cls(terminals, np.concatenate(rules), lengths[terminals:], sequence)

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in [`start`, `stop`), expanding only the symbols that cover that range."""
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        offsets = np.concatenate([[0], np.cumsum(lengths[self.sequence])])
        first = offsets.searchsorted(start, "right") - 1
        last = offsets.searchsorted(stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], np.uint32)
        while len(symbols):
            # Each nonterminal is overwritten by its left child in the next iteration.
            ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols[nonterminal_indices] - self.terminals, axis=0
            ).T
            positions = positions[nonterminal_indices]
            positions = np.concatenate([positions, positions + lengths[left]])
            symbols = np.concatenate([left, right])
        return ids[start - offsets[first] : stop - offsets[first]]

    def to_bytes(self) -> bytes:
        """Serialize as `HEADER` followed by the bit-packed rules, sequence and lengths."""
        max_length = int(self.lengths.max(initial=0))
        header = HEADER.pack(
            MAGIC, self.terminals, len(self.rules), len(self.sequence), max_length
        )
        symbols = np.concatenate([self.rules.ravel(), self.sequence])
        max_symbol = self.terminals + len(self.rules) - 1
        return (
            header
            + _pack_integers(symbols, max_symbol)
            + _pack_integers(self.lengths, max_length)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        """Deserialize a grammar written by `to_bytes`."""
        magic, terminals, n_rules, n_symbols, max_length = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("Not a grammar of token ids")
        payload = np.frombuffer(data, np.uint8)[HEADER.size :]
        symbols, payload = _unpack_integers(
            payload, 2 * n_rules + n_symbols, terminals + n_rules - 1
        )
        lengths, _ = _unpack_integers(payload, n_rules, max_length)
        rules, sequence = np.split(symbols, [2 * n_rules])
        return cls(terminals, rules.reshape(-1, 2), lengths, sequence)


def _rank_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rank the frequent pairs at `positions` by ascending frequency, starting at 1.

    Returns the rank at each sequence position (0 if unranked) and one sample position per rank.
    """
    pairs = sequence[positions].astype(np.int64)
    pairs *= n_symbols
    pairs += sequence[1:][positions]
    # Pack the pair and its position into one integer, since a plain sort groups them fastest.
    position_bits = len(sequence).bit_length()
    if n_symbols**2 >> (63 - position_bits):
        pairs = np.unique(pairs, return_inverse=True)[1]
    pairs <<= position_bits
    pairs |= positions
    pairs.sort()
    positions = pairs & ((1 << position_bits) - 1)
    pairs >>= position_bits
    starts, counts = find_runs(pairs)
    frequent = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    # Break ties by hash; otherwise a repeated passage would shrink by only one pair per pass.
    order = np.argsort((counts[frequent] << 32) | (frequent * 0x9E3779B1 & 0xFFFFFFFF))
    pair_ranks = np.zeros(len(counts), np.int32)
    ranks = np.zeros(len(sequence), np.int32)
    pair_ranks[frequent[order]] = np.arange(1, len(order) + 1)
    ranks[positions] = np.repeat(pair_ranks, counts)
    return ranks, positions[starts[frequent[order]]]


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of ranked pairs that are not outranked by an overlapping pair.

    In a run of equal ranks, every second pair is selected.
    """
    current_ranks, next_ranks = ranks[:-1], ranks[1:]
    is_selected = mark_leftmost_disjoint(
        (current_ranks == next_ranks) & (current_ranks > 0)
    ) & (ranks > 0)
    is_selected[:-1] &= current_ranks >= next_ranks
    is_selected[1:] &= next_ranks >= current_ranks
    return np.flatnonzero(is_selected)


def _pack_integers(values: np.ndarray, max_value: int) -> bytes:
    """Pack integers as byte planes, least significant first, then bit planes for leftover bits."""
    bit_width = max_value.bit_length()
    planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, bit_width - 7, 8)
    ]
    planes += [
        np.packbits(values & (1 << shift) > 0)
        for shift in range(bit_width - bit_width % 8, bit_width)
    ]
    return b"".join(plane.tobytes() for plane in planes)


def _unpack_integers(
    data: np.ndarray, count: int, max_value: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_width = max_value.bit_length()
    values = np.zeros(count, np.uint32)
    for shift in range(0, bit_width - 7, 8):
        plane, data = np.split(data, [count])
        values |= plane.astype(np.uint32) << shift
    for shift in range(bit_width - bit_width % 8, bit_width):
        plane, data = np.split(data, [(count + 7) // 8])
        values |= np.unpackbits(plane, count=count).astype(np.uint32) << shift
    return values, data
