"""Exact Viterbi decoding of character lattices, vectorised across many spans.

Obfuscated text replaces letters with homoglyphs, repeats them or inserts separators between them.
Each character therefore has several candidate readings, each with a cost, and an interpolated
n-gram model scores the letters. All costs are negative natural logarithms of probabilities.

All paths converge one context length after an ambiguous character, so a span splits into
independent segments. The segments of all spans are decoded in lockstep, one character at a time,
keeping the lowest-cost path for each context. An n-gram is identified by a 64-bit hash of its
characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from string import punctuation
from unicodedata import category

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leadmill.llm.ragged import RaggedArray, mark_run_starts, find_runs

# Leetspeak digits and symbols, mapped to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
IGNORED_PUNCTUATION = "".join(
    symbol for symbol in punctuation if symbol not in HOMOGLYPHS
)

HOMOGLYPH_COST = 2.0
SEPARATOR_COST = 1.5
SPACING_COST = 0.3
CHUNKING_COST = 5.0
DOUBLING_COST = 5.0
ELONGATION_COST = 0.3

NGRAM_ORDER = 5
INTERPOLATION_WEIGHT = 0.85
UNSEEN_CHAR_PROBABILITY = 1e-4

# With these costs, truncating a run of one letter or symbol to this length doesn't change the result.
TELLING_RUN = 1000

# Segments are decoded in batches of about this many characters to bound the paths held in memory.
GROUP_CHARACTERS = 1 << 15

SIGN, LETTER, MARK_OR_DIGIT = range(3)
DROPPED, END, BREAK = 0, ord("\n"), ord(" ")
NO_GRAM, EMPTY_GRAM = 0, 1

# Takes rows of n-gram hashes and the span index of each row, and returns the n-gram counts.
type Counts = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GramCounts:
    """Lookup table of occurrence counts for distinct n-grams."""

    grams: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.grams)

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        index, counts = self._table
        return counts[index.get_indexer(grams.ravel())].reshape(grams.shape)

    @cached_property
    def _table(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(self.grams), np.append(self.counts, 0)


class Lattices:
    """Candidate readings of lowercase spans. Purely numeric spans are not treated as leetspeak."""

    def __init__(self, spans: pa.Array) -> None:
        spans = pc.ascii_trim(spans, IGNORED_PUNCTUATION)
        chars = RaggedArray.of_code_points(
            pc.binary_join_element_wise(spans, "", chr(END))
        )
        starts, lengths = find_runs(chars.values)
        if lengths.max(initial=0) > TELLING_RUN:
            within_limit = (
                np.arange(len(chars.values)) - starts.repeat(lengths) < TELLING_RUN
            )
            chars = chars.where(
                within_limit | (_classify_code_points(chars.values) == MARK_OR_DIGIT)
            )
        self._typed = chars
        self._owners = chars.owners()
        code_points = chars.values
        kinds = _classify_code_points(code_points)
        is_repeat = (kinds == LETTER) & ~mark_run_starts(code_points)
        is_number = pc.utf8_is_decimal(spans).to_numpy(zero_copy_only=False)
        is_embedded_digit = (
            (code_points >= ord("0"))
            & (code_points <= ord("9"))
            & ~is_number[self._owners]
        )
        self._doubts = (kinds == SIGN) | is_repeat | is_embedded_digit

    def are_ambiguous(self) -> np.ndarray:
        """Return a mask of the spans that have more than one reading."""
        return self._typed.with_values(self._doubts).sums() > 0

    def decode(self, counts: Counts) -> pa.Array:
        """Return the most probable reading of each span as zero or more space-terminated words."""
        decoded = np.where(self._typed.values == END, BREAK, self._typed.values)
        in_segment = self._doubts.copy()
        for _ in range(NGRAM_ORDER - 1):
            in_segment[1:] |= in_segment[:-1] & (self._typed.values[:-1] != END)
        has_next = in_segment & np.roll(in_segment, -1) & (self._typed.values != END)
        starts = np.flatnonzero(in_segment & ~np.roll(has_next, 1))
        contexts = _get_contexts_before(decoded, starts)
        for offset, size in zip(
            *find_runs(np.cumsum(in_segment)[starts] // GROUP_CHARACTERS)
        ):
            batch = slice(offset, offset + size)
            self._search(starts[batch], contexts[batch], has_next, counts, decoded)
        output = self._typed.with_values(decoded).where(decoded != DROPPED)
        is_break = output.values == BREAK
        return output.where(~(is_break & np.roll(is_break, 1))).code_points_to_strings()

    def _search(
        self,
        positions: np.ndarray,
        contexts: np.ndarray,
        has_next: np.ndarray,
        counts: Counts,
        decoded: np.ndarray,
    ) -> None:
        """Run Viterbi on the segments starting at `positions` and write the best paths to `decoded`."""
        costs, rows, backpointers = (
            np.zeros(len(positions)),
            np.arange(len(positions)),
            [],
        )
        while len(positions):
            sources, letters, contexts, step_costs = self._moves(
                positions, contexts, counts
            )
            positions, costs, context_keys = (
                positions[sources],
                costs[sources] + step_costs,
                contexts.sum(axis=1),
            )
            order = np.lexsort((costs, context_keys, positions))
            best = order[
                mark_run_starts(positions[order]) | mark_run_starts(context_keys[order])
            ]
            backpointers.append(
                np.array(
                    [positions[best], letters[best], rows[sources[best]]], np.int32
                )
            )
            rows = np.flatnonzero(has_next[positions[best]])
            positions, contexts, costs = (
                arr[best[rows]] for arr in (positions + 1, contexts, costs)
            )
        for positions, letters, prev_rows in reversed(backpointers):
            rows = np.append(rows, np.flatnonzero(~has_next[positions]))
            decoded[positions[rows]] = letters[rows]
            rows = prev_rows[rows]

    def _moves(
        self, positions: np.ndarray, contexts: np.ndarray, counts: Counts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return all transitions from the given paths as (source path, letter, next context, cost)."""
        candidates, candidate_costs, repeat_costs = self._readings(positions)
        sources, choices = np.nonzero(candidate_costs < np.inf)
        letters = candidates[sources, choices]
        step_costs = candidate_costs[sources, choices]
        prev_contexts = contexts[sources]
        grams = _extend_grams(prev_contexts, letters)
        matches_prev = grams[:, 0] == prev_contexts[:, 1]
        emitted = np.flatnonzero(
            (letters != DROPPED) & ~(matches_prev & (letters == BREAK))
        )
        # Once all paths have converged, the cost of an unambiguous letter can't change the best path.
        is_only_path = (
            mark_run_starts(positions) & mark_run_starts(positions[::-1])[::-1]
        )
        to_score = emitted[(self._doubts[positions] | ~is_only_path)[sources[emitted]]]
        lookup_grams = np.hstack([prev_contexts[to_score], grams[to_score]])
        step_costs[to_score] += _compute_surprisals(
            counts(lookup_grams, self._owners[positions[sources[to_score]]])
        )
        next_contexts = prev_contexts.copy()
        next_contexts[emitted] = _build_context(grams[emitted], letters[emitted])
        repeats = sources[matches_prev & (character_kinds()[letters] == LETTER)]
        return (
            np.append(sources, repeats),
            np.append(letters, np.full(len(repeats), DROPPED)),
            np.vstack([next_contexts, contexts[repeats]]),
            np.append(step_costs, repeat_costs[repeats]),
        )

    def _readings(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return four candidates per character, their costs, and the cost of dropping it as a repeat."""
        window = self._typed.values.take(
            positions[:, None] + np.arange(-2, 3), mode="wrap"
        )
        chars = window[:, 2]
        in_word = character_kinds()[window] != SIGN
        is_symbol = ~in_word[:, 2]
        is_same = window == chars[:, None]
        candidates = np.full((len(positions), 4), DROPPED)
        candidates[:, 0] = np.where(is_symbol, BREAK, chars)
        candidates[:, 2:] = _build_homoglyph_table().take(chars, axis=0, mode="clip")
        costs = np.where(
            candidates == DROPPED, np.inf, [0, 0, HOMOGLYPH_COST, HOMOGLYPH_COST]
        )
        # A space next to several consecutive letters is unlikely to be an inserted separator.
        is_chunked = in_word[:, 0] & in_word[:, 1] | in_word[:, 3] & in_word[:, 4]
        space_costs = np.where(is_chunked, CHUNKING_COST, SPACING_COST)
        drop_costs = np.where(chars == BREAK, space_costs, SEPARATOR_COST)
        costs[:, 1] = np.where(is_symbol & (chars != END), drop_costs, np.inf)
        is_elongated = (
            is_same[:, 1] & (is_same[:, 0] | is_same[:, 3])
            | is_same[:, 3] & is_same[:, 4]
        )
        return candidates, costs, np.where(is_elongated, ELONGATION_COST, DOUBLING_COST)


def extract_word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each character or word end, and the word index of each.

    The empty n-gram is included.
    """
    chars = RaggedArray.of_code_points(
        pc.binary_join_element_wise(words, "", chr(BREAK))
    )
    contexts = _get_contexts_before(chars.values, np.arange(len(chars.values)))
    grams = np.hstack([contexts[:, :1], _extend_grams(contexts, chars.values)])
    rows, sizes = np.nonzero(grams != NO_GRAM)
    return grams[rows, sizes], chars.owners()[rows]


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to `SIGN`, `LETTER` or `MARK_OR_DIGIT`."""
    kinds = {"L": LETTER, "M": MARK_OR_DIGIT, "N": MARK_OR_DIGIT}
    return np.array(
        [kinds.get(category(chr(n))[0], SIGN) for n in range(0x110000)], np.uint8
    )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points, treating `END` as a mark: it has one reading and is never a repeat."""
    return np.where(code_points == END, MARK_OR_DIGIT, character_kinds()[code_points])


@cache
def _build_homoglyph_table() -> np.ndarray:
    """Map each code point to the letters it can represent. The last row covers all higher ones."""
    table = np.full((ord(max(HOMOGLYPHS)) + 2, 2), DROPPED)
    for symbol, letters in HOMOGLYPHS.items():
        table[ord(symbol), : len(letters)] = list(map(ord, letters))
    return table


def _extend_grams(grams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Extend each row of n-gram hashes by one letter."""
    hashes = (grams * 0x2545F4914F6CDD1D + letters[:, None]) * 0x5851F42D4C957F2D
    return (hashes ^ hashes >> 29) * (grams != NO_GRAM)


def _build_context(grams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Build contexts from the n-grams of the last 0 to 4 characters, back to the last word break."""
    contexts = np.full_like(grams, EMPTY_GRAM)
    contexts[:, 1:] = grams[:, :-1]
    contexts[letters == BREAK, 2:] = NO_GRAM
    return contexts


def _get_contexts_before(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the context preceding each position. Every word in `letters` must end with a break."""
    contexts = np.full((len(positions), NGRAM_ORDER), EMPTY_GRAM)
    for lag in range(NGRAM_ORDER - 1, 0, -1):
        prev_letters = letters.take(positions - lag, mode="wrap")
        contexts = _build_context(_extend_grams(contexts, prev_letters), prev_letters)
    return contexts


def _compute_surprisals(counts: np.ndarray) -> np.ndarray:
    """Compute each letter's cost under the interpolated n-gram model.

    Each row holds the counts of a context's n-grams, then of those n-grams extended by the letter.
    """
    context_counts = counts[:, :NGRAM_ORDER].T
    ngram_counts = counts[:, NGRAM_ORDER:].T
    probability = np.full(len(counts), UNSEEN_CHAR_PROBABILITY)
    for weight, estimate in zip(
        INTERPOLATION_WEIGHT * (context_counts > 0),
        ngram_counts / np.maximum(context_counts, 1),
    ):
        probability += weight * (estimate - probability)
    return -np.log(probability)
