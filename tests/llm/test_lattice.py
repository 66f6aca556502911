"""Tests for Viterbi decoding against exhaustive search. The words and noise are synthetic."""

import random
from collections import Counter
from math import inf, log
from time import process_time

import numpy as np
import pyarrow as pa
import pytest

from leadmill.llm import lattice
from leadmill.llm.lattice import HOMOGLYPHS, GramCounts, Lattices, extract_word_grams

WORDS = "lilo sol solo loss oil silo lois soil ill is so so loose éso".split()
NGRAM_COUNTS = Counter(
    f" {word} "[start:end]
    for word in WORDS
    for end in range(2, len(word) + 3)
    for start in range(max(end - 5, 0), end + 1)
)


def decode(spans):
    counts = GramCounts(
        *np.unique(extract_word_grams(pa.array(WORDS))[0], return_counts=True)
    )
    return (
        Lattices(pa.array(spans, pa.string()))
        .decode(lambda grams, _: counts[grams])
        .to_pylist()
    )


def surprisal(prefix, letter):
    context = prefix[prefix.rindex(" ") :][-4:]
    probability = lattice.UNSEEN_CHAR_PROBABILITY
    for suffix in (context[start:] for start in range(len(context), -1, -1)):
        if NGRAM_COUNTS[suffix]:
            relative_frequency = NGRAM_COUNTS[suffix + letter] / NGRAM_COUNTS[suffix]
            probability += lattice.INTERPOLATION_WEIGHT * (
                relative_frequency - probability
            )
    return -log(probability)


def enumerate_decodings(span):
    """Map every possible decoding of a span to its minimum cost."""
    costs = {" ": 0.0}
    for pos, char in enumerate(span + "\n"):
        contexts = span[max(pos - 2, 0) : pos], span[pos + 1 : pos + 3]
        is_elongated = 3 * char in char.join(contexts)
        repeat_cost = lattice.ELONGATION_COST if is_elongated else lattice.DOUBLING_COST
        is_chunked = any(
            len(context) == 2 and context.isalnum() for context in contexts
        )
        spacing_cost = lattice.CHUNKING_COST if is_chunked else lattice.SPACING_COST
        deletion_cost = {" ": spacing_cost, "\n": inf}.get(char, lattice.SEPARATOR_COST)
        emission_costs = dict.fromkeys(HOMOGLYPHS.get(char, ""), lattice.HOMOGLYPH_COST)
        emission_costs[char if char.isalnum() else " "] = 0.0
        paths = (
            []
            if char.isalnum()
            else [(costs[text] + deletion_cost, text) for text in costs]
        )
        for text, cost in costs.items():
            for letter, emission_cost in emission_costs.items():
                if text.endswith(letter) and not letter.isdigit():
                    paths.append((cost + repeat_cost * letter.isalpha(), text))
                if text[-1] + letter != "  ":
                    paths.append(
                        (cost + emission_cost + surprisal(text, letter), text + letter)
                    )
        costs = {text: cost for cost, text in sorted(paths, reverse=True)}
    return {text[1:]: cost for text, cost in costs.items()}


def make_noisy_texts(seed, count, max_length):
    rng = random.Random(seed)
    lengths = [rng.randint(1, max_length) for _ in range(count)]
    return ["".join(rng.choices("llooissé1!0$.- ", k=length)) for length in lengths]


def test_decode_returns_minimum_cost_decoding():
    spans = [
        span for span in make_noisy_texts(0, 1200, 9) if not span.strip(".-").isdigit()
    ]
    spans += ["s0lisolisoll1", "llosilosiloo", "l" + "." * 12 + "oss"]
    for span, decoded in zip(spans, decode(spans), strict=True):
        costs = enumerate_decodings(span)
        assert costs[decoded] == pytest.approx(min(costs.values())), span


def test_decoding_is_independent_of_batching(monkeypatch):
    spans = ["", *make_noisy_texts(1, 150, 40), "1984", "...", "\x00"]
    batched = decode(spans)
    monkeypatch.setattr(lattice, "GROUP_CHARACTERS", 7)
    assert batched == [decode([span])[0] for span in spans]
    assert batched[-3:] == ["1984 ", "", ""] and decode([]) == []


def test_truncating_long_runs_preserves_decoding(monkeypatch):
    spans = [f"lo{char * 1300}so" for char in "s$!.1"] + [""] * 1300
    with_truncation = decode(spans)
    monkeypatch.setattr(lattice, "TELLING_RUN", 10**9)
    assert with_truncation == decode(spans)


def test_very_long_spans_are_decoded_in_chunks():
    start = process_time()
    assert decode(["o" * 3_000_000]) == decode(["ooooo"])
    assert len(decode(["s0ilsoli" * 100_000])[0]) > 700_000
    assert process_time() - start < 20
