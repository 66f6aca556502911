"""Count tokens under a unigram vocabulary without materialising them.

An Aho-Corasick automaton finds the pieces that occur in a word, and a Viterbi pass tracks only
the best score and its piece count. The rules match those of a unigram tokenizer:

- ties between paths go to the one with the longest last piece;
- an out-of-vocabulary character scores 10 below the lowest-scoring piece;
- with byte fallback it counts as one token per UTF-8 byte; otherwise a run of them counts as one.

Scores are summed in double precision, as in the Unigram model of the tokenizers library.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from leadmill.llm.ragged import RaggedArray
from leadmill.llm.tasks import (
    map_column,
    repartition_if_small,
    read_tokenizer_file,
    sanitized_text,
)
from leadmill.llm.words import CachedWordEncoder, split_before_marks, iter_items

SPACE = "\u2581"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `n_tokens`: the number of pieces in the best unigram segmentation of each full text.

    `model_path` is a SentencePiece model that supplies the normaliser, pieces and scores; it is
    treated as a unigram model regardless of how it was trained. A null or empty text has 0 tokens,
    and special token strings are treated as ordinary text. All rows (including duplicates) and
    columns are preserved; an existing `n_tokens` is replaced. Empty input gives an empty result.
    """
    counter = UnigramCounter(read_tokenizer_file(model_path, "piece_bpe_32k.model"))
    counts = map_column(
        docs.sparkSession, counter.count_batches, sanitized_text(), "long"
    )
    return repartition_if_small(docs).withColumn("n_tokens", counts)


class UnigramCounter:
    """Counts tokens using the vocabulary of a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = any(map(processor.is_byte, piece_ids))
        # Words can be segmented independently unless a piece can span a word boundary.
        self._words_are_independent = SPACE in scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        self._translator = CachedWordEncoder(self._split, self._count_words)

    def count_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token count of each text, as one array per slice."""
        for _, counts in self._translator.apply(batches):
            yield pa.array(counts.sums())

    def _split(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            [self._model.normalize(text) for text in iter_items(texts)], pa.string()
        )
        utf8 = RaggedArray.of_bytes(normalized)
        data, (first, second, third) = utf8.values, SPACE.encode()
        is_word_start = np.zeros(len(data), bool)
        if self._words_are_independent:
            is_word_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_word_start[3:] &= ~is_word_start[:-3]
        return split_before_marks(utf8, is_word_start)

    def _count_words(self, words: pa.Array) -> RaggedArray:
        counts = np.fromiter(map(self._count, iter_items(words)), np.int32, len(words))
        return RaggedArray(counts, np.arange(len(words) + 1))

    def _count(self, word: str) -> int:
        # Matches are ordered by end position, longest first, so ties go to the longest last piece.
        matches = self._pieces.iter(word)
        if not self._alphabet.issuperset(word):
            matches = sorted(
                [*matches, *self._unknown_matches(word)], key=itemgetter(0)
            )
        # Entry i describes the best path ending at character i; the last entry is the empty path.
        scores = [-inf] * len(word) + [0.0]
        counts = [0] * len(scores)
        ends_unknown = [False] * len(scores)
        for end, (length, score, n_pieces) in matches:
            prev_end = end - length
            score += scores[prev_end]
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[prev_end] + (
                    n_pieces or not ends_unknown[prev_end]
                )
                ends_unknown[end] = not n_pieces
        return counts[len(word) - 1]

    def _unknown_matches(
        self, word: str
    ) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield matches for unknown characters; a count of 0 fuses adjacent ones into one token."""
        for end, character in enumerate(word):
            if character not in self._alphabet:
                n_pieces = len(character.encode()) if self._byte_fallback else 0
                yield end, (1, self._unknown_score, n_pieces)
