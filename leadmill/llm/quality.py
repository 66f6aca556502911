"""Score document quality with an additive model over surface statistics of the full text."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from leadmill.llm.additive_model import AdditiveModel
from leadmill.llm.ragged import RaggedArray, mark_run_starts, find_runs
from leadmill.llm.selection import sample_labelled_docs
from leadmill.llm.tasks import (
    map_column,
    slice_batches,
    repartition_if_small,
    get_text_sizes,
    sanitized_text,
)
from leadmill.llm.words import in_rows_of, split_words

MAX_TRAINING_ROWS = 50_000

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (
    *BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "top_word",
    "distinct_word_pairs",
    "doubled_words",
    "distinct_lines",
)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a quality model on at most `max_rows` of `labels` (doc_id, label), where 1 means good.

    Only the `FEATURES` of the sampled documents are collected to the driver, not their texts. Null
    labels are ignored. With no labels, the model scores every text 0.5.
    """
    features = map_column(
        docs.sparkSession, _extract_feature_batches, sanitized_text(), "array<double>"
    )
    sample_df = repartition_if_small(sample_labelled_docs(docs, labels, max_rows))
    training_df = sample_df.select(
        "doc_id", "label", features.alias("features")
    ).distinct()
    table = training_df.toArrow().sort_by("doc_id")
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(feature_matrix, table["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a `quality` column with the probability that the full text is good.

    A null text is scored as an empty one, whose features are all 0. Identical texts get identical
    scores. All rows and columns are preserved, except that an existing `quality` column is
    replaced. Empty input produces empty output.
    """
    scores = map_column(
        docs.sparkSession, partial(_score_batches, model), sanitized_text(), "double"
    )
    return repartition_if_small(docs).withColumn("quality", scores)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All except `words` and `word_length` are ratios."""
    features = {**_compute_byte_ratios(texts), **_compute_word_statistics(texts)}
    lines = _dictionary_encode(pc.split_pattern(texts, "\n"))
    features["distinct_lines"] = _mean_per_item(
        _count_values_per_row(lines).lengths(), lines
    ) * (get_text_sizes(texts) > 0)
    return np.column_stack([features[name] for name in FEATURES])


def _extract_feature_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in slice_batches(batches):
        row_lengths = np.full(len(texts), len(FEATURES))
        yield RaggedArray.of_lengths(
            extract_text_features(texts).ravel(), row_lengths
        ).to_lists()


def _score_batches(
    model: AdditiveModel, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    return (
        pa.array(model.probabilities(extract_text_features(texts)))
        for texts in slice_batches(batches)
    )


def _compute_byte_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    utf8 = RaggedArray.of_bytes(texts)
    n_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_index, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_index
    bin_indices = np.repeat(np.arange(len(texts)) * n_classes, utf8.lengths())
    bin_indices += byte_to_class[utf8.values]
    counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return {
        name: _mean_per_item(column, utf8)
        for name, column in zip(BYTE_CLASSES, counts.T)
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    word_lists = split_words(texts)
    words = _dictionary_encode(word_lists)
    word_lengths = get_text_sizes(word_lists.flatten())
    has_previous = ~mark_run_starts(words.owners())
    previous_words = np.roll(words.values, 1)
    bigrams = words.with_values(
        previous_words * len(word_lengths) + words.values
    ).where(has_previous)
    word_counts = _count_values_per_row(words)
    max_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_counts, word_counts.owners(), word_counts.values)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _mean_per_item(words.with_values(values).sums(), words)

    return {
        "words": words.lengths(),
        "word_length": mean_per_word(word_lengths),
        "short_words": mean_per_word(word_lengths <= 3),
        "long_words": mean_per_word(word_lengths > 20),
        "distinct_words": _mean_per_item(word_counts.lengths(), words),
        "top_word": _mean_per_item(max_counts, words),
        "distinct_word_pairs": _mean_per_item(
            _count_values_per_row(bigrams).lengths(), bigrams
        ),
        "doubled_words": mean_per_word(has_previous & (previous_words == words.values)),
    }


def _dictionary_encode(lists: pa.Array) -> RaggedArray:
    indices = lists.flatten().dictionary_encode().indices.to_numpy()
    return in_rows_of(lists, indices.astype(np.int64))


def _count_values_per_row(items: RaggedArray) -> RaggedArray:
    """Count the occurrences of each distinct value within each row."""
    stride = items.values.max(initial=0) + 1
    starts, counts = find_runs(np.sort(items.owners() * stride + items.values))
    return RaggedArray(counts, starts.searchsorted(items.offsets))


def _mean_per_item(totals: np.ndarray, items: RaggedArray) -> np.ndarray:
    return totals / np.maximum(items.lengths(), 1)
