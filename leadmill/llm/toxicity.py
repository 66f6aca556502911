"""Toxicity scoring that is robust to obfuscated text.

Texts are first restored by `deobfuscation`. Words and word stems that are significantly more common
in toxic documents form a learned lexicon, and a logistic regression scores features of the matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from leadmill.llm.additive_model import sigmoid
from leadmill.llm.deobfuscation import (
    CORRECTIONS_COLUMN,
    CharacterModel,
    map_restored,
    restore_texts,
)
from leadmill.llm.ragged import RaggedArray, mark_run_starts
from leadmill.llm.selection import sample_labelled_docs
from leadmill.llm.tasks import (
    repartition_and_filter,
    map_batches,
    map_column,
    slice_batches,
    repartition_if_small,
)
from leadmill.llm.words import iter_items, in_rows_of, split_words
from leadmill.sources.files import materialize

TOXICITY_THRESHOLD = 0.5
MAX_TRAINING_ROWS = 30_000
STEM_LENGTHS = (4, 5, 6, 7)
NUM_FINGERPRINTS = 3
TERM_COUNT_SCHEMA = "term string, toxic long, clean long"

# A term is significant if it is at least MIN_LIFT times more common in toxic text, and its
# log-likelihood ratio against chance is at least MIN_SIGNIFICANCE.
MIN_LIFT = 8.0
MIN_SIGNIFICANCE = 11.0

EVIDENCE_FEATURES = ("any", "total", "distinct", "strongest", "density", "length")
RIDGE = 0.1


@dataclass(frozen=True)
class Lexicon:
    """Terms with their document frequencies in toxic and in clean documents.

    A term is either a whole word followed by a space, or a stem. `toxic_share` is the fraction of
    a term's documents expected to be toxic by chance.
    """

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    @cached_property
    def weights(self) -> np.ndarray:
        """Each term's log lift, or 0 if not significant, plus a trailing 0 for unknown terms."""
        share = self.toxic_share
        total = np.maximum(self.toxic + self.clean, 1)
        significance = sum(
            observed * np.log(np.maximum(observed, 1) / (total * expected_share))
            for observed, expected_share in (
                (self.toxic, share),
                (self.clean, 1 - share),
            )
        )
        lift = np.maximum(self.toxic, 1) / share / ((self.clean + 1) / (1 - share))
        is_significant = (lift >= min(MIN_LIFT, 1 / share)) & (
            significance >= MIN_SIGNIFICANCE
        )
        return np.append(np.log(lift) * is_significant, 0)

    def without_one(self, label: int) -> Lexicon:
        """Return the leave-one-out lexicon for a training document with the given label."""
        toxic, clean = np.maximum([self.toxic - label, self.clean - (1 - label)], 0)
        return replace(self, toxic=toxic, clean=clean)

    def evidence(self, restored: pa.Array) -> np.ndarray:
        """Return `EVIDENCE_FEATURES` for each restored text, all 0 if no term is significant."""
        vocabulary, word_ids = _dictionary_encode_words(restored)
        term_indices = [
            pc.index_in(terms, self.terms).fill_null(-1)
            for terms in _extract_terms(vocabulary)
        ]
        weights = np.max(
            [self.weights[indices.to_numpy()] for indices in term_indices], axis=0
        )
        hits = word_ids.where(weights[word_ids.values] > 0)
        distinct_hits = _distinct_per_row(hits)
        total_weight = hits.with_values(weights[hits.values]).sums()
        max_weight = np.zeros(len(restored))
        np.maximum.at(max_weight, hits.owners(), weights[hits.values])
        n_words = np.maximum(word_ids.lengths(), 1)
        return np.column_stack(
            [
                total_weight > 0,
                np.log1p(total_weight),
                np.log1p(
                    distinct_hits.with_values(weights[distinct_hits.values]).sums()
                ),
                max_weight,
                np.log1p(100 * total_weight / n_words),
                np.log(n_words) * (total_weight > 0),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The model fitted by `fit_toxicity`. The first coefficient is the intercept."""

    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit the character model on all `docs`, and the classifier on at most `max_rows` of `labels`.

    `labels` is (doc_id, label), where 1 means toxic. Null labels are ignored. With no labels,
    every text scores below 0.5. The lexicon contains every significant term in the sampled rows.
    """
    char_model = CharacterModel.fit(docs)
    restored = restore_texts(sample_labelled_docs(docs, labels, max_rows), char_model)
    sample = _deduplicate_sample(
        materialize(restored.selectExpr("doc_id", "label", "restored AS text"))
    )
    lexicon = _fit_lexicon(sample)
    feature_fn = partial(_compute_training_evidence, lexicon)
    features_df = map_batches(
        sample, feature_fn, "doc_id long, label int, evidence array<double>"
    ).distinct()
    table = features_df.toArrow().sort_by("doc_id")
    features = (
        table["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(EVIDENCE_FEATURES))
    )
    char_model = replace(char_model, sought=tuple(iter_items(lexicon.terms)))
    return ToxicityModel(
        char_model, lexicon, _fit_logistic(features, table["label"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`: the probability that each full text is toxic.

    A null or empty text scores the same as any text with no toxic terms, and identical texts get
    identical scores. All rows and columns are preserved; an existing `toxicity` is replaced.
    Empty input gives an empty result.
    """
    df, scores = _compute_scores(docs, model)
    return (
        repartition_if_small(df).withColumn("toxicity", scores).drop(CORRECTIONS_COLUMN)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, unchanged."""
    df, scores = _compute_scores(docs, model)
    return repartition_and_filter(df, scores < threshold).drop(CORRECTIONS_COLUMN)


def _compute_scores(docs: DataFrame, model: ToxicityModel) -> tuple[DataFrame, Column]:
    score_fn = partial(_score_batches, model.lexicon, model.coefficients)
    return map_restored(docs, model.characters, score_fn, "double")


def _score_batches(
    lexicon: Lexicon, coefficients: np.ndarray, batches: Iterable[pa.Array]
) -> Iterator[pa.Array]:
    for restored in batches:
        weighted_features = lexicon.evidence(restored) * coefficients[1:]
        yield pa.array(sigmoid(coefficients[0] + weighted_features.sum(axis=1)))


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    word_lists = split_words(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return encoded.dictionary, in_rows_of(word_lists, encoded.indices.to_numpy())


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the whole-word terms, then one array per stem length. Shorter words are used whole."""
    whole_words = pc.binary_join_element_wise(words, "", " ")
    return [
        whole_words,
        *(pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS),
    ]


def _distinct_per_row(ids: RaggedArray) -> RaggedArray:
    keys = np.sort((ids.owners() << 32) | ids.values)
    return ids.with_values(keys.astype(np.int32)).where(mark_run_starts(keys))


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop most near-duplicates, which would otherwise make their rare words look significant."""
    sample = sample.withColumn("doc_id", F.col("doc_id").cast("long"))
    fingerprints = map_column(
        sample.sparkSession, _fingerprint_batches, F.col("text"), "array<long>"
    )
    fingerprinted = sample.select(
        "doc_id", "label", F.explode_outer(fingerprints).alias("print")
    )
    fingerprinted = materialize(fingerprinted)
    min_ids = fingerprinted.groupBy("print", "label").agg(
        F.min("doc_id").alias("first")
    )
    duplicates = fingerprinted.join(min_ids, ["print", "label"]).where(
        F.col("doc_id") > F.col("first")
    )
    # Safe to broadcast: at most one row per document in the sample.
    return sample.join(
        F.broadcast(duplicates.select("doc_id").distinct()), "doc_id", "left_anti"
    )


def _fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield MinHash-style fingerprints for each text, likely to collide only on near-duplicates."""

    def compute_fingerprints(text: str) -> list[int]:
        words = text.split()
        shingles = map(" ".join, zip(words, words[1:], words[2:]))
        hashes = np.unique(np.fromiter(map(xxh32_intdigest, shingles), np.int64))
        bands = [
            hashes[hashes % NUM_FINGERPRINTS == band][:3]
            for band in range(NUM_FINGERPRINTS)
        ]
        return [int(band.sum()) for band in bands if len(band) == 3]

    for texts in slice_batches(batches):
        yield pa.array(
            map(compute_fingerprints, iter_items(texts)), pa.list_(pa.int64())
        )


def _fit_lexicon(sample: DataFrame) -> Lexicon:
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("toxic", "clean")
    ]
    term_counts = map_batches(sample, _count_terms, TERM_COUNT_SCHEMA)
    term_counts = materialize(term_counts.groupBy("term").agg(*sum_exprs))
    toxic, clean = term_counts.agg(*sum_exprs).first()
    share = (toxic + 1) / (toxic + clean + 2)
    significant_terms = map_batches(
        term_counts, partial(_select_significant_terms, share), TERM_COUNT_SCHEMA
    )
    table = significant_terms.toArrow().sort_by("term")
    columns = (table[name].to_numpy() for name in ("toxic", "clean"))
    return Lexicon(table["term"].combine_chunks(), *columns, share)


def _select_significant_terms(
    share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep terms that are significant, or would be if one clean document were left out."""
    for batch in batches:
        candidates = Lexicon(
            batch["term"], batch["toxic"].to_numpy(), batch["clean"].to_numpy(), share
        )
        yield batch.filter(
            (candidates.toxic > 1) & (candidates.without_one(0).weights[:-1] > 0)
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches):
        vocabulary, word_ids = _dictionary_encode_words(docs["text"])
        term_arrays = _extract_terms(vocabulary)
        terms = pa.concat_arrays(term_arrays).dictionary_encode()
        term_ids = (
            terms.indices.to_numpy()
            .reshape(len(term_arrays), len(vocabulary))
            .T.ravel()
        )
        terms_by_word = RaggedArray.of_lengths(
            term_ids, np.full(len(vocabulary), len(term_arrays))
        )
        terms_by_doc = _distinct_per_row(
            terms_by_word.expand(_distinct_per_row(word_ids))
        )
        is_toxic = np.repeat(docs["label"].to_numpy() == 1, terms_by_doc.lengths())
        toxic, clean = (
            np.bincount(terms_by_doc.values[mask], minlength=len(terms.dictionary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": terms.dictionary, "toxic": toxic, "clean": clean}
        )


def _compute_training_evidence(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    leave_one_out_lexicons = [lexicon.without_one(label) for label in (0, 1)]
    for batch in slice_batches(batches):
        for label, label_lexicon in enumerate(leave_one_out_lexicons):
            docs = batch.filter(pc.equal(batch["label"], label))
            features = pa.array(
                list(label_lexicon.evidence(docs["text"])), pa.list_(pa.float64())
            )
            yield docs.select(["doc_id", "label"]).append_column("evidence", features)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by damped Newton steps, adding one empty clean example."""
    design_matrix = np.pad(
        np.pad(features, ((0, 1), (0, 0))), ((0, 0), (1, 0)), constant_values=1
    )
    labels = np.append(labels, 0)

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design_matrix @ coefficients
        penalty = RIDGE / 2 * coefficients @ coefficients
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum() + penalty

    coefficients = np.zeros(design_matrix.shape[1])
    while True:
        predicted = sigmoid(design_matrix @ coefficients)
        gradient = design_matrix.T @ (labels - predicted) - RIDGE * coefficients
        hessian = (
            design_matrix.T * predicted * (1 - predicted)
        ) @ design_matrix + RIDGE * np.eye(design_matrix.shape[1])
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            return coefficients
        while loss(coefficients + step) > loss(coefficients):
            step /= 2
        coefficients = coefficients + step
