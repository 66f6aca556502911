"""Tests for the additive model and quality classifier, evaluated on held-out rows."""

from math import exp

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadmill.llm import additive_model
from leadmill.llm.additive_model import AdditiveModel
from leadmill.llm.quality import (
    FEATURES,
    fit_quality,
    score_quality,
    extract_text_features,
)
from leadmill.llm.queries import quality_scores, read_table
from tests.llm.corpus import documents, labels, prose, make_sample_texts
from tests.support.compare import rows_of


def test_pairwise_term_captures_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    targets = (features[:, 1] * features[:, 3] > 0).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == targets[3000:])

    pairwise_model = AdditiveModel.fit(features[:3000], targets[:3000], pairs=1)
    assert (1, 3) in pairwise_model.tables and compute_accuracy(pairwise_model) > 0.93
    assert (
        compute_accuracy(AdditiveModel.fit(features[:3000], targets[:3000], pairs=0))
        < 0.6
    )


@pytest.mark.parametrize("seed", range(5))
def test_tree_matches_exhaustive_split_search(seed):
    rng = np.random.default_rng(seed)
    gradient = rng.normal(size=20)
    hessian = rng.uniform(size=20)

    def leaf_value(low, high):
        return sum(gradient[low:high]) / (sum(hessian[low:high]) + additive_model.RIDGE)

    def leaf_gain(low, high):
        return leaf_value(low, high) * sum(gradient[low:high])

    def grow_tree(low, high, depth):
        split = max(
            range(low, high), key=lambda i: leaf_gain(low, i) + leaf_gain(i, high)
        )
        if split == low or not depth:
            return [leaf_value(low, high)] * (high - low)
        return grow_tree(low, split, depth - 1) + grow_tree(split, high, depth - 1)

    assert additive_model._grow_tree(gradient, hessian) == pytest.approx(
        grow_tree(0, 20, 2)
    )


def test_probabilities_match_row_by_row_table_lookup():
    features = np.random.default_rng(1).normal(size=(600, 4)).round(1)
    model = AdditiveModel.fit(
        features[:500], (features[:500, :2].prod(axis=1) > 0.2) * 1, pairs=2
    )

    def score(row):
        bins = [
            sum(edge < value for edge in edges)
            for edges, value in zip(model.edges, row)
        ]
        log_odds = model.intercept
        for term, table in model.tables.items():
            log_odds += table[
                tuple(bins[n] * len(table) // additive_model.BINS for n in term)
            ]
        return 1 / (1 + exp(-log_odds))

    assert model.probabilities(features[500:]) == pytest.approx(
        list(map(score, features[500:]))
    )


def test_text_features_match_hand_computed_values():
    empty, spam = extract_text_features(pa.array(["", "BUY BUY now!\nBUY BUY now!"]))
    assert not empty.any()
    assert {
        name: value for name, value in zip(FEATURES, spam) if value
    } == pytest.approx(
        {
            "lower_case": 6 / 25,
            "upper_case": 12 / 25,
            "symbols": 2 / 25,
            "line_breaks": 1 / 25,
            "words": 6,
            "word_length": 20 / 6,
            "short_words": 4 / 6,
            "distinct_words": 2 / 6,
            "top_word": 4 / 6,
            "distinct_word_pairs": 3 / 5,
            "doubled_words": 2 / 6,
            "distinct_lines": 1 / 2,
        }
    )


def test_per_class_recall_on_held_out_documents(spark, sample_dumps):
    scores = quality_scores(spark, sample_dumps)
    held_out_df = scores.where("held_out").join(
        read_table(spark, sample_dumps, "labels"), "doc_id"
    )
    rows = rows_of(held_out_df, "quality", "predicted", "score")
    assert all(predicted == (score >= 0.3) for _, predicted, score in rows)
    for label in (0, 1):
        assert np.mean([row[1] == label for row in rows if row[0] == label]) > 0.9


def test_fit_and_score_handle_edge_case_rows(spark):
    # The low-quality texts are synthetic: prose with symbols after every word.
    train_rows = [
        (n, prose(n).replace(" ", "$$$ ") if n % 2 else prose(n)) for n in range(80)
    ]
    label_rows = [(n, 1 - n % 2) for n in range(80)] + [
        (0, 1),
        (None, 0),
        (80, None),
        (999, 0),
    ]
    docs = documents(spark, [*train_rows, train_rows[0], (80, None)])
    model = fit_quality(docs, labels(spark, label_rows))
    rows = [
        *enumerate(make_sample_texts()),
        (None, train_rows[1][1]),
        (None, train_rows[1][1]),
    ]
    scored_df = score_quality(
        documents(spark, rows).withColumn("quality", F.lit("old")), model
    )
    noisy, noisy_copy, null, empty, *rest = [
        row[1] for row in rows_of(scored_df, "doc_id", "quality")
    ]
    assert noisy == noisy_copy < 0.3 and null == empty
    assert (
        len(rest) == len(rows) - 4
        and all(0 <= score <= 1 for score in rest)
        and rest[-1] > 0.5
    )


def test_score_defaults_to_half_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality(docs.limit(0), labels(spark, []))
    assert rows_of(score_quality(docs, model), "quality") == [(0.5,), (0.5,)]
    assert score_quality(docs.limit(0), model).count() == 0
