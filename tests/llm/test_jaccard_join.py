"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadmill.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from leadmill.llm.prefixes import choose_required_matches
from leadmill.llm.queries import similar_documents
from leadmill.llm.ragged import RaggedArray
from leadmill.llm.sql_spec import SIMILAR_DOCUMENTS_SQL
from tests.llm.corpus import documents, prose, query_documents, make_sample_texts
from tests.support.compare import rows_of


def shingle_set(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_pairs_brute_force(shingle_sets, threshold):
    min_similarity = Fraction(str(threshold))
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if (overlap := len(x & y)) and overlap >= min_similarity * len(x | y)
    ]


def expected_components(texts, width, threshold):
    shingle_sets = [shingle_set(text, width) for text in texts]
    component_ids = list(range(len(texts)))
    for a, b in find_pairs_brute_force(shingle_sets, threshold):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            low if component == high else component for component in component_ids
        ]
    return list(zip(range(len(texts)), map(len, shingle_sets), component_ids))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = rng.choices(
            "pqrstu", k=rng.randint(0, 1)
        )
    return " ".join(words)


def make_near_duplicate_texts(seed):
    """Generate chains and clusters of near-duplicates with similarity around the threshold.

    Many of the texts share a common passage.
    """
    rng = random.Random(seed)
    texts = [
        prose(n, rng.choice([2, 9, 40, 90])) + n % 2 * f" {prose(0, 40)}"
        for n in range(14)
    ]
    while len(texts) < 260:
        original = rng.choice(texts[:3] if rng.random() < 0.3 else texts)
        texts.append(apply_random_edits(original, rng.randint(0, 3), rng))
    rng.shuffle(texts)
    return texts


def test_sample_documents_match_reference_sql(spark, sample_dumps):
    expected = query_documents(sample_dumps, SIMILAR_DOCUMENTS_SQL)
    assert rows_of(similar_documents(spark, sample_dumps)) == expected


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.55), (2, 1.0)]
)
def test_links_and_components_match_brute_force(spark, width, threshold):
    texts = make_near_duplicate_texts(seed=width)
    join = JaccardJoin(documents(spark, enumerate(texts)), width, threshold)
    shingle_sets = [shingle_set(text, width) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else i
        for i, shingles in enumerate(shingle_sets)
    ]
    expected_links = [
        (a, b)
        for a, b in find_pairs_brute_force(shingle_sets, threshold)
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert rows_of(join.members(), "doc_id", "class_id") == list(enumerate(class_ids))
    assert rows_of(join.links(), "a", "b") == expected_links
    assert rows_of(join.components()) == expected_components(texts, width, threshold)


def test_link_counts_include_exact_duplicates(spark):
    texts = make_near_duplicate_texts(seed=8)[:100]
    texts += [texts[0]] * 50 + [None, ""]
    links = find_pairs_brute_force([shingle_set(text, 5) for text in texts], 0.8)
    degrees = Counter(chain.from_iterable(links))
    counts_df = JaccardJoin(documents(spark, enumerate(texts))).link_counts()
    assert rows_of(counts_df, "doc_id", "n_links") == [
        (i, degrees[i]) for i in range(len(texts))
    ]


def test_hot_key_splitting_preserves_links(spark, as_at_scale):
    texts = make_near_duplicate_texts(seed=7)[:90]
    components_df = JaccardJoin(documents(spark, enumerate(texts)), 3, 0.9).components()
    assert rows_of(components_df) == expected_components(texts, 3, 0.9)


def test_edge_case_texts_and_inclusive_threshold(spark):
    twelve_words = "a b c d e f g h i j k l"
    texts = [
        *make_sample_texts(),
        make_sample_texts()[-1] + " more",
        "A",
        "é",
        "É",
        twelve_words,
        twelve_words[:-2],
    ]
    docs_df = documents(spark, enumerate(texts)).withColumns(
        {"token": F.lit(1), "digest": F.lit(2)}
    )
    actual = rows_of(JaccardJoin(docs_df, 3, 0.9).components())
    assert actual == expected_components(texts, 3, 0.9)
    assert actual[-1] == (len(texts) - 1, 9, len(texts) - 2)


def test_near_duplicate_cluster_is_connected_without_comparing_all_pairs(
    spark, monkeypatch
):
    words = prose(1, 400).split()
    texts = [" ".join([*words[:i], f"edit{i}", *words[i + 1 :]]) for i in range(400)]
    original_verify = JaccardJoin._verify
    candidate_counts = []

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    components_df = JaccardJoin(documents(spark, enumerate(texts))).components()
    assert set(rows_of(components_df, "component_id")) == {(0,)}
    assert sum(candidate_counts) < 3 * len(texts)


def test_prefix_is_extended_only_while_token_cost_is_low():
    match_levels = RaggedArray.of_lengths(
        np.array([1, 2, 3, 4] * 2 + [2, 3]), [4, 4, 2]
    )
    frequencies = np.array([9, 9, 9, 10**6, 9, 10**6, 10**6, 10**6, 2, 2])
    required_matches = choose_required_matches(
        np.full(3, 200), np.full(3, 180), match_levels, frequencies
    )
    assert required_matches.tolist() == [3, 1, 1]


def test_drop_near_duplicates_keeps_lowest_id_per_component(spark):
    text = prose(1)
    rows = [
        (3, text + " more"),
        (4, text),
        (3, text + " more"),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows).withColumn("component_id", F.lit("own"))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df, "doc_id") == [(None,), (3,), (5,), (6,)]


def test_empty_input_returns_no_rows_and_zero_threshold_raises(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().count() == join.links().count() == 0
    with pytest.raises(ValueError):
        JaccardJoin(documents(spark, []), threshold=0)
