"""Tests for alias proposals and case-to-sale reconciliation. Labels and people are synthetic."""

import random
import re
from collections import Counter
from math import hypot, log

from leadmill.plans.quality.aliases import alias_proposals
from leadmill.plans.quality.reconciliation import reconcile_sales_cases
from tests.support.compare import assert_same_rows, sort_rows, rows_of


def grams(text):
    padded = re.sub(" +", " ", f" {text.encode().lower().decode()} ")
    return Counter(padded[start : start + 3] for start in range(len(padded) - 2))


def test_alias_proposals_match_brute_force_tfidf(spark, dumps, either_size):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abAB  éÉ🌴\n", k=rng.randint(1, 9))) for _ in range(200)
    ]
    known_labels = [*texts[:40], texts[0], "same", "SAME"]
    labels = [
        *texts[30:],
        " ",
        "Same",
        "Same",
        "same ",
        "xyz",
        "ab " * 20_000,
        None,
        "",
    ]
    aliases = {text: known_labels.index(text) for text in known_labels}
    doc_freq = Counter(gram for text in aliases for gram in grams(text))

    def vectorize(text):
        idf = {
            gram: 1 + log((1 + len(aliases)) / (1 + doc_freq[gram]))
            for gram in grams(text)
        }
        weights = {gram: count * idf[gram] for gram, count in grams(text).items()}
        return {
            gram: weight / hypot(*weights.values()) for gram, weight in weights.items()
        }

    expected = []
    for label, count in Counter(filter(None, labels)).items():
        vector = {} if label in aliases else vectorize(label)
        scores = {
            n: sum(w * vector.get(g, 0) for g, w in vectorize(t).items())
            for t, n in aliases.items()
        }
        top_alias_ids = sorted(
            filter(scores.get, scores), key=lambda n: (-round(scores[n], 9), n)
        )[:3]
        for rank, n in enumerate(top_alias_ids, 1):
            expected.append(
                ("brand", label, rank, count, n, f"#{n}", round(scores[n], 9))
            )

    alias_rows = [(n, "brand", text, f"#{n}") for n, text in enumerate(known_labels)]
    columns = ("alias_id", "kind", "raw_text", "mapped_to")
    input_dir = dumps(
        deals=[{"dealid": n, "lead_source": label} for n, label in enumerate(labels)],
        label_aliases=[
            dict(zip(columns, row)) for row in [*alias_rows, (99, "stage", "xyz", "x")]
        ],
    )
    assert_same_rows(rows_of(alias_proposals(spark, input_dir)), sort_rows(expected))


def test_reconciliation_links_cases_to_sales_and_flags_unmatched(spark, dumps):
    ann_email = {"email_address": "ann@mail.example"}
    shared_phone = {"home_phone": "020-555-0100"}
    input_dir = dumps(
        deals=[
            {"dealid": 1, **ann_email},
            {"dealid": 2, **ann_email, "salesdate": "20180101"},
            {"dealid": 3, **ann_email, "salesdate": "20180112"},
            {"dealid": 4, **ann_email, "salesdate": "20180108"},
            {"dealid": 5, "secondary_phone": "0205550143"},
            *({"dealid": n, **shared_phone} for n in range(10, 36)),
        ],
        property_cases=[
            {"propertyid": 1, "email": "ANN@mail.example", "startdate": "20180110"},
            {"propertyid": 2, "email": "ann@mail.example"},
            {"propertyid": 3, "phone1": "(020) 555-0143", "startdate": "20180110"},
            {"propertyid": 4, "phone2": "0205550100"},
            {"propertyid": 5},
        ],
    )
    assert rows_of(reconcile_sales_cases(spark, input_dir)) == [
        (None, 4, "no_case", None),
        (1, 3, "linked", -2),
        (2, 2, "linked", None),
        (3, 5, "unsold_lead", None),
        (4, None, "no_lead", None),
        (5, None, "no_lead", None),
    ]


def test_matching_returns_no_rows_for_empty_dumps(spark, empty_dumps):
    assert alias_proposals(spark, empty_dumps).isEmpty()
    assert reconcile_sales_cases(spark, empty_dumps).isEmpty()
