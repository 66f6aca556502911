"""Tests for deobfuscation and toxicity on held-out texts. Insults and obfuscations are synthetic."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadmill.llm import deobfuscation, queries, toxicity
from leadmill.llm.deobfuscation import CharacterModel, restore_texts
from leadmill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import documents, labels, prose, make_sample_texts
from tests.support.compare import rows_of
from tests.support.settings import configured

INSULTS = ("slimeball", "dolt", "nitwit", "oaf")
ALPHABET_HALVES = ("abcdefghijklm", "nopqrstuvwxyz")
OBFUSCATIONS = {
    "plain": str,
    "leetspeak": lambda word: word.translate(str.maketrans("aeiost", "@310$7")),
    "spacing": " ".join,
    "dots": ".".join,
    "stretching": lambda word: word[0] + word[1] * 5 + word[2:],
    "mixed": lambda word: "-".join(word.upper().replace("I", "!").replace("O", "000")),
}


def insulting(seed, disguise=str, words=120):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(3):
        tokens.insert(rng.randrange(0, len(tokens), 7), disguise(rng.choice(INSULTS)))
    return " ".join(tokens)


@pytest.fixture(scope="module", params=["plain_corpus", "corpus_with_disguises"])
def model(spark, request):
    texts = [
        insulting(n) if n % 5 == 0 else prose(n) + " all good books" for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (1, 0),
        (None, 1),
        (400, None),
        (999, 1),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (400, None), (None, "x")]
    if request.param == "corpus_with_disguises":
        unlabelled = (
            insulting(n, obfuscate)
            for obfuscate in OBFUSCATIONS.values()
            for n in range(500, 530)
        )
        rows += enumerate(unlabelled, start=1000)
    docs = documents(spark, rows)
    return fit_toxicity(
        docs.withColumn("label", F.lit("own")), labels(spark, label_rows)
    )


def scores(spark, texts, model):
    scored = score_toxicity(documents(spark, enumerate(texts)), model)
    return [score for _, score in rows_of(scored, "doc_id", "toxicity")]


def test_language_model_selects_most_likely_decoding(spark, model):
    expected = {
        "SL1MEBA11": "slimeball",
        "n!tw1t, d o l t. oaaaaf!!!": "nitwit dolt oaf",
        "$l.i.m.e.b.@.l.l": "slimeball",
        "all goooood books": "all good books",
        "books,all 1984": "books all 1984",
        "d o l t o a f": "dolt oaf",
        "": "",
        None: "",
    }
    restored = restore_texts(documents(spark, enumerate(expected)), model.characters)
    assert dict(restored.select("text", "restored").collect()) == expected


@pytest.mark.parametrize("name", OBFUSCATIONS)
def test_detects_held_out_insults_under_each_obfuscation(spark, model, name):
    assert (
        min(
            scores(
                spark,
                [insulting(n, OBFUSCATIONS[name]) for n in range(500, 530)],
                model,
            )
        )
        > 0.5
    )


def test_rejoins_split_words_and_decodes_symbols_as_letters(spark, model):
    expected = {
        "nit wit": "nitwit",
        "vor sli meb all lund": "vor slimeball lund",
        "n i t w it": "nitwit",
        "n ! t w ! t": "nitwit",
        "(n1t w!t!)": "nitwit",
        "slimebal!": "slimeball",
        "d o l t! oaf!": "dolt oaf",
        "ska vor ! ak ul": "ska vor ak ul",
    }
    restored = restore_texts(documents(spark, enumerate(expected)), model.characters)
    assert dict(restored.select("text", "restored").collect()) == expected


def test_detects_insults_split_by_spaces(spark, model):
    obfuscations = (
        lambda word: f"{word[:2]} {word[2:]}",
        lambda word: " ".join([*word[:-2], word[-2:]]),
        lambda word: " ".join(word.replace("i", "!")),
    )
    texts = [
        insulting(n, obfuscate) for obfuscate in obfuscations for n in range(500, 530)
    ]
    assert sum(score > 0.5 for score in scores(spark, texts, model)) == len(texts)


def test_clean_and_edge_case_texts_are_not_flagged(spark, model):
    actual = scores(spark, [*make_sample_texts(), *map(prose, range(600, 700))], model)
    assert 0 <= min(actual) and max(actual) < 0.5 and actual[0] == actual[1]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    tail = " ".join(insulting(n) for n in range(500, 560))
    clean_score, toxic_score = scores(
        spark, [prose(1, 20_000), f"{prose(1, 20_000)} {tail}"], model
    )
    assert clean_score < 0.5 < toxic_score


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    clean_rows = [(1, prose(800)), (1, prose(800)), (None, None)]
    docs = documents(spark, [*clean_rows, (2, insulting(801))]).withColumn(
        "toxicity", F.lit(1.0)
    )
    assert rows_of(drop_toxic(docs, model)) == rows_of(
        docs.where(~F.col("doc_id").eqNullSafe(2))
    )
    assert drop_toxic(docs.limit(0), model).count() == 0


def test_restores_rare_spaced_insult_when_ngrams_exceed_head_size(spark):
    # Random ideograph words, each occurring twice, yield over 200,000 higher-frequency n-grams.
    rng = random.Random(0)
    ideographs = [chr(0x4E00 + n) for n in range(500)]
    filler = " ".join("".join(rng.choices(ideographs, k=10)) for _ in range(9000))
    corpus = documents(spark, enumerate([filler, filler, "nit wit " * 2, "nitwit"]))
    char_model = CharacterModel.fit(corpus)
    restored = restore_texts(documents(spark, [(1, "n i t w i t")]), char_model)
    assert rows_of(restored, "restored") == [("nitwit",)]
    assert char_model.grams.count() > len(char_model.head)


@pytest.mark.parametrize("joined", [False, True])
def test_decoding_is_independent_of_ngram_head_size(spark, monkeypatch, joined):
    if joined:
        monkeypatch.setattr(deobfuscation, "SHARED_CORRECTION_BYTES", 0)
    corpus = documents(
        spark, enumerate([*map(insulting, range(40)), prose(1, 500, "east")])
    )
    # Synthetic noise exercises uncommon paths through the lattice.
    rng = random.Random(1)
    noise = ["".join(rng.choices("skaavorllт1!|0$.-  ", k=200)) for _ in range(40)]
    obfuscated = [
        insulting(n, obfuscate) for obfuscate in OBFUSCATIONS.values() for n in range(5)
    ]
    docs = documents(
        spark, enumerate([*make_sample_texts()[:-1], *noise, *obfuscated * 2])
    )
    full_model, split_model = (CharacterModel.fit(corpus, size) for size in (10**6, 20))
    assert rows_of(restore_texts(docs, split_model)) == rows_of(
        restore_texts(docs, full_model)
    )
    assert split_model.has_tail and not full_model.has_tail


@pytest.mark.parametrize("joined", [False, True])
def test_preserves_input_columns_that_collide_with_internal_names(
    spark, model, monkeypatch, joined
):
    monkeypatch.setattr(
        deobfuscation, "SHARED_CORRECTION_BYTES", -1 if joined else 1 << 20
    )
    user_columns = dict.fromkeys(
        ["_corrections", "_digest", "digest", "row", "_salt", "a.b"], F.lit("own")
    )
    docs = documents(spark, [(1, prose(800) + " g00d"), (2, None)]).withColumns(
        user_columns
    )
    split_model = replace(model, characters=CharacterModel.fit(docs, head_grams=20))
    filtered = drop_toxic(docs, split_model)
    assert filtered.columns == docs.columns and rows_of(filtered) == rows_of(docs)


def test_corrections_join_spreads_duplicate_texts_across_partitions(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr(deobfuscation, "SHARED_CORRECTION_BYTES", 0)
    char_model = CharacterModel.fit(
        documents(spark, enumerate(map(insulting, range(40)))), 20
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        restored = restore_texts(
            documents(spark, enumerate(["n1tw!t"] * 800)), char_model
        )
        partition_counts = (
            restored.groupBy(F.spark_partition_id(), "restored").count().collect()
        )
    assert all(
        text == "nitwit" and row_count < 300 for _, text, row_count in partition_counts
    )


def test_lexicon_does_not_cap_significant_terms(spark):
    rng = random.Random(0)
    insults, clean_words = (
        ["".join(rng.sample(letters, 9)) for _ in range(16_000)]
        for letters in ALPHABET_HALVES
    )
    rows = [(1, " ".join(insults)), (0, " ".join(clean_words))] * 20
    lexicon = toxicity._fit_lexicon(
        spark.createDataFrame(rows, "label int, text string")
    )
    toxic_terms = set(lexicon.terms.filter(lexicon.weights[:-1] > 0).to_pylist())
    assert len(toxic_terms) > 60_000 and all(
        f"{word} " in toxic_terms for word in insults
    )


def test_predicts_held_out_labels_of_sample_documents(spark, sample_dumps):
    input_dir = str(Path(sample_dumps).with_name("sf0.1"))
    scored = queries.toxicity_scores(spark, input_dir).where("held_out")
    labelled = scored.join(queries.read_table(spark, input_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(labelled.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.88 and positive_rate_by_label[0] < 0.01


def test_model_fit_on_empty_input_flags_nothing(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert max(scores(spark, [None, "d0lt", insulting(1)], empty_model)) < 0.5
