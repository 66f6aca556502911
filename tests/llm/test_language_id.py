"""Tests for language identification, evaluated on held-out texts."""

import pytest
from pyspark.sql import functions as F

from leadmill.llm import language_id
from leadmill.llm.language_id import (
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from leadmill.llm.queries import languages, read_table
from tests.llm.corpus import SYLLABLES, documents, prose
from tests.support.compare import rows_of

PREDICTION_COLUMNS = ("lang_pred", "lang_margin", "lang_rejected")


@pytest.fixture(scope="module")
def dictionaries(spark):
    langs = list(SYLLABLES) * 30
    rows = [(n, prose(n, language=lang), lang) for n, lang in enumerate(langs)]
    invalid = [
        (100, None, "west"),
        (101, "1 2", "west"),
        (102, "text", None),
        (None, "a", "west"),
    ]
    return fit_languages(
        documents(spark, [*rows, rows[0], *invalid]).withColumn("place", F.lit(0))
    )


def predict_languages(spark, texts, dictionaries):
    predictions_df = identify_languages(
        documents(spark, enumerate(texts)), dictionaries
    )
    return [row[1:] for row in rows_of(predictions_df, "doc_id", *PREDICTION_COLUMNS)]


def test_accuracy_on_held_out_documents(spark, sample_dumps):
    held_out_df = languages(spark, sample_dumps).where("held_out")
    labels_df = read_table(spark, sample_dumps, "documents").select("doc_id", "lang")
    correct = (F.col("lang") == F.col("lang_pred")) & ~F.col("rejected")
    assert (
        held_out_df.join(labels_df, "doc_id").agg(F.avg(correct.cast("int"))).first()[0]
        > 0.97
    )


def test_prediction_ignores_case_and_symbols(spark, dictionaries):
    assert set(dictionaries) == set(SYLLABLES)
    texts = [prose(500, 30, lang).upper().replace(" ", "!! ") for lang in SYLLABLES]
    actual = predict_languages(spark, texts, dictionaries)
    assert [(lang, rejected) for lang, _, rejected in actual] == [
        (n, False) for n in SYLLABLES
    ]


def test_long_text_is_not_truncated(spark, dictionaries):
    text = prose(1, 3000, "north") + " " + prose(2, 300_000, "south")
    ((lang, margin, rejected),) = predict_languages(spark, [text], dictionaries)
    assert lang == "south" and 0 < margin < 1 and not rejected


def test_rejects_texts_with_no_letters_or_low_margin(spark, dictionaries):
    *no_letters, unseen_language = predict_languages(
        spark, [None, "", "12 + 3 😀", "日本語の文章です"], dictionaries
    )
    assert no_letters == [("und", 0.0, True)] * 3
    assert unseen_language == ("east", 0.0, True)


def test_handles_minimal_dictionaries_and_empty_inputs(spark, dictionaries):
    assert predict_languages(spark, ["a"], {"north": dictionaries["north"]}) == [
        ("north", 1.0, False)
    ]
    assert fit_languages(documents(spark, [])) == {}
    assert predict_languages(spark, ["a", None], {}) == [
        ("und", 0.0, False),
        ("und", 0.0, True),
    ]
    tiny_dictionaries = fit_languages(documents(spark, [(1, "a", "x"), (2, "b", "y")]))
    assert predict_languages(spark, ["a"], tiny_dictionaries) == [("x", 0.0, True)]
    assert predict_languages(spark, [], dictionaries) == []


def test_drop_unidentified_leaves_remaining_rows_unchanged(spark, dictionaries):
    rows = [
        (1, prose(700), None),
        (1, prose(700), None),
        (None, prose(701), "x"),
        (2, None, "x"),
    ]
    docs = documents(spark, rows).withColumn("lang_rejected", F.lit("own"))
    assert rows_of(drop_unidentified(docs, dictionaries)) == rows_of(
        docs.dropna(subset="text")
    )


def test_predictions_match_per_dictionary_compression_reference(spark, dictionaries):
    def predict_reference(text):
        words = text.lower().replace(",", "").replace(".", "").split()
        deduplicated = [
            word for n, word in enumerate(words) if word not in words[n - n % 1000 : n]
        ]
        encoded = f" {' '.join(deduplicated)} ".encode()
        windows = [
            encoded[i : i + 2048] + bytes(64) for i in range(0, len(encoded), 2048)
        ]
        (best_size, lang), (second_size, _), _ = sorted(
            (
                sum(
                    len(language_id._build_compressor(content).compress(w))
                    for w in windows
                ),
                lang,
            )
            for lang, content in dictionaries.items()
        )
        return (
            lang,
            pytest.approx(1 - best_size / second_size),
            1 - best_size / second_size < 0.02,
        )

    sizes = [(2, 0), (40, 3), (30, 30), (300, 420), (5, 1500)]
    texts = [f"{prose(n, n).upper()} {prose(m, m, 'south')}" for n, m in sizes]
    assert predict_languages(spark, texts, dictionaries) == list(
        map(predict_reference, texts)
    )


def test_overwrites_existing_prediction_columns(spark, dictionaries):
    docs = documents(spark, [(1, prose(700))]).withColumns(
        dict.fromkeys(PREDICTION_COLUMNS, F.lit("own"))
    )
    predictions_df = identify_languages(docs, dictionaries)
    assert (
        predictions_df.columns == docs.columns
        and predictions_df.first().lang_pred == "north"
    )


def test_fit_raises_when_too_many_languages_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "DICTIONARY_BYTES", 10 * language_id.PASSAGE_BYTES)
    with pytest.raises(ValueError, match="too many"):
        fit_languages(documents(spark, [(n, "text", str(n)) for n in range(11)]))
