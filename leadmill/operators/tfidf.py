"""Top-k text matching by cosine similarity of TF-IDF-weighted character trigrams."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadmill.operators.skew import lookup_join, skew_join
from leadmill.sources.files import materialize

NGRAM_SIZE = 3
SCORE_DECIMALS = 9


def find_top_k_candidates(texts: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Join each text to its top `k` candidates, adding candidate_id, score and rank.

    Both inputs have `kind` and `text`, and only rows of the same kind are compared. ASCII case and
    repeated spaces are ignored. An n-gram's weight is its term frequency times the smoothed IDF
    1 + ln((1 + N) / (1 + n)), where n of the kind's N candidates contain it. Ties are broken by the
    lower id. Texts are joined to candidates on shared n-grams, so a text with none is omitted.
    """
    texts = materialize(
        texts.withColumn("spelling", F.unhex(F.sha2(_normalize_text("text"), 256)))
    )
    corpus_sizes = candidates.groupBy("kind").agg(F.count("*").alias("candidates"))
    candidate_ngrams = materialize(
        _count_ngrams(candidates.join(corpus_sizes, "kind"), "candidate_id")
    )
    doc_freqs = materialize(
        candidate_ngrams.groupBy("kind", "gram").agg(F.count("*").alias("holders"))
    )

    def to_unit_vectors(ngrams: DataFrame, id_col: str) -> DataFrame:
        idf = 1 + F.log((1 + F.col("candidates")) / (1 + F.zeroifnull("holders")))
        weight = F.col("count") * idf
        l2_norm = F.sqrt(
            F.sum(weight * weight).over(Window.partitionBy("kind", id_col))
        )
        joined = lookup_join(ngrams, doc_freqs, ["kind", "gram"], "left")
        return joined.select(
            "kind", "gram", id_col, (weight / l2_norm).alias(f"{id_col}_weight")
        )

    distinct_texts = texts.groupBy("kind", "spelling").agg(F.min("text").alias("text"))
    query_vectors = to_unit_vectors(
        _count_ngrams(lookup_join(distinct_texts, corpus_sizes, "kind"), "spelling"),
        "spelling",
    )
    cosine = F.sum(F.col("spelling_weight") * F.col("candidate_id_weight"))
    rank_window = Window.partitionBy("kind", "spelling").orderBy(
        F.desc("score"), "candidate_id"
    )
    top_k = (
        skew_join(
            query_vectors,
            to_unit_vectors(candidate_ngrams, "candidate_id"),
            ["kind", "gram"],
        )
        .groupBy("kind", "spelling", "candidate_id")
        .agg(F.round(cosine, SCORE_DECIMALS).alias("score"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
    )
    return lookup_join(texts, top_k, ["kind", "spelling"]).drop("spelling")


def _normalize_text(text_col: str) -> Column:
    padded = F.concat(
        F.lit(" "), F.translate(text_col, ascii_uppercase, ascii_lowercase), F.lit(" ")
    )
    return F.regexp_replace(padded, " +", " ")


def _count_ngrams(df: DataFrame, id_col: str) -> DataFrame:
    """Count the occurrences of each n-gram in each text, identified by `id_col`."""
    # Split into a character array first: each substring call scans from the start of the string,
    # which would take quadratic time.
    chars = F.col("letters")
    ngrams = F.transform(
        chars, lambda _, i: F.array_join(F.slice(chars, i + 1, NGRAM_SIZE), "")
    )
    return (
        df.withColumn("letters", F.split(_normalize_text("text"), ""))
        .select("kind", "candidates", id_col, F.explode(ngrams).alias("gram"))
        .where(F.length("gram") == NGRAM_SIZE)
        .groupBy("kind", "candidates", id_col, "gram")
        .count()
    )
