"""Queries that run each operator with production settings on its full table in `input_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.llm.byte_bpe import audit_round_trip
from leadmill.llm.exact_dedup import find_exact_duplicates
from leadmill.llm.hard_negatives import mine_hard_negatives
from leadmill.llm.html_extraction import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from leadmill.llm.jaccard_join import JaccardJoin
from leadmill.llm.language_id import fit_languages, identify_languages
from leadmill.llm.neighbours import find_nearest_neighbours
from leadmill.llm.packing import pack_documents
from leadmill.llm.prefix_trie import build_prefix_trie
from leadmill.llm.quality import fit_quality, score_quality
from leadmill.llm.selection import assign_fold
from leadmill.llm.token_counts import count_tokens
from leadmill.llm.token_store import TokenStore
from leadmill.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from leadmill.sources.files import scratch_folder

QUALITY_THRESHOLD = 0.3
END_ID = 2


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings`, `pages` or `conversations` table."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_labels(spark: SparkSession, input_dir: str, column: str) -> DataFrame:
    """Read (doc_id, label) from a column of `labels`, excluding the 20% holdout set."""
    labels = read_table(spark, input_dir, "labels").where(~_is_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(_texts(spark, input_dir)).select("doc_id", "n_tokens")


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 3-word shingles have Jaccard similarity >= 0.9."""
    return JaccardJoin(_texts(spark, input_dir), width=3, threshold=0.9).components()


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of both results."""
    return audit_round_trip(_texts(spark, input_dir)).drop("text")


def training_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each sequence of each document to a bucket, batch and slot."""
    return pack_documents(_texts(spark, input_dir))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _texts(spark, input_dir)
    model = fit_quality(docs, read_labels(spark, input_dir, "quality"))
    return _select_predictions(
        score_quality(docs, model), F.col("quality"), QUALITY_THRESHOLD
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_exact_duplicates(read_table(spark, input_dir, "documents"))


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries built without the held-out third.

    `score` is the top language's margin, and `rejected` flags margins too small to be reliable.
    """
    docs = read_table(spark, input_dir, "documents")
    is_held_out = assign_fold(3) == 1
    dictionaries = fit_languages(docs.where(~is_held_out))
    return identify_languages(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_margin").alias("score"),
        F.col("lang_rejected").alias("rejected"),
    )


def embedding_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    vectors = read_table(spark, input_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _texts(spark, input_dir)
    model = fit_toxicity(docs, read_labels(spark, input_dir, "toxic"))
    return _select_predictions(
        score_toxicity(docs, model), F.col("toxicity"), TOXICITY_THRESHOLD
    )


def stored_tokens(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each offset, token count and checksum."""
    store = TokenStore(spark, store_dir or scratch_folder(spark, "tokens"))
    store.write(_texts(spark, input_dir), END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages = read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))


def conversation_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with the savings from sharing it."""
    return build_prefix_trie(
        read_table(spark, input_dir, "conversations")
    ).with_end_digests()


def training_triples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine positives and hard negatives among all embeddings for each id divisible by 100."""
    vectors = read_table(spark, input_dir, "embeddings")
    return mine_hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def _texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return assign_fold(5) == 0


def _select_predictions(
    scored_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    )
