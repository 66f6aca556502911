"""Suggest additions to the manually maintained alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.skew import lookup_join
from leadmill.operators.tfidf import find_top_k_candidates
from leadmill.operators.versions import earliest_per_key
from leadmill.plans.quality.audits import unmapped_labels
from leadmill.sources.dumps import read_dump


def alias_proposals(
    spark: SparkSession, input_dir: str, proposals: int = 3
) -> DataFrame:
    """Return the most similar known aliases for each unmapped case label and lead source.

    Proposals are for manual review; recoding still uses exact matches. score is the cosine
    similarity of character trigram TF-IDF vectors, with IDF computed over aliases of the same kind.
    """
    raw_aliases = read_dump(spark, input_dir, "label_aliases")
    aliases = earliest_per_key(raw_aliases, "kind", "raw_text", by="alias_id")
    labels = unmapped_labels(spark, input_dir).withColumnRenamed("raw_text", "text")
    candidates = aliases.withColumnsRenamed(
        {"alias_id": "candidate_id", "raw_text": "text"}
    )
    top_matches = find_top_k_candidates(labels, candidates, proposals)
    targets = candidates.select("candidate_id", "mapped_to")
    return lookup_join(top_matches, targets, "candidate_id").select(
        "kind",
        F.col("text").alias("raw_text"),
        F.col("rank").alias("proposal_rank"),
        "occurrences",
        F.col("candidate_id").alias("alias_id"),
        "mapped_to",
        "score",
    )
