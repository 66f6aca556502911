"""Corpus pipeline that filters, deduplicates and packs raw documents into training batches.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing `documents` and
`labels`. All stages except the last only filter `docs`, preserving its schema and values.
Texts that are null or contain no letters are dropped by language identification, and duplicate
rows are dropped by exact deduplication. Empty input produces no batches. Rows with a null id
cannot be deduplicated and are retained.
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from leadmill.llm.exact_dedup import drop_exact_duplicates
from leadmill.llm.jaccard_join import drop_near_duplicates
from leadmill.llm.language_id import drop_unidentified, fit_languages
from leadmill.llm.packing import pack_documents
from leadmill.llm.queries import read_labels, read_table
from leadmill.llm.toxicity import drop_toxic, fit_toxicity
from leadmill.session import build_session
from leadmill.sources import files


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in `sf_dir`."""
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_labels(spark, sf_dir, "toxic")
    return drop_toxic(docs, fit_toxicity(corpus, labels))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently identified as one of the languages in `lang`.

    If no row has a language label, every text containing at least one letter is retained.
    """
    return drop_unidentified(docs, fit_languages(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the document with the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token of every document to a batch."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the training batches.

    Each stage is checkpointed as Parquet under its name in `output_dir`, which defaults to a new
    directory in the cluster's shared storage. Stages completed there by a previous run are skipped.
    """
    output_dir = output_dir or files.scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_path = f"{output_dir}/{name}/finished.json"
        if not files.exists(spark, marker_path):
            attempt_id = uuid4().hex
            with files.scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output_dir}/{name}/{attempt_id}"
                )
            files.create_json(spark, marker_path, {"folder": attempt_id})
        docs = spark.read.parquet(
            f"{output_dir}/{name}/{files.read_json(spark, marker_path)['folder']}"
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(build_session(), options.input_dir, options.output_dir)
