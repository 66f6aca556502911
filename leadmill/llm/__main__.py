"""Command-line interface that runs a corpus operator on a directory of tables, writing Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leadmill.llm import queries
from leadmill.session import build_session

COMMANDS = (
    queries.token_counts,
    queries.bpe_round_trip,
    queries.stored_tokens,
    queries.training_batches,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.languages,
    queries.exact_copies,
    queries.similar_documents,
    queries.embedding_neighbours,
    queries.training_triples,
    queries.page_texts,
    queries.conversation_prefixes,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="leadmill.llm", description="Prepare a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--input-dir", required=True)
        subparser.add_argument(
            "--output-dir", required=True, help="a new folder for Parquet files"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.query(spark, options.input_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
