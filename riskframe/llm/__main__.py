"""Run a text query on a data directory: ``python -m riskframe.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskframe.llm import queries

COMMANDS = (
    queries.quality_verdicts,
    queries.language_scores,
    queries.contamination,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.removed_repeats,
    queries.chat_examples,
    queries.token_counts,
    queries.stored_tokens,
    queries.packed_pieces,
)

# Queries that persist side outputs, mapped to the CLI option that sets their location.
FOLDER_OPTIONS = {queries.token_counts: "--cache", queries.stored_tokens: "--folder"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="riskframe.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("data_dir", help="the folder with the Parquet tables")
        subparser.add_argument("output", help="a new Parquet folder for the result")
        if query in FOLDER_OPTIONS:
            subparser.add_argument(
                FOLDER_OPTIONS[query], help="where to keep what later jobs read"
            )
        subparser.set_defaults(query=query)

    args = vars(parser.parse_args(argv))
    query = args.pop("query")
    output_path = args.pop("output")
    spark = SparkSession.builder.appName(f"riskframe {query.__name__}").getOrCreate()
    query(spark, **args).write.parquet(output_path)


if __name__ == "__main__":
    main()
