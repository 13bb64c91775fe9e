"""Run a corpus operator on a directory of tables and write its report as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.llm import queries
from footfall.session import build_session
from footfall.sinks.scratch import write_parquet

REPORTS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.document_fingerprints,
    queries.source_mix,
    queries.token_counts,
    queries.token_digests,
    queries.shuffled_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the report, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(prog="python -m footfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the report"
        )
        subparser.set_defaults(report=report)
    arguments = parser.parse_args(argv)
    spark = spark or build_session(f"corpus-{arguments.report.__name__}")
    write_parquet(arguments.report(spark, arguments.data), arguments.output)


if __name__ == "__main__":
    main()
