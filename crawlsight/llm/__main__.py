"""Apply a training-data operator to a table in a data directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crawlsight.cli import add_command, run_command
from crawlsight.llm import queries
from crawlsight.queries import discover_queries


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one of the corpus queries."""
    parser = argparse.ArgumentParser(prog="crawlsight.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries(queries).items():
        add_command(subparsers, name, query)
    run_command(parser.parse_args(argv), spark)


if __name__ == "__main__":
    main()
