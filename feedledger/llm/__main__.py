"""Run one text operator on a data directory: ``python -m feedledger.llm NAME --data-dir DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedledger.llm import queries
from feedledger.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m feedledger.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="a folder with the text tables"
        )
        subparser.add_argument("--output", required=True, help="a new Parquet folder")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    QUERIES[options.name](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
