"""Run a predefined query on a corpus: ``python -m tastewatch.llm <query> <tables> <output>``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tastewatch.llm import queries
from tastewatch.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "sf_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tastewatch.llm",
        description="Apply one operator to a whole table.",
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "tables", help="the folder that holds each table as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
