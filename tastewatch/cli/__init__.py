"""Command-line interface: ``python -m tastewatch <command> --help``."""

from __future__ import annotations

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tastewatch.cli import batch, streams
from tastewatch.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tastewatch", description="Ratings, recommendations and latency alerts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name,
            help=help_text,
            description=help_text,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=command.run)
        for option, kwargs in command.options.items():
            subparser.add_argument(option, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid settings and missing tables exit with an error message instead of a traceback."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastewatch").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
