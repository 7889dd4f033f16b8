"""Shared CLI options and helpers that build library objects from parsed arguments."""

from __future__ import annotations

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastewatch.operators.alerts import AlertRule
from tastewatch.operators.anomalies import Band
from tastewatch.operators.model import FactorModel, ModelStore
from tastewatch.operators.ratings import RatingColumns
from tastewatch.operators.training import AlsSettings
from tastewatch.sources.external import Connector
from tastewatch.sources.topics import Topics

# Keyword arguments for ``add_argument``, keyed by option name.
Options = dict[str, dict[str, Any]]
Action = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A subcommand. The docstring of ``run`` is its help text."""

    name: str
    run: Action
    options: Options


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def key_value_option(option: str, help_text: str) -> Options:
    """Define a repeatable option that takes a ``NAME=VALUE`` pair."""
    return {
        option: {
            "type": _parse_key_value,
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": help_text,
        }
    }


def number(option: str, default: float, help_text: str) -> Options:
    """Define a numeric option with the same type as its default."""
    return {option: {"type": type(default), "default": default, "help": help_text}}


INPUT_OPTIONS: Options = {
    "input": {"help": "a path, a catalog table, or a table that another command wrote"},
    "--format": {
        "default": Connector.format,
        "help": "the input's Spark data source, or 'table' for the catalog",
    },
    **key_value_option("--option", "an option of that data source"),
}
TEXT_INPUT_OPTIONS: Options = {
    "input": {"help": "a folder of user::item::rating text files"}
}
OUTPUT_OPTIONS: Options = {"output": {"help": "the folder to write to"}}
MODEL_OPTIONS: Options = {
    "--model": {"required": True, "help": "a folder written by export-model"}
}
COLUMN_OPTIONS: Options = {
    "--user": {"default": RatingColumns.user, "help": "the user column"},
    "--item": {"default": RatingColumns.item, "help": "the item column"},
    "--rating": {"default": RatingColumns.rating, "help": "the rating column"},
    "--row-id": {"help": "a unique column; without one, rows are numbered first"},
}
ALS_OPTIONS: Options = {
    **number("--rank", AlsSettings.rank, "the length of the vectors"),
    **number("--reg", AlsSettings.reg, "the regularisation"),
    **number("--iterations", AlsSettings.iterations, "updates of both sides"),
    "--blocks": {
        "type": int,
        "help": "the parallelism of a fit; without it, by the number of ratings",
    },
}
ALERT_RULE_OPTIONS: Options = {
    **number(
        "--sigmas", Band.sigmas, "half the width of the normal band, in deviations"
    ),
    **number(
        "--warm-up", Band.warm_up, "flag only after more than this many latencies"
    ),
    **number("--min-stddev", Band.min_stddev, "the least deviation to assume"),
    **number("--window-seconds", AlertRule.window_seconds, "the length of a window"),
    **number(
        "--threshold", AlertRule.threshold, "alert above this many abnormal latencies"
    ),
}
TOPIC_OPTIONS: Options = {
    "--topics": {"default": "", "help": "comma-separated topic names"},
    "--topic-pattern": {"help": "a regular expression, in place of names"},
    "--brokers": {"help": "comma-separated host:port of Kafka brokers"},
    "--folder": {"help": "a folder of message files, in place of brokers"},
    **number(
        "--messages-per-batch",
        Topics.messages_per_batch,
        "the most messages to take from brokers at once",
    ),
    "--bytes-per-batch": {
        "type": int,
        "help": "the most data to take from a folder at once",
    },
    **key_value_option("--kafka-option", "a further option of the Kafka connector"),
}


def read_input_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return Connector(args.format, dict(args.option)).read(spark, args.input)


def load_model(spark: SparkSession, args: Namespace) -> FactorModel:
    return ModelStore(spark, args.model).load()


def get_rating_columns(args: Namespace) -> RatingColumns:
    return RatingColumns(args.user, args.item, args.rating, args.row_id)


def settings(args: Namespace) -> AlsSettings:
    return AlsSettings(args.rank, args.reg, args.iterations, blocks=args.blocks)


def rule(args: Namespace) -> AlertRule:
    return AlertRule(
        Band(args.sigmas, args.warm_up, args.min_stddev),
        args.window_seconds,
        args.threshold,
    )


def topics(args: Namespace) -> Topics:
    return Topics(
        names=(
            tuple(name.strip() for name in args.topics.split(","))
            if args.topics
            else ()
        ),
        pattern=args.topic_pattern,
        brokers=args.brokers,
        folder=args.folder,
        messages_per_batch=args.messages_per_batch,
        bytes_per_batch=args.bytes_per_batch,
        options=dict(args.kafka_option),
    )
