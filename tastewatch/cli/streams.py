"""CLI commands that run a streaming job until it is stopped."""

from __future__ import annotations

import signal
from argparse import Namespace
from itertools import product
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tastewatch.cli import options
from tastewatch.cli.options import (
    ALS_OPTIONS,
    MODEL_OPTIONS,
    OUTPUT_OPTIONS,
    ALERT_RULE_OPTIONS,
    TEXT_INPUT_OPTIONS,
    TOPIC_OPTIONS,
    Command,
    Options,
)
from tastewatch.sources.external import Connector
from tastewatch.sources.replay import Replay
from tastewatch.sources.tables import ARRIVAL_ORDER_BY_TABLE, read_table_stream
from tastewatch.sources.text import read_lines_stream
from tastewatch.streaming.alerting import (
    AlertNotifier,
    EventTimeMonitor,
    LatencyMonitor,
    WatermarkPolicy,
)
from tastewatch.streaming.job import BATCH_INTERVAL, StreamJob
from tastewatch.streaming.live import LiveMonitor
from tastewatch.streaming.presence import SessionMonitor, SilenceMonitor
from tastewatch.streaming.ratings import (
    ItemSummaryJob,
    ModelErrorTracker,
    RatingFileLoader,
)
from tastewatch.streaming.refresh import RETRAINING_SECONDS, ModelRefresher
from tastewatch.streaming.sensors import (
    LatencyFlagger,
    MinuteRollup,
    SensorStatisticsJob,
)

STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
SENSOR_JOBS = {
    "flags": lambda spark, output, rule: LatencyFlagger(spark, output, rule.band),
    "statistics": lambda spark, output, rule: SensorStatisticsJob(
        spark, output, rule.band
    ),
    "sessions": lambda spark, output, rule: SessionMonitor(spark, output, rule.band),
    "silences": lambda spark, output, rule: SilenceMonitor(spark, output),
    "minutes": lambda spark, output, rule: MinuteRollup(spark, output),
    "notifications": AlertNotifier,
    "alerts": EventTimeMonitor,
}

TRIGGER_OPTIONS: Options = {
    "--every": {"default": BATCH_INTERVAL, "help": "the time between batches"},
    "--once": {
        "dest": "every",
        "action": "store_const",
        "const": None,
        "help": "work off what has arrived, then end",
    },
}
SOURCE_OPTIONS: Options = {
    "input": {"help": "a folder in which Parquet files land"},
    "--replay": {
        "action": "store_true",
        "help": "the input is a recording: work through it in order of arrival",
    },
    **TRIGGER_OPTIONS,
}
HISTORY_OPTIONS: Options = {
    "--history": {"required": True, "help": "the table of past ratings"}
}
LATENESS_OPTIONS: Options = {
    **options.number(
        "--grace-seconds",
        WatermarkPolicy.grace_seconds,
        "how long to keep windows open for late messages",
    ),
    **options.number(
        "--idle-seconds",
        WatermarkPolicy.idle_seconds,
        "how long a silent partition keeps windows open",
    ),
    **options.number(
        "--partitions",
        0,
        "how many partitions of each topic to wait for before they have sent",
    ),
}
NOTIFY_OPTIONS: Options = {
    "--notify": {
        "action": "store_true",
        "help": "also fill an outbox when a sensor starts alerting",
    }
}
RETRAINING_OPTIONS: Options = options.number(
    "--retrain-seconds", RETRAINING_SECONDS, "the feed's time between retrainings"
)


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, trigger_interval: str | None
) -> None:
    """Run the job, stopping gracefully after the current micro-batch on SIGINT or SIGTERM."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in STOP_SIGNALS
    }
    try:
        job.run(stream, trigger_interval, until=stop_event)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run_on_file_source(job: StreamJob, args: Namespace, table_name: str) -> None:
    if args.replay:
        job.backfill(
            Replay.of_table(
                Connector().read(job.spark, args.input),
                ARRIVAL_ORDER_BY_TABLE[table_name],
            )
        )
    else:
        _run_streaming_job(
            job, read_table_stream(job.spark, args.input, table_name), args.every
        )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Consume latency topics and maintain the alert, quarantine and dashboard tables."""
    topics = options.topics(args)
    watermark_policy = WatermarkPolicy(
        args.grace_seconds,
        args.idle_seconds,
        list(product(topics.names, range(args.partitions))),
    )
    job = LatencyMonitor(
        spark, args.output, options.rule(args), watermark_policy, args.notify
    )
    _run_streaming_job(job, topics.watch(spark), args.every)


def monitor_live(spark: SparkSession, args: Namespace) -> None:
    """Monitor latency topics in processing time and print the current alerts every second."""
    _run_streaming_job(
        LiveMonitor(spark, args.output, options.rule(args)),
        options.topics(args).watch(spark),
        BATCH_INTERVAL,
    )


def watch_readings(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming jobs on typed sensor readings."""
    _run_on_file_source(
        SENSOR_JOBS[args.job](spark, args.output, options.rule(args)),
        args,
        "sensor_readings",
    )


def watch_files(spark: SparkSession, args: Namespace) -> None:
    """Load rating text files as they land, each exactly once."""
    _run_streaming_job(
        RatingFileLoader(spark, args.output),
        read_lines_stream(spark, args.input),
        args.every,
    )


def watch_items(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each item's mean rating from the rating stream."""
    job = ItemSummaryJob(spark, args.output)
    job.start_from(Connector().read(spark, args.history))
    _run_on_file_source(job, args, "new_ratings")


def watch_model(spark: SparkSession, args: Namespace) -> None:
    """Track a saved model's daily error on the rating stream."""
    _run_on_file_source(
        ModelErrorTracker(spark, args.output, options.load_model(spark, args)),
        args,
        "new_ratings",
    )


def refresh_model(spark: SparkSession, args: Namespace) -> None:
    """Score the rating stream, retrain periodically and promote each new model that performs better."""
    history = Connector().read(spark, args.history)
    job = ModelRefresher(
        spark, args.output, history, args.retrain_seconds, options.settings(args)
    )
    job.start_from(options.load_model(spark, args))
    _run_on_file_source(job, args, "new_ratings")


COMMANDS = (
    Command(
        "monitor",
        monitor,
        OUTPUT_OPTIONS
        | TOPIC_OPTIONS
        | ALERT_RULE_OPTIONS
        | TRIGGER_OPTIONS
        | LATENESS_OPTIONS
        | NOTIFY_OPTIONS,
    ),
    Command(
        "monitor-live",
        monitor_live,
        OUTPUT_OPTIONS | TOPIC_OPTIONS | ALERT_RULE_OPTIONS,
    ),
    Command(
        "watch-readings",
        watch_readings,
        {"job": {"choices": SENSOR_JOBS}}
        | SOURCE_OPTIONS
        | OUTPUT_OPTIONS
        | ALERT_RULE_OPTIONS,
    ),
    Command(
        "watch-files",
        watch_files,
        TEXT_INPUT_OPTIONS | OUTPUT_OPTIONS | TRIGGER_OPTIONS,
    ),
    Command(
        "watch-items", watch_items, SOURCE_OPTIONS | OUTPUT_OPTIONS | HISTORY_OPTIONS
    ),
    Command(
        "watch-model", watch_model, SOURCE_OPTIONS | OUTPUT_OPTIONS | MODEL_OPTIONS
    ),
    Command(
        "refresh-model",
        refresh_model,
        SOURCE_OPTIONS
        | OUTPUT_OPTIONS
        | MODEL_OPTIONS
        | HISTORY_OPTIONS
        | ALS_OPTIONS
        | RETRAINING_OPTIONS,
    ),
)
