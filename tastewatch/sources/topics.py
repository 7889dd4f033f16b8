"""Read and write latency messages using Kafka topics or a Parquet directory that emulates them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.functions.clock import MICROS_PER_SECOND
from tastewatch.functions.columns import evaluate_once, long_array
from tastewatch.functions.numbers import is_finite, parse_decimal, parse_int32
from tastewatch.sources.folder import Folder
from tastewatch.sources.tables import MESSAGE_SCHEMA

DECODED_SCHEMA = f"{MESSAGE_SCHEMA}, sensor bigint, latency double, status string"
ALL_TOPICS_PATTERN = "(?s).*"
MESSAGES_PER_BATCH = 1_000_000
MESSAGES_PER_FILE = 1_000_000


@dataclass(frozen=True)
class Topics:
    """A topic subscription (``names`` or a regex ``pattern``) and its backend (``brokers`` or ``folder``).

    Kafka micro-batches are limited to ``messages_per_batch``. File micro-batches read the oldest files first, up to
    ``bytes_per_batch`` or ``files_per_batch``; each file written holds at most about ``messages_per_batch`` messages.
    ``options`` are passed through to the Kafka connector, e.g. for security settings or starting offsets.
    """

    names: tuple[str, ...] = ()
    pattern: str | None = None
    brokers: str | None = None
    folder: str | None = None
    messages_per_batch: int = MESSAGES_PER_BATCH
    bytes_per_batch: int | None = None
    files_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.names, str) or not all(
            name and name.strip() for name in self.names
        ):
            raise ValueError(
                f"topic names must be a sequence of non-blank texts, got {self.names!r}"
            )
        if bool(self.names) == bool(self.pattern):
            raise ValueError("give either topic names or a topic pattern")
        if bool(self.brokers) == bool(self.folder):
            raise ValueError("give either brokers or a folder")
        if self.messages_per_batch < 1 or (
            self.bytes_per_batch and self.files_per_batch
        ):
            raise ValueError(
                "a batch needs at least one message, and can be limited by bytes or by files, not both"
            )
        for address in self.brokers.split(",") if self.brokers else ():
            host, _, port = address.strip().rpartition(":")
            if not host or not port.isdigit():
                raise ValueError(f"a broker is given as host:port, got {address!r}")

    def kafka_options(self) -> dict[str, str]:
        """Return the Kafka source options for this subscription."""
        subscription = (
            {"subscribe": ",".join(self.names)}
            if self.names
            else {"subscribePattern": self.pattern}
        )
        return {
            **subscription,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self._connection(),
        }

    def watch(self, spark: SparkSession) -> DataFrame:
        """Read all subscribed topics as a single stream of raw messages."""
        if self.brokers:
            return from_kafka_records(
                spark.readStream.format("kafka").options(**self.kafka_options()).load()
            )
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder).filter(self._is_chosen())

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read all messages currently in the subscribed topics."""
        if self.brokers:
            return from_kafka_records(
                spark.read.format("kafka").options(**self.kafka_options()).load()
            )
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(self.folder).filter(self._is_chosen())

    @property
    def messages_per_file(self) -> int:
        return min(self.messages_per_batch, MESSAGES_PER_FILE)

    def send(
        self,
        messages: DataFrame,
        lag_seconds: Sequence[int] = (0,),
        name: str | None = None,
    ) -> None:
        """Publish messages produced by :func:`encode_readings`.

        The file backend writes atomically, orders files so that streams read them chronologically, and uses the
        reading ID as the offset. Sensors are distributed across one partition per entry in ``lag_seconds``, which
        sets that partition's arrival delay. ``name`` is an idempotency key: the write is skipped if the directory
        already has an entry with that name.
        """
        if self.brokers:
            to_kafka_records(messages).write.format("kafka").options(
                **self._connection()
            ).save()
            return
        folder = Folder(messages.sparkSession, self.folder)
        name = name or folder.reserve("sent").name
        if folder.has(name):
            return
        partition_expr = (
            f"int(pmod(bigint(msg_key), {len(lag_seconds)})) AS msg_partition"
        )
        records = messages.selectExpr(
            "reading_id AS msg_offset",
            "topic",
            partition_expr,
            "msg_key",
            "msg_value",
            "sent_at AS appended_at",
        )
        arrival_us = (
            F.unix_micros("appended_at")
            + long_array(lag_seconds)[F.col("msg_partition")] * MICROS_PER_SECOND
        )
        n_files = max(1, math.ceil(records.count() / self.messages_per_file))
        with folder.draft() as staging:
            partitioned_df = records.repartitionByRange(
                n_files, arrival_us, "msg_offset"
            )
            partitioned_df.sortWithinPartitions(arrival_us, "msg_offset").write.parquet(
                (staging / name).path
            )
            (staging / name).date_in_name_order()
            staging.move(name, folder)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.options}

    def _is_chosen(self) -> Column:
        return (
            F.col("topic").isin(*self.names)
            if self.names
            else F.col("topic").rlike(rf"\A(?:{self.pattern})\z")
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message table schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "topic",
        "partition AS msg_partition",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
        "timestamp AS appended_at",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    return messages.selectExpr("topic", "msg_key AS key", "msg_value AS value")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``sensor``, ``latency`` and a ``status`` of 'ok', 'bad_key' or 'bad_value'. Malformed input never raises."""
    status = (
        F.when(F.isnull("sensor"), "bad_key")
        .when(F.isnull("latency"), "bad_value")
        .otherwise("ok")
    )
    return (
        messages.withColumn(
            "sensor", evaluate_once(parse_int32("msg_key").cast("long"))
        )
        .withColumn("latency", evaluate_once(parse_decimal("msg_value")))
        .withColumn("status", status)
    )


def encode_readings(readings: DataFrame, topic: str) -> tuple[DataFrame, DataFrame]:
    """Return messages keyed by sensor, with the latency serialized losslessly as text, and the rejected readings."""
    messages = readings.filter(F.isnotnull("sensor") & is_finite("latency")).select(
        "reading_id",
        F.lit(topic).alias("topic"),
        F.col("sensor").cast("string").alias("msg_key"),
        F.col("latency").cast("string").alias("msg_value"),
        F.coalesce("measured_at", "received_at").alias("sent_at"),
    )
    reason = (
        F.when(F.isnull("sensor"), "no_sensor")
        .when(is_finite("latency"), None)
        .otherwise("latency_not_finite")
    )
    return messages, readings.withColumn("reason", reason).filter("reason IS NOT NULL")
