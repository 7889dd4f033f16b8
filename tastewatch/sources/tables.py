"""Schemas and readers for the input tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_SCHEMA = "rating_id bigint, user_key string, item_key string, rating double, rated_at timestamp"
READING_SCHEMA = "reading_id bigint, sensor bigint, latency double, measured_at timestamp, received_at timestamp"
MESSAGE_SCHEMA = "msg_offset bigint, topic string, msg_partition int, msg_key string, msg_value string, appended_at timestamp"

SCHEMAS = {
    "rating_lines": "file_name string, line string",
    "ratings": RATING_SCHEMA,
    "new_ratings": f"{RATING_SCHEMA}, received_at timestamp",
    "user_factors": "user_id bigint, user_key string, features array<float>",
    "item_factors": "item_id bigint, item_key string, features array<float>",
    "sensor_messages": MESSAGE_SCHEMA,
    "sensor_readings": READING_SCHEMA,
}

MESSAGE_PARTITION_KEYS = ("topic", "msg_partition")
# Sort keys that define the arrival order of each feed.
READING_ARRIVAL_ORDER = ("received_at", "reading_id")
MESSAGE_ARRIVAL_ORDER = ("appended_at", *MESSAGE_PARTITION_KEYS, "msg_offset")
RATING_ARRIVAL_ORDER = ("received_at", "rating_id")
ARRIVAL_ORDER_BY_TABLE = {
    "sensor_readings": READING_ARRIVAL_ORDER,
    "sensor_messages": MESSAGE_ARRIVAL_ORDER,
    "new_ratings": RATING_ARRIVAL_ORDER,
}


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if available to avoid a schema inference job."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
