import math

import pytest

from tastewatch.plans.latencies import publish_readings
from tastewatch.queries.inputs_sql import FINITE_READINGS
from tastewatch.queries.latencies import publish_sensor_messages
from tastewatch.sources.store import Table
from tastewatch.sources.topics import (
    Topics,
    decode_messages,
    encode_readings,
    from_kafka_records,
    to_kafka_records,
)
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.shop import timestamp_at, create_df, make_readings

# Placeholder address; no test connects to it.
BROKERS = "broker.invalid:9092"


@pytest.mark.parametrize(
    "settings",
    [
        {"brokers": BROKERS},
        {"names": ("a",)},
        {"names": "a", "brokers": BROKERS},
        {"names": ("a", " "), "brokers": BROKERS},
        {"names": ("a",), "pattern": "a.*", "brokers": BROKERS},
        {"names": ("a",), "brokers": "fill this in"},
        {"names": ("a",), "brokers": BROKERS, "folder": "messages"},
    ],
)
def test_rejects_incomplete_or_conflicting_settings(settings):
    with pytest.raises(ValueError):
        Topics(**settings)


def test_multiple_topics_share_one_rate_limited_subscription():
    topics = Topics(
        ("a", "b"),
        brokers=BROKERS,
        messages_per_batch=5,
        options={"startingOffsets": "earliest"},
    )
    assert topics.kafka_options() == {
        "kafka.bootstrap.servers": BROKERS,
        "subscribe": "a,b",
        "maxOffsetsPerTrigger": "5",
        "startingOffsets": "earliest",
    }


def test_published_latencies_round_trip_exactly_and_invalid_readings_are_quarantined(
    spark, tmp_path
):
    valid_readings = make_readings(
        [0.1 + 0.2, -1, 0, 5e-324, 1.7976931348623157e308, 2e-3, 1e23], sensor=-7
    )
    invalid_readings = [
        (90, None, 1.0, None, timestamp_at(0)),
        (91, 1, None, None, timestamp_at(0)),
        (92, 1, math.nan, None, timestamp_at(0)),
    ]
    missing_event_time = [(93, 1, 2.5, None, timestamp_at(8))]
    topics = Topics(("sensor",), folder=str(tmp_path / "log"))
    publish_readings(
        create_df(
            spark,
            valid_readings + invalid_readings + missing_event_time,
            "sensor_readings",
        ),
        topics,
        tmp_path / "aside",
    )
    other_topic = Topics(("sensors",), folder=topics.folder)
    publish_readings(
        create_df(spark, missing_event_time, "sensor_readings"),
        other_topic,
        tmp_path / "other",
    )

    for reader in (topics, Topics(pattern="s.nsor", folder=topics.folder)):
        decoded_df = decode_messages(reader.read(spark)).select(
            "msg_offset", "sensor", "latency", "appended_at"
        )
        assert_same_rows(
            decoded_df,
            [(*row[:3], row[4]) for row in valid_readings + missing_event_time],
            tolerance=0,
        )
    assert_same_rows(
        Table(spark, tmp_path / "aside").read().select("reading_id", "reason"),
        [(90, "no_sensor"), (91, "latency_not_finite"), (92, "latency_not_finite")],
    )


def test_edge_case_readings_are_published_as_text_python_can_parse(spark, awkward_dir):
    messages = rows_of(publish_sensor_messages(spark, awkward_dir))
    decoded_rows = [
        (reading_id, topic, key, float(value), sent_at)
        for reading_id, topic, key, value, sent_at in messages
    ]
    expected_sql = f"""SELECT reading_id, 'sensor', sensor::varchar, latency, coalesce(measured_at, received_at)
                   FROM {FINITE_READINGS}"""
    assert_same_rows(decoded_rows, run_sql(awkward_dir, expected_sql), tolerance=0)


def test_messages_round_trip_through_kafka_record_schema(spark):
    messages_df, _ = encode_readings(
        create_df(spark, make_readings([9.25], sensor=3), "sensor_readings"), "sensor"
    )
    kafka_df = to_kafka_records(messages_df).selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "topic",
        "1 AS partition",
        "7L AS offset",
        "now() AS timestamp",
    )
    decoded_df = decode_messages(from_kafka_records(kafka_df)).drop("appended_at")
    assert_same_rows(decoded_df, [(7, "sensor", 1, "3", "9.25", 3, 9.25, "ok")])
