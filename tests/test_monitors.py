"""Test that monitors preserve alerts under batch limits and partition lag, and record late data."""

import pytest

from tastewatch.plans.latencies import notify_from_readings, publish_readings
from tastewatch.queries import streams_sql
from tastewatch.sources.replay import Replay
from tastewatch.sources.tables import (
    MESSAGE_ARRIVAL_ORDER,
    load_table,
    read_table_stream,
)
from tastewatch.sources.topics import Topics
from tastewatch.streaming.alerting import (
    AlertNotifier,
    EventTimeMonitor,
    LatencyMonitor,
    WatermarkPolicy,
)
from tastewatch.streaming.board import query_monitor
from tastewatch.streaming.live import LiveMonitor
from tests.compare import assert_same_rows, run_sql, wait_until
from tests.shop import (
    timestamp_at,
    deliver,
    create_df,
    make_readings,
    write_test_dataset,
)
from tests.test_streaming import (
    DIVERGING_LATENCIES,
    delete_last_commit,
    readings_to_messages,
)

LAGGING_TOPIC_MESSAGES = readings_to_messages(
    make_readings(DIVERGING_LATENCIES, sensor=4), topic="lagging"
)
AHEAD_TOPIC_MESSAGES = readings_to_messages(
    make_readings([9, 11] * 50, sensor=5), topic="ahead"
)


def run_batches(job, tmp_path, batches, table_name="sensor_messages"):
    for rows in batches:
        deliver(tmp_path / "in", rows, table_name)
        job.run(read_table_stream(job.spark, str(tmp_path / "in"), table_name))


@pytest.mark.parametrize(
    ("batches", "patience"),
    [
        (
            [
                AHEAD_TOPIC_MESSAGES + LAGGING_TOPIC_MESSAGES[:14],
                LAGGING_TOPIC_MESSAGES[14:],
            ],
            WatermarkPolicy(idle_seconds=0),
        ),
        (
            [
                AHEAD_TOPIC_MESSAGES[:20] + LAGGING_TOPIC_MESSAGES[:14],
                AHEAD_TOPIC_MESSAGES[20:],
                LAGGING_TOPIC_MESSAGES[14:],
            ],
            WatermarkPolicy(),
        ),
        (
            [AHEAD_TOPIC_MESSAGES, LAGGING_TOPIC_MESSAGES],
            WatermarkPolicy(expected=[("lagging", 0)]),
        ),
    ],
    ids=["in every batch", "skips a batch", "starts late"],
)
def test_lagging_partition_does_not_drop_alerts(spark, tmp_path, batches, patience):
    monitor = LatencyMonitor(spark, tmp_path / "out", patience=patience)
    run_batches(monitor, tmp_path, batches)
    expected = run_sql(
        write_test_dataset(
            tmp_path, {"sensor_messages": AHEAD_TOPIC_MESSAGES + LAGGING_TOPIC_MESSAGES}
        ),
        streams_sql.MONITOR_LATENCY,
    )
    assert sorted(expected["window_start"].to_pylist()) == [
        timestamp_at(second) for second in range(7, 14)
    ]
    assert_same_rows(monitor.close(), expected)
    assert not monitor.late.batch_ids() and not monitor.quarantine.batch_ids()


def test_messages_after_partition_idle_timeout_go_to_late_table(spark, tmp_path):
    monitor = LatencyMonitor(
        spark, tmp_path / "out", patience=WatermarkPolicy(idle_seconds=30)
    )
    run_batches(
        monitor,
        tmp_path,
        [
            AHEAD_TOPIC_MESSAGES[:20] + LAGGING_TOPIC_MESSAGES[:14],
            AHEAD_TOPIC_MESSAGES[20:],
            LAGGING_TOPIC_MESSAGES[14:],
        ],
    )
    assert_same_rows(
        monitor.late.read().drop("sensor", "latency", "status"),
        LAGGING_TOPIC_MESSAGES[14:],
    )


@pytest.mark.parametrize("make_job", [AlertNotifier, EventTimeMonitor])
def test_readings_behind_watermark_go_to_late_table(spark, tmp_path, make_job):
    readings = make_readings([9, 11] * 30)
    job = make_job(spark, tmp_path / "out")
    run_batches(
        job, tmp_path, [readings[5:-1], readings[:5] + readings[-1:]], "sensor_readings"
    )
    assert_same_rows(job.late.read(), readings[:5])


@pytest.mark.parametrize(("bytes_per_batch", "n_batches"), [(None, 1), (1, 4)])
def test_batch_size_limit_does_not_change_alerts(
    spark, tmp_path, awkward_dir, bytes_per_batch, n_batches
):
    topics = Topics(
        ("sensor",),
        folder=str(tmp_path / "log"),
        messages_per_batch=450,
        bytes_per_batch=bytes_per_batch,
    )
    publish_readings(
        load_table(spark, awkward_dir, "sensor_readings").repartition(4),
        topics,
        tmp_path / "aside",
    )
    monitor = LatencyMonitor(spark, tmp_path / "out")
    monitor.run(topics.watch(spark))
    assert monitor.n_finished_batches() == n_batches
    assert_same_rows(
        monitor.close(),
        run_sql(awkward_dir, streams_sql.READINGS_TO_NOTIFICATIONS).drop("notified"),
    )


def test_monitoring_pipeline_resumes_after_failure(spark, tmp_path, monkeypatch):
    rows = make_readings(DIVERGING_LATENCIES + [10] * 20, sensor=3) + make_readings(
        [9, 11] * 40, sensor=2, first_id=100
    )
    rows += [
        (900, 2**31, 9.0, timestamp_at(0), timestamp_at(0)),
        (901, None, 9.0, timestamp_at(0), timestamp_at(0)),
    ]

    def run_pipeline():
        readings_df = create_df(spark, rows, "sensor_readings")
        return notify_from_readings(
            readings_df, tmp_path / "out", lag_seconds=(0, 60), messages_per_batch=50
        )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LatencyMonitor, "close", lambda _: 1 / 0)
        run_pipeline()
    assert_same_rows(read_output("outbox").drop("batch_id"), [(3, timestamp_at(17), 6)])
    delete_last_commit(tmp_path / "out")
    for _ in range(2):
        assert_same_rows(
            run_pipeline().select("window_end", "notified"),
            [(timestamp_at(end), end == 17) for end in range(17, 24)],
        )
    assert [
        read_output(name).count() for name in ("outbox", "quarantine", "set_aside")
    ] == [1, 1, 1]


def test_live_monitor_reports_while_idle_and_is_queryable_from_other_sessions(
    spark, tmp_path
):
    messages = readings_to_messages(
        make_readings(DIVERGING_LATENCIES, sensor=4)
        + make_readings([9, 11] * 10, sensor=5, first_id=100)
    )
    # Synthetic message, deliberately malformed.
    malformed_message = (900, "latency", 1, "4", "NaN", timestamp_at(4))
    reports = []
    monitor = LiveMonitor(spark, tmp_path / "out", report=reports.append)
    deliver(tmp_path / "in", messages[:8][::-1], "sensor_messages")
    try:
        assert (
            len(
                monitor.start(
                    Topics(("latency",), folder=str(tmp_path / "in")).watch(spark)
                )
            )
            == 1
        )
        wait_until(lambda: reports)
        deliver(
            tmp_path / "in", [malformed_message, *messages[8:][::-1]], "sensor_messages"
        )
        wait_until(
            lambda: sum(report.endswith("sensor 4: 8") for report in reports) >= 2
        )
        query = """SELECT sensor, count(*), max(alerting), (SELECT max(n_abnormal) FROM alerts)
                      FROM sensor_data JOIN status_board USING (sensor, timestamp) GROUP BY sensor"""
        result_rows = query_monitor(
            spark.newSession(), tmp_path / "out", query
        ).collect()
    finally:
        monitor.stop()
    assert reports[0].endswith("no alerts")
    assert_same_rows(result_rows, [(4, 19, True, 8), (5, 20, False, 8)])
    assert_same_rows(
        monitor.histories.summary().select("sensor", "n"), [(4, 19), (5, 20)]
    )
    assert_same_rows(
        monitor.quarantine.read().select("msg_offset", "status"), [(900, "bad_value")]
    )
    assert spark.table("sensor_data").count() == len(messages)


@pytest.mark.parametrize("deliveries", [1, 5])
def test_replay_alerts_on_diverging_latency_but_not_isolated_spikes(
    spark, tmp_path, deliveries
):
    spiky_readings = make_readings(
        ([9, 11] * 9 + [10, 100]) * 12, sensor=5, first_id=100
    )
    messages_df = create_df(
        spark,
        readings_to_messages(
            make_readings(DIVERGING_LATENCIES, sensor=4) + spiky_readings
        ),
        "sensor_messages",
    )
    reports = []
    monitor = LiveMonitor(spark, tmp_path, report=reports.append, recorded=True)
    monitor.backfill(Replay.of_table(messages_df, MESSAGE_ARRIVAL_ORDER, deliveries))
    assert len(reports) == deliveries
    expected = [
        (timestamp_at(second), 4, count)
        for second, count in enumerate([6, 7, 8, 8, 8, 7, 6], start=16)
    ]
    assert_same_rows(monitor.alerts_by_second(), expected)
