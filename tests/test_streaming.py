"""Test that streaming output is unaffected by micro-batch boundaries or by batches replayed after a crash."""

import time
from datetime import UTC, datetime
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tastewatch.queries import streams_sql
from tastewatch.queries.inputs import load_stored_model
from tastewatch.queries.inputs_sql import DECODED_MESSAGES, MEASURED_READINGS
from tastewatch.sources.replay import Replay
from tastewatch.sources.tables import (
    ARRIVAL_ORDER_BY_TABLE,
    load_table,
    read_table_stream,
)
from tastewatch.sources.text import read_lines_stream
from tastewatch.sources.topics import Topics
from tastewatch.streaming.alerting import (
    AlertNotifier,
    EventTimeMonitor,
    LatencyMonitor,
)
from tastewatch.streaming.dashboard import LatencyDashboard
from tastewatch.streaming.presence import SessionMonitor, SilenceMonitor
from tastewatch.streaming.ratings import (
    ItemSummaryJob,
    ModelErrorTracker,
    RatingFileLoader,
)
from tastewatch.streaming.sensors import (
    LatencyFlagger,
    MinuteRollup,
    SensorStatisticsJob,
)
from tests.compare import assert_same_rows, run_sql
from tests.shop import timestamp_at, deliver, create_df, make_readings

# Eleven baseline latencies, then eight outliers, each far larger than all preceding values.
DIVERGING_LATENCIES = [9, 11] * 5 + [9] + [10**n for n in range(2, 10)]


def delete_last_commit(output_dir):
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output_dir).glob("_checkpoints/*/commits"):
        last_commit = max((entry.name for entry in commits_dir.glob("[0-9]*")), key=int)
        for name in (last_commit, f".{last_commit}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_with_crash(spark, awkward_dir, tmp_path):
    """Return a runner that streams a table in three batches, restarting the job for each and replaying the second."""

    def run(make_job, table_name):
        replay = Replay.of_table(
            load_table(spark, awkward_dir, table_name),
            ARRIVAL_ORDER_BY_TABLE[table_name],
            deliveries=3,
        )
        for step, _ in enumerate(replay.deliver()):
            make_job(spark, tmp_path).run(replay.stream)
            if step == 1:
                delete_last_commit(tmp_path)
        return make_job(spark, tmp_path)

    return run


def query_late_readings(data_dir, max_delay_seconds):
    delay_expr = "abs(epoch_us(received_at) - epoch_us(measured_at))"
    return run_sql(
        data_dir,
        f"FROM {MEASURED_READINGS} WHERE {delay_expr} > {max_delay_seconds} * 1000000",
    )


def final_outbox(job):
    job.close()
    return job.outbox.read()


def readings_to_messages(readings, topic="latency"):
    return [
        (reading_id, topic, 0, str(sensor), str(latency), received_at)
        for reading_id, sensor, latency, _, received_at in readings
    ]


@pytest.mark.parametrize(
    ("make_job", "result", "statement"),
    [
        (AlertNotifier, final_outbox, streams_sql.NOTIFY_ALERTS),
        (
            SensorStatisticsJob,
            lambda job: job.statistics.read(),
            streams_sql.STREAM_SENSOR_STATE,
        ),
        (SessionMonitor, SessionMonitor.sessions, streams_sql.STREAM_EXPIRING_STATE),
        (
            SilenceMonitor,
            lambda job: job.silences.read(),
            streams_sql.STREAM_SILENT_SENSORS,
        ),
        (
            LatencyFlagger,
            lambda job: job.flags.read().select(
                "reading_id", "sensor", "n_before", "abnormal"
            ),
            streams_sql.STREAM_LATENCY_FLAGS,
        ),
    ],
    ids=["notifications", "statistics", "sessions", "silences", "flags"],
)
def test_sensor_reading_jobs_recover_after_crash(
    run_with_crash, awkward_dir, make_job, result, statement
):
    assert_same_rows(
        result(run_with_crash(make_job, "sensor_readings")),
        run_sql(awkward_dir, statement),
    )


def test_latency_monitor_recovers_alerts_quarantine_and_dashboard(
    spark, run_with_crash, awkward_dir
):
    monitor = run_with_crash(LatencyMonitor, "sensor_messages")
    for _ in range(2):
        assert_same_rows(
            monitor.close(), run_sql(awkward_dir, streams_sql.MONITOR_LATENCY)
        )
    assert_same_rows(
        monitor.quarantine.read(),
        run_sql(awkward_dir, f"FROM {DECODED_MESSAGES} WHERE status <> 'ok'"),
    )
    assert_same_rows(
        spark.table("sensor_data"),
        run_sql(awkward_dir, streams_sql.PUBLISH_LATENCY_DASHBOARD),
    )
    with pytest.raises(RuntimeError, match="closed"):
        monitor.start(read_table_stream(spark, awkward_dir, "sensor_messages"))


def test_event_time_monitor_recovers_alerts_and_quarantines_late_readings(
    run_with_crash, awkward_dir
):
    monitor = run_with_crash(EventTimeMonitor, "sensor_readings")
    assert_same_rows(
        monitor.close(), run_sql(awkward_dir, streams_sql.STREAM_EVENT_TIME_ALERTS)
    )
    assert_same_rows(monitor.late.read(), query_late_readings(awkward_dir, 10))


def test_rollup_recovers_and_quarantines_late_readings(run_with_crash, awkward_dir):
    rollup = run_with_crash(MinuteRollup, "sensor_readings")
    assert_same_rows(
        rollup.minutes.read(), run_sql(awkward_dir, streams_sql.STREAM_LATENCY_ROLLUP)
    )
    assert_same_rows(rollup.late(), query_late_readings(awkward_dir, 60))


def test_item_summaries_recover_without_reinitializing_state(
    run_with_crash, awkward_dir
):
    def make_job(spark, output_dir):
        job = ItemSummaryJob(spark, output_dir)
        job.start_from(load_table(spark, awkward_dir, "ratings"))
        return job

    job = run_with_crash(make_job, "new_ratings")
    assert_same_rows(
        job.summaries(), run_sql(awkward_dir, streams_sql.STREAM_ITEM_SUMMARY)
    )


def test_model_error_tracker_recovers_after_crash(spark, run_with_crash, awkward_dir):
    model = load_stored_model(spark, awkward_dir)
    tracker = run_with_crash(
        lambda spark, output_dir: ModelErrorTracker(spark, output_dir, model),
        "new_ratings",
    )
    assert_same_rows(
        tracker.daily_errors(), run_sql(awkward_dir, streams_sql.STREAM_MODEL_ERROR)
    )


@pytest.mark.parametrize(
    "received_at",
    [timestamp_at(0), datetime.fromtimestamp(0, UTC)],
    ids=["recent", "at the epoch"],
)
def test_records_are_deduplicated_across_batches(spark, tmp_path, received_at):
    first = (1, "ann", "tea", 4.0, None, received_at)
    second = (2, "bob", "tea", 2.0, None, received_at)
    readings = make_readings([0.0, 6.0])
    summary_job = ItemSummaryJob(spark, tmp_path / "items")
    rollup = MinuteRollup(spark, tmp_path / "minutes")
    for rating_batch, reading_batch in (
        ([first] * 40, readings[:1]),
        (
            [first, second],
            [(7, 1, -0.0, timestamp_at(0), timestamp_at(1)), readings[1]],
        ),
    ):
        deliver(tmp_path / "feed", rating_batch, "new_ratings")
        deliver(tmp_path / "readings", reading_batch, "sensor_readings")
        summary_job.run(read_table_stream(spark, str(tmp_path / "feed"), "new_ratings"))
        rollup.run(
            read_table_stream(spark, str(tmp_path / "readings"), "sensor_readings")
        )
    assert_same_rows(summary_job.summaries(), [("tea", 3.0, 2, 2)])
    assert_same_rows(rollup.minutes.read(), [(1, timestamp_at(0), 2, 3.0, 0.0, 6.0)])


def test_notification_is_written_before_close_even_if_first_write_fails(
    spark, tmp_path, monkeypatch
):
    deliver(
        tmp_path / "in",
        make_readings(DIVERGING_LATENCIES + [10] * 20),
        "sensor_readings",
    )
    stream = read_table_stream(spark, str(tmp_path / "in"), "sensor_readings")
    failing_notifier = AlertNotifier(spark, tmp_path / "out")
    monkeypatch.setattr(failing_notifier.outbox, "write", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        failing_notifier.run(stream)
    notifier = AlertNotifier(spark, tmp_path / "out")
    notifier.run(stream)
    assert_same_rows(notifier.outbox.read(), [(1, timestamp_at(17), 6)])


def test_warm_up_is_idempotent_across_restarts(spark, tmp_path):
    history_df = create_df(spark, make_readings([9, 11] * 6), "sensor_readings")
    for reading in make_readings([50, 10]):
        deliver(tmp_path / "in", [reading], "sensor_readings")
        flagger = LatencyFlagger(spark, tmp_path / "out")
        flagger.warm_up(history_df)
        flagger.run(read_table_stream(spark, str(tmp_path / "in"), "sensor_readings"))
    assert_same_rows(
        flagger.flags.read().select("n_before", "abnormal"), [(12, 1), (13, 0)]
    )


def test_silent_sensor_is_reported_and_its_session_expires_before_it_resumes(
    spark, tmp_path
):
    silence_monitor = SilenceMonitor(spark, tmp_path / "silences")
    session_monitor = SessionMonitor(spark, tmp_path / "sessions")
    deliver(
        tmp_path / "in",
        make_readings([1]) + make_readings([1] * 40, sensor=2, first_id=10),
        "sensor_readings",
    )
    stream = read_table_stream(spark, str(tmp_path / "in"), "sensor_readings")
    silence_monitor.run(stream)
    session_monitor.run(stream)
    assert_same_rows(silence_monitor.silences.read(), [(1, timestamp_at(0), None)])
    assert_same_rows(session_monitor.open.latest().rows.select("sensor"), [(2,)])
    deliver(tmp_path / "in", [(99, 1, None, None, timestamp_at(45))], "sensor_readings")
    silence_monitor.run(stream)
    assert_same_rows(
        silence_monitor.silences.read(), [(1, timestamp_at(0), timestamp_at(45))]
    )


def test_dashboard_is_queryable_while_running_and_evicts_old_rows(spark, tmp_path):
    messages = readings_to_messages(make_readings([10] * 200))
    deliver(
        tmp_path / "in",
        readings_to_messages(make_readings([1]), topic="other"),
        "sensor_messages",
    )
    stream = Topics(("latency",), folder=str(tmp_path / "in")).watch(spark)
    (first_query,) = LatencyDashboard(spark, tmp_path / "out").start(stream)
    dashboard = LatencyDashboard(spark, tmp_path / "out")
    try:
        (query,) = dashboard.start(stream, every="0 seconds")
        assert not first_query.isActive and spark.table("sensor_data").isEmpty()
        for start, end, expected in (
            (0, 20, ("23:58:00", "23:58:19", 20)),
            (20, 200, ("00:00:50", "00:01:19", 30)),
        ):
            deliver(tmp_path / "in", messages[start:end], "sensor_messages")
            query.processAllAvailable()
            assert (
                spark.sql(
                    "SELECT min(time), max(time), count(*) FROM sensor_data"
                ).first()
                == expected
            )
        assert spark.read.parquet(dashboard.recent.folder.path).count() == 60
    finally:
        dashboard.stop()
    assert not spark.streams.active


def test_each_text_file_is_loaded_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Synthetic files, each with one intentionally malformed line.
    for name, text in (
        ("a.txt", "ann::tea::4\nuser::item::rating\n"),
        ("b.txt", "\nbob::tea::2\nbob::jam::3\n"),
    ):
        (tmp_path / "in" / name).write_text(text)
        loader = RatingFileLoader(spark, tmp_path / "out")
        loader.run(read_lines_stream(spark, str(tmp_path / "in")))
        delete_last_commit(tmp_path / "out")
    assert_same_rows(
        loader.ratings.read(),
        [("ann", "tea", 4.0), ("bob", "tea", 2.0), ("bob", "jam", 3.0)],
    )
    rejected_df = loader.quarantine.read().select("file_name", "reason")
    assert_same_rows(
        rejected_df, [("a.txt", "rating_not_numeric"), ("b.txt", "field_count")]
    )
    assert_same_rows(
        loader.load_log(), [("a.txt", 2, 1, 1, 4.0), ("b.txt", 3, 2, 1, 2.5)]
    )


def test_stop_waits_for_running_batch_to_finish(spark, tmp_path, monkeypatch):
    deliver(tmp_path / "in", make_readings([9, 11]), "sensor_readings")
    flagger = LatencyFlagger(spark, tmp_path / "out")
    write_started = Event()
    original_write = flagger.flags.write

    def write_with_delay(*args):
        write_started.set()
        time.sleep(1)
        original_write(*args)

    monkeypatch.setattr(flagger.flags, "write", write_with_delay)
    (query,) = flagger.start(
        read_table_stream(spark, str(tmp_path / "in"), "sensor_readings")
    )
    assert write_started.wait(60)
    flagger.stop()
    assert not query.isActive and query.exception() is None
    assert (Path(flagger.checkpoint("flags")) / "commits" / "0").exists()
    assert flagger.flags.read().count() == 2


def test_rating_arriving_days_out_of_order_is_counted_exactly_once(
    spark, tmp_path, awkward_dir
):
    earliest, delayed, later, latest = (
        (n, "ann", "tea", 1.0 + n, None, timestamp_at(n * 3 * 86_400)) for n in range(4)
    )
    summary_job = ItemSummaryJob(spark, tmp_path / "items")
    tracker = ModelErrorTracker(
        spark, tmp_path / "errors", load_stored_model(spark, awkward_dir)
    )
    for batch in ([earliest, later], [latest], [delayed, earliest], [delayed]):
        deliver(tmp_path / "feed", batch, "new_ratings")
        for job in (summary_job, tracker):
            job.run(read_table_stream(spark, str(tmp_path / "feed"), "new_ratings"))
    assert_same_rows(summary_job.summaries(), [("tea", 2.5, 4, 4)])
    assert [day.n_ratings for day in tracker.daily_errors().collect()] == [1] * 4


def test_out_of_order_readings_update_their_minute_window(spark, tmp_path):
    readings = make_readings(range(20), step=30)
    rollup = MinuteRollup(spark, tmp_path / "out")
    for batch in (readings[1:], readings[:2]):
        deliver(tmp_path / "in", batch, "sensor_readings")
        rollup.run(read_table_stream(spark, str(tmp_path / "in"), "sensor_readings"))
    expected = [
        (1, timestamp_at(30 * n), 2, n + 0.5, float(n), n + 1.0)
        for n in range(0, 20, 2)
    ]
    assert_same_rows(rollup.minutes.read(), expected)


def test_dashboard_retains_about_one_minute_of_data_across_restarts(spark, tmp_path):
    messages = readings_to_messages(make_readings([10] * 177))
    for start in range(0, 177, 59):
        deliver(tmp_path / "in", messages[start : start + 59], "sensor_messages")
        dashboard = LatencyDashboard(spark, tmp_path / "out")
        dashboard.run(read_table_stream(spark, str(tmp_path / "in"), "sensor_messages"))
    assert dashboard.recent.shown().count() == 30
    assert 60 <= spark.read.parquet(dashboard.recent.folder.path).count() < 65
