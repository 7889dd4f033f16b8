"""DuckDB SQL queries that compute the expected final output of each streaming job over the full recorded input."""

from tastewatch.queries.inputs_sql import (
    FINITE_READINGS,
    IS_USABLE,
    MEASURED_READINGS,
    PARSED_LINES,
    SCORED_FEED,
    VALID_MESSAGES,
)
from tastewatch.queries.latencies_sql import (
    alerting_windows,
    flagged_readings,
    second,
    time_of_day,
)

_READING_ARRIVAL_ORDER = "received_at, reading_id"
_MESSAGE_ARRIVAL_ORDER = "appended_at NULLS FIRST, topic, msg_partition, msg_offset"


def _on_time_readings(seconds: int) -> str:
    delay = "abs(epoch_us(received_at) - epoch_us(measured_at))"
    return f"(SELECT * FROM {MEASURED_READINGS} WHERE {delay} <= {seconds} * 1000000)"


MONITOR_LATENCY = f"""
SELECT sensor, window_start, window_end, n_abnormal
FROM {alerting_windows(flagged_readings(VALID_MESSAGES, _MESSAGE_ARRIVAL_ORDER), "appended_at")}"""

MONITOR_LIVE_TOPICS = f"""
SELECT to_timestamp(start + 9) AS batch_time, sensor, n_abnormal
FROM {alerting_windows(flagged_readings(VALID_MESSAGES, _MESSAGE_ARRIVAL_ORDER), "appended_at")}"""

LIVE_MONITOR_STATE = f"""
SELECT sensor, count(*) AS n, avg(latency) AS mean, stddev_samp(latency) AS stddev
FROM {VALID_MESSAGES} GROUP BY sensor"""

MONITOR_STATUS_BOARD = f"""
WITH flags AS (SELECT *, {second("appended_at")} AS sent FROM {flagged_readings(VALID_MESSAGES, _MESSAGE_ARRIVAL_ORDER)})
SELECT sensor, timestamp, count(*) FILTER (sent = timestamp) AS n_messages,
       avg(latency) FILTER (sent = timestamp) AS avg_latency, sum(abnormal)::bigint AS n_abnormal,
       n_abnormal > 5 AS alerting
FROM (SELECT *, sent + unnest(range(10)) AS timestamp FROM flags), (SELECT max(sent) AS newest FROM flags)
WHERE timestamp BETWEEN newest - 29 AND newest GROUP BY sensor, timestamp HAVING n_messages > 0 OR n_abnormal > 5"""

_SENT_READINGS = f"""(
    SELECT *, coalesce(measured_at, received_at) AS sent_at FROM {FINITE_READINGS}
    WHERE try_cast(sensor AS int) IS NOT NULL)"""
READINGS_TO_NOTIFICATIONS = f"""
SELECT sensor, window_start, window_end, n_abnormal,
       lag(start) OVER (PARTITION BY sensor ORDER BY start) IS DISTINCT FROM start - 1 AS notified
FROM {alerting_windows(flagged_readings(_SENT_READINGS, "sent_at, reading_id"), "sent_at")}"""

PUBLISH_LATENCY_DASHBOARD = f"""
SELECT *, {time_of_day("timestamp")} AS time
FROM (SELECT sensor, latency, {second("appended_at")} AS timestamp FROM {VALID_MESSAGES})
QUALIFY timestamp > max(timestamp) OVER () - 30"""

NOTIFY_ALERTS = f"""
SELECT sensor, window_end, n_abnormal
FROM {alerting_windows(flagged_readings(FINITE_READINGS, _READING_ARRIVAL_ORDER), "received_at")}
QUALIFY lag(start) OVER (PARTITION BY sensor ORDER BY start) IS DISTINCT FROM start - 1"""

STREAM_EVENT_TIME_ALERTS = f"""
SELECT sensor, window_start, window_end, n_abnormal
FROM {alerting_windows(flagged_readings(_on_time_readings(10), "measured_at, reading_id"), "measured_at")}"""

_NULLABLE_LATENCY_READINGS = """(
    SELECT * REPLACE (CASE WHEN isfinite(latency) THEN latency END AS latency)
    FROM sensor_readings WHERE sensor IS NOT NULL)"""
STREAM_LATENCY_FLAGS = f"SELECT reading_id, sensor, n_before, abnormal FROM {flagged_readings(_NULLABLE_LATENCY_READINGS, _READING_ARRIVAL_ORDER)}"

_READINGS_THEN_MESSAGES = f"(SELECT sensor, latency FROM {FINITE_READINGS} UNION ALL BY NAME FROM {VALID_MESSAGES})"
STREAM_WARM_START_FLAGS = f"""
SELECT topic, msg_partition, msg_offset, sensor, n_before, abnormal
FROM {flagged_readings(_READINGS_THEN_MESSAGES, _MESSAGE_ARRIVAL_ORDER)} WHERE topic IS NOT NULL"""

STREAM_SENSOR_STATE = f"""
SELECT sensor, count(*) AS n, sum(latency) AS total, sum(latency * latency) AS total_squares, avg(latency) AS mean,
       stddev_samp(latency) AS stddev, count(*) > 10 AS warmed_up
FROM {FINITE_READINGS} GROUP BY sensor"""

STREAM_EXPIRING_STATE = f"""
WITH paused AS (
    SELECT *, epoch_us(received_at) - epoch_us(lag(received_at) OVER arrival) AS pause
    FROM {FINITE_READINGS} WINDOW arrival AS (PARTITION BY sensor ORDER BY {_READING_ARRIVAL_ORDER})),
sessions AS (
    SELECT *, count(*) FILTER (pause > 30000000) OVER (PARTITION BY sensor ORDER BY {_READING_ARRIVAL_ORDER}) AS session
    FROM paused)
SELECT sensor, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_readings,
       sum(abnormal)::bigint AS n_abnormal
FROM {flagged_readings("sessions", _READING_ARRIVAL_ORDER, "sensor, session")} GROUP BY sensor, session"""

STREAM_SILENT_SENSORS = """
WITH signs AS (SELECT DISTINCT sensor, received_at FROM sensor_readings WHERE sensor IS NOT NULL)
SELECT sensor, received_at AS last_seen_at,
       lead(received_at) OVER (PARTITION BY sensor ORDER BY received_at) AS resumed_at
FROM signs
QUALIFY epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at) > 10000000"""

STREAM_LATENCY_ROLLUP = f"""
SELECT sensor, to_timestamp(floor({second("measured_at")} / 60) * 60) AS minute_start, count(*) AS n_readings,
       avg(latency) AS avg_latency, min(latency) AS min_latency, max(latency) AS max_latency
FROM (SELECT DISTINCT sensor, measured_at, latency FROM {_on_time_readings(60)}) GROUP BY ALL"""

STREAM_IMPORT_RATINGS = f"""
SELECT file_name, count(*) AS n_lines, count(*) - count(reason) AS n_loaded, count(reason) AS n_rejected,
       avg(rating) FILTER (reason IS NULL) AS avg_rating
FROM {PARSED_LINES} GROUP BY file_name"""

STREAM_ITEM_SUMMARY = """
SELECT item_key, avg(rating) AS avg_rating, count(*) AS num_ratings, count(received_at) AS num_new
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT DISTINCT * FROM new_ratings)
WHERE item_key IS NOT NULL AND isfinite(rating) GROUP BY item_key"""

STREAM_MODEL_ERROR = f"""
SELECT make_timestamp(epoch_us(coalesce(rated_at, received_at)))::date AS day, count(*) AS n_ratings,
       count(prediction) AS n_scored, sqrt(avg((prediction - rating) ** 2)) AS rmse
FROM {SCORED_FEED} WHERE {IS_USABLE} GROUP BY day"""
