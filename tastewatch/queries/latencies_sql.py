"""DuckDB reference SQL for the latency queries."""

from tastewatch.queries.inputs_sql import DECODED_MESSAGES, MEASURED_READINGS

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def flagged_readings(
    readings: str,
    order_by: str,
    group_key: str = "sensor",
    frame: str = _PRECEDING_ROWS_FRAME,
) -> str:
    """Build a subquery adding ``n_before``, ``mean`` and ``stddev`` over ``frame``, plus the ``abnormal`` flag."""
    return f"""(
    SELECT *, coalesce(n_before > 10 AND abs(latency - mean) >= 2 * stddev, false)::int AS abnormal
    FROM (
        SELECT *, count(latency) OVER past AS n_before, min(latency) OVER past = max(latency) OVER past AS is_steady,
               CASE WHEN is_steady THEN min(latency) OVER past ELSE avg(latency) OVER past END AS mean,
               CASE WHEN is_steady THEN 0 ELSE stddev_samp(latency) OVER past END AS stddev
        FROM {readings} WINDOW past AS (PARTITION BY {group_key} ORDER BY {order_by} {frame})))"""


def second(time_col: str) -> str:
    return f"floor(epoch_us({time_col}) / 1000000)::bigint"


def alerting_windows(flags: str, time_col: str) -> str:
    """Build a subquery for each sensor's ten-second sliding windows with more than five abnormal readings."""
    return f"""(
    SELECT sensor, start, to_timestamp(start) AS window_start, to_timestamp(start + 10) AS window_end,
           sum(abnormal)::bigint AS n_abnormal, count(*) AS n_readings
    FROM (SELECT *, {second(time_col)} - unnest(range(10)) AS start FROM {flags})
    GROUP BY sensor, start HAVING n_abnormal > 5)"""


def time_of_day(seconds: str) -> str:
    return f"strftime(make_timestamp({seconds} * 1000000), '%H:%M:%S')"


_FLAGS = flagged_readings(MEASURED_READINGS, "measured_at, reading_id")
_ALERTS = alerting_windows(_FLAGS, "measured_at")
_TIMESTAMPED_READINGS = (
    f"(SELECT *, {second('measured_at')} AS timestamp FROM {MEASURED_READINGS})"
)

RUNNING_LATENCY_STATS = f"""
SELECT *, mean - 2 * stddev AS lower_bound, mean + 2 * stddev AS upper_bound
FROM (
    SELECT reading_id, sensor, n_before, CASE WHEN n_before > 10 THEN mean END AS mean,
           CASE WHEN n_before > 10 THEN stddev END AS stddev
    FROM {_FLAGS})"""

LATENCY_FLAGS = (
    f"SELECT reading_id, sensor, measured_at, latency, abnormal FROM {_FLAGS}"
)

_LAST_MINUTE_FRAME = "RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING"
TRAILING_BAND_FLAGS = f"""
SELECT reading_id, sensor, n_before AS n_baseline, abnormal
FROM {flagged_readings(MEASURED_READINGS, "epoch_us(measured_at)", frame=_LAST_MINUTE_FRAME)}"""

SLOW_STREAKS = f"""
WITH marked AS (SELECT *, abnormal = 1 AND latency > mean AS is_slow FROM {_FLAGS}),
numbered AS (SELECT *, count(*) FILTER (NOT is_slow) OVER (PARTITION BY sensor ORDER BY n_before) AS streak FROM marked)
SELECT arg_min(reading_id, n_before) AS first_reading_id, sensor, min(measured_at) AS started_at,
       max(measured_at) AS ended_at, count(*) AS n_readings, avg(latency) AS avg_latency
FROM numbered WHERE is_slow GROUP BY sensor, streak HAVING n_readings > 5"""

LATENCY_ALERTS = f"SELECT * EXCLUDE (start) FROM {_ALERTS}"

ALERT_INCIDENTS = f"""
WITH marked AS (
    SELECT *, coalesce(start - lag(start) OVER (PARTITION BY sensor ORDER BY start) > 10, true) AS opens
    FROM {_ALERTS}),
spans AS (
    SELECT sensor, min(window_start) AS started_at, max(window_end) AS ended_at, count(*) AS n_windows
    FROM (SELECT *, sum(opens::int) OVER (PARTITION BY sensor ORDER BY start) AS incident FROM marked)
    GROUP BY sensor, incident)
SELECT sensor, started_at, ended_at, n_windows, count(*) AS n_abnormal, max(latency) AS max_latency
FROM spans JOIN {_FLAGS} USING (sensor)
WHERE abnormal = 1 AND measured_at >= started_at AND measured_at < ended_at GROUP BY ALL"""

ALERT_RULE_BACKTEST = f"""
WITH widths(n_sigmas) AS (VALUES (2), (3), (4)), limits(threshold) AS (VALUES (3), (5), (8)),
outliers AS MATERIALIZED (
    SELECT n_sigmas AS width, sensor, measured_at FROM {_FLAGS}, widths
    WHERE n_before > 10 AND abs(latency - mean) >= n_sigmas * stddev),
windows AS (
    SELECT width, sensor, start, count(*) AS n
    FROM (SELECT *, {second("measured_at")} - unnest(range(10)) AS start FROM outliers) GROUP BY ALL)
SELECT n_sigmas, threshold, (SELECT count(*) FROM outliers WHERE width = n_sigmas) AS n_abnormal,
       count(sensor) AS n_alerts, count(DISTINCT sensor) AS n_sensors
FROM (SELECT * FROM widths, limits) LEFT JOIN windows ON width = n_sigmas AND n > threshold
GROUP BY n_sigmas, threshold"""

ALERT_WAIT_BACKTEST = f"""
WITH waits(wait_seconds) AS (VALUES (0), (1), (5), (10), (30), (60)),
alerts AS (
    SELECT wait_seconds, count(*) AS n,
           count(*) FILTER (epoch_us(received_at) < (start + 10 + wait_seconds) * 1000000) AS n_in_time
    FROM (SELECT *, {second("measured_at")} - unnest(range(10)) AS start FROM {_FLAGS} WHERE abnormal = 1), waits
    GROUP BY wait_seconds, sensor, start HAVING n > 5)
SELECT wait_seconds, count(n) AS n_alerts, count(*) FILTER (n_in_time > 5) AS n_raised,
       count(*) FILTER (n_in_time = n) AS n_complete
FROM waits LEFT JOIN alerts USING (wait_seconds) GROUP BY wait_seconds"""

LATENCY_TREND = f"""
SELECT sensor, count(*) AS n_readings, avg(latency) AS avg_latency,
       CASE WHEN max(elapsed) = 0 THEN NULL WHEN min(latency) = max(latency) THEN 0
            ELSE regr_slope(latency, elapsed) * 60e6 END AS slope,
       CASE WHEN max(elapsed) > 0 AND min(latency) < max(latency) THEN corr(latency, elapsed) END AS correlation
FROM (
    SELECT *, epoch_us(measured_at) - min(epoch_us(measured_at)) OVER (PARTITION BY sensor) AS elapsed
    FROM {MEASURED_READINGS})
GROUP BY sensor"""

DASHBOARD_SERIES = f"""
SELECT sensor, timestamp, {time_of_day("timestamp")} AS time, avg(latency) AS avg_latency, count(*) AS n_readings
FROM {_TIMESTAMPED_READINGS} GROUP BY sensor, timestamp"""

RECENT_LATENCIES = f"""
SELECT sensor, latency, timestamp, {time_of_day("timestamp")} AS time
FROM {_TIMESTAMPED_READINGS} QUALIFY timestamp > max(timestamp) OVER () - 30"""

DASHBOARD_PIVOT = f"""
SELECT timestamp, {time_of_day("timestamp")} AS time,
       {", ".join(f"avg(latency) FILTER (sensor = {sensor}) AS sensor_{sensor}" for sensor in range(1, 6))},
       avg(latency) FILTER (sensor NOT BETWEEN 1 AND 5) AS other_sensors
FROM {_TIMESTAMPED_READINGS} WHERE timestamp > (SELECT max(timestamp) FROM {_TIMESTAMPED_READINGS}) - 30 GROUP BY timestamp"""

DECODE_SENSOR_MESSAGES = f"SELECT topic, msg_partition, msg_offset, sensor, latency, status FROM {DECODED_MESSAGES}"

MESSAGE_LOG_AUDIT = f"""
SELECT topic, msg_partition, count(*) AS n_messages, count(*) FILTER (status <> 'ok') AS n_invalid,
       count(DISTINCT sensor) FILTER (status = 'ok') AS n_sensors, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, coalesce(sum(skipped), 0)::bigint AS n_missing,
       count(*) FILTER (skipped > 0) AS n_gaps
FROM (
    SELECT *, msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS skipped
    FROM {DECODED_MESSAGES})
GROUP BY topic, msg_partition"""
