"""Query a monitor's output from any Spark session, during or after a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.operators.alerts import AlertRule, build_status_board
from tastewatch.streaming.alerting import LatencyMonitor
from tastewatch.streaming.dashboard import VIEW_NAME
from tastewatch.streaming.state import OpenWindowState, get_watermark


def load_monitor_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Load ``sensor_data``, ``alerts`` (including open windows) and ``status_board`` as of the same batch."""
    monitor = LatencyMonitor(spark, output)
    if not monitor.output.names():
        raise FileNotFoundError(f"no monitor has run in {output}")
    next_batch_id = monitor.n_finished_batches()
    window_state = monitor.windows.state.before(next_batch_id)
    dashboard_state = monitor.recent.state.before(next_batch_id)
    rule = AlertRule(**window_state.notes.get("rule", {}))
    finalized_alerts_df = monitor.alerts.read().filter(
        F.unix_seconds("window_end") <= get_watermark(window_state)
    )
    open_alerts_df = (
        OpenWindowState(monitor, rule)
        .unfinished(window_state)
        .select("sensor", *rule.window_bounds(), "n_abnormal")
    )
    dashboard_df = monitor.recent.shown(dashboard_state)
    status_board_df = build_status_board(
        dashboard_df,
        window_state.rows,
        monitor.recent.seconds_shown(dashboard_state),
        rule,
    )
    return {
        VIEW_NAME: dashboard_df,
        "alerts": finalized_alerts_df.union(open_alerts_df),
        "status_board": status_board_df,
    }


def query_monitor(spark: SparkSession, output: str, sql: str) -> DataFrame:
    """Register the tables from :func:`load_monitor_tables` as temporary views and run ``sql``."""
    for name, df in load_monitor_tables(spark, output).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
