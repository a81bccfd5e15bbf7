"""Reports on the current state of Spark sessions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.times import DAY
from signalyard.sessions.records import (
    FAILED_STATES,
    get_current_sessions,
    last_log_lines,
    get_sessions_updated_after,
    with_sizing,
)
from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.raw import read_raw

DISPLAY_COLUMNS = [
    "session_id",
    "time_generated",
    "workspace_id",
    "session_name",
    "session_state",
]


def _read_last_day_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return get_sessions_updated_after(
        read_raw(spark, data_dir, "livy_sessions"), as_of - DAY
    )


def recent_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the last day's sessions with their state, executor count and executor cores."""
    enriched = with_sizing(
        _read_last_day_sessions(spark, data_dir, as_of),
        read_raw(spark, data_dir, "detail_responses"),
    )
    return enriched.select(*DISPLAY_COLUMNS, "executor_count", "executor_cores")


def failed_sessions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the last day's failed sessions (error, dead or killed) with their last log lines."""
    failed = _read_last_day_sessions(spark, data_dir, as_of).where(
        F.col("session_state").isin(*FAILED_STATES)
    )
    return failed.select(*DISPLAY_COLUMNS, last_log_lines().alias("log_lines"))


def session_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each workspace's sessions by their last known state."""
    sessions = get_current_sessions(read_raw(spark, data_dir, "livy_sessions")).fillna(
        {"session_state": "unknown"}
    )
    return sessions.groupBy("workspace_id", "session_state").agg(
        F.count("*").alias("sessions")
    )
