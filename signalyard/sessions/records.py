"""Transformations for polled Spark sessions, whose field names vary across API responses."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.text import first_non_empty
from signalyard.functions.times import read_time
from signalyard.operators.latest import latest_by, latest_if_matching
from signalyard.sources.responses import with_details

# Session states that count as running and as failed.
ACTIVE_STATES = ("idle", "busy", "starting")
FAILED_STATES = ("error", "dead", "killed")

# Session timestamp columns, in order of precedence.
TIME_COLUMN_ALIASES = (
    "last_updated_at",
    "last_updated_time",
    "created_at",
    "created_time",
)

# Maps each output column to its JSON key and data type in the session detail response.
SESSION_DETAILS = {
    "driver_cores": ("driverCores", "int"),
    "driver_memory": ("driverMemory", "string"),
    "executor_cores": ("executorCores", "int"),
    "executor_memory": ("executorMemory", "string"),
    "executor_count": ("numExecutors", "int"),
    "duration_ms": ("duration", "bigint"),
}


def _with_session_times(polls: DataFrame) -> DataFrame:
    time_generated = F.coalesce(*map(read_time, TIME_COLUMN_ALIASES), "fetched_at")
    return polls.withColumns(
        {
            "submission_time": read_time("submission_time"),
            "time_generated": time_generated,
        }
    )


def get_current_sessions(polls: DataFrame) -> DataFrame:
    """Return the latest poll per session, with ``submission_time`` as a timestamp and ``time_generated`` added."""
    return latest_by(_with_session_times(polls), ["session_id"], ["fetched_at"])


def get_sessions_updated_after(polls: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows of ``get_current_sessions`` whose ``time_generated`` is after ``cutoff``."""
    return latest_if_matching(
        _with_session_times(polls),
        ["session_id"],
        "fetched_at",
        F.col("time_generated") > cutoff,
    )


def filter_submitted_since(sessions: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep the rows of ``get_current_sessions`` submitted at or after ``cutoff``, or with a null submission time."""
    return sessions.where(
        F.isnull("submission_time") | (F.col("submission_time") >= cutoff)
    )


def with_sizing(sessions: DataFrame, responses: DataFrame) -> DataFrame:
    """Add cores, memory, executor count and duration from each session's detail response."""
    sizing = {
        name: js.get_typed("content", key, data_type)
        for name, (key, data_type) in SESSION_DETAILS.items()
    }
    return with_details(sessions, "session_id", responses, "session_detail", sizing)


def application_id() -> Column:
    """Return the session's Spark application ID from the first non-empty alias column."""
    return first_non_empty("app_id", "application_id", "spark_application_id")


def last_log_lines() -> Column:
    """Return the log lines included in the poll, or null if there are none."""
    return F.expr(
        "CASE WHEN array_size(log_tail) > 0 THEN log_tail WHEN array_size(logs) > 0 THEN logs END"
    )
