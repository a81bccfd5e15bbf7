"""Load logs and history metrics for selected Spark sessions and summarize each session's errors and failed jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import ascii_lower, is_any_of
from signalyard.operators.joins import semi_join, anti_join
from signalyard.operators.latest import latest_by
from signalyard.plans.loading import Job, Loader
from signalyard.session import as_work_table
from signalyard.sessions.history import (
    HISTORY_METRICS,
    get_latest_history_calls,
    history_metrics,
)
from signalyard.sessions.logs import LOG_LINES, extract_log_tails
from signalyard.sessions.records import application_id, get_current_sessions
from signalyard.settings import DEFAULTS, Settings

# Diagnosis uses separate tables because the other loaders keep every download and store metrics without a session ID.
DIAGNOSED_LINES = replace(
    LOG_LINES.table,
    name="diagnosed_log_lines",
    ddl=f"{LOG_LINES.table.ddl}, tail_lines int",
)
DIAGNOSED_METRICS = replace(
    HISTORY_METRICS.table,
    name="diagnosed_metrics",
    ddl=f"{HISTORY_METRICS.table.ddl}, session_id string",
)


def get_selected_sessions(
    polls: DataFrame, session_ids: tuple[str, ...], application_ids: tuple[str, ...]
) -> DataFrame:
    """Return the latest polled record for each session, filtered by each non-empty ID list."""
    sessions = get_current_sessions(polls).select(
        "session_id",
        "workspace_id",
        "session_state",
        F.nullif(application_id(), F.lit("")).alias("application_id"),
    )
    for column, ids in (
        ("session_id", session_ids),
        ("application_id", application_ids),
    ):
        if ids:
            sessions = sessions.where(F.col(column).isin(*ids))
    return sessions


def _get_latest_log_lines(
    sessions: DataFrame, logs: DataFrame, settings: Settings
) -> DataFrame:
    """Return the latest log's tail per session and log type, plus a ``missing_log`` row per session with no match."""
    selected_logs = logs.where(is_any_of("log_type", settings.log_types)).withColumn(
        "kind", ascii_lower("log_type")
    )
    session_logs = semi_join(selected_logs, sessions, "session_id")
    latest_logs = latest_by(
        session_logs, ["session_id", "kind"], ["fetched_at", "log_id"]
    )
    lines = extract_log_tails(latest_logs, settings.log_types, settings.log_tail_lines)
    missing_logs = anti_join(sessions, selected_logs, "session_id").select(
        "session_id", F.lit(True).alias("missing_log")
    )
    return lines.unionByName(missing_logs, allowMissingColumns=True).withColumn(
        "tail_lines", F.lit(settings.log_tail_lines)
    )


def _build_session_metrics(sessions: DataFrame, responses: DataFrame) -> DataFrame:
    session_lookup = sessions.select("application_id", "session_id")
    calls = get_latest_history_calls(
        semi_join(
            responses, session_lookup.toDF("object_id", "session_id"), "object_id"
        )
    )
    return history_metrics(calls.join(session_lookup, "application_id"))


def session_diagnosis(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    session_ids: tuple[str, ...] = (),
    application_ids: tuple[str, ...] = (),
) -> DataFrame:
    """Load logs and metrics for the selected sessions (all by default) and count errors and failed jobs per session.

    ``settings`` controls the log types and the number of tail lines. Sessions without a log and failed history calls
    are counted in the load reports and produce counts of 0 in the result.
    """
    job = Job.open(spark, data_dir, store_dir, settings)
    sessions = as_work_table(
        get_selected_sessions(job.raw["livy_sessions"], session_ids, application_ids)
    )
    log_loader = Loader(
        DIAGNOSED_LINES,
        lambda raw, settings: _get_latest_log_lines(
            sessions, raw["session_logs"], settings
        ),
        identity=("log_id", "tail_lines"),
        skip_flags=("missing_log",),
    )
    metric_loader = Loader(
        DIAGNOSED_METRICS,
        lambda raw, settings: _build_session_metrics(sessions, raw["detail_responses"]),
        identity=("response_id", "session_id"),
        skip_flags=("failed_call",),
    )
    job.run_all([log_loader, metric_loader])
    log_summary = (
        job.stored(log_loader)
        .groupBy("session_id")
        .agg(
            F.expr("count(*) AS log_lines"),
            F.expr("count_if(contains(log_message, 'ERROR')) AS error_lines"),
        )
    )
    metric_summary = (
        job.stored(metric_loader)
        .groupBy("session_id")
        .agg(
            F.expr("max(duration_ms) AS duration_ms"),
            F.expr("count_if(metric_category = 'Executor') AS executors"),
            F.expr("count_if(metric_category = 'Job') AS jobs"),
            F.expr("count_if(status = 'FAILED') AS failed_jobs"),
        )
    )
    report = sessions.join(log_summary, "session_id", "left").join(
        metric_summary, "session_id", "left"
    )
    return report.fillna(
        0, ["log_lines", "error_lines", "executors", "jobs", "failed_jobs"]
    )
