"""Drilldown cycle that loads all Spark applications, plus logs and metrics for the latest ones in each workspace."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import is_non_empty
from signalyard.functions.times import HOUR
from signalyard.operators.joins import join_lookup, semi_join
from signalyard.operators.latest import latest_by, top_per_key
from signalyard.plans.cycling import CycleReport, Source, open_cycle, run_cycle
from signalyard.plans.loading import Loader
from signalyard.session import as_work_table, truncate_lineage
from signalyard.sessions.history import (
    HISTORY_METRICS,
    get_latest_history_calls,
    history_metrics,
)
from signalyard.sessions.loads import APPLICATIONS
from signalyard.sessions.logs import LOG_LINES, extract_log_tails
from signalyard.sessions.records import get_current_sessions, filter_submitted_since
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.raw import RawTables
from signalyard.storage.tables import Table

RECENT_HOURS = 6
LOG_TYPES = ("driver", "executor")
TAIL_LINES = 500

# Use a separate table because these log tails are shorter than the main log load's and are numbered differently.
RECENT_LOG_LINES = replace(LOG_LINES.table, name="recent_session_log_lines")
SESSION_PROBLEMS = Table(
    "drilldown_problems",
    "time_generated timestamp, workspace_id string, session_id string, problem string",
)


def get_latest_sessions(
    polls_df: DataFrame, as_of: datetime, per_workspace: int
) -> DataFrame:
    """Return each workspace's latest sessions submitted within ``RECENT_HOURS``. Null submission times rank last."""
    recent_df = filter_submitted_since(
        get_current_sessions(polls_df), as_of - RECENT_HOURS * HOUR
    )
    newest_first = [F.desc_nulls_last("submission_time"), "session_id"]
    ranked_df = top_per_key(
        recent_df, ["workspace_id"], newest_first, per_workspace, "recency_rank"
    )
    return ranked_df.select(
        "session_id",
        "workspace_id",
        "recency_rank",
        F.col("app_id").alias("application_id"),
        "submission_time",
    )


@dataclass(frozen=True)
class Drilldown:
    """Raw logs and history calls for the selected sessions. Each raw table is scanned once, on first access."""

    raw: RawTables
    sessions: DataFrame

    @cached_property
    def logs(self) -> DataFrame:
        """The latest log per session and log type."""
        filtered_df = self.raw["session_logs"].where(F.col("log_type").isin(*LOG_TYPES))
        logs_df = semi_join(filtered_df, self.sessions, "session_id")
        return truncate_lineage(
            latest_by(logs_df, ["session_id", "log_type"], ["fetched_at", "log_id"])
        )

    @cached_property
    def calls(self) -> DataFrame:
        """The result of ``get_latest_history_calls`` for the sessions' applications."""
        applications_df = self.sessions.withColumnRenamed("application_id", "object_id")
        return truncate_lineage(
            get_latest_history_calls(
                semi_join(self.raw["detail_responses"], applications_df, "object_id")
            )
        )

    def problems(
        self, with_logs: bool, with_metrics: bool, as_of: datetime
    ) -> DataFrame:
        """Return one row per problem that prevented collecting a session's logs or metrics."""

        def select_problem(df: DataFrame, problem_expr: str) -> DataFrame:
            return df.selectExpr(
                "workspace_id", "session_id", f"{problem_expr} AS problem"
            )

        problems_df = select_problem(
            self.sessions.where(F.lit(with_metrics) & ~is_non_empty("application_id")),
            "'no application'",
        )
        if with_logs:
            problems_df = problems_df.union(
                select_problem(
                    self.logs.where(F.isnull("log_text")),
                    "log_type || ' log has no text'",
                )
            )
        if with_metrics:
            failed_calls_df = self.calls.where("failed_call").select(
                "application_id", "endpoint"
            )
            problems_df = problems_df.union(
                select_problem(
                    self.sessions.join(failed_calls_df, "application_id"),
                    "endpoint || ' failed'",
                )
            )
        return problems_df.withColumn("time_generated", F.lit(as_of))


def _build_source(
    name: str,
    table: Table,
    build_df: Callable[[], DataFrame],
    identity: tuple[str, ...] = (),
) -> Source:
    return Source(
        name,
        [
            Loader(
                table,
                lambda raw, settings: build_df(),
                identity=identity,
                name="drilldown",
            )
        ],
    )


def cycle_spark_drilldown(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
    with_logs: bool = True,
    with_metrics: bool = True,
    per_workspace: int = 10,
) -> DataFrame:
    """Load the Spark applications, then the logs and history metrics for the latest ones in each workspace.

    Returns the selected sessions with their log line and metric record counts. A failed log or history call is
    recorded in the problems table and does not affect other sessions. If an entire source fails, its count
    is null.
    """
    job = open_cycle(spark, data_dir, store_dir, settings, "cycle_spark_drilldown")
    as_of = job.settings.as_of
    sessions_df = as_work_table(
        get_latest_sessions(job.raw["livy_sessions"], as_of, per_workspace)
    )
    drilldown = Drilldown(job.raw, sessions_df)
    logs_source = _build_source(
        "logs",
        RECENT_LOG_LINES,
        lambda: extract_log_tails(drilldown.logs, LOG_TYPES, TAIL_LINES),
        ("log_id",),
    )
    metrics_source = _build_source(
        "metrics",
        HISTORY_METRICS.table,
        lambda: history_metrics(drilldown.calls.where("NOT failed_call")),
        HISTORY_METRICS.identity,
    )
    problems_source = _build_source(
        "problems",
        SESSION_PROBLEMS,
        lambda: drilldown.problems(with_logs, with_metrics, as_of),
    )
    sources = [Source("applications", [APPLICATIONS]), logs_source, metrics_source]
    skip_reasons = {
        source.name: "switched off"
        for source, is_enabled in (
            (logs_source, with_logs),
            (metrics_source, with_metrics),
        )
        if not is_enabled
    }
    report = CycleReport(skipped=skip_reasons)
    run_cycle(
        job,
        "cycle_spark_drilldown",
        sources,
        [problems_source],
        report=report,
        with_counts=False,
    )

    def with_count(
        df: DataFrame, count_col: str, source: Source, join_key: str
    ) -> DataFrame:
        if not report.succeeded([source]):
            return df.withColumn(
                count_col,
                F.lit(0 if source.name in skip_reasons else None).cast("bigint"),
            )
        counts_df = (
            job.stored(source.loaders[0])
            .groupBy(join_key)
            .agg(F.count("*").alias(count_col))
        )
        return join_lookup(df, counts_df, join_key).select(
            *df.columns, F.zeroifnull(count_col).alias(count_col)
        )

    log_counts_df = with_count(sessions_df, "log_lines", logs_source, "session_id")
    return with_count(log_counts_df, "metric_records", metrics_source, "application_id")
