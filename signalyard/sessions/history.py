"""Application, executor and job metrics parsed from Spark history service responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.times import read_time
from signalyard.plans.loading import Job, Loader
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.responses import get_latest_calls, parse_latest_responses
from signalyard.storage.tables import Table

APPLICATION, EXECUTORS, JOBS = ENDPOINTS = (
    "history_application",
    "history_executors",
    "history_jobs",
)


def _extract_integers(**json_keys: str) -> dict[str, Column]:
    return {column: js.get_integer("entry", key) for column, key in json_keys.items()}


def _fields_by_endpoint() -> dict[str, dict[str, Column]]:
    return {
        APPLICATION: {
            "metric_category": F.lit("Application"),
            "entry_name": js.text("entry", "name"),
            "start_time": js.text("entry", "startTime"),
            "end_time": js.text("entry", "endTime"),
            "duration_ms": js.get_integer("entry", "duration"),
            "spark_user": js.text("entry", "sparkUser"),
            "completed": js.get_or_default("entry", "completed", False),
        },
        EXECUTORS: {
            "metric_category": F.lit("Executor"),
            "executor_id": js.text("entry", "id"),
            "host_port": js.text("entry", "hostPort"),
            "is_active": js.get_typed("entry", "isActive", "boolean"),
            **_extract_integers(
                rdd_blocks="rddBlocks", memory_used="memoryUsed", disk_used="diskUsed"
            ),
            **_extract_integers(
                total_cores="totalCores", max_tasks="maxTasks", total_tasks="totalTasks"
            ),
            **_extract_integers(
                active_tasks="activeTasks",
                completed_tasks="completedTasks",
                failed_tasks="failedTasks",
            ),
        },
        JOBS: {
            "metric_category": F.lit("Job"),
            "entry_name": js.text("entry", "name"),
            "status": js.text("entry", "status"),
            "start_time": js.text("entry", "submissionTime"),
            "end_time": js.text("entry", "completionTime"),
            **_extract_integers(
                job_id="jobId", total_tasks="numTasks", active_tasks="numActiveTasks"
            ),
            **_extract_integers(
                completed_tasks="numCompletedTasks", skipped_tasks="numSkippedTasks"
            ),
            **_extract_integers(failed_tasks="numFailedTasks"),
        },
    }


def get_latest_history_calls(responses: DataFrame) -> DataFrame:
    """Return the latest response per history endpoint and application, with its body parsed into ``entries``.

    ``failed_call`` flags calls that failed or whose body is malformed or has an unexpected structure. All three
    endpoints share one scan and one shuffle.
    """
    body_as_array = F.when(js.is_object("content"), F.array("content"))
    calls = parse_latest_responses(responses, *ENDPOINTS).select(
        F.col("fetched_at").alias("collected_at"),
        "workspace_id",
        F.col("object_id").alias("application_id"),
        "endpoint",
        "response_id",
        F.when(F.col("endpoint") == APPLICATION, body_as_array)
        .otherwise(js.elements("content"))
        .alias("entries"),
    )
    return calls.withColumn("failed_call", F.isnull("entries"))


def history_metrics(calls: DataFrame) -> DataFrame:
    """Explode history calls into one row per application, executor and job, plus a flagged row per failed call."""
    endpoint = F.col("endpoint")
    entries = calls.withColumn("entry", F.explode_outer("entries"))
    exprs_by_column: dict[str, list[Column]] = {}
    for endpoint_name, fields in _fields_by_endpoint().items():
        matches_endpoint = endpoint == endpoint_name
        for column, expr in fields.items():
            exprs_by_column.setdefault(column, []).append(
                F.when(matches_endpoint, expr)
            )
    return (
        entries.where(F.col("failed_call") | js.is_object("entry"))
        .withColumns(
            {column: F.coalesce(*exprs) for column, exprs in exprs_by_column.items()}
        )
        .withColumns(
            {column: read_time(column) for column in ("start_time", "end_time")}
        )
        .drop("entries", "entry")
    )


HISTORY_METRICS = Loader(
    Table(
        "history_metrics",
        """collected_at timestamp, workspace_id string, application_id string, metric_category string,
        entry_name string, status string, start_time timestamp, end_time timestamp, duration_ms bigint,
        spark_user string, completed boolean, executor_id string, host_port string, is_active boolean,
        rdd_blocks bigint, memory_used bigint, disk_used bigint, total_cores bigint, max_tasks bigint,
        job_id bigint, total_tasks bigint, active_tasks bigint, completed_tasks bigint, skipped_tasks bigint,
        failed_tasks bigint, response_id bigint""",
        time_column="collected_at",
    ),
    lambda raw, settings: history_metrics(
        get_latest_history_calls(raw["detail_responses"])
    ),
    follows="detail_responses",
    identity=("response_id",),
    with_later_polls=True,
    skip_flags=("failed_call",),
)


def ingest_history_metrics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load application, executor and job metrics from Spark history service responses.

    The table retains rows from superseded responses; the returned DataFrame includes only the latest responses.
    """
    job = Job.open(spark, data_dir, store_dir, settings)
    latest_calls = get_latest_calls(job.raw["detail_responses"], *ENDPOINTS)
    return (
        job.load(HISTORY_METRICS)
        .join(latest_calls, "response_id", "left_semi")
        .drop("response_id")
    )
