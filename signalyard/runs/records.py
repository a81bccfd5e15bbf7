"""Parse the timestamps of polled runs and derive the current state of each run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.once import with_pushdown_barrier
from signalyard.functions.text import is_any_of
from signalyard.functions.times import duration_ms, in_lookback, read_time
from signalyard.operators.latest import latest_by, latest_if_matching

# The job type of a semantic model refresh.
REFRESH_JOB_TYPE = "DefaultDatasetRefresh"

# Maps ``job_runs`` column names to the JSON keys of a run record on a landed page.
PAGE_KEYS = {
    "run_id": "id",
    "job_type": "jobType",
    "invoke_type": "invokeType",
    "status": "status",
    "start_time_utc": "startTimeUtc",
    "end_time_utc": "endTimeUtc",
    "root_activity_id": "rootActivityId",
}


def with_run_times(runs: DataFrame) -> DataFrame:
    """Add ``start_time``, ``end_time``, ``duration_ms`` and ``time_generated`` (end time, or start time if null)."""
    runs_with_start = runs.withColumn(
        "start_time", with_pushdown_barrier(read_time("start_time_utc"))
    )
    return runs_with_start.withColumn(
        "end_time", read_time("end_time_utc")
    ).withColumns(
        {
            "duration_ms": duration_ms("start_time", "end_time"),
            "time_generated": F.coalesce("end_time", "start_time"),
        }
    )


def filter_recently_started(polls: DataFrame, lookback_hours: int) -> DataFrame:
    """Keep runs that started within the lookback window as of poll time. Drop runs without a parseable start time."""
    return with_run_times(polls).where(in_lookback("start_time", lookback_hours))


def get_current_runs(polls: DataFrame) -> DataFrame:
    """Return the latest polled record for each run, with the columns added by ``with_run_times``."""
    return latest_by(with_run_times(polls), ["run_id"], ["fetched_at"])


def get_recent_current_runs(polls: DataFrame, is_recent: Column) -> DataFrame:
    """Return the rows of ``get_current_runs`` that match the time predicate ``is_recent``."""
    return latest_if_matching(
        with_run_times(polls), ["run_id"], "fetched_at", is_recent
    )


def get_completed_runs(polls: DataFrame) -> DataFrame:
    """Return the current runs that completed with a non-negative duration."""
    return get_current_runs(polls).where(
        is_any_of("status", ["completed"]) & (F.col("end_time") >= F.col("start_time"))
    )


def get_completed_or_failed_runs(polls: DataFrame) -> DataFrame:
    """Return current runs that completed or failed and have a parseable start time, with a ``did_fail`` flag."""
    runs = get_current_runs(polls).where(
        F.isnotnull("start_time") & is_any_of("status", ["completed", "failed"])
    )
    return runs.withColumn("did_fail", is_any_of("status", ["failed"]))


def is_refresh() -> Column:
    """Check whether a semantic model run is a refresh. A null job type counts as a refresh."""
    return F.coalesce("job_type", F.lit(REFRESH_JOB_TYPE)) == REFRESH_JOB_TYPE


def paged_runs(records: DataFrame) -> DataFrame:
    """Parse run page records into polled run columns, splitting the failure reason into an error code and message."""
    failure_text = F.nullif(js.text("record", "failureReason"), F.lit(""))
    fields = {column: js.text("record", key) for column, key in PAGE_KEYS.items()}
    fields["error_code"] = js.text("record", "failureReason.errorCode")
    fields["error_message"] = F.coalesce(
        js.text("record", "failureReason.message"), failure_text
    )
    return with_run_times(records.withColumns(fields))
