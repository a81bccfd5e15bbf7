"""Normalize and load the steps (activities) of orchestration runs, whose field names vary in the service's responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.text import first_non_empty, null_to_empty
from signalyard.functions.times import duration_ms, read_time
from signalyard.inventory.records import ORCHESTRATION, filter_by_type
from signalyard.operators.joins import semi_join
from signalyard.operators.latest import latest_by
from signalyard.plans.loading import Job, Loader
from signalyard.plans.waiting import RowDependency
from signalyard.runs.loads import get_selected_items
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.pages import (
    filter_by_feed,
    extract_page_records,
    extract_records_and_broken_pages,
)
from signalyard.sources.raw import RawTables, read_raw
from signalyard.storage.tables import Table

STEP_DDL = """
    activity_name string, activity_type string, status string, start_time timestamp, end_time timestamp,
    duration_ms bigint, data_read bigint, data_written bigint, records_processed bigint,
    execution_statistics string, error_code string, error_message string"""


def _coalesce_text(*keys: str) -> Column:
    return first_non_empty(*(js.text("record", key) for key in keys))


def _coalesce_integer(*paths: str) -> Column:
    return first_non_empty(*(js.get_integer("record", path) for path in paths), blank=0)


def _extract_counter(*keys: str) -> Column:
    """Extract an output counter, falling back to the next key on 0 because the service sets unused counters to 0."""
    return _coalesce_integer(*(f"output.{key}" for key in keys))


def unified_steps(records: DataFrame) -> DataFrame:
    """Add a normalized column for each step field by coalescing its source field name variants."""
    output_json = F.when(
        js.is_object("record", "output"), js.as_json("record", "output")
    )
    steps = records.withColumns(
        {
            "activity_name": _coalesce_text("activityName", "ActivityName"),
            "activity_type": _coalesce_text("activityType", "ActivityType"),
            "status": _coalesce_text("status", "Status"),
            "start_text": _coalesce_text(
                "startTimeUtc", "activityRunStart", "ActivityRunStart"
            ),
            "end_text": _coalesce_text(
                "endTimeUtc", "activityRunEnd", "ActivityRunEnd"
            ),
            "stated_ms": _coalesce_integer("durationInMs", "DurationInMs"),
            "data_read": _extract_counter(
                "dataRead", "rowsRead", "recordsRead", "bytesRead"
            ),
            "data_written": _extract_counter(
                "dataWritten", "rowsWritten", "recordsWritten", "bytesWritten"
            ),
            "records_processed": _extract_counter(
                "recordsProcessed", "rowsProcessed", "itemsProcessed"
            ),
            "execution_statistics": F.nullif(output_json, F.lit("{}")),
            "error_code": js.text("record", "error.code"),
            "error_message": js.text("record", "error.message"),
        }
    ).withColumns(
        {"start_time": read_time("start_text"), "end_time": read_time("end_text")}
    )
    return steps.withColumns(
        {
            "time_generated": F.coalesce("end_time", "start_time", "fetched_at"),
            "duration_ms": F.coalesce(
                F.nullifzero("stated_ms"),
                duration_ms("start_time", "end_time"),
                "stated_ms",
            ),
        }
    )


def _get_orchestration_run_ids(raw: RawTables, settings: Settings) -> DataFrame:
    orchestrations = filter_by_type(get_selected_items(raw, settings), ORCHESTRATION)
    return raw["job_runs"].join(orchestrations, "item_id", "left_semi").select("run_id")


def _build_orchestration_steps(raw: RawTables, settings: Settings) -> DataFrame:
    """Extract steps from the pages of known orchestration runs, plus one ``broken_page`` row per malformed page."""
    pages = semi_join(
        raw["landed_pages"], _get_orchestration_run_ids(raw, settings), "run_id"
    )
    return unified_steps(extract_records_and_broken_pages(pages))


ACTIVITY_RUNS = Loader(
    Table(
        "activity_runs",
        f"time_generated timestamp, workspace_id string, item_id string, run_id string, {STEP_DDL}",
    ),
    _build_orchestration_steps,
    follows="landed_pages",
    unpack=lambda pages: filter_by_feed(pages, "activity_runs"),
    awaits=RowDependency("run_id", _get_orchestration_run_ids),
    skip_flags=("broken_page",),
)


def ingest_activity_runs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the steps of each orchestration run, with normalized timestamp, counter and error columns."""
    return Job.open(spark, data_dir, store_dir, settings).load(ACTIVITY_RUNS)


def activity_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step counts, failures, and rows read and written per orchestration and activity type.

    Only the latest page of each run is used, since it repeats the steps from earlier pages.
    """
    pages = filter_by_feed(
        read_raw(spark, data_dir, "landed_pages"), "activity_runs"
    ).where(F.isnotnull("run_id"))
    latest_pages = latest_by(pages, ["run_id"], ["fetched_at", "page_id"])
    steps = extract_page_records(latest_pages).select(
        null_to_empty("item_id").alias("item_id"),
        null_to_empty(_coalesce_text("activityType", "ActivityType")).alias(
            "activity_type"
        ),
        (_coalesce_text("status", "Status") == "Failed").alias("failed"),
        F.zeroifnull(_extract_counter("rowsRead", "dataRead", "recordsRead")).alias(
            "rows_read"
        ),
        F.zeroifnull(
            _extract_counter("rowsWritten", "dataWritten", "recordsWritten")
        ).alias("rows_written"),
    )
    return steps.groupBy("item_id", "activity_type").agg(
        F.count("*").alias("activities"),
        F.count_if("failed").alias("failed_activities"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_written").alias("rows_written"),
    )
