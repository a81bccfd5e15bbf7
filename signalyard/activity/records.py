"""Transformations for audit events from the raw table and from landed pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.text import first_non_empty
from signalyard.functions.times import read_time
from signalyard.operators.latest import earliest_by
from signalyard.settings import Settings

# Maximum time range the audit feed returns in a single request.
FEED_WINDOW_HOURS = 24

# Schema of an event on a landed page. JSON keys are these names in PascalCase, except for the three overrides below.
PAGE_FIELDS = {
    "activity_id": "string",
    "record_type": "int",
    "creation_time": "timestamp",
    "operation_name": "string",
    "organization_id": "string",
    "user_type": "int",
    "user_key": "string",
    "workload": "string",
    "user_id": "string",
    "client_ip": "string",
    "user_agent": "string",
    "activity": "string",
    "activity_type": "string",
    "is_success": "boolean",
    "request_id": "string",
    "artifact_id": "string",
    "artifact_name": "string",
    "item_name": "string",
    "workspace_id": "string",
    "workspace_name": "string",
    "capacity_id": "string",
    "capacity_name": "string",
    "app_name": "string",
    "object_id": "string",
    "dataset_name": "string",
    "report_name": "string",
    "report_type": "string",
    "app_report_id": "string",
    "distribution_method": "string",
    "consumption_method": "string",
}
SOURCE_KEY_OVERRIDES = {
    "activity_id": "Id",
    "operation_name": "Operation",
    "client_ip": "ClientIP",
}
PAGE_EVENT_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in PAGE_FIELDS.items()
)


def resolve_event_workspace() -> Column:
    """Return the event's workspace id, falling back to the collector's if it is null or empty."""
    return first_non_empty("workspace_id", "caller_workspace_id")


def in_selected_workspace(settings: Settings) -> Column:
    """Return a predicate matching page events in ``settings.workspace_ids``, or all events if no ids are set."""
    return (
        F.col("workspace_id").isin(*settings.workspace_ids)
        if settings.workspace_ids
        else F.lit(True)
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest polled record per event and add its creation time as ``created`` (null if unparseable)."""
    return earliest_by(
        events.withColumn("created", read_time("creation_time")),
        ["event_id"],
        ["fetched_at"],
    )


def paged_events(records: DataFrame) -> DataFrame:
    """Extract event fields from audit page records and add ``time_generated`` (creation time, else poll time)."""
    keys = {
        name: name.title().replace("_", "") for name in PAGE_FIELDS
    } | SOURCE_KEY_OVERRIDES
    events = records.withColumns(
        {
            name: js.get_typed("record", keys[name], dtype)
            for name, dtype in PAGE_FIELDS.items()
        }
    )
    return events.withColumn(
        "time_generated", F.coalesce("creation_time", "fetched_at")
    )
