"""Flatten each feed's landed pages into typed records and quarantine unparseable input."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.activity.records import (
    PAGE_EVENT_COLUMNS,
    in_selected_workspace,
    paged_events,
)
from signalyard.functions import json_values as js
from signalyard.plans.loading import Job, Loader
from signalyard.quality.custom_records import REQUIRED_KEYS_BY_KIND, get_required_keys
from signalyard.runs.records import paged_runs
from signalyard.runs.steps import STEP_DDL, unified_steps
from signalyard.session import WorkTableCache
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.pages import deduplicate_pages, explode_page_elements
from signalyard.sources.raw import RawTables
from signalyard.storage.tables import Table

# A custom record key's data type is inferred from its suffix and defaults to string.
SUFFIXES_BY_TYPE = {
    "timestamp": ("Time", "Generated", "Accessed", "Heartbeat"),
    "bigint": ("Count", "Users"),
    "double": ("MB", "GB", "Ms", "Percentage"),
}
CUSTOM_KEY_TYPES = {
    key: next(
        (
            data_type
            for data_type, suffixes in SUFFIXES_BY_TYPE.items()
            if key.endswith(suffixes)
        ),
        "string",
    )
    for kind in REQUIRED_KEYS_BY_KIND
    for key in get_required_keys(kind)
}
_ELEMENT_DDL = "page_id bigint, element_number int, fetched_at timestamp"


def _to_snake_case(key: str) -> str:
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", key).lower()


def _extract_custom_fields(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            _to_snake_case(key): js.get_typed("record", key, data_type)
            for key, data_type in CUSTOM_KEY_TYPES.items()
        }
    )


def _route_elements(pages_df: DataFrame) -> DataFrame:
    """Deduplicate and explode the pages, setting ``destination`` to the feed for records of known feeds, else "rest"."""
    is_loadable = (F.col("outcome") == "record") & F.col("feed").isin(*FEED_LOADERS)
    return explode_page_elements(deduplicate_pages(pages_df)).withColumns(
        {
            "body": F.when(F.col("outcome") == "broken", F.col("body")),
            "destination": F.when(is_loadable, F.col("feed")).otherwise("rest"),
        }
    )


def _get_elements_for_destination(raw: RawTables, destination: str) -> DataFrame:
    """Return the elements routed to ``destination``. Pages are deduplicated and parsed once for all target tables."""
    return raw.shared(_route_elements(raw["landed_pages"]), "destination").where(
        F.col("destination") == destination
    )


def _build_feed_loader(
    feed: str, extract_fields: Callable[[DataFrame], DataFrame], ddl: str
) -> Loader:
    def build(raw: RawTables, settings: Settings) -> DataFrame:
        records_df = extract_fields(_get_elements_for_destination(raw, feed))
        return (
            records_df.where(in_selected_workspace(settings))
            if feed == "audit_feed"
            else records_df
        )

    table = Table(f"landed_{feed}", f"{_ELEMENT_DDL}, {ddl}", "fetched_at")
    return Loader(table, build, follows="landed_pages", identity=("page_id",))


FEED_LOADERS = {
    feed: _build_feed_loader(feed, extract_fields, ddl)
    for feed, extract_fields, ddl in (
        (
            "job_instances",
            paged_runs,
            """workspace_id string, item_id string, run_id string, job_type string, invoke_type string,
            status string, start_time timestamp, end_time timestamp, root_activity_id string, error_code string,
            error_message string""",
        ),
        (
            "activity_runs",
            unified_steps,
            f"workspace_id string, item_id string, run_id string, {STEP_DDL}",
        ),
        ("audit_feed", paged_events, PAGE_EVENT_COLUMNS),
        (
            "custom",
            _extract_custom_fields,
            "record_kind string, "
            + ", ".join(
                f"{_to_snake_case(key)} {data_type}"
                for key, data_type in CUSTOM_KEY_TYPES.items()
            ),
        ),
    )
}


def find_unparseable_elements(elements_df: DataFrame) -> DataFrame:
    """Return malformed pages, non-object elements and records from unknown feeds, with the reason and raw text."""
    outcome = F.col("outcome")
    reason = F.when(outcome.isin("broken", "not_object"), outcome).when(
        (outcome == "record") & ~F.col("feed").isin(*FEED_LOADERS), "unknown_feed"
    )
    raw_text = F.when(outcome == "broken", F.col("body")).otherwise(F.to_json("record"))
    return elements_df.withColumns({"reason": reason, "raw_text": raw_text}).where(
        F.isnotnull("reason")
    )


def build_quarantine_table(name: str) -> Table:
    """Define a quarantine table for the output of ``find_unparseable_elements``."""
    return Table(
        name,
        f"{_ELEMENT_DDL}, feed string, workspace_id string, reason string, raw_text string",
        "fetched_at",
    )


QUARANTINE = Loader(
    build_quarantine_table("quarantined_pages"),
    lambda raw, settings: find_unparseable_elements(
        _get_elements_for_destination(raw, "rest")
    ),
    follows="landed_pages",
    identity=("page_id",),
)


def flatten_landed_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the records of all landed pages into one table per feed, quarantine the rest, and return every element.

    If ``Settings.page_folder`` is set, the pages are read from a folder of JSON files.
    """
    cache = WorkTableCache()
    job = Job.open(spark, data_dir, store_dir, settings, cache)
    job.run_all([*FEED_LOADERS.values(), QUARANTINE])

    def null_unless_record(value: Column) -> Column:
        return F.when(F.col("outcome") == "record", value)

    return cache.if_done(_route_elements(job.raw["landed_pages"])).select(
        "page_id",
        "element_number",
        "feed",
        "outcome",
        null_unless_record(F.size(js.as_map("record"))).alias("field_count"),
        null_unless_record(F.to_json("record")).alias("record_json"),
    )
