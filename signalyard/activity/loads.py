"""Ingestion jobs for user activity."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.activity.records import (
    FEED_WINDOW_HOURS,
    PAGE_EVENT_COLUMNS,
    resolve_event_workspace,
    in_selected_workspace,
    paged_events,
)
from signalyard.functions.once import with_pushdown_barrier
from signalyard.functions.text import first_non_empty
from signalyard.functions.times import in_lookback, read_time
from signalyard.operators.joins import flag_matching, semi_join
from signalyard.operators.latest import latest_by
from signalyard.plans.loading import Job, Loader
from signalyard.plans.waiting import RowDependency
from signalyard.session import as_work_table
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.pages import filter_by_feed, extract_records_and_broken_pages
from signalyard.sources.raw import RawTables
from signalyard.sources.responses import HTTP_FORBIDDEN, HTTP_OK
from signalyard.storage.tables import Table

# The event's original workspace id, before a missing value falls back to the collector's workspace.
STATED_WORKSPACE = "stated_workspace_id"


def user_activity(events: DataFrame, lookback_hours: int) -> DataFrame:
    """Build user activity rows, dropping events known to be older than the lookback window at poll time."""
    parsed = events.withColumn(
        "creation_time", with_pushdown_barrier(read_time("creation_time"))
    )
    recent = parsed.where(
        in_lookback(
            "creation_time", min(lookback_hours, FEED_WINDOW_HOURS), keep_missing=True
        )
    )
    return recent.withColumns(
        {
            "time_generated": F.coalesce("creation_time", "fetched_at"),
            "activity_id": F.col("event_id"),
            "workspace_id": resolve_event_workspace(),
            STATED_WORKSPACE: F.col("workspace_id"),
            "workspace_name": first_non_empty("work_space_name", "workspace_name"),
        }
    )


def _get_monitored_workspaces(raw: RawTables, settings: Settings) -> DataFrame | None:
    return (
        raw["workspace_items"].select("workspace_id")
        if settings.monitored_workspaces_only
        else None
    )


def _filter_page_events(raw: RawTables, settings: Settings) -> DataFrame:
    """Filter unpacked audit events to workspaces that are both selected and monitored, keeping broken pages."""
    events = raw["landed_pages"].withColumn("origin", F.lit("feed"))
    monitored = _get_monitored_workspaces(raw, settings)
    selected = events.where(in_selected_workspace(settings) | F.col("broken_page"))
    if monitored is None:
        return selected
    return flag_matching(
        selected, monitored, "workspace_id", flag="is_monitored"
    ).where("is_monitored OR broken_page")


def get_feed_access_status(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each monitored workspace with ``denied_at``: its latest admin poll time if that got a 403, else null."""
    polls = latest_by(
        snapshots.where("endpoint = 'admin'"), ["workspace_id"], ["fetched_at"]
    )
    denials = polls.where(F.col("http_status") == HTTP_FORBIDDEN).selectExpr(
        "workspace_id", "fetched_at AS denied_at"
    )
    return items.select("workspace_id").distinct().join(denials, "workspace_id", "left")


def build_access_events(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Build one synthetic access event for each workspace the collector polled successfully."""
    successful_polls = snapshots.where(F.col("http_status") == HTTP_OK).selectExpr(
        "workspace_id", "display_name", "fetched_at", "endpoint = 'admin' AS is_admin"
    )
    return latest_by(
        successful_polls, ["workspace_id"], ["fetched_at", "is_admin"]
    ).select(
        "workspace_id",
        F.lit(as_of).alias("time_generated"),
        F.format_string(
            f"workspace-access-%s-{int(as_of.timestamp())}", "workspace_id"
        ).alias("activity_id"),
        F.coalesce("display_name", F.lit("Unknown")).alias("workspace_name"),
        F.lit("WorkspaceAccess").alias("activity"),
        F.lit("WorkspaceViewed").alias("operation_name"),
        F.lit("ServicePrincipal").alias("user_id"),
        F.lit("fallback").alias("origin"),
    )


USER_ACTIVITY = Loader(
    Table(
        "user_activity",
        f"""time_generated timestamp, workspace_id string, activity_id string, user_id string, user_key string,
        activity string, operation_name string, is_success boolean, request_id string, workload string,
        client_ip string, organization_id string, creation_time timestamp, item_name string, workspace_name string,
        item_type string, object_id string, artifact_id string, artifact_name string, capacity_id string,
        capacity_name string, {STATED_WORKSPACE} string""",
        required=("activity_id", "user_id", "activity", "creation_time"),
    ),
    lambda raw, settings: user_activity(raw["audit_events"], settings.lookback_hours),
    follows="audit_events",
    # Events are deferred only when a cycle has skipped their workspace.
    awaits=RowDependency("coalesce(workspace_id, '')", lambda raw, settings: None),
    in_time_order=True,
)

WIDE_ACTIVITY = Table(
    "wide_activity",
    f"time_generated timestamp, {PAGE_EVENT_COLUMNS}, origin string",
    required=("activity_id",),
)
DENIED_WORKSPACES = Table(
    "denied_workspaces",
    "time_generated timestamp, workspace_id string, denied_at timestamp, has_fallback boolean",
)

AUDIT_PAGES = Loader(
    WIDE_ACTIVITY,
    _filter_page_events,
    follows="landed_pages",
    unpack=lambda pages: paged_events(
        extract_records_and_broken_pages(filter_by_feed(pages, "audit_feed"))
    ),
    awaits=RowDependency("workspace_id", _get_monitored_workspaces),
    skip_flags=("broken_page",),
    name="pages",
)

ACCESS_FALLBACK = Loader(
    WIDE_ACTIVITY,
    lambda raw, settings: build_access_events(
        raw["workspace_snapshots"], settings.as_of
    ),
    in_time_order=True,
    name="fallback",
)


def ingest_user_activity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load tenant-wide audit events into the user activity table."""
    return (
        Job.open(spark, data_dir, store_dir, settings)
        .load(USER_ACTIVITY)
        .drop(STATED_WORKSPACE)
    )


def ingest_audit_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the landed pages of the audit feed, with all their fields, for the monitored workspaces."""
    return (
        Job.open(spark, data_dir, store_dir, settings)
        .load(AUDIT_PAGES)
        .where("origin = 'feed'")
        .drop("origin")
    )


def ingest_access_fallback(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load one access event per reachable workspace, for tenants where the collector cannot read the audit feed."""
    activity = Job.open(spark, data_dir, store_dir, settings).load(ACCESS_FALLBACK)
    return activity.select(
        "workspace_id",
        "time_generated",
        "activity_id",
        "workspace_name",
        "activity",
        "operation_name",
        "user_id",
    )


def ingest_audit_or_fallback(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load each monitored workspace's audit feed, or one fallback event if admin access is currently denied.

    ``origin`` identifies the source of each row. Denied workspaces are also stored, with a flag for whether they
    were reachable at all. Their feed records are deferred until access is granted.
    """
    job = Job.open(
        spark, data_dir, store_dir, replace(settings, monitored_workspaces_only=True)
    )
    snapshots = job.raw["workspace_snapshots"]
    access_status = as_work_table(
        get_feed_access_status(job.raw["workspace_items"], snapshots)
    )
    allowed = access_status.where("denied_at IS NULL")
    denied = access_status.where("denied_at IS NOT NULL")
    reachable = snapshots.where(F.col("http_status") == HTTP_OK)
    time_cols = {"time_generated": F.lit(settings.as_of)}
    denial_records = flag_matching(
        denied, reachable, "workspace_id", flag="has_fallback"
    ).withColumns(time_cols)

    feed_loader = AUDIT_PAGES.only_for(
        "workspace_items", "workspace_id", allowed.select("workspace_id")
    )
    fallback_loader = ACCESS_FALLBACK.only_for(
        "workspace_snapshots", "workspace_id", denied.select("workspace_id")
    )
    denial_loader = Loader(DENIED_WORKSPACES, lambda raw, settings: denial_records)
    feed_events = semi_join(
        job.load(feed_loader, fallback_loader, denial_loader).where("origin = 'feed'"),
        allowed,
        "workspace_id",
    )
    return feed_events.unionByName(job.stored(fallback_loader)).select(
        "origin",
        "workspace_id",
        "time_generated",
        "activity_id",
        "activity",
        "operation_name",
        "user_id",
    )
