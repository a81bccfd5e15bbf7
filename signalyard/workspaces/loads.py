"""Loaders for workspace configuration, permissions and version control state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.times import read_time
from signalyard.inventory.records import with_item_labels
from signalyard.operators.heaps import deduplicate_hot_keys
from signalyard.plans.loading import Job, Loader
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.responses import (
    HTTP_FORBIDDEN,
    HTTP_OK,
    parse_latest_responses,
    with_details,
)
from signalyard.storage.tables import EVENT_DATE, Table
from signalyard.storage.writing import repartition_by_day
from signalyard.workspaces.records import flatten_snapshots, with_public_access

# Note attached to rows built from the limited endpoint's response.
LIMITED_NOTE = "Limited data - requires admin permissions for full workspace config"
# Resource types a grant can apply to, and the flag columns used to count each type during a load.
ASSIGNMENT_TYPES = ("Workspace", "Item", "Capacity")
GRANT_FLAGS = {
    f"{assignment_type.lower()}_grants": assignment_type
    for assignment_type in ASSIGNMENT_TYPES
}
# Maps each output column to its JSON key under ``gitProviderDetails``.
GIT_PROVIDER_KEYS = {
    "git_provider_type": "gitProviderType",
    "repository_name": "repositoryName",
    "branch_name": "branchName",
}


def workspace_configs(snapshots: DataFrame, *, gathered: bool = False) -> DataFrame:
    """Return one row per workspace and poll: the admin response, or the limited one if the admin call was denied.

    Polls without a usable response are flagged ``unusable_poll``. If ``gathered`` is true, the shuffle that groups
    each poll's responses also partitions the rows by ``event_date``.
    """
    date_columns = {name: read_time(name) for name in ("created_date", "modified_date")}
    responses = (
        flatten_snapshots(snapshots).drop("public_access").withColumns(date_columns)
    )
    poll_keys = ["workspace_id", "time_generated"]
    if gathered:
        responses = repartition_by_day(
            deduplicate_hot_keys(responses, *poll_keys, "endpoint"),
            "time_generated",
            *poll_keys,
        )
        poll_keys = [EVENT_DATE, *poll_keys]
    response = F.struct(*responses.drop(*poll_keys).columns)
    polls = responses.groupBy(*poll_keys).agg(
        *(
            F.any_value(F.when(F.col("endpoint") == name, response), True).alias(name)
            for name in ("admin", "limited")
        )
    )
    selected_response = F.when(
        F.col("admin.http_status") == HTTP_FORBIDDEN, F.col("limited")
    ).otherwise(F.col("admin"))
    is_limited = F.col("endpoint") == "limited"
    return with_public_access(
        polls.withColumn("chosen", selected_response).select(*poll_keys, "chosen.*")
    ).withColumns(
        {
            "is_limited": is_limited,
            "note": F.when(is_limited, LIMITED_NOTE),
            "unusable_poll": ~F.col("http_status").eqNullSafe(HTTP_OK),
        }
    )


def permissions(grants: DataFrame, items: DataFrame) -> DataFrame:
    """Return workspace, item and capacity grants, enriched with the item name and type where available."""
    labelled_grants = with_item_labels(
        grants.where(F.col("assignment_type").isin(*ASSIGNMENT_TYPES)), items
    )
    flags = {
        flag: F.col("assignment_type") == assignment_type
        for flag, assignment_type in GRANT_FLAGS.items()
    }
    return labelled_grants.withColumnRenamed(
        "fetched_at", "time_generated"
    ).withColumns(flags)


def get_latest_git_states(responses: DataFrame) -> DataFrame:
    """Return the latest Git state for each workspace, flagging failed status calls as ``failed_call``."""
    conflicts = F.filter(
        js.extract_array_strings("content", "changes", "conflictType"),
        lambda x: ~x.isin("None", ""),
    )
    states = parse_latest_responses(responses, "git_status").select(
        F.col("object_id").alias("workspace_id"),
        F.col("fetched_at").alias("time_generated"),
        js.get_or_default("content", "remoteCommitHash", "").alias(
            "remote_commit_hash"
        ),
        js.get_or_default("content", "workspaceHead", "").alias("workspace_head"),
        F.zeroifnull(F.array_size(conflicts)).alias("conflicted_items"),
        js.array_length("content", "changes").alias("unsynced_changes"),
        (~js.is_object("content")).alias("failed_call"),
    )
    provider_cols = {
        name: js.get_or_default("content", f"gitProviderDetails.{key}", "")
        for name, key in GIT_PROVIDER_KEYS.items()
    }
    return with_details(
        states,
        "workspace_id",
        responses,
        "git_connection",
        provider_cols,
        dict.fromkeys(provider_cols, ""),
    )


WORKSPACE_CONFIGS = Loader(
    Table(
        "workspace_configs",
        """workspace_id string, time_generated timestamp, workspace_name string, workspace_type string,
        workspace_state string, capacity_id string, lake_access_enabled boolean, access_point_enabled boolean,
        public_internet_access string, read_only_state boolean, managed_virtual_network string, git_enabled boolean,
        git_connection_id string, git_repository_url string, data_classification string, sensitivity_label string,
        is_compliant boolean, is_on_dedicated_capacity boolean, created_date timestamp, modified_date timestamp,
        description string, is_limited boolean, note string""",
    ),
    lambda raw, settings: workspace_configs(raw["workspace_snapshots"]),
    follows="workspace_snapshots",
    identity=("workspace_id",),
    with_later_polls=True,
    skip_flags=("unusable_poll",),
    build_gathered=lambda raw, settings: workspace_configs(
        raw["workspace_snapshots"], gathered=True
    ),
)

PERMISSIONS = Loader(
    Table(
        "permissions",
        """time_generated timestamp, workspace_id string, capacity_id string, item_id string, item_name string,
        item_type string, principal_id string, principal_type string, principal_display_name string,
        role_name string, access_right string, assignment_type string""",
        retention_days=90,
        required=("principal_id", "role_name"),
    ),
    lambda raw, settings: permissions(raw["role_assignments"], raw["workspace_items"]),
    follows="role_assignments",
    relabel=lambda grants, raw: with_item_labels(grants, raw["workspace_items"]),
    count_flags=tuple(GRANT_FLAGS),
    scope="IF(assignment_type = 'Capacity', capacity_id, workspace_id)",
)

GIT_STATES = Loader(
    Table(
        "git_status",
        """workspace_id string, time_generated timestamp, remote_commit_hash string, workspace_head string,
        conflicted_items int, unsynced_changes int, git_provider_type string, repository_name string,
        branch_name string""",
    ),
    lambda raw, settings: get_latest_git_states(raw["detail_responses"]),
    skip_flags=("failed_call",),
    count_flags=("no_details",),
)


def ingest_workspace_config(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the configuration polls, using the limited response where the collector lacks admin rights."""
    return Job.open(spark, data_dir, store_dir, settings).load(WORKSPACE_CONFIGS)


def ingest_access_permissions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load workspace, item and capacity role assignments into one table for compliance checks."""
    return Job.open(spark, data_dir, store_dir, settings).load(PERMISSIONS)


def ingest_git_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load each workspace's repository, branch, and counts of unsynced and conflicting changes."""
    return Job.open(spark, data_dir, store_dir, settings).load(GIT_STATES)
