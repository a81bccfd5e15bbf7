"""Read and flatten workspace configuration snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import is_any_of
from signalyard.sources.raw import read_polled_after
from signalyard.sources.responses import HTTP_OK

# Map each output column to its field path in a snapshot. Null strings default to empty and null flags to false.
TEXT_COLUMNS = {
    "workspace_name": "display_name",
    "workspace_type": "workspace_type",
    "workspace_state": "workspace_state",
    "capacity_id": "capacity_id",
    "public_internet_access": "settings.public_internet_access",
    "managed_virtual_network": "settings.managed_virtual_network",
    "git_connection_id": "git_connection.git_connection_id",
    "git_repository_url": "git_connection.repository_url",
    "data_classification": "data_classification",
    "sensitivity_label": "sensitivity_label.label_id",
    "description": "description",
}
FLAG_COLUMNS = {
    "lake_access_enabled": "lake_access_enabled",
    "access_point_enabled": "settings.access_point_enabled",
    "read_only_state": "settings.read_only_state",
    "git_enabled": "settings.git_enabled",
    "is_compliant": "compliance_flags.is_compliant",
    "is_on_dedicated_capacity": "is_on_dedicated_capacity",
}


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Flatten nested snapshot fields into top-level columns and add the ``public_access`` flag."""
    flattened_df = snapshots.selectExpr(
        "workspace_id",
        "endpoint",
        "http_status",
        "fetched_at AS time_generated",
        "created_date",
        "modified_date",
        *(f"coalesce({path}, '') AS {name}" for name, path in TEXT_COLUMNS.items()),
        *(f"coalesce({path}, false) AS {name}" for name, path in FLAG_COLUMNS.items()),
    )
    return with_public_access(flattened_df)


def with_public_access(polls: DataFrame) -> DataFrame:
    """Add the boolean ``public_access`` column to flattened polls."""
    return polls.withColumn(
        "public_access", is_any_of("public_internet_access", ["enabled", "true"])
    )


def extract_configurations(snapshots: DataFrame) -> DataFrame:
    """Filter to successful polls from either endpoint and flatten them."""
    return flatten_snapshots(snapshots.where(F.col("http_status") == HTTP_OK))


def read_configurations_since(
    spark: SparkSession, data_dir: str, since: datetime
) -> DataFrame:
    """Read the flattened configurations that were successfully polled after ``since``."""
    return extract_configurations(
        read_polled_after(spark, data_dir, "workspace_snapshots", since)
    )
