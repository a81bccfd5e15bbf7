"""Reports on current and historical workspace security exposure."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.times import DAY, WEEK
from signalyard.operators.latest import latest_by
from signalyard.operators.ordered import OrderedRows
from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.raw import read_raw
from signalyard.workspaces.records import (
    extract_configurations,
    read_configurations_since,
)

# A change in any of these columns starts a new version of a workspace's configuration.
TRACKED_COLUMNS = (
    "lake_access_enabled",
    "git_enabled",
    "public_access",
    "data_classification",
    "is_on_dedicated_capacity",
)


def access_point_last_seen(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List workspaces whose lake access point was enabled in the last week, with an approximate capacity count."""
    enabled_polls = read_configurations_since(spark, data_dir, as_of - WEEK).where(
        "access_point_enabled"
    )
    capacity_sketch = F.hll_sketch_agg(F.nullif("capacity_id", F.lit("")), lgConfigK=14)
    return enabled_polls.groupBy("workspace_id", "workspace_name", "public_access").agg(
        F.max("time_generated").alias("last_seen"),
        F.hll_sketch_estimate(capacity_sketch).alias("capacity_count"),
    )


def compliance_exposure_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the last day's polls with public or lake access enabled, by workspace name and ``public_access``."""
    exposed_df = read_configurations_since(spark, data_dir, as_of - DAY).where(
        "public_access OR lake_access_enabled"
    )
    return exposed_df.groupBy("workspace_name", "public_access").agg(
        F.count("*").alias("snapshots")
    )


def workspace_access_status(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest access settings for each workspace with a successful admin poll in the last day."""
    polls = read_configurations_since(spark, data_dir, as_of - DAY).where(
        "endpoint = 'admin'"
    )
    flags = [
        "lake_access_enabled",
        "access_point_enabled",
        "public_access",
        "is_on_dedicated_capacity",
    ]
    latest_polls = latest_by(polls, ["workspace_id"], ["time_generated"])
    return latest_polls.select(
        "workspace_id", "workspace_name", "time_generated", *flags
    )


def workspace_config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each workspace's security settings from the admin polls."""
    polls = extract_configurations(
        read_raw(spark, data_dir, "workspace_snapshots")
    ).where("endpoint = 'admin'")
    distinct_polls = polls.select(
        "workspace_id", "time_generated", *TRACKED_COLUMNS
    ).distinct()
    is_change = ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("previous"))
    versioned_df = (
        OrderedRows.of(distinct_polls, ["workspace_id"], ["time_generated"])
        .with_previous("previous", *TRACKED_COLUMNS)
        .with_running_total("version", is_change.cast("int"))
        .rows
    )
    # The first poll of a version also sets the previous version's valid_to, so explode it into both groups.
    closes_previous = is_change & F.isnotnull("previous")
    exploded_df = versioned_df.withColumn(
        "is_own",
        F.explode(
            F.when(closes_previous, F.lit([True, False])).otherwise(F.lit([True]))
        ),
    )
    versions = exploded_df.groupBy(
        "workspace_id",
        F.expr("int(IF(is_own, version, version - 1)) AS version_number"),
    )
    return versions.agg(
        F.min("time_generated").alias("valid_from"),
        F.expr("max(time_generated) FILTER (WHERE NOT is_own) AS valid_to"),
        *(
            F.expr(f"max({name}) FILTER (WHERE is_own) AS {name}")
            for name in TRACKED_COLUMNS
        ),
        F.count_if("is_own").alias("snapshots"),
    )
