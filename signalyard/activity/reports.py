"""Reports on user activity and active user counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.activity.records import deduplicate_events, resolve_event_workspace
from signalyard.functions.text import ascii_lower, is_non_empty, null_to_empty
from signalyard.functions.times import read_time
from signalyard.operators.joins import join_lookup
from signalyard.operators.short_keys import with_surrogate_key
from signalyard.sources.raw import read_raw

# 2 ** 14 registers give a standard error of 0.8 percent; small sets are counted exactly.
SKETCH_BITS = 14


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events, failures and distinct users per workspace and activity."""
    raw_events = read_raw(spark, data_dir, "audit_events").withColumn(
        "workspace_id", resolve_event_workspace()
    )
    keyed_events, workspaces = with_surrogate_key(
        raw_events, "workspace_id", "workspace_key"
    )
    events = deduplicate_events(keyed_events).fillna({"activity": ""})
    summary = events.groupBy("workspace_key", "activity").agg(
        F.count("*").alias("event_count"),
        F.count_if(~F.col("is_success")).alias("failed_events"),
        F.count_distinct(ascii_lower("user_id")).alias("user_count"),
        F.max("created").alias("last_activity"),
    )
    return join_lookup(summary, workspaces, "workspace_key").select(
        "workspace_id", *summary.drop("workspace_key").columns
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active users per capacity.

    Events are aggregated into one HyperLogLog sketch per capacity and day. Weekly counts are unions of those
    sketches, which avoids reading or shuffling each event seven times.
    """
    events = read_raw(spark, data_dir, "audit_events").where(is_non_empty("user_id"))
    daily_sketches = events.groupBy(
        null_to_empty("capacity_id").alias("capacity_id"),
        F.to_date(read_time("creation_time")).alias("day"),
    ).agg(F.hll_sketch_agg(ascii_lower("user_id"), SKETCH_BITS).alias("users"))
    exploded = daily_sketches.withColumn(
        "activity_date", F.explode(F.sequence("day", F.date_add("day", 6)))
    )
    daily_users = F.when(
        F.col("day") == F.col("activity_date"), F.hll_sketch_estimate("users")
    )
    counts = exploded.groupBy("capacity_id", "activity_date").agg(
        F.max(daily_users).alias("daily_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("weekly_users"),
    )
    return counts.where(F.isnotnull("daily_users")).withColumn(
        "weekly_users", F.greatest("weekly_users", "daily_users")
    )
