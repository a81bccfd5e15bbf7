"""Reports on capacity workloads and their state changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.capacities.records import explode_workload_states
from signalyard.functions.times import DAY, WEEK
from signalyard.inventory.records import ORCHESTRATION
from signalyard.operators.joins import join_lookup
from signalyard.operators.latest import latest_by
from signalyard.operators.ordered import OrderedRows
from signalyard.runs.reports import get_last_day_runs
from signalyard.settings import DEFAULT_AS_OF
from signalyard.sources.raw import RawTables, read_polled_after, read_raw

WORKLOAD_KEYS = ["capacity_id", "workload_name"]
POLL_ORDER = ["time_generated", "poll_id"]
OBSERVATION_ORDER = [*POLL_ORDER, "place"]


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_workload_states(read_raw(spark, data_dir, "capacity_polls")).fillna(
        {"workload_name": ""}
    )


def _read_last_day_observations(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    polls = read_polled_after(spark, data_dir, "capacity_polls", as_of - DAY)
    return explode_workload_states(polls).fillna({"workload_name": ""})


def capacity_workload_overview(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest state of each workload polled in the last day."""
    recent = _read_last_day_observations(spark, data_dir, as_of)
    latest = latest_by(recent, WORKLOAD_KEYS, OBSERVATION_ORDER)
    return latest.select(
        *WORKLOAD_KEYS, "time_generated", "workload_state", "max_memory_percentage"
    )


def capacity_enabled_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the workloads ever observed as enabled on each capacity and flag whether Dataflows is among them."""
    enabled = _read_observations(spark, data_dir).where("workload_state = 'Enabled'")
    return enabled.groupBy("capacity_id").agg(
        F.count("*").alias("enabled_records"),
        F.count_distinct("workload_name").alias("enabled_workloads"),
        F.bool_or(F.col("workload_name") == "Dataflows").alias("dataflows_enabled"),
    )


def capacity_high_memory(
    spark: SparkSession, data_dir: str, above_percent: int = 50
) -> DataFrame:
    """List workloads whose memory limit has ever exceeded ``above_percent``, with the latest occurrence."""
    high_memory = _read_observations(spark, data_dir).where(
        F.col("max_memory_percentage") > above_percent
    )
    latest = latest_by(high_memory, WORKLOAD_KEYS, OBSERVATION_ORDER)
    return latest.select(
        *WORKLOAD_KEYS,
        "max_memory_percentage",
        F.col("time_generated").alias("last_seen")
    )


def capacity_state_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the last week's workload state changes; disabling Dataflows is an alert because it stops their refreshes.

    Only each workload's latest observation before that week is needed, so older ones are not shuffled.
    """
    in_week = F.col("time_generated") > as_of - WEEK
    observations = _read_observations(spark, data_dir).withColumn(
        "poll_in_week", F.when(in_week, F.col("poll_id"))
    )
    deduplicated = latest_by(
        observations, [*WORKLOAD_KEYS, "poll_in_week"], OBSERVATION_ORDER
    )
    states = deduplicated.select(*WORKLOAD_KEYS, *POLL_ORDER, "workload_state")
    history = (
        OrderedRows.of(states, WORKLOAD_KEYS, POLL_ORDER)
        .with_previous("previous", "workload_state")
        .rows
    )
    changes = history.where(in_week).where(
        "previous IS NOT NULL AND NOT previous.workload_state <=> workload_state"
    )
    return changes.selectExpr(
        "poll_id",
        "workload_name",
        "capacity_id",
        "time_generated AS changed_at",
        "previous.workload_state AS previous_state",
        "workload_state",
        "workload_name = 'Dataflows' AND workload_state <=> 'Disabled' AS is_alert",
    )


def capacity_run_correlation(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Join the last day's enabled workloads to the orchestration run count for the same hour."""
    hour_start = F.date_trunc("hour", "time_generated").alias("hour_start")
    runs = get_last_day_runs(RawTables(spark, data_dir), as_of, [ORCHESTRATION])
    hourly_counts = runs.groupBy(hour_start).agg(F.count("*").alias("run_count"))
    enabled = _read_last_day_observations(spark, data_dir, as_of).where(
        "workload_state = 'Enabled'"
    )
    return join_lookup(
        enabled.select("*", hour_start), hourly_counts, "hour_start", how="inner"
    ).select(
        "time_generated",
        "hour_start",
        *WORKLOAD_KEYS,
        "max_memory_percentage",
        "run_count"
    )


def capacity_state_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the last day's observations and distinct capacities by workload and state across the tenant."""
    recent = _read_last_day_observations(spark, data_dir, as_of)
    return recent.groupBy(
        "workload_name", F.coalesce("workload_state", F.lit("")).alias("workload_state")
    ).agg(
        F.count("*").alias("observations"),
        F.count_distinct("capacity_id").alias("capacities"),
    )
