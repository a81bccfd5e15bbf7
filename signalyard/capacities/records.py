"""Flatten capacity polls into one row per workload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_workload_states(polls: DataFrame) -> DataFrame:
    """Explode each poll into one row per non-null workload, with its array index as ``place``."""
    exploded = polls.select(
        "*", F.posexplode("workloads").alias("place", "workload")
    ).where(F.isnotnull("workload"))
    return exploded.selectExpr(
        "poll_id",
        "place",
        "fetched_at AS time_generated",
        "capacity_id",
        "workload.name AS workload_name",
        "workload.state AS workload_state",
        "workload.max_memory_percentage",
    )
