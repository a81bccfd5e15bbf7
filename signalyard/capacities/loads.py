"""Ingestion job for capacity workload states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.capacities.records import explode_workload_states
from signalyard.plans.loading import Job, Loader
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.raw import RawTables
from signalyard.storage.tables import Table


def _get_configured_workloads(raw: RawTables, settings: Settings) -> DataFrame:
    polls = raw["capacity_polls"]
    if settings.capacity_ids is not None:
        polls = polls.where(F.col("capacity_id").isin(list(settings.capacity_ids)))
    return explode_workload_states(polls)


CAPACITY_WORKLOADS = Loader(
    Table(
        "capacity_workloads",
        """time_generated timestamp, capacity_id string, workload_name string, workload_state string,
        max_memory_percentage int""",
        required=("capacity_id", "workload_name", "workload_state"),
    ),
    _get_configured_workloads,
    follows="capacity_polls",
    in_time_order=True,
    scope="capacity_id",
)


def ingest_capacity_workloads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the capacity polls as one row per workload and poll."""
    return Job.open(spark, data_dir, store_dir, settings).load(CAPACITY_WORKLOADS)
