"""Loaders for the workspace item inventory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.text import is_any_of, null_to_empty
from signalyard.functions.times import HOUR, read_time
from signalyard.inventory.records import (
    LAKEHOUSE,
    MACHINE_LEARNING_TYPES,
    MIRRORED_DATABASE,
    NOTEBOOK,
    REAL_TIME_TYPES,
    SEMANTIC_MODEL,
    SPARK_JOB,
    filter_by_type,
)
from signalyard.plans.loading import Job, Loader
from signalyard.runs.records import is_refresh, get_recent_current_runs
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.responses import with_details
from signalyard.storage.tables import Table


def select_inventory_items(items: DataFrame, *item_types: str) -> DataFrame:
    """Select items of the given types with their poll time; null names and descriptions become empty strings."""
    return filter_by_type(items, *item_types).select(
        "item_id",
        F.col("fetched_at").alias("time_generated"),
        "workspace_id",
        null_to_empty("display_name").alias("item_name"),
        "item_type",
        null_to_empty("description").alias("description"),
    )


def enrich_lakehouses(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich each lakehouse with the description from its detail response."""
    lakehouses = select_inventory_items(items, LAKEHOUSE).drop("description")
    fields = {"description": js.get_or_default("content", "description", "")}
    enriched = with_details(
        lakehouses, "item_id", responses, "lakehouse", fields, {"description": ""}
    )
    return enriched.withColumnsRenamed(
        {"item_id": "lakehouse_id", "item_name": "lakehouse_name"}
    )


def enrich_mirrored_databases(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich each mirrored database with its replication status, or "Unknown" if no response provides one."""
    fields = {
        "status": js.get_or_default("content", "status", "Unknown"),
        "last_sync_time": js.get_typed("content", "lastSyncTime", "timestamp"),
    }
    databases = select_inventory_items(items, MIRRORED_DATABASE)
    enriched = with_details(
        databases, "item_id", responses, "mirror_status", fields, {"status": "Unknown"}
    )
    return enriched.withColumnsRenamed(
        {"item_id": "mirrored_db_id", "item_name": "mirrored_db_name"}
    )


def semantic_models(
    items: DataFrame, job_runs: DataFrame, as_of: datetime, lookback_hours: int
) -> DataFrame:
    """Return two rows per semantic model: its metadata, and counts of refreshes started in the lookback window."""
    models = filter_by_type(items, SEMANTIC_MODEL)
    common_cols = [
        F.col("item_id").alias("dataset_id"),
        F.lit(as_of).alias("time_generated"),
        "workspace_id",
        null_to_empty("display_name").alias("dataset_name"),
        "item_type",
    ]
    metadata = models.select(
        *common_cols,
        F.lit("Metadata").alias("record_type"),
        "is_refreshable",
        null_to_empty("configured_by").alias("configured_by"),
        read_time("created_date").alias("created_date"),
    )
    count_exprs = {
        "total_refreshes": F.count("*"),
        "completed_refreshes": F.count_if(is_any_of("status", ["completed"])),
        "failed_refreshes": F.count_if(is_any_of("status", ["failed"])),
    }
    refreshes = get_recent_current_runs(
        job_runs, is_refresh() & (F.col("start_time") >= as_of - lookback_hours * HOUR)
    )
    refresh_counts = refreshes.groupBy("item_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    summaries = models.join(refresh_counts, "item_id", "left").select(
        *common_cols, F.lit("RefreshSummary").alias("record_type"), *count_exprs
    )
    return metadata.unionByName(
        summaries.fillna(0, list(count_exprs)), allowMissingColumns=True
    )


def build_item_loader(
    table_name: str, item_types: tuple[str, ...], retention_days: int
) -> Loader:
    """Build an inventory loader for the given item types."""
    ddl = """item_id string, time_generated timestamp, workspace_id string, item_name string, item_type string,
        description string"""
    return Loader(
        Table(table_name, ddl, retention_days=retention_days),
        lambda raw, settings: select_inventory_items(
            raw["workspace_items"], *item_types
        ),
        in_time_order=True,
    )


NOTEBOOKS = build_item_loader("notebooks", (NOTEBOOK,), retention_days=30)
SPARK_JOBS = build_item_loader("spark_jobs", (SPARK_JOB,), retention_days=30)
REAL_TIME_ITEMS = build_item_loader(
    "real_time_items", REAL_TIME_TYPES, retention_days=60
)
MACHINE_LEARNING_ITEMS = build_item_loader(
    "machine_learning_items", MACHINE_LEARNING_TYPES, retention_days=60
)

LAKEHOUSES = Loader(
    Table(
        "storage_inventory",
        """lakehouse_id string, time_generated timestamp, workspace_id string, lakehouse_name string,
        description string, item_type string""",
    ),
    lambda raw, settings: enrich_lakehouses(
        raw["workspace_items"], raw["detail_responses"]
    ),
    count_flags=("no_details",),
    in_time_order=True,
)

MIRRORED_DATABASES = Loader(
    Table(
        "mirroring",
        """mirrored_db_id string, time_generated timestamp, workspace_id string, mirrored_db_name string,
        status string, last_sync_time timestamp""",
        retention_days=60,
    ),
    lambda raw, settings: enrich_mirrored_databases(
        raw["workspace_items"], raw["detail_responses"]
    ),
    count_flags=("no_details",),
    in_time_order=True,
)

SEMANTIC_MODELS = Loader(
    Table(
        "semantic_models",
        """dataset_id string, record_type string, time_generated timestamp, workspace_id string,
        dataset_name string, is_refreshable boolean, configured_by string, created_date timestamp,
        total_refreshes bigint, completed_refreshes bigint, failed_refreshes bigint, item_type string""",
        retention_days=60,
    ),
    lambda raw, settings: semantic_models(
        raw["workspace_items"], raw["job_runs"], settings.as_of, settings.lookback_hours
    ),
    in_time_order=True,
)


def ingest_lakehouse_inventory(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the lakehouse inventory, with descriptions from the detail responses."""
    return Job.open(spark, data_dir, store_dir, settings).load(LAKEHOUSES)


def ingest_mirror_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the replication status of every mirrored database, so that stalled replication can be detected."""
    return Job.open(spark, data_dir, store_dir, settings).load(MIRRORED_DATABASES)


def ingest_semantic_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load each semantic model's metadata and a summary of its recent refreshes."""
    return (
        Job.open(spark, data_dir, store_dir, settings)
        .load(SEMANTIC_MODELS)
        .drop("item_type")
    )


def ingest_realtime_items(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the inventory of real-time analytics items."""
    return Job.open(spark, data_dir, store_dir, settings).load(REAL_TIME_ITEMS)


def ingest_ml_items(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the inventory of machine learning models and experiments."""
    return Job.open(spark, data_dir, store_dir, settings).load(MACHINE_LEARNING_ITEMS)
