"""Item catalog enriched with workspace and capacity attributes, and inventory totals per workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.text import first_non_empty, null_to_empty
from signalyard.functions.times import read_time
from signalyard.inventory.loads import NOTEBOOKS, SPARK_JOBS, build_item_loader
from signalyard.inventory.records import SEMANTIC_MODEL, WAREHOUSE
from signalyard.operators.latest import top_per_key
from signalyard.plans.loading import Job, Loader
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.responses import HTTP_OK
from signalyard.storage.tables import Table


def item_details(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Enrich each item with its workspace's latest successful snapshot, preferring the admin endpoint on ties."""
    successful_snapshots = snapshots.where(F.col("http_status") == HTTP_OK)
    workspaces = top_per_key(
        successful_snapshots,
        ["workspace_id"],
        [F.desc("fetched_at"), "endpoint"],
        1,
        "rank",
    ).selectExpr(
        "workspace_id",
        "display_name AS workspace_name",
        "capacity_id",
        "is_on_dedicated_capacity",
    )
    return items.join(workspaces, "workspace_id", "left").withColumns(
        {
            "time_generated": F.col("fetched_at"),
            "item_name": null_to_empty(first_non_empty("display_name", "model_name")),
            "item_description": null_to_empty("description"),
            "created_date": read_time("created_date"),
            "modified_date": read_time("modified_date"),
        }
    )


def aggregate_workspace_totals(items: DataFrame) -> DataFrame:
    """Return the item count and sorted distinct item types for each workspace."""
    return items.groupBy("workspace_id").agg(
        F.max("fetched_at").alias("time_generated"),
        F.count("*").alias("item_count"),
        F.sort_array(F.collect_set("item_type")).alias("item_types"),
    )


ITEM_DETAILS = Loader(
    Table(
        "item_details",
        """item_id string, time_generated timestamp, workspace_id string, workspace_name string, capacity_id string,
        is_on_dedicated_capacity boolean, item_type string, item_name string, item_description string,
        created_date timestamp, modified_date timestamp""",
    ),
    lambda raw, settings: item_details(
        raw["workspace_items"], raw["workspace_snapshots"]
    ),
    in_time_order=True,
)
WORKSPACE_TOTALS = Loader(
    Table(
        "workspace_inventory",
        "workspace_id string, time_generated timestamp, item_count bigint, item_types array<string>",
    ),
    lambda raw, settings: aggregate_workspace_totals(raw["workspace_items"]),
    in_time_order=True,
)
WAREHOUSES = build_item_loader("warehouses", (WAREHOUSE,), retention_days=30)
SEMANTIC_MODEL_ITEMS = build_item_loader(
    "semantic_model_items", (SEMANTIC_MODEL,), retention_days=60
)


def ingest_item_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the item catalog with workspace and capacity attributes, per-type inventories and workspace totals."""
    job = Job.open(spark, data_dir, store_dir, settings)
    return job.load(
        ITEM_DETAILS,
        NOTEBOOKS,
        SPARK_JOBS,
        WAREHOUSES,
        SEMANTIC_MODEL_ITEMS,
        WORKSPACE_TOTALS,
    )
