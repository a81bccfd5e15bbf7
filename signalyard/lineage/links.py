"""Parse lineage responses into links between items, and load the dependency and dependency count tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.inventory.loads import select_inventory_items
from signalyard.plans.loading import Job, Loader
from signalyard.settings import DEFAULTS, Settings
from signalyard.sources.responses import parse_latest_responses, with_details
from signalyard.storage.tables import Table


def _extract_reported_links(responses: DataFrame) -> DataFrame:
    """Extract ``source``/``target`` pairs from the latest responses. An invalid one yields a ``failed_call`` row."""
    parsed = parse_latest_responses(responses, "lineage").select(
        "object_id",
        "fetched_at",
        (~js.is_object("content")).alias("failed_call"),
        F.coalesce(
            js.extract_array_strings("content", "upstreamItems", "itemId"), F.array()
        ).alias("upstream"),
        F.coalesce(
            js.extract_array_strings("content", "downstreamItems", "itemId"), F.array()
        ).alias("downstream"),
    )
    inbound = (
        "transform(upstream, other -> struct(other AS source, object_id AS target))"
    )
    outbound = (
        "transform(downstream, other -> struct(object_id AS source, other AS target))"
    )
    links = parsed.selectExpr(
        "object_id",
        "fetched_at",
        "failed_call",
        f"inline_outer(concat({inbound}, {outbound}))",
    )
    return links.where(
        "failed_call OR (source != target AND source != '' AND target != '')"
    )


def lineage_links(responses: DataFrame) -> DataFrame:
    """Return the distinct data flow links from ``source`` to ``target``, reported by either endpoint."""
    return (
        _extract_reported_links(responses)
        .where("source IS NOT NULL")
        .select("source", "target")
        .distinct()
    )


def enrich_links(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each link with its last reported time and the name, type and workspace of its source and target."""
    # Keep failed calls, keyed by object id, so they can be counted in the same scan.
    source = F.coalesce("source", "object_id").alias("source_id")
    links = (
        _extract_reported_links(responses)
        .groupBy(source, F.col("target").alias("target_id"), "failed_call")
        .agg(F.max("fetched_at").alias("time_generated"))
    )
    item_metadata = items.select("item_id", "display_name", "item_type", "workspace_id")
    for side in ("source", "target"):
        prefixed = item_metadata.toDF(
            *(f"{side}_{suffix}" for suffix in ("id", "name", "type", "workspace_id"))
        )
        links = links.join(prefixed, f"{side}_id", "left")
    return links.withColumn(
        "crosses_workspaces",
        F.col("source_workspace_id") != F.col("target_workspace_id"),
    )


def item_lineage(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each item with the upstream and downstream entry counts from its own lineage response."""
    counts = {
        f"{side}_count": js.array_length("content", f"{side}Items")
        for side in ("upstream", "downstream")
    }
    return with_details(
        select_inventory_items(items),
        "item_id",
        responses,
        "lineage",
        counts,
        dict.fromkeys(counts, 0),
    )


ITEM_LINEAGE = Loader(
    Table(
        "item_lineage",
        """item_id string, time_generated timestamp, workspace_id string, item_name string, item_type string,
        upstream_count int, downstream_count int""",
        retention_days=90,
    ),
    lambda raw, settings: item_lineage(raw["workspace_items"], raw["detail_responses"]),
    count_flags=("no_details",),
    in_time_order=True,
)

DEPENDENCIES = Loader(
    Table(
        "item_dependencies",
        """source_id string, target_id string, time_generated timestamp, source_name string, source_type string,
        source_workspace_id string, target_name string, target_type string, target_workspace_id string,
        crosses_workspaces boolean""",
        retention_days=90,
    ),
    lambda raw, settings: enrich_links(raw["workspace_items"], raw["detail_responses"]),
    skip_flags=("failed_call",),
)


def ingest_lineage_links(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load all item dependencies, with the name, type and workspace of each source and target."""
    return Job.open(spark, data_dir, store_dir, settings).load(DEPENDENCIES)


def ingest_item_lineage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the direct upstream and downstream dependency counts for each item."""
    return Job.open(spark, data_dir, store_dir, settings).load(ITEM_LINEAGE)
