"""Per-workspace collection strategies that avoid duplicating the platform's built-in monitoring."""

import logging
from dataclasses import asdict, dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions import json_values as js
from signalyard.functions.text import is_any_of, mentions
from signalyard.inventory.records import EVENTHOUSE
from signalyard.sources.raw import RawTables
from signalyard.sources.responses import HTTP_NOT_FOUND, HTTP_OK, parse_latest_responses

log = logging.getLogger(__name__)

STRATEGIES = ("auto", "full", "complement", "minimal")
MONITORING_STATES = ("enabled", "disabled", "unknown")

# Built-in monitoring covers the overlapping sources but never the core ones. Coverage of the rest is unknown.
CORE_SOURCES = ("pipeline_execution", "dataflow_execution", "capacity_utilization")
OVERLAPPING_SOURCES = ("user_activity", "dataset_refresh")
SOURCES = (
    *CORE_SOURCES,
    *OVERLAPPING_SOURCES,
    "lake_storage",
    "spark_jobs",
    "notebooks",
    "git_integration",
)


@dataclass(frozen=True)
class CollectionDecision:
    """A source's conflict level with built-in monitoring and its skip reason (``None`` if it is collected)."""

    conflict_level: str
    skip_reason: str | None

    @property
    def should_collect(self) -> bool:
        """Whether the source should be loaded."""
        return self.skip_reason is None


def normalize_strategy(name: str | None) -> str:
    """Return the lowercase strategy name, falling back to "auto" if it is missing or unrecognized."""
    if name and name.lower() in STRATEGIES:
        return name.lower()
    log.warning("%r is not one of %s; using auto", name, STRATEGIES)
    return "auto"


def decide_collection(
    strategy: str, source: str, monitoring_state: str
) -> CollectionDecision:
    """Decide whether a strategy collects a source, given the workspace's built-in monitoring state."""
    if source in OVERLAPPING_SOURCES:
        conflict_level = {"enabled": "high", "disabled": "none", "unknown": "unknown"}[
            monitoring_state
        ]
    else:
        conflict_level = "none" if source in CORE_SOURCES else "unknown"
    if strategy == "minimal" and source not in CORE_SOURCES:
        return CollectionDecision(conflict_level, "not a core source")
    avoids_conflict = strategy == "complement" or (
        strategy == "auto" and source in OVERLAPPING_SOURCES
    )
    skip_reasons = {
        "high": "covered by built-in monitoring",
        "unknown": "may be covered by built-in monitoring",
    }
    return CollectionDecision(
        conflict_level, skip_reasons.get(conflict_level) if avoids_conflict else None
    )


def detect_monitoring_states(
    items_df: DataFrame, responses_df: DataFrame, snapshots_df: DataFrame | None = None
) -> DataFrame:
    """Return the built-in monitoring state of each workspace in ``items_df`` or ``snapshots_df``.

    A definitive response (200 or 404) from the monitoring endpoint takes precedence. Otherwise, monitoring is
    considered enabled if the inventory has an event house with "monitor" in its name.
    """
    is_monitoring_item = is_any_of("item_type", [EVENTHOUSE]) & mentions(
        "display_name", ["monitor"]
    )
    inventory_df = items_df.select(
        "workspace_id",
        "item_id",
        F.when(is_monitoring_item, F.col("item_id")).alias("found_id"),
    )
    if snapshots_df is not None:
        inventory_df = inventory_df.unionByName(
            snapshots_df.select("workspace_id"), allowMissingColumns=True
        )
    scans_df = inventory_df.groupBy("workspace_id").agg(
        F.count("item_id").alias("item_count"), F.min("found_id").alias("found_id")
    )
    api_states_df = (
        parse_latest_responses(responses_df, "monitoring")
        .where(F.col("http_status").isin(HTTP_OK, HTTP_NOT_FOUND))
        .select(
            F.col("object_id").alias("workspace_id"),
            (F.col("http_status") == HTTP_OK).alias("says_on"),
            js.text("content", "eventhouseId").alias("named_id"),
        )
    )
    return scans_df.join(api_states_df, "workspace_id", "left").selectExpr(
        "workspace_id",
        """CASE WHEN coalesce(says_on, found_id IS NOT NULL) THEN 'enabled'
                WHEN says_on IS NULL AND item_count = 0 THEN 'unknown' ELSE 'disabled' END AS monitoring_state""",
        "CASE WHEN says_on IS NOT NULL THEN 'direct_api' WHEN item_count > 0 THEN 'items_scan' END AS detection_method",
        "IF(says_on IS NULL, found_id, named_id) AS eventhouse_id",
        "item_count",
    )


def with_decisions(states_df: DataFrame, *strategies: str) -> DataFrame:
    """Join on ``monitoring_state`` to expand each row into one ``CollectionDecision`` per strategy and source."""
    key_columns = ("strategy", "source_name", "monitoring_state")
    rules = [
        {**dict(zip(key_columns, key)), **asdict(decide_collection(*key))}
        for key in product(strategies, SOURCES, MONITORING_STATES)
    ]
    schema = pa.schema((column, pa.string()) for column in rules[0])
    rules_df = states_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rules, schema)
    )
    # Small enough to broadcast: one rule per strategy, source and state, so at most 108 rows.
    return states_df.join(F.broadcast(rules_df), "monitoring_state").withColumn(
        "should_collect", F.isnull("skip_reason")
    )


def detect_workspace_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's built-in monitoring state and the method used to detect it."""
    raw = RawTables(spark, data_dir)
    return detect_monitoring_states(
        raw["workspace_items"], raw["detail_responses"], raw["workspace_snapshots"]
    )


def collection_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection decision for every workspace, strategy and source."""
    return with_decisions(
        detect_workspace_monitoring(spark, data_dir), *STRATEGIES
    ).select(
        "workspace_id",
        "strategy",
        "source_name",
        "monitoring_state",
        "conflict_level",
        "should_collect",
    )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many sources each strategy would collect across the workspaces, to help choose one."""
    states_df = detect_workspace_monitoring(spark, data_dir)
    state_counts_df = states_df.groupBy("monitoring_state").agg(
        F.count("*").alias("workspaces")
    )
    decisions_df = with_decisions(state_counts_df, *STRATEGIES)
    return decisions_df.groupBy("strategy", "monitoring_state", "workspaces").agg(
        (F.count_if("should_collect") * F.col("workspaces")).alias("collected_sources"),
        (F.count("*") * F.col("workspaces")).alias("total_sources"),
    )
