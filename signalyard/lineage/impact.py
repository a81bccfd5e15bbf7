"""Transitive dependency and impact analysis on the lineage graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.lineage.links import lineage_links
from signalyard.operators import graph
from signalyard.operators.joins import join_lookup
from signalyard.operators.latest import latest_by
from signalyard.operators.reach import reach
from signalyard.runs.records import get_completed_or_failed_runs
from signalyard.session import as_work_table
from signalyard.sources.raw import read_raw
from signalyard.storage.store import Store
from signalyard.storage.tables import Table

LINEAGE_LINKS = Table("lineage_links", "source string, target string", time_column=None)


def _read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage_links(read_raw(spark, data_dir, "detail_responses"))


def lineage_components(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save the links and group linked items into connected components (data products), keyed by minimum item id."""
    items, links = graph.assign_node_ids(
        Store(spark, store_dir).replace(LINEAGE_LINKS, _read_links(spark, data_dir))
    )
    members = items.join(graph.components(links), "node")
    products = members.groupBy("component").agg(
        F.min("name").alias("component_id"), F.count("*").alias("size")
    )
    return join_lookup(members, products, "component").selectExpr(
        "name AS item_id",
        "component_id",
        "size AS component_size",
        "links_in AS upstream_links",
        "links_out AS downstream_links",
    )


def lineage_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked item's direct and transitive dependent counts and the maximum hop distance."""
    items, links = graph.assign_node_ids(as_work_table(_read_links(spark, data_dir)))
    reachability = reach(links).join(items.select("node", "name"), "node")
    return reachability.selectExpr(
        "name AS item_id",
        "links_out AS direct_dependents",
        "reached AS all_dependents",
        "max_hops",
        "on_cycle",
    )


def lineage_failure_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potentially stale items, each with the nearest item (itself or upstream) whose latest run failed."""
    runs = get_completed_or_failed_runs(read_raw(spark, data_dir, "job_runs")).select(
        "item_id", "start_time", "run_id", "did_fail"
    )
    failed_items = (
        latest_by(runs, ["item_id"], ["start_time", "run_id"])
        .where("did_fail")
        .selectExpr("item_id AS node")
    )
    affected_items = graph.nearest_origin(
        as_work_table(_read_links(spark, data_dir)), failed_items
    )
    return affected_items.toDF("item_id", "failed_item_id", "hops")
